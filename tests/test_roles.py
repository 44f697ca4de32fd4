"""Tests for computing signals from a role mapping when series IDs do not encode an economy or role."""

from dataclasses import replace
from datetime import date

from ebbmark.functions.scoring import SCORING, Factor
from ebbmark.jobs.load import run_load
from ebbmark.operators.quality import standard_checks
from ebbmark.operators.roles import resolve_mapping
from ebbmark.operators.scorecard import scorecard
from ebbmark.schemas import RESPONSES, SERIES_ROLES
from ebbmark.sources.landing import ResponseBatch
from tests.builders import catalog, facts, frame, observations_body, rows_of

TODAY = date(2024, 12, 15)
FACTS = (
    ("LONG", "2024-12-02", 3.0),
    ("SHORT", "2024-12-02", 4.0),
    ("GAP", "2024-12-02", -1.0),
    ("GAP", "2024-12-03", 0.25),
    ("PRICES", "2023-11-01", 100.0),
    ("PRICES", "2024-11-01", 101.0),
    ("B.UNEMP", "2025-01-01", 9.0),
    ("UNMAPPED", "2030-01-01", 1.0),
)
MAPPING = (
    ("LONG", "U.K.", "RATE10Y"),
    ("SHORT", "U.K.", "RATE2Y"),
    ("GAP", "U.K.", "SPREAD"),
    ("PRICES", "U.K.", "CPI"),
    ("B.UNEMP", "C", None),
    ("ABSENT", "D", "CPI"),
)


def test_series_roles_come_only_from_mapping():
    assert rows_of(scorecard(facts(*FACTS), frame(SERIES_ROLES, MAPPING), TODAY)) == [
        ("C", None, None, None, None, None, None, None, 3),
        ("D", "ABSENT", None, None, None, None, None, None, None),
        ("U.K.", "PRICES", "2024-12-02", -1.0, "2024-12-03", "NORMAL", 1, "NEUTRAL", 1),
    ]


def test_scoring_and_quality_thresholds_are_configurable():
    scoring = replace(
        SCORING,
        factors=(Factor("curve", "SPREAD", above=((0.2, 5),), otherwise=0),),
        expansion_from=5,
    )
    scorecard_df = scorecard(
        facts(*FACTS),
        frame(SERIES_ROLES, MAPPING),
        TODAY,
        scoring,
        standard_checks(44, min_series=4),
    )
    assert rows_of(
        scorecard_df.where("economy = 'U.K.'"),
        "composite_score",
        "macro_regime",
        "failed_checks",
    ) == [(5, "EXPANSION", 0)]


def test_resolve_mapping_deduplicates_roles_and_series():
    mapping_rows = [
        ("b", "A", "CPI"),
        ("a", "A", "CPI"),
        ("a", "A", None),
        ("a", "B", "LEAD"),
        (None, "A", "LEAD"),
    ]
    assert rows_of(resolve_mapping(frame(SERIES_ROLES, mapping_rows))) == [
        ("a", "A", "CPI"),
        ("b", "A", None),
    ]


def test_views_and_load_use_stored_mapping(spark, warehouse):
    warehouse.bootstrap()
    warehouse.facts.append(facts(*FACTS))
    warehouse.roles.replace(frame(SERIES_ROLES, MAPPING))
    assert rows_of(spark.table("yield_curve"), "economy", "inverted") == [
        ("U.K.", True)
    ]

    responses_df = frame(
        RESPONSES,
        [(1, "run", "2024-12-05", "GAP", 200, observations_body(("2024-12-04", "2")))],
    )
    report = run_load(
        warehouse,
        ResponseBatch(responses_df, frame(RESPONSES)),
        catalog({"GAP": None}),
        today=TODAY,
    )
    assert rows_of(report.regimes, "economy", "macro_regime") == [
        ("C", None),
        ("U.K.", "EXPANSION"),
    ]
    assert rows_of(
        report.checks.where("check_name = 'cpi_fresh' AND passed"), "economy"
    ) == [("U.K.",)]
