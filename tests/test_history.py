"""Test raw log replay, time travel and recovery against hand-computed results."""

from datetime import datetime

import pytest

from ebbmark.jobs import rebuild
from ebbmark.operators import vintages
from ebbmark.operators.real_time import regimes_as_known_at_runs
from ebbmark.schemas import LOAD_RUNS
from tests.builders import frame, raw, rows_of
from tests.comparison import assert_same_rows


def make_vintage_rows(*raw_values, series_id="A.X"):
    """Build consecutive daily 2025 vintages of one observation. A tuple supplies multiple values for one vintage."""
    return [
        (series_id, "2024-12-01", raw_value, f"2025-01-{day:02d}")
        for day, vintage_values in enumerate(raw_values, start=1)
        for raw_value in (
            vintage_values if isinstance(vintage_values, tuple) else (vintage_values,)
        )
    ]


def test_replay_flags_only_numeric_changes_as_revisions():
    raw_df = raw(
        *make_vintage_rows("5.2", "5.20", series_id="respelled"),
        *make_vintage_rows("1", "2", "1", series_id="changed back"),
        *make_vintage_rows("1", ".", series_id="withdrawn"),
        *make_vintage_rows(("2", "1"), "2", series_id="contradicted"),
        *make_vintage_rows(".", None, series_id="never given"),
    )
    assert rows_of(
        vintages.replay_facts(raw_df), "series_id", "value", "is_revised", "loaded_at"
    ) == [
        ("changed back", 1.0, True, "2025-01-03"),
        ("contradicted", 2.0, False, "2025-01-02"),
        ("respelled", 5.2, False, "2025-01-02"),
        ("withdrawn", 1.0, False, "2025-01-01"),
    ]


def test_validity_intervals_are_contiguous_from_first_vintage():
    intervals_df = vintages.vintage_intervals(
        raw(*make_vintage_rows("1", ".", "1", "2", "1"))
    )
    assert rows_of(
        intervals_df, "valid_from", "valid_to", "value", "version_count"
    ) == [
        ("2025-01-01", "2025-01-04", 1.0, 2),
        ("2025-01-04", "2025-01-05", 2.0, 1),
        ("2025-01-05", None, 1.0, 1),
    ]


@pytest.mark.parametrize("moment", [datetime(2025, 3, 1), datetime(2025, 4, 15)])
def test_validity_intervals_match_as_of_query(awkward, moment):
    as_of = f"TIMESTAMP_NTZ '{moment}'"
    valid_df = vintages.vintage_intervals(awkward.raw).where(
        f"valid_from <= {as_of} AND (valid_to <= {as_of}) IS NOT TRUE"
    )
    columns = ["series_id", "observation_date", "value"]
    assert_same_rows(
        valid_df.select(columns),
        vintages.facts_as_of(awkward.raw, moment).select(columns),
    )


def test_revision_lookback_uses_watermark_from_prior_vintages():
    raw_df = raw(
        *make_vintage_rows("1", "2", "3"),
        ("A.X", "2024-12-11", "7", "2025-01-02"),
        ("A.X", "2024-12-31", ".", "2025-01-01"),
    )
    assert rows_of(vintages.revision_reach(raw_df)) == [("A.X", 2, 1, 10)]


def test_recover_facts_is_idempotent(awkward, warehouse):
    warehouse.raw.restore(awkward.path("raw_observations"))
    warehouse.facts.restore(awkward.path("fact_observations"))
    rebuild.recover_facts(warehouse)
    first_recovery_df = warehouse.facts.read()
    rebuild.recover_facts(warehouse)
    assert_same_rows(warehouse.facts.read(), first_recovery_df)


def test_inflation_uses_current_and_base_values_as_of_each_run():
    raw_df = raw(
        ("A.CPI", "2023-11-01", "100", "2025-01-02"),
        ("A.CPI", "2024-11-01", "103", "2025-01-02"),
        ("A.CPI", "2023-12-01", "100", "2025-01-02"),
        ("A.CPI", "2024-12-01", "101", "2025-01-02"),
        ("A.CPI", "2023-12-01", "90", "2025-01-03"),
        ("A.CPI", "2023-12-01", "0", "2025-01-04"),
    )
    runs_df = frame(
        LOAD_RUNS,
        [
            (f"run-{n}", "A", f"2025-01-0{n}", None, None, None, "success")
            for n in range(1, 5)
        ],
    )
    # Inflation by run: no data, 1%, 12% after the base is revised, then a fallback to November's 3% when the base is 0.
    scores = rows_of(
        regimes_as_known_at_runs(raw_df, runs_df), "run_id", "composite_score"
    )
    assert [score for _, score in scores] == [None, 2, -2, 0]


def test_successively_invalidated_readings_are_not_cross_joined_with_runs(spark):
    # Each hour, the latest valid observation's base is revised to 0. Inflation alternates between 1% and 9% by date.
    raw_df = spark.range(3000).selectExpr(
        "explode(array(struct(0, '100', 0L), struct(0, '0', 3000 - id), struct(1, IF(id % 2 = 0, '101', '109'), 0L)))",
        "id",
    )
    raw_df = raw_df.selectExpr(
        "'A.CPI' AS series_id",
        "make_date(int(3 * id + 1 + col.col1), 1, 1) AS observation_date",
        "col.col2 AS value",
        "TIMESTAMP_NTZ '2025-01-01' + col.col3 * INTERVAL 1 HOUR AS vintage_date",
    )
    runs_df = spark.range(3001).selectExpr(
        "string(id) AS run_id",
        "'A' AS economy",
        "TIMESTAMP_NTZ '2025-01-01' + id * INTERVAL 1 HOUR AS started_at",
        "'success' AS status",
    )
    scores = dict(
        rows_of(regimes_as_known_at_runs(raw_df, runs_df), "run_id", "composite_score")
    )
    assert [scores[str(hour)] for hour in range(3001)] == [-2, 2] * 1500 + [None]
