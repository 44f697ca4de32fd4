"""Test views, data quality checks and run log reports against hand-computed results."""

import math
from datetime import date, timedelta

from ebbmark.operators import quality, regimes, runs, series, signals
from ebbmark.schemas import LOAD_RUNS
from tests.builders import catalog, dim, facts, frame, monthly, rows_of


def test_latest_values_skips_missing_values_and_keeps_series_without_metadata():
    facts_df = facts(
        *monthly("A.X", [1.0, 2.0, None, math.nan]),
        *monthly("A.Y", [3.0]),
        *monthly("A.Z", [None]),
    )
    latest_df = series.latest_values(facts_df, dim(["A.X", "A.UNUSED"]))
    assert rows_of(latest_df, "series_id", "title", "value") == [
        ("A.X", "Title of A.X", 2.0),
        ("A.Y", None, 3.0),
    ]


def test_rolling_averages_skip_nulls_and_allow_partial_windows():
    rolling_df = series.rolling_averages(
        facts(*monthly("A.X", [1.0, 3.0, None, 5.0, 7.0])), dim()
    )
    assert rows_of(rolling_df, "value", "rolling_3p", "rolling_6p") == [
        (1, 1, 1),
        (3, 2, 2),
        (5, 3, 3),
        (7, 5, 4),
    ]


def test_yoy_change_matches_exact_date_and_maps_leap_day_to_feb_28():
    values = {
        "2023-02-28": 100.0,
        "2024-02-28": 110.0,
        "2024-02-29": 120.0,
        "2025-02-27": 1.0,
        "2025-02-28": 121.0,
    }
    yoy_df = series.yoy_change(
        facts(*(("A.X", *observation) for observation in values.items())), dim()
    )
    assert rows_of(yoy_df, "observation_date", "yoy_pct_change") == [
        ("2024-02-28", 10.0),
        ("2024-02-29", 20.0),
        ("2025-02-28", 10.0),
    ]


def test_yoy_change_keeps_row_when_prior_value_is_zero():
    yoy_df = series.yoy_change(
        facts(("A.X", "2023-01-01", 0.0), ("A.X", "2024-01-01", 5.0)), dim()
    )
    assert rows_of(yoy_df, "value", "value_prior_year", "yoy_pct_change") == [
        (5.0, 0.0, None)
    ]


def test_yield_curve_requires_all_three_series_and_uses_published_spread():
    rate_rows = monthly("A.RATE10Y", [4.0, 4.0, 4.0]) + monthly("A.RATE2Y", [1.0, None])
    curve_df = signals.yield_curve(
        facts(*rate_rows, *monthly("A.SPREAD", [-0.5, math.inf, 3.0]))
    )
    assert rows_of(curve_df) == [
        ("A", "2020-01-01", 4.0, 1.0, -0.5, True),
        ("A", "2020-02-01", 4.0, None, None, None),
    ]


def test_warning_count_determines_risk_level():
    facts_df = facts(
        *monthly("A.SPREAD", [1.0, -1.0, None, 1.0, -1.0]),
        *monthly("A.UNEMP", [4.0, 5.0, None, 4.1, 5.1]),
        *monthly("A.CLAIMS", [100.0, 100.0, 100.0, 100.0, 120.0]),
    )
    actual = rows_of(
        signals.recession_signals(facts_df),
        "observation_date",
        *signals.WARNINGS,
        "risk_level",
    )
    assert [row[1:] for row in actual] == [
        (0, 0, 0, "NORMAL"),
        (1, 0, 0, "WATCH"),
        (0, 0, 0, "NORMAL"),
        (0, 1, 0, "WATCH"),
        (1, 1, 1, "ELEVATED"),
    ]


def test_claims_baseline_uses_52_observation_window():
    signals_df = signals.signals_on_all_dates(
        facts(*monthly("A.CLAIMS", [1e6, *[100.0] * 50, 200.0, 200.0]))
    )
    assert [
        flag
        for _, flag in rows_of(signals_df, "observation_date", "claims_elevated")[-2:]
    ] == [0, 1]


def test_only_last_known_signals_forward_fill_saturday_claims_to_monday():
    facts_df = facts(
        ("A.CLAIMS", "2024-06-01", 1.0),
        ("A.CLAIMS", "2024-06-08", 9.0),
        ("A.SPREAD", "2024-06-10", 1.0),
    )
    assert rows_of(signals.recession_signals(facts_df), "claims_elevated") == [(0,)]
    assert rows_of(
        signals.signals_last_known(facts_df), "claims_date", "claims_elevated"
    ) == [("2024-06-08", 1)]


def test_macro_composite_omits_missing_factors_without_rescaling():
    # The latest CPI has a null YoY change because its prior-year value is 0, so the previous month is used.
    cpi_rows = monthly("A.CPI", [100.0, 0.0, *[None] * 10, 102.0, 150.0])
    composite_df = regimes.macro_composite(
        facts(*cpi_rows, *monthly("A.LEAD", [-1.0, 0.5, None]))
    )
    assert rows_of(composite_df) == [
        ("A", "cpi_trend", 2, 3, "EXPANSION"),
        ("A", "leading_index", 1, 3, "EXPANSION"),
    ]


def test_quality_checks_at_threshold_boundaries():
    today = date(2024, 12, 15)
    passing = [
        ("A.CPI", today - timedelta(75), None),
        *((f"A.{n}", today, 1.0) for n in range(29)),
    ]
    failing = [
        ("B.CPI", today - timedelta(76), 1.0),
        *((f"B.{n}", today + timedelta(1), 1.0) for n in range(28)),
    ]
    assert rows_of(quality.qa_report(facts(*passing, *failing), today)) == [
        ("A", "cpi_fresh", 75, True),
        ("A", "enough_series", 30, True),
        ("A", "no_future_dates", 0, True),
        ("A", "no_null_series_id", 0, True),
        ("B", "cpi_fresh", 76, False),
        ("B", "enough_series", 29, False),
        ("B", "no_future_dates", 28, False),
        ("B", "no_null_series_id", 0, True),
    ]


def test_null_series_id_and_missing_cpi_fail_quality_checks():
    report_df = quality.qa_report(
        facts((None, "2024-01-01", 1.0), ("A.X", "2024-01-01", 1.0)), date(2024, 1, 1)
    )
    assert {
        ("A", "cpi_fresh", None, False),
        ("A", "no_null_series_id", 1, False),
    } <= set(rows_of(report_df))


def test_qa_report_supports_custom_checks():
    null_check = quality.Check("no_null_values", "sum(null_values)", "observed = 0")
    report_df = quality.qa_report(
        facts(*monthly("A.X", [1.0, None]), *monthly("B.X", [1.0])),
        date.max,
        [null_check],
    )
    assert rows_of(report_df) == [
        ("A", "no_null_values", 1, False),
        ("B", "no_null_values", 0, True),
    ]


def test_suggests_corrections_for_mistyped_ids_but_not_new_ids():
    catalog_df = catalog(dict.fromkeys(["A.CPI", "a.cpi", "A.CPI ", "ACPI", "B.CPI"]))
    suggestions_df = quality.mistyped_ids(catalog_df, dim(["A.CPI"]))
    assert rows_of(suggestions_df) == [
        ("A.CPI ", "A.CPI", 1),
        ("ACPI", "A.CPI", 1),
        ("a.cpi", "A.CPI", 1),
    ]


def test_regime_changes_ignore_failed_runs():
    history = [
        ("success", "NEUTRAL"),
        ("failed", "CONTRACTION"),
        ("success", None),
        ("success", "EXPANSION"),
    ]
    run_rows = [
        (
            f"run-{day}",
            "A",
            f"2025-01-0{day}",
            f"2025-01-0{day}",
            1,
            1,
            status,
            None,
            regime,
        )
        for day, (status, regime) in enumerate(history, start=1)
    ]
    changes_df = runs.regime_changes(frame(LOAD_RUNS, run_rows))
    assert rows_of(changes_df) == [
        ("A", "run-4", "run-1", "2025-01-04", "NEUTRAL", "EXPANSION")
    ]
