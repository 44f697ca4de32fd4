"""Test forecasts and nowcasts for out-of-sample accuracy and data leakage."""

import math
from datetime import datetime, time

import numpy as np
import pytest

from ebbmark.models import forecast, nowcast
from ebbmark.models.fitting import ridge_regression
from tests.builders import dim, facts, frame, month, monthly, raw, rows_of
from tests.comparison import assert_same_rows


def generate_drifting_series():
    rng = np.random.default_rng(6)
    series = {
        f"A.S{n}": (rng.normal(n % 5 - 2, 1, 60).cumsum() * 10.0 ** (n % 4)).tolist()
        for n in range(60)
    }
    edge_cases = {
        "A.FLAT": [2.0] * 40,
        "A.SHORT": [1.0] * 35 + [None],
        "A.HUGE": [1.7e308, -1.7e308] * 20,
    }
    return series | edge_cases | {"A.GAPS": [math.nan, *series["A.S0"][:36], None]}


def run_backtest(series):
    facts_df = facts(
        *(
            row
            for series_id, values in series.items()
            for row in monthly(series_id, values)
        )
    )
    return forecast.backtest_forecasts(facts_df, dim(series))


def test_ridge_regression_matches_numpy():
    x, y = np.split(np.random.default_rng(1).normal(size=(50, 5)), [3], axis=1)
    train_df = frame(
        "inputs array<double>, outputs array<double>", zip(x.tolist(), y.tolist())
    ).repartition(3)
    expected = np.linalg.solve(x.T @ x + 2 * np.eye(3), x.T @ y)
    assert ridge_regression(train_df, 3, 2, penalty=2) == pytest.approx(
        expected, abs=1e-8
    )


def test_forecasts_beat_naive_baseline_without_holdout_leakage():
    series = generate_drifting_series()
    forecasts_df = run_backtest(series)
    rows = rows_of(forecasts_df, "series_id", "horizon", "actual", "naive", "forecast")
    assert {row[0] for row in rows} == series.keys() - {"A.SHORT"}
    assert all(math.isfinite(row[4]) for row in rows)
    values = series["A.GAPS"]
    assert [row[1:4] for row in rows if row[0] == "A.GAPS"] == [
        (n, values[30 + n], values[30]) for n in range(1, 7)
    ]
    assert forecast.median_error_ratio(forecasts_df) < 0.6

    perturbed_series = {
        series_id: values[:-6] + [-1e6] * 6
        for series_id, values in series.items()
        if series_id[3:].isdigit()
    }
    columns = ("series_id", "horizon", "forecast")
    assert rows_of(run_backtest(series | perturbed_series), *columns) == rows_of(
        forecasts_df, *columns
    )


def test_forecasts_beat_naive_baseline_on_sample_data(sample):
    dataset = sample("sf0.01")
    assert (
        forecast.median_error_ratio(
            forecast.backtest_forecasts(dataset.facts, dataset.dim)
        )
        < 1
    )


def test_forecast_starts_after_last_observation_and_follows_drift():
    series = generate_drifting_series()
    facts_df = facts(
        *(
            row
            for series_id, values in series.items()
            for row in monthly(series_id, values)
        )
    )
    forecast_rows = rows_of(
        forecast.forecast_series(facts_df, dim(series)),
        "series_id",
        "observation_date",
        "forecast",
    )
    assert [row[1:] for row in forecast_rows if row[0] == "A.FLAT"] == [
        (str(month(40 + n)), 2.0) for n in range(6)
    ]
    rising_values = [
        series["A.S4"][-1],
        *(row[2] for row in forecast_rows if row[0] == "A.S4"),
    ]
    assert (np.diff(rising_values) > 0).all()


@pytest.fixture(scope="module")
def economies():
    """Build a raw log and series dimension where two monthly indicators track output published with a five-month lag."""
    rng = np.random.default_rng(8)
    rows, indicator_ids = [], []
    for economy in "ABCDEFGHIJKL":
        output = 100 * np.exp(rng.normal(0, 0.03, 8).cumsum())
        rows += [
            (f"{economy}.OUTPUT", 3 * quarter, level, 5)
            for quarter, level in enumerate(output)
        ]
        for series_id in (f"{economy}.SALES", f"{economy}.ORDERS"):
            indicator_ids.append(series_id)
            rows += [
                (series_id, offset, output[offset // 3] + rng.normal(0, 0.5), 1)
                for offset in range(24)
            ]
    rows += [
        ("A.SALES", 18, ".", 2),
        ("A.SALES", 19, "1e300", 2),
        ("A.SALES", 40, 1.0, -20),
        ("LONE", 20, 1.0, 1),
    ]
    raw_rows = [
        (series_id, month(n), str(value), datetime.combine(month(n + lag), time()))
        for series_id, n, value, lag in rows
    ]
    return raw(*raw_rows, *raw_rows[::7]), dim(indicator_ids)


@pytest.fixture(scope="module")
def nowcasts(economies):
    return nowcast.nowcast_output(*economies)


def test_one_nowcast_per_economy_and_vintage(economies, nowcasts):
    vintages_df = (
        economies[0]
        .selectExpr("split_part(series_id, '.', 1)", "vintage_date")
        .distinct()
    )
    assert rows_of(nowcasts, "economy", "vintage_date") == rows_of(vintages_df)


def test_nowcasts_beat_naive_baseline_once_quarter_has_indicator_data(
    economies, nowcasts
):
    metrics = nowcast.nowcast_accuracy(
        nowcasts.where("gauge_count > 1"), economies[0]
    ).collect()
    assert {row.month_of_quarter for row in metrics} == {2, 3}
    assert all(
        row.nowcast_count >= 24 and row.median_error_pct < row.naive_error_pct / 2
        for row in metrics
    )


def test_nowcasts_do_not_leak_future_vintages(economies, nowcasts, hot_groups):
    raw_df, dim_df = economies
    as_of_filter = "vintage_date <= TIMESTAMP_NTZ '2021-06-01'"
    assert_same_rows(
        nowcast.nowcast_output(raw_df.where(as_of_filter), dim_df),
        nowcasts.where(as_of_filter),
    )


def test_forecast_handles_short_series():
    facts_df = facts(
        *monthly("A.ONE", [5.0]),
        *monthly("A.FEW", [1.0, 2.0, 4.0]),
        *monthly("A.NONE", [None]),
    )
    forecasts_df = forecast.forecast_series(facts_df, dim(["A.ONE", "A.FEW", "A.NONE"]))
    assert rows_of(forecasts_df.groupBy("series_id", "forecast").count()) == [
        ("A.FEW", 4.0, 6),
        ("A.ONE", 5.0, 6),
    ]


def test_short_history_nowcast_is_null_only_without_usable_indicators(economies):
    raw_df, dim_df = economies
    economy_rows = nowcast.nowcast_output(
        raw_df.where("startswith(series_id, 'B.')"), dim_df
    ).collect()
    assert {row.gauge_count > 0 for row in economy_rows} == {True, False}
    assert all(
        (row.nowcast_growth is None) == (row.gauge_count == 0) for row in economy_rows
    )
