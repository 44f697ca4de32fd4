"""Test the smoothing filters against reference implementations."""

import math

import numpy as np
import pytest

from ebbmark.operators.smoothing import exponential_smoothing, trend_cycle_split
from tests.builders import dim, facts, monthly, rows_of

WALK = np.random.default_rng(2).normal(size=150).cumsum().tolist()
SERIES = {
    "A.WALK": WALK,
    "A.GAPS": [None, *WALK[:9], math.nan, math.inf, None, *WALK[9:30]],
    "A.HUGE": [value * 1e300 for value in WALK[:40]],
    "A.FLAT": [0.1] * 30,
    "A.LINE": [3.0 * step - 7 for step in range(50)],
    "A.ONE": [4.0],
    "A.TWO": [4.0, -9.0],
    "A.THREE": [4.0, -9.0, 2.0],
    "A.VOID": [None],
}


def make_facts_df():
    return facts(
        *(
            row
            for series_id, values in SERIES.items()
            for row in reversed(monthly(series_id, values))
        )
    )


def finite_values():
    return {
        series_id: [x for x in values if x is not None and math.isfinite(x)]
        for series_id, values in SERIES.items()
    }


def test_exponential_smoothing_matches_recurrence():
    actual = rows_of(
        exponential_smoothing(make_facts_df()),
        "series_id",
        "observation_date",
        "smoothed",
    )
    for series_id, values in finite_values().items():
        expected = values[:1]
        for value in values[1:]:
            expected.append(2 / 13 * value + 11 / 13 * expected[-1])
        assert [row[2] for row in actual if row[0] == series_id] == pytest.approx(
            expected, rel=1e-12
        )
    assert {row[2] for row in actual if row[0] == "A.FLAT"} == {0.1}


@pytest.mark.parametrize(
    ("frequency", "weight"), [("Monthly", 129_600), ("Quarterly", 1_600)]
)
def test_hp_filter_matches_dense_solver(frequency, weight):
    trend_cycle_df = trend_cycle_split(make_facts_df(), dim(SERIES, frequency))
    actual = rows_of(
        trend_cycle_df, "series_id", "observation_date", "trend", "cycle_value"
    )
    for series_id, values in finite_values().items():
        diff2 = np.diff(np.eye(len(values)), 2, axis=0)
        scale = max(map(abs, values), default=1)
        trend = (
            np.linalg.solve(
                np.eye(len(values)) + weight * diff2.T @ diff2, np.divide(values, scale)
            )
            * scale
        )
        assert [row[2] for row in actual if row[0] == series_id] == pytest.approx(
            trend, abs=1e-7 * scale
        )
        assert [row[3] for row in actual if row[0] == series_id] == pytest.approx(
            values - trend, abs=1e-7 * scale
        )


def test_hp_filter_skips_unsupported_frequencies():
    assert trend_cycle_split(make_facts_df(), dim(SERIES, "Daily")).isEmpty()
