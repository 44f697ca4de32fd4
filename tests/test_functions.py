"""Test the numeric, series ID, date and scoring column expressions."""

from datetime import date, timedelta

import numpy as np
import pytest

from ebbmark.functions.dates import week_number, weekdays_between
from ebbmark.functions.identifiers import extract_code, extract_economy, has_code
from ebbmark.functions.numbers import parse_number, percent_change
from ebbmark.functions.scoring import (
    factor_and_score,
    classify_regime,
    classify_risk_level,
)
from tests.builders import frame


def evaluate(expression, schema, rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [result for (result,) in frame(schema, rows).select(expression).collect()]


def test_parse_number_accepts_decimal_and_scientific_notation():
    cases = {
        "5": 5.0,
        "5.": 5.0,
        ".5": 0.5,
        " 5.20 ": 5.2,
        "+5.2": 5.2,
        "-5.2E1": -52.0,
        "1e-999": 0.0,
    }
    assert evaluate(parse_number(), "value string", cases) == list(cases.values())


def test_parse_number_returns_null_for_invalid_input():
    invalid_values = [
        None,
        ".",
        "",
        " ",
        "n/a",
        "1,204.5",
        "1.5d",
        "0x1p3",
        "1_000",
        "NaN",
        "inf",
        "1e999",
        "1e",
        "٥",
        "5\n",
    ]
    assert evaluate(parse_number(), "value string", invalid_values) == [None] * len(
        invalid_values
    )


def test_percent_change_rounds_half_away_from_zero_and_preserves_sign():
    cases = {
        (-1.0, -2.0): 50.0,
        (5.0, 0.0): None,
        (801.0, 800.0): 0.13,
        (799.0, 800.0): -0.13,
        (1.0, 3.0): -66.67,
    }
    assert evaluate(
        percent_change("new", "old"), "new double, old double", cases
    ) == list(cases.values())


def test_series_id_splits_on_first_dot():
    ids = ["A.CPI", "A.B.CPI", "CPI", ".CPI", "A.", "A.cpi"]
    assert evaluate(extract_economy(), "series_id string", ids) == [
        "A",
        "A",
        "CPI",
        "",
        "A",
        "A",
    ]
    assert evaluate(extract_code(), "series_id string", ids) == [
        "CPI",
        "B.CPI",
        None,
        "CPI",
        "",
        "cpi",
    ]
    assert evaluate(has_code("CPI"), "series_id string", ids) == [
        True,
        False,
        False,
        True,
        False,
        False,
    ]


def test_weekdays_between_matches_numpy_across_unix_epoch():
    dates = [date(1969, 12, 20) + timedelta(offset) for offset in range(25)]
    pairs = [(start, end) for start in dates for end in dates if start < end]
    expected = [np.busday_count(start + timedelta(1), end) for start, end in pairs]
    assert evaluate(weekdays_between("a", "b"), "a date, b date", pairs) == expected


def test_weeks_start_on_monday():
    sunday, monday, next_sunday = evaluate(
        week_number("day"), "day date", ["2025-06-15", "2025-06-16", "2025-06-22"]
    )
    assert sunday + 1 == monday == next_sunday


@pytest.mark.parametrize(
    ("code", "scores"),
    [
        ("SPREAD", {-0.01: -2, 0.0: -1, 0.49: -1, 0.5: 1}),
        ("UNEMP", {3.9: 2, 4.0: 0, 5.4: 0, 5.5: -2}),
        ("CPI", {2.49: 2, 2.5: 0, 3.99: 0, 4.0: -2}),
        ("LEAD", {-1.0: -1, 0.0: -1, 0.01: 1}),
        ("RECPROB", {9.9: 1, 10.0: 0, 29.9: 0, 30.0: -2, None: None}),
    ],
)
def test_scores_at_and_near_thresholds(code, scores):
    rows = [(code, reading) for reading in scores]
    assert evaluate(
        factor_and_score().score, "code string, reading double", rows
    ) == list(scores.values())


def test_regimes_and_risk_levels_at_thresholds():
    regimes = {
        3: "EXPANSION",
        2: "NEUTRAL",
        -1: "NEUTRAL",
        -2: "CONTRACTION",
        None: None,
    }
    assert evaluate(classify_regime(), "composite_score long", regimes) == list(
        regimes.values()
    )
    assert evaluate(classify_risk_level(), "signal_score int", range(4)) == [
        "NORMAL",
        "WATCH",
        "ELEVATED",
        "ELEVATED",
    ]
