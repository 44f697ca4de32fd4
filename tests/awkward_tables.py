"""Small synthetic test tables with a high proportion of edge cases.

Covers values on scoring thresholds, non-finite values, IDs that differ only in case or dots, dates
around a leap day, tied timestamps, and duplicate or conflicting rows.
"""

import math
from datetime import date, datetime, timedelta
from itertools import cycle
from random import Random

from tests.builders import metadata_body, month, observations_body

ECONOMIES = ("AA", "aa", "É", "")
IRREGULAR_IDS = (
    "SPREAD",
    "AA",
    "AA.X.SPREAD",
    "AA.CPI ",
    "AA.cpi",
    "BB.UNEMP",
    "CC.SPREAD",
    "DD.OTHER",
)
MISTYPED_IDS = ("aa.lead", "AA.UNEMP ", "AACLAIMS", "é.rate2y", "aa.lead")

_VALUES_BY_CODE = {
    "SPREAD": (-1.5, -0.25, 0.0, 0.25, 0.5, 2.0),
    "RATE10Y": (1.0, 3.0, 3.25),
    "RATE2Y": (1.0, 2.75, 3.0),
    "CLAIMS": (200.0, 210.0, 220.0, 333.0),
    "UNEMP": (3.9, 4.0, 5.4, 5.5, 8.0),
    "CPI": (0.0, 100.0, 100.0, 102.5, 104.0, 101.005, -2.0),
    "LEAD": (-1.0, -0.0, 0.1),
    "RECPROB": (9.9, 10.0, 29.9, 30.0),
    "OUTPUT": (100.0, 101.0, 103.0),
}
_DAILY_CODES = ("SPREAD", "RATE10Y", "RATE2Y", "CLAIMS", "CPI")
_NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)
_INVALID_NUMBER_STRINGS = (
    ".",
    ".",
    "",
    "n/a",
    "1,204.5",
    "1.5d",
    "0x1p3",
    "1_000",
    "NaN",
    "inf",
    "1e999",
    "٥",
    "\t5",
    "5\n",
)
_NUMBER_FORMATS = ("{}", "{}", "{}", " {} ", "{}0", "{}E0")
_CATEGORIES = ("Jobs", "jobs", "Trade", " Trade", "", "Ümlaut", "(none)", None)
_FREQUENCIES = ("Monthly",) * 6 + (
    "Daily",
    "Weekly",
    "Quarterly",
    "Annual",
    "Irregular",
    "monthly",
    None,
)
_REGIMES = ("EXPANSION", "NEUTRAL", "CONTRACTION", "neutral", None)

_MONTHS = [month(offset) for offset in range(18, 63)]
_AROUND_LEAP_DAY = [
    date(year, 2, 24) + timedelta(days)
    for year in (2023, 2024, 2025)
    for days in range(9)
]
_RAW_OBSERVATION_DATES = [
    date(2023, 2, 28),
    date(2024, 2, 28),
    date(2024, 2, 29),
    date(2025, 2, 28),
    month(51),
    month(63),
]
# The second timestamp falls in a DST gap in the test session's time zone.
_VINTAGES = [
    datetime(2025, 3, 1),
    datetime(2025, 3, 9, 2, 30),
    *(datetime(2025, n, 28, 23, 59) for n in range(1, 6)),
]

SERIES_IDS = (
    *(f"{economy}.{code}" for economy in ECONOMIES for code in _VALUES_BY_CODE),
    *IRREGULAR_IDS,
)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    return {
        "fact_observations": _generate_fact_rows(rng),
        "raw_observations": _generate_raw_rows(rng),
        "vintage_archive": [
            (
                f"{economy}.OUTPUT",
                month(3 * n),
                (".", "100", "103", "99", "0")[n * n % 7 % 5],
                str(month(3 * n + 4)),
            )
            for economy in ECONOMIES
            for n in range(18)
        ],
        "load_runs": _generate_load_runs(rng),
        "observation_responses": _generate_responses(rng, _generate_observations_body),
        "metadata_responses": _generate_responses(rng, _generate_metadata_body),
        "dim_series": [
            (
                series_id,
                rng.choice("aZé"),
                "Index",
                rng.choice(_FREQUENCIES),
                seasonal_adjustment,
                rng.choice(_CATEGORIES),
            )
            for series_id, seasonal_adjustment in zip(
                rng.sample(SERIES_IDS, 38), cycle((None, "Season left in"))
            )
        ],
        "series_catalog": [
            (
                index,
                series_id,
                rng.choice(("A title", None)),
                rng.choice(_CATEGORIES),
                rng.choice(_FREQUENCIES),
            )
            for index, series_id in enumerate(
                (*rng.choices(SERIES_IDS, k=80), *MISTYPED_IDS)
            )
        ],
        "requested_series": [
            (series_id,) for series_id in rng.choices((*SERIES_IDS, "NO.SUCH"), k=25)
        ],
        "recession_labels": [
            (economy, day, rng.choices((True, False, None), (3, 30, 1))[0])
            for economy in ECONOMIES[:3]
            for day in (*_MONTHS, date(2023, 5, 15))
        ],
    }


def _random_value(rng: Random, series_id: str) -> float:
    return rng.choice(
        _VALUES_BY_CODE.get(series_id.partition(".")[2], (-1.0, 0.0, 1.0, 2.5))
    )


def _random_value_text(rng: Random, series_id: str) -> str:
    if rng.random() < 0.3:
        return rng.choice(_INVALID_NUMBER_STRINGS)
    return rng.choice(_NUMBER_FORMATS).format(_random_value(rng, series_id))


def _generate_fact_rows(rng: Random) -> list[tuple]:
    def sample_value(series_id: str) -> float | None:
        return rng.choices(
            (_random_value(rng, series_id), rng.choice(_NON_FINITE_VALUES), 9999.0),
            (94, 5, 1),
        )[0]

    return [
        (
            series_id,
            day,
            sample_value(series_id),
            rng.choice((True, False, False, None)),
            rng.choice(_VINTAGES),
        )
        for series_id in rng.sample(SERIES_IDS, 41)
        for day in sorted(
            {*_MONTHS, *(_AROUND_LEAP_DAY if series_id.endswith(_DAILY_CODES) else ())}
        )
        if rng.random() < 0.96 and (day.year < 2025 or len(series_id) % 2)
    ]


def _generate_raw_rows(rng: Random) -> list[tuple]:
    rows = []
    for series_id in rng.choices(SERIES_IDS, k=1500):
        raw_value = _random_value_text(rng, series_id) if rng.random() < 0.95 else None
        rows.append(
            (
                series_id,
                rng.choice(_RAW_OBSERVATION_DATES),
                raw_value,
                rng.choice(_VINTAGES),
                f"run-{rng.randrange(9)}",
            )
        )
    return rows + rng.sample(rows, 100)


def _generate_load_runs(rng: Random) -> list[tuple]:
    rows = []
    for run_number in range(2, 160):
        started_at = rng.choice(_VINTAGES) + timedelta(
            microseconds=rng.choice((-1, 0, 0, 1))
        )
        finished_at = rng.choice(
            (None, started_at, started_at + timedelta(seconds=rng.randrange(4000) / 8))
        )
        counts = (rng.choice((None, 0, 30)), rng.choice((None, 0, 170)))
        status = rng.choice(
            ("success", "success", "success", "failed", "running", "Success", None)
        )
        error = rng.choice((None, "", " two\nlines "))
        economy = rng.choice((*ECONOMIES, "ZZ"))
        rows.append(
            (
                f"run-{run_number}",
                economy,
                started_at,
                finished_at,
                *counts,
                status,
                error,
                rng.choice(_REGIMES),
            )
        )
    return rows


def _generate_observations_body(rng: Random, series_id: str) -> str:
    days = rng.choices(
        (*_RAW_OBSERVATION_DATES, *map(month, range(58, 67))), k=rng.randrange(9)
    )
    observations = [(day, _random_value_text(rng, series_id)) for day in days]
    if rng.random() < 0.1:
        observations.append(
            rng.choice(
                (
                    ("2025-02-30", "1"),
                    ("2025-2-3", "1"),
                    (month(60), 1.5),
                    (month(60), None),
                )
            )
        )
    return observations_body(*observations)


def _generate_metadata_body(rng: Random, series_id: str) -> str:
    body_series_id = (
        series_id if rng.random() < 0.9 else rng.choice((*SERIES_IDS, "NEW.SERIES"))
    )
    notes = rng.choice((None, "", 'With "quotes",\nline breaks and 数', "null", 5))
    return metadata_body(
        body_series_id, title=rng.choice(("a", "a", "A", "a ", "", None)), notes=notes
    )


def _generate_responses(rng: Random, generate_body) -> list[tuple]:
    rows = []
    for response_id, series_id in enumerate(rng.choices(SERIES_IDS, k=260)):
        full_body = generate_body(rng, series_id)
        body = rng.choices(
            (full_body, full_body[:-1], full_body + "}", "<html>", "", None),
            (50, 1, 1, 1, 1, 1),
        )[0]
        status = rng.choices((200, 299, 199, 300, 500, None), (50, 5, 1, 1, 1, 1))[0]
        week = rng.randrange(3)
        rows.append(
            (
                response_id,
                f"load-{week}-{len(series_id) % 3}",
                datetime(2025, 6, 16 + 7 * week),
                series_id,
                status,
                body,
            )
        )
    return rows + rng.sample(rows, 20)
