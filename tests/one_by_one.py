"""Row-by-row reference implementation used to verify the set-based load."""

import json
import math
import re
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

from ebbmark.schemas import FACT_OBSERVATIONS
from tests.builders import to_arrow


def _parse_observations(response: dict) -> list[tuple[date, str]]:
    """Return (date, raw value) pairs, or an empty list if the request failed or any observation is malformed."""
    try:
        items = [
            (item["date"], item["value"])
            for item in json.loads(response["body"])["observations"]
        ]
        is_valid = all(
            str(date.fromisoformat(raw_date)) == raw_date and isinstance(raw_value, str)
            for raw_date, raw_value in items
        )
    except (KeyError, TypeError, ValueError):
        return []
    is_accepted = is_valid and response["http_status"] in range(200, 300)
    return (
        [(date.fromisoformat(raw_date), raw_value) for raw_date, raw_value in items]
        if is_accepted
        else []
    )


def _parse_number(text: str) -> float | None:
    try:
        return (
            float(text)
            if re.fullmatch("[-+0-9.eE ]+", text) and math.isfinite(float(text))
            else None
        )
    except ValueError:
        return None


def compute_expected_facts(data_dir: str, backfill: bool) -> pa.Table:
    def read_rows(table: str) -> list[dict]:
        return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()

    facts_by_series: dict[str, dict[date, tuple]] = {}
    for fact in read_rows("fact_observations"):
        series = facts_by_series.setdefault(fact["series_id"], {})
        series[fact["observation_date"]] = (
            fact["value"],
            fact["is_revised"],
            fact["loaded_at"],
        )

    catalog_ids = {entry["series_id"] for entry in read_rows("series_catalog")}
    unique_responses = {
        (row["requested_at"], row["response_id"]): row
        for row in read_rows("observation_responses")
    }
    for (requested_at, _), response in sorted(unique_responses.items()):
        if response["series_id"] not in catalog_ids:
            continue
        series = facts_by_series.setdefault(response["series_id"], {})
        watermark = date.min if backfill else max(series, default=date.min)
        seen_dates = set()
        for observation_date, raw_value in _parse_observations(response):
            value = _parse_number(raw_value)
            if (
                observation_date >= watermark
                and value is not None
                and observation_date not in seen_dates
            ):
                seen_dates.add(observation_date)
                previous_value, was_revised, _ = series.get(
                    observation_date, (value, False, None)
                )
                series[observation_date] = (
                    value,
                    was_revised if value == previous_value else True,
                    requested_at,
                )

    facts = [
        (series_id, observation_date, *fact)
        for series_id, series in facts_by_series.items()
        for observation_date, fact in series.items()
    ]
    return to_arrow(FACT_OBSERVATIONS, facts)
