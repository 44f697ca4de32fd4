"""Helpers for series ids, which have the format ``ECONOMY.CODE`` and are compared by exact string match."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Series codes used to compute the signals and the composite score.
RATE_10Y = "RATE10Y"
RATE_2Y = "RATE2Y"
SPREAD = "SPREAD"
CLAIMS = "CLAIMS"
UNEMPLOYMENT = "UNEMP"
CPI = "CPI"
LEADING_INDEX = "LEAD"
RECESSION_PROB = "RECPROB"
OUTPUT = "OUTPUT"

_CODE = "substr(series_id, nullif(instr(series_id, '.'), 0) + 1)"


def extract_economy() -> Column:
    """Return the part of ``series_id`` before the first dot, or the whole id if it has no dot."""
    return expr("substring_index(series_id, '.', 1)")


def extract_code() -> Column:
    """Return the part of ``series_id`` after the first dot, or null if it has no dot."""
    return expr(_CODE)


def has_code(*codes: str) -> Column:
    """Check whether ``series_id`` has one of ``codes``. The redundant suffix filter enables Parquet data skipping."""
    suffix_filter = " OR ".join(f"endswith(series_id, '.{code}')" for code in codes)
    quoted_codes = ", ".join(f"'{code}'" for code in codes)
    return expr(f"({suffix_filter}) AND {_CODE} IN ({quoted_codes})")
