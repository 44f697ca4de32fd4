"""Date arithmetic that is independent of the session time zone."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    expr,
    floor,
    least,
    lit,
    pmod,
    to_date,
    trunc,
    unix_date,
)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal in UTC. A naive ``timestamp`` is assumed to be UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC time as a literal, so a retried task writes the same value."""
    return timestamp_literal(datetime.now(UTC))


def month_start(date_col: str = "observation_date") -> Column:
    return trunc(to_date(date_col), "month")


def month_number(date_col: str = "observation_date") -> Column:
    """Return a consecutive month index, counted from January 1970."""
    return expr(f"(year({date_col}) - 1970) * 12 + month({date_col}) - 1")


def month_from_number(month_index: Column | str) -> Column:
    """Convert a :func:`month_number` index to the first day of that month."""
    return add_months(lit("1970-01-01").cast("date"), month_index)


def week_number(date_col: str) -> Column:
    """Return a Monday-to-Sunday week index, counted from the week containing 1 January 1970 (a Thursday)."""
    return floor((unix_date(to_date(date_col)) + 3) / 7)


def weekdays_between(start_col: str, end_col: str) -> Column:
    """Count the weekdays (Monday to Friday) between two dates, excluding both endpoints."""

    def count_weekdays_before(day: Column) -> Column:
        days_since_monday = unix_date(day) + 3
        return floor(days_since_monday / 7) * 5 + least(
            pmod(days_since_monday, lit(7)), lit(5)
        )

    return count_weekdays_before(col(end_col)) - count_weekdays_before(
        date_add(start_col, 1)
    )


def prior_year_value(partition_cols: Sequence[str]) -> Column:
    """Return the series' ``value`` exactly one calendar year earlier; 29 February maps to 28 February.

    A single-point range frame needs one shuffle, whereas a self-join would need two.
    """
    return expr(
        f"max(value) OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY observation_date"
        " RANGE BETWEEN INTERVAL 1 YEAR PRECEDING AND INTERVAL 1 YEAR PRECEDING)"
    )
