"""Yield curve and the three recession warning flags for each economy.

Window partitions here cover the dates of at most three series, however many series an economy has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    expr,
    greatest,
    lag,
    last,
    max_by,
    struct,
    when,
)

from ebbmark.functions.dates import month_number
from ebbmark.functions.identifiers import (
    CLAIMS,
    RATE_2Y,
    RATE_10Y,
    SPREAD,
    UNEMPLOYMENT,
)
from ebbmark.functions.numbers import finite_or_null
from ebbmark.functions.scoring import flag, classify_risk_level
from ebbmark.operators.series import finite_facts, indicator_rows
from ebbmark.session import repartition_by_row_count

# Unemployment is compared with its value 3 readings earlier; claims with 1.15 times their 52-reading rolling mean.
UNEMPLOYMENT_LOOKBACK = 3
CLAIMS_READINGS = 52
CLAIMS_MARGIN = 1.15

_LABOUR_CODES = {"unemployment_rising": UNEMPLOYMENT, "claims_elevated": CLAIMS}
WARNINGS = ("yield_curve_inverted", *_LABOUR_CODES)
_CURVE_CODES = {"rate_10y": RATE_10Y, "rate_2y": RATE_2Y, "spread": SPREAD}
_ECONOMY_DATE_KEY = ["economy", "observation_date"]


def _pivot_by_code(value: Column, code_by_column: dict[str, str]) -> list[Column]:
    """Build aggregates that pivot ``value`` into one column per code, using a single scan instead of a self-join."""
    return [
        F.max(when(col("code") == code, value)).alias(name)
        for name, code in code_by_column.items()
    ]


def yield_curve(facts: DataFrame) -> DataFrame:
    """Return both rates and the published spread for dates where all three have a row, even if its value is null."""
    # Repartition first: the three series rarely share a file, so partial aggregation would buffer all rows and merge few.
    pivoted = (
        repartition_by_row_count(
            indicator_rows(facts, *_CURVE_CODES.values()), facts.count(), "economy"
        )
        .groupBy(_ECONOMY_DATE_KEY)
        .agg(
            count("*").alias("present"), *_pivot_by_code(finite_or_null(), _CURVE_CODES)
        )
    )
    return (
        pivoted.where(col("present") == len(_CURVE_CODES))
        .drop("present")
        .withColumn("inverted", col("spread") < 0)
    )


def spread_inconsistencies(facts: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Return dates where the published spread differs from ``rate_10y - rate_2y`` by more than ``tolerance``."""
    with_discrepancy = (
        yield_curve(facts)
        .drop("inverted")
        .withColumn("discrepancy", expr("(rate_10y - rate_2y) - spread"))
    )
    return with_discrepancy.where(F.abs("discrepancy") > tolerance)


def curve_warnings(facts: DataFrame) -> DataFrame:
    """Return each economy's spread dates, flagged where the spread is negative."""
    return indicator_rows(facts, SPREAD).select(
        *_ECONOMY_DATE_KEY, flag(finite_or_null() < 0).alias("yield_curve_inverted")
    )


def _labour_warnings(facts: DataFrame) -> DataFrame:
    """Compute the unemployment and claims flags for every date in either series; null where a series has no row."""
    value = col("value")
    series_window = Window.partitionBy("economy", "code").orderBy("observation_date")
    threshold = when(
        col("code") == UNEMPLOYMENT,
        lag(value, UNEMPLOYMENT_LOOKBACK).over(series_window),
    ).otherwise(
        avg(value).over(series_window.rowsBetween(1 - CLAIMS_READINGS, 0))
        * CLAIMS_MARGIN
    )
    # Repartition by economy so that the window and the pivot share one shuffle.
    return (
        indicator_rows(facts, *_LABOUR_CODES.values())
        .withColumn("value", finite_or_null())
        .repartition("economy")
        .withColumn("warning", flag(value > threshold))
        .groupBy(_ECONOMY_DATE_KEY)
        .agg(*_pivot_by_code(col("warning"), _LABOUR_CODES))
    )


def _with_signal_score(warnings: DataFrame) -> DataFrame:
    score = expr(" + ".join(f"coalesce({name}, 0)" for name in WARNINGS))
    return warnings.withColumn("signal_score", score).withColumn(
        "risk_level", classify_risk_level()
    )


def signals_on_spread_dates(spread_dates: DataFrame, facts: DataFrame) -> DataFrame:
    """Add the two labour flags, the signal score and the risk level to rows from :func:`curve_warnings`.

    Only the few rows with a labour flag set are joined, so the daily spreads never pass through a window.
    """
    active_warnings = _labour_warnings(facts).where(greatest(*_LABOUR_CODES) == 1)
    return _with_signal_score(
        spread_dates.join(active_warnings, _ECONOMY_DATE_KEY, "left").fillna(
            0, list(_LABOUR_CODES)
        )
    )


def recession_signals(facts: DataFrame) -> DataFrame:
    """Return the warnings for each spread date. Unemployment and claims count only on an exact date match."""
    return signals_on_spread_dates(curve_warnings(facts), facts)


def signals_on_all_dates(facts: DataFrame) -> DataFrame:
    """Return the warnings for every date in any of the three series, including weekend and holiday readings."""
    return _with_signal_score(
        curve_warnings(facts).join(_labour_warnings(facts), _ECONOMY_DATE_KEY, "full")
    )


def signals_last_known(facts: DataFrame) -> DataFrame:
    """Return the warnings for each spread date, forward-filling the unemployment and claims flags."""
    valid_facts = finite_facts(facts)
    # Nulls sort first, so labour readings precede the spread on the same date.
    economy_window = Window.partitionBy("economy").orderBy(
        "observation_date", "yield_curve_inverted"
    )

    def forward_fill(value: Column) -> Column:
        return last(value, ignorenulls=True).over(
            economy_window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def get_last_reading_date(warning_col: str) -> Column:
        return forward_fill(when(col(warning_col).isNotNull(), col("observation_date")))

    readings = curve_warnings(valid_facts).unionByName(
        _labour_warnings(valid_facts), allowMissingColumns=True
    )
    forward_filled = readings.select(
        *_ECONOMY_DATE_KEY,
        get_last_reading_date("unemployment_rising").alias("unemployment_date"),
        get_last_reading_date("claims_elevated").alias("claims_date"),
        "yield_curve_inverted",
        *(
            forward_fill(col(warning_col)).alias(warning_col)
            for warning_col in _LABOUR_CODES
        ),
    )
    return _with_signal_score(
        forward_filled.where("yield_curve_inverted IS NOT NULL").fillna(
            0, list(_LABOUR_CODES)
        )
    )


def inversion_episodes(facts: DataFrame) -> DataFrame:
    """Return each episode of consecutive negative spreads with its length and depth. Missing dates don't split one."""
    economy_window = Window.partitionBy("economy")
    cumulative_window = economy_window.orderBy("observation_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    spreads = indicator_rows(finite_facts(facts), SPREAD).withColumns(
        {
            # Gaps and islands: the running count of non-negative spreads is constant within an inversion.
            "episode": count_if(col("value") >= 0).over(cumulative_window),
            "is_latest": col("observation_date")
            == F.max("observation_date").over(economy_window),
        }
    )
    return (
        spreads.where("value < 0")
        .groupBy("economy", "episode")
        .agg(
            F.min("observation_date").alias("start_date"),
            F.max("observation_date").alias("end_date"),
            count("*").alias("observation_count"),
            F.min("value").alias("deepest_spread"),
            F.min(struct("value", "observation_date")).observation_date.alias(
                "deepest_date"
            ),
            F.max("is_latest").alias("ongoing"),
        )
        .drop("episode")
    )


def signal_backtest(
    facts: DataFrame, labels: DataFrame, horizon_months: int = 12
) -> DataFrame:
    """Compute how often a recession followed each month-end risk level, using only fully labelled horizons."""
    month = month_number().alias("month")
    risk_levels = (
        signals_last_known(facts)
        .groupBy("economy", month)
        .agg(max_by("risk_level", "observation_date").alias("risk_level"))
    )
    monthly_labels = labels.where(dayofmonth("label_month") == 1).select(
        "economy", month_number("label_month").alias("month"), "in_recession"
    )
    horizon_window = (
        Window.partitionBy("economy").orderBy("month").rangeBetween(1, horizon_months)
    )
    cases = (
        risk_levels.unionByName(monthly_labels, allowMissingColumns=True)
        .withColumns(
            {
                "decided": count("in_recession").over(horizon_window),
                "hit": F.max("in_recession").over(horizon_window),
            }
        )
        .where(col("risk_level").isNotNull() & (col("decided") == horizon_months))
    )
    totals = cases.groupBy("risk_level").agg(
        count("*").alias("case_count"),
        count_if("hit").alias("hit_count"),
        count_distinct("economy").alias("economy_count"),
    )
    return totals.withColumn("hit_rate", col("hit_count") / col("case_count"))
