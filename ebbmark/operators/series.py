"""Per-series operators: latest values, rolling averages, year-over-year changes and monthly aggregates.

A series has at most one fact per date, so window partitions here do not grow with the size of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    max_by,
    when,
)

from ebbmark.functions.dates import month_number, month_start, prior_year_value
from ebbmark.functions.identifiers import extract_code, extract_economy, has_code
from ebbmark.functions.numbers import is_finite, percent_change
from ebbmark.operators.dimension import with_category, with_series_attributes
from ebbmark.operators.roles import is_mapped
from ebbmark.operators.skew.medians import exact_median
from ebbmark.session import repartition_by_row_count

ROLLING_PERIODS = (3, 6, 12)


def finite_facts(facts: DataFrame) -> DataFrame:
    """Select series ID, date and value, excluding null, NaN and infinite values."""
    return facts.where(is_finite()).select("series_id", "observation_date", "value")


def _finite_by_series(facts: DataFrame) -> DataFrame:
    """Repartition :func:`finite_facts` by series into partitions of bounded size."""
    # Counting the unfiltered facts only needs Parquet's row count metadata.
    return repartition_by_row_count(finite_facts(facts), facts.count(), "series_id")


def indicator_rows(df: DataFrame, *codes: str) -> DataFrame:
    """Filter to series matching ``codes`` and replace ``series_id`` with ``economy`` and ``code``."""
    other_cols = [
        name for name in df.columns if name not in ("series_id", "economy", "code")
    ]
    if is_mapped(df):
        return df.where(col("code").isin(*codes)).select("economy", "code", *other_cols)
    return df.where(has_code(*codes)).select(
        extract_economy().alias("economy"), extract_code().alias("code"), *other_cols
    )


def latest_values(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Return each series' latest finite value with its dimension attributes."""
    latest = (
        finite_facts(facts)
        .groupBy("series_id")
        .agg(
            F.max("observation_date").alias("observation_date"),
            max_by("value", "observation_date").alias("value"),
        )
    )
    return with_series_attributes(
        latest, dim, "title", "units", "frequency", "category"
    )


def rolling_averages(
    facts: DataFrame, dim: DataFrame, periods: Sequence[int] = ROLLING_PERIODS
) -> DataFrame:
    """Compute trailing means over row-based, not time-based, windows. A series' first rows use partial windows."""
    series_window = Window.partitionBy("series_id").orderBy("observation_date")
    means = {
        f"rolling_{period}p": avg("value").over(
            series_window.rowsBetween(1 - period, 0)
        )
        for period in periods
    }
    return with_series_attributes(
        _finite_by_series(facts).withColumns(means), dim, "title", "frequency"
    )


def year_over_year(facts: DataFrame) -> DataFrame:
    """Return finite facts that have a finite value exactly one calendar year earlier, with the percentage change."""
    with_prior = _finite_by_series(facts).withColumn(
        "value_prior_year", prior_year_value(["series_id"])
    )
    return with_prior.where("value_prior_year IS NOT NULL").withColumn(
        "yoy_pct_change", percent_change("value", "value_prior_year")
    )


def yoy_change(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Return :func:`year_over_year` with each series' dimension attributes."""
    return with_series_attributes(
        year_over_year(facts), dim, "title", "units", "frequency"
    )


def revision_leaderboard(facts: DataFrame) -> DataFrame:
    """Rank series by their number of revised facts; ties share a rank."""
    counts = (
        facts.where("is_revised")
        .groupBy("series_id")
        .agg(count("*").alias("revision_count"))
    )
    # Compute ranks from a histogram, whose size is bounded because no count can exceed the number of dates.
    higher_ranked_count = F.sum("count").over(
        Window.orderBy(desc("revision_count"))
    ) - col("count")
    ranks = (
        counts.groupBy("revision_count")
        .count()
        .select("revision_count", (higher_ranked_count + 1).alias("revision_rank"))
    )
    return counts.join(broadcast(ranks), "revision_count").select(
        "series_id", "revision_count", "revision_rank"
    )


def monthly_resample(facts: DataFrame) -> DataFrame:
    """Compute the count, mean, min, max and last value per series and month, omitting months without values."""
    return (
        finite_facts(facts)
        .groupBy("series_id", month_start().alias("month_start"))
        .agg(
            count("*").alias("observation_count"),
            avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            max_by("value", "observation_date").alias("last_value"),
        )
    )


def monthly_changes(facts: DataFrame) -> DataFrame:
    """Compute the month-over-month change in last value per series and ``month`` number, where both months exist."""
    series_window = Window.partitionBy("series_id").orderBy("observation_date")
    month = col("month")
    month_ends = (
        finite_facts(facts)
        .withColumn("month", month_number())
        .withColumn("next_month", lead("month").over(series_window))
        .where("NOT month <=> next_month")
    )
    change = when(
        lag(month).over(series_window) == month - 1,
        col("value") - lag("value").over(series_window),
    )
    return month_ends.select("series_id", "month", change.alias("change")).where(
        "change IS NOT NULL"
    )


def category_breadth(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Count the series rising or falling year over year per category and month, counting each series once."""
    per_series = (
        year_over_year(facts)
        .where("yoy_pct_change IS NOT NULL")
        .groupBy("series_id", month_start().alias("month_start"))
        .agg(max_by("yoy_pct_change", "observation_date").alias("change"))
    )
    category_stats = exact_median(
        with_category(per_series, dim),
        ["category", "month_start"],
        "change",
        "median_yoy",
        F.sum("count").alias("series_count"),
        expr("sum(IF(change > 0, count, 0)) AS rising"),
        expr("sum(IF(change < 0, count, 0)) AS falling"),
    )
    return category_stats.selectExpr(
        "category",
        "month_start",
        "series_count",
        "rising",
        "falling",
        "(rising - falling) / series_count AS breadth",
        "median_yoy",
    )
