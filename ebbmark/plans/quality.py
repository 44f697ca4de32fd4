"""Data quality checks and volume monitors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ebbmark.jobs import monitoring
from ebbmark.operators import quality, signals, sketches
from ebbmark.plans.workspace import create_shallow_clone
from ebbmark.sources.data_folder import DataFolder

# Default as-of date for the checks, which run relative to the date the data was exported.
EXPORT_DAY = date(2024, 12, 15)


def qa_report(
    spark: SparkSession, data_dir: str, today: date = EXPORT_DAY
) -> DataFrame:
    """Run the four post-load checks for each economy and log failures as warnings."""
    data = DataFolder(spark, data_dir)
    return monitoring.check_quality(
        create_shallow_clone(data), quality.series_totals(data.facts, today)
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag series that are missing from the catalog, dimension or fact table, or have mismatched categories."""
    data = DataFolder(spark, data_dir)
    return quality.catalog_coverage(data.catalog, data.dim, data.facts)


def mistyped_catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog entries that load no data because of a typo, and suggest the likely series ID."""
    data = DataFolder(spark, data_dir)
    return quality.mistyped_ids(data.catalog, data.dim)


def series_freshness(
    spark: SparkSession, data_dir: str, today: date = EXPORT_DAY
) -> DataFrame:
    """Check whether each series is stale, using a threshold based on its frequency."""
    data = DataFolder(spark, data_dir)
    return quality.series_freshness(data.facts, data.dim, today)


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each series, which silently distort row-based moving averages and lags."""
    data = DataFolder(spark, data_dir)
    return quality.calendar_gaps(data.facts, data.dim)


def spread_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates where the published spread does not match the 10-year rate minus the 2-year rate."""
    return signals.spread_inconsistencies(DataFolder(spark, data_dir).facts)


def value_jump_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outlier changes between consecutive values, such as those caused by misplaced decimal points."""
    return quality.value_jump_outliers(DataFolder(spark, data_dir).facts)


def raw_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw log by series, showing rows dropped by cleaning and how often dates were refetched."""
    return quality.raw_value_profile(DataFolder(spark, data_dir).raw)


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (series, date) pairs within a run, which would violate the fact table's unique key."""
    return quality.find_duplicate_keys(DataFolder(spark, data_dir).raw)


def approx_distinct_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct series and observations loaded each month."""
    return sketches.approx_distinct_counts(DataFolder(spark, data_dir).raw)


def approx_yoy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of year-over-year changes by category and year, as a baseline for new observations."""
    data = DataFolder(spark, data_dir)
    return sketches.yoy_quantiles(data.facts, data.dim)


def approx_heavy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter series that dominate the raw log because of repeated backfills."""
    return sketches.find_heavy_hitters(DataFolder(spark, data_dir).raw)
