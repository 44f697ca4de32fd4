"""Query plans for the warehouse views and the dashboard panels derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbmark.operators import panels, regimes, series, signals
from ebbmark.sources.data_folder import DataFolder


def latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each series, joined with its metadata."""
    data = DataFolder(spark, data_dir)
    return series.latest_values(data.facts, data.dim)


def rolling_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling averages over the last 3, 6 and 12 observations of each series."""
    data = DataFolder(spark, data_dir)
    return series.rolling_averages(data.facts, data.dim)


def yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observation's percent change from the same date one year earlier."""
    data = DataFolder(spark, data_dir)
    return series.yoy_change(data.facts, data.dim)


def yield_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long rate, short rate, published spread and inversion flag per economy and date."""
    return signals.yield_curve(DataFolder(spark, data_dir).facts)


def recession_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three recession signals and the risk level on each economy's spread observation dates."""
    return signals.recession_signals(DataFolder(spark, data_dir).facts)


def macro_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score five indicators per economy and classify the regime from their sum."""
    return regimes.macro_composite(DataFolder(spark, data_dir).facts)


def revision_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank series by their number of revised observations."""
    return series.revision_leaderboard(DataFolder(spark, data_dir).facts)


def signals_on_all_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recession signals for every date in any of the three input series, including weekends."""
    return signals.signals_on_all_dates(DataFolder(spark, data_dir).facts)


def recent_recession_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 24 rows of recession signals for each economy."""
    return panels.recent_recession_signals(DataFolder(spark, data_dir).facts)


def current_risk_and_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current recession risk and yield curve inversion status for each economy."""
    return panels.current_risk_and_curve(DataFolder(spark, data_dir).facts)


def latest_values_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all latest values for the overview panel, numbered in category and title order."""
    data = DataFolder(spark, data_dir)
    return panels.latest_values_by_category(data.facts, data.dim)


def yield_spread_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spread chart points for each economy's last 500 yield curve dates, oldest first."""
    return panels.yield_spread_chart(DataFolder(spark, data_dir).facts)


def inflation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 12 year-over-year inflation readings for each economy."""
    return panels.inflation_trend(DataFolder(spark, data_dir).facts)
