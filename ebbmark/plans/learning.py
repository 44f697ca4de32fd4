"""Queries that train models on the input tables. Fitted models are saved in the shared scratch directory."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ebbmark.models import (
    activity_factor,
    forecast,
    hidden_regimes,
    nowcast,
    peer_groups,
    recession,
    revision_risk,
)
from ebbmark.plans.workspace import create_temp_snapshot_store
from ebbmark.session import new_scratch_path
from ebbmark.sources.data_folder import DataFolder

# Train/test split cutoffs: data on or after these dates is held out for testing.
RECESSION_TEST_FROM = date(2024, 1, 1)
REVISION_TEST_FROM = datetime(2025, 3, 1)


def common_activity_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each monthly series' loading on its economy's activity factor."""
    data = DataFolder(spark, data_dir)
    return activity_factor.common_activity_factor(data.facts, data.dim)


def activity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each economy's monthly activity factor, a single index summarising all its monthly series."""
    data = DataFolder(spark, data_dir)
    return activity_factor.activity_index(data.facts, data.dim)


def recession_probability_model(
    spark: SparkSession, data_dir: str, test_from: date = RECESSION_TEST_FROM
) -> DataFrame:
    """Predict the six-month-ahead recession probability for each economy and month."""
    data = DataFolder(spark, data_dir)
    return recession.train_and_score(
        data.facts, data.labels, test_from, new_scratch_path(spark, "recession-model")
    )


def series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last six observations of each monthly series, holding them out of training."""
    data = DataFolder(spark, data_dir)
    return forecast.forecast_and_report(data.facts, data.dim)


def series_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next six observations of each monthly series."""
    data = DataFolder(spark, data_dir)
    return forecast.forecast_series(data.facts, data.dim)


def economy_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster economies into four peer groups by unemployment, inflation and interest rates, and write the centres."""
    data = DataFolder(spark, data_dir)
    clustered_df = peer_groups.cluster_economies(data.facts)
    create_temp_snapshot_store(data, "peer-groups").publish(
        {"cluster_centres": peer_groups.cluster_centres(clustered_df)}
    )
    return clustered_df


def revision_risk_model(
    spark: SparkSession, data_dir: str, test_from: datetime = REVISION_TEST_FROM
) -> DataFrame:
    """Predict the probability that the initial value is revised, for each observation with at least two versions."""
    data = DataFolder(spark, data_dir)
    return revision_risk.train_and_score(
        data.raw,
        data.dim,
        test_from,
        create_temp_snapshot_store(data, "revision-model"),
    )


def hidden_regime_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-regime model to the indicators and return monthly regime probabilities.

    Also writes the model's transition probabilities.
    """
    data = DataFolder(spark, data_dir)
    model, probabilities_df = hidden_regimes.fit_regime_model(data.facts)
    create_temp_snapshot_store(data, "regime-model").publish(
        {"regimes": model.as_table(spark)}
    )
    return probabilities_df


def mixed_frequency_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast each economy's current-quarter output at every vintage from the higher-frequency data available then."""
    data = DataFolder(spark, data_dir)
    return nowcast.nowcast_output(data.raw, data.dim)


def nowcast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate early- and late-quarter nowcasts against the subsequently published output."""
    return nowcast.nowcast_accuracy(
        mixed_frequency_nowcast(spark, data_dir), DataFolder(spark, data_dir).raw
    )


def nowcast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nowcast accuracy over all vintages, including the archive, using point-in-time data."""
    data = DataFolder(spark, data_dir)
    return nowcast.nowcast_accuracy(
        nowcast.nowcast_output(data.all_vintages, data.dim), data.all_vintages
    )
