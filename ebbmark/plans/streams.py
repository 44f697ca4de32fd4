"""Streaming jobs that replay the data folder's tables in micro-batches. Each returns its target table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbmark.plans.workspace import read_facts, create_shallow_clone
from ebbmark.schemas import SCHEMAS_BY_TABLE
from ebbmark.sources.data_folder import DataFolder
from ebbmark.streaming import raw_log, responses, tables
from ebbmark.streaming.runner import replay_archive


def _stream(data: DataFolder, table: str) -> DataFrame:
    return replay_archive(data.spark, data.path(table), SCHEMAS_BY_TABLE[table])


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the responses into an empty raw log with exactly-once semantics and return the log."""
    data = DataFolder(spark, data_dir)
    warehouse = create_shallow_clone(data)
    responses.start_landing_ingest(
        _stream(data, "observation_responses"), warehouse
    ).awaitTermination()
    return warehouse.raw.read().select(
        "response_id",
        "array_index",
        "series_id",
        "observation_date",
        "value",
        "vintage_date",
        "run_id",
    )


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed responses into the fact table. The result matches a batch backfill."""
    data = DataFolder(spark, data_dir)
    warehouse = create_shallow_clone(data, "fact_observations")
    responses.start_fact_upsert(
        _stream(data, "observation_responses"), data.catalog, warehouse
    ).awaitTermination()
    return read_facts(warehouse)


def stream_revision_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish revision events from the raw log stream, correcting them for late-arriving rows."""
    data = DataFolder(spark, data_dir)
    warehouse = create_shallow_clone(data)
    raw_log.start_revision_events(
        _stream(data, "raw_observations"), warehouse
    ).awaitTermination()
    return warehouse.table(tables.REVISION_EVENTS).read()


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest value of each series from the raw log stream."""
    data = DataFolder(spark, data_dir)
    warehouse = create_shallow_clone(data, "dim_series")
    raw_log.start_latest_values(
        _stream(data, "raw_observations"), warehouse
    ).awaitTermination()
    return warehouse.table(tables.LIVE_LATEST_VALUES).read()


def stream_macro_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each economy's current regime from the raw log stream and alert on every change."""
    data = DataFolder(spark, data_dir)
    warehouse = create_shallow_clone(data)
    raw_log.start_macro_regime(
        _stream(data, "raw_observations"), warehouse
    ).awaitTermination()
    return warehouse.table(tables.LIVE_REGIMES).read()


def stream_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ingestion volume and quality metrics by economy and day from the raw log stream."""
    data = DataFolder(spark, data_dir)
    warehouse = create_shallow_clone(data)
    raw_log.start_daily_volume(
        _stream(data, "raw_observations"), warehouse
    ).awaitTermination()
    return warehouse.table(tables.DAILY_VOLUME).read()
