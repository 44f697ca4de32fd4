"""Replay, audit and revision analysis queries over the raw log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ebbmark.jobs import rebuild
from ebbmark.operators import real_time, vintages
from ebbmark.plans.workspace import read_facts, create_shallow_clone
from ebbmark.sources.data_folder import DataFolder

AS_OF = datetime(2025, 3, 1)


def fact_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and write the fact table using only the raw log."""
    warehouse = create_shallow_clone(DataFolder(spark, data_dir), "raw_observations")
    rebuild.rebuild_facts(warehouse)
    return read_facts(warehouse)


def facts_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = AS_OF
) -> DataFrame:
    """Return point-in-time facts from the raw log as of ``moment``."""
    return vintages.facts_as_of(DataFolder(spark, data_dir).raw, moment)


def fact_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the stored facts forward by applying raw log rows received since they were written."""
    warehouse = create_shallow_clone(
        DataFolder(spark, data_dir), "raw_observations", "fact_observations"
    )
    rebuild.recover_facts(warehouse)
    return read_facts(warehouse)


def raw_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all mismatches between the stored facts and the raw log."""
    data = DataFolder(spark, data_dir)
    return vintages.reconcile(data.facts, data.raw)


def revision_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every source revision with its old and new values and their vintages."""
    return vintages.revision_events(DataFolder(spark, data_dir).raw)


def vintage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw log into validity intervals and write the result."""
    return rebuild.compact_vintages(
        create_shallow_clone(DataFolder(spark, data_dir), "raw_observations")
    )


def revision_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size and direction of revisions to initial values for each series."""
    return vintages.revision_size_profile(DataFolder(spark, data_dir).raw)


def revision_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each series' revisions fall behind its high-water mark, to size the backfill window."""
    return vintages.revision_reach(DataFolder(spark, data_dir).raw)


def release_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise release lags per series, for setting freshness thresholds and fetch schedules."""
    return vintages.release_lags(DataFolder(spark, data_dir).raw)


def withdrawn_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations that the source has withdrawn but that loads silently retain."""
    return vintages.withdrawn_observations(DataFolder(spark, data_dir).raw)


def regime_as_known_at_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point-in-time regime for each successful run, using only data logged by then."""
    data = DataFolder(spark, data_dir)
    return real_time.regimes_as_known_at_runs(data.raw, data.runs)
