"""Operational reports based on the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbmark.jobs import monitoring
from ebbmark.operators import runs
from ebbmark.operators.regimes import current_regimes
from ebbmark.plans.workspace import create_shallow_clone
from ebbmark.sources.data_folder import DataFolder


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return the ten most recently started runs."""
    return monitoring.print_status(DataFolder(spark, data_dir).runs)


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each economy's ten most recently started runs."""
    return runs.run_history(DataFolder(spark, data_dir).runs)


def regime_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each economy's 20 most recent runs that recorded a regime."""
    return runs.regime_history(DataFolder(spark, data_dir).runs)


def regime_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regime changes between consecutive successful runs for each economy."""
    return runs.regime_changes(DataFolder(spark, data_dir).runs)


def regime_change_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each economy whose current regime differs from the one recorded by its last successful run."""
    data = DataFolder(spark, data_dir)
    changes_df = runs.regime_shifts(current_regimes(data.facts), data.runs)
    return monitoring.flag_regime_changes(create_shallow_clone(data), changes_df)


def run_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile logged row counts with the raw log to detect duplicate appends and interrupted or unlogged runs."""
    data = DataFolder(spark, data_dir)
    return runs.run_row_audit(data.runs, data.raw)


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise weekly load health by economy, including missed weeks, last success and median duration."""
    return runs.run_health(DataFolder(spark, data_dir).runs)
