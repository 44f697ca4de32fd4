"""Query plans for bootstrapping, publishing and querying a warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ebbmark.jobs import publishing
from ebbmark.plans.workspace import create_temp_snapshot_store, create_shallow_clone
from ebbmark.session import run_concurrently
from ebbmark.sources.data_folder import DataFolder
from ebbmark.warehouse.views import TABLES, SessionViews, run_read_only_sql

CATEGORY_MOMENTUM = """
SELECT coalesce(latest.category, '(none)') AS category,
       count(*) AS series_count,
       max(latest.observation_date) AS newest_date,
       count(yoy.yoy_pct_change) AS with_yoy,
       count(CASE WHEN yoy.yoy_pct_change > 0 THEN 1 END) AS rising
FROM latest_values AS latest
LEFT JOIN yoy_change AS yoy
  ON yoy.series_id = latest.series_id AND yoy.observation_date = latest.observation_date
GROUP BY 1
"""


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap and load a warehouse, bootstrap it again, and return the row count of each table and view."""
    data = DataFolder(spark, data_dir)
    warehouse = create_shallow_clone(data)
    warehouse.bootstrap()
    run_concurrently(
        spark,
        *(
            partial(table.append, data.table(name))
            for name, table in warehouse.core_tables.items()
        ),
    )
    warehouse.bootstrap()
    return warehouse.inventory()


def warehouse_snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four tables as one snapshot, then read back and summarize the latest complete snapshot."""
    data = DataFolder(spark, data_dir)
    snapshot_store = create_temp_snapshot_store(data, "snapshots")
    publishing.publish_snapshot(create_shallow_clone(data, *TABLES), snapshot_store)
    return publishing.describe_snapshot(snapshot_store.newest())


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard panels from a consistent warehouse state and return each economy's regime banner."""
    data = DataFolder(spark, data_dir)
    warehouse = create_shallow_clone(
        data, "fact_observations", "dim_series", "load_runs"
    )
    return publishing.refresh_dashboard(
        warehouse, create_temp_snapshot_store(data, "dashboard")
    ).table("regime_banner")


def adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = CATEGORY_MOMENTUM
) -> DataFrame:
    """Run a read-only SQL query on the tables and views. The default query counts rising series per category."""
    data = DataFolder(spark, data_dir)
    SessionViews().define({name: data.table(name) for name in TABLES})
    return run_read_only_sql(spark, statement)
