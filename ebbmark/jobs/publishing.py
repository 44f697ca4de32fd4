"""Jobs that publish warehouse data to downstream consumers without modifying the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from ebbmark.operators import panels, runs
from ebbmark.warehouse.snapshots import Snapshot, SnapshotStore
from ebbmark.warehouse.warehouse import Warehouse

# Entity id column and write timestamp column for each table.
_ID_AND_TIME_COLUMNS = {
    "raw_observations": ("series_id", "vintage_date"),
    "fact_observations": ("series_id", "loaded_at"),
    "dim_series": ("series_id", "last_updated"),
    "load_runs": ("run_id", "started_at"),
}


def publish_snapshot(warehouse: Warehouse, snapshot_store: SnapshotStore) -> Snapshot:
    """Publish a consistent point-in-time snapshot of the four core tables."""
    return snapshot_store.publish(warehouse.state())


def describe_snapshot(snapshot: Snapshot) -> DataFrame:
    """Return the row count, distinct series or run count, and latest write time for each table in a snapshot."""
    summaries = (
        snapshot.table(name).select(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(id_col).alias("id_count"),
            F.max(timestamp_col).alias("newest_at"),
        )
        for name, (id_col, timestamp_col) in _ID_AND_TIME_COLUMNS.items()
    )
    return reduce(DataFrame.union, summaries)


def refresh_dashboard(warehouse: Warehouse, snapshot_store: SnapshotStore) -> Snapshot:
    """Publish the banner and all panels as one snapshot, computed from the same warehouse state."""
    state = warehouse.state()
    facts = state["fact_observations"]
    dim = state["dim_series"]
    run_log = state["load_runs"]
    indicators = warehouse.indicators(facts)
    return snapshot_store.publish(
        {
            "regime_banner": panels.regime_banner(indicators, run_log),
            "recent_recession_signals": panels.recent_recession_signals(indicators),
            "latest_values_by_category": panels.latest_values_by_category(facts, dim),
            "yield_spread_chart": panels.yield_spread_chart(indicators),
            "regime_history": runs.regime_history(run_log),
            "run_history": runs.run_history(run_log),
        }
    )
