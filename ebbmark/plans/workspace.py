"""Temporary warehouses for query plans that write data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ebbmark.schemas import FACT_OBSERVATIONS
from ebbmark.session import new_scratch_path
from ebbmark.sources.data_folder import DataFolder
from ebbmark.warehouse.snapshots import SnapshotStore
from ebbmark.warehouse.warehouse import Warehouse


def create_shallow_clone(data: DataFolder, *table_names: str) -> Warehouse:
    """Create a warehouse seeded with the named tables. Source files are referenced, never copied or modified."""
    warehouse = Warehouse(data.spark, new_scratch_path(data.spark, "warehouse"))
    for name in table_names:
        warehouse.core_tables[name].restore(data.path(name))
    return warehouse


def create_temp_snapshot_store(data: DataFolder, prefix: str) -> SnapshotStore:
    return SnapshotStore(data.spark, new_scratch_path(data.spark, prefix))


def read_facts(warehouse: Warehouse) -> DataFrame:
    """Read the fact table without the lineage column that identifies each row's source response."""
    return warehouse.facts.read().select(*FACT_OBSERVATIONS.names)
