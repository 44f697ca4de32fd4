"""Jobs that derive tables from the raw log without fetching data or modifying the log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ebbmark.operators.facts import recovery_merge_rules
from ebbmark.operators.vintages import latest_versions, replay_facts, vintage_intervals
from ebbmark.session import staging
from ebbmark.warehouse import specs
from ebbmark.warehouse.warehouse import Warehouse


def rebuild_facts(warehouse: Warehouse) -> None:
    """Overwrite the fact table with a full replay of the raw log."""
    # Stage the replay because it is expensive and laying out the files reads the rows twice.
    with staging(warehouse.spark) as stage:
        warehouse.facts.replace(stage(replay_facts(warehouse.raw.read())))


def recover_facts(warehouse: Warehouse) -> None:
    """Roll the fact table forward to match the raw log after a restore or an interrupted run."""
    warehouse.facts.merge(latest_versions(warehouse.raw.read()), recovery_merge_rules())


def compact_vintages(warehouse: Warehouse) -> DataFrame:
    """Compact the raw log into a table of validity intervals for point-in-time lookups, and return that table."""
    intervals = warehouse.table(specs.VINTAGE_INTERVALS)
    intervals.replace(vintage_intervals(warehouse.raw.read()))
    return intervals.read()
