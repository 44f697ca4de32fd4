"""Schema migrations, oldest first. Each is idempotent, so all of them run on every startup."""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql.types import StructType

from ebbmark.schemas import LOAD_RUNS

if TYPE_CHECKING:
    from ebbmark.warehouse.warehouse import Warehouse

_REGIME_COLUMN = LOAD_RUNS["macro_regime"]


def create_raw_log(warehouse: Warehouse) -> None:
    warehouse.raw.create()


def create_facts_dimension_and_run_log(warehouse: Warehouse) -> None:
    warehouse.facts.create()
    warehouse.dim.create()
    warehouse.runs.create(
        StructType([column for column in LOAD_RUNS if column != _REGIME_COLUMN])
    )


def add_regime_to_run_log(warehouse: Warehouse) -> None:
    warehouse.runs.add_column(_REGIME_COLUMN)


MIGRATIONS = (create_raw_log, create_facts_dimension_and_run_log, add_regime_to_run_log)
