"""The warehouse: four core tables, six views over them, and the auxiliary tables that record load results."""

from __future__ import annotations

import threading
from collections.abc import Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from ebbmark.operators.roles import with_roles
from ebbmark.sources.files import Folder
from ebbmark.warehouse import specs, views
from ebbmark.warehouse.fact_table import FactTable
from ebbmark.warehouse.migrations import MIGRATIONS
from ebbmark.warehouse.table import Table, TableSpec

DEFAULT_BUCKETS = 4

# Maps each session to the warehouse that backs its temporary views.
_REGISTERED_WAREHOUSES: dict[SparkSession, Warehouse] = {}


class Warehouse:
    """The tables under ``root``, which must be accessible to all executors. Opening a warehouse writes nothing.

    Large tables are hash-partitioned by series into ``buckets`` buckets, so that a small change rewrites little data.
    Use about one bucket per gigabyte of facts per year. A table's bucket count is fixed at creation.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self._location = Folder(spark, self.root).path
        self._buckets = buckets
        self._views = views.SessionViews()
        self._frames: dict[str, tuple[int, DataFrame]] = {}
        self._view_lock = threading.Lock()
        self.raw = self.table(specs.RAW)
        self.facts = self.table(specs.FACTS)
        self.dim = self.table(specs.DIM)
        self.runs = self.table(specs.RUNS)
        self.roles = self.table(specs.ROLES)
        self.receipts = self.table(specs.RECEIPTS)
        self.quarantine = self.table(specs.QUARANTINE)
        self.qa_results = self.table(specs.QA_RESULTS)
        self.run_regimes = self.table(specs.RUN_REGIMES)
        self.regime_flags = self.table(specs.REGIME_FLAGS)

    def table(self, spec: TableSpec) -> Table:
        """Return this warehouse's table for any ``spec``, such as one maintained by a streaming job."""
        table_cls = FactTable if spec is specs.FACTS else Table
        return table_cls(
            self.spark, self.root, spec, self._buckets, on_change=self._follow_change
        )

    @property
    def core_tables(self) -> dict[str, Table]:
        return {
            table.spec.name: table
            for table in (self.raw, self.facts, self.dim, self.runs)
        }

    def state(self) -> dict[str, DataFrame]:
        """Return the four core tables at their current versions. Later writes don't affect these DataFrames."""
        return {name: table.read() for name, table in self.core_tables.items()}

    def indicators(self, facts: DataFrame | None = None) -> DataFrame:
        """Return the facts used by signals and checks, with the stored series-to-role mapping applied if present."""
        facts = self.facts.read() if facts is None else facts
        return with_roles(facts, self.roles.read() if self.roles.has_files else None)

    def migrate(self) -> None:
        """Create missing tables and migrate existing ones to the current schema."""
        for migration in MIGRATIONS:
            migration(self)

    def define_views(self, changed_only: bool = False) -> None:
        """Register the tables and views as temporary views, which refresh after every write by this process."""
        with self._view_lock:
            _REGISTERED_WAREHOUSES[self.spark] = self
            role_tables = [self.roles] if self.roles.has_files else []
            for table in (
                *self.core_tables.values(),
                self.quarantine,
                self.run_regimes,
                *role_tables,
            ):
                name, version = table.spec.name, table.version
                if name not in self._frames or self._frames[name][0] != version:
                    self._frames[name] = (version, table.read())
            self._views.define(
                {name: df for name, (_, df) in self._frames.items()}, changed_only
            )

    def bootstrap(self) -> None:
        """Run migrations and register views. Idempotent: rerunning never adds or removes rows."""
        self.migrate()
        self.define_views()

    def sql(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run a read-only query against the current tables and views, including writes by other processes."""
        self.define_views()
        return views.run_read_only_sql(self.spark, statement, parameters)

    def inventory(self) -> DataFrame:
        """Return the row count of each core table and view."""
        self.define_views()
        kinds = dict.fromkeys(views.TABLES, "table") | dict.fromkeys(
            views.VIEWS, "view"
        )
        counts = (
            self.spark.table(name).select(
                lit(name).alias("object_name"),
                lit(kind).alias("kind"),
                count("*").alias("row_count"),
            )
            for name, kind in kinds.items()
        )
        return reduce(DataFrame.union, counts)

    def _follow_change(self, table_name: str) -> None:
        """Refresh the temporary views in every session that has registered this warehouse location."""
        for warehouse in list(_REGISTERED_WAREHOUSES.values()):
            is_same_warehouse = (
                warehouse._location == self._location
                and warehouse.spark.sparkContext is self.spark.sparkContext
            )
            if is_same_warehouse and table_name in (
                *warehouse._frames,
                specs.ROLES.name,
            ):
                warehouse.define_views(changed_only=True)
