"""Snapshots: sets of tables that are published atomically.

A snapshot is a self-contained folder with one ``NAME.parquet`` per table. It is committed by
writing its manifest last. Earlier snapshots are never modified.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ebbmark.session import run_concurrently
from ebbmark.sources.files import Folder

_MANIFEST = "manifest.json"


@dataclass(frozen=True)
class Snapshot:
    spark: SparkSession
    path: str
    schemas: Mapping[str, StructType]

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schemas[name]).parquet(
            f"{self.path}/{name}.parquet"
        )


class SnapshotStore:
    """Manages the snapshots in one folder, numbered in the order they were started."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def publish(self, tables: Mapping[str, DataFrame]) -> Snapshot:
        next_number = (
            max((int(name.partition("-")[0]) for name in self._begun()), default=0) + 1
        )
        name = f"{next_number:08d}-{uuid.uuid4().hex[:8]}"
        path = f"{self._folder.path}/{name}"
        writes = (
            partial(df.write.parquet, f"{path}/{table}.parquet")
            for table, df in tables.items()
        )
        run_concurrently(self._spark, *writes)
        manifest = {table: df.schema.jsonValue() for table, df in tables.items()}
        self._folder.add_text(f"{name}/{_MANIFEST}", json.dumps(manifest))
        return self._open(name)

    def complete(self) -> list[Snapshot]:
        """Return all committed snapshots, oldest first."""
        return [self._open(name) for name in self._begun() if self._is_complete(name)]

    def newest(self) -> Snapshot:
        """Return the latest committed snapshot."""
        for name in reversed(self._begun()):
            if self._is_complete(name):
                return self._open(name)
        raise FileNotFoundError(f"no complete snapshot in {self._folder.path}")

    def _begun(self) -> list[str]:
        return [
            name for name in self._folder.names() if name.partition("-")[0].isdigit()
        ]

    def _is_complete(self, name: str) -> bool:
        return self._folder.has(f"{name}/{_MANIFEST}")

    def _open(self, name: str) -> Snapshot:
        manifest = json.loads(self._folder.read_text(f"{name}/{_MANIFEST}"))
        schemas = {
            table: StructType.fromJson(schema) for table, schema in manifest.items()
        }
        return Snapshot(self._spark, f"{self._folder.path}/{name}", schemas)
