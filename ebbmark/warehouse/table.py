"""Appends, partition overwrites and merges on plain Parquet, which has neither MERGE nor constraints.

Writes are atomic, and reads are snapshot-isolated: a DataFrame keeps reading the version it was created from.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    greatest,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from ebbmark.session import (
    Stage,
    apply_defaults,
    repartition_by_row_count,
    staging,
    estimate_weighted_row_count,
)
from ebbmark.sources.files import Folder
from ebbmark.warehouse.versions import BatchId, TableVersion, VersionLog

PARTITION = "part"
_CONSTRAINT_ERROR_PATTERN = re.compile(r"refused by table \w+: [\w ,]+")

# Unless a task can keep a file open for each output partition, Spark first sorts all its rows by partition.
_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


class ConstraintViolation(ValueError):
    """Raised when a write violates a table constraint. The table is left unchanged."""


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Non-nullable fields of ``schema`` are enforced as NOT NULL constraints.

    ``partition_by`` is a SQL expression that yields a positive integer. If the table has a ``key``, the
    expression may only reference key columns; ``{buckets}`` is replaced with the warehouse's bucket count.
    ``defaults`` fill columns missing from the input DataFrame. A table without a key is written without a
    shuffle; set ``rebalance`` to add one when each task would otherwise write a file to every partition.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    defaults: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    file_format: str = "parquet"
    rebalance: bool = False


class Table:
    """A versioned table stored under ``root``. It reads as empty until the first write."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        buckets: int,
        on_change: Callable[[str], None],
    ):
        self.spark = spark
        self.spec = spec
        self._home = Folder(spark, f"{root}/{spec.name}")
        self._partition = [PARTITION] if spec.partition_by else []
        self._on_change = on_change
        partition_by = spec.partition_by and spec.partition_by.format(buckets=buckets)
        self._versions = VersionLog(
            self._home, TableVersion(0, spec.schema.jsonValue(), partition_by)
        )

    @property
    def version(self) -> int:
        """The current version number, which starts at 0 and increases with every commit."""
        return self._versions.current().number

    @property
    def has_files(self) -> bool:
        return bool(self._versions.current().folders)

    @property
    def version_files(self) -> str:
        """A glob for the JSON version files, each holding one commit's ``number``. Usable as a streaming source."""
        return self._versions.files

    def added_by(self, version_numbers: Collection[int]) -> DataFrame:
        """Return the rows in the folders added by the given versions."""
        added_folders = []
        for number in version_numbers:
            previous_folders = (
                self._versions.numbered(number - 1).folders if number > 1 else {}
            )
            added_folders += [
                folder
                for folder in self._versions.numbered(number).folders
                if folder not in previous_folders
            ]
        return self._scan(self._versions.current(), added_folders)

    def partitions_of(self, rows: DataFrame) -> set[int] | None:
        """Return the partitions that ``rows`` belong to, or None (all) if the stored data is unpartitioned."""
        version = self._versions.current()
        if not version.is_partitioned:
            return None
        # Safe to collect: the number of partitions is bounded by the date range and the bucket count.
        return {
            partition
            for (partition,) in rows.selectExpr(version.partition_by)
            .distinct()
            .collect()
        }

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current version, optionally pruned to ``partitions``. Pruning may leave rows of other partitions."""
        version = self._versions.current()
        return self._scan(version, version.folders_of(partitions))

    def create(self, schema: StructType | None = None) -> None:
        """Create the table if it does not exist. ``schema`` defaults to the spec's schema."""
        version = self._versions.current()
        if version.number == 0:
            self._commit(version, schema=(schema or self.spec.schema).jsonValue())

    def add_column(self, column: StructField) -> None:
        """Add a nullable column if it is missing. Existing files are not rewritten and read it as null."""
        version = self._versions.current()
        schema = version.struct
        if column.name not in schema.names:
            self._commit(
                version, schema=schema.add(column.name, column.dataType).jsonValue()
            )

    def restore(self, path: str) -> None:
        """Reset the table to a trusted export at ``path``, which is read in place and must stay unchanged."""
        self._commit(
            self._versions.current(), folders={Folder(self.spark, path).path: None}
        )

    def append(self, rows: DataFrame, batch_id: BatchId | None = None) -> DataFrame:
        """Append ``rows``, failing on duplicate keys, and return them as written."""
        version = self._versions.current()
        if version.has_taken(batch_id):
            return self._scan(version, [])
        if self.spec.key:
            rows = self._conformed(version, rows)
            duplicate_error = raise_error(self._key_refusal())
            is_duplicate = F.expr("old IS NOT NULL AND new IS NOT NULL")
            upsert_exprs = self._newest_rules(version).items()
            self.merge(
                rows,
                {
                    name: when(is_duplicate, duplicate_error).otherwise(expr)
                    for name, expr in upsert_exprs
                },
                batch_id,
            )
            return rows
        new_folders = self._write(version, self._laid_out(version, rows))
        self._commit(version, batch_id, folders=version.folders | new_folders)
        return self._scan(version, list(new_folders))

    def replace(
        self, rows: DataFrame, partitions: Collection[int] | None = None
    ) -> None:
        """Overwrite the data that :meth:`read` returns for the same ``partitions`` with ``rows``."""
        version = self._versions.current()
        self._swap(
            version, version.folders_of(partitions), self._laid_out(version, rows)
        )

    def merge(
        self,
        changes: DataFrame,
        merge_exprs: Mapping[str, Column],
        batch_id: BatchId | None = None,
    ) -> None:
        """Merge ``changes``, which must have one row per key, rewriting only the affected partitions.

        ``merge_exprs`` maps each non-key column to an expression over the structs ``old`` (the stored row)
        and ``new`` (the incoming row). A struct is null if its side has no row for the key.
        """
        version = self._versions.current()
        if not version.has_taken(batch_id):
            with staging(self.spark) as stage:
                stale_folders, merged_df = self._merged(
                    version, self._side(changes, "new"), merge_exprs, stage
                )
                self._swap(version, stale_folders, merged_df, batch_id)

    def upsert(self, rows: DataFrame) -> None:
        """Insert ``rows``, replacing any stored row with the same key."""
        version = self._versions.current()
        self.merge(self._conformed(version, rows), self._newest_rules(version))

    def _swap(
        self,
        version: TableVersion,
        stale_folders: Collection[str],
        rows: DataFrame,
        batch_id: BatchId | None = None,
    ) -> None:
        retained_folders = {
            folder: version.folders[folder]
            for folder in sorted(version.folders.keys() - stale_folders)
        }
        self._commit(
            version, batch_id, folders=retained_folders | self._write(version, rows)
        )

    def _commit(
        self, base_version: TableVersion, batch_id: BatchId | None = None, **changes
    ) -> None:
        self._versions.add(base_version, batch_id, **changes)
        self._on_change(self.spec.name)

    def _scan(self, version: TableVersion, folders: Sequence[str]) -> DataFrame:
        schema = version.struct.toNullable()
        if not folders:
            null_exprs = (
                f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
                for column in schema
            )
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
        paths = [
            f"{self._home.path}/{folder}" if folder.startswith("data/") else folder
            for folder in folders
        ]
        return self.spark.read.schema(schema).format(self.spec.file_format).load(paths)

    def _conformed(self, version: TableVersion, rows: DataFrame) -> DataFrame:
        """Cast ``rows`` to the table schema, filling missing columns and rejecting unknown ones."""
        input_columns = rows.columns
        schema = version.struct
        if unknown_columns := [
            name for name in input_columns if name not in schema.names
        ]:
            raise ConstraintViolation(
                self._refusal(f"unknown column {', '.join(unknown_columns)}")
            )
        if missing_columns := [
            name for name in schema.names if name not in input_columns
        ]:
            rows = rows.withColumns(
                {
                    name: self.spec.defaults.get(name, lambda: lit(None))()
                    for name in missing_columns
                }
            )
        return rows.selectExpr(
            *(
                f"CAST(`{c.name}` AS {c.dataType.simpleString()}) AS `{c.name}`"
                for c in schema
            )
        )

    def _with_partition(self, version: TableVersion, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn(PARTITION, F.expr(version.partition_by))
            if self._partition
            else rows
        )

    def _newest_rules(self, version: TableVersion) -> dict[str, Column]:
        non_key_columns = (
            name for name in version.struct.names if name not in self.spec.key
        )
        return {
            name: F.expr(f"IF(new IS NULL, old.`{name}`, new.`{name}`)")
            for name in non_key_columns
        }

    def _laid_out(self, version: TableVersion, rows: DataFrame) -> DataFrame:
        rows = self._conformed(version, rows)
        if self.spec.key:
            new_df = self._with_stored(self._side(rows, "new"), version, [])
            return self._paired(version, new_df, self._newest_rules(version))
        rows = self._with_partition(version, rows)
        return rows.hint("rebalance", *self._partition) if self.spec.rebalance else rows

    def _side(self, rows: DataFrame, struct_name: str) -> DataFrame:
        """Select the key columns of ``rows`` and pack the rest into a struct named ``struct_name``."""
        non_key_columns = (
            column for column in rows.columns if column not in self.spec.key
        )
        return rows.select(*self.spec.key, struct(*non_key_columns).alias(struct_name))

    def _with_stored(
        self, df: DataFrame, version: TableVersion, folders: Sequence[str]
    ) -> DataFrame:
        return df.unionByName(
            self._side(self._scan(version, folders), "old"), allowMissingColumns=True
        )

    def _texts(self, combined_df: DataFrame) -> list[str]:
        """Return the string fields of ``old`` and ``new``, such as notes and error messages, which can be any length."""
        columns = (
            (side, column)
            for side in ("old", "new")
            for column in combined_df.schema[side].dataType
        )
        return [
            f"{side}.`{column.name}`"
            for side, column in columns
            if isinstance(column.dataType, StringType)
        ]

    def _merged(
        self,
        version: TableVersion,
        changes: DataFrame,
        merge_exprs: Mapping[str, Column],
        stage: Stage,
    ) -> tuple[list[str], DataFrame]:
        """Return the folders invalidated by ``changes`` and the merged rows that replace them."""
        if self._partition:
            # Stage the changes, or the partition lookup and the range sampling would each recompute them.
            changes = stage(changes)
        stale_folders = version.folders_of(self.partitions_of(changes))
        return stale_folders, self._paired(
            version, self._with_stored(changes, version, stale_folders), merge_exprs
        )

    def _paired(
        self,
        version: TableVersion,
        combined_df: DataFrame,
        merge_exprs: Mapping[str, Column],
        *aggregates: Column,
        row_count: int | None = None,
    ) -> DataFrame:
        """Merge old and new rows by key, detect duplicate keys and cluster the output in one shuffle and sort.

        In a partitioned table, range partitioning by key co-locates each series' rows and keeps the file count low.
        The number of tasks scales with ``row_count``, which defaults to a size-weighted estimate for ``combined_df``.
        """
        key = self.spec.key
        row_count = (
            estimate_weighted_row_count(combined_df, *self._texts(combined_df))
            if row_count is None
            else row_count
        )
        partitioned_df = self._with_partition(version, combined_df)
        partitioned_df = repartition_by_row_count(
            partitioned_df,
            row_count,
            *self._partition,
            *key,
            by_range=bool(self._partition),
        )
        paired_df = partitioned_df.groupBy(*self._partition, *key).agg(
            first("old", ignorenulls=True).alias("old"),
            first("new", ignorenulls=True).alias("new"),
            greatest(count("old"), count("new")).alias("copies"),
            *aggregates,
        )
        validated_key = when(
            col("copies") > 1, raise_error(self._key_refusal())
        ).otherwise(col(key[0]))
        return paired_df.withColumns({key[0]: validated_key, **merge_exprs})

    def _refusal(self, reason: str) -> str:
        return f"refused by table {self.spec.name}: {reason}"

    def _key_refusal(self) -> str:
        return self._refusal(f"repeated key {', '.join(self.spec.key)}")

    def _required(self, name: str) -> str:
        error_message = self._refusal(f"null in {name}")
        return f"coalesce(`{name}`, raise_error('{error_message}')) AS `{name}`"

    def _write(self, version: TableVersion, rows: DataFrame) -> dict[str, int | None]:
        """Write ``rows`` to a new, uncommitted folder, enforcing NOT NULL constraints during the write."""
        columns = [
            f"`{column.name}`" if column.nullable else self._required(column.name)
            for column in version.struct
        ]
        folder = f"data/{uuid.uuid4().hex}"
        if self._partition:
            apply_defaults(rows.sparkSession, _WRITER_SETTINGS)
        try:
            writer = rows.selectExpr(*columns, *self._partition).write
            writer.save(
                f"{self._home.path}/{folder}",
                self.spec.file_format,
                partitionBy=self._partition,
            )
        except PySparkException as error:
            if violation := _CONSTRAINT_ERROR_PATTERN.search(str(error)):
                raise ConstraintViolation(violation.group().strip()) from error
            raise
        if not self._partition:
            return {folder: None}
        prefix = f"{PARTITION}="
        partition_folders = (
            name for name in self._home.names(folder) if name.startswith(prefix)
        )
        return {
            f"{folder}/{name}": int(name.removeprefix(prefix))
            for name in partition_folders
        }
