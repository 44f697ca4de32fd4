"""Helpers for reading file streams and starting streaming jobs."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ebbmark.session import SMALL_INPUT_SETTINGS, apply_defaults, new_scratch_path
from ebbmark.warehouse.versions import BatchId
from ebbmark.warehouse.warehouse import Warehouse

# Small files let each replay batch run in parallel across several tasks.
_MAX_ROWS_PER_FILE = 65_536


@dataclass(frozen=True)
class NotificationStream:
    """A stream of notifications, with a function that resolves each batch of them to data rows."""

    stream: DataFrame
    rows_of: Callable[[DataFrame], DataFrame]


Source = DataFrame | NotificationStream


def read_folder_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = 1000,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream existing and newly arriving files from a directory, recursively."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.load(path, file_format, mode="FAILFAST")


def read_raw_log_stream(warehouse: Warehouse) -> NotificationStream:
    """Stream the warehouse's raw log: restored rows first, then each committed append.

    The stream follows the log's version files, so it never reads uncommitted data from a failed load.
    """
    commits = read_folder_stream(
        warehouse.spark,
        warehouse.raw.version_files,
        StructType.fromDDL("number long"),
        100,
        "json",
    )
    return NotificationStream(
        commits,
        lambda batch_df: warehouse.raw.added_by(
            [commit.number for commit in batch_df.collect()]
        ),
    )


def replay_archive(
    spark: SparkSession, path: str, schema: StructType, num_batches: int = 3
) -> DataFrame:
    """Replay a Parquet table as a stream of about ``num_batches`` micro-batches to backfill a new job.

    Batches consist of whole files, so a table with too few files is first split into smaller ones.
    """
    archive_df = spark.read.schema(schema).parquet(path)
    if len(archive_df.inputFiles()) < num_batches:
        path = new_scratch_path(spark, "replay")
        rows_per_file = min(
            math.ceil(archive_df.count() / num_batches), _MAX_ROWS_PER_FILE
        )
        archive_df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        archive_df = spark.read.schema(schema).parquet(path)
    return read_folder_stream(
        spark, path, schema, _files_per_batch(len(archive_df.inputFiles()), num_batches)
    )


def _files_per_batch(num_files: int, num_batches: int) -> int:
    """Return a batch size, in files, that yields at least ``num_batches`` batches if there are enough files."""
    batch_size = max(1, math.ceil(num_files / num_batches))
    return (
        batch_size
        if math.ceil(num_files / batch_size) >= num_batches
        else max(1, batch_size - 1)
    )


def start_job(
    name: str,
    source: Source,
    warehouse: Warehouse,
    process_batch: Callable[[DataFrame, BatchId], None],
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch of ``source`` to ``process_batch``.

    If ``every`` gives a trigger interval, such as '1 minute', the job runs until stopped; otherwise it ends
    after processing all available data. The checkpoint is stored in the warehouse, alongside the target tables.
    """
    notifications = (
        source
        if isinstance(source, NotificationStream)
        else NotificationStream(source, lambda df: df)
    )

    def run_batch(batch_df: DataFrame, batch_number: int) -> None:
        # Each stream runs in a cloned session, so this does not affect the application's settings.
        apply_defaults(batch_df.sparkSession, SMALL_INPUT_SETTINGS)
        process_batch(notifications.rows_of(batch_df), BatchId(name, batch_number))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        notifications.stream.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
        .trigger(**trigger)
        .start()
    )
