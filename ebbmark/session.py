"""Spark session setup, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length

from ebbmark.sources.files import Folder, resolve_hadoop_path

Stage = Callable[[DataFrame], DataFrame]

ROWS_PER_TASK_SETTING = "spark.ebbmark.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 500_000
# Approximate in-memory size of one time series row during a sort.
_ROW_BYTES = 100

# Time series compress so well that Spark's default 1 MB minimum partition size means seconds of work per task.
SMALL_INPUT_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k"
}

# Settings that only take effect when Spark starts.
_STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load or micro-batch generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Sessions add no artifacts of their own, and per-session class loaders would recompile every generated class.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every Column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Defaults that the cluster configuration overrides.
_QUERY_DEFAULTS = {
    **SMALL_INPUT_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    # A table has on the order of a hundred directories; the driver lists them faster than a listing job can start.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Optimize skewed joins even if that adds an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with recommended defaults, overridden by ``settings``. The defaults only affect performance."""
    builder = SparkSession.builder.appName("ebbmark").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark, _QUERY_DEFAULTS)
    return spark


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply any ``settings`` not already set by the cluster or the application."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data with an explicit partition count, so AQE doesn't coalesce it."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def repartition_by_row_count(
    rows: DataFrame, row_count: int, *keys: str, by_range: bool = False
) -> DataFrame:
    """Repartition by ``keys``, using the estimated ``row_count`` to size partitions for in-memory sorting.

    Spark sizes partitions by compressed bytes, but time series are many times larger once decompressed.
    """
    spark = rows.sparkSession
    num_partitions = math.ceil(
        row_count
        / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))
    )
    repartition = rows.repartitionByRange if by_range else rows.repartition
    # If at most one partition per core is needed, Spark's default partitions are already small enough.
    is_small = num_partitions <= min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return repartition(*keys) if is_small else repartition(num_partitions, *keys)


def estimate_weighted_row_count(rows: DataFrame, *text_columns: str) -> int:
    """Estimate a row count for :func:`repartition_by_row_count`, weighted by the byte size of ``text_columns``."""
    row_count, *byte_sizes = rows.agg(
        count("*"), *(F.sum(octet_length(name)) for name in text_columns)
    ).first()
    return row_count + sum(size or 0 for size in byte_sizes) // _ROW_BYTES


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if configured_dir is not None:
        if not (sc.getCheckpointDir() or "").startswith(
            f"{Folder(spark, configured_dir).path}/"
        ):
            sc.setCheckpointDir(configured_dir)
        return configured_dir
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ebbmark-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/ebbmark/{prefix}-{uuid.uuid4().hex}"
    )


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result survives executor loss."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def staged(rows: DataFrame) -> DataFrame:
    """Materialize like :func:`checkpointed`, but as Parquet for column pruning and accurate join size estimates."""
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, "staged"))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like :func:`staged` whose files are deleted on exit, so jobs don't fill shared storage."""
    staging_dir = new_scratch_path(spark, "staging")
    try:
        yield lambda rows: _materialize_to_parquet(
            rows, f"{staging_dir}/{uuid.uuid4().hex}"
        )
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, staging_dir)
        fs.delete(hadoop_path, True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so small stages don't leave the cluster idle.

    Wait for all steps, then return their results in order or raise the error of the first failed step in that order.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
