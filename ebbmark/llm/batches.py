"""Utilities for running NumPy kernels on Arrow batches in Spark tasks."""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from ebbmark.session import apply_defaults

# Serialize this package's functions with each task so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])

# Cap the batch size: kernels use a multiple of it in memory, and Spark's default of 10,000 documents can be large.
_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


class _PickleByValue:
    """Cloudpickle wrapper that unpickles to the wrapped value. A plain broadcast pickles classes by reference."""

    def __init__(self, value: object):
        self.payload = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.payload,)


def broadcast(model: object) -> Broadcast:
    """Broadcast a bounded-size model and its code, once per Python worker."""
    return SparkSession.active().sparkContext.broadcast(_PickleByValue(model))


def apply_arrow_udf(
    kernel: Callable[..., Iterable | pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``kernel`` as an Arrow UDF. It takes one Arrow array per input column and returns one value per row."""
    apply_defaults(SparkSession.active(), _BATCH_SETTINGS)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run_kernel(*arrays: pa.Array) -> pa.Array:
        values = kernel(*arrays)
        return (
            values.cast(arrow_type)
            if isinstance(values, pa.Array)
            else pa.array(list(values), arrow_type)
        )

    return arrow_udf(run_kernel, return_type)(*columns)


def map_arrow_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each partition. It takes record batches and yields lists of columns in schema order."""
    apply_defaults(df.sparkSession, _BATCH_SETTINGS)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(run_kernel, schema)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def slice_by_size(
    sizes: Sequence[int] | np.ndarray, target_size: int
) -> Iterator[slice]:
    """Group items into consecutive slices totalling roughly ``target_size`` each. Items are never split."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    """Deduplicate ``values``, which must already be sorted."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def as_matrix(list_column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return (
        list_column.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(list_column), width)
    )
