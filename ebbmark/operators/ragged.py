"""Ragged array helpers for the few per-series computations that need NumPy rather than Spark expressions.

Each series is passed as one array, whose length is bounded by the number of calendar dates, and each
task processes thousands of series per batch. Dates stay in the JVM.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, sort_array, struct

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])


def collect_sorted_arrays(
    df: DataFrame, keys: list[str], order_by: str, *columns: str
) -> DataFrame:
    """Return one row per key, with ``order_by`` and ``columns`` collected into arrays sorted by ``order_by``."""
    points = df.groupBy(*keys).agg(
        sort_array(collect_list(struct(order_by, *columns))).alias("points")
    )
    return points.select(*keys, *(f"points.{name}" for name in (order_by, *columns)))


def unpack(arrays: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    return arrays.flatten().to_numpy(
        zero_copy_only=False
    ), arrays.value_lengths().to_numpy().astype(np.int64)


def pack(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()),
        pa.array(values),
    )


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def iter_step_indices(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the flat indices of every series' first value, then of every series' second value, and so on.

    This vectorises a recurrence across all series in a batch without padding the shorter ones.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    offsets = start_offsets(lengths)[longest_first]
    sorted_lengths = lengths[longest_first]
    for step, active_count in enumerate(
        np.searchsorted(-sorted_lengths, -np.arange(lengths.max(initial=0)))
    ):
        yield offsets[:active_count] + step


def to_matrix(
    months: pa.ChunkedArray, values: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct months and a matrix with one row per list and one column per month; NaN where missing."""
    (flat_months, lengths), (flat_values, _) = unpack(months), unpack(values)
    unique_months, column_indices = np.unique(flat_months, return_inverse=True)
    matrix = np.full((len(lengths), len(unique_months)), np.nan)
    matrix[np.repeat(np.arange(len(lengths)), lengths), column_indices] = flat_values
    return unique_months, matrix


def apply_series_kernel(
    kernel: Callable[..., np.ndarray], array_column: str, *parameters: Column
) -> Column:
    """Apply ``kernel(values, lengths, *parameters)``, which returns one number per value, to an array column."""

    def apply_to_batch(arrays: pa.Array, *parameter_arrays: pa.Array) -> pa.Array:
        flat_values, lengths = unpack(arrays)
        return pack(
            kernel(
                flat_values,
                lengths,
                *(parameter.to_numpy() for parameter in parameter_arrays),
            ),
            lengths,
        )

    return arrow_udf(apply_to_batch, "array<double>")(array_column, *parameters)
