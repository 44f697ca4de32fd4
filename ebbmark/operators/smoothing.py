"""Recursive filters: exponential smoothing and the Hodrick-Prescott trend."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, coalesce, col, inline_outer, when

from ebbmark.operators.dimension import filter_by_frequency
from ebbmark.operators.ragged import (
    collect_sorted_arrays,
    iter_step_indices,
    apply_series_kernel,
    start_offsets,
)
from ebbmark.operators.series import finite_facts

# Standard Hodrick-Prescott smoothing parameters (Ravn and Uhlig, 2002).
TREND_WEIGHTS = {"Monthly": 129_600.0, "Quarterly": 1_600.0}


def _explode_series(series_df: DataFrame, result_col: str) -> DataFrame:
    return series_df.select(
        "series_id", inline_outer(arrays_zip("observation_date", "value", result_col))
    )


def exponential_smoothing(facts_df: DataFrame, span: int = 12) -> DataFrame:
    """Return each finite fact with its exponentially weighted moving average, using alpha = 2 / (span + 1)."""
    alpha = 2 / (span + 1)

    def smooth(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        smoothed = values.copy()
        step_indices = iter_step_indices(lengths)
        next(step_indices, None)
        for idx in step_indices:
            value, previous = values[idx], smoothed[idx - 1]
            smoothed[idx] = np.where(
                value == previous, previous, alpha * value + (1 - alpha) * previous
            )
        return smoothed

    series_df = collect_sorted_arrays(
        finite_facts(facts_df), ["series_id"], "observation_date", "value"
    )
    return _explode_series(
        series_df.withColumn("smoothed", apply_series_kernel(smooth, "value")),
        "smoothed",
    )


def trend_cycle_split(facts_df: DataFrame, dim_df: DataFrame) -> DataFrame:
    """Decompose the finite facts of monthly and quarterly series into Hodrick-Prescott trend and cycle components."""
    hp_lambda = coalesce(
        *(
            when(col("frequency") == frequency, weight)
            for frequency, weight in TREND_WEIGHTS.items()
        )
    )
    filtered_df = filter_by_frequency(finite_facts(facts_df), dim_df, *TREND_WEIGHTS)
    series_df = collect_sorted_arrays(
        filtered_df, ["series_id", "frequency"], "observation_date", "value"
    )
    trend_df = _explode_series(
        series_df.withColumn(
            "trend", apply_series_kernel(_hodrick_prescott, "value", hp_lambda)
        ),
        "trend",
    )
    return trend_df.withColumn("cycle_value", col("value") - col("trend"))


def _hodrick_prescott(
    values: np.ndarray, lengths: np.ndarray, hp_lambdas: np.ndarray
) -> np.ndarray:
    """Solve (I + lambda * D'D) trend = values by banded LDL' factorisation, where D is the second-difference matrix.

    The off-diagonal bands are zero at series boundaries, so all series can share one flat array.
    """
    offsets = start_offsets(lengths)
    position = np.arange(len(values)) - np.repeat(offsets, lengths)
    length = np.repeat(lengths, lengths)
    hp_lambda = np.repeat(hp_lambdas, lengths)
    # Masks for whether a value is the first, middle or last point of any three-point stencil.
    is_first = 1.0 * (position <= length - 3)
    is_middle = 1.0 * ((position >= 1) & (position <= length - 2))
    is_last = 1.0 * (position >= 2)
    diagonal = 1 + hp_lambda * (is_first + 4 * is_middle + is_last)
    off_diagonal1 = -2 * hp_lambda * (is_first + is_middle)
    off_diagonal2 = hp_lambda * is_first
    # Scaling by a power of two is exact and prevents overflow on very large values.
    exponent = np.repeat(
        np.frexp(np.maximum.reduceat(np.abs(values), offsets))[1], lengths
    )
    scaled = np.ldexp(values, -exponent)

    pivot, lower1, lower2, forward, trend = np.zeros((5, len(values) + 2))
    step_indices = list(iter_step_indices(lengths))
    for idx in step_indices:
        pivot[idx] = (
            diagonal[idx]
            - lower1[idx - 1] ** 2 * pivot[idx - 1]
            - lower2[idx - 2] ** 2 * pivot[idx - 2]
        )
        lower1[idx] = (
            off_diagonal1[idx] - lower1[idx - 1] * lower2[idx - 1] * pivot[idx - 1]
        ) / pivot[idx]
        lower2[idx] = off_diagonal2[idx] / pivot[idx]
        forward[idx] = (
            scaled[idx]
            - lower1[idx - 1] * forward[idx - 1]
            - lower2[idx - 2] * forward[idx - 2]
        )
    for idx in reversed(step_indices):
        trend[idx] = (
            forward[idx] / pivot[idx]
            - lower1[idx] * trend[idx + 1]
            - lower2[idx] * trend[idx + 2]
        )
    return np.ldexp(trend[:-2], exponent)
