"""Distributed helpers for model fitting and evaluation. Only fixed-size results are collected to the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    when,
)

# Parameters are rounded because Spark's non-deterministic summation order affects their least significant bits.
PARAMETER_DECIMALS = 8

_LOGIT_LIMIT = 20
_BINS_PER_LOGIT = 500


def sum_over_batches(
    df: DataFrame, stats_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``stats_fn`` to each Arrow batch of ``df`` and sum the resulting vectors of length ``size``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (stats_fn(batch) for batch in batches if batch.num_rows), np.zeros(size)
        )
        yield pa.record_batch({"position": np.arange(size), "amount": total})

    sums = (
        df.mapInArrow(sum_partition, "position long, amount double")
        .groupBy("position")
        .sum("amount")
    )
    total = np.zeros(size)
    for position, amount in sums.collect():
        total[position] = amount
    return total


def ridge_regression(
    examples: DataFrame, n_inputs: int, n_outputs: int, penalty: float
) -> np.ndarray:
    """Fit coefficients of shape (n_inputs, n_outputs) to the array columns ``inputs`` and ``outputs`` in one pass."""
    columns = [
        *(f"inputs[{i}]" for i in range(n_inputs)),
        *(f"outputs[{i}]" for i in range(n_outputs)),
    ]
    exploded = examples.selectExpr(
        "inputs", "outputs", "posexplode_outer(inputs) AS (row, factor)"
    )
    sums = np.zeros((n_inputs, n_inputs + n_outputs))
    for row, *totals in (
        exploded.groupBy("row")
        .agg(*(expr(f"sum(factor * {name})") for name in columns))
        .collect()
    ):
        sums[row] = totals
    gram, moments = np.split(sums, [n_inputs], axis=1)
    return np.linalg.solve(gram + penalty * np.eye(n_inputs), moments).round(
        PARAMETER_DECIMALS
    )


def clip(value: Column, limit: float) -> Column:
    """Clip ``value`` to ``[-limit, limit]`` so an outlier, such as a misplaced decimal point, can't dominate a fit."""
    return when(
        value.isNotNull(), greatest(least(value, lit(float(limit))), lit(-float(limit)))
    )


@dataclass(frozen=True)
class ClassificationMetrics:
    """Evaluation metrics for predicted probabilities. A metric is None if there are too few labels to define it."""

    cases: int
    roc_area: float | None
    brier_score: float | None


def evaluate_predictions(
    df: DataFrame, label_col: str, probability_col: str = "probability"
) -> ClassificationMetrics:
    """Compute ROC AUC and the Brier score from a histogram of at most 20,001 log-odds bins."""
    probability = col(probability_col)
    label = col(label_col)
    log_odds = clip(
        log((probability + 1e-12) / (1 - probability + 1e-12)), _LOGIT_LIMIT
    )
    bins = (
        df.where(label.isNotNull())
        .groupBy(floor(log_odds * _BINS_PER_LOGIT).alias("bin"))
        .agg(
            count_if(label),
            count_if(~label),
            F.sum((probability - label.cast("double")) ** 2),
        )
        .collect()
    )
    if not bins:
        return ClassificationMetrics(0, None, None)
    _, positives, negatives, squared_errors = np.array(sorted(bins), dtype=float).T
    pairs = positives.sum() * negatives.sum()
    concordant = positives @ (np.cumsum(negatives) - negatives / 2)
    cases = positives.sum() + negatives.sum()
    return ClassificationMetrics(
        int(cases),
        float(concordant / pairs) if pairs else None,
        float(squared_errors.sum() / cases),
    )
