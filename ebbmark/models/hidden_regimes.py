"""Hidden Markov model of economic regimes, fitted on the indicators of all economies.

Each regime has a Gaussian emission distribution per indicator and transition probabilities to the others.
Training uses expectation-maximisation (EM): tasks run the forward-backward algorithm over their economies and
return sufficient statistics for the parameter update. Missing observations do not contribute to the likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    inline,
    log,
    struct,
    var_pop,
    when,
)

from ebbmark.functions.dates import month_from_number, month_number
from ebbmark.models.fitting import PARAMETER_DECIMALS, clip, sum_over_batches
from ebbmark.operators.ragged import (
    collect_sorted_arrays,
    iter_step_indices,
    start_offsets,
    unpack,
)
from ebbmark.operators.regimes import monthly_indicator_panel
from ebbmark.session import checkpointed

REGIMES = ("EXPANSION", "NEUTRAL", "CONTRACTION")

# Direction of each indicator: +1 if it rises as an economy weakens.
INDICATORS = {
    "spread": -1,
    "unemployment_change": 1,
    "leading_index": -1,
    "recession_odds": 1,
}
# Clip readings to +/- these limits so that an outlier (e.g. a misplaced decimal point) doesn't get its own regime.
READING_LIMITS = {"spread": 5.0, "unemployment_change": 2.0, "leading_index": 6.0}
_DIRECTIONS = np.array(list(INDICATORS.values()))
# Minimum regime variance as a fraction of the overall variance. Prevents a regime from collapsing onto one value.
_VARIANCE_FLOOR = 0.05


@dataclass(frozen=True)
class RegimeModel:
    """HMM parameters. Rows are regimes, from strongest to weakest. Columns are indicators, or next month's regime."""

    means: np.ndarray
    variances: np.ndarray
    switching: np.ndarray
    initial: np.ndarray

    def as_table(self, spark: SparkSession) -> DataFrame:
        columns = {"regime": list(REGIMES), "initial_probability": self.initial}
        columns |= {
            f"to_{name.lower()}": column
            for name, column in zip(REGIMES, self.switching.T)
        }
        columns |= {
            f"mean_{name}": column for name, column in zip(INDICATORS, self.means.T)
        }
        columns |= {
            f"variance_{name}": column
            for name, column in zip(INDICATORS, self.variances.T)
        }
        return spark.createDataFrame(pa.table(columns))


def build_indicator_histories(
    facts: DataFrame, limits: Mapping[str, float] = READING_LIMITS
) -> DataFrame:
    """Return one row per economy, with an array of ``month`` numbers and an aligned array per indicator."""
    lag_window = Window.partitionBy("economy").orderBy("month").rangeBetween(-3, -3)
    recession_pct = when(col("recession_prob").between(0, 100), col("recession_prob"))
    readings = (
        monthly_indicator_panel(facts)
        .withColumn("month", month_number("month_start"))
        .select(
            "economy",
            "month",
            "spread",
            (col("unemployment") - F.max("unemployment").over(lag_window)).alias(
                "unemployment_change"
            ),
            "leading_index",
            log((recession_pct + 1) / (101 - recession_pct)).alias("recession_odds"),
        )
    )
    readings = readings.withColumns(
        {name: clip(col(name), limit) for name, limit in limits.items()}
    )
    return collect_sorted_arrays(
        readings.dropna("all", subset=list(INDICATORS)),
        ["economy"],
        "month",
        *INDICATORS,
    )


def _to_dense_arrays(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return readings, month numbers and sequence lengths, filling gaps in each economy's month range with NaN."""
    months, counts = unpack(batch["month"])
    first = months[start_offsets(counts)]
    last = months[np.cumsum(counts) - 1]
    lengths = (last - first + 1).astype(np.int64)
    offsets = start_offsets(lengths) - first
    readings = np.full((lengths.sum(), len(INDICATORS)), np.nan)
    readings[months + np.repeat(offsets, counts)] = np.column_stack(
        [unpack(batch[name])[0] for name in INDICATORS]
    )
    return readings, np.arange(len(readings)) - np.repeat(offsets, lengths), lengths


def _forward_backward(model: RegimeModel, readings: np.ndarray, lengths: np.ndarray):
    """Return filtered and smoothed regime probabilities, expected transition counts and the log likelihood."""
    deviance = (readings[:, None] - model.means) ** 2 / model.variances + np.log(
        model.variances
    )
    log_emissions = -0.5 * np.nansum(deviance, axis=2)
    max_log_emission = log_emissions.max(axis=1, keepdims=True)
    emissions = np.exp(log_emissions - max_log_emission)

    steps = list(iter_step_indices(lengths))
    filtered = np.empty_like(emissions)
    scale = np.empty_like(max_log_emission)
    for step, idx in enumerate(steps):
        joint = emissions[idx] * (
            filtered[idx - 1] @ model.switching if step else model.initial
        )
        scale[idx] = joint.sum(axis=1, keepdims=True)
        filtered[idx] = joint / scale[idx]

    backward = np.ones_like(emissions)
    transition_counts = np.zeros_like(model.switching)
    for idx in reversed(steps[1:]):
        weighted_backward = emissions[idx] * backward[idx] / scale[idx]
        backward[idx - 1] = weighted_backward @ model.switching.T
        transition_counts += filtered[idx - 1].T @ weighted_backward * model.switching
    return (
        filtered,
        filtered * backward,
        transition_counts,
        np.sum(np.log(scale) + max_log_emission),
    )


def _initialise_model(histories: DataFrame) -> RegimeModel:
    """Space regimes one standard deviation apart along the indicator directions, with high self-transition rates."""
    readings = histories.select(inline(arrays_zip(*INDICATORS)))
    moments = readings.agg(
        *(struct(avg(name), var_pop(name)) for name in INDICATORS)
    ).first()
    mean = np.array([moment[0] or 0.0 for moment in moments])
    variance = np.array([max(moment[1] or 1.0, 1e-6) for moment in moments])
    n_regimes = len(REGIMES)
    return RegimeModel(
        means=mean
        + np.outer(np.linspace(-1, 1, n_regimes), _DIRECTIONS * np.sqrt(variance)),
        variances=np.tile(variance, (n_regimes, 1)),
        switching=0.85 * np.eye(n_regimes) + 0.15 / n_regimes,
        initial=np.full(n_regimes, 1 / n_regimes),
    )


def _run_em_step(
    model: RegimeModel, prior: RegimeModel, histories: DataFrame
) -> tuple[RegimeModel, float]:
    """Run one EM iteration. Return the updated model and the log likelihood per month before the update."""
    n_regimes, n_indicators = model.means.shape

    def compute_sufficient_stats(batch: pa.RecordBatch) -> np.ndarray:
        readings, _, lengths = _to_dense_arrays(batch)
        _, smoothed, transitions, log_likelihood = _forward_backward(
            model, readings, lengths
        )
        is_observed = ~np.isnan(readings)
        values = np.nan_to_num(readings)
        moments = [smoothed.T @ power for power in (is_observed, values, values**2)]
        start_counts = smoothed[start_offsets(lengths)].sum(axis=0)
        return np.concatenate(
            [
                np.ravel(moments),
                transitions.ravel(),
                start_counts,
                [log_likelihood, len(readings)],
            ]
        )

    offsets = np.cumsum(
        [3 * n_regimes * n_indicators, n_regimes * n_regimes, n_regimes, 2]
    )
    stats = sum_over_batches(histories, compute_sufficient_stats, offsets[-1])
    moments, transitions, start_counts, (log_likelihood, n_months) = np.split(
        stats, offsets[:-1]
    )
    weight, total, sum_squares = moments.reshape(3, n_regimes, n_indicators)
    # Add one pseudo-observation from the prior so that a regime with no observations stays well defined.
    means = (total + prior.means) / (weight + 1)
    variances = (sum_squares + prior.variances + prior.means**2) / (
        weight + 1
    ) - means**2
    switching = transitions.reshape(n_regimes, n_regimes) + prior.switching
    initial = start_counts + prior.initial
    updated_model = RegimeModel(
        means,
        np.maximum(variances, _VARIANCE_FLOOR * prior.variances),
        switching / switching.sum(axis=1, keepdims=True),
        initial / initial.sum(),
    )
    return updated_model, log_likelihood / max(n_months, 1)


def fit(histories: DataFrame, tolerance: float = 1e-3) -> RegimeModel:
    """Run EM until an iteration improves the log likelihood per month by less than ``tolerance``.

    Convergence is guaranteed because the variance floor bounds the likelihood.
    """
    model = prior = _initialise_model(histories)
    prev_log_likelihood, improvement = -np.inf, np.inf
    while improvement >= tolerance:
        model, log_likelihood = _run_em_step(model, prior, histories)
        prev_log_likelihood, improvement = (
            log_likelihood,
            log_likelihood - prev_log_likelihood,
        )
    order = np.argsort(
        model.means / np.sqrt(prior.variances) @ _DIRECTIONS, kind="stable"
    )
    switching = model.switching[np.ix_(order, order)]
    return RegimeModel(
        model.means[order], model.variances[order], switching, model.initial[order]
    )


def regime_probabilities(histories: DataFrame, model: RegimeModel) -> DataFrame:
    """Return the filtered (forward-pass) regime probabilities and the most likely regime per economy and month."""
    prob_columns = [f"p_{regime.lower()}" for regime in REGIMES]

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            readings, months, lengths = _to_dense_arrays(batch)
            filtered = _forward_backward(model, readings, lengths)[0].round(
                PARAMETER_DECIMALS
            )
            economies = batch["economy"].take(
                np.repeat(np.arange(len(lengths)), lengths)
            )
            predicted_regimes = pa.array(REGIMES).take(filtered.argmax(axis=1))
            columns = [
                economies,
                months.astype(np.int32),
                *filtered.T,
                predicted_regimes,
            ]
            yield pa.record_batch(
                columns, ["economy", "month", *prob_columns, "regime"]
            )

    prob_schema = ", ".join(f"{name} double" for name in prob_columns)
    predictions = histories.mapInArrow(
        predict_batches, f"economy string, month int, {prob_schema}, regime string"
    )
    return predictions.select(
        "economy",
        month_from_number("month").alias("month_start"),
        *prob_columns,
        "regime",
    )


def fit_regime_model(
    facts: DataFrame, limits: Mapping[str, float] = READING_LIMITS
) -> tuple[RegimeModel, DataFrame]:
    """Fit a model to ``facts`` and return it with each economy's monthly regime probabilities."""
    histories = checkpointed(build_indicator_histories(facts, limits))
    model = fit(histories)
    return model, regime_probabilities(histories, model)
