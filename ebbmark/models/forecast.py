"""Forecast every monthly series and backtest the forecasts on held-out observations.

A few years of observations are not enough to fit one model per series. Scaling each series by its mean absolute
change lets them all share a global model: one ridge regression per horizon on recent momentum, drift and deviation
from the mean, plus each feature's interaction with persistence (the lag-1 autocorrelation of the series' changes).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    least,
    lit,
    percentile_approx,
    row_number,
    struct,
)

from ebbmark.functions.numbers import finite_or_null
from ebbmark.models.fitting import ridge_regression
from ebbmark.operators.dimension import filter_by_frequency
from ebbmark.operators.series import finite_facts
from ebbmark.session import checkpointed, spread

log = logging.getLogger(__name__)

HORIZON = 6
# Minimum series length for backtesting. Forward forecasts cover all series.
MIN_READINGS = 36
# Clip changes to this multiple of the mean absolute change, to limit outliers such as a misplaced decimal point.
MAX_STEPS = 12.0

_LOOKBACK = 24
_RIDGE_PENALTY = 100.0

_CHANGE_FEATURES = {
    "last_step": "step",
    "previous_step": "step_before",
    "over_3": "value - back_3",
    "over_6": "value - back_6",
    "over_12": "value - back_12",
    "drift": f"mean_step * {HORIZON}",
    "from_mean": "value - mean_value",
    "from_median_of_3": "value - sort_array(array(value, value - step, value - step - step_before))[1]",
}


def _clamp_sql(expr: str, limit: float) -> str:
    """Build SQL that clamps ``expr`` to ``[-limit, limit]``, replacing null and NaN with 0."""
    return f"least(greatest(nanvl(coalesce({expr}, 0), 0), -{limit}D), {limit}D)"


def _scaled_change_sql(change_sql: str, max_steps: float) -> str:
    """Build SQL that scales a change by the mean absolute change and clamps it. A constant series gives 0."""
    return _clamp_sql(f"try_divide({change_sql}, unit)", max_steps)


def _build_forecast_origins(
    facts: DataFrame, dim: DataFrame, holdout_size: int, max_steps: float
) -> DataFrame:
    """Return one row per forecast origin, with its model features and the observations that follow it."""
    series_window = Window.partitionBy("series_id")
    date_window = series_window.orderBy("observation_date")
    lookback_window = date_window.rowsBetween(1 - _LOOKBACK, 0)
    step = col("step")
    observations = (
        filter_by_frequency(finite_facts(facts), dim, "Monthly")
        .transform(spread, "series_id")
        .withColumns(
            {
                "readings": count("*").over(series_window),
                "place": row_number().over(date_window),
            }
        )
        .withColumns(
            {
                "step": col("value") - F.lag("value").over(date_window),
                "step_before": F.lag("value").over(date_window)
                - F.lag("value", 2).over(date_window),
                "ahead": collect_list(struct("observation_date", "value")).over(
                    date_window.rowsBetween(1, HORIZON)
                ),
                **{
                    f"back_{lag}": F.lag("value", lag).over(date_window)
                    for lag in (3, 6, 12)
                },
            }
        )
        .withColumns(
            {
                "unit": avg(F.abs(step)).over(lookback_window),
                "mean_value": avg("value").over(lookback_window),
                "mean_step": avg(step).over(lookback_window),
                "mean_square": avg(step * step).over(lookback_window),
                "mean_product": avg(step * col("step_before")).over(lookback_window),
            }
        )
    )
    autocorrelation_sql = "try_divide(mean_product - mean_step * mean_step, mean_square - mean_step * mean_step)"
    # Features that look back past the start of a short series are 0, which biases its forecast towards no change.
    cutoff = col("readings") - holdout_size
    origins = observations.where(
        col("place").between(least(lit(_LOOKBACK + 1), cutoff), cutoff)
    ).selectExpr(
        "series_id",
        "readings",
        "observation_date",
        "value",
        "unit",
        "ahead",
        f"readings - {holdout_size} - place AS known_after",
        f"{_clamp_sql(autocorrelation_sql, 1)} AS persistence",
        *(
            f"{_scaled_change_sql(change_sql, max_steps)} AS {name}"
            for name, change_sql in _CHANGE_FEATURES.items()
        ),
    )
    inputs = array(
        *_CHANGE_FEATURES,
        *(F.expr(f"{name} * persistence") for name in _CHANGE_FEATURES),
    )
    return origins.withColumn("inputs", inputs).drop("persistence", *_CHANGE_FEATURES)


def _fit_and_forecast(
    facts: DataFrame, dim: DataFrame, holdout_size: int, max_steps: float
) -> DataFrame:
    """Train without each series' last ``holdout_size`` observations, then forecast every horizon from the cutoff."""
    origins = checkpointed(_build_forecast_origins(facts, dim, holdout_size, max_steps))
    # To avoid leakage, train only on origins whose entire horizon precedes the holdout period.
    outputs = (
        F.expr(_scaled_change_sql(f"get(ahead, {i}).value - value", max_steps))
        for i in range(HORIZON)
    )
    training_df = origins.where(col("known_after") >= HORIZON).select(
        "inputs", array(*outputs).alias("outputs")
    )
    coefficients = ridge_regression(
        training_df, 2 * len(_CHANGE_FEATURES), HORIZON, _RIDGE_PENALTY
    )

    exprs = (
        " + ".join(f"{weight:.8f}D * inputs[{i}]" for i, weight in enumerate(column))
        for column in coefficients.T
    )
    return (
        origins.where("known_after = 0")
        .selectExpr("*", f"posexplode(array({', '.join(exprs)})) AS (place, steps)")
        .selectExpr("*", "place + 1 AS horizon", "value + unit * steps AS forecast")
        .withColumn("forecast", coalesce(finite_or_null("forecast"), "value"))
    )


def forecast_series(
    facts: DataFrame, dim: DataFrame, max_steps: float = MAX_STEPS
) -> DataFrame:
    """Train on all observations and forecast the six months after each monthly series' last observation."""
    return _fit_and_forecast(facts, dim, 0, max_steps).selectExpr(
        "series_id",
        "add_months(observation_date, horizon) AS observation_date",
        "horizon",
        "value AS last_value",
        "forecast",
    )


def backtest_forecasts(
    facts: DataFrame, dim: DataFrame, max_steps: float = MAX_STEPS
) -> DataFrame:
    """Hold out and forecast each monthly series' last six observations, alongside a naive last-value baseline."""
    return (
        _fit_and_forecast(facts, dim, HORIZON, max_steps)
        .where(col("readings") >= MIN_READINGS)
        .selectExpr(
            "series_id",
            "ahead[place].observation_date AS observation_date",
            "horizon",
            "ahead[place].value AS actual",
            "value AS naive",
            "forecast",
        )
    )


def median_error_ratio(forecasts: DataFrame) -> float | None:
    """Return the median across series of forecast MAE divided by naive MAE. Values below 1 beat the baseline."""
    ratio = F.expr(
        "try_divide(sum(abs(forecast - actual)), sum(abs(naive - actual))) AS ratio"
    )
    return (
        forecasts.groupBy("series_id")
        .agg(ratio)
        .agg(percentile_approx("ratio", 0.5))
        .first()[0]
    )


def forecast_and_report(facts: DataFrame, dim: DataFrame) -> DataFrame:
    forecasts = backtest_forecasts(facts, dim)
    log.info(
        "median error ratio against the naive forecast: %s",
        median_error_ratio(forecasts),
    )
    return forecasts
