"""Predict the probability that an economy is in recession six months ahead, with one model for all economies."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    dayofmonth,
    expr,
    lit,
    when,
)

from ebbmark.functions.dates import month_number
from ebbmark.models.fitting import evaluate_predictions, clip
from ebbmark.operators.regimes import monthly_indicator_panel
from ebbmark.session import checkpointed

log = logging.getLogger(__name__)

MONTHS_AHEAD = 6

# Clip features to +/- these limits so that an outlier (e.g. a misplaced decimal point) doesn't dominate a prediction.
FEATURE_LIMITS = {
    "spread": 4.0,
    "spread_move": 2.0,
    "spread_over_year": 4.0,
    "leading_index": 5.0,
    "leading_index_move": 3.0,
    "unemployment_move": 1.0,
}


def _build_features(limits: Mapping[str, float]) -> Column:
    """Build a feature array from current values and recent trends. All windows are trailing to avoid look-ahead."""
    window = Window.partitionBy("economy").orderBy(month_number("month_start"))

    def rolling_mean(name: str, n_months: int) -> Column:
        return avg(name).over(window.rangeBetween(1 - n_months, 0))

    def diff_from_rolling_mean(name: str) -> Column:
        return col(name) - rolling_mean(name, 4)

    features = {
        "spread": col("spread"),
        "spread_move": diff_from_rolling_mean("spread"),
        "spread_over_year": rolling_mean("spread", 12),
        "leading_index": col("leading_index"),
        "leading_index_move": diff_from_rolling_mean("leading_index"),
        "unemployment_move": diff_from_rolling_mean("unemployment"),
    }
    return array(
        *(
            clip(value, limits[name]) if name in limits else value
            for name, value in features.items()
        )
    )


def build_examples(
    facts: DataFrame,
    labels: DataFrame,
    test_from: date,
    limits: Mapping[str, float] = FEATURE_LIMITS,
) -> DataFrame:
    """Return the features, outcome and data split for each economy and month that has all three core indicators."""
    outcomes = labels.where(dayofmonth("label_month") == 1).select(
        "economy",
        add_months("label_month", -MONTHS_AHEAD).alias("month_start"),
        col("in_recession").alias("outcome"),
    )
    split = (
        when(col("outcome").isNull(), "score")
        .when(col("month_start") < lit(test_from), "train")
        .otherwise("test")
    )
    return (
        monthly_indicator_panel(facts)
        .withColumn("features", _build_features(limits))
        .dropna(subset=["spread", "unemployment", "leading_index"])
        .join(outcomes, ["economy", "month_start"], "left")
        .select(
            "economy", "month_start", split.alias("data_split"), "outcome", "features"
        )
    )


def fit(train: DataFrame) -> LogisticRegressionModel | None:
    """Fit an L2-regularised logistic regression. Return None unless ``train`` contains both classes."""
    if train.select("outcome").distinct().count() < 2:
        return None
    labelled = train.select(
        array_to_vector("features").alias("features"), expr("double(outcome) AS label")
    )
    return LogisticRegression(family="binomial", regParam=0.02, tol=1e-6).fit(labelled)


def score(examples: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Replace ``features`` with the predicted ``probability``, which defaults to 0.5 if there is no model."""
    passthrough_columns = [name for name in examples.columns if name != "features"]
    if model is None:
        return examples.select(*passthrough_columns, lit(0.5).alias("probability"))
    scored = model.transform(
        examples.withColumn("features", array_to_vector("features"))
    )
    return scored.select(
        *passthrough_columns,
        F.round(vector_to_array("probability")[1], 6).alias("probability"),
    )


def train_and_score(
    facts: DataFrame,
    labels: DataFrame,
    test_from: date,
    model_path: str,
    limits: Mapping[str, float] = FEATURE_LIMITS,
) -> DataFrame:
    """Train on the labelled months before ``test_from``, save and reload the model, then score all months."""
    examples = checkpointed(build_examples(facts, labels, test_from, limits))
    model = fit(examples.where("data_split = 'train'"))
    if model is not None:
        model.save(model_path)
        model = LogisticRegressionModel.load(model_path)
    scored = score(examples, model)
    log.info(
        "recession model on the test months: %s",
        evaluate_predictions(scored.where("data_split = 'test'"), "outcome"),
    )
    return scored
