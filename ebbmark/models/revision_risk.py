"""Predict the probability that an observation's initial value will be revised, to help prioritise backfills.

Revisions mostly depend on the type of series and on the observation's age when first seen. The model
is a hierarchy of revision rates, from the overall rate down to a rate per code and age, each shrunk
towards its parent level. A per-series factor then scales the odds according to the series' observed
versus expected revisions. Fitting only aggregates counts, so it takes two passes regardless of data size.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    floor,
    greatest,
    lit,
    log2,
    to_date,
    when,
)

from ebbmark.functions.dates import timestamp_literal
from ebbmark.functions.identifiers import extract_code
from ebbmark.models.fitting import PARAMETER_DECIMALS, evaluate_predictions
from ebbmark.operators.dimension import with_series_attributes
from ebbmark.operators.vintages import version_summaries
from ebbmark.schemas import FACT_KEY
from ebbmark.session import checkpointed, staged
from ebbmark.warehouse.snapshots import Snapshot, SnapshotStore

log = logging.getLogger(__name__)

# Ordered from coarsest to finest: each level refines the previous one.
_BACKOFF_LEVELS = {
    "by_frequency_and_age": ["frequency", "age"],
    "by_code_and_age": ["frequency", "age", "code"],
}
# Pseudo-counts: observations shrink a level towards its parent, and revisions shrink a series' odds factor towards 1.
_PRIOR_OBSERVATIONS = 20.0
_PRIOR_REVISIONS = 2.0


def build_examples(raw: DataFrame, dim: DataFrame, test_from: datetime) -> DataFrame:
    """Return first-vintage features and the ``revised`` label for each observation with at least two versions."""
    age_days = greatest(datediff(to_date("first_vintage"), "observation_date"), lit(0))
    return with_series_attributes(
        version_summaries(raw).where("version_count > 1"), dim, "frequency"
    ).select(
        *FACT_KEY,
        "first_vintage",
        when(col("first_vintage") < timestamp_literal(test_from), "train")
        .otherwise("test")
        .alias("data_split"),
        col("is_revised").alias("revised"),
        coalesce("frequency", lit("")).alias("frequency"),
        coalesce(extract_code(), lit("")).alias("code"),
        # Bucket age on a log scale: each bucket spans about 1.4 times as many days as the previous one.
        floor(2 * log2(age_days + 1)).alias("age"),
    )


def _sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.sum("figures").alias("figures"), F.sum("revisions").alias("revisions")
    )


def _predict_revision_rate(df: DataFrame, model: dict[str, DataFrame]) -> DataFrame:
    """Add the smoothed revision ``rate`` from the finest backoff level that matches each row."""
    df = df.withColumn("rate", model["overall"].select("rate").scalar())
    for level, keys in _BACKOFF_LEVELS.items():
        with_counts = df.join(
            model[level].selectExpr(*keys, "figures AS seen", "revisions AS changed"),
            keys,
            "left",
        )
        smoothed_rate = (col("changed") + _PRIOR_OBSERVATIONS * col("rate")) / (
            col("seen") + _PRIOR_OBSERVATIONS
        )
        df = with_counts.withColumn("rate", coalesce(smoothed_rate, "rate")).drop(
            "seen", "changed"
        )
    return df


def fit(train: DataFrame) -> dict[str, DataFrame]:
    """Fit the model and return its tables by name. The overall rate is null unless ``train`` contains both classes."""
    counts = checkpointed(
        train.groupBy("series_id", "frequency", "age", "code").agg(
            count("*").alias("figures"), count_if("revised").alias("revisions")
        )
    )
    model = {
        level: _sum_counts(counts, *keys) for level, keys in _BACKOFF_LEVELS.items()
    }
    rate = "IF(revisions BETWEEN 1 AND figures - 1, revisions / figures, NULL) AS rate"
    model["overall"] = _sum_counts(counts).selectExpr(rate)

    def ratio_sql(observed: str, expected: str) -> str:
        return f"((sum({observed}) + {_PRIOR_REVISIONS}D) / (sum({expected}) + {_PRIOR_REVISIONS}D))"

    factor = f"{ratio_sql('revisions', 'figures * rate')} / {ratio_sql('figures - revisions', 'figures * (1 - rate)')}"
    model["by_series"] = (
        _predict_revision_rate(counts, model)
        .groupBy("series_id")
        .agg(F.round(expr(factor), PARAMETER_DECIMALS).alias("odds_factor"))
    )
    return model


def score(examples: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Predict the revision ``probability`` with a saved model, defaulting to 0.5 if its overall rate is null."""
    model = {name: snapshot.table(name) for name in snapshot.schemas}
    weighted_rate = col("rate") * coalesce("odds_factor", lit(1.0))
    probability = coalesce(weighted_rate / (weighted_rate + 1 - col("rate")), lit(0.5))
    scored = _predict_revision_rate(examples, model).join(
        model["by_series"], "series_id", "left"
    )
    return scored.select(
        *FACT_KEY,
        "first_vintage",
        "data_split",
        "revised",
        probability.alias("probability"),
    )


def train_and_score(
    raw: DataFrame, dim: DataFrame, test_from: datetime, model_store: SnapshotStore
) -> DataFrame:
    """Train on observations first seen before ``test_from``, save the model, then score all examples with it."""
    examples = staged(build_examples(raw, dim, test_from))
    scored = score(
        examples, model_store.publish(fit(examples.where("data_split = 'train'")))
    )
    log.info(
        "revision model on the test figures: %s",
        evaluate_predictions(scored.where("data_split = 'test'"), "revised"),
    )
    return scored
