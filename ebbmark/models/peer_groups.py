"""Peer groups of economies with similar unemployment, inflation and interest rates."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    struct,
    when,
)

from ebbmark.functions.dates import prior_year_value
from ebbmark.functions.identifiers import CPI, RATE_10Y, UNEMPLOYMENT
from ebbmark.functions.numbers import NEGLIGIBLE_DEVIATION, percent_change
from ebbmark.models.fitting import clip
from ebbmark.operators.series import finite_facts, indicator_rows
from ebbmark.session import checkpointed

MEASURES = {
    "mean_unemployment": UNEMPLOYMENT,
    "mean_inflation": CPI,
    "mean_rate": RATE_10Y,
}

# Prevents overflow when extreme values are squared.
_MAX_MEASURE = 1e150
_NUM_RESTARTS = 10


def economy_profiles(facts: DataFrame) -> DataFrame:
    """Return the long-run mean of each measure per economy, dropping economies that lack any of the three."""
    indicators = indicator_rows(finite_facts(facts), *MEASURES.values()).repartition(
        "economy"
    )
    with_prior_year = indicators.withColumn(
        "prior", prior_year_value(["economy", "code"])
    )
    reading = when(col("code") == CPI, percent_change("value", "prior")).otherwise(
        col("value")
    )
    means = [
        avg(when(col("code") == code, reading)).alias(name)
        for name, code in MEASURES.items()
    ]
    return with_prior_year.groupBy("economy").agg(*means).dropna()


def _standardise_profiles(profiles: DataFrame) -> DataFrame:
    measures = [clip(col(name), _MAX_MEASURE) for name in MEASURES]
    moments = profiles.agg(
        *(struct(avg(measure), stddev_pop(measure)) for measure in measures)
    ).first()

    def z_score(measure: Column, mean: float | None, stddev: float | None) -> Column:
        if (stddev or 0) < NEGLIGIBLE_DEVIATION:
            return lit(0.0)
        # Round the moments to remove floating-point noise that depends on Spark's summation order.
        return (measure - float(f"{mean:.12g}")) / float(f"{stddev:.12g}")

    z_scores = (
        z_score(measure, *moment)
        for measure, moment in zip(measures, moments, strict=True)
    )
    return profiles.withColumn("point", array(*z_scores))


def cluster_economies(facts: DataFrame, k: int = 4) -> DataFrame:
    """Return each economy's profile and ``cluster_id``, running k-means to convergence on the standardised measures.

    Produces ``k`` non-empty clusters, or one per distinct profile if there are fewer than ``k``.
    """
    economies = _standardise_profiles(checkpointed(economy_profiles(facts)))
    # k-means|| seeds per partition, so fixed partitioning and row order keep the results reproducible.
    points = (
        economies.groupBy("point")
        .agg(count("*").alias("weight"))
        .sortWithinPartitions("point")
    )
    points = checkpointed(points.withColumn("features", array_to_vector("point")))
    sample_points = [row.point for row in points.limit(k + 1).collect()]
    if len(sample_points) <= k:
        cluster_id = (
            array_position(
                lit(sorted(sample_points)).cast("array<array<double>>"), col("point")
            )
            - 1
        )
        return economies.select(
            "economy", *MEASURES, cluster_id.cast("int").alias("cluster_id")
        )

    for seed in range(_NUM_RESTARTS):
        model = KMeans(
            k=k, weightCol="weight", initSteps=k, maxIter=300, tol=0.0, seed=seed
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            predictions = model.transform(
                economies.withColumn("features", array_to_vector("point"))
            )
            return predictions.select(
                "economy", *MEASURES, col("prediction").alias("cluster_id")
            )
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_NUM_RESTARTS} attempts"
    )


def cluster_centres(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and centroid, in the measures' original units."""
    means = (avg(name).alias(name) for name in MEASURES)
    return clustered.groupBy("cluster_id").agg(count("*").alias("economies"), *means)
