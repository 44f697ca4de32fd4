"""Approximate monitoring metrics whose shuffle size and memory use are independent of cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
    year,
)

from ebbmark.functions.dates import month_start
from ebbmark.operators.dimension import with_category
from ebbmark.operators.series import year_over_year
from ebbmark.schemas import FACT_KEY

# A theta sketch of 2**14 entries is exact up to that many values and has a standard error of 0.8% beyond.
_LOG_SKETCH_ENTRIES = 14
# Partial sketches are merged in this many buckets first, so that no single task merges them all.
_SLICES = 32
# The rank error of percentile_approx is at most the group size divided by this value.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def approx_distinct_counts(raw: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct series and observation counts per load month.

    A union of theta sketches depends only on the set of values, so neither duplicates nor the
    assignment of rows to buckets affect the estimates.
    """
    keys_by_metric = {"approx_series": ["series_id"], "approx_observations": FACT_KEY}
    hashed = raw.select(
        month_start("vintage_date").alias("month_start"),
        (spark_partition_id() % _SLICES).alias("slice"),
        *(xxhash64(*columns).alias(name) for name, columns in keys_by_metric.items()),
    )
    partial_sketches = hashed.groupBy("month_start", "slice").agg(
        count("*").alias("raw_rows"),
        *(
            theta_sketch_agg(name, _LOG_SKETCH_ENTRIES).alias(name)
            for name in keys_by_metric
        ),
    )
    estimates = (
        theta_sketch_estimate(theta_union_agg(name, _LOG_SKETCH_ENTRIES)).alias(name)
        for name in keys_by_metric
    )
    return partial_sketches.groupBy("month_start").agg(
        F.sum("raw_rows").alias("raw_rows"), *estimates
    )


def yoy_quantiles(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of year-over-year changes per category and year."""
    changes = with_category(
        year_over_year(facts).where("yoy_pct_change IS NOT NULL"), dim
    )
    summaries = changes.groupBy(
        "category", year("observation_date").alias("observation_year")
    ).agg(
        count("*").alias("change_count"),
        percentile_approx(
            "yoy_pct_change", list(_QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_exprs = (
        f"quantiles[{index}] AS {name}" for index, name in enumerate(_QUANTILES)
    )
    return summaries.selectExpr("* EXCEPT (quantiles)", *quantile_exprs)


def find_heavy_hitters(raw: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every series with at least ``min_share`` of the raw rows, and none with less than half that share.

    A frequent-items sketch with n counters has an error below 3.5 / n of its input rows. With
    16 / ``min_share`` counters that is under a quarter of ``min_share``, so a threshold of
    0.75 * ``min_share`` satisfies both guarantees.
    """
    top_k = int(2 / min_share)
    num_counters = int(16 / min_share)
    top_k_by_bucket = raw.groupBy(
        pmod(xxhash64("series_id"), lit(_SLICES)).alias("slice")
    ).agg(
        count("*").alias("slice_rows"),
        expr(f"approx_top_k(series_id, {top_k}, {num_counters})").alias("heaviest"),
    )
    # The unpartitioned window processes only one row per bucket.
    candidates = top_k_by_bucket.selectExpr(
        "sum(slice_rows) OVER () AS total_rows", "heaviest"
    ).select(inline("heaviest").alias("series_id", "approx_rows"), "total_rows")
    return candidates.where(col("approx_rows") >= 0.75 * min_share * col("total_rows"))
