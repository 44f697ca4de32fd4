"""Each economy's common activity factor: the first principal component of its monthly changes.

An economy can have any number of series, but the number of months is limited. The component is therefore computed
as a vector over months, after blockwise QR decomposition reduces the score matrix to a bounded number of rows
while preserving its Gram matrix. Each series' loading is the dot product of its z-scores with that vector.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    ceil,
    col,
    count,
    expr,
    greatest,
    isnan,
    lit,
    monotonically_increasing_id,
    pmod,
    stddev_pop,
    try_divide,
    xxhash64,
)

from ebbmark.functions.dates import month_from_number
from ebbmark.functions.identifiers import extract_economy
from ebbmark.functions.numbers import NEGLIGIBLE_DEVIATION
from ebbmark.operators.dimension import filter_by_frequency
from ebbmark.operators.ragged import collect_sorted_arrays, pack, to_matrix
from ebbmark.operators.series import monthly_changes
from ebbmark.operators.skew.joins import join_aggregate
from ebbmark.session import checkpointed, staged

MIN_CHANGES = 24

_BLOCK_SIZE = 4096
# ``weight`` is the row's coefficient in the sum of the economy's series, which determines the factor's sign.
_SCORES_SCHEMA = "economy string, month array<int>, score array<double>, weight double"
_DIRECTION_SCHEMA = (
    "economy string, first_month int, direction array<double>, explained_share double"
)


def common_activity_factor(
    facts: DataFrame, dim: DataFrame, block_size: int = _BLOCK_SIZE
) -> DataFrame:
    """Return each monthly series' loading on its economy's factor, and the factor's explained variance ratio."""
    return _with_loadings(facts, dim, block_size).select(
        "series_id", "economy", "loading", "explained_share"
    )


def activity_index(
    facts: DataFrame, dim: DataFrame, block_size: int = _BLOCK_SIZE
) -> DataFrame:
    """Compute the factor per economy and month as the loading-weighted sum of the series' standardised changes."""
    terms = _with_loadings(facts, dim, block_size).selectExpr(
        "economy", "loading", "inline(arrays_zip(month, score))"
    )
    return terms.groupBy(
        "economy", month_from_number("month").alias("month_start")
    ).agg(
        count("*").alias("series_count"),
        F.sum(col("loading") * col("score")).alias("activity"),
    )


def _with_loadings(facts: DataFrame, dim: DataFrame, block_size: int) -> DataFrame:
    scores = checkpointed(_standard_scores(facts, dim))
    reduced_df = _reduce_rows(
        scores.select("economy", "month", "score", lit(1.0).alias("weight")), block_size
    )
    directions = reduced_df.groupBy("economy").applyInArrow(
        _principal_direction, _DIRECTION_SCHEMA
    )
    products_sql = "zip_with(month, score, (m, z) -> z * direction[m - first_month])"
    loading = expr(f"aggregate({products_sql}, 0D, (total, x) -> total + x)")
    return join_aggregate(scores, directions, "economy").withColumn("loading", loading)


def _standard_scores(facts: DataFrame, dim: DataFrame) -> DataFrame:
    series_window = Window.partitionBy("series_id")
    # Z-scores are scale-invariant, so divide by the largest absolute change to prevent overflow when squaring.
    changes = (
        monthly_changes(filter_by_frequency(facts, dim, "Monthly"))
        .withColumn("unit", F.max(F.abs("change")).over(series_window))
        .withColumn("change", try_divide("change", "unit"))
        .withColumns(
            {
                "count": count("*").over(series_window),
                "mean": avg("change").over(series_window),
                "deviation": stddev_pop("change").over(series_window),
            }
        )
    )
    has_variance = ~isnan("deviation") & (
        col("deviation") * col("unit") >= NEGLIGIBLE_DEVIATION
    )
    eligible_df = changes.where((col("count") >= MIN_CHANGES) & has_variance)
    scores = eligible_df.selectExpr(
        "series_id", "month", "(change - mean) / deviation AS score"
    )
    return collect_sorted_arrays(scores, ["series_id"], "month", "score").withColumn(
        "economy", extract_economy()
    )


def _reduce_rows(rows: DataFrame, block_size: int) -> DataFrame:
    """Reduce large economies by blockwise QR until each fits in one block. A block yields at most one row per month."""
    while True:
        n_months = F.max(array_max("month")) - F.min(array_min("month")) + 1
        # A block with at least four times as many rows as months is guaranteed to shrink.
        n_blocks = ceil(count("*") / greatest(lit(block_size), 4 * n_months))
        large_economies = (
            rows.groupBy("economy").agg(n_blocks.alias("blocks")).where("blocks > 1")
        )
        if large_economies.isEmpty():
            return rows
        # Hash the row ID rather than the content, so duplicate series are also distributed across blocks.
        block_id = pmod(xxhash64(monotonically_increasing_id()), "blocks")
        large_economies = staged(large_economies)
        assigned_df = checkpointed(
            rows.join(large_economies, "economy").withColumn("block", block_id)
        )
        reduced_df = assigned_df.groupBy("economy", "block").applyInArrow(
            _reduce_block, _SCORES_SCHEMA
        )
        rows = checkpointed(
            rows.join(large_economies, "economy", "left_anti").union(reduced_df)
        )


def _to_score_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    months, scores = to_matrix(rows["month"], rows["score"])
    return months, np.nan_to_num(scores)


def _reduce_block(block: pa.Table) -> pa.Table:
    months, scores = _to_score_matrix(block)
    q, r = np.linalg.qr(scores)
    lengths = np.full(len(r), len(months))
    return pa.table(
        {
            "economy": pa.repeat(block["economy"][0], len(r)),
            "month": pack(np.tile(months, len(r)), lengths),
            "score": pack(r.ravel(), lengths),
            "weight": block["weight"].to_numpy() @ q,
        }
    )


def _principal_direction(rows: pa.Table) -> pa.Table:
    """Compute the per-month weights whose dot product with a series' z-scores gives its loading."""
    months, scores = _to_score_matrix(rows)
    _, singular_values, vt = np.linalg.svd(scores, full_matrices=False)
    component = vt[0] / singular_values[0]
    direction = np.zeros(months[-1] - months[0] + 1)
    direction[months - months[0]] = (
        component if rows["weight"].to_numpy() @ scores @ component >= 0 else -component
    )
    return pa.table(
        {
            "economy": rows["economy"][:1],
            "first_month": months[:1],
            "direction": pack(direction, np.array([len(direction)])),
            "explained_share": singular_values[:1] ** 2 / np.sum(singular_values**2),
        }
    )
