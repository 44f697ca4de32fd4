"""Exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ebbmark.operators.skew.groups import group_sum, grouped, sum_so_far
from ebbmark.session import checkpointed


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    *aggregates: Column,
) -> DataFrame:
    """Compute the median of each group's non-null values, averaging the middle two for an even count.

    Spark's built-in ``median`` holds a group's distinct values in a single task's memory. This builds a
    histogram first and locates the median by cumulative count. Additional ``aggregates`` are evaluated
    over that histogram, which has the column named by ``value_col`` and a ``count`` column.
    """
    histogram_df = checkpointed(
        df.where(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    cumulative_counts = (
        grouped(histogram_df, *keys)
        .ordered_by(value_col)
        .scan(_reached=sum_so_far("count"), _size=group_sum("count"))
    )
    lower_median = F.min(when(col("_reached") * 2 >= col("_size"), col(value_col)))
    upper_median = F.min(when(col("_reached") * 2 > col("_size"), col(value_col)))
    return cumulative_counts.rows.groupBy(*keys).agg(
        *aggregates, (lower_median / 2 + upper_median / 2).alias(output_col)
    )
