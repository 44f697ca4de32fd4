"""Joins that remain eligible for Spark's skew join optimisation."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_aggregate(
    df: DataFrame, aggregated_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join ``df`` to a DataFrame aggregated by the same ``keys``.

    Adaptive query execution only splits a skewed partition if both sides come directly from a shuffle.
    An aggregate on the join keys would skip that shuffle, so its few rows are rebalanced to force one.
    """
    return df.join(aggregated_df.hint("rebalance"), list(keys), how)
