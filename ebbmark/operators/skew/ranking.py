"""Top-N rows per group and global row numbers, without moving a whole group or table into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from ebbmark.session import checkpointed

# monotonically_increasing_id() stores the partition ID in the upper bits and the row index in the lower 33.
_PARTITION_SHIFT = 33


def newest_per_group(
    df: DataFrame, group_col: str, order_cols: Sequence[str], limit: int
) -> DataFrame:
    """Return each group's top ``limit`` rows by descending ``order_cols``, ranked from 1 in ``recency``.

    For limits up to 1,000, Spark applies the limit within each input partition before the shuffle.
    """
    window = Window.partitionBy(group_col).orderBy(*map(desc, order_cols))
    return df.withColumn("recency", row_number().over(window)).where(
        col("recency") <= limit
    )


def number_rows(
    df: DataFrame, order_cols: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based global row number ordered by ``order_cols``, using a range sort and per-partition offsets."""
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    indexed_df = checkpointed(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    ).withColumns(
        {
            "_range": shiftright(output_col, _PARTITION_SHIFT),
            output_col: col(output_col) % (1 << _PARTITION_SHIFT),
        }
    )
    # This unpartitioned window only processes one row per shuffle partition.
    partition_offset = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets_df = (
        indexed_df.groupBy("_range")
        .count()
        .select("_range", partition_offset.alias("_offset"))
    )
    numbered_df = indexed_df.join(broadcast(offsets_df), "_range").withColumn(
        output_col, col(output_col) + col("_offset") + 1
    )
    return numbered_df.select(output_col, *df.columns)
