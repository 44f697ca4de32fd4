"""Compare the skew-handling operators with plain Python reference implementations."""

import statistics
from itertools import groupby
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, every, expr, lit, spark_partition_id

from ebbmark.operators.skew import groups
from ebbmark.operators.skew.components import connected_components
from ebbmark.operators.skew.joins import join_aggregate
from ebbmark.operators.skew.medians import exact_median
from ebbmark.operators.skew.ranking import number_rows
from ebbmark.session import SMALL_INPUT_SETTINGS
from tests.builders import frame, rows_of, setting

SCHEMA = "key string, turn int, value long"


def generate_skewed_rows():
    """Generate rows for one hot key with long runs of nulls, one key with only null values, and a few small groups."""
    rng = Random(3)
    rows = [
        ("hot", i, None if i % 150 < 90 else rng.randrange(-50, 50)) for i in range(400)
    ]
    rows += [("void", i, None) for i in range(30)]
    rows += [
        (f"small {size}", i, rng.choice((None, 1, 2, 7)))
        for size in range(1, 8)
        for i in range(size)
    ]
    return rng.sample(rows, len(rows))


def group_values_by_key(rows):
    for key, group_rows in groupby(sorted(rows), key=lambda row: row[0]):
        yield key, [value for _, _, value in group_rows]


def test_running_aggregates_are_correct_across_partition_boundaries(hot_groups):
    def aggregate_non_null(values, agg_func):
        non_null_values = [value for value in values if value is not None]
        return agg_func(non_null_values) if non_null_values else None

    def last(values):
        return values[-1]

    rows = generate_skewed_rows()
    expected = [
        (
            key,
            i,
            *(aggregate_non_null(values[:i], agg_func) for agg_func in (last, max)),
            *(
                aggregate_non_null(values[: i + 1], agg_func)
                for agg_func in (last, max, sum)
            ),
            *(aggregate_non_null(values, agg_func) for agg_func in (max, sum)),
        )
        for key, values in group_values_by_key(rows)
        for i in range(len(values))
    ]
    agg_names = (
        "previous",
        "max_before",
        "last_known",
        "max_so_far",
        "sum_so_far",
        "group_max",
        "group_sum",
    )
    ordered_groups = groups.grouped(frame(SCHEMA, rows), "key").ordered_by("turn")
    result = ordered_groups.scan(
        **{name: getattr(groups, name)("value") for name in agg_names}
    )
    assert rows_of(result.rows, "key", "turn", *agg_names) == expected


def test_hot_key_is_detected_and_split_across_partitions(spark):
    df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 5000) AS key", "id AS turn"
    )
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        result = (
            groups.grouped(df, "key")
            .ordered_by("turn")
            .scan(place=groups.sum_so_far(lit(1)))
        )
        hot_key_df = result.rows.withColumn("task", spark_partition_id()).where(
            "key = -1"
        )
        partition_stats = (
            hot_key_df.groupBy("task")
            .agg(count("*"), every(expr("place = turn / 3 + 1")))
            .collect()
        )
    assert sum(size for _, size, _ in partition_stats) == 100_000
    assert len(partition_stats) >= 4
    assert all(is_correct for _, _, is_correct in partition_stats)


def test_join_aggregate_splits_hot_key(spark):
    session = spark.newSession()
    for name, value in SMALL_INPUT_SETTINGS.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    df = session.range(300_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, -1, id % 5000) AS key", "id"
    )
    joined_df = join_aggregate(df, df.groupBy("key").count(), "key")
    partition_stats = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*").alias("rows"), F.max("id"))
        .collect()
    )
    assert sum(partition.rows for partition in partition_stats) == 300_000
    assert max(partition.rows for partition in partition_stats) < 50_000


def test_medians_are_exact(hot_groups):
    rows = generate_skewed_rows()
    non_null_groups = group_values_by_key([row for row in rows if row[2] is not None])
    expected = [(key, statistics.median(values)) for key, values in non_null_groups]
    assert (
        rows_of(exact_median(frame(SCHEMA, rows), ["key"], "value", "median"))
        == expected
    )


def test_row_numbers_are_consecutive_across_partitions():
    rows = generate_skewed_rows()
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        numbered_rows = rows_of(
            number_rows(frame(SCHEMA, rows), [asc("key"), asc("turn")], "line")
        )
    assert numbered_rows == [
        (row_number, *row) for row_number, row in enumerate(sorted(rows), start=1)
    ]


def test_connected_components_on_long_chain_and_star_graphs():
    chain = Random(5).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 130)),
        (200, 200),
        (100, 150),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in (*range(101, 130), 150)
    ]
    assert rows_of(connected_components(frame("a int, b int", edges))) == expected


def test_any_number_of_hot_keys_can_be_isolated(spark, hot_groups):
    assert groups.grouped(
        spark.range(60_000).selectExpr("id % 12000 AS key"), "key"
    ).usual.isEmpty()
