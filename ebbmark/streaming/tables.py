"""Specs for the tables maintained by the streaming jobs that read the raw log."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from ebbmark.warehouse.specs import (
    SERIES_YEAR_PARTITION_EXPR,
    bucket_partition_expr,
    month_partition_expr,
)
from ebbmark.warehouse.table import TableSpec


def _base_observation_schema() -> StructType:
    return (
        StructType()
        .add("series_id", StringType())
        .add("observation_date", DateType())
        .add("vintage_date", TimestampNTZType())
    )


SEEN_VERSIONS = TableSpec(
    "seen_versions",
    _base_observation_schema().add("value", DoubleType()),
    partition_by=SERIES_YEAR_PARTITION_EXPR,
    rebalance=True,
)

REVISION_EVENTS = TableSpec(
    "revision_events",
    _base_observation_schema()
    .add("old_value", DoubleType())
    .add("new_value", DoubleType()),
    partition_by=bucket_partition_expr("series_id"),
    rebalance=True,
)

LIVE_LATEST_VALUES = TableSpec(
    "latest_board",
    StructType()
    .add("series_id", StringType())
    .add("title", StringType())
    .add("category", StringType())
    .add("observation_date", DateType())
    .add("value", DoubleType())
    .add("vintage_date", TimestampNTZType()),
    key=("series_id",),
    partition_by=bucket_partition_expr("series_id"),
)

# Inputs to the macro composite: the latest observation of four series per economy, and the latest
# vintage of each CPI observation date.
FACTOR_OBSERVATIONS = TableSpec(
    "factor_figures",
    StructType()
    .add("economy", StringType())
    .add("code", StringType())
    .add("observation_date", DateType())
    .add("vintage_date", TimestampNTZType())
    .add("value", DoubleType()),
    partition_by=bucket_partition_expr("economy"),
    rebalance=True,
)

LIVE_REGIMES = TableSpec(
    "live_regimes",
    StructType()
    .add("economy", StringType())
    .add("factor_count", IntegerType())
    .add("composite_score", LongType())
    .add("macro_regime", StringType()),
    partition_by=bucket_partition_expr("economy"),
    rebalance=True,
)

REGIME_ALERTS = TableSpec(
    "regime_alerts",
    StructType()
    .add("economy", StringType())
    .add("from_regime", StringType())
    .add("to_regime", StringType())
    .add("batch_number", LongType()),
)

DAILY_VOLUME = TableSpec(
    "daily_volume",
    StructType()
    .add("economy", StringType())
    .add("vintage_day", DateType())
    .add("raw_rows", LongType())
    .add("missing_rows", LongType())
    .add("future_rows", LongType())
    .add("newest_date", DateType()),
    key=("economy", "vintage_day"),
    partition_by=month_partition_expr("vintage_day"),
)
