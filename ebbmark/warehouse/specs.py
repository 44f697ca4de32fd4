"""Specs for the warehouse tables."""

from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from ebbmark import schemas
from ebbmark.functions.dates import utc_now
from ebbmark.operators.runs import RUNNING
from ebbmark.warehouse.table import TableSpec


def month_partition_expr(column: str) -> str:
    return f"year(to_date({column})) * 100 + month(to_date({column}))"


def bucket_partition_expr(column: str) -> str:
    return f"1 + pmod(xxhash64({column}), {{buckets}})"


# Tasks write ranges of partitions, so the bucket comes first to avoid skew. Ordering by year first
# would give one task the many small files of all the early years.
SERIES_YEAR_PARTITION_EXPR = (
    f"({bucket_partition_expr('series_id')}) * 10000L + year(observation_date)"
)


def _copy_schema(schema: StructType) -> StructType:
    return StructType(list(schema))


# Raw rows and facts record their source response, which makes loads idempotent.
# These lineage columns are null for rows restored from an export.
RAW = TableSpec(
    "raw_observations",
    _copy_schema(schemas.RAW_OBSERVATIONS)
    .add("response_id", LongType())
    .add("array_index", IntegerType()),
    partition_by=month_partition_expr("vintage_date"),
    defaults={"vintage_date": utc_now},
)

FACTS = TableSpec(
    "fact_observations",
    _copy_schema(schemas.FACT_OBSERVATIONS).add("response_id", LongType()),
    key=schemas.FACT_KEY,
    partition_by=SERIES_YEAR_PARTITION_EXPR,
    defaults={"is_revised": lambda: lit(False), "loaded_at": utc_now},
)

DIM = TableSpec("dim_series", schemas.DIM_SERIES, key=("series_id",))

RUNS = TableSpec(
    "load_runs",
    schemas.LOAD_RUNS,
    key=("run_id",),
    defaults={"started_at": utc_now, "status": lambda: lit(RUNNING)},
)

ROLES = TableSpec("series_roles", schemas.SERIES_ROLES)

RECEIPTS = TableSpec(
    "receipts",
    StructType()
    .add("endpoint", StringType(), nullable=False)
    .add("response_id", LongType(), nullable=False)
    .add("run_id", StringType(), nullable=False)
    .add("accepted", BooleanType())
    .add("raw_rows", LongType()),
)

RUN_REGIMES = TableSpec(
    "run_regimes",
    StructType()
    .add("run_id", StringType())
    .add("economy", StringType(), nullable=False)
    .add("judged_at", TimestampNTZType(), nullable=False)
    .add("composite_score", LongType())
    .add("macro_regime", StringType())
    .add("previous_regime", StringType()),
    defaults={"judged_at": utc_now},
)

QUARANTINE = TableSpec(
    "quarantine",
    _copy_schema(schemas.RESPONSES)
    .add("endpoint", StringType(), nullable=False)
    .add("reason", StringType(), nullable=False),
    partition_by=month_partition_expr("requested_at"),
)

QA_RESULTS = TableSpec(
    "qa_results",
    StructType()
    .add("economy", StringType())
    .add("check_name", StringType())
    .add("observed", LongType())
    .add("passed", BooleanType()),
)

# JSON lines, for schedulers and alerting tools that don't read Parquet.
REGIME_FLAGS = TableSpec(
    "regime_flags",
    StructType()
    .add("economy", StringType())
    .add("from", StringType())
    .add("to", StringType())
    .add("composite_score", LongType())
    .add("previous_run_id", StringType()),
    file_format="json",
)

VINTAGE_INTERVALS = TableSpec(
    "vintage_intervals",
    StructType()
    .add("series_id", StringType())
    .add("observation_date", DateType())
    .add("valid_from", TimestampNTZType())
    .add("valid_to", TimestampNTZType())
    .add("value", DoubleType())
    .add("version_count", LongType()),
)
