"""Explicit schemas for all input tables. The library never infers a schema.

Non-nullable fields are required: the warehouse rejects writes with nulls in them.
Timestamps are stored as UTC without a time zone, so results do not depend on the session time zone.
"""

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

FACT_KEY = ("series_id", "observation_date")

RESPONSES = (
    StructType()
    .add("response_id", LongType(), nullable=False)
    .add("run_id", StringType(), nullable=False)
    .add("requested_at", TimestampNTZType(), nullable=False)
    .add("series_id", StringType(), nullable=False)
    .add("http_status", IntegerType())
    .add("body", StringType())
)

CATALOG = (
    StructType()
    .add("entry_no", LongType(), nullable=False)
    .add("series_id", StringType(), nullable=False)
    .add("title", StringType())
    .add("category", StringType())
    .add("frequency", StringType())
)

REQUESTED_SERIES = StructType().add("series_id", StringType(), nullable=False)

RAW_OBSERVATIONS = (
    StructType()
    .add("series_id", StringType(), nullable=False)
    .add("observation_date", DateType(), nullable=False)
    .add("value", StringType())
    .add("vintage_date", TimestampNTZType(), nullable=False)
    .add("run_id", StringType(), nullable=False)
)

FACT_OBSERVATIONS = (
    StructType()
    .add("series_id", StringType(), nullable=False)
    .add("observation_date", DateType(), nullable=False)
    .add("value", DoubleType())
    .add("is_revised", BooleanType())
    .add("loaded_at", TimestampNTZType(), nullable=False)
)

DIM_SERIES = (
    StructType()
    .add("series_id", StringType(), nullable=False)
    .add("title", StringType(), nullable=False)
    .add("units", StringType())
    .add("frequency", StringType())
    .add("seasonal_adjustment", StringType())
    .add("category", StringType())
    .add("notes", StringType())
    .add("last_updated", TimestampNTZType())
)

LOAD_RUNS = (
    StructType()
    .add("run_id", StringType(), nullable=False)
    .add("economy", StringType(), nullable=False)
    .add("started_at", TimestampNTZType(), nullable=False)
    .add("finished_at", TimestampNTZType())
    .add("series_count", IntegerType())
    .add("rows_loaded", IntegerType())
    .add("status", StringType())
    .add("error_msg", StringType())
    .add("macro_regime", StringType())
)

RECESSION_LABELS = (
    StructType()
    .add("economy", StringType(), nullable=False)
    .add("label_month", DateType(), nullable=False)
    .add("in_recession", BooleanType())
)

# Vintages published before the raw log begins. No load run wrote these rows, so they have no run_id.
VINTAGE_ARCHIVE = StructType(
    [field for field in RAW_OBSERVATIONS if field.name != "run_id"]
)

SERIES_ROLES = (
    StructType()
    .add("series_id", StringType(), nullable=False)
    .add("economy", StringType(), nullable=False)
    .add("role", StringType())
)

SCHEMAS_BY_TABLE = {
    "observation_responses": RESPONSES,
    "metadata_responses": RESPONSES,
    "series_catalog": CATALOG,
    "requested_series": REQUESTED_SERIES,
    "raw_observations": RAW_OBSERVATIONS,
    "fact_observations": FACT_OBSERVATIONS,
    "dim_series": DIM_SERIES,
    "load_runs": LOAD_RUNS,
    "recession_labels": RECESSION_LABELS,
    "vintage_archive": VINTAGE_ARCHIVE,
}
