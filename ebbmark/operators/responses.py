"""Validation and flattening of landed responses. An invalid response is rejected in full without affecting others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    inline_outer,
    lit,
    max_by,
    size,
    struct,
    transform,
    when,
)

from ebbmark.functions import payloads
from ebbmark.functions.numbers import is_number
from ebbmark.functions.payloads import is_json_null, iso_date
from ebbmark.operators.skew.groups import group_max, grouped
from ebbmark.operators.skew.joins import join_aggregate
from ebbmark.schemas import FACT_KEY
from ebbmark.session import (
    apply_defaults,
    repartition_by_row_count,
    estimate_weighted_row_count,
)

OBSERVATIONS = "observations"
METADATA = "metadata"
ACCEPTED = "accepted"
SERIES_ATTRIBUTES = ("title", "units", "frequency", "seasonal_adjustment", "notes")

# Response body schemas for the two endpoints. A binary field accepts only a JSON string.
_OBSERVATIONS_FIELD = "observations"
_OBSERVATION_ITEM = {"date": "string", "value": "binary"}
_SERIES_FIELD = "seriess"
_SERIES_ITEM = dict.fromkeys(("id", *SERIES_ATTRIBUTES), "binary") | {
    "notes": "variant"
}
_ENVELOPE = ("response_id", "run_id", "requested_at", "series_id", "http_status")


def _is_http_success() -> Column:
    return expr("coalesce(http_status BETWEEN 200 AND 299, false)")


def deduplicate_responses(
    responses: DataFrame, extra_attrs: DataFrame | None = None
) -> DataFrame:
    """Deduplicate by ``response_id`` and left join ``extra_attrs``, bounding the amount of text per partition.

    Duplicates are rare, so the bodies are shuffled first and sorted only once.
    """
    weight = (
        0 if responses.isStreaming else estimate_weighted_row_count(responses, "body")
    )
    deduped = repartition_by_row_count(responses, weight, "response_id").dropDuplicates(
        ["response_id"]
    )
    # Co-partition both sides, or the join might shuffle the bodies again.
    return (
        deduped
        if extra_attrs is None
        else deduped.join(
            repartition_by_row_count(extra_attrs, weight, "response_id"),
            "response_id",
            "left",
        )
    )


def _with_items(
    responses: DataFrame, field: str, item_schema: dict[str, str]
) -> DataFrame:
    """Parse the body's ``field`` array into an ``items`` column, which is null if there is no such array."""
    apply_defaults(responses.sparkSession, payloads.PARSER_SETTINGS)
    parsed = coalesce(
        payloads.parse_body("body"),
        payloads.parse_listed_fields("body", field, list(item_schema)),
    )
    schema = f"array<struct<{', '.join(f'{name}: {data_type}' for name, data_type in item_schema.items())}>>"
    items = when(
        payloads.is_valid_json("parsed", "body"),
        payloads.body_field("parsed", field, schema),
    )
    return (
        responses.withColumn("parsed", when(_is_http_success(), parsed))
        .withColumn("items", items)
        .drop("parsed")
    )


def _with_outcome(responses: DataFrame, is_malformed: Column, reason: str) -> DataFrame:
    outcome = (
        when(~_is_http_success(), "http_error")
        .when(col("items").isNull(), "bad_body")
        .when(is_malformed, reason)
        .otherwise(ACCEPTED)
    )
    return responses.withColumn("outcome", outcome)


def is_accepted() -> Column:
    return col("outcome") == ACCEPTED


def validate_observations(
    responses: DataFrame, extra_attrs: DataFrame | None = None
) -> DataFrame:
    """Validate responses from the observations endpoint, returning one row per response with its ``outcome``.

    The outcome is 'http_error', 'bad_body' (not a JSON object with an observations array), 'bad_observation'
    (an item lacks a valid date or a string value) or 'accepted'. Accepted rows include their
    ``observations``; rejected rows keep their ``body`` for the quarantine table.

    ``extra_attrs`` (one row per ``response_id``) adds columns without another shuffle of the bodies.
    """

    def parse_observation(item: Column, index: Column) -> Column:
        observation_date = iso_date(item.date)
        value = item.value.cast("string")
        return struct(
            index.alias("array_index"),
            observation_date.alias("observation_date"),
            value.alias("value"),
        )

    extra_cols = [] if extra_attrs is None else extra_attrs.drop("response_id").columns
    parsed = _with_items(
        deduplicate_responses(responses, extra_attrs),
        _OBSERVATIONS_FIELD,
        _OBSERVATION_ITEM,
    )
    typed = parsed.withColumn("items", transform("items", parse_observation))
    is_malformed = expr(
        "exists(items, item -> item.observation_date IS NULL OR item.value IS NULL)"
    )
    return _with_outcome(typed, is_malformed, "bad_observation").select(
        *_ENVELOPE,
        "outcome",
        when(is_accepted(), col("items")).alias("observations"),
        when(is_accepted(), size("items")).alias("observation_count"),
        when(~is_accepted(), col("body")).alias("body"),
        *extra_cols,
    )


def validate_metadata(responses: DataFrame) -> DataFrame:
    """Validate responses from the series endpoint, returning one row per response with its ``outcome``.

    The outcome is 'http_error', 'bad_body', 'bad_record' (the first series in the array lacks a required string
    field) or 'accepted'. Accepted rows include that series as ``record``; rejected rows keep their ``body``.
    """
    first_item = col("first")
    parsed = _with_items(
        deduplicate_responses(responses), _SERIES_FIELD, _SERIES_ITEM
    ).withColumn("first", get("items", 0))
    fields = {"series_id": first_item.id} | {
        name: first_item[name] for name in SERIES_ATTRIBUTES
    }
    string_fields = [
        field.try_cast("binary").cast("string").alias(name)
        for name, field in fields.items()
    ]
    with_record = parsed.withColumn("record", struct(*string_fields))
    is_malformed = col("record.notes").isNull() & ~is_json_null(first_item.notes)
    for required_field in (
        "series_id",
        *(name for name in SERIES_ATTRIBUTES if name != "notes"),
    ):
        is_malformed |= col(f"record.{required_field}").isNull()
    return _with_outcome(with_record, is_malformed, "bad_record").select(
        *_ENVELOPE,
        "outcome",
        when(is_accepted(), col("record")).alias("record"),
        when(~is_accepted(), col("body")).alias("body"),
    )


def rejected_responses(validated: DataFrame, endpoint: str) -> DataFrame:
    """Build quarantine rows for responses that failed observation or metadata validation."""
    return validated.where(~is_accepted()).select(
        lit(endpoint).alias("endpoint"),
        *_ENVELOPE,
        col("outcome").alias("reason"),
        "body",
    )


def failure_report(quarantine: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return quarantined responses for series in the catalog, with the rejection count per run and endpoint.

    Rejected observations are errors. Rejected metadata only leaves the series attributes unchanged, so it is a
    warning. The reason 'bad_record' is reported as 'bad_body'.
    """
    failures = filter_by_series(quarantine, catalog).select(
        "endpoint",
        "response_id",
        "run_id",
        "series_id",
        "http_status",
        when(col("reason") == "bad_record", "bad_body")
        .otherwise(col("reason"))
        .alias("reason"),
        when(col("endpoint") == OBSERVATIONS, "error")
        .otherwise("warning")
        .alias("severity"),
    )
    counts = failures.groupBy("endpoint", "run_id").agg(
        count("*").alias("run_rejected_count")
    )
    return join_aggregate(failures, counts, "endpoint", "run_id").select(
        *failures.columns, "run_rejected_count"
    )


def failing_series(validated: DataFrame) -> DataFrame:
    """Return series whose latest response was rejected, with the number of failures since the last accepted one.

    These failures do not fail the load, so the series go stale unless they are refetched. ``validated`` is
    read more than once, so pass a staged DataFrame.
    """
    order_cols = ("requested_at", "response_id")
    attempts = grouped(
        validated.select("series_id", *order_cols, "outcome", "http_status"),
        "series_id",
    ).ordered_by(*order_cols)
    sort_key = struct(*order_cols)
    with_last_accepted = attempts.scan(
        last_good=group_max(when(is_accepted(), sort_key))
    )
    return with_last_accepted.where(
        col("last_good").isNull() | (sort_key > col("last_good"))
    ).aggregate(
        count("*").alias("failed_attempts"),
        max_by("outcome", sort_key).alias("last_reason"),
        max_by("http_status", sort_key).alias("last_http_status"),
        F.max("requested_at").alias("last_attempt_at"),
        F.max("last_good.requested_at").alias("last_accepted_at"),
    )


def filter_by_series(responses: DataFrame, selected_series: DataFrame) -> DataFrame:
    """Keep responses whose series is in ``selected_series``, which may contain duplicates."""
    return responses.join(selected_series.select("series_id"), "series_id", "left_semi")


def explode_observations(validated: DataFrame) -> DataFrame:
    """Explode accepted responses into one raw-log row per observation, keeping each value as received."""
    # An inner explode would make Spark infer a filter that parses every body a second time.
    exploded = validated.select("*", inline_outer("observations")).where(
        "array_index IS NOT NULL"
    )
    vintage_date = col("requested_at").alias("vintage_date")
    return exploded.select(
        "response_id", "array_index", *FACT_KEY, "value", vintage_date, "run_id"
    )


def numeric_observations(observations: DataFrame) -> DataFrame:
    """Keep rows whose ``value`` is a numeric string and cast it to double."""
    return observations.where(is_number()).withColumn(
        "value", col("value").try_cast("double")
    )
