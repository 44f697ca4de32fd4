"""History derived from the raw log: replay, time travel and revisions.

A *version* is the numeric value logged for a series and date at one vintage. If that vintage has
several values, the maximum is used, so results are unaffected by duplicate rows and row order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    dense_rank,
    explode,
    lit,
    max_by,
    median,
    min_by,
    struct,
    to_date,
    when,
)

from ebbmark.functions.dates import timestamp_literal
from ebbmark.functions.numbers import is_number, parse_number
from ebbmark.operators.skew.groups import (
    Grouping,
    Groups,
    OrderedGroups,
    group_max,
    grouped,
    max_before,
    previous,
    sum_so_far,
    run_partitioned_by_series,
)
from ebbmark.schemas import FACT_KEY
from ebbmark.session import staged

# Sentinel response ID for restored rows. It sorts before every real response ID of the same vintage.
_UNKNOWN_RESPONSE = -(2**63)


def _parse_raw_values(raw_df: DataFrame) -> DataFrame:
    raw_response_id = (
        col("response_id") if "response_id" in raw_df.columns else lit(None)
    )
    response_id = coalesce(raw_response_id, lit(_UNKNOWN_RESPONSE)).alias("response_id")
    return raw_df.select(
        *FACT_KEY, "vintage_date", parse_number().alias("value"), response_id
    )


def _max_per_vintage(numbers: DataFrame, group: Grouping = grouped) -> Groups:
    """Deduplicate to the maximum ``value`` per series, date and vintage; it is null if no value was numeric."""
    value_cols = numbers.drop(*FACT_KEY, "vintage_date").columns
    return group(numbers, *FACT_KEY).best_per(
        ["vintage_date"], *value_cols, rank="value"
    )


def _versions(numbers: DataFrame, group: Grouping = grouped) -> Groups:
    return _max_per_vintage(numbers, group).where("value IS NOT NULL")


def _with_previous_version(
    numbers: DataFrame, group: Grouping = grouped
) -> OrderedGroups:
    ordered_versions = _versions(numbers, group).ordered_by("vintage_date")
    return ordered_versions.scan(
        old_value=previous("value"), previous_vintage=previous("vintage_date")
    )


def version_history(raw_df: DataFrame, group: Grouping = grouped) -> DataFrame:
    """Return every version, with ``old_value`` and ``previous_vintage`` taken from the preceding version."""
    return _with_previous_version(_parse_raw_values(raw_df), group).rows


def _is_revision() -> Column:
    return col("value") != col("old_value")


def version_summaries(raw_df: DataFrame) -> DataFrame:
    """Return the first and last version, version count and revision flag for each series and date."""
    return _versions(_parse_raw_values(raw_df)).aggregate(
        count("*").alias("version_count"),
        F.min("vintage_date").alias("first_vintage"),
        min_by("value", "vintage_date").alias("first_value"),
        F.max("vintage_date").alias("last_vintage"),
        max_by("value", "vintage_date").alias("last_value"),
        max_by("response_id", "vintage_date").alias("response_id"),
        (F.min("value") != F.max("value")).alias("is_revised"),
    )


def replay_facts(raw_df: DataFrame) -> DataFrame:
    """Return the facts produced by replaying the full log in order, each with its source response ID."""
    return version_summaries(raw_df).selectExpr(
        *FACT_KEY,
        "last_value AS value",
        "is_revised",
        "last_vintage AS loaded_at",
        "response_id",
    )


def facts_as_of(raw_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return point-in-time facts by replaying the log up to and including ``as_of`` (UTC)."""
    return replay_facts(
        raw_df.where(col("vintage_date") <= timestamp_literal(as_of))
    ).drop("response_id")


def latest_versions(raw_df: DataFrame) -> DataFrame:
    """Return the latest version per series and date. ``last_differed_at`` is the last vintage with another value."""
    return _with_previous_version(_parse_raw_values(raw_df)).aggregate(
        max_by("value", "vintage_date").alias("value"),
        F.max("vintage_date").alias("loaded_at"),
        max_by("response_id", "vintage_date").alias("response_id"),
        F.max(when(_is_revision(), col("previous_vintage"))).alias("last_differed_at"),
    )


def revision_events_from_parsed(numbers: DataFrame) -> DataFrame:
    """Compute :func:`revision_events` for log rows whose ``value`` is already parsed."""
    return run_partitioned_by_series(numbers, _revisions)


def _revisions(numbers: DataFrame, group: Grouping) -> DataFrame:
    revisions = (
        _with_previous_version(numbers, group)
        .where(_is_revision())
        .scan(revision_no=sum_so_far(lit(1)))
    )
    return revisions.rows.select(
        *FACT_KEY,
        "vintage_date",
        "previous_vintage",
        col("revision_no").cast("int"),
        "old_value",
        col("value").alias("new_value"),
    )


def revision_events(raw_df: DataFrame) -> DataFrame:
    """Return each version whose value differs from the previous one, numbered within its series and date."""
    return revision_events_from_parsed(_parse_raw_values(raw_df))


def vintage_intervals(raw_df: DataFrame) -> DataFrame:
    """Collapse consecutive versions with the same value into validity intervals. ``valid_to`` is exclusive."""
    is_interval_start = ~col("value").eqNullSafe(col("old_value"))
    versions = _with_previous_version(_parse_raw_values(raw_df)).scan(
        stretch=sum_so_far(is_interval_start.cast("int"))
    )
    # A revision opens its own interval and closes the previous one, so it is assigned to both.
    interval_ids = when(_is_revision(), array("stretch", col("stretch") - 1)).otherwise(
        array("stretch")
    )
    is_in_interval = col("stretch") == col("counted_in")
    intervals_df = versions.each(
        lambda df: df.withColumn("counted_in", explode(interval_ids))
    ).aggregate(
        F.min("vintage_date").alias("valid_from"),
        F.max(when(~is_in_interval, col("vintage_date"))).alias("valid_to"),
        F.max(when(is_in_interval, col("value"))).alias("value"),
        count_if(is_in_interval).alias("version_count"),
        by=["counted_in"],
    )
    return intervals_df.drop("counted_in")


def revision_size_profile(raw_df: DataFrame) -> DataFrame:
    """Summarise the size and direction of revisions from first to latest version for each series."""
    revision = col("last_value") - col("first_value")
    return (
        version_summaries(raw_df)
        .where("version_count > 1")
        .groupBy("series_id")
        .agg(
            count("*").alias("compared"),
            count_if(revision != 0).alias("changed"),
            count_if(revision > 0).alias("raised"),
            avg(revision).alias("mean_revision"),
            avg(F.abs(revision)).alias("mean_abs_revision"),
            F.max(F.abs(revision)).alias("max_abs_revision"),
        )
    )


def revision_reach(raw_df: DataFrame) -> DataFrame:
    """For each revised series, count revisions behind the high-water mark on arrival and find the maximum lag.

    Only a backfill picks up these revisions, so this shows which series need one and how far back it must go.
    """
    max_observation_date = F.max("observation_date").alias("newest")
    vintages_df = staged(
        raw_df.where(is_number())
        .groupBy("series_id", "vintage_date")
        .agg(max_observation_date)
    )
    high_water_marks_df = (
        grouped(vintages_df, "series_id")
        .ordered_by("vintage_date")
        .scan(mark=max_before("newest"))
        .rows
    )
    days_behind = datediff("mark", "observation_date")
    return (
        version_history(raw_df)
        .where(_is_revision())
        .join(high_water_marks_df, ["series_id", "vintage_date"])
        .groupBy("series_id")
        .agg(
            count("*").alias("revision_count"),
            count_if(days_behind > 0).alias("behind_mark"),
            F.max(days_behind).alias("max_days_behind"),
        )
    )


def release_lags(raw_df: DataFrame) -> DataFrame:
    """Summarise the lag in days from observation date to arrival for each series' new releases.

    A release advances the series' latest observation date. The first vintage is excluded because its
    observations may have been published long before. Observations that arrive before their own date
    are counted separately as planned.
    """
    arrivals_df = (
        raw_df.where(is_number())
        .groupBy(*FACT_KEY)
        .agg(F.min("vintage_date").alias("arrived_at"))
    )
    series_window = Window.partitionBy("series_id")
    lag_days = datediff(to_date("arrived_at"), "observation_date")
    prior_vintages_window = series_window.orderBy("delivery").rangeBetween(
        Window.unboundedPreceding, -1
    )
    prior_max_date = F.max(when(lag_days >= 0, col("observation_date"))).over(
        prior_vintages_window
    )
    classified_df = arrivals_df.withColumn(
        "delivery", dense_rank().over(series_window.orderBy("arrived_at"))
    ).select(
        "series_id",
        (lag_days < 0).alias("is_planned"),
        when(
            (lag_days >= 0) & (col("observation_date") > prior_max_date), lag_days
        ).alias("lag"),
    )
    return (
        classified_df.where("is_planned OR lag IS NOT NULL")
        .groupBy("series_id")
        .agg(
            count("lag").alias("release_count"),
            F.min("lag").alias("min_lag_days"),
            median("lag").alias("median_lag_days"),
            F.max("lag").alias("max_lag_days"),
            count_if("is_planned").alias("planned_count"),
        )
    )


def withdrawn_observations(raw_df: DataFrame) -> DataFrame:
    """Find observations whose latest vintages are all non-numeric. Loads silently keep their last numeric value."""
    version = when(col("value").isNotNull(), struct("vintage_date", "value"))
    vintages = (
        _max_per_vintage(_parse_raw_values(raw_df))
        .ordered_by("vintage_date")
        .scan(latest=group_max(version))
    )
    return vintages.where("vintage_date > latest.vintage_date").aggregate(
        F.max("latest.value").alias("last_value"),
        F.max("latest.vintage_date").alias("last_seen_at"),
        F.min("vintage_date").alias("withdrawn_at"),
        count("*").alias("missing_vintages"),
    )


def reconcile(facts_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return mismatches between the stored facts and the latest logged version of each series and date."""
    log_df = version_summaries(raw_df).selectExpr(
        *FACT_KEY, "last_value AS log_value", "last_vintage AS log_vintage"
    )
    stored_df = facts_df.select(
        *FACT_KEY, col("value").alias("stored_value"), lit(True).alias("is_stored")
    )
    mismatch_type = (
        when(col("is_stored").isNull(), "only_in_log")
        .when(col("log_value").isNull(), "only_in_facts")
        .when(~col("stored_value").eqNullSafe(col("log_value")), "value_differs")
    )
    return (
        stored_df.join(log_df, list(FACT_KEY), "full")
        .select(
            *FACT_KEY,
            mismatch_type.alias("finding"),
            "stored_value",
            "log_value",
            "log_vintage",
        )
        .where("finding IS NOT NULL")
    )
