"""High-water marks: the start date of each series' next incremental load.

The mark is the series' latest stored date, inclusive, so every load re-reads the latest
observation. Revisions to older dates are only picked up by a backfill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    bool_or,
    col,
    count_if,
    size,
    when,
)

from ebbmark.functions.numbers import is_number
from ebbmark.operators.dimension import deduplicate_catalog
from ebbmark.operators.responses import is_accepted, validate_observations
from ebbmark.operators.skew.groups import HotKeys, grouped, max_before
from ebbmark.operators.skew.joins import join_aggregate
from ebbmark.schemas import FACT_KEY
from ebbmark.session import repartition_by_row_count


def high_water_marks(facts: DataFrame) -> DataFrame:
    return facts.groupBy("series_id").agg(F.max("observation_date").alias("mark"))


def _items_from_high_water_mark() -> Column:
    return F.filter(
        "observations",
        lambda item: col("mark").isNull() | (item.observation_date >= col("mark")),
    )


def _numeric_items() -> Column:
    return F.filter("observations", lambda item: is_number(item.value))


def fetch_plan(catalog: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each catalog series with the ``observation_start`` to request from the API; null means full history."""
    plan = deduplicate_catalog(catalog).join(
        high_water_marks(facts), "series_id", "left"
    )
    return plan.withColumn("observation_start", col("mark").cast("string")).drop("mark")


def validate_for_load(
    responses: DataFrame, selected_series: DataFrame, facts: DataFrame | None
) -> DataFrame:
    """Validate responses, flag selected series as ``is_wanted``, and drop observations before the high-water mark.

    Most observations in a response predate the mark, so they are dropped in the task that parses them.
    ``facts`` only needs each series' latest fact. A backfill passes ``None``, so no marks apply.
    """
    series_dates = selected_series.selectExpr(
        "series_id", "date(NULL) AS observation_date", "true AS is_wanted"
    )
    if facts is not None:
        series_dates = series_dates.union(facts.selectExpr(*FACT_KEY, "false"))
    series_state = series_dates.groupBy("series_id").agg(
        F.max("observation_date").alias("mark"), bool_or("is_wanted").alias("is_wanted")
    )
    # Responses may be heavily skewed towards one series, so join only their key columns on series_id.
    joined = join_aggregate(
        responses.select("response_id", "series_id"), series_state, "series_id"
    )
    load_state = joined.groupBy("response_id").agg(
        F.max("mark").alias("mark"), F.max("is_wanted").alias("is_wanted")
    )
    validated = validate_observations(responses, load_state)
    return (
        validated
        if facts is None
        else validated.withColumn("observations", _items_from_high_water_mark())
    ).drop("mark")


def get_incremental_observations(
    validated: DataFrame, hot_series: HotKeys | None = None
) -> DataFrame:
    """Return each response's ``observations`` to load incrementally, given staged :func:`validate_for_load` output.

    Responses apply in order, and each advances its series' high-water mark for the next. This needs
    no loop: a response's mark is the latest date with a numeric value in the preceding responses.
    """
    accepted = validated.where(is_accepted())
    last_date = array_max(_numeric_items().observation_date)
    response_dates = accepted.select(
        "response_id", "series_id", "requested_at", last_date.alias("last_date")
    )
    ordered_responses = grouped(response_dates, "series_id", hot=hot_series).ordered_by(
        "requested_at", "response_id"
    )
    marks = ordered_responses.scan(mark=max_before("last_date")).rows.select(
        "response_id", "mark"
    )
    # The join sorts entire responses, so include their nested observations when sizing partitions.
    (row_count,) = accepted.agg(
        F.sum(1 + array_size("observations.array_index"))
    ).first()
    accepted, marks = (
        repartition_by_row_count(df, row_count or 0, "response_id")
        for df in (accepted, marks)
    )
    # Every response has a match. Use a left join so that Spark never broadcasts the observations.
    with_marks = accepted.join(marks, "response_id", "left")
    return with_marks.withColumn("observations", _items_from_high_water_mark()).drop(
        "mark"
    )


def dry_run_counts(validated: DataFrame) -> DataFrame:
    """Count accepted responses, rejected responses and accepted numeric observations per run."""
    return validated.groupBy("run_id").agg(
        count_if(is_accepted()).alias("series_count"),
        count_if(~is_accepted()).alias("rejected_count"),
        F.sum(when(is_accepted(), size(_numeric_items())).otherwise(0)).alias(
            "observation_count"
        ),
    )
