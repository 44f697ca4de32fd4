"""Point-in-time regimes for each run, computed from the raw log without look-ahead bias.

Replaying the log once per run would multiply the data by the number of runs. Instead, runs and
readings are unioned into one timeline per economy, where a running maximum of (date, vintage) gives
the latest version of each factor's latest-dated reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    date_add,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    struct,
    when,
)

from ebbmark.functions.identifiers import CPI
from ebbmark.functions.numbers import percent_change
from ebbmark.functions.scoring import FACTOR_CODES, FACTORS
from ebbmark.operators.regimes import cpi_date, with_regime
from ebbmark.operators.responses import numeric_observations
from ebbmark.operators.runs import is_successful
from ebbmark.operators.series import indicator_rows
from ebbmark.operators.skew.groups import (
    group_max,
    grouped,
    last_known,
    max_so_far,
    previous,
)
from ebbmark.operators.skew.joins import join_aggregate
from ebbmark.session import checkpointed

# Readings have a null run id, so they sort before a run that starts exactly at their vintage.
_TIMELINE = ("known_at", "run_id")
# Blocks of up to 2^59 microseconds cover the full timestamp range.
_LEVELS = 60


def regimes_as_known_at_runs(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the composite for each successful run's economy, using only the data logged as of the run's start."""
    run_starts = runs.where(is_successful()).select(
        "economy", col("started_at").alias("known_at"), "run_id"
    )
    versions = checkpointed(_factor_versions(raw))
    inflation = checkpointed(_inflation_states(versions.where(col("code") == CPI)))

    non_cpi = versions.where(col("code") != CPI).withColumnRenamed("value", "reading")
    open_ended = (
        inflation.where("known_until IS NULL")
        .drop("known_until")
        .withColumn("code", lit(CPI))
    )
    timeline = non_cpi.unionByName(open_ended, allowMissingColumns=True).unionByName(
        run_starts, allowMissingColumns=True
    )
    latest = {
        f.name: max_so_far(when(col("code") == f.code, _dated_reading()))
        for f in FACTORS
    }
    snapshots = (
        grouped(timeline, "economy")
        .ordered_by(*_TIMELINE)
        .scan(**latest)
        .rows.where("run_id IS NOT NULL")
    )

    as_of_inflation = _join_as_of(
        inflation.where("known_until IS NOT NULL"), run_starts
    )
    readings = [
        (greatest(f.name, "looked_up") if f.code == CPI else col(f.name)).reading.alias(
            f.name
        )
        for f in FACTORS
    ]
    joined = snapshots.join(as_of_inflation, "run_id", "left")
    return with_regime(
        joined.select(
            "run_id", "economy", col("known_at").alias("started_at"), *readings
        )
    )


def _dated_reading() -> Column:
    return struct("observation_date", "known_at", "reading")


def _factor_versions(raw: DataFrame) -> DataFrame:
    """For each vintage, return all CPI observations and only the latest-dated observation of each other factor."""
    return (
        numeric_observations(indicator_rows(raw, *FACTOR_CODES))
        .groupBy("economy", "code", col("vintage_date").alias("known_at"), cpi_date())
        .agg(F.max(struct("observation_date", "value")).alias("figure"))
        .select("economy", "code", "known_at", "figure.*")
    )


def _inflation_states(cpi: DataFrame) -> DataFrame:
    """Compute each CPI date's year-over-year reading for every new version of its current or prior-year value.

    The running maximum assumes that once a date has a reading, it always has one. That fails when some
    version of the prior-year value is 0, which makes the reading undefined. Readings up to the last
    such version therefore carry the end of their validity interval in ``known_until``.
    """
    observation_date = col("observation_date")
    year_later = add_months("observation_date", 12)
    # 28 February is the prior-year date for both 28 and 29 February; 29 February is never a prior-year date.
    prior_year_values = (
        cpi.withColumn(
            "later_date", explode(array(year_later, date_add(year_later, 1)))
        )
        .where(add_months("later_date", -12) == observation_date)
        .select(
            "economy",
            col("later_date").alias("observation_date"),
            "known_at",
            col("value").alias("prior"),
        )
    )
    yoy_inputs = (
        cpi.unionByName(prior_year_values, allowMissingColumns=True)
        .groupBy("economy", "observation_date", "known_at")
        .agg(F.max("value").alias("value"), F.max("prior").alias("prior"))
    )
    states = (
        grouped(yoy_inputs, "economy", "observation_date")
        .ordered_by("known_at")
        .scan(
            known_value=last_known("value"),
            known_prior=last_known("prior"),
            old_value=previous("value"),
            old_prior=previous("prior"),
            old_known_at=previous("known_at"),
            last_zero_at=group_max(when(col("prior") == 0, col("known_at"))),
        )
    )
    # Up to the last zero, each version closes the previous validity interval. Later versions start open-ended ones.
    closed = struct(
        "old_known_at", "known_at", percent_change("old_value", "old_prior")
    )
    open_ended = struct(
        "known_at", lit(None), percent_change("known_value", "known_prior")
    )
    schema = (
        "struct<known_at: timestamp_ntz, known_until: timestamp_ntz, reading: double>"
    )
    state = when(col("known_at") <= col("last_zero_at"), closed.cast(schema)).otherwise(
        open_ended.cast(schema)
    )
    readings = states.rows.withColumn("state", state).select(
        "economy", "observation_date", "state.*"
    )
    return readings.where("reading IS NOT NULL")


def _join_as_of(readings: DataFrame, run_starts: DataFrame) -> DataFrame:
    """Return, as ``looked_up``, the latest-dated reading whose validity interval contains each run's start.

    Each interval is split into a few aligned blocks with power-of-two lengths, and a timestamp falls in one block
    of each length. Pre-aggregating to the latest reading per block avoids a cross join of runs and readings.
    """
    level = explode(sequence(lit(0), lit(_LEVELS - 1))).alias("level")
    start = _microseconds("known_at")
    end = _microseconds("known_until")
    reading_blocks = (
        readings.select("*", level)
        .selectExpr(
            "*",
            f"-shiftright(-{start}, level) AS low",
            f"shiftright({end}, level) AS high",
        )
        .where("low < high")
        .selectExpr(
            "*",
            "explode(array(IF(low % 2 != 0, low, NULL), IF(high % 2 != 0, high - 1, NULL))) AS block",
        )
        .where("block IS NOT NULL")
    )
    latest_per_block = reading_blocks.groupBy("economy", "level", "block").agg(
        F.max(_dated_reading()).alias("winner")
    )
    run_levels = run_starts.join(
        readings.select("economy").distinct(), "economy"
    ).select("*", level)
    run_blocks = run_levels.withColumn("block", expr(f"shiftright({start}, level)"))
    matches = join_aggregate(run_blocks, latest_per_block, "economy", "level", "block")
    return matches.groupBy("run_id").agg(F.max("winner").alias("looked_up"))


def _microseconds(timestamp_column: str) -> str:
    return f"bigint(CAST({timestamp_column} - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(20, 6)) * 1000000)"
