"""Run log records written during a load, and the monitoring reports built on them."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    max_by,
    nullif,
    struct,
    when,
)

from ebbmark.functions.dates import timestamp_literal, utc_now, week_number
from ebbmark.functions.identifiers import extract_economy
from ebbmark.operators.skew.groups import grouped, previous
from ebbmark.operators.skew.medians import exact_median
from ebbmark.operators.skew.ranking import newest_per_group
from ebbmark.schemas import LOAD_RUNS

RUNNING = "running"
SUCCESS = "success"
FAILED = "failed"
NO_ECONOMY = "*"

_START_ORDER = ("started_at", "run_id")
# Unfinished runs have a null finished_at and sort first.
_FINISH_ORDER = ("finished_at", "run_id")


def is_successful() -> Column:
    return col("status") == SUCCESS


def build_running_rows(
    responses: DataFrame,
    start_times: Mapping[str, datetime] | None = None,
    existing_runs: DataFrame | None = None,
) -> DataFrame:
    """Build a 'running' row for each run ID in ``responses`` or ``start_times``.

    Each run is assigned its minimum economy, or ``NO_ECONOMY`` if it has no responses yet. For runs
    already in ``existing_runs``, the logged economy and start time are included in the aggregation.
    """
    candidates = responses.select(
        "run_id",
        extract_economy().alias("economy"),
        col("requested_at").alias("started_at"),
    )
    for run_id, start in (start_times or {}).items():
        candidates = candidates.union(
            responses.sparkSession.range(1).select(
                lit(run_id), lit(None), timestamp_literal(start)
            )
        )
    if existing_runs is not None:
        matched_runs = existing_runs.join(candidates, "run_id", "left_semi")
        candidates = candidates.union(
            matched_runs.select(
                "run_id", nullif("economy", lit(NO_ECONOMY)), "started_at"
            )
        )
    runs = candidates.groupBy("run_id").agg(
        coalesce(F.min("economy"), lit(NO_ECONOMY)).alias("economy"),
        F.min("started_at").alias("started_at"),
        lit(RUNNING).alias("status"),
    )
    return runs.withColumns(
        {
            c.name: lit(None).cast(c.dataType)
            for c in LOAD_RUNS
            if c.name not in runs.columns
        }
    )


def run_log_merge_rules() -> dict[str, Column]:
    """Return the run log upsert rules: new rows overwrite stored rows, but a null never overwrites a regime."""
    update_cols = (name for name in LOAD_RUNS.names if name != "run_id")
    rules = {
        name: expr(f"IF(new IS NULL, old.{name}, new.{name})") for name in update_cols
    }
    return rules | {"macro_regime": coalesce("new.macro_regime", "old.macro_regime")}


def mark_runs_finished(runs: DataFrame, status: str) -> DataFrame:
    """Set ``status``, and set ``finished_at`` to the later of the current time and ``started_at``."""
    return runs.withColumns(
        {"status": lit(status), "finished_at": greatest(utc_now(), col("started_at"))}
    )


def mark_runs_failed(runs: DataFrame, error_msg: str) -> DataFrame:
    return mark_runs_finished(runs, FAILED).withColumn("error_msg", lit(error_msg))


def _get_latest_run(runs: DataFrame, *keys: str) -> DataFrame:
    return runs.groupBy(*keys).agg(F.max(struct(*_START_ORDER)).run_id.alias("run_id"))


def with_regime_on_latest_run(runs: DataFrame, regimes: DataFrame) -> DataFrame:
    """Set ``macro_regime`` on each economy's latest run, and set it to null on all other runs."""
    latest_run_regimes = (
        _get_latest_run(runs, "economy")
        .join(regimes, "economy")
        .select("run_id", "macro_regime")
    )
    return runs.drop("macro_regime").join(latest_run_regimes, "run_id", "left")


def regimes_by_run(regimes: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the ``run_id`` of each economy's latest run to ``regimes``, falling back to the latest run overall."""
    with_run_id = regimes.join(_get_latest_run(runs, "economy"), "economy", "left")
    return with_run_id.withColumn(
        "run_id", coalesce("run_id", _get_latest_run(runs).scalar())
    )


def previous_regimes(run_regimes: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each economy's latest regime from ``run_regimes``, falling back to the latest in the run log."""
    evaluated = run_regimes.where("macro_regime IS NOT NULL").select(
        "economy",
        lit(True).alias("is_judged"),
        col("judged_at").alias("finished_at"),
        "run_id",
        "macro_regime",
    )
    records = evaluated.union(
        _regime_records(runs).select(
            "economy", lit(False), *_FINISH_ORDER, "macro_regime"
        )
    )
    latest = F.max(struct("is_judged", *_FINISH_ORDER, "macro_regime"))
    return records.groupBy("economy").agg(
        latest.macro_regime.alias("previous_regime"),
        latest.run_id.alias("previous_run_id"),
    )


def run_outcomes(runs: DataFrame, run_regimes: DataFrame) -> DataFrame:
    """Return the run status, counts, and current and previous regime for each run and evaluated economy.

    If a run was loaded in several batches, the latest evaluation is used.
    """
    latest_evaluation = max_by(
        struct("macro_regime", "previous_regime"), "judged_at"
    ).alias("verdict")
    return (
        run_regimes.groupBy("run_id", "economy")
        .agg(latest_evaluation)
        .join(runs.drop("economy"), "run_id")
        .selectExpr(
            "run_id",
            "economy",
            "status",
            "series_count",
            "rows_loaded",
            "verdict.*",
            "coalesce(verdict.macro_regime != verdict.previous_regime, false) AS regime_changed",
        )
    )


def latest_runs(runs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recently started runs across the warehouse, newest first."""
    recent_runs = runs.orderBy(*map(desc, _START_ORDER)).limit(limit)
    return recent_runs.selectExpr(
        "row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS recency",
        "run_id",
        "left(run_id, 8) AS short_id",
        "economy",
        "started_at",
        "finished_at",
        "series_count",
        "rows_loaded",
        "status",
        "error_msg",
    )


def run_history(runs: DataFrame, limit: int = 10) -> DataFrame:
    """Return each economy's most recently started runs, regardless of status."""
    return newest_per_group(runs, "economy", _START_ORDER, limit).select(
        "economy",
        "recency",
        "run_id",
        "started_at",
        "status",
        "series_count",
        "rows_loaded",
        "macro_regime",
    )


def regime_history(runs: DataFrame, limit: int = 20) -> DataFrame:
    """Return each economy's most recently started runs that recorded a regime."""
    return newest_per_group(
        runs.where("macro_regime IS NOT NULL"), "economy", _START_ORDER, limit
    ).select(
        "economy",
        "recency",
        "run_id",
        "started_at",
        "macro_regime",
        "rows_loaded",
        "status",
    )


def _regime_records(runs: DataFrame) -> DataFrame:
    """Keep successful runs with a regime. Other runs are not trusted and must not affect change detection."""
    return runs.where(is_successful() & col("macro_regime").isNotNull())


def regime_changes(runs: DataFrame) -> DataFrame:
    """Return successful runs whose regime differs from the economy's previously recorded regime."""
    records = _regime_records(runs).select("economy", *_FINISH_ORDER, "macro_regime")
    ordered_runs = grouped(records, "economy").ordered_by(*_FINISH_ORDER)
    with_previous = ordered_runs.scan(
        previous_run_id=previous("run_id"), from_regime=previous("macro_regime")
    )
    return with_previous.rows.where("macro_regime != from_regime").select(
        "economy",
        "run_id",
        "previous_run_id",
        "finished_at",
        "from_regime",
        col("macro_regime").alias("to_regime"),
    )


def last_recorded_regimes(runs: DataFrame) -> DataFrame:
    """Return ``from_regime`` and ``previous_run_id`` from each economy's latest successful run with a regime."""
    latest = F.max(struct(*_FINISH_ORDER, "macro_regime"))
    return (
        _regime_records(runs)
        .groupBy("economy")
        .agg(
            latest.macro_regime.alias("from_regime"),
            latest.run_id.alias("previous_run_id"),
        )
    )


def regime_shifts(regimes: DataFrame, runs: DataFrame) -> DataFrame:
    """Return economies whose current regime differs from the latest one in the run log."""
    changed = regimes.join(last_recorded_regimes(runs), "economy").where(
        "macro_regime != from_regime"
    )
    return changed.select(
        "economy",
        "from_regime",
        col("macro_regime").alias("to_regime"),
        "composite_score",
        "previous_run_id",
    )


def run_health(runs: DataFrame) -> DataFrame:
    """Summarise runs per economy: counts by status, median duration and weeks without a successful run."""
    is_success = is_successful()
    week = week_number("started_at")
    totals = runs.groupBy("economy").agg(
        count("*").alias("run_count"),
        count_if(is_success).alias("succeeded"),
        count_if(col("status") == FAILED).alias("failed"),
        F.max(when(is_success, col("started_at"))).alias("last_success_at"),
        coalesce(F.sum(when(is_success, col("rows_loaded"))), lit(0)).alias(
            "total_rows"
        ),
        (F.max(week) - F.min(week) + 1 - count_distinct(when(is_success, week))).alias(
            "missed_weeks"
        ),
    )
    duration_seconds = (
        (col("finished_at") - col("started_at")).cast("decimal(20,6)").cast("double")
    )
    durations = runs.where(is_success).select(
        "economy", duration_seconds.alias("seconds")
    )
    return totals.join(
        exact_median(durations, ["economy"], "seconds", "median_seconds"),
        "economy",
        "left",
    ).selectExpr(
        "economy",
        "run_count",
        "succeeded",
        "failed",
        "run_count - succeeded - failed AS unfinished",
        "last_success_at",
        "total_rows",
        "median_seconds",
        "missed_weeks",
    )


def run_row_audit(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Reconcile each run's logged row count with the raw log and classify any mismatch."""
    raw_counts = raw.groupBy("run_id").agg(
        count("*").alias("raw_rows"), count_distinct("series_id").alias("raw_series")
    )
    logged_counts = runs.select(
        "run_id", "status", "rows_loaded", lit(True).alias("is_logged")
    )
    expected = col("rows_loaded")
    actual = col("raw_rows")
    audit_status = (
        when(col("is_logged").isNull(), "unlogged")
        .when(expected.isNull() & (actual == 0), "wrote_nothing")
        .when(expected.isNull(), "stopped_after_append")
        .when((expected > 0) & (actual == 0), "not_in_raw_log")
        .when(expected != actual, "count_differs")
        .otherwise("ok")
    )
    joined = logged_counts.join(raw_counts, "run_id", "full").fillna(
        0, ["raw_rows", "raw_series"]
    )
    return joined.withColumn("verdict", audit_status).drop("is_logged")
