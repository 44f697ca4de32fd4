"""Load monitoring: failed series, quality warnings, regime change flags and run status."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from itertools import groupby, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    max_by,
    struct,
    when,
)

from ebbmark.functions.identifiers import CPI, has_code
from ebbmark.functions.numbers import is_finite
from ebbmark.functions.scoring import SCORING, Scoring
from ebbmark.operators.quality import CHECKS, Check, evaluate_checks, series_totals
from ebbmark.operators.regimes import current_regimes
from ebbmark.operators.responses import METADATA, OBSERVATIONS, rejected_responses
from ebbmark.operators.roles import is_mapped
from ebbmark.operators.runs import latest_runs, previous_regimes, regimes_by_run
from ebbmark.session import checkpointed, repartition_by_row_count
from ebbmark.sources.landing import ResponseBatch
from ebbmark.warehouse.warehouse import Warehouse

log = logging.getLogger(__name__)

_FAILURE_LEVELS = {OBSERVATIONS: logging.ERROR, METADATA: logging.WARNING}
_SERIES_PER_LINE = 100


def log_failed_series(validated: ResponseBatch) -> dict[str, int]:
    """Log each series with a rejected response and the reason. Return the rejected response count per endpoint."""
    rejected = rejected_responses(validated.observations, OBSERVATIONS)
    rejected = rejected.union(rejected_responses(validated.metadata, METADATA))
    keys = ["endpoint", "reason", "series_id"]
    # Fetch one partition at a time to limit driver memory use when many series fail.
    failures = (
        rejected.groupBy(keys).count().sortWithinPartitions(keys).toLocalIterator()
    )
    totals = dict.fromkeys(_FAILURE_LEVELS, 0)
    for (endpoint, reason), group in groupby(failures, lambda failure: failure[:2]):
        while chunk := list(islice(group, _SERIES_PER_LINE)):
            totals[endpoint] += sum(failure["count"] for failure in chunk)
            series_ids = ", ".join(failure.series_id for failure in chunk)
            log.log(
                _FAILURE_LEVELS[endpoint],
                "%s rejected as %s: %s",
                endpoint,
                reason,
                series_ids,
            )
    return totals


def cast_run_counts(runs: DataFrame) -> DataFrame:
    """Cast the counts in ``runs`` to int to match the run log schema. Overflows become null and log a warning."""
    for run in runs.where(greatest("series_count", "rows_loaded") >= 2**31).collect():
        counts = run.series_count, run.rows_loaded
        log.warning(
            "run %s took %d responses and %d rows, more than the run log can hold",
            run.run_id,
            *counts,
        )
    return runs.withColumns(
        {name: col(name).try_cast("int") for name in ("series_count", "rows_loaded")}
    )


def summarize_facts(warehouse: Warehouse, today: date) -> DataFrame:
    """Aggregate the facts to one row per series, so quality checks and regime scoring don't have to rescan them.

    Includes the totals, the ``latest`` finite observation and, for CPI's year-over-year change, its full ``history``.
    """
    facts = warehouse.indicators()
    # Aggregating structs or arrays would make each task sort all the facts it scans. Dates and numbers avoid the sort.
    finite_date = when(is_finite(), col("observation_date"))
    latest = struct(
        F.max(finite_date).alias("observation_date"),
        max_by("value", finite_date).alias("value"),
    )
    totals = series_totals(
        facts, today, when(F.max(finite_date).isNotNull(), latest).alias("latest")
    )

    is_cpi = col("code") == CPI if is_mapped(facts) else has_code(CPI)
    cpi_facts = facts.where(is_cpi & is_finite())
    history = collect_list(struct("observation_date", "value")).alias("history")
    histories = (
        repartition_by_row_count(cpi_facts, cpi_facts.count(), "series_id")
        .groupBy("series_id")
        .agg(history)
    )
    summary = totals.join(histories, "series_id", "left")
    return checkpointed(summary.withColumn("history", coalesce("history", array())))


def check_quality(
    warehouse: Warehouse, totals: DataFrame, checks: Sequence[Check] = CHECKS
) -> DataFrame:
    """Store and return the QA report for the per-series ``totals``, logging one warning per failed check type."""
    warehouse.qa_results.replace(evaluate_checks(totals, checks))
    report = warehouse.qa_results.read()
    failures = (
        report.where("NOT passed")
        .groupBy("check_name")
        .agg(F.count("*"), F.min("economy"))
        .collect()
    )
    for check_name, economy_count, example in sorted(failures):
        log.warning(
            "check %s failed for %d economies, such as %s",
            check_name,
            economy_count,
            example,
        )
    if not failures:
        log.info("every quality check passed")
    return report


def compute_regimes(
    warehouse: Warehouse,
    summary: DataFrame,
    runs: DataFrame,
    scoring: Scoring = SCORING,
) -> DataFrame:
    """Return each economy's current regime (null if it has no factors) and previous one (falling back to ``runs``)."""
    observations = summary.select(
        "economy", "code", inline(array_append("history", col("latest")))
    )
    regimes = (
        summary.select("economy")
        .distinct()
        .join(current_regimes(observations, scoring), "economy", "left")
    )
    return checkpointed(
        regimes.join(
            previous_regimes(warehouse.run_regimes.read(), runs), "economy", "left"
        )
    )


def record_regimes(warehouse: Warehouse, regimes: DataFrame, runs: DataFrame) -> None:
    """Flag the economies whose regime changed, then store all ``regimes`` against the ``runs`` that produced them.

    This order gives at-least-once alerting: a failure between the writes can repeat an alert but never lose one.
    """
    changes = regimes.where("macro_regime != previous_regime").selectExpr(
        "economy",
        "previous_regime AS from_regime",
        "macro_regime AS to_regime",
        "composite_score",
        "previous_run_id",
    )
    flag_regime_changes(warehouse, changes)
    warehouse.run_regimes.append(
        regimes_by_run(regimes, runs).drop("factor_count", "previous_run_id")
    )


def flag_regime_changes(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Write a flag for each row in ``changes`` and return the stored rows.

    This overwrites all existing flags, so an economy whose regime is unchanged has none.
    """
    warehouse.regime_flags.replace(
        changes.withColumnsRenamed({"from_regime": "from", "to_regime": "to"})
    )
    changes = warehouse.regime_flags.read().withColumnsRenamed(
        {"from": "from_regime", "to": "to_regime"}
    )
    for from_regime, to_regime, economy_count in sorted(
        changes.groupBy("from_regime", "to_regime").count().collect()
    ):
        log.warning(
            "%d economies moved from %s to %s", economy_count, from_regime, to_regime
        )
    return changes


def print_status(runs: DataFrame, count: int = 10) -> DataFrame:
    """Print one line for each of the most recent runs, and return those runs."""
    latest = latest_runs(runs, count)
    lines = [_format_status_line(run) for run in latest.collect()]
    print("\n".join(lines) or "No run has been recorded yet.")
    return latest


def _format_status_line(run) -> str:
    series_count, row_count = (
        "-" if count is None else count for count in (run.series_count, run.rows_loaded)
    )
    outcome = f"{run.status or 'unknown':8} {series_count} series, {row_count} rows"
    line = f"{run.short_id}  {run.started_at:%Y-%m-%d %H:%M}  {run.economy}  {outcome}"
    return (
        f"{line}  error: {' '.join(run.error_msg.split())}" if run.error_msg else line
    )
