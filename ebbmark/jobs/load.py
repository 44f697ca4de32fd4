"""Batch load of landed responses: updates the raw log, facts, dimension, run log, QA results and regime flags."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from enum import StrEnum

from pyspark.sql import DataFrame

from ebbmark.functions.scoring import SCORING, Scoring
from ebbmark.jobs import ingest, monitoring
from ebbmark.operators import receipts
from ebbmark.operators import runs as run_log
from ebbmark.operators.marks import (
    get_incremental_observations,
    dry_run_counts,
    validate_for_load,
)
from ebbmark.operators.quality import CHECKS, Check
from ebbmark.operators.responses import filter_by_series, validate_metadata
from ebbmark.operators.skew.groups import HotKeys, find_hot_keys
from ebbmark.session import checkpointed, run_concurrently, staging
from ebbmark.sources.landing import ResponseBatch
from ebbmark.warehouse.warehouse import Warehouse

log = logging.getLogger(__name__)


class Milestone(StrEnum):
    """Points in a load at which a write has been committed."""

    RUNS_OPENED = "runs opened"
    RAW_APPENDED = "raw rows appended"
    TABLES_MERGED = "facts and dimension merged"


class LoadFailed(RuntimeError):
    """Raised when a load fails, after its runs are marked as failed. Rerun the load to complete it."""


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load. A dry run populates only ``runs``, with the expected counts.

    ``rejected`` holds the number of quarantined responses per endpoint for the requested series.
    """

    runs: DataFrame
    rows_appended: int = 0
    rejected: Mapping[str, int] = field(default_factory=dict)
    checks: DataFrame | None = None
    regimes: DataFrame | None = None


def run_load(
    warehouse: Warehouse,
    batch: ResponseBatch,
    catalog: DataFrame,
    *,
    series: DataFrame | None = None,
    announced: Mapping[str, datetime] | None = None,
    backfill: bool = False,
    new_runs: bool = False,
    restamp: bool = False,
    dry_run: bool = False,
    skip_qa: bool = False,
    checks: Sequence[Check] = CHECKS,
    scoring: Scoring = SCORING,
    today: date | None = None,
    on_milestone: Callable[[Milestone], None] = log.info,
) -> LoadReport:
    """Load a batch of responses into the warehouse, creating the warehouse if needed.

    Rejected responses are quarantined and the rest are loaded. The load is idempotent: rerunning
    the same batch after a success or a failure creates no duplicates.

    :param series: series ids to load instead of those in the catalog. Categories still come from the catalog.
    :param announced: run ids mapped to UTC start times. These runs are logged even if they have no responses.
    :param backfill: ignore the high-water marks, so revisions to old dates are applied to the facts.
    :param new_runs: skip responses ingested by earlier loads, for landing folders that retain processed files.
    :param restamp: record each economy's regime on its latest run, even if that run is not part of this load.
    :param dry_run: validate and count without writing.
    :param skip_qa: skip the quality checks. Failed checks only produce warnings.
    :param checks: the quality checks to run.
    :param scoring: the factors and thresholds used to classify regimes.
    :param today: reference date for the checks; defaults to the current UTC date.
    :param on_milestone: callback invoked after each milestone is committed.
    """
    spark = warehouse.spark
    target_series = catalog if series is None else series
    if new_runs:
        batch = receipts.get_pending_responses(
            batch, warehouse.receipts.read(), warehouse.runs.read(), target_series
        )
    if dry_run:
        return LoadReport(
            dry_run_counts(
                _validate_delivery(warehouse, batch, target_series, backfill).where(
                    "is_wanted"
                )
            )
        )

    warehouse.migrate()
    prior_runs = warehouse.runs.read()
    active_runs = checkpointed(
        run_log.build_running_rows(
            batch.observations, announced, prior_runs if new_runs else None
        )
    )
    warehouse.runs.merge(active_runs, run_log.run_log_merge_rules())
    try:
        on_milestone(Milestone.RUNS_OPENED)
        if series is not None:
            # Filter early to avoid parsing responses for other series.
            batch = batch.each(lambda responses: filter_by_series(responses, series))
        with staging(spark) as stage:
            observations, metadata, hot_series = run_concurrently(
                spark,
                lambda: stage(
                    _validate_delivery(warehouse, batch, target_series, backfill)
                ),
                lambda: stage(validate_metadata(batch.metadata)),
                lambda: find_hot_keys(batch.observations, "series_id"),
            )
            selected = ResponseBatch(
                observations.where("is_wanted"),
                filter_by_series(metadata, target_series),
            )
            logged, _, rejected_counts = run_concurrently(
                spark,
                lambda: _append_pending(
                    warehouse, selected.observations, backfill, hot_series
                ),
                lambda: ingest.quarantine(
                    warehouse, observations=observations, metadata=metadata
                ),
                lambda: monitoring.log_failed_series(selected),
            )
            on_milestone(Milestone.RAW_APPENDED)

            # Derive facts and counts from the raw log, so they never include unlogged rows.
            _, runs_with_counts, rows_appended = run_concurrently(
                spark,
                lambda: ingest.merge_facts(warehouse, logged.all, hot_series),
                lambda: _merge_metadata_and_count(
                    warehouse, selected, logged.all, catalog, active_runs
                ),
                logged.report,
            )
        on_milestone(Milestone.TABLES_MERGED)

        today, checks = today or datetime.now(UTC).date(), () if skip_qa else checks
        summary, _ = run_concurrently(
            spark,
            lambda: monitoring.summarize_facts(warehouse, today),
            warehouse.define_views,
        )
        qa_results, regimes = run_concurrently(
            spark,
            lambda: (
                monitoring.check_quality(warehouse, summary, checks) if checks else None
            ),
            lambda: _finalize_runs(
                warehouse,
                runs_with_counts,
                monitoring.compute_regimes(warehouse, summary, prior_runs, scoring),
                restamp,
            ),
        )
    except Exception as error:
        message = f"{type(error).__name__}: {error}"
        warehouse.runs.merge(
            run_log.mark_runs_failed(active_runs, message),
            run_log.run_log_merge_rules(),
        )
        raise LoadFailed(message) from error
    runs = warehouse.runs.read().join(active_runs, "run_id", "left_semi")
    return LoadReport(runs, rows_appended, rejected_counts, qa_results, regimes)


def _validate_delivery(
    warehouse: Warehouse, batch: ResponseBatch, target_series: DataFrame, backfill: bool
) -> DataFrame:
    return validate_for_load(
        batch.observations, target_series, None if backfill else warehouse.facts.tips()
    )


def _append_pending(
    warehouse: Warehouse, responses: DataFrame, backfill: bool, hot_series: HotKeys
) -> ingest.LoggedRows:
    pending = (
        responses if backfill else get_incremental_observations(responses, hot_series)
    )
    return ingest.append_raw(warehouse, responses, pending)


def _merge_metadata_and_count(
    warehouse: Warehouse,
    batch: ResponseBatch,
    raw_rows: DataFrame,
    catalog: DataFrame,
    active_runs: DataFrame,
) -> DataFrame:
    """Merge the dimension, write receipts for the batch, and return ``active_runs`` with counts across all loads."""
    _, new_receipts = run_concurrently(
        warehouse.spark,
        lambda: ingest.merge_dimension(warehouse, batch.metadata, catalog),
        lambda: checkpointed(receipts.build_receipts(batch, raw_rows)),
    )
    all_receipts = (
        warehouse.receipts.read()
        .join(active_runs, "run_id", "left_semi")
        .unionByName(new_receipts)
    )
    _, runs_with_counts = run_concurrently(
        warehouse.spark,
        lambda: warehouse.receipts.append(new_receipts),
        lambda: monitoring.cast_run_counts(
            checkpointed(receipts.with_run_counts(active_runs, all_receipts))
        ),
    )
    return runs_with_counts


def _finalize_runs(
    warehouse: Warehouse, runs: DataFrame, regimes: DataFrame, restamp: bool
) -> DataFrame:
    """Record and return ``regimes``, marking ``runs`` as successful in the run log."""
    finished = run_log.mark_runs_finished(runs, run_log.SUCCESS)
    if restamp:
        finished = finished.unionByName(
            warehouse.runs.read().join(runs, "run_id", "left_anti")
        )
    run_concurrently(
        warehouse.spark,
        lambda: monitoring.record_regimes(warehouse, regimes, runs),
        lambda: warehouse.runs.merge(
            run_log.with_regime_on_latest_run(finished, regimes),
            run_log.run_log_merge_rules(),
        ),
    )
    return regimes
