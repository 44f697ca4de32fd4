"""Test that streaming jobs match batch results despite out-of-order data and restarts."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ebbmark.plans import loading_sql, streams_sql
from ebbmark.plans.workspace import create_shallow_clone
from ebbmark.schemas import SCHEMAS_BY_TABLE, RAW_OBSERVATIONS
from ebbmark.streaming import raw_log, responses, tables
from ebbmark.streaming.runner import (
    replay_archive,
    read_folder_stream,
    read_raw_log_stream,
)
from ebbmark.warehouse import specs
from ebbmark.warehouse.warehouse import Warehouse
from tests.background import run_cases_concurrently
from tests.builders import raw, rows_of, to_arrow
from tests.comparison import assert_same_rows, run_sql

RAW = "raw_observations"
LANDED = "observation_responses"

# Maps each job to its source table, target table spec and SQL for the expected target rows.
JOBS = {
    raw_log.start_revision_events: (
        RAW,
        tables.REVISION_EVENTS,
        streams_sql.STREAM_REVISION_EVENTS,
    ),
    raw_log.start_latest_values: (
        RAW,
        tables.LIVE_LATEST_VALUES,
        streams_sql.STREAM_LATEST_VALUES,
    ),
    raw_log.start_macro_regime: (
        RAW,
        tables.LIVE_REGIMES,
        streams_sql.STREAM_MACRO_REGIME,
    ),
    raw_log.start_daily_volume: (
        RAW,
        tables.DAILY_VOLUME,
        streams_sql.STREAM_DAILY_VOLUME,
    ),
    responses.start_landing_ingest: (
        LANDED,
        specs.RAW,
        streams_sql.STREAM_LANDING_INGEST,
    ),
    responses.start_fact_upsert: (LANDED, specs.FACTS, streams_sql.STREAM_FACT_UPSERT),
    responses.start_load: (LANDED, specs.FACTS, loading_sql.BACKFILL_LOAD),
}


class FailAfterCommitWarehouse(Warehouse):
    """Warehouse that raises right after a commit to the given table, forcing Spark to replay the micro-batch."""

    def __init__(self, warehouse: Warehouse, fatal_table: str):
        super().__init__(warehouse.spark, warehouse.root)
        self.fatal_table = fatal_table

    def _follow_change(self, name: str) -> None:
        if name == self.fatal_table:
            raise OSError("killed on purpose")


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_landing_file(landing_dir: Path, table) -> None:
    pq.write_table(table, landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet")


@pytest.fixture(scope="module")
def after_a_crash(request, spark, awkward, tmp_path_factory):
    """Provide each job's warehouse after a crash on the first half of the shuffled input and a restart."""
    landing_dirs = {start: tmp_path_factory.mktemp("inbox") for start in JOBS}

    def crash_and_resume(start):
        source, spec, _ = JOBS[start]
        catalog_args = [awkward.catalog] if spec is specs.FACTS else []

        def run_job(warehouse):
            stream_df = read_folder_stream(
                spark,
                str(landing_dirs[start]),
                SCHEMAS_BY_TABLE[source],
                files_per_batch=1,
            )
            start(stream_df, *catalog_args, warehouse).awaitTermination()

        rows = pq.read_table(awkward.path(source))
        early, late = (
            rows.take(idx)
            for idx in np.array_split(
                np.random.default_rng(1).permutation(len(rows)), 2
            )
        )
        warehouse = create_shallow_clone(awkward, "fact_observations", "dim_series")
        write_landing_file(landing_dirs[start], early)
        with pytest.raises(StreamingQueryException, match="killed on purpose"):
            run_job(FailAfterCommitWarehouse(warehouse, spec.name))
        write_landing_file(landing_dirs[start], late)
        run_job(warehouse)
        return warehouse

    yield from run_cases_concurrently(request, crash_and_resume)


@pytest.mark.parametrize("start", JOBS, ids=lambda start: start.__name__)
def test_job_recovers_without_data_loss_or_duplicates(after_a_crash, awkward, start):
    _, spec, expected_sql = JOBS[start]
    expected = run_sql(awkward.folder, expected_sql)
    assert_same_rows(
        after_a_crash(start=start).table(spec).read().select(expected.column_names),
        expected,
    )


def run_next_batch(start, warehouse, landing_dir, *vintages):
    """Run a job on a new batch of vintages of one unemployment observation.

    Each vintage is a (raw value, day of January 2025) pair.
    """
    rows = [
        ("A.UNEMP", "2024-12-01", raw_value, f"2025-01-0{day}", "run")
        for raw_value, day in vintages
    ]
    write_landing_file(landing_dir, to_arrow(RAW_OBSERVATIONS, rows))
    start(
        read_folder_stream(warehouse.spark, str(landing_dir), RAW_OBSERVATIONS),
        warehouse,
    ).awaitTermination()


def test_late_data_updates_and_retracts_revision_events(warehouse, inbox):
    def ingest_and_get_events(*vintages):
        run_next_batch(raw_log.start_revision_events, warehouse, inbox, *vintages)
        return rows_of(
            warehouse.table(tables.REVISION_EVENTS).read(),
            "vintage_date",
            "old_value",
            "new_value",
        )

    assert ingest_and_get_events(("1", 1), ("2", 3)) == [("2025-01-03", 1.0, 2.0)]
    assert ingest_and_get_events(("2", 2)) == [("2025-01-02", 1.0, 2.0)]
    assert ingest_and_get_events(("2", 1)) == []


def test_writes_one_alert_per_regime_change(warehouse, inbox):
    for vintage in [("3", 1), ("9", 2), ("8", 3)]:
        run_next_batch(raw_log.start_macro_regime, warehouse, inbox, vintage)
    assert rows_of(warehouse.table(tables.REGIME_ALERTS).read()) == [
        ("A", "NEUTRAL", "CONTRACTION", 1)
    ]


def test_single_file_archive_replays_as_multiple_micro_batches(
    spark, awkward, tmp_path
):
    batch_sizes = []
    stream_df = replay_archive(spark, awkward.path(RAW), RAW_OBSERVATIONS)
    writer = stream_df.writeStream.foreachBatch(
        lambda df, _: batch_sizes.append(df.count())
    ).trigger(availableNow=True)
    writer.start(checkpointLocation=str(tmp_path)).awaitTermination()
    assert len(batch_sizes) == 3
    assert sum(batch_sizes) == awkward.raw.count()


def test_raw_log_stream_starts_empty_reads_restored_rows_and_skips_uncommitted_writes(
    warehouse, tmp_path, monkeypatch
):
    def run_and_get_counts():
        raw_log.start_daily_volume(
            read_raw_log_stream(warehouse), warehouse
        ).awaitTermination()
        return rows_of(
            warehouse.table(tables.DAILY_VOLUME).read(), "raw_rows", "missing_rows"
        )

    def fail_commit(*_, **__):
        raise OSError("killed on purpose")

    numeric_df, null_df = (
        raw(("A.X", "2024-12-01", raw_value, "2025-01-01")) for raw_value in ("1", None)
    )
    assert run_and_get_counts() == []
    numeric_df.write.parquet(str(tmp_path / "export"))
    warehouse.raw.restore(str(tmp_path / "export"))
    assert run_and_get_counts() == [(1, 0)]

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="killed on purpose"
    ):
        patch.setattr(warehouse.raw, "_commit", fail_commit)
        warehouse.raw.append(null_df)
    warehouse.raw.append(null_df)
    assert run_and_get_counts() == [(2, 1)]
