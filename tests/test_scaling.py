"""Tests for shuffles and partition sizes in loads, streams and replays."""

import re
from contextlib import redirect_stdout
from datetime import date, datetime
from io import StringIO

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, sort_array, spark_partition_id

from ebbmark.jobs import ingest, monitoring
from ebbmark.jobs.load import run_load
from ebbmark.models import nowcast
from ebbmark.operators.dimension import get_latest_metadata
from ebbmark.operators.facts import build_fact_updates
from ebbmark.operators.marks import get_incremental_observations, validate_for_load
from ebbmark.operators.responses import validate_metadata, validate_observations
from ebbmark.operators.vintages import facts_as_of, revision_events
from ebbmark.schemas import LOAD_RUNS, RAW_OBSERVATIONS, RESPONSES
from ebbmark.session import staged
from ebbmark.sources.landing import ResponseBatch
from ebbmark.streaming import raw_log, tables
from ebbmark.streaming.runner import read_folder_stream
from tests.builders import (
    catalog,
    dim,
    facts,
    frame,
    metadata_body,
    monthly,
    observations_body,
    raw,
    rows_of,
    setting,
)

HISTORY = [
    observation for i in range(60) for observation in monthly(f"A.{i}", [1.0] * 5)
]
ROWS_PER_TASK = 30
# Neither hash partitioning nor sample-based range partitioning distributes rows perfectly evenly.
MAX_ROWS_PER_TASK = 3 * ROWS_PER_TASK


@pytest.fixture
def small_tasks():
    """Lower the rows per task and the group size limit, which sets the sample size for row count estimates."""
    with setting("spark.ebbmark.rowsPerTask", str(ROWS_PER_TASK)), setting(
        "spark.ebbmark.maxGroupRows", "5"
    ):
        yield


def largest_task(rows):
    return max(
        count for _, count in rows.groupBy(spark_partition_id()).count().collect()
    )


@pytest.fixture
def no_broadcasts():
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


def plan_of(rows):
    with redirect_stdout(StringIO()) as buffer:
        rows.explain()
    return buffer.getvalue()


@pytest.fixture
def writes_to(monkeypatch):
    """Return a function that spies on a table, collecting ``measure(rows)`` in a list for each subsequent write."""

    def spy_on_writes(table, measure):
        measurements, original_write = [], table._write

        def measure_and_write(version, rows):
            measurements.append(measure(rows))
            return original_write(version, rows)

        monkeypatch.setattr(table, "_write", measure_and_write)
        return measurements

    return spy_on_writes


def make_response(response_id, series_id, raw_values, status=200):
    body = observations_body(
        *(observation[1:] for observation in monthly(series_id, raw_values))
    )
    return response_id, "run", f"2025-06-{response_id:02d}", series_id, status, body


def make_validated_df(*responses):
    return staged(validate_observations(frame(RESPONSES, responses)))


def test_partially_appended_response_is_completed_without_shuffling_exploded_rows(
    warehouse, writes_to, no_broadcasts
):
    full_df = make_validated_df(
        make_response(1, "A.X", ["1"] * 200), make_response(2, "A.Y", ["2"])
    )
    observation_subset = F.filter(
        "observations", lambda item: item.array_index.isin(0, 63, 128, 130)
    )
    partial_df = full_df.where("response_id = 1").withColumn(
        "observations", observation_subset
    )
    ingest.append_raw(warehouse, partial_df, get_incremental_observations(partial_df))

    plans = writes_to(warehouse.raw, plan_of)
    assert (
        ingest.append_raw(
            warehouse, full_df, get_incremental_observations(full_df)
        ).report()
        == 197
    )
    assert rows_of(warehouse.raw.read(), "response_id", "array_index") == [
        *((1, i) for i in range(200)),
        (2, 0),
    ]
    plan_after_explode, _ = plans[0].split("Generate")
    assert "Exchange" not in plan_after_explode


def make_revised_raw_log(observations):
    return raw(
        *(
            (series_id, day, value, f"2025-01-0{value}")
            for series_id, day, _ in observations
            for value in "12"
        )
    )


def test_revision_events_limits_partition_size(small_tasks):
    events_df = revision_events(make_revised_raw_log(HISTORY))
    assert rows_of(events_df, "old_value", "new_value") == [(1.0, 2.0)] * len(HISTORY)
    assert largest_task(events_df) <= MAX_ROWS_PER_TASK


def test_batch_over_broadcast_limit_keeps_unaffected_events_exactly_once(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(raw_log, "_MAX_BROADCAST_YEARS", 0)
    observations = [
        (f"A.{i}", f"{year}-01-01", None) for i in range(8) for year in (2020, 2021)
    ]
    input_dir = str(tmp_path / "inbox")
    for batch_df in (
        make_revised_raw_log(observations),
        raw(("A.0", "2020-01-01", "2", "2025-01-01")),
    ):
        batch_df.write.parquet(input_dir, mode="append")
        raw_log.start_revision_events(
            read_folder_stream(spark, input_dir, RAW_OBSERVATIONS), warehouse
        ).awaitTermination()
    events_df = warehouse.table(tables.REVISION_EVENTS).read()
    assert rows_of(events_df, "series_id", "observation_date") == [
        observation[:2] for observation in observations[1:]
    ]


def test_nowcast_moves_shuffle_raw_log_and_dimension_once_each(
    monkeypatch, no_broadcasts
):
    def raise_with_plan(rows):
        raise InterruptedError(plan_of(rows.select("move")))

    monkeypatch.setattr(nowcast, "staged", raise_with_plan)
    with pytest.raises(InterruptedError) as exc_info:
        nowcast.nowcast_output(make_revised_raw_log(HISTORY), dim(["A.0", "A.1"]))
    assert str(exc_info.value).count("Exchange ") == 2


@pytest.fixture
def load_in_small_tasks(warehouse, tmp_path, writes_to, small_tasks):
    """Return a function that restores HISTORY and loads one new A.0 fact. ``extra_responses`` must add no facts."""

    def load(*extra_responses, **options):
        facts(*HISTORY).write.parquet(str(tmp_path / "export"))
        warehouse.facts.restore(str(tmp_path / "export"))
        partition_sizes = writes_to(warehouse.facts, largest_task)
        batch = ResponseBatch(
            frame(RESPONSES, [make_response(1, "A.0", ["1"] * 6), *extra_responses]),
            frame(RESPONSES),
        )
        report = run_load(
            warehouse, batch, catalog({"A.0": None, "A.1": None}), **options
        )
        assert max(partition_sizes) <= MAX_ROWS_PER_TASK
        assert warehouse.facts.read().count() == len(HISTORY) + 1
        return report

    return load


def test_load_with_series_filter_limits_partition_size_for_all_facts(
    load_in_small_tasks,
):
    load_in_small_tasks(
        make_response(2, "A.1", ["1"] * 6), series=frame("series_id string", [("A.0",)])
    )


def test_restart_reads_previously_appended_raw_files_in_place(warehouse):
    def append(responses_df):
        return ingest.append_raw(
            warehouse, responses_df, get_incremental_observations(responses_df)
        )

    validated_df = make_validated_df(
        *(make_response(i, f"A.{i}", ["1", "2"]) for i in (1, 2, 3))
    )
    first_result = append(validated_df)
    retry_result = append(validated_df)
    assert retry_result.report() == 0
    assert sorted(retry_result.earlier.inputFiles()) == sorted(
        first_result.appended.inputFiles()
    )
    assert rows_of(
        append(validated_df.where("response_id != 2")).all, "response_id"
    ) == [(1,), (1,), (3,), (3,)]


def test_load_with_announced_runs_limits_partition_size(load_in_small_tasks):
    report = load_in_small_tasks(announced={"outage": datetime(2025, 6, 23)})
    assert rows_of(report.runs, "run_id", "rows_loaded") == [("outage", 0), ("run", 2)]


def test_load_with_rejected_response_limits_partition_size(load_in_small_tasks):
    assert load_in_small_tasks(
        make_response(2, "A.1", ["1"] * 6, status=500)
    ).rejected == {"observations": 1, "metadata": 0}


def test_upsert_of_latest_facts_limits_partition_size(
    warehouse, writes_to, small_tasks
):
    series_ids = [f"A.{i}" for i in range(150)]
    warehouse.facts.replace(
        facts(*((series_id, "2024-01-01", 1.0) for series_id in series_ids))
    )
    partition_sizes = writes_to(warehouse.facts, largest_task)
    warehouse.facts.upsert(
        facts(*((series_id, "2024-02-01", 2.0) for series_id in series_ids))
    )
    assert max(partition_sizes) <= MAX_ROWS_PER_TASK
    assert rows_of(warehouse.facts.tips(), "series_id", "value") == [
        (series_id, 2.0) for series_id in sorted(series_ids)
    ]


def test_merge_sorts_facts_once_and_writes_each_year_in_key_order(
    warehouse, tmp_path, writes_to
):
    plans = writes_to(warehouse.facts, plan_of)
    warehouse.facts.append(facts(*reversed(HISTORY)))
    assert plans[0].count("Sort [") == 1
    files = [
        pq.ParquetFile(file).read().to_pylist()
        for file in tmp_path.glob("**/part=*2020/*.parquet")
    ]
    assert files
    assert all(
        rows
        == sorted(rows, key=lambda row: (row["series_id"], row["observation_date"]))
        for rows in files
    )


def test_partitioned_load_logs_run_once_with_total_counts(load_in_small_tasks):
    assert rows_of(
        load_in_small_tasks().runs, "status", "series_count", "rows_loaded"
    ) == [("success", 1, 2)]


def test_load_with_restamp_limits_partition_size(load_in_small_tasks):
    assert rows_of(load_in_small_tasks(restamp=True).regimes, "economy") == [("A",)]


def test_append_to_empty_warehouse_limits_partition_size(
    warehouse, writes_to, small_tasks
):
    partition_sizes = writes_to(warehouse.facts, largest_task)
    warehouse.facts.append(facts(*HISTORY))
    assert max(partition_sizes) <= MAX_ROWS_PER_TASK
    assert warehouse.facts.read().count() == len(HISTORY)


def test_facts_as_of_limits_partition_size(small_tasks):
    snapshot_df = facts_as_of(make_revised_raw_log(HISTORY), datetime(2025, 1, 2))
    assert rows_of(snapshot_df, "value", "is_revised") == [(2.0, True)] * len(HISTORY)
    assert largest_task(snapshot_df) <= MAX_ROWS_PER_TASK


def test_fact_updates_colocate_series_in_bounded_partitions_and_handle_skew(
    small_tasks,
):
    observations = HISTORY + monthly("B.LONG", [1.0] * 200)
    raw_df = make_revised_raw_log(observations).withColumns(
        {"response_id": col("value").cast("long"), "array_index": lit(0)}
    )
    updates_df = build_fact_updates(raw_df)
    assert rows_of(updates_df, "value", "varied") == [(2.0, True)] * len(observations)
    short_series_df = updates_df.withColumn("task", spark_partition_id()).where(
        "series_id != 'B.LONG'"
    )
    assert len(set(rows_of(short_series_df, "series_id", "task"))) == len(
        {series_id for series_id, *_ in HISTORY}
    )
    assert (
        max(count for _, count in rows_of(short_series_df.groupBy("task").count()))
        <= MAX_ROWS_PER_TASK
    )


SERIES_IDS = [f"A.{i}" for i in range(24)]
# Synthetic padding that takes as much memory as a full partition of regular rows.
LONG_TEXT = "x" * 100 * ROWS_PER_TASK
MAX_LONG_ROWS_PER_TASK = 5


def make_large_observation_responses():
    return [
        make_response(i, series_id, ["1"] * 3 * ROWS_PER_TASK)
        for i, series_id in enumerate(SERIES_IDS, 1)
    ]


def make_large_metadata_responses():
    bodies = {
        series_id: metadata_body(series_id, notes=LONG_TEXT) for series_id in SERIES_IDS
    }
    return [
        (i, "run", "2025-06-01", series_id, 200, bodies[series_id])
        for i, series_id in enumerate(SERIES_IDS)
    ]


def test_validation_deduplicates_large_responses_and_limits_partition_size(
    small_tasks, no_broadcasts
):
    catalog_df = catalog(dict.fromkeys(SERIES_IDS))
    observations_df = validate_for_load(
        frame(RESPONSES, make_large_observation_responses() * 2),
        catalog_df,
        facts(*HISTORY),
    )
    metadata_df = validate_metadata(
        frame(RESPONSES, make_large_metadata_responses() * 2)
    )
    assert rows_of(observations_df.select("is_wanted", size("observations"))) == [
        (True, 86)
    ] * len(SERIES_IDS)
    assert rows_of(metadata_df, "record.notes") == [(LONG_TEXT,)] * len(SERIES_IDS)
    assert largest_task(observations_df.where("is_wanted")) <= MAX_LONG_ROWS_PER_TASK
    assert largest_task(metadata_df) <= MAX_LONG_ROWS_PER_TASK


def test_get_latest_metadata_limits_partition_size_for_large_records(
    small_tasks, no_broadcasts
):
    updates = [
        (
            100 + i,
            "run",
            "2025-06-02",
            "A.0",
            200,
            metadata_body("A.0", title=f"No. {i}"),
        )
        for i in range(20)
    ]
    metadata_df = staged(
        validate_metadata(frame(RESPONSES, make_large_metadata_responses() + updates))
    )
    latest_df = get_latest_metadata(
        metadata_df, catalog({"A.0": "Jobs", "A.1": "Trade", "B.UNDESCRIBED": "Homes"})
    )
    assert rows_of(latest_df, "series_id", "title", "category") == [
        ("A.0", "No. 19", "Jobs"),
        ("A.1", "A title", "Trade"),
        *((series_id, "A title", None) for series_id in sorted(SERIES_IDS[2:])),
    ]
    assert largest_task(latest_df) <= MAX_LONG_ROWS_PER_TASK


def test_watermark_filter_limits_partition_size_for_large_responses(
    small_tasks, no_broadcasts
):
    later_response = make_response(25, "A.0", ["1"] * (3 * ROWS_PER_TASK + 1))
    incremental_df = get_incremental_observations(
        make_validated_df(*make_large_observation_responses(), later_response)
    )
    assert rows_of(incremental_df.select(size("observations"))) == [
        (2,),
        *[(3 * ROWS_PER_TASK,)] * len(SERIES_IDS),
    ]
    assert largest_task(incremental_df) <= MAX_LONG_ROWS_PER_TASK


def test_run_log_merge_limits_partition_size_for_long_error_messages(
    warehouse, writes_to, small_tasks
):
    def make_runs_df(*run_ids):
        return frame(LOAD_RUNS, [(run_id, "A", "2025-06-01") for run_id in run_ids])

    partition_sizes = writes_to(warehouse.runs, largest_task)
    warehouse.runs.append(
        make_runs_df(*SERIES_IDS).withColumn("error_msg", lit(LONG_TEXT))
    )
    warehouse.runs.upsert(make_runs_df("A.0", "new"))
    assert rows_of(warehouse.runs.read(), "error_msg") == [(None,)] * 2 + [
        (LONG_TEXT,)
    ] * (len(SERIES_IDS) - 1)
    assert max(partition_sizes) <= MAX_LONG_ROWS_PER_TASK


def test_summarize_facts_uses_hash_aggregation_for_counts(warehouse, monkeypatch):
    fact_rows = (
        monthly("A.CPI", [2.0, 1.0, None])
        + monthly("A.X", [4.0, 3.0, float("nan")])
        + monthly("A.Y", [None])
    )
    warehouse.facts.append(facts(*fact_rows))
    monkeypatch.setattr(monitoring, "checkpointed", lambda rows: rows)
    summary_df = monitoring.summarize_facts(warehouse, date(2020, 4, 1))
    assert rows_of(
        summary_df.select("code", "fact_rows", "latest.*", sort_array("history.value"))
    ) == [
        ("CPI", 3, "2020-02-01", 1.0, [1.0, 2.0]),
        ("X", 3, "2020-02-01", 3.0, []),
        ("Y", 1, None, None, []),
    ]
    assert set(re.findall(r"(\w+Aggregate)\(.*count\(", plan_of(summary_df))) == {
        "HashAggregate"
    }


@pytest.mark.parametrize(
    ("view", "count", "facts_per_row"),
    [("rolling_averages", 360, 1), ("yoy_change", 180, 2), ("yield_curve", 120, 3)],
)
def test_views_over_all_facts_limit_partition_size(
    warehouse, small_tasks, no_broadcasts, view, count, facts_per_row
):
    series_ids = [
        f"E{i}.{code}" for i in range(60) for code in ("RATE10Y", "RATE2Y", "SPREAD")
    ]
    warehouse.bootstrap()
    warehouse.dim.append(dim(series_ids))
    warehouse.facts.append(
        facts(
            *(
                (series_id, f"{year}-01-01", 1.0)
                for series_id in series_ids
                for year in (2020, 2021)
            )
        )
    )
    view_df = warehouse.spark.table(view)
    assert view_df.count() == count
    assert largest_task(view_df) * facts_per_row <= MAX_ROWS_PER_TASK
