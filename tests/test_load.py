"""End-to-end tests for the load job. All responses, including the malformed ones, are synthetic."""

import json
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from ebbmark.jobs import ingest, rebuild
from ebbmark.jobs.load import LoadFailed, Milestone, run_load
from ebbmark.jobs.monitoring import cast_run_counts, print_status
from ebbmark.operators.responses import (
    explode_observations,
    validate_metadata,
    validate_observations,
)
from ebbmark.plans import loading_sql
from ebbmark.plans.workspace import read_facts, create_shallow_clone
from ebbmark.schemas import LOAD_RUNS, RESPONSES
from ebbmark.sources.landing import ResponseBatch
from ebbmark.warehouse.warehouse import Warehouse
from tests.builders import (
    catalog,
    facts,
    frame,
    metadata_body,
    monthly,
    observations_body,
    rows_of,
)
from tests.comparison import assert_same_rows, run_sql
from tests.one_by_one import compute_expected_facts

TODAY = date(2025, 6, 30)


def make_response(day, series_id, body):
    """Build a response row, using ``day`` for the response ID, run ID and request date in June 2025."""
    return (day, f"run-{day}", f"2025-06-{day:02d}", series_id, 200, body)


def delivery(*observations, metadata=()):
    return ResponseBatch(frame(RESPONSES, observations), frame(RESPONSES, metadata))


def assert_fully_loaded(warehouse, data):
    expected_raw = run_sql(data.folder, loading_sql.RAW_APPEND)
    assert_same_rows(
        warehouse.raw.read().select(expected_raw.column_names), expected_raw
    )
    assert_same_rows(
        read_facts(warehouse), run_sql(data.folder, loading_sql.INCREMENTAL_LOAD)
    )
    assert_same_rows(
        warehouse.dim.read(), run_sql(data.folder, loading_sql.DIM_SERIES_UPSERT)
    )
    rejected_sql = f"SELECT response_id, outcome FROM ({loading_sql.RESPONSE_VALIDATION}) WHERE outcome <> 'accepted'"
    quarantine_df = warehouse.quarantine.read().where("endpoint = 'observations'")
    assert_same_rows(
        quarantine_df.selectExpr("response_id", "reason AS outcome"),
        run_sql(data.folder, rejected_sql),
    )


def test_revision_flag_persists_and_missing_value_is_ignored(warehouse):
    steps = [
        ("3.7", 3.7, False),
        ("3.70", 3.7, False),
        ("3.8", 3.8, True),
        ("3.8", 3.8, True),
        (".", 3.8, True),
    ]
    for day, (raw_value, value, is_revised) in enumerate(steps, start=1):
        responses_df = frame(
            RESPONSES,
            [make_response(day, "A.X", observations_body(("2024-01-01", raw_value)))],
        )
        ingest.merge_facts(
            warehouse, explode_observations(validate_observations(responses_df))
        )
        assert rows_of(warehouse.facts.read(), "value", "is_revised") == [
            (value, is_revised)
        ]


def test_merge_observations_upserts_and_flags_only_changed_values(warehouse):
    ingest.merge_observations(warehouse, facts(*monthly("A.X", [3.7, 5.33])))
    ingest.merge_observations(warehouse, facts(*monthly("A.X", [3.8, 5.33, 9.0])))
    assert rows_of(warehouse.facts.read(), "value", "is_revised") == [
        (3.8, True),
        (5.33, False),
        (9.0, False),
    ]


def test_merge_dimension_overwrites_metadata_but_keeps_category_on_null(warehouse):
    for day, (category, notes) in enumerate(
        [("Jobs", "A note"), (None, None)], start=1
    ):
        df = frame(
            RESPONSES,
            [
                make_response(
                    day, "A.X", metadata_body("A.X", title=f"Title {day}", notes=notes)
                )
            ],
        )
        ingest.merge_dimension(
            warehouse, validate_metadata(df), catalog({"A.X": category})
        )
    assert rows_of(warehouse.dim.read(), "title", "category", "notes") == [
        ("Title 2", "Jobs", None)
    ]


def test_load_starts_at_watermark_unless_backfilling(warehouse):
    warehouse.facts.append(
        facts(("A.X", "2024-01-01", 1.0), ("A.X", "2024-02-01", 2.0))
    )
    body = observations_body(
        ("2024-01-01", "10"),
        ("2024-02-01", "20"),
        ("2024-03-01", "."),
        ("2024-03-01", "30"),
    )
    batch = delivery(
        make_response(1, "A.X", body), make_response(2, "A.UNLISTED", body)
    )
    catalog_df = catalog({"A.X": None})

    report = run_load(warehouse, batch, catalog_df, skip_qa=True)
    assert (report.rows_appended, report.checks) == (3, None)
    assert rows_of(warehouse.facts.read(), "value", "is_revised") == [
        (1, False),
        (20, True),
        (30, False),
    ]
    assert rows_of(report.runs, "run_id", "status", "series_count", "rows_loaded") == [
        ("run-1", "success", 1, 3),
        ("run-2", "success", 0, 0),
    ]

    assert (
        run_load(
            warehouse, batch, catalog_df, backfill=True, skip_qa=True
        ).rows_appended
        == 1
    )
    assert rows_of(warehouse.facts.read(), "value", "is_revised") == [
        (10, True),
        (20, True),
        (30, False),
    ]


@pytest.mark.parametrize("backfill", [False, True])
def test_load_matches_row_by_row_reference(awkward, backfill):
    warehouse = create_shallow_clone(awkward, "fact_observations")
    run_load(
        warehouse, awkward.delivery, awkward.catalog, backfill=backfill, skip_qa=True
    )
    assert_same_rows(
        read_facts(warehouse), compute_expected_facts(awkward.folder, backfill)
    )


def test_incremental_batches_match_single_load_and_rerun_is_idempotent(awkward):
    warehouse = create_shallow_clone(awkward, "fact_observations", "dim_series")
    for predicate in ("day(requested_at) = 16", "day(requested_at) > 16"):
        batch = ResponseBatch(
            awkward.observation_responses.where(predicate),
            awkward.metadata_responses.where(predicate),
        )
        run_load(warehouse, batch, awkward.catalog, skip_qa=True)
    assert_fully_loaded(warehouse, awkward)

    assert (
        run_load(
            warehouse, awkward.delivery, awkward.catalog, skip_qa=True
        ).rows_appended
        == 0
    )
    assert_fully_loaded(warehouse, awkward)


@pytest.mark.parametrize("stop_at", list(Milestone))
def test_interrupted_load_is_logged_as_failed_and_completes_on_restart(
    spark, awkward, stop_at
):
    warehouse = create_shallow_clone(awkward, "fact_observations", "dim_series")

    def inject_failure(milestone):
        if milestone is stop_at:
            assert set(rows_of(warehouse.runs.read(), "status")) == {("running",)}
            raise OSError("disk on fire")

    with pytest.raises(LoadFailed, match="disk on fire"):
        run_load(
            warehouse, awkward.delivery, awkward.catalog, on_milestone=inject_failure
        )
    assert set(rows_of(warehouse.runs.read(), "status", "error_msg")) == {
        ("failed", "OSError: disk on fire")
    }
    if stop_at is not Milestone.TABLES_MERGED:
        assert_same_rows(read_facts(warehouse), awkward.facts)

    reopened_warehouse = Warehouse(spark, warehouse.root)
    run_load(reopened_warehouse, awkward.delivery, awkward.catalog, skip_qa=True)
    assert_fully_loaded(reopened_warehouse, awkward)
    runs_df = reopened_warehouse.runs.read().drop("finished_at", "macro_regime")
    assert_same_rows(runs_df, run_sql(awkward.folder, loading_sql.LOGGED_RUNS))


def test_dry_run_does_not_write_to_warehouse(warehouse):
    batch = delivery(
        make_response(
            1, "A.X", observations_body(("2024-01-01", "1"), ("2024-02-01", "."))
        )
    )
    report = run_load(warehouse, batch, catalog({"A.X": None}), dry_run=True)
    assert rows_of(report.runs) == [("run-1", 1, 0, 1)]
    assert not Path(warehouse.root).exists()


def test_load_with_only_invalid_responses_succeeds_and_quarantines_them(
    warehouse, caplog
):
    batch = delivery(
        make_response(1, "A.X", "<html>"),
        metadata=[make_response(1, "A.X", '{"seriess": []}')],
    )
    report = run_load(warehouse, batch, catalog({"A.X": None}), today=TODAY)
    assert rows_of(report.runs, "status", "series_count", "rows_loaded") == [
        ("success", 0, 0)
    ]
    assert report.rejected == {"observations": 1, "metadata": 1}
    log_entries = {(record.levelname, record.message) for record in caplog.records}
    assert ("ERROR", "observations rejected as bad_body: A.X") in log_entries
    assert ("WARNING", "metadata rejected as bad_record: A.X") in log_entries
    assert rows_of(warehouse.sql("SELECT endpoint, reason, body FROM quarantine")) == [
        ("metadata", "bad_record", '{"seriess": []}'),
        ("observations", "bad_body", "<html>"),
    ]


def test_failed_checks_only_warn_and_regime_change_is_flagged_once(warehouse, caplog):
    def load_and_read_flags(day):
        batch = delivery(
            make_response(day, "A.UNEMP", observations_body(("2025-05-01", "9")))
        )
        run_load(warehouse, batch, catalog({"A.UNEMP": None}), today=TODAY)
        files = (
            Path(urlparse(file).path)
            for file in warehouse.regime_flags.read().inputFiles()
        )
        return [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]

    warehouse.runs.append(
        frame(
            LOAD_RUNS,
            [("run-0", "A", "2025-05-01", None, 1, 1, "success", None, "NEUTRAL")],
        )
    )
    (flag,) = load_and_read_flags(1)
    assert (flag["economy"], flag["from"], flag["to"]) == (
        "A",
        "NEUTRAL",
        "CONTRACTION",
    )
    assert "check cpi_fresh failed" in caplog.text

    assert load_and_read_flags(2) == []
    assert rows_of(warehouse.runs.read(), "run_id", "status", "macro_regime") == [
        ("run-0", "success", "NEUTRAL"),
        ("run-1", "success", "CONTRACTION"),
        ("run-2", "success", "CONTRACTION"),
    ]


def test_new_runs_option_skips_already_loaded_runs(warehouse):
    old, new = (
        make_response(
            day, "A.UNEMP", observations_body((f"2025-0{day}-01", str(3 * day)))
        )
        for day in (1, 2)
    )
    run_load(warehouse, delivery(old), catalog({"A.UNEMP": None}), skip_qa=True)
    (completed_run,) = rows_of(warehouse.runs.read())
    warehouse.runs.append(
        frame(
            LOAD_RUNS,
            [("run-2", "A", "2025-06-02", None, None, None, "failed", "lost")],
        )
    )
    report = run_load(
        warehouse,
        delivery(old, new),
        catalog({"A.UNEMP": None}),
        new_runs=True,
        skip_qa=True,
    )
    assert (report.rows_appended, rows_of(report.runs, "run_id", "status")) == (
        1,
        [("run-2", "success")],
    )
    assert completed_run in rows_of(warehouse.runs.read())
    assert rows_of(warehouse.regime_flags.read(), "from", "to") == [
        ("NEUTRAL", "CONTRACTION")
    ]

    run_load(warehouse, delivery(old, new), catalog({"A.UNEMP": None}), skip_qa=True)
    assert rows_of(warehouse.runs.read(), "run_id", "macro_regime") == [
        ("run-1", "NEUTRAL"),
        ("run-2", "CONTRACTION"),
    ]


def test_pending_responses_of_completed_run_are_loaded_and_added_to_its_counts(
    warehouse,
):
    body = observations_body(("2025-05-01", "1"))
    responses = [
        (i, "run", "2025-06-01", series_id, 200, body)
        for i, series_id in enumerate(("A.X", "A.Y", "B.LATE"))
    ]
    catalog_df = catalog(dict.fromkeys(("A.X", "A.Y", "B.LATE")))
    run_load(
        warehouse,
        delivery(*responses[:2]),
        catalog_df,
        series=catalog({"A.X": None}),
        skip_qa=True,
    )
    for count in (2, 3):
        assert (
            run_load(
                warehouse,
                delivery(*responses[:count]),
                catalog_df,
                new_runs=True,
                skip_qa=True,
            ).rows_appended
            == 1
        )
        assert rows_of(
            warehouse.runs.read(), "economy", "series_count", "rows_loaded"
        ) == [("A", count, count)]
    assert warehouse.facts.read().count() == 3


@pytest.mark.parametrize(
    "restore_facts", [rebuild.rebuild_facts, rebuild.recover_facts]
)
@pytest.mark.parametrize("forgotten", [(), ("response_id",)])
def test_stale_response_does_not_overwrite_fact_restored_from_raw_log(
    warehouse, restore_facts, forgotten
):
    def make_observations_df(day):
        responses_df = frame(
            RESPONSES,
            [make_response(day, "A.X", observations_body(("2025-05-01", str(day))))],
        )
        return explode_observations(validate_observations(responses_df))

    warehouse.raw.append(make_observations_df(9).drop(*forgotten))
    restore_facts(warehouse)
    ingest.merge_facts(warehouse, make_observations_df(1))
    assert rows_of(warehouse.facts.read(), "value", "loaded_at") == [
        (9.0, "2025-06-09")
    ]


def test_full_error_message_is_logged_for_run_without_responses(warehouse):
    def inject_failure(_):
        raise OSError("x" * 5000 + " root cause")

    with pytest.raises(LoadFailed):
        run_load(
            warehouse,
            delivery(),
            catalog({}),
            announced={"outage": datetime(2025, 6, 1)},
            on_milestone=inject_failure,
        )
    assert rows_of(
        warehouse.runs.read(), "run_id", "started_at", "status", "error_msg"
    ) == [("outage", "2025-06-01", "failed", f"OSError: {'x' * 5000} root cause")]


def test_regime_change_is_flagged_once_per_economy_regardless_of_run(warehouse):
    def load_and_read_flags(day):
        body = observations_body(("2025-05-01", "9"))
        responses = [
            (10 * day + i, f"run-{day}", f"2025-06-0{day}", series_id, 200, body)
            for i, series_id in enumerate(categories)
        ]
        run_load(
            warehouse,
            delivery(*responses),
            catalog(categories),
            restamp=True,
            skip_qa=True,
        )
        return rows_of(warehouse.regime_flags.read(), "economy", "to")

    categories = dict.fromkeys(("A.UNEMP", "B.UNEMP"))
    warehouse.facts.append(facts(("C.UNEMP", "2025-05-01", 9.0)))
    past_runs = [
        (
            f"old-{economy}",
            economy,
            "2025-05-01",
            None,
            1,
            1,
            "success",
            None,
            "NEUTRAL",
        )
        for economy in "ABC"
    ]
    warehouse.runs.append(frame(LOAD_RUNS, past_runs))
    assert load_and_read_flags(1) == [(economy, "CONTRACTION") for economy in "ABC"]
    run_regimes = dict(rows_of(warehouse.runs.read(), "run_id", "macro_regime"))
    assert (run_regimes["old-A"], run_regimes["run-1"], run_regimes["old-C"]) == (
        "NEUTRAL",
        "CONTRACTION",
        "CONTRACTION",
    )
    assert load_and_read_flags(2) == []
    assert (
        warehouse.sql("SELECT * FROM run_regimes WHERE run_id = 'run-2'").count() == 3
    )


def test_run_count_overflow_logs_warning(caplog):
    counts_df = frame(
        "run_id string, series_count long, rows_loaded long",
        [("huge", 7, 2**31), ("usual", 1, 2)],
    )
    assert rows_of(cast_run_counts(counts_df)) == [("huge", 7, None), ("usual", 1, 2)]
    assert "run huge took 7 responses and 2147483648 rows" in caplog.text


def test_status_prints_one_line_per_run(capsys):
    print_status(frame(LOAD_RUNS))
    print_status(
        frame(
            LOAD_RUNS,
            [("0123456789", "A", "2025-06-01", None, None, 5, "failed", "timed\nout")],
        )
    )
    assert capsys.readouterr().out.splitlines() == [
        "No run has been recorded yet.",
        "01234567  2025-06-01 00:00  A  failed   - series, 5 rows  error: timed out",
    ]
