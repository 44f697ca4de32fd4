"""Test warehouse tables, snapshots, views and the SQL entry point."""

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import ParseException, PySparkException
from pyspark.sql.functions import expr, lit

from ebbmark.jobs import publishing
from ebbmark.plans import run_log_sql, views_sql
from ebbmark.plans.workspace import create_shallow_clone
from ebbmark.warehouse.migrations import create_facts_dimension_and_run_log
from ebbmark.warehouse.snapshots import SnapshotStore
from ebbmark.warehouse.table import ConstraintViolation
from ebbmark.warehouse.versions import BatchId
from ebbmark.warehouse.views import TABLES
from ebbmark.warehouse.warehouse import Warehouse
from tests.builders import facts, frame, raw, rows_of
from tests.comparison import assert_same_rows, run_sql

OLD = ("A.X", "2023-01-01", 1.0)
NEW = ("A.X", "2024-01-01", 2.0)
OBSERVATION_COLUMNS = ("series_id", "observation_date", "value")


def inject_write_failure(df):
    return df.repartition(2).withColumn(
        "value", expr("IF(value > 1, raise_error('lost on purpose'), value)")
    )


@pytest.mark.parametrize(
    ("rows", "reason"),
    [
        ([NEW, NEW], "repeated key"),
        ([OLD], "repeated key"),
        ([NEW, (None, "2024-01-01", 1.0)], "null in series_id"),
        ([("A.X", None, 1.0)], "null in observation_date"),
    ],
)
def test_constraint_violation_leaves_table_unchanged(warehouse, rows, reason):
    warehouse.facts.append(facts(OLD))
    with pytest.raises(ConstraintViolation, match=reason):
        warehouse.facts.append(facts(*rows))
    assert rows_of(warehouse.facts.read(), *OBSERVATION_COLUMNS) == [OLD]


def test_table_without_primary_key_rejects_nulls_and_unknown_columns(warehouse):
    with pytest.raises(ConstraintViolation, match="null in vintage_date"):
        warehouse.raw.append(raw(("A.X", "2024-01-01", "1", None)))
    with pytest.raises(ConstraintViolation, match="unknown column colour"):
        warehouse.raw.append(raw().withColumn("colour", lit("red")))


def test_omitted_columns_use_default_values(warehouse):
    warehouse.facts.append(facts(OLD).select(*OBSERVATION_COLUMNS))
    warehouse.runs.append(frame("run_id string, economy string", [("run", "A")]))
    assert rows_of(warehouse.facts.read(), "is_revised") == [(False,)]
    assert rows_of(warehouse.runs.read(), "status", "finished_at") == [
        ("running", None)
    ]


def test_writes_are_atomic_and_reads_are_snapshot_isolated(warehouse):
    warehouse.facts.append(facts(OLD))
    old_version_df = warehouse.facts.read()
    with pytest.raises(PySparkException, match="lost on purpose"):
        warehouse.facts.replace(inject_write_failure(facts(OLD, NEW)))
    assert rows_of(warehouse.facts.read(), *OBSERVATION_COLUMNS) == [OLD]

    warehouse.facts.replace(facts(NEW))
    assert rows_of(warehouse.facts.read(), *OBSERVATION_COLUMNS) == [NEW]
    assert rows_of(old_version_df, *OBSERVATION_COLUMNS) == [OLD]


def test_upsert_rewrites_only_affected_year_partitions_and_bucket(spark, tmp_path):
    def upsert_and_get_rewrites(*updates):
        rows_before = rows_of(
            table.read().selectExpr(
                "series_id", "year(observation_date)", "input_file_name()"
            )
        )
        table.upsert(facts(*updates))
        files_after = table.read().inputFiles()
        return {
            (series_id, year)
            for series_id, year, file in rows_before
            if file not in files_after and year < 2024
        }

    series_ids = [f"A.{i}" for i in range(8)]
    years = range(2021, 2025)
    Warehouse(spark, str(tmp_path), buckets=1000).migrate()
    table = Warehouse(spark, str(tmp_path)).facts
    table.append(
        facts(
            *(
                (series_id, f"{year}-01-01", 1.0)
                for series_id in series_ids
                for year in years
            )
        )
    )
    assert upsert_and_get_rewrites(("A.1", "2022-01-01", 2.0)) == {("A.1", 2022)}
    assert upsert_and_get_rewrites(
        *(("A.2", f"{year}-01-01", 2.0) for year in years)
    ) == {("A.2", year) for year in years[:-1]}
    assert rows_of(table.read().groupBy("value").count()) == [(1.0, 27), (2.0, 5)]
    assert rows_of(table.tips(), "series_id", "observation_date") == [
        (series_id, "2024-01-01") for series_id in series_ids
    ]


def test_upsert_at_or_after_high_water_marks_does_not_rewrite_history(
    warehouse, tmp_path
):
    def get_history_files():
        return {
            file
            for file in warehouse.facts.read().inputFiles()
            if Path(file).parent.name != "part=0"
        }

    discontinued_row = ("A.GONE", "2023-06-01", 5.0)
    facts(OLD, NEW, discontinued_row).write.parquet(str(tmp_path / "export"))
    warehouse.facts.restore(str(tmp_path / "export"))
    warehouse.facts.upsert(facts(("A.X", "2024-02-01", 3.0)))
    files_before = get_history_files()
    incremental_rows = [
        discontinued_row,
        ("A.X", "2024-02-01", 4.0),
        ("A.X", "2024-03-01", 6.0),
    ]
    new_series = [("B.X", "2023-01-01", 7.0), ("B.X", "2024-01-01", 8.0)]
    warehouse.facts.upsert(facts(*incremental_rows, *new_series))
    assert files_before and files_before < get_history_files()
    assert rows_of(warehouse.facts.read(), *OBSERVATION_COLUMNS) == sorted(
        [OLD, NEW, *incremental_rows, *new_series]
    )
    with pytest.raises(ConstraintViolation, match="repeated key"):
        warehouse.facts.append(facts(discontinued_row))


def test_interleaved_upserts_and_overwrites_keep_one_row_per_key(warehouse):
    rng = Random(11)
    keys = [
        (series_id, f"{year}-{month:02d}-01")
        for series_id in "ABC"
        for year in (2022, 2023, 2024)
        for month in (1, 7)
    ]
    expected = dict.fromkeys(rng.sample(keys, 6), 0.0)
    warehouse.facts.append(facts(*((*key, 0.0) for key in expected)))
    for step in range(1, 8):
        updates = dict.fromkeys(rng.sample(keys, 4), float(step))
        warehouse.facts.upsert(
            facts(*((*key, value) for key, value in updates.items()))
        )
        if step % 3 == 0:
            warehouse.facts.replace(warehouse.facts.read())
        expected |= updates
        assert rows_of(warehouse.facts.read(), *OBSERVATION_COLUMNS) == sorted(
            (*key, value) for key, value in expected.items()
        )


def test_append_is_idempotent_per_batch_id(spark, warehouse):
    raw_df = raw(("A.X", "2024-01-01", "1", "2025-01-01"))
    for batch_id in (
        BatchId("one", 0),
        BatchId("one", 0),
        BatchId("other", 0),
        BatchId("one", 1),
    ):
        Warehouse(spark, warehouse.root).raw.append(raw_df, batch_id)
    assert warehouse.raw.read().count() == 3


def test_migration_adds_regime_column_to_existing_run_log(warehouse):
    create_facts_dimension_and_run_log(warehouse)
    warehouse.runs.append(frame("run_id string, economy string", [("old", "A")]))
    assert "macro_regime" not in warehouse.runs.read().columns
    warehouse.migrate()
    warehouse.runs.append(
        frame(
            "run_id string, economy string, macro_regime string",
            [("new", "A", "NEUTRAL")],
        )
    )
    warehouse.migrate()
    assert rows_of(warehouse.runs.read(), "run_id", "macro_regime") == [
        ("new", "NEUTRAL"),
        ("old", None),
    ]


def test_views_reflect_table_writes(spark, warehouse):
    warehouse.bootstrap()
    assert spark.table("latest_values").isEmpty()
    warehouse.facts.append(facts(OLD, NEW))
    assert rows_of(spark.sql("SELECT value, yoy_pct_change FROM yoy_change")) == [
        (2.0, 100.0)
    ]


def test_views_reflect_writes_only_from_instances_with_same_root(
    spark, warehouse, tmp_path
):
    other_warehouse = Warehouse(spark, str(tmp_path / "other"))
    other_warehouse.bootstrap()
    warehouse.bootstrap()
    Warehouse(spark, f"file://{warehouse.root}/").facts.append(facts(NEW))
    other_warehouse.facts.append(facts(OLD))
    assert rows_of(spark.table("latest_values"), *OBSERVATION_COLUMNS) == [NEW]


def test_sql_allows_queries_and_rejects_writes(warehouse, tmp_path):
    warehouse.facts.append(facts(OLD, NEW))
    assert rows_of(
        warehouse.sql(
            "SELECT value FROM latest_values WHERE series_id = :id", {"id": "A.X"}
        )
    ) == [(2.0,)]
    assert ("inverted",) in rows_of(warehouse.sql("DESCRIBE yield_curve"), "col_name")
    for statement in (
        "INSERT INTO fact_observations SELECT * FROM fact_observations",
        f"WITH copy AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{tmp_path}/out' USING parquet SELECT * FROM copy",
        "DROP VIEW latest_values",
    ):
        with pytest.raises(ParseException):
            warehouse.sql(statement)


def test_snapshot_store_returns_latest_complete_snapshot(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "snapshots"))
    with pytest.raises(FileNotFoundError):
        store.newest()
    store.publish({"facts": facts(OLD)})
    with pytest.raises(PySparkException, match="lost on purpose"):
        store.publish({"facts": facts(NEW), "other": inject_write_failure(facts(NEW))})
    assert rows_of(store.newest().table("facts"), *OBSERVATION_COLUMNS) == [OLD]

    store.publish({"facts": facts(NEW)})
    assert [
        rows_of(snapshot.table("facts"), *OBSERVATION_COLUMNS)
        for snapshot in store.complete()
    ] == [[OLD], [NEW]]


def test_dashboard_panels_match_reference_sql(spark, awkward, tmp_path):
    snapshot = publishing.refresh_dashboard(
        create_shallow_clone(awkward, *TABLES), SnapshotStore(spark, str(tmp_path))
    )
    panel_queries = {
        "recent_recession_signals": views_sql.RECENT_RECESSION_SIGNALS,
        "latest_values_by_category": views_sql.LATEST_VALUES_BY_CATEGORY,
        "yield_spread_chart": views_sql.YIELD_SPREAD_CHART,
        "regime_history": run_log_sql.REGIME_HISTORY,
        "run_history": run_log_sql.RUN_HISTORY,
    }
    for name, query in panel_queries.items():
        assert_same_rows(snapshot.table(name), run_sql(awkward.folder, query))
