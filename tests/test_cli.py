"""End-to-end CLI tests, from landing files to published tables. All responses are synthetic."""

import json

import pytest

from ebbmark.cli import main
from ebbmark.plans.index import QUERIES
from ebbmark.schemas import RESPONSES
from ebbmark.sources.catalog import read_catalog
from ebbmark.streaming import tables
from ebbmark.warehouse.warehouse import Warehouse
from tests.builders import metadata_body, observations_body, rows_of

CATALOGS = {
    "catalog.yaml": "series:\n  - id: A.UNEMP\n    title: Jobless, all ages\n    category: Jobs\n",
    "catalog.csv": 'entry_no,series_id,title,category,frequency\n1,A.UNEMP,"Jobless, all ages",Jobs,\n',
    "catalog.json": '{"entry_no": 1, "series_id": "A.UNEMP", "title": "Jobless, all ages", "category": "Jobs"}\n',
}


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    """Write the catalogs and two runs of JSON Lines responses. The second run revises the April value."""
    landing_dir = tmp_path_factory.mktemp("landing")
    for name, text in CATALOGS.items():
        (landing_dir / name).write_text(text)
    observation_bodies = [
        observations_body(("2025-04-01", "3.7")),
        observations_body(("2025-04-01", "3.8"), ("2025-05-01", "6")),
    ]
    for endpoint, bodies in {
        "observations": observation_bodies,
        "metadata": [metadata_body("A.UNEMP")],
    }.items():
        (landing_dir / endpoint).mkdir()
        for day, body in enumerate(bodies, start=1):
            response = (
                day,
                f"run-{day}",
                f"2025-06-0{day}T06:00:00",
                "A.UNEMP",
                200,
                body,
            )
            (landing_dir / endpoint / f"{day}.json").write_text(
                json.dumps(dict(zip(RESPONSES.names, response)))
            )
    return landing_dir


def inputs(landing_dir):
    return [
        f"--observations={landing_dir}/observations",
        f"--catalog={landing_dir}/catalog.csv",
        "--format=json",
    ]


@pytest.fixture(scope="module")
def loaded(landing):
    root = str(landing / "warehouse")
    assert main(["load", root, *inputs(landing), f"--metadata={landing}/metadata"]) == 0
    return root


@pytest.fixture
def result_of(spark, tmp_path_factory):
    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        assert main([*args, "--output", output_path]) == 0
        return spark.read.parquet(output_path)

    return run_command


@pytest.mark.parametrize("name", CATALOGS)
def test_read_catalog_is_consistent_across_formats(spark, landing, name):
    if name.endswith(".yaml"):
        pytest.importorskip("yaml")
    assert rows_of(read_catalog(spark, str(landing / name))) == [
        (1, "A.UNEMP", "Jobless, all ages", "Jobs", None)
    ]


def test_every_query_is_listed_with_a_description(capsys):
    assert main(["queries"]) == 0
    assert (
        dict(
            line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
        ).keys()
        == QUERIES.keys()
    )


def test_read_commands_query_loaded_warehouse(loaded, landing, result_of):
    assert rows_of(
        result_of("sql", loaded, "SELECT category, value FROM latest_values")
    ) == [("Jobs", 6.0)]
    plan_df = result_of("plan", loaded, f"--catalog={landing}/catalog.csv")
    assert rows_of(plan_df, "observation_start") == [("2025-05-01",)]
    assert rows_of(result_of("as-of", loaded, "2025-06-01T12:00"), "value") == [(3.7,)]
    failed_checks_df = result_of("check", loaded, "--today=2025-06-02")
    assert rows_of(failed_checks_df, "check_name") == [
        ("cpi_fresh",),
        ("enough_series",),
    ]


def test_status_lists_latest_run_first(loaded, capsys):
    main(["status", loaded])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        "run-2",
        "run-1",
    ]


def test_published_snapshot_can_be_queried_and_restored(
    spark, loaded, tmp_path, result_of, capsys
):
    main(["publish", loaded, f"--to={tmp_path}/snapshots"])
    snapshot_path = capsys.readouterr().out.strip()
    assert rows_of(result_of("query", "revision_leaderboard", snapshot_path)) == [
        ("A.UNEMP", 1, 1)
    ]

    restored_root = str(tmp_path / "restored")
    main(["init", restored_root, f"--restore={snapshot_path}"])
    main(["rebuild", restored_root])
    assert rows_of(
        Warehouse(spark, restored_root).facts.read(), "value", "is_revised"
    ) == [(3.8, True), (6.0, False)]


def test_failed_load_returns_exit_code_one(warehouse, landing, tmp_path):
    # Simulate a corrupt input file with truncated JSON.
    (tmp_path / "damaged.json").write_text('{"response_id": ')
    assert (
        main(
            [
                "load",
                warehouse.root,
                *inputs(landing),
                f"--metadata={tmp_path}/damaged.json",
            ]
        )
        == 1
    )
    assert rows_of(warehouse.runs.read(), "status") == [("failed",)] * 2


def test_ingest_and_follow_streams_update_latest_values(warehouse, landing):
    main(["ingest", warehouse.root, *inputs(landing)])
    main(["follow", warehouse.root, "latest-values"])
    assert rows_of(
        warehouse.table(tables.LIVE_LATEST_VALUES).read(), "observation_date", "value"
    ) == [("2025-05-01", 6.0)]
