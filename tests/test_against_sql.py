"""Test built-in queries against their reference SQL and on empty tables."""

import math
from importlib import import_module
from importlib.util import find_spec

import pytest

from ebbmark.operators.skew.groups import MAX_GROUP_ROWS_SETTING
from ebbmark.plans.index import QUERIES
from ebbmark.plans.loading_sql import LOGGED_RUNS
from tests.background import run_cases_concurrently
from tests.comparison import assert_same_rows, run_sql


def _get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if _get_reference_sql(name)]
QUERIES_WITHOUT_SQL = [
    name for name in QUERIES if name not in (*QUERIES_WITH_SQL, "load_run_log")
]


@pytest.fixture(scope="module")
def folders(sample, awkward, empty):
    return {
        "sample": sample("sf0.001").folder,
        "awkward": awkward.folder,
        "empty": empty.folder,
    }


@pytest.fixture(scope="module")
def result_of(request, spark, folders):
    """Yield a query result lookup. On the edge-case dataset, a low row limit forces skew handling for most groups."""

    def run_query(tables, name):
        session = spark.newSession()
        if tables == "awkward":
            session.conf.set(MAX_GROUP_ROWS_SETTING, "4")
        return QUERIES[name](session, folders[tables]).toArrow()

    yield from run_cases_concurrently(request, run_query)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(result_of, folders, tables, name):
    expected = run_sql(folders[tables], _get_reference_sql(name))
    assert expected.num_rows > 0 or tables == "sample"
    assert_same_rows(result_of(tables=tables, name=name), expected)


@pytest.mark.parametrize(("tables", "name"), [("awkward", "load_run_log")])
def test_run_log_matches_reference_sql_except_finished_at(
    result_of, folders, tables, name
):
    runs = result_of(tables=tables, name=name)
    assert_same_rows(
        runs.drop_columns("finished_at"), run_sql(folders[tables], LOGGED_RUNS)
    )
    assert all(run["finished_at"] >= run["started_at"] for run in runs.to_pylist())


@pytest.mark.parametrize("tables", ["awkward"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_returns_finite_values(result_of, tables, name):
    rows = result_of(tables=tables, name=name).to_pylist()
    assert rows
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row.values()
        if isinstance(value, float)
    )


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(result_of, tables, name):
    expected_row_counts = {"warehouse_bootstrap": 10, "warehouse_snapshot_publish": 4}
    assert result_of(tables=tables, name=name).num_rows == expected_row_counts.get(
        name, 0
    )
