"""Check the physical plans of the views for operations that are expensive at scale."""

import re

import pytest

from ebbmark.operators.marks import validate_for_load
from ebbmark.plans.index import QUERIES
from ebbmark.sources.data_folder import DataFolder


@pytest.fixture
def plan_of(spark, awkward, capsys):
    """Return a function that gets a query's physical plan with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def explain(query_name):
        QUERIES[query_name](session, awkward.folder).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("latest_values", 2),
        ("rolling_averages", 2),
        ("yoy_change", 2),
        ("yield_curve", 1),
        ("recession_signals", 3),
        ("macro_composite", 2),
        ("clean_observations", 1),
        ("facts_as_of", 1),
        ("revision_events", 1),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_expensive_operators(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert plan.count("Exchange ") == shuffles
    assert not re.search("SinglePartition|Python|Cartesian|NestedLoop", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("yield_curve")
    assert "StringEndsWith(series_id,.SPREAD)" in plan
    assert (
        "ReadSchema: struct<series_id:string,observation_date:date,value:double>"
        in plan
    )
    assert "LessThanOrEqual(vintage_date," in plan_of("facts_as_of")


@pytest.mark.parametrize("name", ["run_history", "recent_recession_signals"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


@pytest.mark.parametrize("name", ["clean_observations", "dry_run_report"])
def test_response_body_is_parsed_once(plan_of, name):
    assert plan_of(name).count("parseJson") == 1


def test_load_shuffles_response_bodies_once(spark, awkward, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    data = DataFolder(session, awkward.folder)
    validate_for_load(data.observation_responses, data.catalog, data.facts).explain(
        "formatted"
    )
    assert len(re.findall(r"Exchange\nInput .*\bbody#", capsys.readouterr().out)) == 1
