"""Compare approximate, sketch-based monitoring metrics with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, month

from ebbmark.operators import sketches
from ebbmark.plans.views_sql import YOY_CHANGE
from tests.builders import rows_of
from tests.comparison import run_sql


@pytest.fixture
def log(spark):
    """Return a raw log with more distinct series than a sketch can hold.

    One series has a third of the rows, and others are near the heavy-hitter threshold.
    """
    series_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN 'rare ' || id ELSE 'some ' || int(sqrt(id)) END"
    return spark.range(300_000).selectExpr(
        f"{series_expr} AS series_id",
        "date_from_unix_date(int(id % 700)) AS observation_date",
        "IF(id < 5, TIMESTAMP_NTZ '2025-01-31 23:59', TIMESTAMP_NTZ '2025-02-01') AS vintage_date",
    )


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(log):
    exact_df = log.groupBy(month("vintage_date").alias("month")).agg(
        F.count("*"),
        count_distinct("series_id"),
        count_distinct("series_id", "observation_date"),
    )
    estimates = rows_of(sketches.approx_distinct_counts(log))
    assert [row[0] for row in estimates] == ["2025-01-01", "2025-02-01"]
    for estimate, exact in zip(estimates, rows_of(exact_df), strict=True):
        assert estimate[1] == exact[1]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05)
    estimates_with_duplicates = rows_of(
        sketches.approx_distinct_counts(log.union(log.repartition(3)))
    )
    assert [row[2:] for row in estimates_with_duplicates] == [
        row[2:] for row in estimates
    ]


def test_heavy_hitters_include_all_frequent_series_and_exclude_rare_ones(log):
    total = log.count()
    exact_counts = dict(
        log.groupBy("series_id").count().where(col("count") >= 0.0005 * total).collect()
    )
    estimates = {
        series_id: (count, total_rows)
        for series_id, count, total_rows in sketches.find_heavy_hitters(log).collect()
    }
    heavy_hitters = {
        series_id for series_id, count in exact_counts.items() if count >= 0.001 * total
    }
    assert len(heavy_hitters) > 50
    assert heavy_hitters <= estimates.keys() <= exact_counts.keys()
    assert all(
        abs(count - exact_counts[series_id]) <= 0.0005 * total
        for series_id, (count, _) in estimates.items()
    )
    assert {total_rows for _, total_rows in estimates.values()} == {total}


def test_quantiles_are_observed_values_within_rank_error(sample, awkward):
    query = f"""
    SELECT coalesce(category, '(none)') AS category, year(observation_date) AS year, yoy_pct_change AS change
    FROM ({YOY_CHANGE}) LEFT JOIN dim_series USING (series_id) WHERE change IS NOT NULL ORDER BY change
    """
    for data in (sample("sf0.01"), awkward):
        changes_by_group = defaultdict(list)
        for row in run_sql(data.folder, query).to_pylist():
            changes_by_group[row["category"], row["year"]].append(row["change"])
        summaries = sketches.yoy_quantiles(data.facts, data.dim).collect()
        assert len(summaries) == len(changes_by_group)
        for category, year, count, *quantiles in summaries:
            changes = changes_by_group[category, year]
            assert count == len(changes)
            for probability, quantile in zip((0.05, 0.5, 0.95), quantiles, strict=True):
                ranks = range(
                    bisect_left(changes, quantile) + 1,
                    bisect_right(changes, quantile) + 1,
                )
                assert (
                    min(abs(rank - probability * count) for rank in ranks)
                    <= 0.01 * count + 1
                )
