"""Lead-lag correlation analysis to find leading indicators of unemployment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    col,
    count,
    covar_pop,
    explode,
    expr,
    inline,
    least,
    lit,
    sequence,
    size,
    stddev_pop,
    when,
)

from ebbmark.functions.identifiers import (
    UNEMPLOYMENT,
    extract_code,
    extract_economy,
    has_code,
)
from ebbmark.functions.numbers import NEGLIGIBLE_DEVIATION
from ebbmark.operators.dimension import filter_by_frequency
from ebbmark.operators.ragged import collect_sorted_arrays
from ebbmark.operators.series import monthly_changes
from ebbmark.session import spread


def lead_lag_correlation(
    facts: DataFrame, dim: DataFrame, max_lead: int = 12, min_pairs: int = 24
) -> DataFrame:
    """Correlate each monthly series' changes with its economy's unemployment changes 0 to ``max_lead`` months later.

    The join input has one row per series. Pairs are exploded after the join and partially aggregated
    in the same task, so they are never shuffled.
    """
    candidates = filter_by_frequency(facts, dim, "Monthly").where(
        ~extract_code().eqNullSafe(UNEMPLOYMENT)
    )
    series = collect_sorted_arrays(
        monthly_changes(spread(candidates, "series_id")),
        ["series_id"],
        "month",
        "change",
    )

    # Build a dense, null-padded array of unemployment changes so it can be indexed by month offset.
    targets = collect_sorted_arrays(
        monthly_changes(facts.where(has_code(UNEMPLOYMENT))),
        ["series_id"],
        "month",
        "change",
    ).select(
        extract_economy().alias("economy"),
        array_min("month").alias("first_month"),
        expr(
            "flatten(transform(change, (step, i) ->"
            " array_append(array_repeat(double(NULL), IF(i = 0, 0, month[i] - month[i - 1] - 1)), step)))"
        ).alias("unemployment"),
    )
    pairs = (
        series.where(size("month") >= min_pairs)
        .withColumn("economy", extract_economy())
        .join(targets, "economy")
        .withColumn("lead_months", explode(sequence(lit(0), lit(max_lead))))
        .select(
            "series_id",
            "lead_months",
            "first_month",
            "unemployment",
            inline(arrays_zip("month", "change")),
        )
        .withColumn(
            "later", expr("get(unemployment, month + lead_months - first_month)")
        )
        .where("later IS NOT NULL")
    )
    pair_stats = pairs.groupBy("series_id", "lead_months").agg(
        count("*").alias("pair_count"),
        covar_pop("change", "later").alias("covariance"),
        stddev_pop("change").alias("own"),
        stddev_pop("later").alias("other"),
    )
    correlation = when(
        least("own", "other") >= NEGLIGIBLE_DEVIATION, expr("covariance / own / other")
    )
    return pair_stats.where(col("pair_count") >= min_pairs).select(
        "series_id", "lead_months", "pair_count", correlation.alias("correlation")
    )
