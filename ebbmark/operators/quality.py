"""Data quality checks for the fact table and the raw log. They report issues but never fail a load."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    expr,
    floor,
    inline,
    lag,
    lit,
    max_by,
    median,
    struct,
    translate,
    upper,
    when,
)

from ebbmark.functions.dates import month_number, weekdays_between
from ebbmark.functions.identifiers import CPI, extract_code, extract_economy
from ebbmark.functions.numbers import NEGLIGIBLE_DEVIATION, is_finite, parse_number
from ebbmark.operators.dimension import with_series_attributes, filter_by_frequency
from ebbmark.operators.roles import is_mapped
from ebbmark.operators.series import finite_facts
from ebbmark.operators.skew.groups import grouped
from ebbmark.operators.skew.joins import join_aggregate
from ebbmark.schemas import FACT_KEY

# Maximum age in days of the latest observation before a series is stale, by frequency.
FRESHNESS_LIMIT_DAYS = {
    "Daily": 14,
    "Weekly": 21,
    "Monthly": 75,
    "Quarterly": 250,
    "Annual": 900,
}

MISSING_MARKER = "."
# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826


@dataclass(frozen=True)
class Check:
    """A per-economy check: a SQL aggregate over its series (``observed``) and a condition on the result (``passes``).

    Each series exposes ``code``, ``fact_rows``, ``null_values``, ``future_rows`` and the ``age_days`` of its
    latest date. ``null_ids`` is the number of rows in the whole table with a null ``series_id``.
    """

    name: str
    observed: str
    passes: str


def standard_checks(
    max_cpi_age_days: int = 75, min_series: int = 30
) -> tuple[Check, ...]:
    """Return the four post-load checks with the given thresholds."""
    return (
        Check("no_null_series_id", "max(null_ids)", "observed = 0"),
        Check("no_future_dates", "sum(future_rows)", "observed = 0"),
        Check(
            "cpi_fresh",
            f"min(age_days) FILTER (WHERE code = '{CPI}')",
            f"observed <= {max_cpi_age_days}",
        ),
        Check("enough_series", "count(*)", f"observed >= {min_series}"),
    )


CHECKS = standard_checks()


def series_totals(
    facts: DataFrame, today: date, *extra_aggregates: Column
) -> DataFrame:
    """Compute the check metrics and any ``extra_aggregates`` per series, with its ``economy`` and ``code``."""
    observation_date = col("observation_date")
    totals = facts.groupBy(
        "series_id", *(["economy", "code"] if is_mapped(facts) else [])
    ).agg(
        F.count("*").alias("fact_rows"),
        count_if(col("value").isNull()).alias("null_values"),
        count_if(observation_date > lit(today)).alias("future_rows"),
        datediff(lit(today), F.max(observation_date)).alias("age_days"),
        *extra_aggregates,
    )
    return (
        totals
        if is_mapped(facts)
        else totals.withColumns({"economy": extract_economy(), "code": extract_code()})
    )


def qa_report(
    facts: DataFrame, today: date, checks: Sequence[Check] = CHECKS
) -> DataFrame:
    """Run all checks for each economy in a single aggregation. A check with no data fails."""
    return evaluate_checks(series_totals(facts, today), checks)


def evaluate_checks(totals: DataFrame, checks: Sequence[Check] = CHECKS) -> DataFrame:
    """Build the :func:`qa_report` result from precomputed :func:`series_totals`."""
    # Parquet answers this from its null count statistics without reading any rows.
    null_id_count = (
        totals.where("series_id IS NULL")
        .agg(expr("coalesce(sum(fact_rows), 0)"))
        .scalar()
    )
    metrics = (
        struct(
            lit(check.name).alias("check_name"),
            expr(check.observed).cast("bigint").alias("observed"),
        )
        for check in checks
    )
    pass_conditions = (
        when(col("check_name") == check.name, expr(check.passes)) for check in checks
    )
    return (
        totals.where("series_id IS NOT NULL")
        .withColumn("null_ids", null_id_count)
        .groupBy("economy")
        .agg(array(*metrics).alias("findings"))
        .select("economy", inline("findings"))
        .withColumn("passed", coalesce(*pass_conditions, lit(False)))
    )


def catalog_coverage(catalog: DataFrame, dim: DataFrame, facts: DataFrame) -> DataFrame:
    """Reconcile the catalog, dimension and fact table, reporting the first issue found for each series."""
    catalog_stats = catalog.groupBy("series_id").agg(
        F.count("*").alias("catalog_entries"),
        max_by("category", "entry_no").alias("listed_category"),
    )
    fact_counts = facts.groupBy("series_id").agg(F.count("*").alias("fact_rows"))
    dim_series = dim.select("series_id", "category", lit(True).alias("in_dimension"))
    finding = (
        when(col("catalog_entries") == 0, "not_in_catalog")
        .when(col("fact_rows") == 0, "not_loaded")
        .when(~col("in_dimension"), "no_metadata")
        .when(
            expr("listed_category IS NOT NULL AND NOT listed_category <=> category"),
            "category_differs",
        )
        .otherwise("ok")
    )
    return (
        catalog_stats.join(fact_counts, "series_id", "full")
        .join(dim_series, "series_id", "full")
        .fillna({"catalog_entries": 0, "fact_rows": 0, "in_dimension": False})
        .select(
            "series_id",
            "catalog_entries",
            "fact_rows",
            "in_dimension",
            finding.alias("finding"),
        )
    )


def mistyped_ids(catalog: DataFrame, dim: DataFrame) -> DataFrame:
    """Find catalog ids that match a dimension id only when case, spaces and dots are ignored.

    Loads match ids exactly, so such an entry silently loads nothing. If there are several candidates,
    the lexicographically smallest is suggested.
    """
    join_key = upper(translate("series_id", " .", "")).alias("spelling")
    unmatched = (
        catalog.select("series_id")
        .distinct()
        .join(dim, "series_id", "left_anti")
        .select("series_id", join_key)
    )
    suggestions = dim.groupBy(join_key).agg(
        F.min("series_id").alias("suggested_id"), F.count("*").alias("candidates")
    )
    return join_aggregate(unmatched, suggestions, "spelling").drop("spelling")


def series_freshness(facts: DataFrame, dim: DataFrame, today: date) -> DataFrame:
    """Compare the age of each series' latest finite, non-future value with the limit for its frequency, if any."""
    day = col("observation_date")
    latest = facts.groupBy("series_id").agg(
        F.max(when(is_finite() & (day <= lit(today)), day)).alias("last_date")
    )
    limit = coalesce(
        *(
            when(col("frequency") == name, days)
            for name, days in FRESHNESS_LIMIT_DAYS.items()
        )
    )
    ages = with_series_attributes(latest, dim, "frequency").withColumns(
        {"age_days": datediff(lit(today), "last_date"), "limit_days": limit}
    )
    return ages.withColumn(
        "stale",
        expr("IF(limit_days IS NULL, NULL, age_days IS NULL OR age_days > limit_days)"),
    )


def calendar_gaps(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Find missing periods between consecutive observations, based on each series' frequency."""
    series_window = Window.partitionBy("series_id").orderBy("observation_date")
    date_pairs = finite_facts(facts).select(
        "series_id",
        lag("observation_date").over(series_window).alias("date_before"),
        col("observation_date").alias("date_after"),
    )

    def count_periods_between(months: int) -> Column:
        return (
            floor(month_number("date_after") / months)
            - floor(month_number("date_before") / months)
            - 1
        )

    gap_sizes = {
        "Daily": weekdays_between("date_before", "date_after"),
        "Weekly": floor(datediff("date_after", "date_before") / 7) - 1,
        "Monthly": count_periods_between(1),
        "Quarterly": count_periods_between(3),
        "Annual": count_periods_between(12),
    }
    missing_periods = coalesce(
        *(when(col("frequency") == name, count) for name, count in gap_sizes.items())
    )
    return (
        filter_by_frequency(
            date_pairs.where("date_before IS NOT NULL"), dim, *gap_sizes
        )
        .select("series_id", "frequency", "date_before", "date_after")
        .withColumn("missing_periods", missing_periods.cast("int"))
        .where("missing_periods >= 1")
    )


def value_jump_outliers(
    facts: DataFrame, min_score: float = 8.0, min_jumps: int = 12
) -> DataFrame:
    """Find outliers among the differences between consecutive values of each series.

    Uses a robust z-score based on the median absolute deviation (MAD), which an outlier cannot inflate.
    """
    window = Window.partitionBy("series_id")
    jumps = (
        finite_facts(facts)
        .withColumn(
            "previous_value", lag("value").over(window.orderBy("observation_date"))
        )
        .where("previous_value IS NOT NULL")
        .withColumn("jump", col("value") - col("previous_value"))
        .withColumns(
            {
                "excess": col("jump") - median("jump").over(window),
                "jumps": F.count("*").over(window),
            }
        )
        .withColumn("deviation", median(F.abs("excess")).over(window))
    )
    can_score = (col("jumps") >= min_jumps) & (col("deviation") >= NEGLIGIBLE_DEVIATION)
    z_score = when(can_score, col("excess") / (_MAD_TO_STDDEV * col("deviation")))
    scored = jumps.select(
        *FACT_KEY, "value", "previous_value", z_score.alias("jump_score")
    )
    return scored.where(F.abs("jump_score") > min_score)


def raw_value_profile(raw: DataFrame) -> DataFrame:
    """Profile the raw log per series: row counts by value type, distinct date and run counts, and vintage range."""
    value = col("value")
    # Two narrow aggregations are cheaper than two distinct counts, which would expand each row into three.
    run_stats = raw.groupBy("series_id", "run_id").agg(
        F.count("*").alias("rows"),
        F.count(parse_number()).alias("numbers"),
        count_if(value == MISSING_MARKER).alias("markers"),
        count_if(value.isNull()).alias("nulls"),
        F.min("vintage_date").alias("first_vintage"),
        F.max("vintage_date").alias("last_vintage"),
    )
    profile = run_stats.groupBy("series_id").agg(
        F.sum("rows").alias("raw_rows"),
        F.sum("numbers").alias("numeric_rows"),
        F.sum("markers").alias("marker_rows"),
        F.sum("nulls").alias("null_rows"),
        expr("sum(rows - numbers - markers - nulls) AS junk_rows"),
        F.count("*").alias("run_count"),
        F.min("first_vintage").alias("first_vintage"),
        F.max("last_vintage").alias("last_vintage"),
    )
    date_counts = raw.groupBy("series_id").agg(
        count_distinct("observation_date").alias("date_count")
    )
    return profile.join(date_counts, "series_id").select(
        *profile.columns[:6], "date_count", *profile.columns[6:]
    )


def find_duplicate_keys(raw: DataFrame) -> DataFrame:
    """Find (series, date) keys duplicated within a run, and flag those with conflicting numeric values."""
    duplicates = grouped(
        raw.select(*FACT_KEY, "run_id", "value"), *FACT_KEY, "run_id"
    ).without_singletons()
    duplicate_stats = duplicates.each(
        lambda df: df.withColumn("number", parse_number())
    ).aggregate(
        F.count("*").alias("row_count"),
        count_distinct("number").alias("distinct_numbers"),
        F.min("number").alias("low_value"),
        F.max("number").alias("high_value"),
    )
    return duplicate_stats.selectExpr(
        "run_id", "* EXCEPT (run_id)", "distinct_numbers > 1 AS conflicting"
    )
