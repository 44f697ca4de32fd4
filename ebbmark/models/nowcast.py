"""Point-in-time nowcasts of each economy's current-quarter output, one per vintage.

Every daily, weekly and monthly series is treated as a noisy indicator of output growth: the change in
its quarterly mean is a linear function of growth, plus noise. The coefficients and noise are estimated
per code, across economies, from quarters published in earlier weeks. The nowcast is the
precision-weighted mean of the growth implied by each indicator, shrunk towards zero. An indicator's weight
increases with its number of training quarters. If no indicator has any, there is no estimate.

The weighted mean is a ratio of sums, so each update only needs to emit its deltas to those sums.
Running totals then give the state at every vintage without rescanning any series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    greatest,
    lit,
    ln,
    lower,
    max_by,
    min_by,
    percentile_approx,
    sinh,
    try_divide,
    when,
)

from ebbmark.functions.dates import month_from_number, month_number, week_number
from ebbmark.functions.identifiers import (
    OUTPUT,
    extract_code,
    extract_economy,
    has_code,
)
from ebbmark.functions.numbers import finite_or_null
from ebbmark.models.fitting import clip
from ebbmark.operators.skew.groups import (
    Grouping,
    grouped,
    last_known,
    previous,
    sum_so_far,
    run_partitioned_by_series,
)
from ebbmark.operators.skew.joins import join_aggregate
from ebbmark.operators.vintages import replay_facts, version_history
from ebbmark.session import staged

GAUGE_FREQUENCIES = ("Daily", "Weekly", "Monthly")
# Series in these units (case-insensitive) use differences; all others use percentage changes.
RATE_UNITS = ("per cent", "percent", "percentage points", "points", "%")

# A fit on n quarters is shrunk by a factor of (n - 2) / (n - 2 + this), since a line always fits two points exactly.
_PRIOR_QUARTERS = 4
# Percentage changes are fitted on an asinh scale, linear up to about this value and logarithmic beyond, so that an
# outlier (e.g. a misplaced decimal point) cannot skew a fit. The transform is inverted exactly, so growth isn't capped.
_LINEAR_PER_CENT = 5
_MAX_EXPLAINED = 0.95
_MAX_VALUE = 1e100


def nowcast_output(
    raw: DataFrame, dim: DataFrame, rate_units: Sequence[str] = RATE_UNITS
) -> DataFrame:
    """Estimate the current quarter's percentage growth and implied output level per economy and vintage.

    ``last_output`` is the latest published output from the previous two quarters. If the previous quarter
    is unpublished, its growth is estimated too. If both are unpublished, the level is null.
    If no indicator is available, growth and level are null.
    """

    def compute_changes(vintage_log: DataFrame, group: Grouping) -> DataFrame:
        return _quarterly_changes(
            _quarterly_increments(vintage_log, dim, rate_units, group), group
        )

    changes = staged(
        run_partitioned_by_series(
            raw.where("observation_date <= to_date(vintage_date)"), compute_changes
        )
    )
    output = changes.where(col("code") == OUTPUT)
    # Growth is autocorrelated, so last quarter's growth serves as an additional indicator.
    indicators = (
        changes.where("move IS NOT NULL")
        .withColumn("quarter", col("quarter") + (col("code") == OUTPUT).cast("int"))
        .withColumn("week", week_number("vintage_date"))
    )
    # Each vintage needs its own quarter, plus the previous quarter until that one is published.
    current = indicators.where(col("quarter") >= _quarter_number("vintage_date") - 1)
    deltas = staged(
        _weighted_sum_deltas(
            current, staged(_calibrate_indicators(indicators, current, output))
        )
    )
    vintages = staged(
        raw.select(extract_economy().alias("economy"), "vintage_date").distinct()
    )
    return _compute_nowcasts(deltas, output, vintages)


def nowcast_accuracy(nowcasts: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the median absolute percentage error against later published output, by month of the quarter.

    The naive baseline reported alongside it carries the last published output forward.
    """
    actuals = replay_facts(raw.where(has_code(OUTPUT))).select(
        extract_economy().alias("economy"),
        col("observation_date").alias("quarter_start"),
        "value",
    )
    matched = nowcasts.join(actuals, ["economy", "quarter_start"]).where(
        "nowcast_output IS NOT NULL AND value != 0"
    )
    error, naive_error = (
        100 * F.abs(col(name) / col("value") - 1)
        for name in ("nowcast_output", "last_output")
    )
    month_of_quarter = month_number("vintage_date") - month_number("quarter_start") + 1
    return matched.groupBy(month_of_quarter.alias("month_of_quarter")).agg(
        count("*").alias("nowcast_count"),
        count_if(error < naive_error).alias("beat_naive"),
        percentile_approx(error, 0.5).alias("median_error_pct"),
        percentile_approx(naive_error, 0.5).alias("naive_error_pct"),
    )


def _quarter_number(moment: str) -> Column:
    return floor(month_number(moment) / 3).cast("int")


def _explode_quarter_lags(rows: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Repeat each row once per lag, shifting ``quarter`` forward by the lag and storing the lag in ``back``."""
    exploded = rows.withColumn("back", explode(lit(list(lags))))
    return exploded.withColumn("quarter", col("quarter") + col("back"))


def _value_at_lag(lag: int, name: str) -> Column:
    return when(col("back") == lag, col(name))


def _asinh_transform(pct_change: Column) -> Column:
    return _LINEAR_PER_CENT * asinh(pct_change / _LINEAR_PER_CENT)


def _quarterly_increments(
    raw: DataFrame, dim: DataFrame, rate_units: Sequence[str], group: Grouping
) -> DataFrame:
    """Return each vintage's increments to the sum and count of a quarter and of the previous quarter, per series."""
    metadata = dim.select(
        "series_id",
        "frequency",
        lower("units").isin(*map(str.lower, rate_units)).alias("is_rate"),
    )
    updates = version_history(raw, group).where("NOT value <=> old_value")
    new_value, old_value = (
        clip(col(name), _MAX_VALUE) for name in ("value", "old_value")
    )
    increments = updates.select(
        "series_id",
        "vintage_date",
        _quarter_number("observation_date").alias("quarter"),
        (new_value - coalesce(old_value, lit(0))).alias("total"),
        expr("int(old_value IS NULL) AS count"),
    )
    sums = {
        f"{name}_{lag}": F.sum(_value_at_lag(lag, name))
        for lag in (0, 1)
        for name in ("total", "count")
    }
    return (
        _explode_quarter_lags(increments, [0, 1])
        .groupBy("series_id", "quarter", "vintage_date")
        .agg(*(total.alias(f"new_{name}") for name, total in sums.items()))
        .join(metadata, "series_id", "left")
        .where(col("frequency").isin(*GAUGE_FREQUENCIES) | (extract_code() == OUTPUT))
    )


def _quarterly_changes(increments: DataFrame, group: Grouping) -> DataFrame:
    """Return the quarter-on-quarter change (``move``) and output ``level`` per series, quarter and updating vintage."""
    sum_columns = ("total_0", "count_0", "total_1", "count_1")
    ordered = group(increments, "series_id", "quarter").ordered_by("vintage_date")
    running_totals = ordered.scan(
        **{name: sum_so_far(f"new_{name}") for name in sum_columns}
    )
    level = col("total_0") / col("count_0")
    prev = col("total_1") / col("count_1")
    pct_diff = _asinh_transform(
        200 * try_divide(level - prev, F.abs(level) + F.abs(prev))
    )
    growth = _asinh_transform(100 * ln(try_divide(level, prev)))
    change = (
        when(extract_code() == OUTPUT, growth)
        .when(col("is_rate"), asinh(level - prev))
        .otherwise(pct_diff)
    )
    return running_totals.rows.where("count_0 > 0").select(
        "series_id",
        extract_economy().alias("economy"),
        extract_code().alias("code"),
        "quarter",
        "vintage_date",
        when(extract_code() == OUTPUT, level).alias("level"),
        change.alias("move"),
    )


def _calibrate_indicators(
    indicators: DataFrame, current: DataFrame, output: DataFrame
) -> DataFrame:
    """Fit slope, intercept and explained variance per code and week, using only quarters known before that week."""
    first_releases = (
        output.where("move IS NOT NULL")
        .groupBy("economy", "quarter")
        .agg(
            min_by("move", "vintage_date").alias("growth"),
            F.min("vintage_date").alias("published_at"),
        )
    )
    # One sample per series and quarter: the indicator as of the growth release, or its first value if it arrived later.
    as_of_vintage = when(
        col("vintage_date") <= col("published_at"), col("vintage_date")
    )
    with_growth = join_aggregate(indicators, first_releases, "economy", "quarter")
    samples = with_growth.groupBy(
        "series_id", "code", "quarter", "growth", "published_at"
    ).agg(
        coalesce(max_by("move", as_of_vintage), min_by("move", "vintage_date")).alias(
            "move"
        ),
        greatest(F.min("vintage_date"), col("published_at")).alias("known_at"),
    )
    terms = {
        "n": "1",
        "x": "move",
        "g": "growth",
        "xx": "move * move",
        "gg": "growth * growth",
        "xg": "move * growth",
    }
    weekly_sums = (
        samples.withColumn("week", week_number("known_at"))
        .unionByName(current.select("code", "week"), allowMissingColumns=True)
        .groupBy("code", "week")
        .agg(
            *(
                expr(f"sum(IF(growth IS NULL, NULL, {term})) AS {name}")
                for name, term in terms.items()
            )
        )
    )
    earlier_weeks = (
        Window.partitionBy("code")
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        weekly_sums.withColumns(
            {name: F.sum(name).over(earlier_weeks) for name in terms}
        )
        .where("n > 2")
        .withColumn("trust", (col("n") - 2) / (col("n") - 2 + _PRIOR_QUARTERS))
        .selectExpr(
            "*",
            "xg - x * g / n AS covariance",
            "xx - x * x / n AS move_spread",
            "gg - g * g / n AS growth_spread",
        )
        .where("move_spread > 1e-9 AND growth_spread > 1e-9 AND abs(covariance) > 1e-9")
        .selectExpr(
            "code",
            "week",
            "covariance / growth_spread AS slope",
            "(x - g * covariance / growth_spread) / n AS intercept",
            f"trust * least(covariance * covariance / move_spread / growth_spread, {_MAX_EXPLAINED}D) AS explained",
        )
    )


def _weighted_sum_deltas(current: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Return each update's deltas to its economy's weighted implied growth, total weight and indicator count."""
    weighted = staged(
        current.join(calibrations, ["code", "week"]).selectExpr(
            "series_id",
            "economy",
            "quarter",
            "vintage_date",
            "explained / (1 - explained) AS weight",
            "explained / (1 - explained) * (move - intercept) / slope AS evidence",
        )
    )
    ordered = grouped(weighted, "series_id", "quarter").ordered_by("vintage_date")
    with_previous = ordered.scan(
        old_weight=previous("weight"), old_evidence=previous("evidence")
    )
    return with_previous.rows.selectExpr(
        "economy",
        "quarter",
        "vintage_date",
        "weight - coalesce(old_weight, 0) AS weight",
        "evidence - coalesce(old_evidence, 0) AS evidence",
        "int(old_weight IS NULL) AS gauges",
    )


def _compute_nowcasts(
    deltas: DataFrame, output: DataFrame, vintages: DataFrame
) -> DataFrame:
    queries = vintages.withColumns(
        {"quarter": _quarter_number("vintage_date"), "is_asked": lit(True)}
    )
    published = output.select("economy", "quarter", "vintage_date", "level")
    events = (
        _explode_quarter_lags(deltas, [0, 1])
        .unionByName(_explode_quarter_lags(published, [1, 2]), allowMissingColumns=True)
        .unionByName(queries, allowMissingColumns=True)
        .where(col("quarter") >= _quarter_number("vintage_date"))
    )
    sum_columns = ("evidence", "weight", "gauges")
    sums = {
        f"{name}_{lag}": sum_so_far(_value_at_lag(lag, name))
        for lag in (0, 1)
        for name in sum_columns
    }
    levels = {f"level_{lag}": last_known(_value_at_lag(lag, "level")) for lag in (1, 2)}
    # Query rows sort after the updates from the same vintage.
    ordered = grouped(events, "economy", "quarter").ordered_by(
        "vintage_date", "is_asked"
    )
    states = ordered.scan(**sums, **levels)

    def growth_factor(lag: int) -> Column:
        """Return the estimated output growth multiplier for the quarter at ``lag``."""
        shrunk_growth = col(f"evidence_{lag}") / (1 + col(f"weight_{lag}"))
        return exp(_LINEAR_PER_CENT * sinh(shrunk_growth / _LINEAR_PER_CENT) / 100)

    prev_level = coalesce("level_1", col("level_2") * growth_factor(1))
    estimates = states.rows.where("is_asked").select(
        "economy",
        "vintage_date",
        month_from_number(col("quarter") * 3).alias("quarter_start"),
        coalesce("gauges_0", lit(0)).cast("int").alias("gauge_count"),
        coalesce("level_1", "level_2").alias("last_output"),
        (100 * (growth_factor(0) - 1)).alias("nowcast_growth"),
        (prev_level * growth_factor(0)).alias("nowcast_output"),
    )
    return estimates.withColumns(
        {name: finite_or_null(name) for name in ("nowcast_growth", "nowcast_output")}
    )
