"""Five-factor composite score and macro regime classification, both current and monthly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lag,
    last,
    lead,
    max_by,
    sequence,
    when,
)

from ebbmark.functions import identifiers as codes
from ebbmark.functions.dates import (
    month_from_number,
    month_number,
    month_start,
    prior_year_value,
)
from ebbmark.functions.numbers import is_finite, percent_change
from ebbmark.functions.scoring import (
    FACTORS,
    SCORING,
    Scoring,
    factor_and_score,
    classify_regime,
)
from ebbmark.operators.series import indicator_rows

PANEL_COLUMNS = {
    "rate_10y": codes.RATE_10Y,
    "rate_2y": codes.RATE_2Y,
    "spread": codes.SPREAD,
    "claims": codes.CLAIMS,
    "unemployment": codes.UNEMPLOYMENT,
    "cpi": codes.CPI,
    "leading_index": codes.LEADING_INDEX,
    "recession_prob": codes.RECESSION_PROB,
}


def cpi_date() -> Column:
    """Return a grouping key: the date for CPI, whose year-over-year change needs every date, and null otherwise."""
    return when(col("code") == codes.CPI, col("observation_date")).alias("cpi_date")


def _latest_of(code: str, value_col: str) -> Column:
    return expr(f"max_by({value_col}, IF(code = '{code}', observation_date, NULL))")


def _readings(facts: DataFrame, scoring: Scoring, *period_cols: Column) -> DataFrame:
    """Return the factor inputs: every year-over-year change for CPI, and the latest value per period for the rest.

    Partial aggregation reduces the daily spreads to one row per period before the shuffle.
    """
    downsampled = (
        indicator_rows(
            facts.where(is_finite()), *(factor.code for factor in scoring.factors)
        )
        .groupBy("economy", "code", cpi_date(), *period_cols)
        .agg(
            F.max("observation_date").alias("observation_date"),
            max_by("value", "observation_date").alias("value"),
        )
    )
    with_prior = downsampled.repartition("economy").withColumn(
        "prior", prior_year_value(["economy", "code"])
    )
    reading = when(
        col("code") == codes.CPI, percent_change("value", "prior")
    ).otherwise(col("value"))
    return with_prior.select(
        "economy", "code", "observation_date", reading.alias("reading")
    ).where("reading IS NOT NULL")


def with_regime(readings: DataFrame, scoring: Scoring = SCORING) -> DataFrame:
    """Replace the per-factor reading columns (null if missing) with the factor count, composite score and regime.

    Missing factors score zero and the thresholds are not rescaled. If all are missing, score and regime are null.
    """
    factor_names = [factor.name for factor in scoring.factors]
    factor_count = expr(" + ".join(f"int({name} IS NOT NULL)" for name in factor_names))
    total_score = expr(
        " + ".join(
            f"coalesce({factor.score_sql(factor.name)}, 0L)"
            for factor in scoring.factors
        )
    )
    scored = readings.withColumns(
        {
            "factor_count": factor_count,
            "composite_score": when(factor_count > 0, total_score),
        }
    )
    return scored.drop(*factor_names).withColumn(
        "macro_regime", classify_regime(scoring)
    )


def macro_composite(facts: DataFrame, scoring: Scoring = SCORING) -> DataFrame:
    """Return one scored row per economy and available factor, with the economy's composite score and regime."""
    by_factor = _readings(facts, scoring).groupBy("economy", "code")
    latest = by_factor.agg(max_by("reading", "observation_date").alias("reading"))
    scores = latest.select("economy", factor_and_score(scoring).alias("scored")).select(
        "economy", "scored.*"
    )
    with_composite = scores.withColumn(
        "composite_score", F.sum("score").over(Window.partitionBy("economy"))
    )
    return with_composite.withColumn("macro_regime", classify_regime(scoring))


def current_regimes(facts: DataFrame, scoring: Scoring = SCORING) -> DataFrame:
    """Return the :func:`macro_composite` score and regime as one row per economy with at least one factor."""
    latest_readings = [
        _latest_of(factor.code, "reading").alias(factor.name)
        for factor in scoring.factors
    ]
    return with_regime(
        _readings(facts, scoring).groupBy("economy").agg(*latest_readings), scoring
    )


def monthly_regimes(facts: DataFrame) -> DataFrame:
    """Return the regime for every month from an economy's first reading to its last, forward-filling readings."""
    month = month_number().alias("month")
    latest_readings = [
        _latest_of(factor.code, "reading").alias(factor.name) for factor in FACTORS
    ]
    economy_window = Window.partitionBy("economy").orderBy("month")
    cumulative_window = economy_window.rowsBetween(Window.unboundedPreceding, 0)
    forward_filled = (
        _readings(facts, SCORING, month)
        .groupBy("economy", month)
        .agg(*latest_readings)
        .select(
            "economy",
            sequence(
                "month", coalesce(lead("month").over(economy_window) - 1, col("month"))
            ).alias("months"),
            *(
                last(factor.name, ignorenulls=True)
                .over(cumulative_window)
                .alias(factor.name)
                for factor in FACTORS
            ),
        )
    )
    return (
        with_regime(forward_filled)
        .withColumn("month", explode("months"))
        .select(
            "economy",
            month_from_number("month").alias("month_start"),
            "factor_count",
            "composite_score",
            "macro_regime",
        )
    )


def regime_transitions(facts: DataFrame) -> DataFrame:
    """Compute month-to-month regime transition counts and probabilities, using only months with all five factors."""
    # Readings are forward-filled indefinitely, so an economy's complete months are consecutive.
    complete_months = monthly_regimes(facts).where(col("factor_count") == len(FACTORS))
    previous_regime = lag("macro_regime").over(
        Window.partitionBy("economy").orderBy("month_start")
    )
    counts = (
        complete_months.select(
            "economy",
            previous_regime.alias("from_regime"),
            col("macro_regime").alias("to_regime"),
        )
        .where("from_regime IS NOT NULL")
        .groupBy("from_regime", "to_regime")
        .agg(
            count("*").alias("transition_count"),
            count_distinct("economy").alias("economy_count"),
        )
    )
    from_regime_total = F.sum("transition_count").over(
        Window.partitionBy("from_regime")
    )
    return counts.withColumn("probability", col("transition_count") / from_regime_total)


def monthly_indicator_panel(facts: DataFrame) -> DataFrame:
    """Return one row per economy and month with the last value of each key indicator in that month."""
    return (
        indicator_rows(facts.where(is_finite()), *PANEL_COLUMNS.values())
        .groupBy("economy", month_start().alias("month_start"))
        .agg(
            *(
                _latest_of(code, "value").alias(name)
                for name, code in PANEL_COLUMNS.items()
            )
        )
    )
