"""Dashboard panel queries: small, ordered extracts of the views for each economy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat_ws,
    max_by,
    row_number,
    sort_array,
)

from ebbmark.functions.identifiers import CPI, extract_economy, has_code
from ebbmark.operators.regimes import macro_composite
from ebbmark.operators.roles import is_mapped
from ebbmark.operators.series import latest_values, year_over_year
from ebbmark.operators.signals import (
    WARNINGS,
    curve_warnings,
    signals_on_spread_dates,
    yield_curve,
)
from ebbmark.operators.skew.ranking import newest_per_group, number_rows

_SIGNAL_COLUMNS = (*WARNINGS, "signal_score", "risk_level")


def _latest_rows_per_economy(df: DataFrame, limit: int) -> DataFrame:
    return newest_per_group(df, "economy", ["observation_date"], limit)


def regime_banner(facts: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the regime and factor scores of each economy with facts or runs; 'N/A' if it has no factors."""
    economy = col("economy") if is_mapped(facts) else extract_economy().alias("economy")
    economies = facts.select(economy).union(runs.select("economy")).distinct()
    scores = sort_array(collect_list(concat_ws("=", "factor", "score")))
    regimes = (
        macro_composite(facts)
        .groupBy("economy", "macro_regime", "composite_score")
        .agg(array_join(scores, ",").alias("factor_scores"))
    )
    return economies.join(regimes, "economy", "left").fillna(
        {"macro_regime": "N/A", "composite_score": 0, "factor_scores": ""}
    )


def recent_recession_signals(facts: DataFrame, limit: int = 24) -> DataFrame:
    """Return each economy's latest signal rows. The flags are still computed over the full history."""
    latest_signals = signals_on_spread_dates(
        _latest_rows_per_economy(curve_warnings(facts), limit), facts
    )
    return latest_signals.select(
        "economy", "observation_date", "recency", *_SIGNAL_COLUMNS
    )


def current_risk_and_curve(facts: DataFrame) -> DataFrame:
    """Join each economy's latest signal row to its latest yield-curve row, if any."""
    risk = signals_on_spread_dates(
        _latest_rows_per_economy(curve_warnings(facts), 1), facts
    ).select("economy", col("observation_date").alias("signal_date"), *_SIGNAL_COLUMNS)
    curve = (
        yield_curve(facts)
        .groupBy("economy")
        .agg(
            F.max("observation_date").alias("curve_date"),
            *(
                max_by(name, "observation_date").alias(name)
                for name in ("spread", "inverted")
            ),
        )
    )
    return risk.join(curve, "economy", "left")


def latest_values_by_category(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Return all latest values, with a ``line_no`` row number ordered by category, title and id, nulls last."""
    sort_order = [asc_nulls_last(name) for name in ("category", "title", "series_id")]
    return number_rows(latest_values(facts, dim), sort_order, "line_no")


def yield_spread_chart(facts: DataFrame, limit: int = 500) -> DataFrame:
    """Return each economy's latest yield-curve points, numbered in chronological order."""
    point_no = row_number().over(
        Window.partitionBy("economy").orderBy("observation_date")
    )
    points = _latest_rows_per_economy(yield_curve(facts), limit)
    return points.select(
        "economy", "observation_date", point_no.alias("point_no"), "spread", "inverted"
    )


def inflation_trend(facts: DataFrame, limit: int = 12) -> DataFrame:
    """Return each economy's latest CPI readings that have a prior-year value."""
    yoy_changes = year_over_year(facts.where(has_code(CPI))).withColumn(
        "economy", extract_economy()
    )
    return _latest_rows_per_economy(yoy_changes, limit).select(
        "economy",
        "observation_date",
        "recency",
        col("value").alias("cpi_index"),
        col("yoy_pct_change").alias("cpi_yoy_inflation"),
    )
