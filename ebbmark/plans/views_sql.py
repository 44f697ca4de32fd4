"""DuckDB SQL equivalents of the queries in :mod:`ebbmark.plans.views`."""

from ebbmark.plans.common_sql import (
    CODE,
    ECONOMY,
    FINITE_FACTS,
    latest_scores,
    percent_change,
    regime_of,
)

_FACTS_WITH_CODES = f"""
SELECT {ECONOMY} AS economy, {CODE} AS code, observation_date, CASE WHEN isfinite(value) THEN value END AS value
FROM fact_observations
"""

_FLAGS = ("yield_curve_inverted", "unemployment_rising", "claims_elevated")
_SCORE = " + ".join(f"coalesce({flag}, 0)" for flag in _FLAGS)
_RISK = f"CASE WHEN {_SCORE} >= 2 THEN 'ELEVATED' WHEN {_SCORE} = 1 THEN 'WATCH' ELSE 'NORMAL' END"
SCORE_AND_RISK = f"{_SCORE} AS signal_score, {_RISK} AS risk_level"


def build_signal_ctes(facts_sql: str) -> str:
    """Build the ``spreads``, ``jobless`` and ``claims`` CTEs, each with its signal flag."""
    return f"""
    coded AS ({facts_sql}),
    spreads AS (
        SELECT economy, observation_date, CAST(coalesce(value < 0, false) AS INTEGER) AS yield_curve_inverted
        FROM coded WHERE code = 'SPREAD'
    ),
    jobless AS (
        SELECT economy, observation_date, CAST(coalesce(
            value > lag(value, 3) OVER (PARTITION BY economy ORDER BY observation_date), false
        ) AS INTEGER) AS unemployment_rising
        FROM coded WHERE code = 'UNEMP'
    ),
    claims AS (
        SELECT economy, observation_date, CAST(coalesce(
            value > 1.15 * avg(value) OVER (PARTITION BY economy ORDER BY observation_date ROWS 51 PRECEDING), false
        ) AS INTEGER) AS claims_elevated
        FROM coded WHERE code = 'CLAIMS'
    )
    """


def _latest_n_rows_sql(query: str, n: int) -> str:
    return f"""
    SELECT *, CAST(row_number() OVER (PARTITION BY economy ORDER BY observation_date DESC) AS INTEGER) AS recency
    FROM ({query}) QUALIFY recency <= {n}
    """


def _latest_date_rows_sql(query: str) -> str:
    return f"SELECT * FROM ({query}) QUALIFY observation_date = max(observation_date) OVER (PARTITION BY economy)"


LATEST_VALUES = f"""
SELECT series_id, title, units, frequency, category, observation_date, value
FROM ({FINITE_FACTS}) LEFT JOIN dim_series USING (series_id)
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY observation_date DESC) = 1
"""

ROLLING_AVERAGES = f"""
SELECT series_id, title, frequency, observation_date, value,
    avg(value) OVER (history ROWS 2 PRECEDING) AS rolling_3p,
    avg(value) OVER (history ROWS 5 PRECEDING) AS rolling_6p,
    avg(value) OVER (history ROWS 11 PRECEDING) AS rolling_12p
FROM ({FINITE_FACTS}) LEFT JOIN dim_series USING (series_id)
WINDOW history AS (PARTITION BY series_id ORDER BY observation_date)
"""

YOY_CHANGE = f"""
SELECT new.series_id, title, units, frequency, new.observation_date, new.value, old.value AS value_prior_year,
    {percent_change("new.value", "old.value")} AS yoy_pct_change
FROM ({FINITE_FACTS}) new
JOIN ({FINITE_FACTS}) old
  ON old.series_id = new.series_id AND old.observation_date = new.observation_date - INTERVAL 1 YEAR
LEFT JOIN dim_series ON dim_series.series_id = new.series_id
"""

YIELD_CURVE = f"""
WITH coded AS ({_FACTS_WITH_CODES})
SELECT economy, observation_date, rate_10y, rate_2y, spread, spread < 0 AS inverted
FROM (SELECT economy, observation_date, value AS rate_10y FROM coded WHERE code = 'RATE10Y')
JOIN (SELECT economy, observation_date, value AS rate_2y FROM coded WHERE code = 'RATE2Y')
    USING (economy, observation_date)
JOIN (SELECT economy, observation_date, value AS spread FROM coded WHERE code = 'SPREAD')
    USING (economy, observation_date)
"""

RECESSION_SIGNALS = f"""
WITH {build_signal_ctes(_FACTS_WITH_CODES)}
SELECT economy, observation_date, {", ".join(f"coalesce({flag}, 0) AS {flag}" for flag in _FLAGS)}, {SCORE_AND_RISK}
FROM spreads LEFT JOIN jobless USING (economy, observation_date) LEFT JOIN claims USING (economy, observation_date)
"""

SIGNALS_ON_ALL_DATES = f"""
WITH {build_signal_ctes(_FACTS_WITH_CODES)}
SELECT economy, observation_date, {", ".join(_FLAGS)}, {SCORE_AND_RISK}
FROM spreads FULL JOIN jobless USING (economy, observation_date) FULL JOIN claims USING (economy, observation_date)
"""

MACRO_COMPOSITE = f"""
SELECT economy, factor, score, CAST(sum(score) OVER (PARTITION BY economy) AS BIGINT) AS composite_score,
    {regime_of("sum(score) OVER (PARTITION BY economy)")} AS macro_regime
FROM ({latest_scores(FINITE_FACTS)})
"""

REVISION_LEADERBOARD = """
SELECT series_id, count(*) AS revision_count, rank() OVER (ORDER BY count(*) DESC) AS revision_rank
FROM fact_observations WHERE is_revised GROUP BY series_id
"""

RECENT_RECESSION_SIGNALS = f"""
SELECT economy, observation_date, recency, {", ".join(_FLAGS)}, signal_score, risk_level
FROM ({_latest_n_rows_sql(RECESSION_SIGNALS, 24)})
"""

CURRENT_RISK_AND_CURVE = f"""
SELECT economy, risk.observation_date AS signal_date, {", ".join(_FLAGS)}, signal_score, risk_level,
    curve.observation_date AS curve_date, spread, inverted
FROM ({_latest_date_rows_sql(RECESSION_SIGNALS)}) risk LEFT JOIN ({_latest_date_rows_sql(YIELD_CURVE)}) curve USING (economy)
"""

LATEST_VALUES_BY_CATEGORY = f"""
SELECT row_number() OVER (ORDER BY category NULLS LAST, title NULLS LAST, series_id) AS line_no, *
FROM ({LATEST_VALUES})
"""

YIELD_SPREAD_CHART = f"""
SELECT economy, observation_date,
    CAST(row_number() OVER (PARTITION BY economy ORDER BY recency DESC) AS INTEGER) AS point_no, spread, inverted
FROM ({_latest_n_rows_sql(YIELD_CURVE, 500)})
"""

INFLATION_TREND = f"""
SELECT economy, observation_date, recency, value AS cpi_index, yoy_pct_change AS cpi_yoy_inflation
FROM ({_latest_n_rows_sql(f"SELECT *, {ECONOMY} AS economy FROM ({YOY_CHANGE}) WHERE {CODE} = 'CPI'", 12)})
"""
