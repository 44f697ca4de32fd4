"""DuckDB SQL equivalents of the plans in :mod:`ebbmark.plans.research` that can be expressed in SQL."""

from ebbmark.plans.common_sql import (
    FINITE_FACTS,
    MONTH_START,
    factor_readings,
    regime_of,
)
from ebbmark.plans.views_sql import SCORE_AND_RISK, YOY_CHANGE, build_signal_ctes

_PANEL_CODES = {
    "rate_10y": "RATE10Y",
    "rate_2y": "RATE2Y",
    "spread": "SPREAD",
    "claims": "CLAIMS",
    "unemployment": "UNEMP",
    "cpi": "CPI",
    "leading_index": "LEAD",
    "recession_prob": "RECPROB",
}

MONTHLY_CHANGES = f"""
WITH ends AS (
    SELECT series_id, economy, code, {MONTH_START} AS month_start, arg_max(value, observation_date) AS value
    FROM ({FINITE_FACTS}) GROUP BY ALL
)
SELECT new.series_id, new.economy, new.code, new.month_start, new.value - old.value AS change
FROM ends new JOIN ends old ON old.series_id = new.series_id AND old.month_start = new.month_start - INTERVAL 1 MONTH
"""

MONTHLY_RESAMPLE = f"""
SELECT series_id, {MONTH_START} AS month_start, count(*) AS observation_count, avg(value) AS mean_value,
    min(value) AS min_value, max(value) AS max_value, arg_max(value, observation_date) AS last_value
FROM ({FINITE_FACTS}) GROUP BY ALL
"""

_MONTH_ENDS = ", ".join(
    f"arg_max(value, observation_date) FILTER (code = '{code}') AS {name}"
    for name, code in _PANEL_CODES.items()
)

MONTHLY_INDICATOR_PANEL = f"""
SELECT economy, {MONTH_START} AS month_start, {_MONTH_ENDS}
FROM ({FINITE_FACTS}) WHERE code IN {tuple(_PANEL_CODES.values())} GROUP BY 1, 2
"""

RECESSION_SIGNALS_LAST_KNOWN = f"""
WITH {build_signal_ctes(FINITE_FACTS)}
SELECT spreads.economy, spreads.observation_date, jobless.observation_date AS unemployment_date,
    claims.observation_date AS claims_date, yield_curve_inverted,
    coalesce(unemployment_rising, 0) AS unemployment_rising,
    coalesce(claims_elevated, 0) AS claims_elevated, {SCORE_AND_RISK}
FROM spreads
ASOF LEFT JOIN jobless ON jobless.economy = spreads.economy AND spreads.observation_date >= jobless.observation_date
ASOF LEFT JOIN claims ON claims.economy = spreads.economy AND spreads.observation_date >= claims.observation_date
"""

MONTHLY_REGIMES = f"""
WITH scored AS (SELECT *, {MONTH_START} AS read_in FROM ({factor_readings(FINITE_FACTS)})),
calendar AS (
    SELECT economy, CAST(unnest(generate_series(min(read_in), max(read_in), INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM scored GROUP BY economy
),
held AS (
    SELECT economy, month_start, factor, arg_max(score, observation_date) AS score
    FROM calendar JOIN scored USING (economy) WHERE read_in <= month_start GROUP BY ALL
)
SELECT economy, month_start, CAST(count(*) AS INTEGER) AS factor_count, CAST(sum(score) AS BIGINT) AS composite_score,
    {regime_of("sum(score)")} AS macro_regime
FROM held GROUP BY economy, month_start
"""

REGIME_TRANSITIONS = f"""
WITH complete AS (SELECT * FROM ({MONTHLY_REGIMES}) WHERE factor_count = 5)
SELECT old.macro_regime AS from_regime, new.macro_regime AS to_regime, count(*) AS transition_count,
    count(DISTINCT new.economy) AS economy_count,
    count(*) / sum(count(*)) OVER (PARTITION BY old.macro_regime) AS probability
FROM complete old
JOIN complete new ON new.economy = old.economy AND new.month_start = old.month_start + INTERVAL 1 MONTH
GROUP BY 1, 2
"""

INVERSION_EPISODES = f"""
SELECT economy, min(observation_date) AS start_date, max(observation_date) AS end_date, count(*) AS observation_count,
    min(value) AS deepest_spread, first(observation_date ORDER BY value, observation_date) AS deepest_date,
    bool_or(is_last) AS ongoing
FROM (
    SELECT *, lead(value) OVER history IS NULL AS is_last,
        row_number() OVER history
            - row_number() OVER (PARTITION BY economy, value < 0 ORDER BY observation_date) AS island
    FROM ({FINITE_FACTS}) WHERE code = 'SPREAD' WINDOW history AS (PARTITION BY economy ORDER BY observation_date)
) WHERE value < 0 GROUP BY economy, island
"""

CATEGORY_BREADTH = f"""
SELECT coalesce(category, '(none)') AS category, month_start, count(*) AS series_count,
    count(*) FILTER (change > 0) AS rising, count(*) FILTER (change < 0) AS falling,
    avg(sign(change)) AS breadth, median(change) AS median_yoy
FROM (
    SELECT series_id, {MONTH_START} AS month_start, arg_max(yoy_pct_change, observation_date) AS change
    FROM ({YOY_CHANGE}) WHERE yoy_pct_change IS NOT NULL GROUP BY ALL
) LEFT JOIN dim_series USING (series_id) GROUP BY 1, 2
"""

LEAD_LAG_CORRELATION = f"""
WITH changes AS ({MONTHLY_CHANGES})
SELECT own.series_id, CAST(date_diff('month', own.month_start, later.month_start) AS INTEGER) AS lead_months,
    count(*) AS pair_count,
    CASE WHEN least(stddev_pop(own.change), stddev_pop(later.change)) >= 1e-9
        THEN corr(own.change, later.change) END AS correlation
FROM changes own
JOIN dim_series ON dim_series.series_id = own.series_id AND frequency = 'Monthly'
JOIN changes later ON later.economy = own.economy AND later.code = 'UNEMP'
    AND later.month_start BETWEEN own.month_start AND own.month_start + INTERVAL 12 MONTH
WHERE own.code IS DISTINCT FROM 'UNEMP' GROUP BY 1, 2 HAVING count(*) >= 24
"""

SIGNAL_BACKTEST = f"""
WITH levels AS (
    SELECT economy, {MONTH_START} AS month_start, arg_max(risk_level, observation_date) AS risk_level
    FROM ({RECESSION_SIGNALS_LAST_KNOWN}) GROUP BY ALL
),
cases AS (
    SELECT economy, month_start, risk_level, bool_or(in_recession) AS hit
    FROM levels JOIN recession_labels USING (economy)
    WHERE day(label_month) = 1 AND date_diff('month', month_start, label_month) BETWEEN 1 AND 12
    GROUP BY ALL HAVING count(in_recession) = 12
)
SELECT risk_level, count(*) AS case_count, count(*) FILTER (hit) AS hit_count, count(DISTINCT economy) AS economy_count,
    avg(CAST(hit AS INTEGER)) AS hit_rate
FROM cases GROUP BY risk_level
"""

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE monthly AS (
    SELECT DISTINCT series_id FROM ({FINITE_FACTS}) JOIN dim_series USING (series_id) WHERE frequency = 'Monthly'
),
changes AS (SELECT * FROM ({MONTHLY_CHANGES}) JOIN monthly USING (series_id)),
links AS (
    SELECT one.series_id, other.series_id AS linked FROM changes one JOIN changes other USING (economy, month_start)
    GROUP BY ALL
    HAVING count(*) >= 24 AND least(stddev_pop(one.change), stddev_pop(other.change)) >= 1e-9
        AND corr(one.change, other.change) >= 0.7
),
reached AS (
    SELECT series_id, series_id AS member FROM monthly
    UNION SELECT reached.series_id, linked FROM reached JOIN links ON links.series_id = member
)
SELECT series_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY series_id
"""

SEASONALLY_ADJUSTED_VALUES = """
WITH months AS (
    SELECT series_id, CAST(date_trunc('month', observation_date) AS DATE) AS month_start,
        arg_max(value, observation_date) AS value
    FROM fact_observations JOIN dim_series USING (series_id)
    WHERE isfinite(value) AND frequency = 'Monthly' AND seasonal_adjustment = 'Season left in' GROUP BY ALL
), swings AS (
    SELECT here.series_id, here.month_start, any_value(here.value)
        - sum(near.value / if(abs(datediff('month', here.month_start, near.month_start)) = 6, 24, 12)) AS swing
    FROM months here JOIN months near
      ON near.series_id = here.series_id AND abs(datediff('month', here.month_start, near.month_start)) <= 6
    GROUP BY ALL HAVING count(*) = 13
), effects AS (
    SELECT series_id, month(month_start) AS season, median(swing) AS effect FROM swings GROUP BY ALL
), centred AS (
    SELECT series_id, season, effect - avg(effect) OVER (PARTITION BY series_id) AS seasonal
    FROM effects QUALIFY count(*) OVER (PARTITION BY series_id) = 12
)
SELECT months.*, seasonal, value - seasonal AS adjusted
FROM months LEFT JOIN centred ON centred.series_id = months.series_id AND season = month(month_start)
"""
