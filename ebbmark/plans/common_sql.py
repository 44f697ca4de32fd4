"""DuckDB SQL fragments shared by the reference queries."""

ECONOMY = "split_part(series_id, '.', 1)"

CODE = "CASE WHEN contains(series_id, '.') THEN substr(series_id, strpos(series_id, '.') + 1) END"

NUMBER = r"""CASE WHEN regexp_full_match(value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    AND isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END"""

MONTH_START = "CAST(date_trunc('month', observation_date) AS DATE)"

FINITE_FACTS = f"""
SELECT series_id, {ECONOMY} AS economy, {CODE} AS code, observation_date, value
FROM fact_observations WHERE isfinite(value)
"""

VERSIONS = f"""
SELECT series_id, observation_date, vintage_date, max({NUMBER}) AS value
FROM raw_observations GROUP BY ALL HAVING max({NUMBER}) IS NOT NULL
"""

RESOLVED_CATALOG = """
SELECT series_id, title, category, frequency FROM series_catalog
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY entry_no DESC) = 1
"""


def percent_change(value: str, prior: str) -> str:
    return f"round(({value} - {prior}) / nullif(abs({prior}), 0) * 100 * 100) / 100"


def regime_of(score: str) -> str:
    return f"CASE WHEN {score} >= 3 THEN 'EXPANSION' WHEN {score} >= -1 THEN 'NEUTRAL' ELSE 'CONTRACTION' END"


def factor_readings(facts_sql: str, group_col: str = "economy") -> str:
    """Build SQL that scores each factor observation in ``facts_sql``.

    ``facts_sql`` must return ``group_col``, code, observation_date and a finite value.
    """
    return f"""
    WITH figures AS ({facts_sql}),
    readings AS (
        SELECT {group_col}, code, observation_date, value AS reading FROM figures
        WHERE code IN ('SPREAD', 'UNEMP', 'LEAD', 'RECPROB')
        UNION ALL
        SELECT new.{group_col}, 'CPI', new.observation_date, {percent_change("new.value", "old.value")}
        FROM figures new JOIN figures old
          ON old.{group_col} = new.{group_col} AND old.observation_date = new.observation_date - INTERVAL 1 YEAR
        WHERE new.code = 'CPI' AND old.code = 'CPI' AND old.value <> 0
    )
    SELECT {group_col}, observation_date,
        CASE code WHEN 'SPREAD' THEN 'yield_curve' WHEN 'UNEMP' THEN 'unemployment' WHEN 'CPI' THEN 'cpi_trend'
            WHEN 'LEAD' THEN 'leading_index' ELSE 'recession_prob' END AS factor,
        CASE code
            WHEN 'SPREAD' THEN CASE WHEN reading < 0 THEN -2 WHEN reading < 0.5 THEN -1 ELSE 1 END
            WHEN 'UNEMP' THEN CASE WHEN reading < 4 THEN 2 WHEN reading < 5.5 THEN 0 ELSE -2 END
            WHEN 'CPI' THEN CASE WHEN reading < 2.5 THEN 2 WHEN reading < 4 THEN 0 ELSE -2 END
            WHEN 'LEAD' THEN CASE WHEN reading > 0 THEN 1 ELSE -1 END
            ELSE CASE WHEN reading < 10 THEN 1 WHEN reading < 30 THEN 0 ELSE -2 END
        END AS score
    FROM readings
    """


def latest_scores(facts_sql: str, group_col: str = "economy") -> str:
    return f"""
    SELECT {group_col}, factor, arg_max(score, observation_date) AS score
    FROM ({factor_readings(facts_sql, group_col)}) GROUP BY ALL
    """


def regimes(facts_sql: str, group_col: str = "economy") -> str:
    return f"""
    SELECT {group_col}, CAST(count(*) AS INTEGER) AS factor_count, CAST(sum(score) AS BIGINT) AS composite_score,
        {regime_of("sum(score)")} AS macro_regime
    FROM ({latest_scores(facts_sql, group_col)}) GROUP BY {group_col}
    """


def substitute_fact_table(facts_sql: str, query: str) -> str:
    """Rewrite ``query`` to read from ``facts_sql`` instead of the fact table."""
    return f"WITH other_facts AS ({facts_sql}) SELECT * FROM ({query.replace('fact_observations', 'other_facts')})"


def upsert_in_order(updates_sql: str, target_table: str = "fact_observations") -> str:
    """Build SQL for the facts after upserting each row of ``updates_sql``, ordered by ``loaded_at`` then ``turn``."""
    return f"""
    WITH steps AS (
        SELECT series_id, observation_date, value, is_revised, loaded_at, 0 AS is_offer, 0 AS turn FROM {target_table}
        UNION ALL
        SELECT series_id, observation_date, value, false, loaded_at, 1, turn FROM ({updates_sql})
    ),
    compared AS (
        SELECT *, row_number() OVER history AS step,
            row_number() OVER history > 1 AND value IS DISTINCT FROM lag(value) OVER history AS changed
        FROM steps WINDOW history AS (PARTITION BY series_id, observation_date ORDER BY is_offer, loaded_at, turn)
    )
    SELECT series_id, observation_date, arg_max_null(value, step) AS value,
        CASE WHEN bool_or(changed) THEN true ELSE arg_min_null(is_revised, step) END AS is_revised,
        arg_max(loaded_at, step) AS loaded_at
    FROM compared GROUP BY series_id, observation_date
    """
