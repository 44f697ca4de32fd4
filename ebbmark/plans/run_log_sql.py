"""DuckDB SQL equivalents of the plans in :mod:`ebbmark.plans.run_log`."""

from ebbmark.plans.common_sql import FINITE_FACTS, regimes

_NEWEST_FIRST = "ORDER BY started_at DESC, run_id DESC"
_RECENCY = f"CAST(row_number() OVER (PARTITION BY economy {_NEWEST_FIRST}) AS INTEGER) AS recency"

LAST_RECORDED_REGIMES = """
SELECT economy, macro_regime AS from_regime, run_id AS previous_run_id FROM load_runs
WHERE status = 'success' AND macro_regime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY economy ORDER BY finished_at DESC NULLS LAST, run_id DESC) = 1
"""

RUN_STATUS = f"""
SELECT CAST(row_number() OVER ({_NEWEST_FIRST}) AS INTEGER) AS recency, run_id, left(run_id, 8) AS short_id,
    economy, started_at, finished_at, series_count, rows_loaded, status, error_msg
FROM load_runs QUALIFY recency <= 10
"""

RUN_HISTORY = f"""
SELECT economy, {_RECENCY}, run_id, started_at, status, series_count, rows_loaded, macro_regime
FROM load_runs QUALIFY recency <= 10
"""

REGIME_HISTORY = f"""
SELECT economy, {_RECENCY}, run_id, started_at, macro_regime, rows_loaded, status
FROM load_runs WHERE macro_regime IS NOT NULL QUALIFY recency <= 20
"""

REGIME_CHANGES = """
SELECT economy, run_id, lag(run_id) OVER history AS previous_run_id, finished_at,
    lag(macro_regime) OVER history AS from_regime, macro_regime AS to_regime
FROM load_runs WHERE status = 'success' AND macro_regime IS NOT NULL
WINDOW history AS (PARTITION BY economy ORDER BY finished_at NULLS FIRST, run_id)
QUALIFY from_regime <> to_regime
"""

REGIME_CHANGE_CHECK = f"""
SELECT economy, from_regime, macro_regime AS to_regime, composite_score, previous_run_id
FROM ({regimes(FINITE_FACTS)}) JOIN ({LAST_RECORDED_REGIMES}) USING (economy)
WHERE from_regime <> macro_regime
"""

RUN_ROW_AUDIT = """
SELECT run_id, status, rows_loaded, coalesce(found, 0) AS raw_rows, coalesce(series, 0) AS raw_series,
    CASE WHEN economy IS NULL THEN 'unlogged'
        WHEN rows_loaded IS NULL AND found IS NULL THEN 'wrote_nothing'
        WHEN rows_loaded IS NULL THEN 'stopped_after_append'
        WHEN rows_loaded > 0 AND found IS NULL THEN 'not_in_raw_log'
        WHEN rows_loaded <> coalesce(found, 0) THEN 'count_differs'
        ELSE 'ok' END AS verdict
FROM load_runs
FULL JOIN (SELECT run_id, count(*) AS found, count(DISTINCT series_id) AS series FROM raw_observations GROUP BY run_id)
USING (run_id)
"""

RUN_HEALTH = """
SELECT economy, count(*) AS run_count,
    count(*) FILTER (status = 'success') AS succeeded,
    count(*) FILTER (status = 'failed') AS failed,
    count(*) FILTER (status IS NULL OR status NOT IN ('success', 'failed')) AS unfinished,
    max(started_at) FILTER (status = 'success') AS last_success_at,
    CAST(coalesce(sum(rows_loaded) FILTER (status = 'success'), 0) AS BIGINT) AS total_rows,
    median((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) FILTER (status = 'success') AS median_seconds,
    date_diff('day', min(monday), max(monday)) // 7 + 1
        - count(DISTINCT monday) FILTER (status = 'success') AS missed_weeks
FROM (SELECT *, date_trunc('week', started_at) AS monday FROM load_runs) GROUP BY economy
"""
