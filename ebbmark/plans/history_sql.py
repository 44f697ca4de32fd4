"""DuckDB reference SQL for :mod:`ebbmark.plans.history`."""

from ebbmark.plans.common_sql import CODE, ECONOMY, VERSIONS, upsert_in_order, regimes

_VINTAGE_WINDOW = "PARTITION BY series_id, observation_date ORDER BY vintage_date"


def _replay_sql(versions_sql: str) -> str:
    return f"""
    SELECT series_id, observation_date, arg_max(value, vintage_date) AS value,
        count(DISTINCT value) > 1 AS is_revised, max(vintage_date) AS loaded_at
    FROM ({versions_sql}) GROUP BY series_id, observation_date
    """


FACT_REPLAY = _replay_sql(VERSIONS)

FACTS_AS_OF = _replay_sql(
    f"SELECT * FROM ({VERSIONS}) WHERE vintage_date <= TIMESTAMP '2025-03-01'"
)

FACT_RECOVERY = upsert_in_order(f"""
SELECT series_id, observation_date, version.value, vintage_date AS loaded_at, 0 AS turn
FROM ({VERSIONS}) version LEFT JOIN fact_observations fact USING (series_id, observation_date)
WHERE fact.loaded_at IS NULL OR vintage_date > fact.loaded_at
""")

RAW_FACT_RECONCILIATION = f"""
SELECT series_id, observation_date,
    CASE WHEN fact.loaded_at IS NULL THEN 'only_in_log' WHEN logged.loaded_at IS NULL THEN 'only_in_facts'
        WHEN fact.value IS DISTINCT FROM logged.value THEN 'value_differs' END AS finding,
    fact.value AS stored_value, logged.value AS log_value, logged.loaded_at AS log_vintage
FROM fact_observations fact FULL JOIN ({FACT_REPLAY}) logged USING (series_id, observation_date)
WHERE finding IS NOT NULL
"""

REVISION_EVENTS = f"""
SELECT series_id, observation_date, vintage_date, previous_vintage,
    CAST(row_number() OVER ({_VINTAGE_WINDOW}) AS INTEGER) AS revision_no, old_value, value AS new_value
FROM (
    SELECT *, lag(value) OVER ({_VINTAGE_WINDOW}) AS old_value, lag(vintage_date) OVER ({_VINTAGE_WINDOW}) AS previous_vintage
    FROM ({VERSIONS})
) WHERE old_value <> value
"""

VINTAGE_INTERVALS = f"""
SELECT series_id, observation_date, vintage_date AS valid_from, lead(vintage_date) OVER ({_VINTAGE_WINDOW}) AS valid_to, value,
    coalesce(lead(place) OVER ({_VINTAGE_WINDOW}), total + 1) - place AS version_count
FROM (
    SELECT *, lag(value) OVER ({_VINTAGE_WINDOW}) AS old_value, row_number() OVER ({_VINTAGE_WINDOW}) AS place,
        count(*) OVER (PARTITION BY series_id, observation_date) AS total
    FROM ({VERSIONS})
) WHERE old_value IS DISTINCT FROM value
"""

REVISION_SIZE_PROFILE = f"""
SELECT series_id, count(*) AS compared,
    count(*) FILTER (revision <> 0) AS changed, count(*) FILTER (revision > 0) AS raised,
    avg(revision) AS mean_revision, avg(abs(revision)) AS mean_abs_revision, max(abs(revision)) AS max_abs_revision
FROM (
    SELECT series_id, arg_max(value, vintage_date) - arg_min(value, vintage_date) AS revision
    FROM ({VERSIONS}) GROUP BY series_id, observation_date HAVING count(*) > 1
) GROUP BY series_id
"""

REVISION_REACH = f"""
WITH deliveries AS (SELECT series_id, vintage_date, max(observation_date) AS newest FROM ({VERSIONS}) GROUP BY ALL)
SELECT series_id, count(*) AS revision_count, count(*) FILTER (days > 0) AS behind_mark,
    CAST(max(days) AS INTEGER) AS max_days_behind
FROM (
    SELECT series_id, max(newest) - observation_date AS days
    FROM ({REVISION_EVENTS}) revision JOIN deliveries USING (series_id)
    WHERE deliveries.vintage_date < revision.vintage_date GROUP BY series_id, observation_date, revision.vintage_date
) GROUP BY series_id
"""

RELEASE_LAGS = f"""
WITH arrivals AS (
    SELECT series_id, observation_date, min(vintage_date) AS arrived_at,
        CAST(CAST(arrived_at AS DATE) - observation_date AS INTEGER) AS days
    FROM ({VERSIONS}) GROUP BY series_id, observation_date
), judged AS (
    SELECT series_id, days < 0 AS is_planned, CASE WHEN days >= 0 AND observation_date > (
        SELECT max(observation_date) FROM arrivals old
        WHERE old.series_id = new.series_id AND old.arrived_at < new.arrived_at AND old.days >= 0
    ) THEN days END AS lag
    FROM arrivals new
)
SELECT series_id, count(lag) AS release_count, min(lag) AS min_lag_days, median(lag) AS median_lag_days,
    max(lag) AS max_lag_days, count(*) FILTER (is_planned) AS planned_count
FROM judged WHERE is_planned OR lag IS NOT NULL GROUP BY series_id
"""

WITHDRAWN_OBSERVATIONS = f"""
SELECT series_id, observation_date, latest.value AS last_value, loaded_at AS last_seen_at,
    min(vintage_date) AS withdrawn_at, count(DISTINCT vintage_date) AS missing_vintages
FROM ({FACT_REPLAY}) latest JOIN raw_observations USING (series_id, observation_date)
WHERE vintage_date > loaded_at GROUP BY ALL
"""

_FACTS_AT_EACH_RUN = f"""
SELECT run_id, code, observation_date, arg_max(value, vintage_date) AS value
FROM load_runs JOIN (SELECT *, {ECONOMY} AS economy, {CODE} AS code FROM ({VERSIONS})) USING (economy)
WHERE vintage_date <= started_at AND code IN ('SPREAD', 'UNEMP', 'CPI', 'LEAD', 'RECPROB') GROUP BY ALL
"""

REGIME_AS_KNOWN_AT_RUNS = f"""
SELECT run_id, economy, started_at, coalesce(factor_count, 0) AS factor_count, composite_score, known.macro_regime
FROM load_runs LEFT JOIN ({regimes(_FACTS_AT_EACH_RUN, "run_id")}) known USING (run_id)
WHERE status = 'success'
"""
