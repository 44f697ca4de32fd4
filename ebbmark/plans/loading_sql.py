"""DuckDB SQL equivalents of the plans in :mod:`ebbmark.plans.loading`."""

from ebbmark.plans.common_sql import (
    ECONOMY,
    FINITE_FACTS,
    NUMBER,
    RESOLVED_CATALOG,
    upsert_in_order,
    regimes,
    substitute_fact_table,
)
from ebbmark.plans.quality_sql import qa_checks
from ebbmark.plans.run_log_sql import LAST_RECORDED_REGIMES

_ATTRIBUTES = ("title", "units", "frequency", "seasonal_adjustment", "notes")
_IS_CATALOGUED = "series_id IN (SELECT series_id FROM series_catalog)"
_IS_REQUESTED = "series_id IN (SELECT series_id FROM requested_series)"
_NO_FACTS = "(SELECT * FROM fact_observations LIMIT 0)"

_VALIDATED = """
SELECT *, CASE
    WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
    WHEN json_type(document, '$.observations') IS DISTINCT FROM 'ARRAY' THEN 'bad_body'
    WHEN len(list_filter(items, lambda item: NOT coalesce(
        json_type(item, '$.date') = 'VARCHAR' AND json_type(item, '$.value') = 'VARCHAR'
        AND regexp_full_match(item ->> '$.date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND TRY_CAST(item ->> '$.date' AS DATE) >= DATE '0001-01-01', false))) > 0 THEN 'bad_observation'
    ELSE 'accepted' END AS outcome
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document, json_extract(document, '$.observations[*]') AS items
    FROM (SELECT DISTINCT * FROM observation_responses)
)
"""

DELIVERED_OBSERVATIONS = f"""
SELECT response_id, CAST(place - 1 AS INTEGER) AS array_index, series_id,
    TRY_CAST(item ->> '$.date' AS DATE) AS observation_date, item ->> '$.value' AS value,
    requested_at AS vintage_date, run_id
FROM (
    SELECT response_id, series_id, requested_at, run_id, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM ({_VALIDATED}) WHERE outcome = 'accepted'
)
"""


def _incremental_rows_sql(
    series_filter: str = _IS_CATALOGUED, stored: str = "fact_observations"
) -> str:
    return f"""
    WITH delivered AS (SELECT * FROM ({DELIVERED_OBSERVATIONS}) WHERE {series_filter}),
    heads AS (
        SELECT series_id, response_id, vintage_date, max(observation_date) FILTER ({NUMBER} IS NOT NULL) AS newest
        FROM delivered GROUP BY ALL
    ),
    marks AS (
        SELECT response_id, greatest(stored_mark, max(newest) OVER (
            PARTITION BY series_id ORDER BY vintage_date, response_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )) AS mark
        FROM heads
        LEFT JOIN (SELECT series_id, max(observation_date) AS stored_mark FROM {stored} GROUP BY 1) USING (series_id)
    )
    SELECT delivered.* FROM delivered JOIN marks USING (response_id) WHERE mark IS NULL OR observation_date >= mark
    """


def _load_facts_sql(raw_sql: str, stored: str = "fact_observations") -> str:
    updates_sql = f"""
    SELECT series_id, observation_date, arg_min({NUMBER}, array_index) AS value,
        vintage_date AS loaded_at, response_id AS turn
    FROM ({raw_sql}) WHERE {NUMBER} IS NOT NULL GROUP BY ALL
    """
    return upsert_in_order(updates_sql, stored)


def _series_summary_sql(raw_sql: str, facts_sql: str) -> str:
    return f"""
    SELECT series_id, coalesce(raw_rows, 0) AS raw_rows, coalesce(fact_rows, 0) AS fact_rows,
        coalesce(revised_rows, 0) AS revised_rows, first_date, last_date, last_value
    FROM (SELECT series_id, count(*) AS raw_rows FROM ({raw_sql}) GROUP BY 1)
    FULL JOIN (
        SELECT series_id, count(*) AS fact_rows, count(*) FILTER (is_revised) AS revised_rows,
            min(observation_date) AS first_date, max(observation_date) AS last_date,
            arg_max_null(value, observation_date) AS last_value
        FROM ({facts_sql}) GROUP BY 1
    ) USING (series_id)
    """


RESPONSE_VALIDATION = f"""
SELECT response_id, run_id, series_id, outcome,
    CASE WHEN outcome = 'accepted' THEN CAST(len(items) AS INTEGER) END AS observation_count
FROM ({_VALIDATED})
"""

CLEAN_OBSERVATIONS = f"""
SELECT response_id, array_index, series_id, observation_date, {NUMBER} AS value
FROM ({DELIVERED_OBSERVATIONS}) WHERE {NUMBER} IS NOT NULL
"""

RAW_APPEND = _incremental_rows_sql()

INCREMENTAL_LOAD = _load_facts_sql(RAW_APPEND)

BACKFILL_LOAD = _load_facts_sql(
    f"SELECT * FROM ({DELIVERED_OBSERVATIONS}) WHERE {_IS_CATALOGUED}"
)

REQUESTED_SERIES_LOAD = f"SELECT * FROM ({_load_facts_sql(_incremental_rows_sql(_IS_REQUESTED))}) WHERE {_IS_REQUESTED}"

LOAD_RESTART_AFTER_STOP = f"SELECT * EXCLUDE (first_date) FROM ({_series_summary_sql(RAW_APPEND, INCREMENTAL_LOAD)})"

DRY_RUN_REPORT = f"""
SELECT run_id, count(*) FILTER (outcome = 'accepted') AS series_count,
    count(*) FILTER (outcome <> 'accepted') AS rejected_count,
    CAST(coalesce(sum(due), 0) AS BIGINT) AS observation_count
FROM ({RESPONSE_VALIDATION}) LEFT JOIN (
    SELECT response_id, count(*) AS due FROM ({CLEAN_OBSERVATIONS})
    LEFT JOIN (SELECT series_id, max(observation_date) AS mark FROM fact_observations GROUP BY 1) USING (series_id)
    WHERE mark IS NULL OR observation_date >= mark GROUP BY 1
) USING (response_id)
WHERE {_IS_CATALOGUED} GROUP BY run_id
"""

SCHEDULED_REFRESH = substitute_fact_table(
    INCREMENTAL_LOAD,
    f"""
    SELECT economy, failed_checks, composite_score, macro_regime, from_regime AS previous_regime,
        coalesce(macro_regime <> from_regime, false) AS regime_changed
    FROM (
        SELECT economy, CAST(count(*) FILTER (NOT passed) AS INTEGER) AS failed_checks
        FROM ({qa_checks("DATE '2025-06-30'")}) GROUP BY economy
    )
    LEFT JOIN ({regimes(FINITE_FACTS)}) USING (economy) LEFT JOIN ({LAST_RECORDED_REGIMES}) USING (economy)
    """,
)

# Omit the finish time because it depends on the system clock.
LOGGED_RUNS = f"""
SELECT run_id, economy, started_at, CAST(coalesce(accepted, 0) AS INTEGER) AS series_count,
    CAST(coalesce(appended, 0) AS INTEGER) AS rows_loaded, 'success' AS status, CAST(NULL AS VARCHAR) AS error_msg
FROM (SELECT run_id, min({ECONOMY}) AS economy, min(requested_at) AS started_at FROM observation_responses GROUP BY 1)
LEFT JOIN (
    SELECT run_id, count(*) AS accepted FROM ({RESPONSE_VALIDATION})
    WHERE outcome = 'accepted' AND {_IS_CATALOGUED} GROUP BY 1
) USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS appended FROM ({RAW_APPEND}) GROUP BY 1) USING (run_id)
"""

_METADATA_RECORDS = f"""
SELECT response_id, requested_at, requested_id, accepted, CASE WHEN accepted THEN item ->> '$.id' END AS series_id,
    {", ".join(f"CASE WHEN accepted THEN item ->> '$.{name}' END AS {name}" for name in _ATTRIBUTES)}
FROM (
    SELECT response_id, requested_at, series_id AS requested_id,
        json_extract(CASE WHEN json_valid(body) THEN body END, '$.seriess[0]') AS item,
        coalesce(http_status BETWEEN 200 AND 299
            AND {" AND ".join(f"json_type(item, '$.{name}') = 'VARCHAR'" for name in ("id", *_ATTRIBUTES[:-1]))}
            AND coalesce(json_type(item, '$.notes'), 'NULL') IN ('VARCHAR', 'NULL'), false) AS accepted
    FROM (SELECT DISTINCT * FROM metadata_responses)
)
"""

METADATA_PARSE = f"SELECT * EXCLUDE (requested_at) FROM ({_METADATA_RECORDS})"


def _upsert_dimension_sql(stored: str) -> str:
    return f"""
    WITH winners AS (
        SELECT * FROM ({_METADATA_RECORDS}) WHERE accepted AND requested_id IN (SELECT series_id FROM series_catalog)
        QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY requested_at DESC, response_id DESC) = 1
    )
    SELECT series_id, winners.title, winners.units, winners.frequency, winners.seasonal_adjustment,
        coalesce(listed.category, old.category) AS category, winners.notes, requested_at AS last_updated
    FROM winners LEFT JOIN ({RESOLVED_CATALOG}) listed USING (series_id) LEFT JOIN {stored} old USING (series_id)
    UNION ALL
    SELECT * FROM {stored} WHERE series_id NOT IN (SELECT series_id FROM winners)
    """


DIM_SERIES_UPSERT = _upsert_dimension_sql("dim_series")

_INITIAL_RAW_ROWS = _incremental_rows_sql(stored=_NO_FACTS)

INITIAL_LOAD = f"""
SELECT series_id, title, category, raw_rows, fact_rows, revised_rows, first_date, last_date, last_value
FROM ({_series_summary_sql(_INITIAL_RAW_ROWS, _load_facts_sql(_INITIAL_RAW_ROWS, _NO_FACTS))})
LEFT JOIN ({_upsert_dimension_sql("(SELECT * FROM dim_series LIMIT 0)")}) USING (series_id)
"""

METADATA_CHANGES = " UNION ALL ".join(f"""(
    SELECT series_id, response_id, '{name}' AS attribute, requested_at AS changed_at,
        CASE WHEN row_number() OVER history = 1 THEN old.{name} ELSE lag(new.{name}) OVER history END AS old_value,
        new.{name} AS new_value
    FROM ({_METADATA_RECORDS}) new LEFT JOIN dim_series old USING (series_id) WHERE accepted
    WINDOW history AS (PARTITION BY series_id ORDER BY requested_at, response_id)
    QUALIFY old_value IS DISTINCT FROM new_value AND (old.title IS NOT NULL OR row_number() OVER history > 1)
    )""" for name in _ATTRIBUTES)

FETCH_PLAN = f"""
SELECT *, (
    SELECT strftime(max(observation_date), '%Y-%m-%d')
    FROM fact_observations fact WHERE fact.series_id = listed.series_id
) AS observation_start
FROM ({RESOLVED_CATALOG}) listed
"""

RETRY_PLAN = f"""
WITH attempts AS (
    SELECT series_id, requested_at, outcome, http_status, row_number() OVER backwards AS recency,
        count(*) FILTER (outcome = 'accepted') OVER backwards AS accepted_since
    FROM ({_VALIDATED}) WHERE {_IS_CATALOGUED}
    WINDOW backwards AS (PARTITION BY series_id ORDER BY requested_at DESC, response_id DESC)
)
SELECT series_id, count(*) FILTER (accepted_since = 0) AS failed_attempts, arg_min(outcome, recency) AS last_reason,
    arg_min_null(http_status, recency) AS last_http_status, max(requested_at) AS last_attempt_at,
    max(requested_at) FILTER (outcome = 'accepted') AS last_accepted_at
FROM attempts GROUP BY series_id HAVING failed_attempts > 0
"""

PENDING_FACT_CHANGES = f"""
SELECT series_id, observation_date, CASE WHEN old.loaded_at IS NULL THEN 'insert' ELSE 'revise' END AS change_kind,
    old.value AS old_value, new.value AS new_value, coalesce(observation_date < mark, false) AS behind_mark
FROM ({BACKFILL_LOAD}) new LEFT JOIN fact_observations old USING (series_id, observation_date)
LEFT JOIN (SELECT series_id, max(observation_date) AS mark FROM fact_observations GROUP BY 1) USING (series_id)
WHERE new.value IS DISTINCT FROM old.value
"""

FAILED_SERIES_REPORT = f"""
WITH failures AS (
    SELECT 'observations' AS endpoint, response_id, landed.run_id, landed.series_id, http_status,
        outcome AS reason, 'error' AS severity
    FROM observation_responses landed JOIN ({RESPONSE_VALIDATION}) USING (response_id) WHERE outcome <> 'accepted'
    UNION
    SELECT 'metadata', response_id, run_id, requested_id, http_status,
        CASE WHEN http_status BETWEEN 200 AND 299 THEN 'bad_body' ELSE 'http_error' END, 'warning'
    FROM metadata_responses JOIN ({METADATA_PARSE}) USING (response_id) WHERE NOT accepted
)
SELECT *, count(*) OVER (PARTITION BY endpoint, run_id) AS run_rejected_count FROM failures WHERE {_IS_CATALOGUED}
"""
