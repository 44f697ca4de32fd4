"""DuckDB SQL equivalents of the exact (non-approximate) plans in :mod:`ebbmark.plans.quality`."""

from ebbmark.plans.common_sql import (
    CODE,
    ECONOMY,
    FINITE_FACTS,
    NUMBER,
    RESOLVED_CATALOG,
)
from ebbmark.plans.views_sql import YIELD_CURVE

_EXPORT_DAY = "DATE '2024-12-15'"


def qa_checks(as_of_date_sql: str) -> str:
    return f"""
    WITH measured AS (
        SELECT {ECONOMY} AS economy,
            (SELECT count(*) FROM fact_observations WHERE series_id IS NULL) AS null_ids,
            count(*) FILTER (observation_date > {as_of_date_sql}) AS future_rows,
            {as_of_date_sql} - max(observation_date) FILTER ({CODE} = 'CPI') AS cpi_age,
            count(DISTINCT series_id) AS series
        FROM fact_observations WHERE series_id IS NOT NULL GROUP BY 1
    )
    SELECT economy, 'no_null_series_id' AS check_name, null_ids AS observed, null_ids = 0 AS passed FROM measured
    UNION ALL SELECT economy, 'no_future_dates', future_rows, future_rows = 0 FROM measured
    UNION ALL SELECT economy, 'cpi_fresh', cpi_age, coalesce(cpi_age <= 75, false) FROM measured
    UNION ALL SELECT economy, 'enough_series', series, series >= 30 FROM measured
    """


QA_REPORT = qa_checks(_EXPORT_DAY)

CATALOG_COVERAGE = f"""
WITH known AS (
    SELECT series_id,
        (SELECT count(*) FROM series_catalog c WHERE c.series_id = ids.series_id) AS catalog_entries,
        (SELECT count(*) FROM fact_observations f WHERE f.series_id = ids.series_id) AS fact_rows,
        series_id IN (SELECT series_id FROM dim_series) AS in_dimension
    FROM (
        SELECT series_id FROM series_catalog UNION SELECT series_id FROM dim_series
        UNION SELECT series_id FROM fact_observations
    ) ids
)
SELECT known.*,
    CASE WHEN catalog_entries = 0 THEN 'not_in_catalog' WHEN fact_rows = 0 THEN 'not_loaded'
        WHEN NOT in_dimension THEN 'no_metadata'
        WHEN listed.category IS NOT NULL AND listed.category IS DISTINCT FROM dim_series.category
            THEN 'category_differs'
        ELSE 'ok' END AS finding
FROM known LEFT JOIN ({RESOLVED_CATALOG}) listed USING (series_id) LEFT JOIN dim_series USING (series_id)
"""

MISTYPED_CATALOG_IDS = """
SELECT listed.series_id, min(known.series_id) AS suggested_id, count(DISTINCT known.series_id) AS candidates
FROM series_catalog listed JOIN dim_series known
  ON upper(regexp_replace(listed.series_id, '[ .]', '', 'g')) = upper(regexp_replace(known.series_id, '[ .]', '', 'g'))
WHERE listed.series_id NOT IN (SELECT series_id FROM dim_series) GROUP BY listed.series_id
"""

SERIES_FRESHNESS = f"""
SELECT series_id, frequency, last_date, CAST({_EXPORT_DAY} - last_date AS INTEGER) AS age_days,
    CASE frequency WHEN 'Daily' THEN 14 WHEN 'Weekly' THEN 21 WHEN 'Monthly' THEN 75
        WHEN 'Quarterly' THEN 250 WHEN 'Annual' THEN 900 END AS limit_days,
    CASE WHEN limit_days IS NOT NULL THEN coalesce(age_days > limit_days, true) END AS stale
FROM (
    SELECT series_id, max(observation_date) FILTER (isfinite(value) AND observation_date <= {_EXPORT_DAY}) AS last_date
    FROM fact_observations GROUP BY series_id
) LEFT JOIN dim_series USING (series_id)
"""

CALENDAR_GAPS = f"""
SELECT * FROM (
    SELECT series_id, frequency, date_before, date_after, CAST(CASE frequency
        WHEN 'Daily' THEN
            len(list_filter(range(1, date_after - date_before), lambda n: isodow(date_before + n::INTEGER) <= 5))
        WHEN 'Weekly' THEN (date_after - date_before) // 7 - 1
        WHEN 'Monthly' THEN 12 * (year(date_after) - year(date_before)) + month(date_after) - month(date_before) - 1
        WHEN 'Quarterly' THEN
            4 * (year(date_after) - year(date_before)) + quarter(date_after) - quarter(date_before) - 1
        WHEN 'Annual' THEN year(date_after) - year(date_before) - 1
    END AS INTEGER) AS missing_periods
    FROM (
        SELECT series_id, observation_date AS date_after,
            lag(observation_date) OVER (PARTITION BY series_id ORDER BY observation_date) AS date_before
        FROM ({FINITE_FACTS})
    ) JOIN dim_series USING (series_id)
) WHERE missing_periods >= 1
"""

SPREAD_CONSISTENCY = f"""
SELECT * EXCLUDE (inverted), (rate_10y - rate_2y) - spread AS discrepancy
FROM ({YIELD_CURVE}) WHERE abs((rate_10y - rate_2y) - spread) > 0.005
"""

VALUE_JUMP_OUTLIERS = f"""
WITH jumps AS (
    SELECT series_id, observation_date, value,
        lag(value) OVER (PARTITION BY series_id ORDER BY observation_date) AS previous_value,
        value - previous_value AS jump
    FROM ({FINITE_FACTS}) QUALIFY previous_value IS NOT NULL
),
middles AS (SELECT series_id, median(jump) AS middle FROM jumps GROUP BY series_id HAVING count(*) >= 12),
deviations AS (
    SELECT series_id, middle, median(abs(jump - middle)) AS deviation
    FROM jumps JOIN middles USING (series_id) GROUP BY ALL
)
SELECT series_id, observation_date, value, previous_value, (jump - middle) / (1.4826 * deviation) AS jump_score
FROM jumps JOIN deviations USING (series_id) WHERE deviation >= 1e-9 AND abs(jump_score) > 8
"""

RAW_VALUE_PROFILE = f"""
SELECT series_id, count(*) AS raw_rows, count(number) AS numeric_rows, count(*) FILTER (value = '.') AS marker_rows,
    count(*) FILTER (value IS NULL) AS null_rows, count(*) FILTER (number IS NULL AND value <> '.') AS junk_rows,
    count(DISTINCT observation_date) AS date_count, count(DISTINCT run_id) AS run_count,
    min(vintage_date) AS first_vintage, max(vintage_date) AS last_vintage
FROM (SELECT *, {NUMBER} AS number FROM raw_observations) GROUP BY series_id
"""

REPEATED_KEY_REPORT = f"""
SELECT run_id, series_id, observation_date, count(*) AS row_count, count(DISTINCT number) AS distinct_numbers,
    min(number) AS low_value, max(number) AS high_value, count(DISTINCT number) > 1 AS conflicting
FROM (SELECT *, {NUMBER} AS number FROM raw_observations) GROUP BY ALL HAVING count(*) > 1
"""
