"""DuckDB SQL batch queries over the full tables that reproduce the final results of :mod:`ebbmark.plans.streams`."""

from ebbmark.plans.common_sql import (
    ECONOMY,
    FINITE_FACTS,
    NUMBER,
    VERSIONS,
    regimes,
    substitute_fact_table,
)
from ebbmark.plans.history_sql import FACT_REPLAY, REVISION_EVENTS
from ebbmark.plans.loading_sql import BACKFILL_LOAD, DELIVERED_OBSERVATIONS

STREAM_LANDING_INGEST = DELIVERED_OBSERVATIONS

STREAM_FACT_UPSERT = BACKFILL_LOAD

STREAM_REVISION_EVENTS = (
    f"SELECT * EXCLUDE (previous_vintage, revision_no) FROM ({REVISION_EVENTS})"
)

STREAM_LATEST_VALUES = f"""
SELECT series_id, title, category, observation_date, value, vintage_date
FROM ({VERSIONS}) LEFT JOIN dim_series USING (series_id)
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY observation_date DESC, vintage_date DESC) = 1
"""

STREAM_MACRO_REGIME = substitute_fact_table(FACT_REPLAY, regimes(FINITE_FACTS))

STREAM_DAILY_VOLUME = f"""
SELECT {ECONOMY} AS economy, CAST(vintage_date AS DATE) AS vintage_day, count(*) AS raw_rows,
    count(*) - count({NUMBER}) AS missing_rows,
    count(*) FILTER (observation_date > CAST(vintage_date AS DATE)) AS future_rows, max(observation_date) AS newest_date
FROM raw_observations GROUP BY 1, 2
"""
