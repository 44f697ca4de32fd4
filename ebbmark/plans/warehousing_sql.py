"""DuckDB SQL equivalents of the queries in :mod:`ebbmark.plans.warehousing`."""

from ebbmark.plans import views_sql
from ebbmark.plans.common_sql import ECONOMY

_TABLES = {
    "raw_observations": ("series_id", "vintage_date"),
    "fact_observations": ("series_id", "loaded_at"),
    "dim_series": ("series_id", "last_updated"),
    "load_runs": ("run_id", "started_at"),
}
_VIEWS = {
    "latest_values": views_sql.LATEST_VALUES,
    "rolling_averages": views_sql.ROLLING_AVERAGES,
    "yoy_change": views_sql.YOY_CHANGE,
    "yield_curve": views_sql.YIELD_CURVE,
    "recession_signals": views_sql.RECESSION_SIGNALS,
    "macro_composite": views_sql.MACRO_COMPOSITE,
}

WAREHOUSE_BOOTSTRAP = " UNION ALL ".join(
    [
        *(
            f"SELECT '{name}' AS object_name, 'table' AS kind, count(*) AS row_count FROM {name}"
            for name in _TABLES
        ),
        *(
            f"SELECT '{name}', 'view', count(*) FROM ({query})"
            for name, query in _VIEWS.items()
        ),
    ]
)

WAREHOUSE_SNAPSHOT_PUBLISH = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT {id_column}) AS id_count,
        max({timestamp_column}) AS newest_at FROM {name}"""
    for name, (id_column, timestamp_column) in _TABLES.items()
)

DASHBOARD_REFRESH = f"""
SELECT economy, coalesce(any_value(macro_regime), 'N/A') AS macro_regime,
    coalesce(any_value(composite_score), 0) AS composite_score,
    coalesce(string_agg(factor || '=' || score, ',' ORDER BY factor), '') AS factor_scores
FROM (SELECT {ECONOMY} AS economy FROM fact_observations UNION SELECT economy FROM load_runs)
LEFT JOIN ({views_sql.MACRO_COMPOSITE}) USING (economy) GROUP BY economy
"""

ADHOC_SQL = f"""
SELECT coalesce(category, '(none)') AS category, count(*) AS series_count, max(observation_date) AS newest_date,
    count(yoy_pct_change) AS with_yoy, count(*) FILTER (yoy_pct_change > 0) AS rising
FROM ({views_sql.LATEST_VALUES}) LEFT JOIN ({views_sql.YOY_CHANGE}) USING (series_id, observation_date) GROUP BY 1
"""
