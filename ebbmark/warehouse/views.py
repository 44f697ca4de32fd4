"""Exposes the warehouse's tables and views to Spark SQL as temporary views."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import lru_cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ebbmark.operators.regimes import macro_composite
from ebbmark.operators.roles import with_roles
from ebbmark.operators.series import latest_values, rolling_averages, yoy_change
from ebbmark.operators.signals import recession_signals, yield_curve

TABLES = ("raw_observations", "fact_observations", "dim_series", "load_runs")

# The facts with the series-to-role mapping applied, if there is one.
_INDICATORS = "indicators"

# Maps each view to the operator that computes it and its input names. All inputs are defined before the view.
VIEWS = {
    "latest_values": (latest_values, ("fact_observations", "dim_series")),
    "rolling_averages": (rolling_averages, ("fact_observations", "dim_series")),
    "yoy_change": (yoy_change, ("fact_observations", "dim_series")),
    "yield_curve": (yield_curve, (_INDICATORS,)),
    "recession_signals": (recession_signals, (_INDICATORS,)),
    "macro_composite": (macro_composite, (_INDICATORS,)),
}

_INSPECTION_SQL_PATTERN = re.compile(
    r"\s*(DESC|DESCRIBE|EXPLAIN|SHOW)\b", re.IGNORECASE
)


class SessionViews:
    """Registers tables and views as temporary views, rebuilding a view's plan only when its inputs change."""

    def __init__(self) -> None:
        self._planned = {
            name: lru_cache(maxsize=1)(operator)
            for name, (operator, _) in VIEWS.items()
        }
        self._with_roles = lru_cache(maxsize=1)(with_roles)
        self._registered: dict[str, DataFrame] = {}

    def define(
        self, tables: Mapping[str, DataFrame], changed_only: bool = False
    ) -> None:
        sources = {
            **tables,
            _INDICATORS: self._with_roles(
                tables["fact_observations"], tables.get("series_roles")
            ),
        }
        view_dfs = {
            name: self._planned[name](*map(sources.get, inputs))
            for name, (_, inputs) in VIEWS.items()
        }
        for name, df in {**tables, **view_dfs}.items():
            if not (changed_only and self._registered.get(name) is df):
                # Spark allows INSERT into a bare file relation, so add a projection to keep the view read-only.
                (df.selectExpr("*") if name in tables else df).createOrReplaceTempView(
                    name
                )
                self._registered[name] = df


def run_read_only_sql(
    spark: SparkSession, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a query or a catalog inspection statement. Write statements fail with a parse error."""
    if not _INSPECTION_SQL_PATTERN.match(statement):
        spark.sql(f"DESCRIBE QUERY {statement}", parameters)
    return spark.sql(statement, parameters)
