"""Summary of signals and quality checks, with one row per mapped economy."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, max_by, when

from ebbmark.functions.identifiers import CPI
from ebbmark.functions.scoring import SCORING, Scoring
from ebbmark.operators.quality import CHECKS, Check, qa_report
from ebbmark.operators.regimes import current_regimes
from ebbmark.operators.roles import resolve_mapping
from ebbmark.operators.signals import recession_signals, yield_curve
from ebbmark.session import staged


def scorecard(
    facts: DataFrame,
    mapping: DataFrame,
    today: date,
    scoring: Scoring = SCORING,
    checks: Sequence[Check] = CHECKS,
) -> DataFrame:
    """Return each economy's CPI series ID, latest spread and risk level, regime and number of failed checks.

    ``mapping`` assigns each ``series_id`` an ``economy`` and an optional ``role``; the IDs themselves are
    not parsed. Metrics are null where an economy has no facts for them.
    """
    roles = staged(resolve_mapping(mapping))
    mapped_facts = facts.join(roles, "series_id")
    failed_checks = count_if(~col("passed")).cast("int").alias("failed_checks")
    summaries = (
        _latest_per_economy(yield_curve(mapped_facts), "curve_date", "spread"),
        _latest_per_economy(
            recession_signals(mapped_facts), "signal_date", "risk_level"
        ),
        current_regimes(mapped_facts, scoring).drop("factor_count"),
        qa_report(mapped_facts, today, checks).groupBy("economy").agg(failed_checks),
    )
    result = roles.groupBy("economy").agg(
        F.max(when(col("code") == CPI, col("series_id"))).alias("cpi_series_id")
    )
    for summary in summaries:
        result = result.join(summary, "economy", "left")
    return result


def _latest_per_economy(df: DataFrame, date_alias: str, value_col: str) -> DataFrame:
    latest_value = max_by(value_col, "observation_date").alias(value_col)
    return df.groupBy("economy").agg(
        F.max("observation_date").alias(date_alias), latest_value
    )
