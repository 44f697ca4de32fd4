"""User-defined mapping of series to economies and roles, for IDs not in the ``ECONOMY.CODE`` format.

The yield curve, signals, composite and quality checks use the facts' ``economy`` and ``code`` columns
when present, and fall back to parsing them from the series ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from ebbmark.operators.skew.joins import join_aggregate


def resolve_mapping(mapping: DataFrame) -> DataFrame:
    """Resolve a (series_id, economy, role) mapping to one ``series_id``, ``economy``, ``code`` row per series.

    A series with conflicting entries keeps its minimum economy and role. If several series in an economy
    share a role, it is assigned to the minimum ID. Rows with a null series or economy are dropped.
    """
    min_entry = F.min(struct("economy", col("role").isNull(), "role")).alias("entry")
    entries = (
        mapping.dropna(subset=["series_id", "economy"])
        .groupBy("series_id")
        .agg(min_entry)
    )
    entries = entries.select("series_id", "entry.economy", "entry.role")
    role_assignments = (
        entries.dropna()
        .groupBy("economy", "role")
        .agg(F.min("series_id").alias("series_id"))
    )
    resolved = join_aggregate(
        entries.drop("role"), role_assignments.drop("economy"), "series_id", how="left"
    )
    return resolved.withColumnRenamed("role", "code")


def with_roles(facts: DataFrame, mapping: DataFrame | None) -> DataFrame:
    """Filter facts to mapped series and add ``economy`` and ``code``. Without a mapping, return them unchanged."""
    return (
        facts if mapping is None else facts.join(resolve_mapping(mapping), "series_id")
    )


def is_mapped(facts: DataFrame) -> bool:
    return {"economy", "code"} <= set(facts.columns)
