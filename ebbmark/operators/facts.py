"""Revision-aware upsert into the fact table.

Applying values sequentially keeps the last one, and sets ``is_revised`` if and only if the incoming
and stored values are not all equal. Any number of batches can therefore be aggregated to one row per
key and applied in a single merge. The merge rules are expressions over the structs ``old`` and
``new``, each of which is null when the key is missing from that side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from ebbmark.functions.numbers import parse_number
from ebbmark.operators.marks import high_water_marks
from ebbmark.operators.skew.groups import (
    Grouping,
    Groups,
    HotKeys,
    run_partitioned_by_series,
)
from ebbmark.schemas import FACT_KEY


def build_fact_updates(
    observations: DataFrame, hot_series: HotKeys | None = None
) -> DataFrame:
    """Return the latest numeric value per series and date, and whether it ``varied`` across responses.

    If a response has duplicate dates, its first numeric value for each date is used.
    """
    parsed = observations.select(
        *FACT_KEY,
        col("vintage_date").alias("loaded_at"),
        "response_id",
        "array_index",
        parse_number().alias("value"),
    )

    def aggregate_updates(df: DataFrame, group_by: Grouping) -> DataFrame:
        return _get_latest_updates(group_by(df, *FACT_KEY, hot=hot_series))

    return run_partitioned_by_series(parsed, aggregate_updates)


def _get_latest_updates(observations: Groups) -> DataFrame:
    first_value_rank = when(col("value").isNotNull(), -col("array_index"))
    response_values = observations.best_per(
        ["loaded_at", "response_id"], "value", rank=first_value_rank
    )
    aggregated = response_values.where("value IS NOT NULL").aggregate(
        F.max(struct("loaded_at", "response_id", "value")).alias("last"),
        (F.min("value") != F.max("value")).alias("varied"),
    )
    return aggregated.select(*FACT_KEY, "last.*", "varied")


def response_merge_rules() -> dict[str, Column]:
    """Return the rules for merging the output of :func:`build_fact_updates` into the fact table.

    Each fact records the response that wrote it and can only be overwritten by the same or a later
    one, which makes the merge idempotent and independent of batch order. A fact loaded from an
    export or another source has no response id, so any response can overwrite it.
    """
    is_newer = "old.response_id IS NULL OR (new.loaded_at, new.response_id) >= (old.loaded_at, old.response_id)"
    return _build_merge_rules(
        counts="new IS NOT NULL",
        wins=is_newer,
        varied="new.varied",
        response_id="new.response_id",
    )


def direct_merge_rules() -> dict[str, Column]:
    """Return merge rules for clean values with no source response: always overwrite, and flag changes as revised."""
    return _build_merge_rules(
        counts="new IS NOT NULL", wins="true", varied="false", response_id="NULL"
    )


def recovery_merge_rules() -> dict[str, Column]:
    """Return merge rules for recovering facts from the raw log's :func:`~ebbmark.operators.vintages.latest_versions`.

    Only versions logged after a fact was last written are pending. Pending values vary if and only if
    the last version with a different value is itself pending.
    """

    def is_pending(vintage_column: str) -> str:
        return f"{vintage_column} IS NOT NULL AND (old IS NULL OR {vintage_column} > old.loaded_at)"

    return _build_merge_rules(
        counts=is_pending("new.loaded_at"),
        wins="true",
        varied=is_pending("new.last_differed_at"),
        response_id="new.response_id",
    )


def _build_merge_rules(
    counts: str, wins: str, varied: str, response_id: str
) -> dict[str, Column]:
    """Build the merge expression for each column.

    An update that satisfies ``counts`` may set ``is_revised``. It is stored only if it also satisfies ``wins``.
    """
    incoming = {
        "value": "new.value",
        "loaded_at": "new.loaded_at",
        "response_id": response_id,
    }
    rules = {
        name: expr(f"IF(({counts}) AND ({wins}), {new}, old.{name})")
        for name, new in incoming.items()
    }
    is_revised = f"""CASE
        WHEN old IS NULL THEN {varied}
        WHEN ({counts}) AND (({varied}) OR NOT new.value <=> old.value) THEN true
        ELSE old.is_revised END"""
    return rules | {"is_revised": expr(is_revised)}


def pending_changes(facts: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows a backfill would insert or revise, flagging those an incremental load would miss."""
    stored = facts.select(
        *FACT_KEY, col("value").alias("old_value"), lit("revise").alias("change_kind")
    )
    changed = updates.join(stored, list(FACT_KEY), "left").where(
        "NOT value <=> old_value"
    )
    return changed.join(high_water_marks(facts), "series_id", "left").select(
        *FACT_KEY,
        coalesce("change_kind", lit("insert")).alias("change_kind"),
        "old_value",
        col("value").alias("new_value"),
        coalesce(col("observation_date") < col("mark"), lit(False)).alias(
            "behind_mark"
        ),
    )


def summarise_series(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """Return row counts, the fact date range and the latest value for each series in either table."""
    raw_counts = raw.groupBy("series_id").agg(count("*").alias("raw_rows"))
    fact_stats = facts.groupBy("series_id").agg(
        count("*").alias("fact_rows"),
        count_if("is_revised").alias("revised_rows"),
        F.min("observation_date").alias("first_date"),
        F.max("observation_date").alias("last_date"),
        max_by("value", "observation_date").alias("last_value"),
    )
    return raw_counts.join(fact_stats, "series_id", "full").fillna(
        0, ["raw_rows", "fact_rows", "revised_rows"]
    )
