"""Write operations that ingest responses into the warehouse, shared by batch and streaming loads.

Every write is idempotent, so an interrupted job can be completed by rerunning it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ebbmark.functions.dates import utc_now
from ebbmark.operators.dimension import metadata_merge_rules, get_latest_metadata
from ebbmark.operators.facts import (
    direct_merge_rules,
    build_fact_updates,
    response_merge_rules,
)
from ebbmark.operators.logged import build_logged_bitmaps, drop_logged_observations
from ebbmark.operators.responses import explode_observations, rejected_responses
from ebbmark.operators.skew.groups import HotKeys
from ebbmark.schemas import FACT_KEY
from ebbmark.session import checkpointed, run_concurrently, staging
from ebbmark.warehouse.table import Table
from ebbmark.warehouse.warehouse import Warehouse

log = logging.getLogger(__name__)


def _read_candidate_rows(table: Table, responses: DataFrame) -> DataFrame:
    """Read a superset of the rows written from ``responses``, pruning by month partition and response id range."""
    if not table.has_files:
        return table.read()
    keys = responses.select(
        "response_id", "requested_at", col("requested_at").alias("vintage_date")
    )
    months, (min_id, max_id) = run_concurrently(
        table.spark,
        lambda: table.partitions_of(keys),
        keys.agg(F.min("response_id"), F.max("response_id")).first,
    )
    return table.read(months).where(col("response_id").between(min_id, max_id))


def quarantine(warehouse: Warehouse, **validated_by_endpoint: DataFrame) -> None:
    """Quarantine rejected responses with their body and rejection reason, skipping those already stored."""
    rejected = reduce(
        DataFrame.union,
        (rejected_responses(df, name) for name, df in validated_by_endpoint.items()),
    )
    existing = _read_candidate_rows(warehouse.quarantine, rejected)
    warehouse.quarantine.append(
        rejected.join(existing, ["endpoint", "response_id"], "left_anti")
    )


@dataclass(frozen=True)
class LoggedRows:
    """Raw log rows for a set of responses: those newly ``appended`` and those written by ``earlier`` attempts."""

    appended: DataFrame
    earlier: DataFrame

    @property
    def all(self) -> DataFrame:
        return self.appended.unionByName(self.earlier)

    def report(self) -> int:
        """Log and return the number of rows appended to the raw log."""
        count = self.appended.count()
        log.info("appended %d rows to the raw log", count)
        return count


def append_raw(
    warehouse: Warehouse, validated: DataFrame, due: DataFrame
) -> LoggedRows:
    """Append the observations in ``due``, a subset of the staged ``validated`` responses, unless already logged."""
    raw = warehouse.raw
    candidates = _read_candidate_rows(warehouse.raw, validated)
    if not raw.has_files:
        return LoggedRows(raw.append(explode_observations(due)), candidates)
    with staging(warehouse.spark) as stage:
        logged = stage(
            build_logged_bitmaps(candidates).join(
                validated.select("response_id"), "response_id", "left_semi"
            )
        )
        (logged_count,) = logged.agg(F.sum("raw_rows")).first()
        if not logged_count:
            return LoggedRows(
                raw.append(explode_observations(due)), candidates.limit(0)
            )
        # On a retry, all candidate rows usually belong to these responses, so the join and checkpoint can be skipped.
        all_matched = logged_count == candidates.count()
        existing = (
            candidates
            if all_matched
            else checkpointed(candidates.join(logged, "response_id", "left_semi"))
        )
        return LoggedRows(
            raw.append(explode_observations(drop_logged_observations(due, logged))),
            existing,
        )


def merge_facts(
    warehouse: Warehouse, raw_rows: DataFrame, hot_series: HotKeys | None = None
) -> None:
    warehouse.facts.merge(
        build_fact_updates(raw_rows, hot_series), response_merge_rules()
    )


def merge_observations(warehouse: Warehouse, observations: DataFrame) -> None:
    """Upsert clean (series, date, numeric ``value``) rows from another source into the facts, flagging revisions."""
    warehouse.facts.merge(
        observations.select(*FACT_KEY, "value", utc_now().alias("loaded_at")),
        direct_merge_rules(),
    )


def merge_dimension(
    warehouse: Warehouse, validated_metadata: DataFrame, catalog: DataFrame
) -> None:
    warehouse.dim.merge(
        get_latest_metadata(validated_metadata, catalog), metadata_merge_rules()
    )
