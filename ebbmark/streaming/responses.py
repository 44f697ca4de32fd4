"""Streaming jobs that ingest landed responses into the raw log and the fact table.

The jobs avoid stateful operators, whose state would grow without bound; the tables track each row's
source response instead. Run only one of these jobs per warehouse, as they all write to its quarantine table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ebbmark.jobs import ingest
from ebbmark.operators.responses import (
    explode_observations,
    filter_by_series,
    validate_observations,
)
from ebbmark.session import run_concurrently, staging
from ebbmark.streaming.runner import start_job
from ebbmark.warehouse.versions import BatchId
from ebbmark.warehouse.warehouse import Warehouse


def start_landing_ingest(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each accepted response to the raw log exactly once."""

    def append(validated_df: DataFrame) -> None:
        ingest.append_raw(warehouse, validated_df, due=validated_df)

    return start_job(
        "landing_ingest",
        responses,
        warehouse,
        _make_validating_handler(warehouse, append),
        every,
    )


def start_fact_upsert(
    responses: DataFrame,
    catalog: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert facts for catalog series. A late, older response may flag a fact as revised but never overwrites it."""

    def merge(validated_df: DataFrame) -> None:
        ingest.merge_facts(warehouse, explode_observations(validated_df))

    return start_job(
        "fact_upsert",
        responses,
        warehouse,
        _make_validating_handler(warehouse, merge, catalog),
        every,
    )


def start_load(
    responses: DataFrame,
    catalog: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Append responses for catalog series to the raw log, then upsert the logged rows into the fact table."""

    def append_and_merge(validated_df: DataFrame) -> None:
        ingest.merge_facts(
            warehouse, ingest.append_raw(warehouse, validated_df, due=validated_df).all
        )

    return start_job(
        "load",
        responses,
        warehouse,
        _make_validating_handler(warehouse, append_and_merge, catalog),
        every,
    )


def _make_validating_handler(
    warehouse: Warehouse,
    write_batch: Callable[[DataFrame], None],
    catalog: DataFrame | None = None,
) -> Callable[[DataFrame, BatchId], None]:
    """Build a batch handler that validates responses, passes them to ``write_batch`` and quarantines rejects."""

    def process_batch(batch_df: DataFrame, _: BatchId) -> None:
        with staging(warehouse.spark) as stage:
            validated_df = stage(validate_observations(batch_df))
            run_concurrently(
                warehouse.spark,
                lambda: write_batch(
                    validated_df
                    if catalog is None
                    else filter_by_series(validated_df, catalog)
                ),
                lambda: ingest.quarantine(warehouse, observations=validated_df),
            )

    return process_batch
