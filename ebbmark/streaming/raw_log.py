"""Streaming jobs over the raw log: revisions, latest values, regimes and ingest volume.

The jobs use no stateful operators. State is stored in tables, and each micro-batch reads and rewrites
only the affected partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    greatest,
    struct,
    to_date,
    trunc,
)
from pyspark.sql.streaming import StreamingQuery

from ebbmark.functions.identifiers import extract_economy
from ebbmark.functions.numbers import is_number
from ebbmark.functions.scoring import FACTOR_CODES
from ebbmark.operators.dimension import with_series_attributes
from ebbmark.operators.regimes import cpi_date, current_regimes
from ebbmark.operators.responses import numeric_observations
from ebbmark.operators.series import indicator_rows
from ebbmark.operators.vintages import revision_events_from_parsed
from ebbmark.schemas import FACT_KEY
from ebbmark.session import Stage, run_concurrently, staging
from ebbmark.streaming import tables
from ebbmark.streaming.runner import Source, start_job
from ebbmark.warehouse.table import Table
from ebbmark.warehouse.versions import BatchId
from ebbmark.warehouse.warehouse import Warehouse

# Maximum number of affected (series, year) pairs to broadcast when filtering out unrelated stored versions.
_MAX_BROADCAST_YEARS = 100_000


def start_revision_events(
    source: Source, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the revision events table.

    A late row can add, change or remove an event, so each batch recomputes and replaces the events
    for every affected (series, year) pair from its full version history.
    """
    versions_table = warehouse.table(tables.SEEN_VERSIONS)
    events_table = warehouse.table(tables.REVISION_EVENTS)

    def process_batch(rows: DataFrame, batch_id: BatchId) -> None:
        with staging(warehouse.spark) as stage:
            numeric_df = stage(
                numeric_observations(rows.select(*FACT_KEY, "vintage_date", "value"))
            )
            affected_years = stage(
                numeric_df.select(
                    "series_id", _year_start().alias("observation_date")
                ).distinct()
            )
            history_df = versions_table.read(
                versions_table.partitions_of(affected_years)
            )
            # Filter only via broadcast: a shuffle join costs more than computing events for every version read.
            if affected_years.count() <= _MAX_BROADCAST_YEARS:
                history_df = _filter_by_series_years(
                    history_df, broadcast(affected_years), "left_semi"
                )

            def update_events() -> None:
                events_df = stage(
                    revision_events_from_parsed(
                        history_df.unionByName(numeric_df)
                    ).drop("previous_vintage", "revision_no")
                )
                partitions = events_table.partitions_of(affected_years)
                unaffected_df = _filter_by_series_years(
                    events_table.read(partitions), affected_years, "left_anti"
                )
                events_table.replace(
                    _filter_by_series_years(
                        events_df, affected_years, "left_semi"
                    ).unionByName(unaffected_df),
                    partitions,
                )

            run_concurrently(
                warehouse.spark,
                update_events,
                lambda: versions_table.append(numeric_df, batch_id),
            )

    return start_job("revision_events", source, warehouse, process_batch, every)


def _year_start() -> Column:
    return trunc("observation_date", "year")


def _filter_by_series_years(
    rows: DataFrame, series_years: DataFrame, how: str
) -> DataFrame:
    """Semi- or anti-join ``rows`` with ``series_years``, where each year is represented by its first day."""
    keys_df = series_years.selectExpr(
        "series_id AS year_of", "observation_date AS year_start"
    )
    return rows.join(
        keys_df,
        col("series_id").eqNullSafe(keys_df.year_of)
        & (_year_start() == keys_df.year_start),
        how,
    )


def _read_rows_by_keys(table: Table, keys_df: DataFrame) -> DataFrame:
    """Read the table rows that match a key in ``keys_df``."""
    return table.read(table.partitions_of(keys_df)).join(
        keys_df, keys_df.columns, "left_semi"
    )


def _replace_rows_by_keys(table: Table, keys_df: DataFrame, rows: DataFrame) -> None:
    """Replace the table rows that match a key in ``keys_df`` with ``rows``."""
    partitions = table.partitions_of(keys_df)
    table.replace(
        rows.unionByName(
            table.read(partitions).join(keys_df, keys_df.columns, "left_anti")
        ),
        partitions,
    )


def _get_latest_observations(numeric_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the latest observation per key, breaking ties by latest vintage, then highest value."""
    latest_struct = F.max(struct("observation_date", "vintage_date", "value"))
    return (
        numeric_df.groupBy(*keys)
        .agg(latest_struct.alias("newest"))
        .select("*", "newest.*")
        .drop("newest")
    )


def start_latest_values(
    source: Source, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each series' latest value, refreshing its metadata on any numeric observation."""
    latest_table = warehouse.table(tables.LIVE_LATEST_VALUES)
    observation_columns = ("observation_date", "vintage_date", "value")
    new_struct, old_struct = (
        f"({', '.join(f'{alias}.{name}' for name in observation_columns)})"
        for alias in ("new", "old")
    )
    merge_exprs = {
        name: expr(f"IF({new_struct} > {old_struct}, new.{name}, old.{name})")
        for name in observation_columns
    }
    merge_exprs |= {
        name: expr(f"IF(new IS NULL, old.{name}, new.{name})")
        for name in ("title", "category")
    }

    def process_batch(rows: DataFrame, _: BatchId) -> None:
        latest_df = _get_latest_observations(numeric_observations(rows), "series_id")
        latest_table.merge(
            with_series_attributes(
                latest_df, warehouse.dim.read(), "title", "category"
            ),
            merge_exprs,
        )

    return start_job("latest_values", source, warehouse, process_batch, every)


def start_macro_regime(
    source: Source, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains each economy's regime and records an alert when it changes.

    Only economies with a numeric factor observation in the batch are reclassified.
    """
    factors_table, regimes_table, alerts_table = map(
        warehouse.table,
        (tables.FACTOR_OBSERVATIONS, tables.LIVE_REGIMES, tables.REGIME_ALERTS),
    )

    def update_regimes(
        latest_df: DataFrame,
        affected_economies: DataFrame,
        batch_id: BatchId,
        stage: Stage,
    ) -> None:
        new_regimes = stage(current_regimes(latest_df))
        old_regimes = _read_rows_by_keys(regimes_table, affected_economies).selectExpr(
            "economy", "macro_regime AS from_regime"
        )
        regime_changes = (
            old_regimes.join(new_regimes, "economy")
            .where("macro_regime != from_regime")
            .selectExpr(
                "economy",
                "from_regime",
                "macro_regime AS to_regime",
                f"{batch_id.number} AS batch_number",
            )
        )
        # Write alerts first: once the regimes are replaced, a retried batch can no longer detect the change.
        alerts_table.append(regime_changes, batch_id)
        _replace_rows_by_keys(regimes_table, affected_economies, new_regimes)

    def process_batch(rows: DataFrame, batch_id: BatchId) -> None:
        def stage_latest(numeric_df: DataFrame) -> DataFrame:
            return stage(
                _get_latest_observations(
                    numeric_df, "economy", "code", cpi_date()
                ).drop("cpi_date")
            )

        with staging(warehouse.spark) as stage:
            incoming_df = stage_latest(
                numeric_observations(
                    indicator_rows(warehouse.indicators(rows), *FACTOR_CODES)
                )
            )
            affected_economies = incoming_df.select("economy").distinct()
            latest_df = stage_latest(
                incoming_df.unionByName(
                    _read_rows_by_keys(factors_table, affected_economies)
                )
            )
            run_concurrently(
                warehouse.spark,
                lambda: update_regimes(latest_df, affected_economies, batch_id, stage),
                lambda: _replace_rows_by_keys(
                    factors_table, affected_economies, latest_df
                ),
            )

    return start_job("macro_regime", source, warehouse, process_batch, every)


def start_daily_volume(
    source: Source, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that counts total, non-numeric and future-dated rows per economy and load date.

    Totals are stored in the table because Spark's state store could never evict old days. The table
    tracks the last committed batch, so no batch is counted twice.
    """
    volume_table = warehouse.table(tables.DAILY_VOLUME)
    vintage_day = to_date("vintage_date")
    count_columns = ("raw_rows", "missing_rows", "future_rows")
    merge_exprs = {
        name: expr(f"coalesce(old.{name}, 0) + coalesce(new.{name}, 0)")
        for name in count_columns
    }
    merge_exprs["newest_date"] = greatest("old.newest_date", "new.newest_date")

    def process_batch(rows: DataFrame, batch_id: BatchId) -> None:
        counts_df = rows.groupBy(
            extract_economy().alias("economy"), vintage_day.alias("vintage_day")
        ).agg(
            count("*").alias("raw_rows"),
            (count("*") - count_if(is_number())).alias("missing_rows"),
            count_if(col("observation_date") > vintage_day).alias("future_rows"),
            F.max("observation_date").alias("newest_date"),
        )
        volume_table.merge(counts_df, merge_exprs, batch_id)

    return start_job("daily_volume", source, warehouse, process_batch, every)
