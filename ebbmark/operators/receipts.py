"""Load receipts: a record of which responses have been ingested and how many rows each produced.

A run's responses can reach the warehouse across several loads, because some arrive late or an operator loads
one series first. Receipts tell later loads which responses are pending, and are aggregated into the run's counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ebbmark.operators.responses import METADATA, OBSERVATIONS, is_accepted
from ebbmark.operators.runs import SUCCESS, is_successful
from ebbmark.sources.landing import ResponseBatch


def build_receipts(validated: ResponseBatch, logged_rows: DataFrame) -> DataFrame:
    """Build one receipt per validated response, with its row count in ``logged_rows``."""

    def to_receipts(responses: DataFrame, endpoint: str) -> DataFrame:
        annotated = responses.withColumns(
            {"endpoint": lit(endpoint), "accepted": is_accepted()}
        )
        return annotated.select("endpoint", "response_id", "run_id", "accepted")

    row_counts = logged_rows.groupBy("response_id").agg(count("*").alias("raw_rows"))
    observation_receipts = to_receipts(validated.observations, OBSERVATIONS).join(
        row_counts, "response_id", "left"
    )
    return observation_receipts.unionByName(
        to_receipts(validated.metadata, METADATA), allowMissingColumns=True
    )


def get_pending_responses(
    batch: ResponseBatch,
    receipts: DataFrame,
    runs: DataFrame,
    selected_series: DataFrame,
) -> ResponseBatch:
    """Return the responses that still need to be loaded.

    Receipts from runs logged as unfinished or failed are ignored. A successful run is not reopened for
    responses outside ``selected_series``; those are deferred until their series is selected.
    """
    unsuccessful_runs = runs.where(~col("status").eqNullSafe(SUCCESS))
    valid_receipts = receipts.join(unsuccessful_runs, "run_id", "left_anti")

    def filter_pending(responses: DataFrame, endpoint: str) -> DataFrame:
        successful_run_responses = responses.join(
            runs.where(is_successful()), "run_id", "left_semi"
        )
        deferred_ids = successful_run_responses.join(
            selected_series, "series_id", "left_anti"
        ).select("response_id")
        processed_ids = valid_receipts.where(col("endpoint") == endpoint).select(
            "response_id"
        )
        return responses.join(
            processed_ids.union(deferred_ids), "response_id", "left_anti"
        )

    return ResponseBatch(
        filter_pending(batch.observations, OBSERVATIONS),
        filter_pending(batch.metadata, METADATA),
    )


def with_run_counts(open_runs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Add accepted response and raw row counts to ``open_runs``. A response ingested twice is counted once."""
    accepted = receipts.where(col("accepted") & (col("endpoint") == OBSERVATIONS))
    responses = accepted.groupBy("run_id", "response_id").agg(
        F.max("raw_rows").alias("raw_rows")
    )
    counts = responses.groupBy("run_id").agg(
        count("*").alias("series_count"), F.sum("raw_rows").alias("rows_loaded")
    )
    count_columns = ["series_count", "rows_loaded"]
    return (
        open_runs.drop(*count_columns)
        .join(counts, "run_id", "left")
        .fillna(0, count_columns)
    )
