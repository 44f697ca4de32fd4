"""Readers for landed API responses: one row per HTTP response, with its raw body.

The API client only needs to write these rows to a landing directory as Parquet or JSON Lines.
Fetching stays outside Spark because it is bound by the provider's rate limit, not by compute.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ebbmark.schemas import RESPONSES


@dataclass(frozen=True)
class ResponseBatch:
    """Responses from the observations and series endpoints, ingested in a single load."""

    observations: DataFrame
    metadata: DataFrame

    def each(self, transform: Callable[[DataFrame], DataFrame]) -> ResponseBatch:
        return ResponseBatch(transform(self.observations), transform(self.metadata))


def read_responses(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read landed responses. Corrupt files fail the read; malformed bodies are kept and quarantined later."""
    return (
        spark.read.schema(RESPONSES)
        .format(file_format)
        .option("mode", "FAILFAST")
        .load(path)
    )


def read_response_batch(
    spark: SparkSession,
    observations_path: str,
    metadata_path: str,
    file_format: str = "parquet",
) -> ResponseBatch:
    return ResponseBatch(
        read_responses(spark, observations_path, file_format),
        read_responses(spark, metadata_path, file_format),
    )
