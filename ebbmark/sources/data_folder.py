"""Reader for a directory with one ``NAME.parquet`` per table, such as an export or a published snapshot."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ebbmark.schemas import SCHEMAS_BY_TABLE
from ebbmark.sources.catalog import read_catalog
from ebbmark.sources.landing import ResponseBatch, read_response_batch, read_responses


@dataclass(frozen=True)
class DataFolder:
    """Read-only access to the tables in a directory, using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS_BY_TABLE[table_name]).parquet(
            self.path(table_name)
        )

    @property
    def raw(self) -> DataFrame:
        return self.table("raw_observations")

    @property
    def all_vintages(self) -> DataFrame:
        """The union of the source's historical vintage archive and the raw log."""
        return self.table("vintage_archive").unionByName(self.raw.drop("run_id"))

    @property
    def facts(self) -> DataFrame:
        return self.table("fact_observations")

    @property
    def dim(self) -> DataFrame:
        return self.table("dim_series")

    @property
    def runs(self) -> DataFrame:
        return self.table("load_runs")

    @property
    def labels(self) -> DataFrame:
        return self.table("recession_labels")

    @property
    def requested_series(self) -> DataFrame:
        return self.table("requested_series")

    @property
    def catalog(self) -> DataFrame:
        return read_catalog(self.spark, self.path("series_catalog"))

    @property
    def observation_responses(self) -> DataFrame:
        return read_responses(self.spark, self.path("observation_responses"))

    @property
    def metadata_responses(self) -> DataFrame:
        return read_responses(self.spark, self.path("metadata_responses"))

    @property
    def delivery(self) -> ResponseBatch:
        return read_response_batch(
            self.spark,
            self.path("observation_responses"),
            self.path("metadata_responses"),
        )
