"""Readers for the series catalog, which lists the series to load and their categories."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ebbmark.schemas import CATALOG, REQUESTED_SERIES, SERIES_ROLES
from ebbmark.sources.files import Folder


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog based on its file extension: ``.yaml`` or ``.yml``, ``.csv``, ``.json``, otherwise Parquet."""
    if path.endswith((".yaml", ".yml")):
        return _read_yaml(spark, path)
    return _read_table(spark, path, CATALOG)


def read_mapping(spark: SparkSession, path: str) -> DataFrame:
    """Read a mapping of ``series_id`` to ``economy`` and ``role`` from ``.csv``, ``.json`` or (by default) Parquet."""
    return _read_table(spark, path, SERIES_ROLES)


def _read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    if path.endswith(".csv"):
        return reader.csv(path, header=True, enforceSchema=False, escape='"')
    return reader.json(path) if path.endswith(".json") else reader.parquet(path)


def _read_yaml(spark: SparkSession, path: str) -> DataFrame:
    """Read a hand-written ``series:`` list whose entries have an ID and optional title, category and frequency."""
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "a YAML catalog needs PyYAML: install ebbmark[yaml]"
        ) from error

    parent_dir, _, filename = path.rpartition("/")
    entries = (
        yaml.safe_load(Folder(spark, parent_dir or ".").read_text(filename))["series"]
        or []
    )
    rows = [
        (
            entry_no,
            entry["id"],
            entry.get("title"),
            entry.get("category"),
            entry.get("frequency"),
        )
        for entry_no, entry in enumerate(entries, start=1)
    ]
    return spark.createDataFrame(rows, CATALOG)


def create_series_ids_df(spark: SparkSession, series_ids: Iterable[str]) -> DataFrame:
    """Create a DataFrame of user-supplied series IDs to load instead of the catalog."""
    return spark.createDataFrame(
        [(series_id,) for series_id in series_ids], REQUESTED_SERIES
    )
