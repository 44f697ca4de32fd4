"""Series dimension: fetched metadata enriched with categories from the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from ebbmark.operators.responses import SERIES_ATTRIBUTES, is_accepted
from ebbmark.operators.skew.groups import grouped, previous

NO_CATEGORY = "(none)"


def with_series_attributes(
    df: DataFrame, dim: DataFrame, *attributes: str
) -> DataFrame:
    """Add the given dimension attributes after ``series_id``; they are null for series not in the dimension.

    There is no broadcast hint because the dimension grows with the data. Spark broadcasts it while it is small.
    """
    other_columns = [name for name in df.columns if name != "series_id"]
    joined = df.join(dim.select("series_id", *attributes), "series_id", "left")
    return joined.select("series_id", *attributes, *other_columns)


def with_category(df: DataFrame, dim: DataFrame) -> DataFrame:
    return with_series_attributes(df, dim, "category").fillna({"category": NO_CATEGORY})


def filter_by_frequency(df: DataFrame, dim: DataFrame, *frequencies: str) -> DataFrame:
    """Keep rows whose series has one of ``frequencies``, and add the ``frequency`` column."""
    return df.join(
        dim.where(col("frequency").isin(*frequencies)).select("series_id", "frequency"),
        "series_id",
    )


def deduplicate_catalog(catalog: DataFrame) -> DataFrame:
    """Return the last catalog entry for each series, including any null fields."""
    last_entry = max_by(struct("title", "category", "frequency"), "entry_no")
    return (
        catalog.groupBy("series_id")
        .agg(last_entry.alias("entry"))
        .select("series_id", "entry.*")
    )


def _get_accepted_metadata(validated: DataFrame) -> DataFrame:
    """Return accepted metadata keyed by the id in the response body, which may differ from the requested id."""
    return validated.where(is_accepted()).select(
        "record.series_id",
        "requested_at",
        "response_id",
        struct(*(f"record.{name}" for name in SERIES_ATTRIBUTES)).alias("attributes"),
    )


def get_latest_metadata(validated: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each series' latest accepted metadata as a dimension row, with its catalog category."""
    # Union the categories in as rows with null attributes, to avoid sorting the metadata again for a join.
    categories = deduplicate_catalog(catalog).select("series_id", "category")
    combined = _get_accepted_metadata(validated).unionByName(
        categories, allowMissingColumns=True
    )
    has_metadata = col("attributes").isNotNull()
    latest = grouped(
        combined,
        "series_id",
        texts=[f"attributes.{name}" for name in SERIES_ATTRIBUTES],
    ).aggregate(
        max_by(
            "attributes", when(has_metadata, struct("requested_at", "response_id"))
        ).alias("attributes"),
        F.max("category").alias("category"),
        F.max("requested_at").alias("last_updated"),
    )
    return latest.where(has_metadata).select(
        "series_id", "attributes.*", "category", "last_updated"
    )


def metadata_merge_rules() -> dict[str, Column]:
    """Return merge rules for :func:`get_latest_metadata`: overwrite all columns, but never null out a category."""
    rules = {
        name: expr(f"IF(new IS NULL, old.{name}, new.{name})")
        for name in (*SERIES_ATTRIBUTES, "last_updated")
    }
    return rules | {"category": coalesce("new.category", "old.category")}


def attribute_changes(validated: DataFrame, dim: DataFrame) -> DataFrame:
    """Return the attributes each staged metadata response changed, relative to the previous response or stored row."""
    # The stored row has a null timestamp, so it sorts before the responses for its series.
    stored = dim.select("series_id", struct(*SERIES_ATTRIBUTES).alias("attributes"))
    history = _get_accepted_metadata(validated).unionByName(
        stored, allowMissingColumns=True
    )
    ordered_history = grouped(history, "series_id").ordered_by(
        "requested_at", "response_id"
    )
    with_previous = ordered_history.scan(before=previous("attributes"))
    change_structs = [
        struct(
            lit(name).alias("attribute"),
            col(f"before.{name}").alias("old_value"),
            col(f"attributes.{name}").alias("new_value"),
        )
        for name in SERIES_ATTRIBUTES
    ]
    return (
        with_previous.rows.where("before IS NOT NULL")
        .select(
            "series_id",
            "response_id",
            col("requested_at").alias("changed_at"),
            inline(array(*change_structs)),
        )
        .where("NOT old_value <=> new_value")
        .select(
            "series_id",
            "response_id",
            "attribute",
            "changed_at",
            "old_value",
            "new_value",
        )
    )
