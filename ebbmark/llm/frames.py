"""DataFrame helpers shared by all corpus operators: document cleanup, materialization, column packing and sampling."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from ebbmark.operators.skew.joins import join_aggregate
from ebbmark.session import Stage, staged, staging

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Writer for :func:`materialize`. Uses the staging directory of the innermost running :func:`tidy` operator, if any.
_stage: ContextVar[Stage] = ContextVar("stage", default=staged)


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings and invalid byte sequences with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared staging directory and release its shuffle files immediately.

    Nothing is recomputed from those files, so a multi-step job only needs enough local disk for its largest step.
    """
    conf, stage = df.sparkSession.conf, _stage.get()
    if conf.get(_SHUFFLE_CLEANUP, None) is not None:
        return stage(df)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return stage(df)
    finally:
        conf.unset(_SHUFFLE_CLEANUP)


def tidy(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step operator to materialize its result and delete its intermediate staged data."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        with staging(df.sparkSession) as stage:
            reset_token = _stage.set(stage)
            try:
                result_df = operator(df, *args, **kwargs)
            finally:
                _stage.reset(reset_token)
            return materialize(result_df)

    return wrapper


def pack_columns(df: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Select ``working_cols`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return df.select(struct("*").alias("row"), *working_cols)


def unpack_columns(df: DataFrame, *added_cols: str) -> DataFrame:
    """Restore the columns nested by :func:`pack_columns` and append ``added_cols``, replacing any of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in names), *added_cols)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one ``doc_id`` and ``text`` row per id, for operators that compare documents.

    Duplicate ids keep their lexicographically smallest text, and rows with a null id are dropped.
    Text is aggregated only for duplicate ids.
    """
    df = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text")).where(
        "doc_id IS NOT NULL"
    )
    dup_ids_df = materialize(
        df.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    deduped_df = (
        df.join(dup_ids_df, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
    )
    return (
        df
        if dup_ids_df.isEmpty()
        else df.join(dup_ids_df, "doc_id", "left_anti").unionByName(deduped_df)
    )


def exclude_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_df`` on ``doc_id``, preserving column order."""
    return unpack_columns(
        pack_columns(docs, "doc_id").join(
            excluded_df.select("doc_id"), "doc_id", "left_anti"
        )
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, balanced: bool = False
) -> DataFrame:
    """Sample at most ``max_rows`` documents by id hash, returning ``doc_id``, ``label`` and the full ``text``.

    ``labels`` has ``doc_id`` and ``label`` columns; rows with a null in either are ignored. A ``balanced`` sample
    takes roughly the same number of rows per label, where enough are available. The sampled ids are safe to
    broadcast because ``max_rows`` bounds their count.
    """
    labelled_df = labels.select("doc_id", "label").dropna()
    if balanced:
        labelled_df = join_aggregate(
            labelled_df, labelled_df.groupBy("label").count(), "label"
        )
    else:
        labelled_df = labelled_df.withColumn("count", lit(labelled_df.count()))
    sample_rank = col("count") * (pmod(xxhash64("doc_id"), lit(2**53)) / 2**53)
    sampled_df = (
        labelled_df.where(sample_rank <= max_rows)
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.min(sample_rank).alias("turn"))
        .orderBy("turn", "doc_id")
        .limit(max_rows)
    )
    texts_df = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_df), "doc_id"
    )
    return texts_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
