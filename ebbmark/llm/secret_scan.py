"""Detect and redact credentials using a high-recall regex and a random forest that filters out false positives.

All steps are row-level Spark SQL functions, so there is no shuffle: the regex splits each text into candidates and
the gaps between them, the forest (see ``trees``) scores each candidate, and the segments are concatenated again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    greatest,
    least,
    left,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from ebbmark.llm.frames import pack_columns, materialize, unpack_columns
from ebbmark.llm.secret_features import (
    CANDIDATE_PATTERN,
    CONTEXT_CHARS,
    LEAD,
    extract_features,
)
from ebbmark.llm.trees import Forest, fit_forest

MASK = "[REDACTED]"
_PIECES_PER_BATCH = 512


def fit_secret_forest(findings: DataFrame, trees: int = 24, depth: int = 9) -> Forest:
    """Train the secret classifier on labelled ``findings``, such as ``example_findings``.

    Each row has the candidate ``value``, the text ``before`` and ``after`` it, the document ``path`` and the label
    ``is_secret``. Null texts are treated as empty strings, and unlabelled rows are ignored.
    """
    value, before, after = (
        coalesce(name, lit("")) for name in ("value", "before", "after")
    )
    features = _candidate_features(value, before, after, col("path"))
    training_df = findings.select(
        features.alias("features"), col("is_secret").alias("label")
    )
    return fit_forest(materialize(training_df), trees, depth)


def scan_secrets(
    docs: DataFrame, forest: Forest, path_col: str = "source", threshold: float = 0.5
) -> DataFrame:
    """Add the columns ``n_candidates``, ``secrets`` and ``redacted`` (``text`` with secrets masked) to ``docs``.

    ``secrets`` holds each secret's ``start`` (0-based, in code points), ``length`` and ``score``, but never its value.
    ``threshold`` is inclusive. ``path_col`` names the column with the document's source path; null means unknown.
    A null text has no candidates and stays null, and long texts are never truncated. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output. Other columns pass through,
    except that any with the same name as an output column is overwritten.
    """

    def score_segment(segment: Column) -> Column:
        features = _candidate_features(
            segment["values"], segment["before"], segment["after"], col("path")
        )
        return segment.withField("score", forest.probability(features)).dropFields(
            "before", "after"
        )

    def mask_segment(segment: Column) -> Column:
        return concat(
            segment["gaps"],
            when(segment["score"] >= threshold, MASK).otherwise(segment["values"]),
        )

    # Zip the arrays instead of indexing them inside lambdas, where Spark might recompute them for every element.
    has_candidates = size("values") > 0
    matches = arrays_zip(
        "values", "gaps", F.slice("gaps", 2, size("values")).alias("after")
    )
    segments = transform(
        _add_context(F.slice(matches, 1, size("values"))), _strip_value_prefix
    )
    redacted = concat(
        array_join(transform("pieces", mask_segment), ""), element_at("gaps", -1)
    )
    scanned_df = (
        pack_columns(
            docs, col("text").cast("string"), col(path_col).cast("string").alias("path")
        )
        .withColumn(
            "values",
            regexp_extract_all(coalesce("text", lit("")), lit(CANDIDATE_PATTERN), 0),
        )
        .withColumn(
            "gaps",
            when(has_candidates, split("text", CANDIDATE_PATTERN)).otherwise(
                array("text")
            ),
        )
        .withColumn("pieces", transform(segments, score_segment))
        .withColumns(
            {
                "n_candidates": size("values"),
                "secrets": _locate_secrets(threshold),
                "redacted": redacted,
            }
        )
    )
    return unpack_columns(scanned_df, "n_candidates", "secrets", "redacted")


def mask_secrets(
    docs: DataFrame, forest: Forest, path_col: str = "source", threshold: float = 0.5
) -> DataFrame:
    """Redact ``text`` using :func:`scan_secrets`, preserving the rows and columns of ``docs``."""
    scanned_df = scan_secrets(
        pack_columns(docs, "text", col(path_col).alias("path")),
        forest,
        "path",
        threshold,
    )
    return unpack_columns(
        scanned_df.select(col("row").withField("text", col("redacted")).alias("row"))
    )


def _candidate_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    return extract_features(
        value, right(before, lit(CONTEXT_CHARS)), left(after, lit(CONTEXT_CHARS)), path
    )


def _add_context(segments: Column) -> Column:
    """Add the context ``before`` and ``after`` each segment's candidate, which may include other candidates.

    The context is built from the suffixes and prefixes of neighbouring segments, because taking a substring of the
    full text would scan from the start each time. Candidates are never empty, so N segments always cover N characters.
    """
    width = lit(CONTEXT_CHARS)
    tails = transform(
        segments,
        lambda segment: right(concat(segment["gaps"], segment["values"]), width),
    )
    heads = transform(
        segments,
        lambda segment: left(concat(segment["values"], segment["after"]), width),
    )

    def build_contexts(edges: Column) -> Column:
        def with_context(segment: Column, index: Column) -> Column:
            preceding = F.slice(
                edges["tails"], greatest(index - width, lit(0)) + 1, least(index, width)
            )
            before = concat_ws("", preceding, segment["gaps"])
            after = concat_ws(
                "", segment["after"], F.slice(edges["heads"], index + 2, width)
            )
            return segment.withField("before", right(before, width)).withField(
                "after", left(after, width)
            )

        return transform(segments, with_context)

    # Bind the tails and heads to a lambda argument so they are evaluated once for all segments.
    return transform(
        array(struct(tails.alias("tails"), heads.alias("heads"))), build_contexts
    )[0]


def _strip_value_prefix(segment: Column) -> Column:
    """Move a value's prefix into its gap. Padding is collapsed in ``before`` so the key name stays in the context."""
    prefix = regexp_extract(segment["values"], LEAD, 0)
    return struct(
        regexp_replace(segment["values"], LEAD, "").alias("values"),
        concat(segment["gaps"], prefix).alias("gaps"),
        concat(segment["before"], regexp_replace(prefix, r"\h+", " ")).alias("before"),
        segment["after"].alias("after"),
    )


def _locate_secrets(threshold: float) -> Column:
    """Collect each secret's start, length and score by tracking a running character offset over the segments.

    Appending to an array copies it, so each batch of segments accumulates into its own short array first.
    """
    empty = array().cast("array<struct<start: int, length: int, score: double>>")

    def make_acc(offset: Column, secrets: Column) -> Column:
        return struct(offset.alias("at"), secrets.alias("secrets"))

    def scan_segment(acc: Column, segment: Column) -> Column:
        start = acc["at"] + F.length(segment["gaps"])
        length = F.length(segment["values"])
        secret = struct(
            start.alias("start"),
            length.alias("length"),
            segment["score"].alias("score"),
        )
        appended = when(
            segment["score"] >= threshold, concat(acc["secrets"], array(secret))
        )
        return make_acc(start + length, appended.otherwise(acc["secrets"]))

    def scan_batch(acc: Column, start: Column) -> Column:
        def merge(batch_acc: Column) -> Column:
            return make_acc(
                batch_acc["at"], concat(acc["secrets"], batch_acc["secrets"])
            )

        return aggregate(
            F.slice("pieces", start + 1, _PIECES_PER_BATCH),
            make_acc(acc["at"], empty),
            scan_segment,
            merge,
        )

    batch_starts = sequence(lit(0), size("pieces"), lit(_PIECES_PER_BATCH))
    return aggregate(batch_starts, make_acc(lit(0), empty), scan_batch)["secrets"]
