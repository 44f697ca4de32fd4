"""Exact substring deduplication using a distributed, sparse, enhanced suffix array.

1. Split texts into fragments around content-defined anchors (``fragments``) and deduplicate the fragments.
2. Partition the anchor suffixes by seed and sort them, so all occurrences of a substring are adjacent.
3. Traverse each seed's longest-common-prefix (LCP) intervals with a stack and check them for left-maximality
   (``interval_tree``). This yields the repeats that are maximal within the fragments, with all occurrences.
4. Skip hot seeds, which have too many distinct fragments (e.g. a seed in a very common line), and process their
   fragments recursively as texts with a longer seed. Once the seed spans the whole window, all of its fragments
   are identical, so group sizes stay bounded and no repeats are missed.
5. To report full passages, merge repeats across fragments and extend them until their occurrences differ.

Texts are UTF-8 bytes, positions are zero-based byte offsets, and repeats never cross document boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    flatten,
    inline,
    octet_length,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from ebbmark.llm.batches import map_arrow_partitions, apply_arrow_udf
from ebbmark.llm.fragments import deduplicate_fragments, find_shared_fragments
from ebbmark.llm.frames import deduplicate_by_id, materialize, tidy
from ebbmark.llm.interval_tree import common_prefix, maximal_repeats
from ebbmark.operators.skew.joins import join_aggregate
from ebbmark.session import spread

# Seed lengths as fractions of the window. Short seeds produce fewer fragments; long seeds split up hot keys.
_SEED_LENGTH_RATIOS = (0.32, 0.8, 1.0)
_REPEAT_SCHEMA = "struct<offset: int, length: int, n_occurrences: long, first_doc_id: long, first_start: int>"
_GROUP_KEYS = ("first_doc_id", "first_start", "length")
_OUTPUT_ROWS, _OUTPUT_BYTES = 4096, 1 << 21

# Initial and maximum extension step in bytes. The initial step is also the growth factor between passes.
_FIRST_STEP, _LONGEST_STEP = 64, 1 << 18


def remove_repeats(
    docs: DataFrame, min_length: int = 100, max_seed_fragments: int = 1000
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then start offset, and may overlap. Returns one row per document with
    ``doc_id``, ``n_bytes``, ``spans`` (the merged removed ranges, as ``start`` and ``end``) and ``kept``, which is
    binary because a span may split a character. ``max_seed_fragments`` bounds memory without affecting the result.

    Null text is treated as empty, and texts shorter than ``min_length`` are unchanged. Long texts are not truncated.
    Rows are deduplicated by id, keeping the lexicographically smallest text, and null ids are dropped. Empty input
    returns no rows, and other columns are ignored.
    """
    texts = _as_bytes(docs)
    schema = "spans array<struct<start: int, end: int>>, kept binary"
    dedup_result = apply_arrow_udf(
        _remove_spans, schema, "bytes", "covered.start", "covered.end"
    )
    return (
        texts.join(
            _covered_spans(texts, min_length, max_seed_fragments), "doc_id", "left"
        )
        .select(
            "doc_id",
            octet_length("bytes").cast("long").alias("n_bytes"),
            dedup_result.alias("cut"),
        )
        .select("doc_id", "n_bytes", "cut.*")
    )


@tidy
def repeat_groups(
    docs: DataFrame, min_length: int = 100, max_seed_fragments: int = 1000
) -> DataFrame:
    """Return every occurrence (``doc_id``, ``start``) of the maximal repeats of at least ``min_length`` bytes.

    Each group is keyed by its first occurrence (``first_doc_id``, ``first_start``) and ``length``, and has
    ``n_occurrences`` rows. Repeats are never truncated: extending one by a byte on either side would lose an
    occurrence. A more frequent substring forms its own nested group. Every repeated ``min_length``-byte substring is
    covered by a group with exactly its occurrences. A repeat that is rarer than its parts only because it combines
    distant ones is represented by their groups. Nulls and duplicate ids are handled as in :func:`remove_repeats`.
    """
    texts = _as_bytes(docs)
    repeats = _repeats_by_fragment(texts, min_length, max_seed_fragments).select(
        "doc_id", "start", inline("repeats")
    )
    occurrences = materialize(
        repeats.select(
            *_GROUP_KEYS, "n_occurrences", "doc_id", expr("start + offset AS start")
        )
    )
    active_df = materialize(_merge_overlapping_repeats(occurrences))
    maximal_dfs = []
    step = _FIRST_STEP
    while not maximal_dfs or not active_df.isEmpty():
        extended_df = materialize(_extend_repeats(active_df, texts, step))
        maximal_dfs.append(extended_df.where("is_maximal").drop("is_maximal"))
        active_df = extended_df.where("NOT is_maximal")
        step = min(step * _FIRST_STEP, _LONGEST_STEP)
    return reduce(DataFrame.union, maximal_dfs).distinct()


def _merge_overlapping_repeats(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping repeats from adjacent fragments when they have the same occurrences."""
    signature = bit_xor(xxhash64("doc_id", col("start") - col("first_start"))).alias(
        "signature"
    )
    window_spec = Window.partitionBy("first_doc_id", "signature").orderBy(
        "first_start", "length"
    )
    end = col("first_start") + col("length")
    prev_max_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    passages = (
        occurrences.groupBy(*_GROUP_KEYS)
        .agg(signature)
        .withColumn("apart", col("first_start") > prev_max_end)
        .withColumn("passage", count_if("apart").over(window_spec))
        .groupBy("first_doc_id", "signature", "passage")
        .agg(
            F.min(struct("first_start", "length")).alias("head"),
            F.max(end).alias("end"),
        )
        .select("first_doc_id", "head.*", "end")
    )
    return (
        join_aggregate(occurrences, passages, *_GROUP_KEYS)
        .withColumn("length", expr("end - first_start"))
        .drop("end")
    )


def _extend_repeats(occurrences: DataFrame, texts: DataFrame, step: int) -> DataFrame:
    """Extend each repeat by up to ``step`` bytes per side, as far as all its occurrences match.

    The LCP of a set of strings is the LCP of its min and max, so groups of any size pre-aggregate before the shuffle.
    """

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        contexts = (
            (
                *group,
                size,
                text[max(start - step, 0) : start][::-1],
                text[start + size : start + size + step],
            )
            for batch in batches
            for text, positions in zip(batch["bytes"].to_pylist(), batch["places"])
            for *group, size, start in map(dict.values, positions.as_py())
        )
        while rows := list(islice(contexts, _OUTPUT_BYTES // step)):
            yield map(list, zip(*rows))

    def lcp_length(side: str) -> Column:
        bound_cols = f"{side}.least", f"{side}.greatest"
        return apply_arrow_udf(
            lambda low, high: map(common_prefix, low.to_pylist(), high.to_pylist()),
            "int",
            *bound_cols,
        )

    positions = occurrences.groupBy("doc_id").agg(
        collect_list(struct(*_GROUP_KEYS, "start")).alias("places")
    )
    schema = (
        "first_doc_id long, first_start int, length int, before binary, after binary"
    )
    aggs = (
        expr(f"struct(min({side}) AS least, max({side}) AS greatest) AS {side}")
        for side in ("before", "after")
    )
    bounds = (
        map_arrow_partitions(positions.join(texts, "doc_id"), extract_contexts, schema)
        .groupBy(*_GROUP_KEYS)
        .agg(*aggs)
    )
    extensions = bounds.select(
        *_GROUP_KEYS,
        lcp_length("before").alias("back"),
        lcp_length("after").alias("ahead"),
    )
    return join_aggregate(occurrences, extensions, *_GROUP_KEYS).selectExpr(
        "first_doc_id",
        "first_start - back AS first_start",
        "length + back + ahead AS length",
        "n_occurrences",
        "doc_id",
        "start - back AS start",
        f"greatest(back, ahead) < {step} AS is_maximal",
    )


def _as_bytes(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs).selectExpr(
        "doc_id", "0 AS base", "1L AS weight", "CAST(text AS BINARY) AS bytes"
    )


@tidy
def _covered_spans(
    texts: DataFrame, min_length: int, max_seed_fragments: int
) -> DataFrame:
    """Return the sorted spans that duplicate earlier content, for each document that has any."""
    duplicates_expr = "filter(repeats, r -> r.first_doc_id != doc_id OR r.first_start != start + r.offset)"
    # All repeats in a fragment contain its anchor, so their union is one contiguous span.
    span = struct(
        expr("start + array_min(later.offset)").alias("start"),
        expr("start + array_max(transform(later, r -> r.offset + r.length))").alias(
            "end"
        ),
    )
    return (
        _repeats_by_fragment(texts, min_length, max_seed_fragments)
        .withColumn("later", expr(duplicates_expr))
        .where("size(later) > 0")
        .groupBy("doc_id")
        .agg(sort_array(collect_list(span)).alias("covered"))
    )


def _repeats_by_fragment(
    texts: DataFrame, min_length: int, max_seed_fragments: int, level: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``base``, ``start`` and ``repeats`` for each fragment that contains a repeat."""
    seed_length = max(1, round(min_length * _SEED_LENGTH_RATIOS[level]))
    fragments = materialize(find_shared_fragments(texts, min_length, seed_length))
    distinct_df = materialize(deduplicate_fragments(fragments, texts))
    hot_seeds = materialize(
        distinct_df.groupBy("seed")
        .count()
        .where(col("count") > max_seed_fragments)
        .select("seed")
    )
    if seed_length == min_length or hot_seeds.isEmpty():
        repeats = _scan_fragments(distinct_df, min_length)
    else:
        skewed_df = distinct_df.join(hot_seeds, "seed", "left_semi").withColumn(
            "bytes", concat("prefix", "suffix")
        )
        skewed_df = materialize(
            skewed_df.selectExpr(
                "seed", "digest", "doc_id", "start AS base", "weight", "bytes"
            )
        )
        shifted = transform(
            "repeats",
            lambda r: r.withField("offset", r["offset"] + col("start") - col("base")),
        )
        hot_seed_repeats = (
            _repeats_by_fragment(
                skewed_df.drop("seed", "digest"),
                min_length,
                max_seed_fragments,
                level + 1,
            )
            .groupBy("doc_id", "base")
            .agg(flatten(collect_list(shifted)).alias("repeats"))
            .join(skewed_df, ["doc_id", "base"])
            .select("seed", "digest", "repeats")
        )
        repeats = _scan_fragments(
            distinct_df.join(hot_seeds, "seed", "left_anti"), min_length
        ).unionByName(hot_seed_repeats)
    return fragments.join(materialize(repeats), ["seed", "digest"]).select(
        "doc_id", "base", "start", "repeats"
    )


def _scan_fragments(distinct_df: DataFrame, min_length: int) -> DataFrame:
    """Return ``seed``, ``digest`` and ``repeats`` for each distinct fragment that contains a repeat."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        columns = (
            [column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns]
            for batch in batches
        )
        entries = (entry for batch in columns for entry in zip(*batch))
        results = (
            row
            for _, bucket in groupby(entries, itemgetter(0))
            for row in _scan_seed(bucket, min_length)
        )
        while rows := list(islice(results, _OUTPUT_ROWS)):
            yield map(list, zip(*rows))

    suffix_array = spread(distinct_df, "seed").sortWithinPartitions("seed", "suffix")
    suffix_array = suffix_array.select(
        "seed", "digest", "weight", "doc_id", "start", "prefix", "suffix"
    )
    return map_arrow_partitions(
        suffix_array,
        scan_partition,
        f"seed long, digest long, repeats array<{_REPEAT_SCHEMA}>",
    )


def _scan_seed(bucket: Iterator[tuple], min_length: int) -> list[tuple]:
    # Insert a fragment twice if it has multiple occurrences, so that it forms its own LCP interval.
    entries = [entry for entry in bucket for _ in range(min(entry[2], 2))]
    seeds, digests, weights, doc_ids, starts, prefixes, suffixes = zip(*entries)
    repeats_by_digest: dict[int, list[tuple]] = {}
    for left, right, members in maximal_repeats(
        suffixes, [prefix[::-1] for prefix in prefixes], min_length
    ):
        offsets = {digests[idx]: (idx, len(prefixes[idx]) - left) for idx in members}
        n_occurrences = sum([weights[idx] for idx, _ in offsets.values()])
        first_occurrence = min(
            [(doc_ids[idx], starts[idx] + offset) for idx, offset in offsets.values()]
        )
        for digest, (_, offset) in offsets.items():
            repeats_by_digest.setdefault(digest, []).append(
                (offset, left + right, n_occurrences, *first_occurrence)
            )
    return [
        (seeds[0], digest, repeats) for digest, repeats in repeats_by_digest.items()
    ]


def _remove_spans(
    texts: pa.Array, span_starts: pa.Array, span_ends: pa.Array
) -> Iterator[tuple]:
    """Merge each text's sorted spans and yield them with the bytes that remain after removing them."""
    columns = (
        column.to_numpy(zero_copy_only=False)
        for column in (texts, span_starts, span_ends)
    )
    for text, starts, ends in zip(*columns):
        if starts is None:
            yield [], text
            continue
        running_max_end = np.maximum.accumulate(ends)
        gaps = np.flatnonzero(starts[1:] > running_max_end[:-1])
        starts, ends = (
            starts[np.append(0, gaps + 1)].tolist(),
            running_max_end[np.append(gaps, -1)].tolist(),
        )
        yield list(zip(starts, ends)), b"".join(
            text[low:high] for low, high in zip([0, *ends], [*starts, len(text)])
        )
