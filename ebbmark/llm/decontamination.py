"""Detect benchmark contamination in a corpus, including items whose numbers, names or units were changed.

1. Canonicalise items and documents into templates (``templates``) and split them into short sliding token windows.
2. Join the windows on their hashes. A bounded-size Bloom filter drops nearly all corpus windows before the
   shuffle; it can produce false positives but no false negatives.
3. Fingerprint the windows each document shares with the benchmark (its *trace*) and deduplicate documents by trace,
   so boilerplate common to many documents and items does not cause a many-to-many join explosion.
4. Group windows with the same document-to-item offset into an *alignment*. An alignment is consistent if its slot
   values map one-to-one: repeated item values also repeat in the document, and distinct values stay distinct.
5. Flag a document as contaminated by an item if its consistent alignments cover enough of the item's tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    bit_xor,
    bool_or,
    col,
    collect_set,
    count,
    expr,
    inline_outer,
    least,
    lit,
    min_by,
    pmod,
    size,
    struct,
    xxhash64,
)

from ebbmark.llm.batches import (
    broadcast,
    sizes_to_offsets,
    map_arrow_partitions,
    apply_arrow_udf,
)
from ebbmark.llm.frames import materialize, tidy, sanitize_text, exclude_ids
from ebbmark.llm.hashing import run_hashes, window_hashes
from ebbmark.llm.templates import WORD, Canonicaliser, Tokenization
from ebbmark.llm.text import character_classes, iter_chunks
from ebbmark.operators.skew.joins import join_aggregate

# The Bloom filter's number of 64-bit cells scales with the number of benchmark windows, up to 64 MB.
_MAX_FILTER_CELLS = 1 << 23
_ITEM_WINDOW = """struct<hash: long, bits: long, plain: boolean, item_tokens: int, item_at: int, width: int,
    slots: array<struct<place: int, kind: int, value: long>>>"""


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a document to a benchmark item.

    Windows span ``window`` tokens, or the whole item if it is shorter. A window with fewer than ``min_fixed_bytes``
    bytes of fixed (non-slot) words, such as "Yes" or a sequence of numbers, is not selective enough and is widened
    until it meets the threshold. An item with fewer fixed bytes in total only matches verbatim. Matches must cover
    ``min_tokens`` of the item's tokens, or the whole item if it is shorter. ``min_consistency`` is the minimum
    fraction of an alignment's distinct slot bindings that must fit a one-to-one mapping; values below 1 tolerate
    numbers that are equal by chance.
    """

    window: int = 8
    min_fixed_bytes: int = 12
    min_tokens: int = 13
    min_consistency: float = 0.85


@tidy
def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id``, ``text``).

    Columns: ``doc_id``, ``item_id``, ``coverage`` (the fraction of item tokens matched) and ``reparameterised``
    (whether any slot value differs from the item's). Null and empty texts on either side never match, and long
    texts are not truncated. Duplicate rows count once, and a null ``item_id`` is preserved.
    """
    doc_traces_df, matches_df = _match_by_trace(docs, benchmark, config)
    return doc_traces_df.join(materialize(matches_df), "trace").drop("trace")


@tidy
def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best :func:`benchmark_matches` result per document.

    The best match has the highest coverage, with ties broken by the lowest ``item_id``. Clean documents have no
    match and coverage 0. Rows that share an id count as one document, which is contaminated if any of them is. Rows
    with a null id are dropped. Empty input gives empty output, and an empty benchmark flags nothing. Other columns
    are ignored.
    """
    best_match = min_by(
        struct("item_id", "coverage", "reparameterised"),
        struct(-col("coverage"), "item_id"),
    )
    doc_traces_df, matches_df = _match_by_trace(docs, benchmark, config)
    trace_summary_df = matches_df.groupBy("trace").agg(
        count("*").alias("n_items"), best_match.alias("best")
    )
    doc_ids_df = docs.select(col("doc_id").cast("long")).dropna().distinct()
    return (
        doc_ids_df.join(
            join_aggregate(doc_traces_df, trace_summary_df, "trace"), "doc_id", "left"
        )
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            "n_items",
            "best.*",
        )
        .fillna({"n_items": 0, "coverage": 0.0, "reparameterised": False})
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents flagged by :func:`flag_contaminated`, preserving all columns and rows with a null id."""
    return exclude_ids(docs, _contaminated_ids(docs, benchmark, config))


@tidy
def _contaminated_ids(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    doc_traces_df, matches_df = _match_by_trace(docs, benchmark, config)
    return doc_traces_df.join(matches_df, "trace", "left_semi").select("doc_id")


def _match_by_trace(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the ``doc_id`` to ``trace`` mapping for documents with a trace, and the matches per distinct trace."""
    canonicaliser = Canonicaliser(character_classes())
    index_df = materialize(_item_windows(benchmark, canonicaliser, config))
    texts_df = docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    ).where("doc_id IS NOT NULL")
    by_doc = Window.partitionBy("doc_id")
    hits_df = materialize(
        _document_windows(texts_df, index_df, canonicaliser, config)
        .join(index_df, "hash", "left_semi")
        .repartition("doc_id")
        .distinct()
        .withColumn("at", col("at") - F.min("at").over(by_doc))
        .withColumn("trace", bit_xor(xxhash64("at", "hash", "values")).over(by_doc))
    )
    return hits_df.select("doc_id", "trace").distinct(), _find_matches(
        hits_df.drop("doc_id").distinct(), index_df, config
    )


def _find_matches(
    windows_df: DataFrame, index_df: DataFrame, config: MatchConfig
) -> DataFrame:
    group_keys = ["trace", "item_id", "item_text"]
    bindings_sql = "transform(slots, s -> struct(s.kind, s.value AS wanted, values[s.place] AS found))"
    alignments_df = (
        windows_df.join(index_df, "hash")
        .groupBy(
            *group_keys,
            "plain",
            "item_tokens",
            (col("at") - col("item_at")).alias("shift"),
        )
        .agg(
            expr(
                "array_distinct(flatten(collect_set(sequence(item_at, item_at + width - 1)))) AS covered"
            ),
            expr(f"array_distinct(flatten(collect_set({bindings_sql}))) AS fillings"),
        )
    )
    num_consistent = least(
        size(array_distinct("fillings.wanted")), size(array_distinct("fillings.found"))
    )
    return (
        alignments_df.where(num_consistent >= config.min_consistency * size("fillings"))
        .groupBy(*group_keys, "plain", "item_tokens")
        .agg(
            expr("size(array_distinct(flatten(collect_set(covered)))) AS tokens"),
            expr("bool_or(exists(fillings, f -> f.wanted != f.found)) AS changed"),
        )
        .where(col("tokens") >= least(lit(config.min_tokens), "item_tokens"))
        .groupBy("trace", "item_id")
        .agg(
            expr("max(tokens / item_tokens) AS coverage"),
            bool_or("changed").alias("reparameterised"),
        )
    )


def _filter_bits(hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the three bits each hash sets in its Bloom filter cell. The hash's low bits select the cell."""
    one = np.uint64(1)
    return (
        one << (hashes >> 58) | one << (hashes >> 52 & 63) | one << (hashes >> 46 & 63)
    )


def _widen_windows(
    template: Tokenization, config: MatchConfig
) -> tuple[np.ndarray, ...]:
    """Widen each window with too few fixed bytes to ``min_fixed_bytes``, once to the right and once to the left.

    For each widened window that fits in its text, return the text index, the hash, and the start and end of the
    tokens it counts as matched. Widening depends only on the window's own tokens, so items and documents produce
    the same windows at any width.
    """
    width = config.window
    min_bytes = config.min_fixed_bytes
    cum_bytes = sizes_to_offsets(np.where(template.kind == WORD, template.size, 0))
    to_widen = np.flatnonzero(cum_bytes[width:] - cum_bytes[:-width] < min_bytes)
    starts = np.concatenate(
        [
            to_widen,
            np.searchsorted(cum_bytes, cum_bytes[to_widen + width] - min_bytes, "right")
            - 1,
        ]
    )
    ends = np.concatenate(
        [np.searchsorted(cum_bytes, cum_bytes[to_widen] + min_bytes), to_widen + width]
    )
    text_idx = np.tile(np.searchsorted(template.offsets, to_widen, "right") - 1, 2)
    in_bounds = (starts >= template.offsets[text_idx]) & (
        ends <= template.offsets[text_idx + 1]
    )
    text_idx = text_idx[in_bounds]
    starts = starts[in_bounds]
    ends = ends[in_bounds]
    # A window with a slot at its edge contains a narrower window that covers the remaining tokens.
    # Trimming its span keeps memory usage linear for long sequences of numbers.
    span_starts = np.where(template.kind[ends - 1] == WORD, starts, ends - width)
    span_ends = np.where(template.kind[starts] == WORD, ends, starts + width)
    return text_idx, run_hashes(template.key, starts, ends), span_starts, span_ends


def _item_windows(
    benchmark: DataFrame, canonicaliser: Canonicaliser, config: MatchConfig
) -> DataFrame:
    def iter_windows(
        tokens: Tokenization, text_idx: int, is_verbatim: bool
    ) -> Iterator[tuple]:
        span = slice(*tokens.offsets[text_idx : text_idx + 2])
        kinds = tokens.kind[span].tolist()
        values = tokens.value[span].view(np.int64).tolist()
        fixed_bytes = np.where(tokens.kind[span] == WORD, tokens.size[span], 0).tolist()
        width = min(config.window, len(kinds))
        hashes = window_hashes(tokens.key[span], width)
        for pos, keys in enumerate(
            zip(
                hashes.view(np.int64).tolist(),
                _filter_bits(hashes).view(np.int64).tolist(),
            )
        ):
            if sum(fixed_bytes[pos : pos + width]) >= config.min_fixed_bytes or (
                is_verbatim and width == config.window
            ):
                slots = [
                    (i - pos, kinds[i], values[i])
                    for i in range(pos, pos + width)
                    if kinds[i] != WORD
                ]
                yield *keys, is_verbatim, len(kinds), pos, width, slots

    def group_widened_windows(template: Tokenization) -> list[list[tuple]]:
        text_indices, hashes, starts, ends = _widen_windows(template, config)
        kinds = template.kind.tolist()
        values = template.value.view(np.int64).tolist()
        offsets = template.offsets.tolist()
        by_text = [[] for _ in offsets[1:]]
        columns = (
            text_indices,
            starts,
            ends,
            hashes.view(np.int64),
            _filter_bits(hashes).view(np.int64),
        )
        for text_idx, start, end, *keys in zip(
            *(column.tolist() for column in columns)
        ):
            slots = [
                (i - start, kinds[i], values[i])
                for i in range(start, end)
                if kinds[i] != WORD
            ]
            text_start, text_end = offsets[text_idx : text_idx + 2]
            by_text[text_idx].append(
                (
                    *keys,
                    False,
                    text_end - text_start,
                    start - text_start,
                    end - start,
                    slots,
                )
            )
        return by_text

    def extract_windows(texts: pa.Array) -> Iterator[list[tuple]]:
        for chunk in iter_chunks(texts):
            template, words = canonicaliser.readings(chunk)
            for text_idx, widened in enumerate(group_widened_windows(template)):
                yield [
                    *iter_windows(template, text_idx, False),
                    *widened,
                    *iter_windows(words, text_idx, True),
                ]

    items_df = benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    windows = inline_outer(
        apply_arrow_udf(extract_windows, f"array<{_ITEM_WINDOW}>", "text")
    )
    return items_df.select(
        "item_id", xxhash64("text").alias("item_text"), windows
    ).where("hash IS NOT NULL")


def _document_windows(
    texts_df: DataFrame,
    index_df: DataFrame,
    canonicaliser: Canonicaliser,
    config: MatchConfig,
) -> DataFrame:
    """Return ``doc_id``, ``hash``, position ``at`` and token ``values`` for windows that pass the Bloom filter."""
    num_windows, widths = index_df.agg(
        count("*"), collect_set(least("width", lit(config.window)))
    ).first()
    cells = np.zeros(min(_MAX_FILTER_CELLS, 4 << num_windows.bit_length()), np.int64)
    masks = (
        index_df.groupBy(pmod("hash", lit(len(cells))).alias("cell"))
        .agg(bit_or("bits").alias("bits"))
        .toArrow()
    )
    cells[masks["cell"].to_numpy()] = masks["bits"].to_numpy()
    bloom_bc = broadcast(cells.view(np.uint64))

    def filter_windows(tokens: Tokenization, width: int, doc_ids: np.ndarray) -> list:
        hashes = window_hashes(tokens.key, width)
        bloom = bloom_bc.value
        cell_bits = bloom.take((hashes & (len(bloom) - 1)).view(np.int64))
        starts = np.flatnonzero(cell_bits)
        starts = starts[_filter_bits(hashes[starts]) & ~cell_bits[starts] == 0]
        text_idx = np.searchsorted(tokens.offsets, starts, "right") - 1
        in_bounds = starts + width <= tokens.offsets[text_idx + 1]
        starts = starts[in_bounds]
        text_idx = text_idx[in_bounds]
        values = tokens.value[starts[:, None] + np.arange(width)].view(np.int64)
        return [
            doc_ids[text_idx],
            hashes[starts].view(np.int64),
            starts - tokens.offsets[text_idx],
            values,
        ]

    def filter_widened_windows(template: Tokenization, doc_ids: np.ndarray) -> list:
        (text_idx, hashes, starts, ends), bloom = (
            _widen_windows(template, config),
            bloom_bc.value,
        )
        is_hit = (
            _filter_bits(hashes)
            & ~bloom.take((hashes & (len(bloom) - 1)).view(np.int64))
            == 0
        )
        text_idx, hashes, starts, ends = (
            text_idx[is_hit],
            hashes[is_hit],
            starts[is_hit],
            ends[is_hit],
        )
        values = (
            template.value[start:end].astype(np.int64)
            for start, end in zip(starts, ends)
        )
        return [
            doc_ids[text_idx],
            hashes.view(np.int64),
            starts - template.offsets[text_idx],
            np.fromiter(values, object),
        ]

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            by_width = {width: [] for width in widths}
            widened = []
            for chunk in iter_chunks(batch["text"]):
                template, words = canonicaliser.readings(chunk)
                widened.append(filter_widened_windows(template, doc_ids))
                for tokens in (template, words):
                    for width in widths:
                        by_width[width].append(filter_windows(tokens, width, doc_ids))
                doc_ids = doc_ids[len(chunk.texts) :]
            for parts in filter(None, [*by_width.values(), widened]):
                *columns, values = map(np.concatenate, zip(*parts))
                yield [*columns, list(values)]

    return map_arrow_partitions(
        texts_df, extract_windows, "doc_id long, hash long, at long, values array<long>"
    )
