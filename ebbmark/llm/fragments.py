"""Content-defined chunking that groups identical substrings by key, without pairwise comparison.

Each window of ``window_length`` bytes is anchored at its *seed*: the shorter substring with the smallest hash
(a minimizer; Roberts et al., 2004). Identical windows have the same seed at the same offset. A *fragment* is a run
of consecutive windows with the same anchor, so each window of a text belongs to exactly one fragment.

Text DataFrames in this module have the columns ``doc_id``, ``base`` (the text's offset in that document),
``weight`` (its occurrence count) and ``bytes``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, struct

from ebbmark.llm.batches import sizes_to_offsets, map_arrow_partitions, slice_by_size
from ebbmark.llm.frames import materialize
from ebbmark.llm.hashing import sliding_uint64, span_hashes, window_hashes

# Number of windows processed at a time. Bounds the size of intermediate arrays regardless of text length.
_CHUNK_SIZE = 1 << 15
_POSITION_BITS = np.uint64(2**24 - 1)


class _Fragments(NamedTuple):
    row: np.ndarray
    start: np.ndarray
    lead: np.ndarray
    size: np.ndarray
    seed: np.ndarray


def find_shared_fragments(
    texts_df: DataFrame, window_length: int, seed_length: int
) -> DataFrame:
    """Return the fragments whose seed occurs more than once. Only these can contain a duplicate window.

    Columns: ``seed``, ``digest`` (content hash), ``doc_id``, ``base``, ``weight``, ``start`` (document offset),
    ``lead`` (bytes before the anchor) and ``size``. Fragments are extracted twice, which is cheaper than
    materializing all of them.
    """

    def emit_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            fragments = _extract_fragments(
                *_concat_texts(batch["bytes"]), window_length, seed_length
            )
            yield [fragments.seed, batch["weight"].take(fragments.row)]

    def emit_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            data, offsets = _concat_texts(batch["bytes"])
            fragments = _extract_fragments(data, offsets, window_length, seed_length)
            for chunk in slice_by_size(fragments.size, 8 * _CHUNK_SIZE):
                row, start, lead, size, seed = (column[chunk] for column in fragments)
                doc_id, base, weight = (
                    batch[name].to_numpy()[row] for name in ("doc_id", "base", "weight")
                )
                pos = offsets[row] + start
                digest = span_hashes(
                    data[pos[0] : pos[-1] + size[-1]], pos - pos[0], pos - pos[0] + size
                )
                yield [
                    seed,
                    digest.view(np.int64),
                    doc_id,
                    base,
                    weight,
                    base + start,
                    lead,
                    size,
                ]

    counts_df = (
        map_arrow_partitions(texts_df, emit_seeds, "seed long, weight long")
        .groupBy("seed")
        .agg(F.sum("weight").alias("n"))
    )
    schema = "seed long, digest long, doc_id long, base int, weight long, start int, lead int, size int"
    duplicate_seeds_df = materialize(counts_df.where("n > 1").select("seed"))
    return map_arrow_partitions(texts_df, emit_fragments, schema).join(
        duplicate_seeds_df, "seed", "left_semi"
    )


def deduplicate_fragments(fragments_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Deduplicate fragments, summing ``weight`` and keeping the first occurrence's ``doc_id`` and ``start``.

    ``prefix`` holds the bytes before the anchor, and ``suffix`` holds the bytes from the anchor onward.
    """
    first_occurrence = F.min(struct("doc_id", "start", "base", "lead", "size")).alias(
        "first"
    )
    distinct_df = fragments_df.groupBy("seed", "digest").agg(
        first_occurrence, F.sum("weight").alias("weight")
    )
    spans_df = (
        distinct_df.select("seed", "digest", "weight", "first.*")
        .groupBy("doc_id", "base")
        .agg(
            collect_list(
                struct("seed", "digest", "weight", "start", "lead", "size")
            ).alias("wanted")
        )
    )

    def extract_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            row_indices = pc.list_parent_indices(batch["wanted"]).to_numpy()
            seed, digest, weight, start, lead, size = (
                field.to_numpy() for field in batch["wanted"].flatten().flatten()
            )
            source_texts = batch["bytes"].to_numpy(zero_copy_only=False)[row_indices]
            offset = start - batch["base"].to_numpy()[row_indices]
            prefixes, suffixes = (
                [
                    text[low:high]
                    for text, low, high in zip(
                        source_texts, lows.tolist(), highs.tolist()
                    )
                ]
                for lows, highs in (
                    (offset, offset + lead),
                    (offset + lead, offset + size),
                )
            )
            yield [
                seed,
                digest,
                weight,
                batch["doc_id"].take(row_indices),
                start,
                prefixes,
                suffixes,
            ]

    schema = "seed long, digest long, weight long, doc_id long, start int, prefix binary, suffix binary"
    return map_arrow_partitions(
        spans_df.join(texts_df.drop("weight"), ["doc_id", "base"]),
        extract_bytes,
        schema,
    )


def _concat_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts.to_pylist()), np.uint8), sizes_to_offsets(
        pc.binary_length(texts).to_numpy()
    )


def _extract_fragments(
    data: np.ndarray, offsets: np.ndarray, window_length: int, seed_length: int
) -> _Fragments:
    """Extract fragments, in order, from the texts in ``data`` delimited by ``offsets``."""
    bounds = np.sort(np.concatenate([offsets, offsets - window_length + 1]))
    parts = [np.zeros((len(_Fragments._fields), 0), np.int64)]
    for chunk_pos in range(0, len(data) - window_length + 1, _CHUNK_SIZE):
        seeds = _seed_hashes(
            data[chunk_pos : chunk_pos + _CHUNK_SIZE + window_length - 1], seed_length
        )
        anchors = _sliding_argmin(seeds, window_length - seed_length + 1)
        is_boundary = np.ones(len(anchors) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        is_boundary[
            bounds[
                slice(*np.searchsorted(bounds, [chunk_pos, chunk_pos + len(anchors)]))
            ]
            - chunk_pos
        ] = True
        split_points = np.flatnonzero(is_boundary)
        start = split_points[:-1]
        anchor = anchors[split_points[:-1]].astype(np.int64)
        row = np.searchsorted(offsets, chunk_pos + start, "right") - 1
        size = np.diff(split_points) + window_length - 1
        seed = seeds[anchor].view(np.int64)
        in_bounds = chunk_pos + start + window_length <= offsets[row + 1]
        parts.append(
            np.stack(
                [row, chunk_pos + start - offsets[row], anchor - start, size, seed]
            )[:, in_bounds]
        )
    return _merge_split_fragments(
        _Fragments(*np.concatenate(parts, axis=1)), window_length
    )


def _merge_split_fragments(fragments: _Fragments, window_length: int) -> _Fragments:
    """Merge fragments split at chunk boundaries so that the result depends only on the text."""
    run_starts = np.flatnonzero(
        np.diff(fragments.row, prepend=-1)
        | np.diff(fragments.start + fragments.lead, prepend=-1)
    )
    window_counts = np.add.reduceat(fragments.size - window_length + 1, run_starts)
    return _Fragments(*(column[run_starts] for column in fragments))._replace(
        size=window_counts + window_length - 1
    )


def _seed_hashes(data: np.ndarray, seed_length: int) -> np.ndarray:
    hash_span = min(seed_length, 8)
    return window_hashes(
        sliding_uint64(data)[: len(data) - hash_span + 1] << (64 - 8 * hash_span),
        seed_length,
        hash_span,
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes, taking the leftmost on ties."""
    keys = (hashes & ~_POSITION_BITS) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span += step
    return keys & _POSITION_BITS
