"""Random-indexing word vectors (Kanerva et al., 2000; Sahlgren, 2005) and per-text pooling.

Each word has a fixed, sparse *index vector* with a few +1 and -1 entries. Its *context vector* is the sum of the index
vectors of its left and right neighbours across the corpus. Words are hashed into a fixed number of buckets, so the
table size is independent of the corpus. Case is preserved and punctuation runs are tokens, as both signal quality.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ebbmark.llm.batches import map_arrow_partitions
from ebbmark.llm.frames import sanitize_text
from ebbmark.llm.hashing import mixed
from ebbmark.llm.text import MARK, Tokens, character_classes, iter_chunks

_SIGNS = (1, -1, 1, -1)


def word_classes() -> np.ndarray:
    """Return a lookup table classifying each code point as whitespace, punctuation or a word character."""
    return np.minimum(character_classes(), MARK)


def fit_word_vectors(
    docs: DataFrame, rows: int = 1 << 16, dimensions: int = 64
) -> np.ndarray:
    """Fit one vector per hash bucket: its context vector over ``docs`` plus its index vector, both unit length.

    Each task pre-aggregates into a local table, so frequent words do not cause skew.
    """
    char_classes = word_classes()
    dim_cols = [f"d{dimension}" for dimension in range(dimensions)]

    def sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        sums = np.zeros(rows * dimensions, np.int64)
        index_positions = _index_positions(rows, dimensions)
        for chunk in (
            chunk for batch in batches for chunk in iter_chunks(batch["text"])
        ):
            words = Tokens(chunk, chunk.classes(char_classes))
            in_same_text = np.ones(len(words.hashes) + 1, bool)
            in_same_text[words.offsets] = False
            ids = (words.hashes % rows).astype(np.int64)
            left = ids[:-1][in_same_text[1:-1]]
            right = ids[1:][in_same_text[1:-1]]
            for sign, positions in zip(_SIGNS, index_positions):
                np.add.at(sums, right * dimensions + positions.take(left), sign)
                # Reverse the dimensions to distinguish right neighbours from left neighbours.
                np.add.at(
                    sums,
                    left * dimensions + (dimensions - 1 - positions.take(right)),
                    sign,
                )
        sums = sums.reshape(rows, dimensions)
        for nonzero_ids in np.array_split(np.flatnonzero(sums.any(axis=1)), 16):
            yield [nonzero_ids, *sums[nonzero_ids].T.copy()]

    schema = ", ".join(f"{name} long" for name in ["word", *dim_cols])
    partial_sums = map_arrow_partitions(
        docs.select(sanitize_text().alias("text")), sum_context_vectors, schema
    )
    totals = (
        partial_sums.groupBy("word")
        .agg(*(expr(f"float(sum({name})) AS {name}") for name in dim_cols))
        .toArrow()
    )
    vectors = np.zeros((rows, dimensions), np.float32)
    vectors[totals["word"].to_numpy()] = np.column_stack(
        [totals[name].to_numpy() for name in dim_cols]
    )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    for sign, positions in zip(_SIGNS, _index_positions(rows, dimensions)):
        vectors[np.arange(rows), positions] += sign / len(_SIGNS) ** 0.5
    return vectors


def pool_word_vectors(
    texts: pa.Array, vectors: np.ndarray, char_classes: np.ndarray
) -> np.ndarray:
    """Pool each text's word vectors into their mean and standard deviation, plus four scalar features.

    These are the norm of the mean, the fraction of tokens that repeat the previous one, the log token count and the
    log mean count per distinct token. Tokens are compared by hash bucket. A text with no words gets a zero vector.
    """
    features = []
    for chunk in iter_chunks(texts):
        words = Tokens(chunk, chunk.classes(char_classes))
        ids = (words.hashes % len(vectors)).astype(np.int32)
        features += [_pool(ids[start:end], vectors) for start, end in words.by_text()]
    return np.array(features, np.float32).reshape(len(texts), pooled_width(vectors))


def pooled_width(vectors: np.ndarray) -> int:
    return 2 * vectors.shape[1] + 4


def _pool(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    if not len(ids):
        return np.zeros(pooled_width(vectors))
    unique_ids, counts = np.unique(ids, return_counts=True)
    weights = counts.astype(np.float32) / len(ids)
    word_vectors = vectors.take(unique_ids, axis=0)
    mean = weights @ word_vectors
    std = np.sqrt(np.maximum(weights @ (word_vectors * word_vectors) - mean * mean, 0))
    repeat_rate = np.count_nonzero(ids[1:] == ids[:-1]) / len(ids)
    return np.concatenate(
        [
            mean,
            std,
            [np.sqrt(mean @ mean), repeat_rate],
            np.log([len(ids), len(ids) / len(unique_ids)]),
        ]
    )


def _index_positions(rows: int, dimensions: int) -> np.ndarray:
    """Return the position of each entry of ``_SIGNS`` in each row's index vector."""
    return (
        (mixed(np.arange(len(_SIGNS) * rows)) % dimensions)
        .astype(np.int16)
        .reshape(len(_SIGNS), rows)
    )
