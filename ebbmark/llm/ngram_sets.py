"""Word n-gram sets, stored as sorted arrays of 64-bit hashes, and their exact Jaccard similarity.

Text is lowercased and tokenized on ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbmark.llm.batches import distinct_sorted
from ebbmark.llm.hashing import window_hashes
from ebbmark.llm.text import Tokens, iter_chunks

# Number of n-grams per matrix multiplication. Bounds the matrix size regardless of text length.
_MATMUL_BATCH_SIZE = 8192


def ngram_sets(
    texts: pa.Array | pa.ChunkedArray, ngram_size: int
) -> Iterator[np.ndarray]:
    """Yield each text's n-gram set. A text under ``ngram_size`` words forms one n-gram, or none if it has no words."""
    for chunk in iter_chunks(pc.utf8_lower(texts)):
        words = Tokens(chunk, ~chunk.blanks())
        ngrams = window_hashes(words.hashes, ngram_size)
        for start, end in words.by_text():
            if end - start >= ngram_size:
                yield distinct_sorted(np.sort(ngrams[start : end - ngram_size + 1]))
            else:
                yield window_hashes(words.hashes[start:end], end - start)


def pairwise_jaccard(sets: list[np.ndarray]) -> np.ndarray:
    """Return the pairwise Jaccard similarity matrix for a bounded number of non-empty sets."""
    sizes = np.array([len(ngrams) for ngrams in sets])
    _, cols, doc_freq = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[cols] > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    cols = (np.cumsum(doc_freq > 1) - 1)[cols[is_shared]]
    intersections = np.zeros((len(sets), len(sets)))
    n_shared = np.count_nonzero(doc_freq > 1)
    for start in range(0, n_shared, _MATMUL_BATCH_SIZE):
        in_batch = (cols >= start) & (cols < start + _MATMUL_BATCH_SIZE)
        incidence = np.zeros(
            (len(sets), min(_MATMUL_BATCH_SIZE, n_shared - start)), np.float32
        )
        incidence[rows[in_batch], cols[in_batch] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes[:, None] + sizes - intersections)


def majority_ngrams(sets: list[np.ndarray]) -> np.ndarray:
    """Return the n-grams that occur in more than half of the sets."""
    ngrams, doc_freq = np.unique(np.concatenate(sets), return_counts=True)
    return ngrams[2 * doc_freq > len(sets)]


def is_close_to_pivot(ngrams: np.ndarray, pivot: np.ndarray, threshold: float) -> bool:
    """Check whether a set is close enough to the pivot that any two such sets meet the Jaccard threshold.

    The intersection of two sets is at least the pivot minus their missing n-grams, and their union is at most the
    pivot plus their extra n-grams. Each set is allowed half of the resulting error budget.
    """
    n_shared = np.count_nonzero(np.isin(ngrams, pivot, assume_unique=True))
    return 2 * (len(pivot) - n_shared + threshold * (len(ngrams) - n_shared)) < (
        1 - threshold
    ) * len(pivot)
