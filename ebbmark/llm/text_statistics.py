"""Per-document word, character, line and repetition counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from ebbmark.llm.batches import apply_arrow_udf
from ebbmark.llm.hashing import window_hashes
from ebbmark.llm.text import (
    CAPITAL,
    DIGIT,
    OTHER,
    Tokens,
    character_classes,
    iter_chunks,
)

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_stutters",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 5
_SYMBOL, _UNCOUNTED = CAPITAL + 1, CAPITAL + 2


def text_statistics(text: Column) -> Column:
    """Compute a struct of the ``COUNTS`` fields for a valid, non-null text. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words, ``n_symbols`` those in ``#*$%&|<>``, and ``n_punctuation`` any
    others that are not letters, marks, digits or spaces. ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by a 5-gram that occurs more
    than once in the text. ``n_stutters`` counts the words that are identical to the previous word.
    """
    table = character_classes().copy()
    table[list(_SYMBOLS)] = _SYMBOL

    def compute_counts(texts: pa.Array) -> Iterator[tuple]:
        for chunk in iter_chunks(texts):
            is_whitespace = chunk.blanks()
            words = Tokens(chunk, ~is_whitespace)
            ngram_hashes = window_hashes(words.hashes, _WINDOW_WORDS)
            classes = np.where(
                is_whitespace | chunk.continuations(), _UNCOUNTED, chunk.classes(table)
            )
            for content, offset, (start, end) in zip(
                chunk.texts, chunk.offsets.tolist(), words.by_text()
            ):
                counts = np.bincount(
                    classes[offset : offset + len(content)], minlength=_UNCOUNTED + 1
                ).tolist()
                lines = [line for line in content.split(b"\n") if line.strip()]
                n_repeated = _count_repeated_words(
                    ngram_hashes[start : max(start, end - _WINDOW_WORDS + 1)]
                )
                stats = (
                    end - start,
                    sum(counts[:_UNCOUNTED]),
                    counts[_SYMBOL],
                    len(lines) - len(set(lines)),
                    n_repeated,
                )
                hashes = words.hashes[start:end]
                yield *stats, len(lines), int(
                    (hashes[1:] == hashes[:-1]).sum()
                ), counts[CAPITAL], counts[DIGIT], counts[OTHER]

    return apply_arrow_udf(
        compute_counts, ", ".join(f"{name} long" for name in COUNTS), text
    )


def _count_repeated_words(ngram_hashes: np.ndarray) -> int:
    sorted_hashes = np.sort(ngram_hashes)
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicates):
        return 0
    starts = np.flatnonzero(
        duplicates.take(np.searchsorted(duplicates, ngram_hashes), mode="clip")
        == ngram_hashes
    )
    return int(np.minimum(np.diff(starts), _WINDOW_WORDS).sum()) + _WINDOW_WORDS
