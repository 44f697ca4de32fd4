"""Pre-tokenization: split texts into the words that byte-pair encoding (BPE) processes independently."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from ebbmark.llm.text import DIGIT, LETTER, OTHER, SPACE, Chunk, character_classes

# The split pattern of the 50,000-token byte-level BPE vocabularies, and the contraction suffixes it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Returns a flat array of the words in a chunk, and the word count of each text.
Splitter = Callable[[Chunk], tuple[pa.Array, np.ndarray]]


def make_splitter(pattern: str) -> Splitter:
    """Build a splitter that returns the matches of ``pattern``. ``SPLIT_PATTERN`` uses a 10x faster equivalent."""
    if pattern == SPLIT_PATTERN:
        return partial(_split_by_classes, _build_char_classes())
    return partial(_split_by_regex, regex.compile(pattern))


@cache
def _build_char_classes() -> np.ndarray:
    """Build a lookup table from code point to the character class used for splitting.

    The ``regex`` module uses a newer Unicode version than tiktoken and Arrow. To match tiktoken, letters and digits
    that Arrow considers unassigned are classified as ``OTHER``.
    """
    table = np.array([SPACE, OTHER, OTHER, DIGIT, LETTER, LETTER], np.uint8)[
        character_classes()
    ]
    codepoints = np.flatnonzero(table >= DIGIT)
    is_assigned = pc.utf8_is_printable(
        pa.array(map(chr, codepoints.tolist()))
    ).to_numpy(zero_copy_only=False)
    table[codepoints[~is_assigned]] = OTHER
    return table


def _split_by_regex(
    pattern: regex.Pattern, chunk: Chunk
) -> tuple[pa.Array, np.ndarray]:
    words = [
        [match[0] for match in pattern.finditer(text.decode()) if match[0]]
        for text in chunk.texts
    ]
    return pa.array(chain.from_iterable(words), pa.binary()), np.array(
        [len(text_words) for text_words in words]
    )


def _split_by_classes(table: np.ndarray, chunk: Chunk) -> tuple[pa.Array, np.ndarray]:
    data, classes = chunk.data, chunk.classes(table)
    is_start = np.append(False, classes[1:] != classes[:-1])

    # Split off the last whitespace character before a word. If it is a plain space, attach it to the word.
    last_spaces = np.flatnonzero(is_start[1:] & (classes[:-1] == SPACE))
    is_start[last_spaces + 1] = data[last_spaces] != ord(" ")
    is_continuation = chunk.continuations()
    while (is_mid_char := is_continuation[last_spaces]).any():
        last_spaces = last_spaces - is_mid_char
    is_start[last_spaces] = True

    apostrophes = np.flatnonzero(is_start & (data == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

    is_start[chunk.offsets[:-1]] = True
    in_text = np.ones(len(data), bool)
    in_text[chunk.offsets - 1] = False
    word_offsets = np.flatnonzero(np.append(is_start[in_text], True)).astype(np.int32)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data[in_text])]
    counts = np.diff(
        np.searchsorted(word_offsets, chunk.offsets - 1 - np.arange(len(chunk.offsets)))
    )
    return pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers), counts
