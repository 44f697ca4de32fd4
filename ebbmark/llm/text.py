"""Pack texts into a single byte array for vectorised character classification and word splitting with NumPy."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from ebbmark.llm.batches import sizes_to_offsets, slice_by_size
from ebbmark.llm.hashing import span_hashes

# Character classes. Values >= MARK are word characters, and values >= LETTER are letters.
SPACE, OTHER, MARK, DIGIT, LETTER, CAPITAL = range(6)

_CLASS_PATTERNS = {
    SPACE: r"\s+",
    MARK: r"\p{M}+",
    DIGIT: r"\p{N}+",
    LETTER: r"\p{L}+",
    CAPITAL: r"[\p{Lu}\p{Lt}]+",
}

# Small enough for a chunk's working arrays to fit in the CPU cache.
_CHUNK_BYTES = 1 << 17


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table from code point to character class."""
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    table = np.full(len(characters), OTHER, np.uint8)
    for char_class, pattern in _CLASS_PATTERNS.items():
        for match in regex.finditer(pattern, characters):
            table[match.start() : match.end()] = char_class
    return table


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class Chunk:
    """Complete UTF-8 ``texts`` packed into ``data``, each between two newlines. Text i starts at ``offsets[i]``."""

    def __init__(self, texts: list[bytes]):
        self.texts = texts
        self.data = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
        self.offsets = 1 + sizes_to_offsets([len(text) + 1 for text in texts])

    def classes(self, table: np.ndarray) -> np.ndarray:
        """Map each byte to the class of the character it belongs to."""
        classes = table.take(self.data)
        non_ascii = np.flatnonzero(self.data >= 0x80)
        codepoints = code_points(self.data[non_ascii].tobytes().decode())
        classes[non_ascii] = np.repeat(
            table[codepoints], 2 + (codepoints >= 0x800) + (codepoints >= 0x10000)
        )
        return classes

    def blanks(self) -> np.ndarray:
        """Return a boolean mask of ASCII whitespace bytes."""
        return (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))

    def continuations(self) -> np.ndarray:
        """Return a boolean mask of UTF-8 continuation bytes."""
        return (self.data & 0xC0) == 0x80


class Tokens:
    """Token spans: runs of equal, non-zero ``kinds`` (one per byte). The tokens of text i start at ``offsets[i]``."""

    def __init__(self, chunk: Chunk, kinds: np.ndarray):
        boundaries = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
        token_runs = np.flatnonzero(kinds[boundaries])
        self.starts = boundaries[token_runs]
        self.ends = boundaries[token_runs + 1]
        self.offsets = np.searchsorted(self.starts, chunk.offsets)
        self.hashes = span_hashes(chunk.data, self.starts, self.ends)

    def by_text(self) -> Iterator[tuple[int, int]]:
        """Iterate over the half-open token index range of each text."""
        return zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist())


def iter_chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[Chunk]:
    """Split a column of non-null texts into chunks, preserving order."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return (
        Chunk(encoded[part])
        for part in slice_by_size([len(text) + 1 for text in encoded], _CHUNK_BYTES)
    )
