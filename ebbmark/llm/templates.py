"""Normalise texts into token templates, replacing numbers, units and names with typed placeholders.

"Alice walks 3 km" and "Bob Smith walks 12.5 miles" both become ``NAME walks NUMBER UNIT``. Punctuation and
whitespace act only as delimiters. A name is a run of capitalised words that are not common sentence starters.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbmark.llm.hashing import mixed
from ebbmark.llm.text import CAPITAL, DIGIT, MARK, Chunk, Tokens

WORD, NUMBER, UNIT, NAME, _OPENER = range(5)

# Numbers written as words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""

# Units of length, mass, volume, time, money and other quantities. Only recognised directly after a number.
_UNITS = """
    mm cm m km ft yd mi millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot
    feet yard mile acre hectare mg g kg lb oz milligram gram kilogram kilo ton tonne pound ounce ml l milliliter
    millilitre liter litre gallon pint quart cup ms sec min h hr second minute hour day week month year decade cent
    dollar euro yen rupee peso usd eur gbp percent degree mph kph watt kw kwh volt joule calorie newton hz kb mb gb
"""

# Words that are capitalised because they start a sentence. They are kept as template text, not treated as names.
_SENTENCE_STARTERS = """
    a after all although an and answer are as assume at because before both but by calculate can compute consider
    determine did do does during each estimate every explain find for from given how however i if in is it let now of
    on or question show since so solve suppose that the then there these they this those to was we what when where
    which while who why with write you
"""


class Tokenization(NamedTuple):
    """Per-token arrays for a chunk: match ``key``, token ``kind``, hashed ``value`` and ``size`` in bytes.

    The tokens of text i start at ``offsets[i]``.
    """

    key: np.ndarray
    kind: np.ndarray
    value: np.ndarray
    size: np.ndarray
    offsets: np.ndarray


class Canonicaliser:
    """Converts chunks of texts to canonical tokens, using a lookup table from code point to character class."""

    def __init__(self, classes: np.ndarray):
        self._classes = classes
        units = [form for unit in _UNITS.split() for form in (unit, f"{unit}s")]
        lexicon = dict.fromkeys(units, UNIT) | dict.fromkeys(
            _SENTENCE_STARTERS.split(), _OPENER
        )
        lexicon |= dict.fromkeys(_NUMBER_WORDS.split(), NUMBER)
        chunk = Chunk([word.encode() for word in lexicon])
        hashes = Tokens(chunk, ~chunk.blanks()).hashes
        order = np.argsort(hashes)
        self._listed = hashes[order]
        self._listed_kinds = np.array(list(lexicon.values()), np.int8)[order]

    def readings(self, chunk: Chunk) -> tuple[Tokenization, Tokenization]:
        """Return template and plain-word tokens. Only the latter are case-insensitive, as names rely on capitals."""
        classes = chunk.classes(self._classes)
        digits = classes == DIGIT
        digits[1:-1] |= (
            digits[:-2]
            & digits[2:]
            & ((chunk.data[1:-1] == ord(".")) | (chunk.data[1:-1] == ord(",")))
        )
        words = Tokens(
            _lowercase_chunk(chunk),
            ((classes >= MARK) | digits).view(np.uint8) + digits,
        )
        kinds = self._kinds(words, classes[words.starts])
        sizes = words.ends - words.starts

        # Merge multi-word spans such as "Mary Ann" and "two hundred" into one placeholder each.
        extends_span = (
            (kinds[1:] == kinds[:-1])
            & (kinds[1:] != WORD)
            & (words.starts[1:] == words.ends[:-1] + 1)
        )
        merged = np.flatnonzero(extends_span) + 1
        merged = merged[
            np.isin(chunk.data[words.starts[merged] - 1], list(b" -"))
            & ~digits[words.starts[merged]]
        ]
        starts = np.delete(np.arange(len(kinds)), merged)
        values = np.add.reduceat(words.hashes, starts)
        span_kinds = kinds[starts]
        keys = np.where(
            span_kinds == WORD, values, mixed(np.arange(NAME + 1)).take(span_kinds)
        )
        template = Tokenization(
            keys,
            span_kinds,
            values,
            sizes[starts],
            np.searchsorted(starts, words.offsets),
        )
        return template, Tokenization(
            ~words.hashes, np.zeros_like(kinds), words.hashes, sizes, words.offsets
        )

    def _kinds(self, words: Tokens, first_char_classes: np.ndarray) -> np.ndarray:
        indices = np.minimum(
            np.searchsorted(self._listed, words.hashes), len(self._listed) - 1
        )
        lexicon_kinds = np.where(
            self._listed[indices] == words.hashes, self._listed_kinds[indices], WORD
        )
        kinds = np.where(
            (first_char_classes == CAPITAL) & (lexicon_kinds != _OPENER), NAME, WORD
        ).astype(np.int8)
        kinds[(first_char_classes == DIGIT) | (lexicon_kinds == NUMBER)] = NUMBER
        after_number = np.append(False, kinds == NUMBER)
        after_number[words.offsets] = False
        kinds[after_number[:-1] & (lexicon_kinds == UNIT)] = UNIT
        return kinds


def _lowercase_chunk(chunk: Chunk) -> Chunk:
    """Lowercase a chunk, skipping the few characters whose UTF-8 length would change, to preserve byte offsets."""
    lower_texts = (
        pc.utf8_lower(pa.array(chunk.texts, pa.large_string()))
        .cast(pa.large_binary())
        .to_pylist()
    )
    lower_chunk = Chunk(lower_texts)
    if np.array_equal(lower_chunk.continuations(), chunk.continuations()):
        return lower_chunk
    characters = set(chunk.data.tobytes().decode())
    table = {
        ord(char): char.lower()
        for char in characters
        if len(char.lower().encode()) == len(char.encode())
    }
    return Chunk([text.decode().translate(table).encode() for text in chunk.texts])
