"""Vectorised byte-pair encoding (BPE) over a batch of words.

All words are stored in one linked list of tokens. An inverted index maps each merge to the positions of its token
pair. Merges are applied in rank order; each one merges all of its occurrences in a single step and reindexes only
the neighbouring pairs. This is equivalent to repeatedly merging the lowest-ranked, leftmost pair of each word until
no mergeable pair remains.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbmark.llm.batches import sizes_to_offsets, concat_ranges

# Sentinels: the token that delimits words, and the rank of a pair that cannot be merged.
_BOUNDARY = -1
_NO_MERGE_RANK = np.iinfo(np.int32).max


class Vocabulary:
    """Byte-level BPE vocabulary. A token's rank is both its id and the priority of the merge that produces it."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if missing := [value for value in range(256) if bytes([value]) not in ranks]:
            raise ValueError(
                f"a byte-level vocabulary needs a token for every byte, but {len(missing)} have none"
            )
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._pair_ranks = np.array(
            [*merges, (np.iinfo(np.int64).max, _NO_MERGE_RANK)]
        ).T.copy()

    @classmethod
    def from_lines(cls, lines: Iterable[str]) -> Vocabulary:
        """Parse the lines of a rank file, each containing a Base64-encoded token and its rank."""
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(str.split, filter(str.strip, lines))
            }
        )

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of the token each pair merges into, or ``_NO_MERGE_RANK`` if there is none."""
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_MERGE_RANK
        )


class _PairIndex:
    """Inverted index from merge rank to pair positions. Stale entries are skipped on read."""

    def __init__(self, size: int):
        self.rank_at = np.full(size, _NO_MERGE_RANK, np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._pending: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._pending)

    def file(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self.rank_at[positions] = ranks
        order = np.flatnonzero(ranks != _NO_MERGE_RANK)
        if not len(order):
            return
        order = order[ranks[order].argsort()]
        positions, ranks = positions[order], ranks[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._pending, rank)
            self._positions[rank].append(positions[start:stop])

    def take_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self._pending)
        positions = np.concatenate(self._positions.pop(rank))
        return rank, np.sort(positions[self.rank_at[positions] == rank])


class _BpeMerger:
    """Applies BPE merges to a doubly linked list of tokens. Pairs are indexed by the position of their left token."""

    def __init__(self, tokens: np.ndarray, vocabulary: Vocabulary):
        self.tokens, self.vocabulary = tokens, vocabulary
        positions = np.arange(len(tokens), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.index = _PairIndex(len(tokens))
        self.index.file(positions[:-1], vocabulary.merge_ranks(tokens[:-1], tokens[1:]))

    def run(self) -> None:
        while self.index:
            rank, positions = self.index.take_lowest()
            if len(positions):
                self._merge(rank, positions)

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        heads = self._without_overlaps(positions)
        tails = self.after[heads]
        left_positions = self.before[heads]
        right_positions = self.after[tails]
        left_tokens = self.tokens[left_positions]
        merged = np.full(len(heads), rank)
        adjacent = np.flatnonzero(left_positions[1:] == tails[:-1]) + 1
        left_positions[adjacent], left_tokens[adjacent] = heads[adjacent - 1], rank
        left_ranks = self.vocabulary.merge_ranks(left_tokens, merged)
        right_ranks = self.vocabulary.merge_ranks(merged, self.tokens[right_positions])

        # In a hand-edited vocabulary, a merge can enable a lower-ranked one that must run before the remaining pairs.
        preempting = np.flatnonzero(np.minimum(left_ranks, right_ranks) < rank)
        batch = slice(preempting[0] + 1 if len(preempting) else None)
        heads = heads[batch]
        tails = tails[batch]
        right_positions = right_positions[batch]
        if len(preempting):
            deferred = positions[positions > tails[-1]]
            self.index.file(deferred, np.full(len(deferred), rank))

        self.tokens[heads], self.tokens[tails] = rank, _BOUNDARY
        self.after[heads], self.before[right_positions] = right_positions, heads
        self.index.rank_at[tails] = _NO_MERGE_RANK
        self.index.file(heads, right_ranks[batch])
        self.index.file(left_positions[batch], left_ranks[batch])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other position in each run of overlapping pairs (as in 'aaaa'), starting from the left."""
        overlapping = self.after[positions[:-1]] == positions[1:]
        if not overlapping.any():
            return positions
        indices = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlapping), 0, indices)
        )
        return positions[(indices - run_start) % 2 == 0]


def encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each byte string as token ids. Words already in the vocabulary map directly to their id, skipping BPE."""
    word_ids = pc.index_in(words, vocabulary.tokens).fill_null(_BOUNDARY).to_numpy()
    needs_bpe = word_ids == _BOUNDARY
    sizes = np.where(needs_bpe, pc.binary_length(words).to_numpy(), 1)
    offsets = 1 + sizes_to_offsets(sizes + 1)
    tokens = np.full(offsets[-1], _BOUNDARY, np.int32)
    tokens[offsets[:-1]] = word_ids
    word_bytes = np.frombuffer(
        b"".join(words.filter(needs_bpe).to_numpy(zero_copy_only=False)), np.uint8
    )
    tokens[concat_ranges(offsets[:-1][needs_bpe], sizes[needs_bpe])] = (
        vocabulary.byte_ids[word_bytes]
    )
    _BpeMerger(tokens, vocabulary).run()
    token_positions = np.flatnonzero(tokens != _BOUNDARY)
    return pa.ListArray.from_arrays(
        np.searchsorted(token_positions, offsets).astype(np.int32),
        tokens[token_positions],
    )
