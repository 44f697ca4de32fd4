"""Vectorized 64-bit hashing of byte spans and sliding windows. Hashes are deterministic across machines."""

from __future__ import annotations

import numpy as np

from ebbmark.llm.batches import sizes_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function so that every output bit depends on every input bit."""
    bits = values.astype(np.uint64)
    bits += _GOLDEN_GAMMA
    bits ^= bits >> 30
    bits *= _MIX_MULTIPLIER_1
    bits ^= bits >> 27
    bits *= _MIX_MULTIPLIER_2
    bits ^= bits >> 31
    return bits


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every offset of a byte array, zero-padding the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span ``data[start:end]``."""
    sizes = ends - starts
    block_counts = (sizes + 7) >> 3
    block_offsets = 8 * concat_ranges(np.zeros_like(starts), block_counts)
    remaining = (np.repeat(sizes, block_counts) - block_offsets).view(np.uint64)
    blocks = sliding_uint64(data)[np.repeat(starts, block_counts) + block_offsets] << (
        64 - 8 * np.minimum(remaining, 8)
    )
    prefix_sums = np.zeros(len(blocks) + 1, np.uint64)
    np.cumsum(mixed(blocks + remaining * _GOLDEN_GAMMA), out=prefix_sums[1:])
    return np.diff(prefix_sums[sizes_to_offsets(block_counts)])


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each run ``hashes[start:end]``, at a cost independent of run length."""
    powers = np.cumprod(np.full(len(hashes), _MIX_MULTIPLIER_2))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    # Scale every run to the same starting power so that its hash is position-independent.
    scale = np.uint64(pow(int(_MIX_MULTIPLIER_2), -len(hashes), 2**64))
    return mixed(
        (prefix_sums[ends] - prefix_sums[starts]) * powers[::-1][starts] * scale
    )


def window_hashes(hashes: np.ndarray, width: int, hash_span: int = 1) -> np.ndarray:
    """Hash each sliding window of ``width`` items by repeated doubling. Each input hash covers ``hash_span`` items."""
    while hash_span < width:
        step = min(hash_span, width - hash_span)
        hashes = (
            hashes[:-step] * np.uint64(pow(int(_MIX_MULTIPLIER_1), hash_span, 2**64))
            + hashes[step:]
        )
        hash_span += step
    return mixed(hashes)
