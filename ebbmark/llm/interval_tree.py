"""Find maximal repeats using the longest common prefix (LCP) interval tree of an enhanced suffix array.

Based on Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004). The suffix
array here is sparse: suffixes start at anchors inside the repeats. The left-maximality check therefore compares the
preceding bytes for as long as they match, rather than just a single byte.
"""

from __future__ import annotations

from collections.abc import Iterator


def common_prefix(one: bytes, other: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    if one == other:
        return len(one)
    size = min(len(one), len(other))
    return (
        size
        - ((int.from_bytes(one[:size]) ^ int.from_bytes(other[:size])).bit_length() + 7)
        // 8
    )


def prefix_intervals(sorted_strings: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """Yield ``(lcp, start, end)`` for each maximal interval ``[start, end)`` sharing exactly ``lcp`` leading bytes.

    Scans the LCP array once with a stack of open intervals. Children are yielded before their parents.
    """
    stack: list[tuple[int, int]] = []
    for end, lcp in enumerate(
        [*map(common_prefix, sorted_strings, sorted_strings[1:]), -1], 1
    ):
        start = end - 1
        while stack and stack[-1][0] > lcp:
            interval_lcp, start = stack.pop()
            yield interval_lcp, start, end
        if not stack or stack[-1][0] < lcp:
            stack.append((lcp, start))


def maximal_repeats(
    suffixes: list[bytes], left_contexts: list[bytes], min_length: int
) -> Iterator[tuple[int, int, list[int]]]:
    """Yield ``(left_length, right_length, occurrences)`` for each maximal repeat of at least ``min_length`` bytes.

    A repeat is maximal if it cannot be extended without losing an occurrence. ``suffixes`` must be sorted, and
    ``left_contexts`` holds the bytes before each suffix, reversed. The repeat spans ``left_length`` bytes before the
    anchor and ``right_length`` bytes from it. ``occurrences`` lists the indices of all entries that contain it.
    """
    for right_length, start, end in prefix_intervals(suffixes):
        indices = sorted(range(start, end), key=left_contexts.__getitem__)
        for left_length, context_start, context_end in prefix_intervals(
            [left_contexts[i] for i in indices]
        ):
            if left_length + right_length >= min_length:
                occurrences = indices[context_start:context_end]
                # Occurrences that match further to the right were already emitted by a child interval.
                if (
                    common_prefix(
                        suffixes[min(occurrences)], suffixes[max(occurrences)]
                    )
                    == right_length
                ):
                    yield left_length, right_length, occurrences
