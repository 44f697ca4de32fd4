"""Test repeated substring removal and grouping against a brute-force sliding-window reference."""

import hashlib
import re
from collections import Counter
from os.path import commonprefix
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ebbmark.llm import queries
from ebbmark.llm.interval_tree import maximal_repeats
from ebbmark.llm.repeats import remove_repeats, repeat_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_words,
    generate_prose,
    with_extra_columns,
)


def brute_force_remove_repeats(texts: dict, min_length: int) -> dict[int, tuple]:
    """Return each document's byte count, removed spans and retained bytes, keyed by document ID."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removal_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"x+", removal_mask)],
            kept_bytes,
        )
    return results


def outcome(df) -> dict[int, tuple]:
    return {
        doc_id: (row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for doc_id, row in collect_by_id(df).items()
    }


@given(
    st.lists(
        st.tuples(*[st.text("ab", max_size=5).map(str.encode)] * 2),
        min_size=1,
        max_size=9,
    ),
    st.integers(0, 6),
)
def test_interval_tree_returns_each_maximal_repeat_once_with_all_occurrences(
    entries, min_length
):
    suffixes, left_contexts = map(list, zip(*sorted(entries)))
    max_extents = {}
    for suffix, left_context in entries:
        for left in range(len(left_context) + 1):
            for right in range(len(suffix) + 1):
                matches = (
                    s.startswith(suffix[:right]) and p.startswith(left_context[:left])
                    for s, p in sorted(entries)
                )
                members = tuple(
                    index for index, is_match in enumerate(matches) if is_match
                )
                max_extents[members] = max(
                    max_extents.get(members, (0, 0)), (left, right)
                )
    expected = [
        (*extent, list(group))
        for group, extent in max_extents.items()
        if group[1:] and sum(extent) >= min_length
    ]
    actual = maximal_repeats(suffixes, left_contexts, min_length)
    assert sorted(
        (left, right, sorted(members)) for left, right, members in actual
    ) == sorted(expected)


def test_suffix_array_dedup_matches_brute_force_on_sample_corpus(
    spark, corpus, corpus_texts
):
    expected = {
        doc_id: (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, spans, kept_bytes) in brute_force_remove_repeats(
            corpus_texts, 100
        ).items()
    }
    assert {
        doc_id: tuple(row)
        for doc_id, row in collect_by_id(
            queries.suffix_array_dedup(spark, corpus)
        ).items()
    } == expected


def test_remove_repeats_handles_edge_cases_and_min_length_boundary():
    passage = generate_prose(1, 40)
    multibyte = "é" * 30
    boundary_texts = [
        f"<{passage[:size]}>" if size % 2 else f"[{passage[:size]}]"
        for size in (98, 99, 100, 101, 102)
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *boundary_texts,
                multibyte,
                multibyte,
                multibyte * 3,
                EDGE_CASE_TEXTS[-1],
                replace_words(passage, 20),
            ]
        )
    )
    assert outcome(
        remove_repeats(with_extra_columns(documents(texts), "bytes", "kept"))
    ) == brute_force_remove_repeats(texts, 100)


@pytest.mark.parametrize("length, crowd", [(12, 1000), (20, 3)])
def test_splitting_skewed_seeds_preserves_results(length, crowd):
    rng = Random(length)

    def generate_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randint(0, 60)))

    texts = {
        doc_id: f"{generate_noise()}a line that most documents hold{generate_noise()}"
        for doc_id in rng.sample(range(-99, 99), 80)
    }
    assert outcome(
        remove_repeats(documents(texts), length, crowd)
    ) == brute_force_remove_repeats(texts, length)


def test_repeat_group_lists_all_occurrences_of_full_passage():
    long = generate_prose(2, 400)
    short = generate_prose(3, 30)
    texts = {
        1: f"1{long}1",
        2: f"22{short}2{long}2",
        3: long,
        4: f"4{short}45{short}5",
        5: generate_prose(4, 100),
    }
    groups_df = repeat_groups(documents(texts)).select(
        "first_doc_id", "length", "n_occurrences", "doc_id", "start"
    )
    assert sorted(map(tuple, groups_df.collect())) == [
        *(
            (1, len(long), 3, *occurrence)
            for occurrence in [(1, 1), (2, len(short) + 3), (3, 0)]
        ),
        *(
            (2, len(short), 3, *occurrence)
            for occurrence in [(2, 2), (4, 1), (4, len(short) + 3)]
        ),
    ]


def collect_repeat_groups(df) -> set[tuple]:
    """Validate each group's count and first occurrence, then return the groups as (length, occurrences) pairs."""
    groups = {}
    for row in df.collect():
        group_key = row.length, row.n_occurrences, (row.first_doc_id, row.first_start)
        groups.setdefault(group_key, []).append((row.doc_id, row.start))
    assert all(
        (count, first) == (len(occurrences), min(occurrences))
        for (_, count, first), occurrences in groups.items()
    )
    return {
        (length, frozenset(occurrences))
        for (length, _, _), occurrences in groups.items()
    }


def find_occurrences(texts: dict, passage: str) -> frozenset:
    return frozenset(
        (doc_id, match.start())
        for doc_id, text in texts.items()
        for match in re.finditer(f"(?={passage})", text)
    )


def extend_to_maximal_repeat(texts: dict, passage: str) -> tuple:
    """Return the length and occurrences of the passage's longest extension with the same occurrence count."""
    occurrences = find_occurrences(texts, passage)
    left = len(
        commonprefix([texts[doc_id][:start][::-1] for doc_id, start in occurrences])
    )
    right = len(commonprefix([texts[doc_id][start:] for doc_id, start in occurrences]))
    return left + right, frozenset(
        (doc_id, start - left) for doc_id, start in occurrences
    )


def test_more_frequent_substring_forms_nested_group():
    prefix = generate_prose(6, 40)
    core = generate_prose(7, 900)
    suffix = generate_prose(8, 40)
    passage = prefix + core + suffix
    groups_df = repeat_groups(
        documents({1: f"1{passage}1", 2: f"22{passage}2", 3: f"3{core}3"})
    )
    assert collect_repeat_groups(groups_df) == {
        (len(passage), frozenset({(1, 1), (2, 2)})),
        (len(core), frozenset({(1, 1 + len(prefix)), (2, 2 + len(prefix)), (3, 1)})),
    }


def test_long_duplicates_form_one_group_regardless_of_batch_offset():
    text = generate_prose(9, 20_000)
    groups_df = repeat_groups(documents([text] * 3).coalesce(1))
    assert collect_repeat_groups(groups_df) == {
        (len(text), frozenset({(0, 0), (1, 0), (2, 0)}))
    }


@pytest.mark.parametrize("crowd", [1000, 3])
def test_groups_are_maximal_complete_and_cover_all_repeated_windows(crowd):
    rng, min_length = Random(crowd), 12
    lines = ["".join(rng.choices("abc", k=rng.randint(1, 70))) for _ in range(12)] + [
        "a" * 30,
        "ab" * 20,
    ]
    texts = {
        doc_id: "".join(rng.choices(lines, k=rng.randint(0, 6))) for doc_id in range(25)
    }
    groups = collect_repeat_groups(repeat_groups(documents(texts), min_length, crowd))
    for size, occurrences in groups:
        doc_id, start = min(occurrences)
        assert extend_to_maximal_repeat(texts, texts[doc_id][start : start + size]) == (
            size,
            occurrences,
        )
    window_counts = Counter(
        text[i : i + min_length]
        for text in texts.values()
        for i in range(len(text) - min_length + 1)
    )
    assert {
        extend_to_maximal_repeat(texts, window)
        for window, count in window_counts.items()
        if count > 1
    } <= groups


def test_deduplicates_doc_ids_and_drops_null_ids():
    text = generate_prose(5, 50)
    docs_df = documents([text, text, "~", text, text], doc_id=[1, 1, 1, None, 2])
    assert outcome(remove_repeats(docs_df)) == brute_force_remove_repeats(
        {1: text, 2: text}, 100
    )


def test_empty_input_returns_no_rows():
    assert remove_repeats(documents([])).collect() == []
    assert repeat_groups(documents([])).collect() == []
