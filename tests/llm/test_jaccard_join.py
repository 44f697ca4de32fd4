"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat_ws, lit

from ebbmark.llm import queries
from ebbmark.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    similarity_classes,
)
from ebbmark.llm.ngram_sets import is_close_to_pivot, pairwise_jaccard
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_words,
    collect_doc_ids,
    generate_prose,
    with_extra_columns,
)


def brute_force_similar_pairs(
    texts: dict, threshold: float = 0.8
) -> dict[tuple[int, int], float]:
    words = {
        doc_id: (text or "").lower().encode().split() for doc_id, text in texts.items()
    }
    ngrams = {
        key: {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))}
        for key, w in sorted(words.items())
        if w
    }
    overlaps = ((a, b, len(ngrams[a] & ngrams[b])) for a, b in combinations(ngrams, 2))
    similarities = {
        (a, b): shared / (len(ngrams[a]) + len(ngrams[b]) - shared)
        for a, b, shared in overlaps
        if shared
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }


def expected_classes(texts: dict) -> dict[int, tuple]:
    links = brute_force_similar_pairs(texts)
    classes = {doc_id: doc_id for doc_id in texts}
    while unmerged_pairs := [(a, b) for a, b in links if classes[a] != classes[b]]:
        for a, b in unmerged_pairs:
            classes[a] = classes[b] = min(classes[a], classes[b])
    return {
        doc_id: (doc_id, classes[doc_id], sum(doc_id in pair for pair in links))
        for doc_id in texts
    }


def as_tuples(classes_df) -> dict[int, tuple]:
    return {doc_id: tuple(row) for doc_id, row in collect_by_id(classes_df).items()}


@pytest.mark.parametrize(
    "threshold, recall", [(0.5, 0.99), (0.8, 0.9999), (0.95, 0.9), (1.0, 0.99)]
)
def test_banding_uses_fewest_bands_that_reach_target_recall(threshold, recall):
    bands, rows = SimilarityConfig(threshold=threshold, recall=recall).banding()
    assert bands * rows <= SimilarityConfig.max_hashes
    assert (
        1 - (1 - threshold**rows) ** bands
        >= recall
        > 1 - (1 - threshold**rows) ** (bands - 1)
    )


def test_banding_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        SimilarityConfig(threshold=0.01, max_hashes=8).banding()


def test_sample_classes_and_link_counts_match_brute_force(spark, corpus, corpus_texts):
    assert as_tuples(queries.jaccard_join(spark, corpus)) == expected_classes(
        corpus_texts
    )


def test_tiling_skewed_groups_does_not_drop_or_duplicate_links():
    base = generate_prose(1, 120)
    chain_base = generate_prose(2, 100)
    near_duplicates = [replace_words(base, i, i * 7 % 120) for i in range(60)] + [
        replace_words(base, i) for i in range(60, 90)
    ]
    edit_chain = [
        replace_words(chain_base, *range(0, 10 * step, 10)) for step in range(8)
    ]
    texts = dict(
        enumerate(
            [
                *near_duplicates,
                *[base] * 40,
                *edit_chain,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                replace_words(EDGE_CASE_TEXTS[-1], 59_990),
            ]
        )
    )
    classes_df = similarity_classes(
        documents(texts), SimilarityConfig(block_texts=8, block_ngrams=50_000)
    )
    assert as_tuples(classes_df) == expected_classes(texts)


def test_counts_links_in_large_near_duplicate_cluster_without_enumerating_pairs(spark):
    text = concat_ws(" ", lit(generate_prose(7, 40)), "id", lit(generate_prose(8, 80)))
    classes_df = similarity_classes(
        spark.range(40_000).select(col("id").alias("doc_id"), text.alias("text"))
    )
    assert classes_df.groupBy("class_id", "n_links").count().collect() == [
        (0, 39_999, 40_000)
    ]


@given(
    st.lists(st.sets(st.integers(0, 44), max_size=6), min_size=2, max_size=6),
    st.sampled_from([0.5, 0.8, 0.9]),
)
def test_sets_close_to_pivot_meet_pairwise_threshold(changes, threshold):
    pivot = np.arange(40)
    sets = [np.setxor1d(pivot, np.array(list(change), int)) for change in changes]
    assert (
        pairwise_jaccard(
            [pivot, *(s for s in sets if is_close_to_pivot(s, pivot, threshold))]
        ).min()
        >= threshold
    )


def test_threshold_is_inclusive_and_exact_duplicates_are_not_expanded():
    base = generate_prose(3, 49)
    texts = {
        5: base,
        6: replace_words(base, 20),
        7: base.upper(),
        8: replace_words(base, 0, 30),
        9: generate_prose(4, 49),
    }
    pairs, members = find_similar_pairs(documents(texts))
    assert [tuple(row) for row in pairs.collect()] == [(5, 6, 0.8)]
    assert dict(members.collect()) == {5: 5, 6: 6, 7: 5, 8: 8, 9: 9}


def test_classes_count_duplicate_ids_once_and_exclude_null_ids():
    text_a, text_b = sorted([generate_prose(5, 60), generate_prose(6, 60)])
    docs = documents(
        [text_a, text_a, text_b, text_a, text_a, text_b], doc_id=[1, 1, 1, 2, None, 3]
    )
    docs = with_extra_columns(docs, "class_id", "row", "sketch")
    assert as_tuples(similarity_classes(docs)) == {
        1: (1, 1, 1),
        2: (2, 1, 1),
        3: (3, 3, 0),
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_doc_ids(deduplicated_df) == [1, 1, 1, 3, None]


def test_empty_input_returns_no_classes():
    assert similarity_classes(documents([])).collect() == []
