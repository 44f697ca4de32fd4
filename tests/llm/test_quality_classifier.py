"""Test the quality classifier on held-out documents and its components on small inputs."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from ebbmark.llm import queries
from ebbmark.llm.network import fit_network, fit_temperature
from ebbmark.llm.quality_classifier import fit_quality_model, score_quality
from ebbmark.llm.random_indexing import (
    fit_word_vectors,
    pool_word_vectors,
    word_classes,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    write_data_folder,
    generate_prose,
    with_extra_columns,
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_predicts_held_out_labels_without_leakage(
    spark, corpus, corpus_quality, tmp_path
):
    actual = collect_by_id(queries.quality_classifier(spark, corpus))
    assert all(
        (row.held_out, row.predicted) == (is_held_out(key), row.score >= 0.5)
        for key, row in actual.items()
    )
    assert (
        np.mean(
            [
                actual[key].predicted == label
                for key, label in corpus_quality.items()
                if is_held_out(key)
            ]
        )
        > 0.97
    )

    flipped_labels = labels(
        spark,
        [(key, label ^ is_held_out(key)) for key, label in corpus_quality.items()],
    )
    flipped_corpus = write_data_folder(
        tmp_path,
        documents=queries.read_table(spark, corpus, "documents"),
        labels=flipped_labels,
    )
    scores = [
        row.score
        for row in collect_by_id(
            queries.quality_classifier(spark, flipped_corpus)
        ).values()
    ]
    assert scores == pytest.approx([row.score for row in actual.values()], abs=1e-4)


def test_words_with_same_context_have_similar_vectors():
    texts = [
        "the cat sleeps",
        "the dog sleeps",
        "a cat eats",
        "a dog eats",
        "we must hurry",
    ]
    vectors = fit_word_vectors(documents(texts), rows=4096, dimensions=256)
    cat, dog, must = pool_word_vectors(
        pa.array(["cat", "dog", "must"]), vectors, word_classes()
    )[:, : vectors.shape[1]]
    assert cat @ dog > 0.7 > cat @ must


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(2000, 2))
    xor_labels = (points.prod(axis=1) < 0).astype(int)
    network = fit_network(points[:1500], xor_labels[:1500])
    assert (
        np.mean((network.probabilities(points[1500:]) >= 0.5) == xor_labels[1500:])
        > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    outcomes = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, outcomes) == pytest.approx(3, rel=0.05)


def test_handles_edge_case_documents_and_invalid_labels(spark):
    # The last 40 texts are deliberately corrupted to serve as low-quality examples.
    texts = [generate_prose(seed, 50) for seed in range(40)] + [
        generate_prose(seed, 50).replace(" ", "!! ") for seed in range(40, 80)
    ]
    label_rows = [(key, int(key < 40)) for key in range(80)] + [
        (None, 1),
        (3, None),
        (4, 7),
        (5, 1),
        (999, 0),
    ]
    model = fit_quality_model(
        documents([*texts, *EDGE_CASE_TEXTS]), labels(spark, label_rows), max_rows=70
    )
    unseen_texts = [
        generate_prose(100, 50),
        generate_prose(100, 50),
        generate_prose(101, 50).replace(" ", "!! "),
        *EDGE_CASE_TEXTS,
    ]
    rows = score_quality(
        with_extra_columns(
            documents(unseen_texts, doc_id=[None] * len(unseen_texts)), "score", "label"
        ),
        model,
    ).collect()
    assert (
        rows[0].score == pytest.approx(rows[1].score)
        and rows[1].score > 0.5 > rows[2].score
    )
    assert rows[3].score == pytest.approx(rows[4].score)
    assert all(0 <= row.score <= 1 and row.label == "extra" for row in rows)


def test_empty_training_set_predicts_score_of_one_half(spark):
    model = fit_quality_model(documents([]), labels(spark, []))
    assert score_quality(documents([]), model).collect() == []
    assert score_quality(documents(["some text"]), model).first().score == 0.5
