"""Test language identification on held-out documents and on synthetic languages in several scripts."""

import zlib

import numpy as np
import pytest

from ebbmark.llm import queries
from ebbmark.llm.language_id import fit_language_model, identify_languages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_prose,
    with_extra_columns,
)

LANGUAGES = {
    "plain": SYLLABLES,
    "mirrored": [syllable[::-1] for syllable in SYLLABLES],
    "cyrillic": "ба ке ли мо ну ра се ти".split(),
    "kana": list("かきくけこさしすせそ"),
}


@pytest.fixture(scope="module")
def model():
    languages = ["plain"] * 300 + list(LANGUAGES) * 20
    texts = [
        generate_prose(seed, 60, LANGUAGES[language])
        for seed, language in enumerate(languages)
    ]
    docs = documents(
        [*texts, None, "123", generate_prose(1, 60)],
        lang=[*languages, "void", "digits", None],
    )
    return fit_language_model(
        with_extra_columns(docs, "label", "count"), max_rows=100, landmarks=32
    )


def test_predicts_language_of_held_out_documents(spark, corpus):
    actual = collect_by_id(queries.language_id(spark, corpus))
    expected = collect_by_id(queries.read_table(spark, corpus, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in actual.items()
    )
    assert (
        np.mean(
            [
                row.lang_pred == expected[doc_id].lang
                for doc_id, row in actual.items()
                if row.held_out
            ]
        )
        > 0.97
    )


def test_samples_rare_languages_and_distinguishes_languages_sharing_an_alphabet(model):
    assert model.languages == tuple(sorted(LANGUAGES))
    texts = [
        generate_prose(500, 40, syllables).upper() for syllables in LANGUAGES.values()
    ]
    assert [
        row.lang_pred for row in identify_languages(documents(texts), model).collect()
    ] == list(LANGUAGES)


def test_long_text_is_not_truncated(model):
    text = "1234 " * 50_000 + generate_prose(501, 40, LANGUAGES["cyrillic"])
    assert identify_languages(documents([text]), model).first().lang_pred == "cyrillic"


def test_texts_without_letters_are_undetermined(model):
    docs = with_extra_columns(
        documents(EDGE_CASE_TEXTS * 2, doc_id=[None] * 2 * len(EDGE_CASE_TEXTS)),
        "score",
        "verdict",
        "row",
    )
    rows = identify_languages(docs, model).collect()
    assert [row.lang_pred == "und" for row in rows] == [
        not any(map(str.isalpha, text or "")) for text in EDGE_CASE_TEXTS * 2
    ]
    assert all(
        0 <= row.score <= 1 and row.verdict == row.row == "extra" for row in rows
    )


def test_breaks_ties_alphabetically():
    docs = documents(["same words"] * 2, lang=["b", "a"])
    assert {
        (row.lang_pred, row.score)
        for row in identify_languages(docs, fit_language_model(docs)).collect()
    } == {("a", 0.5)}


def test_empty_training_set_predicts_undetermined():
    model = fit_language_model(documents([]))
    assert identify_languages(documents([]), model).collect() == []
    assert identify_languages(documents(["some text"]), model).select(
        "lang_pred", "score"
    ).first() == ("und", 0.0)
