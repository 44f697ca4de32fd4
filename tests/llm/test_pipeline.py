"""Test the corpus pipeline end to end and check its query plans."""

import re

import pytest

import corpus_pipeline
from ebbmark.llm import bpe, queries
from ebbmark.llm.secret_scan import MASK
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    benchmark,
    documents,
    replace_words,
    write_data_folder,
    generate_prose,
    with_extra_columns,
)


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    item = generate_prose(500, 30)
    clean_texts = [generate_prose(seed, 120) for seed in range(40)]
    # The password and the corrupted text are synthetic test data.
    secret_template = generate_prose(501, 120) + " password={} here"
    rejected_texts = [
        clean_texts[0],
        replace_words(clean_texts[1], 60),
        generate_prose(502, 120).replace(" ", "$$$ "),
        f"{generate_prose(503, 90)} {item}",
    ]
    texts = [
        *clean_texts,
        secret_template.format("7be04c91d2aa36f58e"),
        *rejected_texts,
        *EDGE_CASE_TEXTS,
        clean_texts[2],
        generate_prose(504, 120),
    ]
    docs = with_extra_columns(
        documents(texts, doc_id=[*range(len(texts) - 2), 2, None]),
        "kept",
        "row",
        "n_tokens",
    )
    result_df = corpus_pipeline.run(
        spark, write_data_folder(tmp_path, documents=docs, benchmark=benchmark([item]))
    )

    rows = bpe.decode(result_df, queries.load_multilingual_vocabulary()).collect()
    expected = [
        *clean_texts,
        secret_template.format(MASK),
        EDGE_CASE_TEXTS[5],
        EDGE_CASE_TEXTS[-1],
        *texts[-2:],
    ]
    assert sorted(row.decoded.decode() for row in rows) == sorted(expected)
    for row in rows:
        assert (row.n_chars, row.n_tokens, row.kept) == (
            len(row.decoded.decode()),
            len(row.token_ids),
            "extra",
        )


def test_stages_preserve_document_schema_on_empty_input(spark, tmp_path):
    docs = documents([])
    folder = write_data_folder(tmp_path, benchmark=benchmark([]))
    results = [stage(spark, docs, folder) for _, stage in corpus_pipeline.STAGES]
    assert all(result.isEmpty() for result in results)
    assert all(result.dtypes == docs.dtypes for result in results[:-1])


@pytest.mark.parametrize("query", [queries.secret_scan, queries.license_scan])
def test_scans_run_in_jvm_without_shuffle(spark, corpus, query, capsys):
    query(spark, corpus).explain()
    assert not re.search("Python|Arrow|Exchange|UDF", capsys.readouterr().out)
