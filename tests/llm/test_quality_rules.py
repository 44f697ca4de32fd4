"""Test base counts against reference SQL, robust estimates against known distributions and filtering against labels."""

import numpy as np
import pyarrow as pa

from ebbmark.llm import queries
from ebbmark.llm.quality_rules import drop_low_quality, evaluate_quality
from ebbmark.llm.queries_sql import QUALITY_BASE_COUNTS
from ebbmark.llm.robust_covariance import fit_robust_covariance
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    run_duckdb_query,
    write_data_folder,
    collect_doc_ids,
    generate_prose,
    with_extra_columns,
)


def generate_tabular_text(seed: int) -> str:
    """Generate table-like test text by separating words with pipe characters."""
    return generate_prose(seed, 100 + seed % 97).replace(" ", " | ")


def test_base_counts_equal_reference_sql(spark, corpus_texts, tmp_path):
    multiline_text = "a b\n\n \n \na b\na b \nc\r\nc"
    docs = documents(
        [
            *list(corpus_texts.values())[:300],
            *EDGE_CASE_TEXTS[:-2],
            multiline_text,
            "a b c d e a b c d e f",
            "<#> " * 6,
        ]
    )
    result_df = queries.quality_rules(
        spark, write_data_folder(tmp_path, documents=docs)
    )
    assert_same_rows(
        result_df.drop("kept", "distance"), run_duckdb_query(docs, QUALITY_BASE_COUNTS)
    )


def test_keeps_clean_and_drops_low_quality_sample_documents(
    spark, corpus, corpus_quality
):
    actual = collect_by_id(queries.quality_rules(spark, corpus))
    outcomes = [
        (actual[key].kept, label)
        for key, label in corpus_quality.items()
        if not actual[key].base_failed
    ]
    assert np.mean([is_kept for is_kept, label in outcomes if label == 1]) > 0.99
    assert np.mean([is_kept for is_kept, label in outcomes if label == 0]) < 0.05
    assert not any(row.kept for row in actual.values() if row.base_failed)


def test_robust_covariance_tolerates_one_third_outliers(spark):
    rng = np.random.default_rng(1)
    scatter = np.array([[1.0, 0.8], [0.8, 1.0]])
    points = np.vstack(
        [
            rng.multivariate_normal([2, -1], scatter, 8000),
            rng.normal([9, -9], 0.3, (4000, 2)),
        ]
    )
    table = pa.table(
        {
            "group": ["mixed"] * len(points) + ["single"],
            "point": [*points.tolist(), [5.0, 5.0]],
        }
    )
    actual = collect_by_id(
        fit_robust_covariance(spark.createDataFrame(table), [0.01, 0.01], coverage=0.6),
        "group",
    )
    estimate = np.reshape(actual["mixed"].scatter, (2, 2))
    assert np.allclose(actual["mixed"].mean, [2, -1], atol=0.1)
    assert np.allclose(estimate / estimate[0, 0], scatter, atol=0.1)
    assert np.allclose(
        [*actual["single"].mean, *actual["single"].whitener], [5, 5, 100, 0, 0, 100]
    )


def test_fits_baseline_per_source_ignoring_duplicates():
    texts_by_source = {
        "tables": [generate_tabular_text(seed) for seed in range(300)],
        "books": [generate_prose(seed, 100 + seed % 97) for seed in range(300, 1000)]
        + [generate_tabular_text(1)] * 1500,
        "tiny": [generate_tabular_text(2)],
        None: [generate_prose(1000, 100)],
    }
    texts = [text for group in texts_by_source.values() for text in group]
    docs = documents(
        texts,
        source=[source for source, group in texts_by_source.items() for _ in group],
    )
    assert collect_doc_ids(evaluate_quality(docs).where("kept")) == [
        *range(1000),
        len(texts) - 1,
    ]


def test_handles_threshold_boundaries_edge_cases_and_duplicate_rows():
    at_limit, over_limit = (
        f"a b c d e {generate_prose(7, n_words)} a b c d e" for n_words in (40, 39)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 9),
        generate_prose(2, 10),
        at_limit,
        over_limit,
        *[generate_prose(3, 80)] * 3,
    ]
    ids = [*range(len(texts) - 3), 50, 50, None]
    docs = with_extra_columns(
        documents(texts, doc_id=ids, lang=[None] * len(texts)),
        "kept",
        "group",
        "n_words",
        "row",
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert (
        collect_doc_ids(filtered_df)
        == collect_doc_ids(evaluate_quality(docs).where("kept"))
        == [5, 8, 10, 11, 50, 50, None]
    )


def test_empty_input_returns_no_rows():
    assert evaluate_quality(documents([])).collect() == []
