"""Run the corpus operators with default parameters on a directory containing one ``NAME.parquet`` per table.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html), ``labels``
(doc_id, quality) and ``benchmark`` (item_id, text). The input directory is never modified.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size

from ebbmark.llm import bpe
from ebbmark.llm.decontamination import flag_contaminated
from ebbmark.llm.html_extraction import extract_main_text, fit_block_tree
from ebbmark.llm.jaccard_join import similarity_classes
from ebbmark.llm.labelled_findings import example_findings
from ebbmark.llm.labelled_pages import example_pages
from ebbmark.llm.language_id import fit_language_model, identify_languages
from ebbmark.llm.license_scan import scan_licenses
from ebbmark.llm.merge_replay import Vocabulary
from ebbmark.llm.quality_classifier import fit_quality_model, score_quality
from ebbmark.llm.quality_rules import evaluate_quality
from ebbmark.llm.repeats import remove_repeats
from ebbmark.llm.secret_scan import fit_secret_forest, scan_secrets

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load ``RANK_FILE`` from a local directory, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.read_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def _in_fold(n_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (Jaccard >= 0.8 on five-word shingles)."""
    return similarity_classes(read_table(spark, data_dir, "documents"))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    extracted_df = extract_main_text(
        read_table(spark, data_dir, "pages"), fit_block_tree(example_pages(spark))
    )
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and summarize the result per document."""
    return remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a quality score for each document, holding out the labels of a third of the ids."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(3, 1)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credential locations and redacted text for each document."""
    scanned_df = scan_secrets(
        read_table(spark, data_dir, "documents"),
        fit_secret_forest(example_findings(spark)),
    )
    return scanned_df.select(
        "doc_id",
        "n_candidates",
        size("secrets").alias("n_secrets"),
        "secrets",
        "redacted",
    )


def byte_pair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = load_multilingual_vocabulary()
    return bpe.decode(
        bpe.encode(read_table(spark, data_dir, "documents"), vocabulary), vocabulary
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out the labels of a fifth of the ids."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses in each document, reporting matches for the base phrases alone and for all signature rules."""
    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base_matches)) AS n_base",
        "bigint(array_min(base_matches.first_word)) AS first_word",
        "bigint(array_max(base_matches.first_word)) AS last_word",
        "array_join(sort_array(array_distinct(base_matches.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics and whether it passes the base rules and the outlier test."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated_df = evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")
