"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate, mask secrets, tokenize.

Each stage consumes the previous stage's output. All but the last preserve the ``documents`` schema.

Every stage processes texts without truncation, treats identical rows the same way, passes extra columns through
regardless of name, and returns empty output for empty input. A null language or source is treated as a regular value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from ebbmark.llm import bpe
from ebbmark.llm.decontamination import drop_contaminated
from ebbmark.llm.frames import materialize, tidy
from ebbmark.llm.jaccard_join import drop_near_duplicates
from ebbmark.llm.labelled_findings import example_findings
from ebbmark.llm.quality_rules import drop_low_quality
from ebbmark.llm.queries import load_multilingual_vocabulary, read_table
from ebbmark.llm.secret_scan import fit_secret_forest, mask_secrets


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return drop_low_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group. Rows with blank text or a null id are kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Rows with blank text or a null id are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in ``text`` and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    masked = mask_secrets(docs, fit_secret_forest(example_findings(spark)))
    return masked.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null or empty text produces no tokens."""
    encoded = bpe.encode(docs, load_multilingual_vocabulary())
    return encoded.withColumn("n_tokens", size("token_ids").cast("long")).drop("text")


STAGES = [
    ("quality_rules", keep_quality),
    ("jaccard_join", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", mask_credentials),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to the shared folder.

    Only the last materialized output is retained.
    """
    return _run_stages(read_table(spark, sf_dir, "documents"), sf_dir)


@tidy
def _run_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *filters, (_, final_stage) = STAGES
    for _, stage in filters:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir))
    return final_stage(docs.sparkSession, docs, sf_dir)
