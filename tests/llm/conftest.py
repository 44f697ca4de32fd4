"""Fixtures for the sample corpus."""

import os

import pytest
from hypothesis import HealthCheck, settings

from ebbmark.llm.queries import read_table
from tests.llm.corpora import collect_by_id

# Disable timing checks: property tests compete with Spark for resources, so their timings are unreliable.
settings.register_profile(
    "corpus",
    deadline=None,
    max_examples=300,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("corpus")


@pytest.fixture(scope="session")
def corpus():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(spark, corpus):
    return {
        doc_id: row.text
        for doc_id, row in collect_by_id(read_table(spark, corpus, "documents")).items()
    }


@pytest.fixture(scope="session")
def corpus_quality(spark, corpus):
    return {
        doc_id: row.quality
        for doc_id, row in collect_by_id(read_table(spark, corpus, "labels")).items()
    }
