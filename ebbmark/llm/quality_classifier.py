"""Quality classifier: a small calibrated neural network over pooled random-indexing word vectors.

The word vectors are aggregated over the full corpus without labels. Only the network is trained on a sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ebbmark.llm.batches import as_matrix, broadcast, apply_arrow_udf
from ebbmark.llm.frames import labelled_sample, sanitize_text
from ebbmark.llm.network import Network, fit_network
from ebbmark.llm.random_indexing import (
    fit_word_vectors,
    pool_word_vectors,
    pooled_width,
    word_classes,
)
from ebbmark.session import spread


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    network: Network


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> QualityModel:
    """Fit word vectors on every ``text`` in ``docs`` and train the network on up to ``max_rows`` labelled rows.

    ``labels`` has ``doc_id`` and ``quality`` columns. Only values 0 and 1 are used, conflicting labels resolve to 0,
    and labels with no matching document are ignored. With fewer than two classes, every text gets the same score.
    """
    vectors = fit_word_vectors(docs)
    char_classes = word_classes()
    vectors_bc = broadcast(vectors)
    valid_labels = labels.select(
        "doc_id", col("quality").cast("int").alias("label")
    ).where("label IN (0, 1)")
    features = apply_arrow_udf(
        lambda texts: pool_word_vectors(texts, vectors_bc.value, char_classes),
        "array<float>",
        "text",
    )
    sample = spread(labelled_sample(docs, valid_labels, max_rows), "doc_id")
    train_table = (
        sample.select("doc_id", "label", features.alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    network = fit_network(
        as_matrix(train_table["features"], pooled_width(vectors)),
        train_table["label"].to_numpy(),
    )
    return QualityModel(vectors, network)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the calibrated probability of label 1, computed from ``text`` only.

    Null text is treated as empty, and empty text is scored as a text with no words. Long texts are not truncated.
    Rows are scored independently, so duplicates are preserved and empty input returns no rows. Other columns pass
    through, but an existing ``score`` column is overwritten.
    """
    char_classes = word_classes()
    model_bc = broadcast(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            model_bc.value.network.probabilities(
                pool_word_vectors(texts, model_bc.value.vectors, char_classes)
            )
        )

    return docs.withColumn(
        "score", apply_arrow_udf(score_batch, "double", sanitize_text())
    )
