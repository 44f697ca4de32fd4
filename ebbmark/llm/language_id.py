"""Language identification using kernel ridge regression with a string kernel.

The kernel is a blended spectrum *presence* kernel: the cosine similarity between two texts' sets of character
n-grams, averaged over n from 1 to 4 (Popescu and Ionescu, 2013). A few texts per language serve as Nyström
landmarks, which reduces the one-vs-rest regression to a small linear system. Its solution is converted to one
weight per landmark n-gram and language, so a batch of texts is scored with a single matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, length, row_number, xxhash64

from ebbmark.llm.batches import as_matrix, broadcast, distinct_sorted, apply_arrow_udf
from ebbmark.llm.frames import (
    labelled_sample,
    pack_columns,
    materialize,
    unpack_columns,
    sanitize_text,
)
from ebbmark.llm.text import LETTER, MARK, character_classes, code_points
from ebbmark.session import spread

UNDETERMINED = "und"

# Four 16-bit characters are packed into one uint64. Code points beyond 16 bits wrap around.
_MAX_NGRAM_ORDER = 4
_TEXTS_PER_BATCH = 64
# Preferred landmark length: informative but still small. Other lengths are used only if a language has too few.
_LANDMARK_CHARS = (200, 4000)

# A text's sorted n-grams and their kernel weights.
Spectrum = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Linear classifier whose ``weights`` have one row per entry of the sorted ``ngrams``, one column per language."""

    languages: tuple[str, ...]
    ngrams: np.ndarray
    weights: np.ndarray


def fit_language_model(
    docs: DataFrame,
    max_rows: int = 10_000,
    landmarks: int = 256,
    reg_param: float = 0.1,
) -> LanguageModel:
    """Fit a model on the full ``text`` and ``lang`` of at most ``max_rows`` documents, balanced by language.

    The ``landmarks`` are split evenly across languages, with at least one each. Rows with a null id, a null language
    or no letters are ignored, and rows are deduplicated by id. If no rows remain, the model has no languages.
    """
    sample = labelled_sample(
        docs,
        docs.selectExpr("doc_id", "CAST(lang AS STRING) AS label"),
        max_rows,
        balanced=True,
    )
    sample = materialize(sample.where(col("text").rlike(r"\p{L}")))
    languages = sorted(row.label for row in sample.select("label").distinct().collect())
    if not languages:
        return LanguageModel((), np.zeros(1, np.uint64), np.zeros((1, 0), np.float32))

    char_classes = character_classes()
    window = Window.partitionBy("label").orderBy(
        ~length("text").between(*_LANDMARK_CHARS), xxhash64("doc_id")
    )
    selected = sample.withColumn("turn", row_number().over(window))
    selected = sorted(
        selected.where(col("turn") <= max(1, landmarks // len(languages)))
        .select("text")
        .collect()
    )
    basis = _Landmarks([_ngram_spectrum(row.text, char_classes) for row in selected])
    basis_bc = broadcast(basis)

    def compute_kernel_rows(texts: pa.Array) -> Iterator[np.ndarray]:
        for spectra in _iter_spectrum_batches(texts, char_classes):
            yield from basis_bc.value.kernel(spectra)

    rows = spread(sample, "doc_id").withColumn(
        "kernel", apply_arrow_udf(compute_kernel_rows, "array<float>", "text")
    )
    rows = rows.drop("text").toArrow().sort_by("doc_id")
    targets = rows["label"].to_numpy()[:, None] == np.array(languages, object)
    coefficients = _nystrom_ridge(
        as_matrix(rows["kernel"], len(selected)), basis.gram(), targets, reg_param
    )
    return LanguageModel(tuple(languages), basis.ngrams, basis.folded(coefficients))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, using only the ``text`` column.

    ``score`` is the predicted language's share of the positive model outputs. Texts that are null or have no letters
    get ``und`` with score 0, as do all texts if the model has no languages. Texts are never truncated, and ties go to
    the language that sorts first. Rows are scored independently, so duplicates are preserved and empty input gives
    empty output. Other columns pass through, but any with the same name as an output column is overwritten.
    """
    char_classes = character_classes()
    model_bc = broadcast(model)

    def predict(texts: pa.Array) -> Iterator[tuple[str, float]]:
        local_model = model_bc.value
        for spectra in _iter_spectrum_batches(texts, char_classes):
            features, ngram_ids = _build_feature_matrix(spectra, local_model.ngrams)
            for (ngrams, _), scores in zip(
                spectra, (features @ local_model.weights[ngram_ids]).tolist()
            ):
                if not len(ngrams) or not scores:
                    yield UNDETERMINED, 0.0
                else:
                    best = max(scores)
                    total = sum(score for score in scores if score > 0)
                    yield local_model.languages[scores.index(best)], (
                        best / total if total else 0.0
                    )

    prediction = apply_arrow_udf(
        predict, "lang_pred string, score double", sanitize_text()
    )
    return unpack_columns(
        pack_columns(docs, prediction.alias("verdict")).select("row", "verdict.*"),
        "lang_pred",
        "score",
    )


class _Landmarks:
    """Landmark n-grams, stored as a packed presence matrix with one bit per n-gram and landmark."""

    def __init__(self, spectra: list[Spectrum]):
        self.spectra = spectra
        self.ngrams = distinct_sorted(
            np.sort(np.concatenate([ngrams for ngrams, _ in spectra]))
        )
        self.bits = np.zeros((len(self.ngrams), (len(spectra) + 7) // 8), np.uint8)
        self.scales = np.zeros((_MAX_NGRAM_ORDER, len(spectra)), np.float32)
        for landmark, (ngrams, weights) in enumerate(spectra):
            self.bits[np.searchsorted(self.ngrams, ngrams), landmark // 8] |= (
                0x80 >> landmark % 8
            )
            self.scales[_ngram_orders(ngrams), landmark] = weights

    def kernel(self, spectra: list[Spectrum]) -> np.ndarray:
        """Compute the kernel between each text and each landmark."""
        features, ngram_ids = _build_feature_matrix(spectra, self.ngrams)
        values = np.zeros((len(spectra), len(self.spectra)), np.float32)
        for start in range(0, len(ngram_ids), 8192):
            chunk = ngram_ids[start : start + 8192]
            mask = np.unpackbits(self.bits[chunk], axis=1, count=len(self.spectra))
            values += features[:, start : start + len(chunk)] @ (
                mask * self.scales[_ngram_orders(self.ngrams[chunk])]
            )
        return values

    def gram(self) -> np.ndarray:
        starts = range(0, len(self.spectra), _TEXTS_PER_BATCH)
        return np.vstack(
            [
                self.kernel(self.spectra[start : start + _TEXTS_PER_BATCH])
                for start in starts
            ]
        )

    def folded(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark (dual) coefficients to equivalent per-n-gram (primal) weights."""
        primal_weights = np.zeros((len(self.ngrams), coefficients.shape[1]), np.float32)
        for (ngrams, weights), row in zip(self.spectra, coefficients):
            primal_weights[np.searchsorted(self.ngrams, ngrams)] += np.outer(
                weights, row
            )
        return primal_weights


def _nystrom_ridge(
    kernel: np.ndarray, gram: np.ndarray, targets: np.ndarray, reg_param: float
) -> np.ndarray:
    """Solve for coefficients per landmark and target, dropping near-zero eigenvalues caused by duplicate landmarks."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram.astype(np.float64))
    nonzero = eigenvalues > 1e-6 * eigenvalues.max()
    projection = eigenvectors[:, nonzero] / np.sqrt(eigenvalues[nonzero])
    features = kernel @ projection
    return projection @ np.linalg.solve(
        features.T @ features + reg_param * np.eye(nonzero.sum()), features.T @ targets
    )


def _ngram_spectrum(text: str, char_classes: np.ndarray) -> Spectrum:
    """Return the text's distinct n-grams and their weights, or empty arrays if it has no letters.

    The text is lowercased, and each run of characters other than letters and marks collapses to one space.
    """
    codes = code_points(f" {text.lower()} ")
    categories = char_classes.take(codes)
    if categories.max() < LETTER:
        return np.zeros(0, np.uint64), np.zeros(0, np.float32)
    is_word_char = (categories >= LETTER) | (categories == MARK)
    code_units = np.where(is_word_char, codes, 0x20)[
        is_word_char | np.append(True, is_word_char[:-1])
    ].astype(">u2")
    longest = np.ndarray(
        len(code_units), ">u8", code_units.tobytes() + bytes(6), strides=(2,)
    ).astype(np.uint64)
    ngram_sets = [distinct_sorted(np.sort(longest))]
    while len(ngram_sets) < _MAX_NGRAM_ORDER:
        ngram_sets.insert(0, distinct_sorted(ngram_sets[0] >> 16))
    sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    return np.concatenate(ngram_sets), np.repeat(
        (_MAX_NGRAM_ORDER * sizes).astype(np.float32) ** -0.5, sizes
    )


def _ngram_orders(ngrams: np.ndarray) -> np.ndarray:
    """Return the zero-based order (n - 1) of each n-gram."""
    return np.searchsorted(
        np.array([1 << 16, 1 << 32, 1 << 48], np.uint64), ngrams, "right"
    )


def _iter_spectrum_batches(
    texts: pa.Array, char_classes: np.ndarray
) -> Iterator[list[Spectrum]]:
    for start in range(0, len(texts), _TEXTS_PER_BATCH):
        yield [
            _ngram_spectrum(text, char_classes)
            for text in texts.slice(start, _TEXTS_PER_BATCH).to_pylist()
        ]


def _build_feature_matrix(
    spectra: list[Spectrum], vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text-by-n-gram weight matrix over the ``vocabulary`` n-grams found in any text, and their indices."""
    matches = []
    is_used = np.zeros(len(vocabulary), bool)
    for ngrams, weights in spectra:
        indices = np.searchsorted(vocabulary, ngrams)
        found = vocabulary.take(indices, mode="clip") == ngrams
        matches.append((indices[found], weights[found]))
        is_used[matches[-1][0]] = True
    columns = np.cumsum(is_used) - 1
    features = np.zeros((len(spectra), np.count_nonzero(is_used)), np.float32)
    for row, (indices, weights) in zip(features, matches):
        row[columns[indices]] = weights
    return features, np.flatnonzero(is_used)
