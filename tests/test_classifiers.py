"""Test the recession and revision classifiers for holdout performance and data leakage."""

import math
from datetime import date, datetime

import numpy as np
import pytest

from ebbmark.models import recession, revision_risk
from ebbmark.models.fitting import evaluate_predictions
from ebbmark.operators.regimes import monthly_indicator_panel
from ebbmark.plans import learning
from ebbmark.schemas import RECESSION_LABELS
from ebbmark.warehouse.snapshots import SnapshotStore
from tests.builders import dim, facts, frame, month, monthly, raw, rows_of


def roc_area(labels, scores):
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    labels = np.array(labels, dtype=bool)
    scores = np.array(scores)
    return np.mean(np.sign(scores[labels][:, None] - scores[~labels])) / 2 + 0.5


def test_evaluation_metrics_match_pairwise_auc_and_brier_score():
    rng = np.random.default_rng(3)
    probabilities = rng.random(200).round(1)
    labels = rng.random(200) < probabilities
    scored_df = frame(
        "outcome boolean, probability double",
        [*zip(labels.tolist(), probabilities.tolist()), (None, 0.5)],
    )
    metrics = evaluate_predictions(scored_df, "outcome")
    assert (metrics.cases, metrics.roc_area) == (
        200,
        pytest.approx(roc_area(labels, probabilities)),
    )
    assert metrics.brier_score == pytest.approx(np.mean((probabilities - labels) ** 2))


def test_recession_model_beats_spread_baseline_on_holdout(spark, sample):
    dataset = sample("sf0.01")
    scored_df = learning.recession_probability_model(spark, dataset.folder).where(
        "data_split = 'test'"
    )
    test_pdf = scored_df.join(
        monthly_indicator_panel(dataset.facts), ["economy", "month_start"]
    ).toPandas()
    assert (
        roc_area(test_pdf.outcome, test_pdf.probability)
        > roc_area(test_pdf.outcome, -test_pdf.spread)
        > 0.8
    )


def recession_odds(model_dir, spreads, labels):
    """Train on one economy and return (month, split, probability) rows. The test split starts at the 25th month."""
    constant_rows = [
        row
        for code in ("UNEMP", "LEAD")
        for row in monthly(f"A.{code}", [1.0] * len(spreads))
    ]
    labels_df = frame(
        RECESSION_LABELS,
        [("A", month(offset + 6), label) for offset, label in enumerate(labels)],
    )
    scored_df = recession.train_and_score(
        facts(*monthly("A.SPREAD", spreads), *constant_rows),
        labels_df,
        month(24),
        str(model_dir),
    )
    return rows_of(scored_df, "month_start", "data_split", "probability")


def test_recession_model_does_not_leak_future_facts_or_holdout_labels(tmp_path):
    spreads = [-1.0, 2.0, 1.5, math.nan] * 8
    labels = [True, False, None, False] * 8
    predictions = recession_odds(tmp_path / "first", spreads, labels)
    assert [split for _, split, _ in predictions] == ["train", "train", "score"] * 6 + [
        "test",
        "test",
        "score",
    ] * 2
    assert predictions[-3][2] > 0.8 > 0.2 > predictions[-2][2]
    perturbed_predictions = recession_odds(
        tmp_path / "second",
        [*spreads, 1e300],
        labels[:24] + [False, True, None, True] * 2,
    )
    assert perturbed_predictions[:-1] == predictions


def test_recession_probability_is_half_with_single_training_class(tmp_path):
    assert {
        probability
        for _, _, probability in recession_odds(
            tmp_path / "model", [-1.0, 2.0], [False, False]
        )
    } == {0.5}


def test_revision_model_beats_series_revision_rate_on_holdout(spark, sample):
    scored_pdf = learning.revision_risk_model(spark, sample("sf0.01").folder).toPandas()
    train_pdf, test_pdf = (
        scored_pdf[scored_pdf.data_split == split] for split in ("train", "test")
    )
    baseline = test_pdf.series_id.map(
        train_pdf.groupby("series_id").revised.mean()
    ).fillna(train_pdf.revised.mean())
    assert (
        roc_area(test_pdf.revised, test_pdf.probability)
        > roc_area(test_pdf.revised, baseline)
        > 0.6
    )


def predict_revision_probabilities(spark, snapshot_dir, second_values):
    """Return (series, split, probability) for observations released as 1 in a 2025 month, then as ``second_values``."""
    raw_rows = [
        (
            series_id,
            date(2024, release_month, day),
            raw_value,
            datetime(2025, release_month, vintage),
        )
        for (series_id, release_month), second_value in second_values.items()
        for day in range(1, 21)
        for vintage, raw_value in enumerate(("1", ".", second_value), start=1)
    ]
    scored_df = revision_risk.train_and_score(
        raw(*raw_rows),
        dim(),
        datetime(2025, 3, 1),
        SnapshotStore(spark, str(snapshot_dir)),
    )
    return rows_of(scored_df, "series_id", "data_split", "probability")


def test_revision_model_does_not_leak_later_holdout_vintages(spark, tmp_path):
    train_values = {("A.SHAKY", 1): "2", ("A.FIRM", 1): "1.0"}
    predictions = predict_revision_probabilities(
        spark,
        tmp_path,
        train_values | {("A.SHAKY", 3): "2", ("A.FIRM", 3): "1", ("UNSEEN", 3): "1"},
    )
    stable, revised, unseen = np.reshape(
        [probability for _, split, probability in predictions if split == "test"],
        (3, 20),
    )
    assert stable.max() < 0.2 < unseen.min() <= unseen.max() < 0.8 < revised.min()
    assert (
        predict_revision_probabilities(
            spark,
            tmp_path,
            train_values
            | {("A.SHAKY", 3): "1", ("A.FIRM", 3): "5", ("UNSEEN", 3): "5"},
        )
        == predictions
    )


def test_revision_probability_is_half_with_single_training_class(spark, tmp_path):
    predictions = predict_revision_probabilities(
        spark, tmp_path, {("A.FIRM", 1): "1", ("A.FIRM", 3): "2"}
    )
    assert (
        predictions == [("A.FIRM", "test", 0.5)] * 20 + [("A.FIRM", "train", 0.5)] * 20
    )
