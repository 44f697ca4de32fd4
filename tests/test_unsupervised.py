"""Test that peer group clustering and the hidden Markov regime model recover known structure in synthetic data."""

import math
from itertools import product

import numpy as np
import pytest

from ebbmark.models import hidden_regimes, peer_groups
from ebbmark.models.hidden_regimes import REGIMES, RegimeModel
from tests.builders import facts, frame, monthly, rows_of


def economy(name, unemployment, inflation, rate):
    cpi_rows = monthly(f"{name}.CPI", [100.0, *[None] * 11, 100.0 + inflation])
    return (
        cpi_rows
        + monthly(f"{name}.UNEMP", [unemployment, math.inf])
        + monthly(f"{name}.RATE10Y", [rate, rate])
    )


def test_clustering_recovers_four_well_separated_groups():
    groups = {
        "A": (3.0, 1.0, 2.0),
        "B": (15.0, 1.0, 2.0),
        "C": (3.0, 20.0, 2.0),
        "D": (15.0, 20.0, 2.0),
    }
    rows = [
        row
        for g, (u, i, r) in groups.items()
        for n in range(5)
        for row in economy(f"{g}{n}", u + n / 10, i, r)
    ]
    clustered_df = peer_groups.cluster_economies(
        facts(*rows, *monthly("INCOMPLETE.UNEMP", [1.0]))
    )
    assignments = {
        (name[0], cluster_id)
        for name, cluster_id in rows_of(clustered_df, "economy", "cluster_id")
    }
    assert sorted(group for group, _ in assignments) == list(groups)
    assert sorted(cluster_id for _, cluster_id in assignments) == [0, 1, 2, 3]
    centroids = rows_of(
        peer_groups.cluster_centres(clustered_df), *peer_groups.MEASURES
    )
    assert sorted(np.round(centroids, 9).tolist()) == sorted(
        [u + 0.2, i, r] for u, i, r in groups.values()
    )


def test_identical_economies_share_cluster_and_small_input_yields_fewer_clusters():
    rows = (
        economy("A", 4.0, 2.0, 1.0)
        + economy("B", 4.0, 2.0, 1.0)
        + economy("C", 9.0, 2.0, 1.0)
    )
    assert rows_of(peer_groups.cluster_economies(facts(*rows)), "cluster_id") == [
        (0,),
        (0,),
        (1,),
    ]


def test_clustering_assigns_nearest_centroid_and_is_deterministic(sample):
    facts_df = sample("sf0.01").facts
    rows = rows_of(peer_groups.cluster_economies(facts_df))
    features = np.array([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    standardized = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [standardized[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    assert (
        np.linalg.norm(standardized[:, None] - centroids, axis=2).argmin(axis=1)
        == labels
    ).all()
    assert [
        row[4]
        for row in rows_of(peer_groups.cluster_economies(facts_df.repartition(5)))
    ] == labels.tolist()


def test_regime_probabilities_match_brute_force_path_enumeration():
    rng = np.random.default_rng(5)
    means = rng.normal(size=(3, 4))
    variances = rng.uniform(0.5, 2, (3, 4))
    model = RegimeModel(
        means, variances, rng.dirichlet(np.ones(3), 3), rng.dirichlet(np.ones(3))
    )
    features = rng.normal(size=(5, 4))
    features[1, 2] = features[3] = np.nan
    months = [0, 1, 2, 4]
    columns = [
        [None if math.isnan(x) else x for x in column]
        for column in features[months].T.tolist()
    ]
    schema = "economy string, month array<int>, " + ", ".join(
        f"{n} array<double>" for n in hidden_regimes.INDICATORS
    )
    histories_df = frame(
        schema, [("A", months, *columns), ("B", [7], *[[1e3]] * 4)]
    ).coalesce(1)
    actual = rows_of(hidden_regimes.regime_probabilities(histories_df, model))

    emissions = np.nanprod(
        np.exp(-((features[:, None] - means) ** 2) / variances / 2)
        / np.sqrt(variances),
        axis=2,
    )
    for length in range(1, 6):
        joint_probs = np.zeros(3)
        for path in product(range(3), repeat=length):
            transition_prob = math.prod(
                model.switching[transition] for transition in zip(path, path[1:])
            )
            joint_probs[path[-1]] += (
                model.initial[path[0]]
                * transition_prob
                * emissions[range(length), path].prod()
            )
        assert actual[length - 1][2:5] == pytest.approx(
            joint_probs / joint_probs.sum(), abs=1e-7
        )
    assert sum(actual[5][2:5]) == pytest.approx(1)


def test_fit_recovers_simulated_regimes_and_self_transition_probabilities():
    rng = np.random.default_rng(9)
    true_states = np.cumsum(rng.random((12, 80)) < 0.1, axis=1) % 3
    rows = []
    for i, states in enumerate(true_states):
        rows += monthly(f"E{i:02d}.SPREAD", rng.normal(2 - 1.5 * states, 0.4).tolist())
        rows += monthly(f"E{i:02d}.LEAD", rng.normal(1.0 - states, 0.4).tolist())[
            : 80 - 7 * i
        ]
    model, probabilities_df = hidden_regimes.fit_regime_model(facts(*rows))
    predicted_states = [
        REGIMES.index(row[2])
        for row in rows_of(probabilities_df, "economy", "month_start", "regime")
    ]
    assert np.mean(true_states.ravel() == predicted_states) > 0.95
    assert np.diag(model.switching) == pytest.approx([0.9] * 3, abs=0.05)
