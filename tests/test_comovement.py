"""Test co-movement groups and the activity factor against dense NumPy, with single and multiple blocks."""

from itertools import combinations

import numpy as np
import pytest

from ebbmark.models.activity_factor import activity_index, common_activity_factor
from ebbmark.operators.comovement import comovement_groups
from tests.builders import dim, facts, monthly, rows_of


def generate_levels_by_series():
    """Generate a large and a small economy from three factors, with gaps and duplicate, linear and short series."""
    rng = np.random.default_rng(4)
    factors = rng.normal(size=(3, 30))
    levels = {}
    for i in range(140):
        random_walk = (
            factors[i % 7 % 3] + rng.normal(size=30) * rng.uniform(0.4, 2.5)
        ).cumsum()
        levels[f"{'BIG' if i >= 9 else 'SMALL'}.S{i}"] = np.where(
            rng.random(30) < 0.03, np.nan, random_walk
        )
    levels |= {f"BIG.COPY{i}": factors[0].cumsum() for i in range(12)}
    levels |= {f"BIG.STEADY{i}": np.arange(30.0) for i in range(2)}
    return levels | {
        "BIG.SHORT": np.where(np.arange(30) < 20, factors[0].cumsum(), np.nan)
    }


LEVELS = generate_levels_by_series()
CHANGES = {series_id: np.diff(values) for series_id, values in LEVELS.items()}


def make_facts_df():
    return facts(
        *(
            row
            for series_id, values in LEVELS.items()
            for row in monthly(series_id, values.tolist())
        )
    )


def are_correlated(left_id, right_id):
    overlap_mask = ~np.isnan(CHANGES[left_id] + CHANGES[right_id])
    x = CHANGES[left_id][overlap_mask]
    y = CHANGES[right_id][overlap_mask]
    is_comparable = (
        left_id[:3] == right_id[:3] and len(x) >= 24 and min(x.std(), y.std()) >= 1e-9
    )
    return is_comparable and np.corrcoef(x, y)[0, 1] >= 0.7


@pytest.mark.parametrize("block_size", [1024, 25])
def test_groups_match_connected_components(block_size):
    groups = {series_id: {series_id} for series_id in LEVELS}
    for left_id, right_id in combinations(LEVELS, 2):
        if are_correlated(left_id, right_id):
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    expected = sorted(
        (series_id, min(group), len(group)) for series_id, group in groups.items()
    )
    assert len({size for _, _, size in expected}) > 3
    assert (
        rows_of(comovement_groups(make_facts_df(), dim(LEVELS), block_size)) == expected
    )


def compute_first_principal_component(economy):
    """Return an economy's eligible series IDs, standardised changes, loadings and explained variance ratio."""
    z_scores_by_series = {
        series_id: (changes - np.nanmean(changes)) / np.nanstd(changes)
        for series_id, changes in sorted(CHANGES.items())
        if series_id.startswith(economy)
        and np.isfinite(changes).sum() >= 24
        and np.nanstd(changes) >= 1e-9
    }
    z_scores = np.nan_to_num(list(z_scores_by_series.values())).T
    eigenvalues, eigenvectors = np.linalg.eigh(z_scores.T @ z_scores)
    return (
        list(z_scores_by_series),
        z_scores,
        eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum()),
        eigenvalues[-1] / eigenvalues.sum(),
    )


@pytest.mark.parametrize("block_size", [4096, 1])
def test_loadings_match_leading_eigenvector(block_size):
    actual = rows_of(common_activity_factor(make_facts_df(), dim(LEVELS), block_size))
    for economy in ("BIG", "SMALL"):
        series_ids, _, loadings, variance_ratio = compute_first_principal_component(
            economy
        )
        economy_rows = [row for row in actual if row[1] == economy]
        assert [row[0] for row in economy_rows] == series_ids
        assert [row[2] for row in economy_rows] == pytest.approx(loadings, abs=1e-9)
        assert [row[3] for row in economy_rows] == pytest.approx(
            [variance_ratio] * len(economy_rows)
        )


def test_activity_index_weights_monthly_changes_by_loadings():
    _, z_scores, loadings, _ = compute_first_principal_component("SMALL")
    index_df = activity_index(make_facts_df(), dim(LEVELS)).where("economy = 'SMALL'")
    assert [
        value for _, value in rows_of(index_df, "month_start", "activity")
    ] == pytest.approx(z_scores @ loadings)
