"""Tests for bin sharing across hyperparameter search fits and the cost of each training pass."""

from unittest.mock import patch

import numpy as np
import pytest

from rinkcast.models import blocks, boosting, histograms
from rinkcast.models.tree_choice import BoostingSettings
from rinkcast.session import map_concurrently
from tests.fitting import make_synthetic_matrix


def test_concurrent_fits_bin_shared_matrix_once(spark, monkeypatch):
    matrix = make_synthetic_matrix(spark)
    monkeypatch.setattr(boosting, "_MIN_BINNED_ROWS", 1)
    boosters = [
        boosting.Booster(matrix, BoostingSettings(max_depth=1, seed=seed))
        for seed in range(3)
    ]
    with patch.object(
        boosting, "find_thresholds", wraps=boosting.find_thresholds
    ) as thresholds_spy:
        map_concurrently(spark, lambda booster: booster.grow_to(1), boosters)
    assert thresholds_spy.call_count == 1
    assert [booster.trees[0].cover for booster in boosters] == [matrix.counts.rows] * 3


def test_trees_are_independent_of_task_count_and_aggregation_strategy(
    spark, monkeypatch
):
    matrix = make_synthetic_matrix(spark)
    settings = BoostingSettings(learning_rate=0.25, max_depth=2)
    monkeypatch.setattr(boosting, "_MIN_BINNED_ROWS", 1)
    expected = boosting.Booster(matrix, settings).grow_to(3).trees
    monkeypatch.setattr(blocks, "_MAX_COLLECTED_BYTES", 0)
    monkeypatch.setattr(blocks.BlockStats, "tasks_for", lambda *_: 1)
    assert boosting.Booster(matrix, settings).grow_to(3).trees == expected


def test_task_count_per_pass_scales_with_workload():
    small = blocks.BlockStats(600_000, 6)
    large = blocks.BlockStats(400_000_000, 400)
    assert [small.tasks_for(3, 0), small.tasks_for(50, 0), large.tasks_for(1, 0)] == [
        2,
        6,
        400,
    ]


def test_bundled_histograms_match_per_feature_histograms():
    rng = np.random.default_rng(1)
    bins_per_feature = [32, 32, 4, 32, 2]
    clock, other, flag, node_ids = (rng.integers(n, size=5000) for n in (32, 32, 2, 4))
    bins = np.uint8([clock, 31 - clock, clock // 8, other, flag])
    bundles = histograms.FeatureBundles.of(bins)
    gradient_terms = rng.random(5000) + 1j * rng.random(5000)
    assert len(bundles.cells) == 2 and np.array_equal(
        [bundles.bins(n) for n in range(5)], bins
    )
    bin_mask = np.hstack(
        [np.eye(n_bins)[bin_ids] for n_bins, bin_ids in zip(bins_per_feature, bins)]
    )
    node_mask = np.eye(4)[1:, node_ids]
    expected = np.array(
        [
            (node_mask * term) @ bin_mask
            for term in (1, gradient_terms.real, gradient_terms.imag)
        ]
    )
    assert bundles.counter(gradient_terms, bins_per_feature)(
        node_ids, 3
    ) == pytest.approx(expected)


@pytest.mark.parametrize("share", [0.001, 0.5, 0.8, 1.0])
def test_row_sampling_matches_uniform_random_draws(share):
    expected = np.random.default_rng([7, 1, 2]).random(10_001, np.float32) < share
    assert np.array_equal(
        histograms._sample_rows([7, 1, 2], 10_001, share), np.packbits(expected)
    )
