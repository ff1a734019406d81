"""Tests for growing, selecting and scoring trees with many leaves."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from rinkcast.models import boosting, histograms, tree_kernels
from rinkcast.models.tree_choice import (
    BoostingSettings,
    Candidate,
    GradientStats,
    choose_tree,
)
from rinkcast.models.tree_kernels import Node
from tests.fitting import make_synthetic_matrix


def make_random_tree(rng: np.random.Generator, depth: int) -> Node:
    if not depth:
        return Node(1.0, rng.normal())
    children = (make_random_tree(rng, depth - 1) for _ in range(2))
    return Node(1.0, 0.0, "abc"[depth % 3], round(rng.normal(), 1), 1.0, *children)


def make_balanced_candidate(start: int, end: int) -> Candidate:
    if end - start == 1:
        return Candidate(start, end)
    middle = (start + end) // 2
    return Candidate(
        start,
        end,
        "a",
        float(middle),
        make_balanced_candidate(start, middle),
        make_balanced_candidate(middle, end),
    )


@pytest.mark.parametrize("sizes", [[1], [0, 13, 700], [50] * 30])
def test_multi_batch_scoring_preserves_rows_and_margins_per_batch(sizes):
    rng = np.random.default_rng(3)
    trees = [make_random_tree(rng, depth) for depth in (0, 1, 8, 9)]
    values = [np.nan, np.inf, *rng.normal(size=200).round(1)]
    feature_arrays = [rng.choice(values, (3, size)) for size in sizes]
    batches = (
        pa.StructArray.from_arrays(list(features), list("abc"))
        for features in feature_arrays
    )
    for features, actual in zip(
        feature_arrays, tree_kernels.margins(trees, batches), strict=True
    ):
        expected = np.zeros(features.shape[1])
        for tree in trees:
            tree_kernels.accumulate_leaf_values(
                tree, dict(zip("abc", features)), expected
            )
        assert actual.to_pylist() == expected.tolist()


def test_each_candidate_node_is_scored_once():
    totals = np.column_stack([np.full(64, 9.0), np.arange(64.0), np.full(64, 2.0)])
    with patch.object(
        GradientStats, "score", autospec=True, side_effect=GradientStats.score
    ) as score_spy:
        _, margin_updates = choose_tree(
            make_balanced_candidate(0, 64), totals, BoostingSettings(l2_penalty=0)
        )
    assert (
        margin_updates == pytest.approx(0.05 * np.arange(64) / 2)
        and score_spy.call_count == 127
    )


def test_growing_candidates_in_groups_produces_same_trees(spark, monkeypatch):
    matrix = make_synthetic_matrix(spark)
    settings = BoostingSettings(learning_rate=0.07, max_depth=3)
    monkeypatch.setattr(boosting, "_MIN_BINNED_ROWS", 1)
    expected = boosting.Booster(matrix, settings).grow_to(7).trees
    monkeypatch.setattr(histograms, "_MANY_NODES", 7)
    assert boosting.Booster(matrix, settings).grow_to(7).trees == expected
