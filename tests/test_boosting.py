"""Tests for boosting rounds against a NumPy reference, and for pausing and resuming training."""

from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rinkcast.errors import InputError
from rinkcast.models import boosting
from rinkcast.models.boosting import FAMILIES, Booster, TrainingMatrix
from rinkcast.models.encoding import Encoding
from rinkcast.models.tree_choice import BoostingSettings, Candidate, choose_tree
from rinkcast.models.tree_kernels import Node, iter_split_nodes
from rinkcast.operators.features import get_labelled_rows
from rinkcast.sources.tables import load_table
from tests.support import get_physical_plan, read_json

SMALL_TREE_SETTINGS = BoostingSettings(
    n_trees=40, learning_rate=0.2, max_depth=3, refresh_after=0.6
)

# A four-leaf tree: the root splits on a, and its children split on b and c.
CANDIDATE = Candidate(
    *(0, 4, "a", 1.0),
    Candidate(0, 2, "b", 1.0, Candidate(0, 1), Candidate(1, 2)),
    Candidate(2, 4, "c", 1.0, Candidate(2, 3), Candidate(3, 4)),
)
LEAF_TOTALS = np.array([[8, -6, 2], [8, -2, 2], [4, 7, 1], [12, 3, 3]], float)


@pytest.fixture(scope="module")
def matrix(spark, dirty_data):
    train_df = get_labelled_rows(load_table(spark, dirty_data, "feature_rows"), "train")
    return TrainingMatrix.of(train_df, Encoding.fit(train_df))


def depth(node: Node) -> int:
    return 1 + max(depth(node.yes), depth(node.no)) if node.feature else 0


def predict_tree(node: Node, pdf: pd.DataFrame) -> np.ndarray:
    if node.feature is None:
        return np.full(len(pdf), node.value)
    is_below = pdf[node.feature].astype(float).fillna(0) < node.threshold
    return np.where(is_below, predict_tree(node.yes, pdf), predict_tree(node.no, pdf))


@pytest.mark.parametrize(
    ("limits", "gains", "added"),
    [
        ({}, {"a": 40.5, "b": 4, "c": 27}, [-3, -1, 7, 1]),
        ({"max_leaves": 3}, {"a": 40.5, "c": 27}, [-2, -2, 7, 1]),
        (
            {"max_leaves": 3, "min_leaf_rows": 5},
            {"a": 40.5, "b": 4},
            [-3, -1, 2.5, 2.5],
        ),
        ({"min_leaf_weight": 2.5}, {"a": 40.5}, [-2, -2, 2.5, 2.5]),
        ({"min_gain": 40.5}, {}, [0.25] * 4),
        ({"l1_penalty": 3, "l2_penalty": 1}, {"a": 14.8}, [-1, -1, 1.4, 1.4]),
    ],
)
def test_splits_highest_gain_leaf_first(limits, gains, added):
    settings = replace(BoostingSettings(learning_rate=1, l2_penalty=0), **limits)
    tree, leaf_values = choose_tree(CANDIDATE, LEAF_TOTALS, settings)
    assert {
        split.feature: split.gain for split in iter_split_nodes(tree)
    } == pytest.approx(gains)
    assert leaf_values == pytest.approx(added) and tree.cover == 32


def test_leaf_limited_tree_can_be_deep(matrix):
    (tree,) = Booster(matrix, FAMILIES["boosted_leaves"]).grow_to(1).trees
    assert depth(tree) == 7 and 17 <= 1 + len(list(iter_split_nodes(tree))) <= 31


def test_filtered_matrix_matches_rebuilt_matrix_without_shuffle(spark, dirty_data):
    train_df = get_labelled_rows(load_table(spark, dirty_data, "feature_rows"), "train")
    encoding = Encoding.fit(train_df)
    predicate = F.col("game_id") % 3 > 0
    filtered = TrainingMatrix.of(train_df, encoding, keep=["game_id"]).where(predicate)
    rebuilt = TrainingMatrix.of(train_df.where(predicate), encoding)
    assert filtered.counts == rebuilt.counts and "Exchange" not in get_physical_plan(
        filtered.vectors
    )
    assert (
        Booster(filtered, SMALL_TREE_SETTINGS).grow_to(4).trees
        == Booster(rebuilt, SMALL_TREE_SETTINGS).grow_to(4).trees
    )


def test_stored_margins_match_ensemble_with_largest_candidate_batch(matrix):
    booster = Booster(matrix, replace(SMALL_TREE_SETTINGS, learning_rate=0.01)).grow_to(
        53
    )
    margins_df = booster.margins().withColumn(
        "walked", booster.ensemble().margin_of_vector("features")
    )
    stored, recomputed = np.array(margins_df.select("margin", "walked").collect()).T
    assert stored.std() > 0.1 and stored == pytest.approx(recomputed)


def test_paused_and_restarted_training_produce_same_trees(matrix):
    paused = Booster(matrix, SMALL_TREE_SETTINGS).grow_to(2).grow_to(4)
    resumed = Booster(
        matrix, replace(SMALL_TREE_SETTINGS, n_trees=7), grown=paused.trees
    )
    assert resumed.trees == paused.trees[:3]
    assert resumed.grow_to(7).trees == paused.grow_to(7).trees


@pytest.mark.parametrize(("refresh_after", "forests"), [(0, [1, 1, 1]), (0.4, [2, 2])])
def test_refresh_after_controls_candidate_batch_size(matrix, refresh_after, forests):
    with patch.object(
        boosting, "candidates_of", wraps=boosting.candidates_of
    ) as candidates_spy:
        Booster(
            matrix, replace(SMALL_TREE_SETTINGS, refresh_after=refresh_after)
        ).grow_to(3)
    assert [
        call.args[0].count("  Tree ") for call in candidates_spy.mock_calls
    ] == forests


def test_batched_rounds_approximate_exact_rounds(spark, dirty_data, monkeypatch):
    train_df = get_labelled_rows(load_table(spark, dirty_data, "feature_rows"), "train")
    monkeypatch.setattr(boosting, "_MIN_ROWS_PER_TASK", train_df.count() // 3)
    partitioned_matrix = TrainingMatrix.of(train_df, Encoding.fit(train_df))
    batched, exact = (
        Booster(
            partitioned_matrix, replace(SMALL_TREE_SETTINGS, rounds_per_pass=n)
        ).grow_to(3)
        for n in (3, 1)
    )
    batched, exact = (
        booster.margins().select("margin").toPandas().margin
        for booster in (batched, exact)
    )
    assert partitioned_matrix.vectors.rdd.getNumPartitions() == 3
    assert (batched - exact).std() < 0.05 * exact.std()


@pytest.mark.parametrize(
    "name", ["n_trees", "learning_rate", "max_leaves", "l1_penalty"]
)
def test_error_names_out_of_range_setting(matrix, name):
    with pytest.raises(InputError, match=name):
        Booster(matrix, replace(SMALL_TREE_SETTINGS, **{name: -1}))
