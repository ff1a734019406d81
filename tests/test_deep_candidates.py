"""Tests for deep trees with a leaf limit."""

from unittest.mock import patch

from rinkcast.models import boosting
from rinkcast.models.tree_choice import BoostingSettings
from rinkcast.models.tree_kernels import iter_split_nodes
from tests.fitting import make_synthetic_matrix


def test_deep_leaf_limited_candidates_stay_small_and_grow_in_one_batch(spark):
    settings = BoostingSettings(
        learning_rate=0.1, max_depth=15, max_leaves=4, min_leaf_rows=5
    )
    with (
        patch.object(
            boosting, "grow_candidates", wraps=boosting.grow_candidates
        ) as grow_spy,
        patch.object(boosting, "choose_tree", wraps=boosting.choose_tree) as choose_spy,
    ):
        booster = boosting.Booster(
            make_synthetic_matrix(spark, 120_000), settings
        ).grow_to(5)
    assert grow_spy.call_count == 1 and all(
        call.args[0].end < 25 for call in choose_spy.mock_calls
    )
    assert [len(list(iter_split_nodes(tree))) for tree in booster.trees] == [3] * 5
