"""Tests for Shapley values against a brute-force sum over all feature coalitions."""

import math
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from rinkcast.models import tree_kernels, trees
from rinkcast.models.inspection import explain_trees, probe_lead_monotonicity
from rinkcast.models.tree_kernels import Node
from rinkcast.models.trees import TreeEnsemble
from rinkcast.queries import sql_parts, stored_models
from rinkcast.schemas import FEATURE_KEY_COLUMNS, MODEL_NODES_SCHEMA
from rinkcast.sources.tables import load_table, table_path
from tests import made_up
from tests.support import assert_same_rows, run_sql, write_rows

NODES = {
    node["node_id"]: node for node in made_up.model_nodes() if node["model"] == "tuned"
}
SPLIT_FEATURES = sorted(
    {node["feature"] for node in NODES.values() if "feature" in node}
)
COALITIONS = np.arange(2 ** len(SPLIT_FEATURES))


def compute_coalition_values(node, row):
    """Return the expected leaf value below `node` for each coalition, indexed by its bitmask."""
    if "feature" not in node:
        return np.full(len(COALITIONS), node["leaf_value"])
    yes = NODES[node["yes_id"]]
    no = NODES[node["no_id"]]
    yes_values = compute_coalition_values(yes, row)
    no_values = compute_coalition_values(no, row)
    branch_values = (
        yes_values if (row[node["feature"]] or 0) < node["threshold"] else no_values
    )
    weighted_mean = (yes["cover"] * yes_values + no["cover"] * no_values) / (
        yes["cover"] + no["cover"]
    )
    return np.where(
        COALITIONS >> SPLIT_FEATURES.index(node["feature"]) & 1,
        branch_values,
        weighted_mean,
    )


def compute_reference_explanation(row):
    """Return a row's top ten contributions by magnitude, the base margin and the row's margin."""
    coalition_values = sum(
        compute_coalition_values(node, row)
        for node in NODES.values()
        if node["node_depth"] == 0
    )
    n = len(SPLIT_FEATURES)
    weights = np.array([1 / (n * math.comb(n - 1, size)) for size in range(n)])
    contributions = {}
    for bit, feature in enumerate(SPLIT_FEATURES):
        without_feature = COALITIONS[COALITIONS >> bit & 1 == 0]
        marginals = (
            coalition_values[without_feature | 1 << bit]
            - coalition_values[without_feature]
        )
        contributions[feature] = weights[np.bitwise_count(without_feature)] @ marginals
    ranked = sorted(
        contributions.items(), key=lambda item: (-round(abs(item[1]), 9), item[0])
    )
    return ranked[:10], coalition_values[0], coalition_values[-1]


def group_explanations(df, *key_cols):
    grouped = {}
    for row in sorted(df.collect(), key=lambda row: row.contribution_rank):
        grouped.setdefault(tuple(row[name] for name in key_cols), []).append(row)
    return grouped


def assert_explanation_matches(actual, expected):
    assert [row.contribution_rank for row in actual] == list(range(1, 11))
    assert [row.feature for row in actual] == [feature for feature, _ in expected]
    assert [row.contribution for row in actual] == pytest.approx(
        [v for _, v in expected], abs=1e-12
    )


def test_tree_contributions_match_exact_shapley_values(spark, dirty_data):
    actual = group_explanations(
        stored_models.tree_contributions(spark, dirty_data), *FEATURE_KEY_COLUMNS
    )
    rows = {
        tuple(row[name] for name in FEATURE_KEY_COLUMNS): row
        for row in made_up.feature_rows()
    }
    assert actual.keys() == rows.keys()
    for key, row in rows.items():
        ranked, base_margin, margin = compute_reference_explanation(row)
        assert_explanation_matches(actual[key], ranked)
        assert actual[key][0][-2:] == pytest.approx((base_margin, margin))


@pytest.mark.parametrize(("room", "times_per_leaf"), [(1000, 2), (0, 3)])
def test_task_recomputes_path_weights_only_when_cache_is_full(
    monkeypatch, room, times_per_leaf
):
    inner_node = Node(6, 0.0, "b", 0.5, None, Node(2, 1.0), Node(4, -2.0))
    model = [Node(10, 0.0, "a", 0.5, None, inner_node, Node(4, 3.0))]
    rows = pa.array([{"a": a, "b": b} for a in (0.0, 1.0) for b in (0.0, 1.0)])
    batches = [rows[2:], rows, rows[1:]]
    expected_batches = [
        next(tree_kernels.shapley_values(model, [batch])) for batch in batches
    ]

    path_weights_spy = Mock(wraps=tree_kernels._path_weights)
    monkeypatch.setattr(tree_kernels, "_path_weights", path_weights_spy)
    monkeypatch.setattr(tree_kernels, "MAX_KEPT_VALUES", room)
    for actual, expected in zip(
        tree_kernels.shapley_values(model, batches), expected_batches, strict=True
    ):
        assert actual.to_pylist() == [
            pytest.approx(row) for row in expected.to_pylist()
        ]
    assert path_weights_spy.call_count == 3 * times_per_leaf


def test_explains_requested_moments_using_nearest_state(spark, dirty_data):
    requests_sql = """(
        SELECT game_id_unique, game_minute, count(DISTINCT request_id) AS n_requests
        FROM moment_requests GROUP BY ALL)"""
    moments = run_sql(
        sql_parts.model_inputs(f"({sql_parts.nearest_states(requests_sql)})"),
        dirty_data,
    )
    key_cols = ("game_id_unique", "game_minute", "n_requests", "shot_id")
    actual = group_explanations(
        stored_models.explain_requested_moments(spark, dirty_data), *key_cols
    )
    assert len(actual) == moments.num_rows
    for moment in moments.to_pylist():
        explanation = actual[tuple(moment[name] for name in key_cols)]
        ranked, _, margin = compute_reference_explanation(moment)
        assert_explanation_matches(explanation, ranked)
        assert explanation[0].home_win_prob == pytest.approx(
            1 / (1 + math.exp(-margin))
        )


def test_batch_scoring_matches_compiled_sql_scoring(spark, dirty_data, monkeypatch):
    model = TreeEnsemble.load(spark, table_path(dirty_data, "model_nodes"), "tuned")
    features_df = load_table(spark, dirty_data, "feature_rows")
    sql_scored_df = model.score(features_df)
    monkeypatch.setattr(trees, "MAX_COMPILED_NODES", 0)
    assert_same_rows(model.score(features_df), sql_scored_df)


def test_model_save_load_round_trip(spark, dirty_data, tmp_path):
    model = TreeEnsemble.load(spark, table_path(dirty_data, "model_nodes"), "tuned")
    model.save(spark, str(tmp_path))
    assert TreeEnsemble.load(spark, str(tmp_path)).trees == model.trees


def test_incomplete_model_is_logged(spark, tmp_path, caplog):
    root = {"node_id": 1, "model": "m", "tree_no": 0, "node_depth": 0, "cover": 2.0}
    leaf = root | {"node_id": 2, "node_depth": 1, "leaf_value": 1.0}
    nodes = [root | {"feature": "period", "threshold": 2.0, "yes_id": 2}, leaf]
    model = TreeEnsemble.load(
        spark, write_rows(tmp_path / "nodes.parquet", nodes, MODEL_NODES_SCHEMA)
    )
    margins_df = model.with_margin(spark.range(1, 3).toDF("period"))
    assert sorted(margins_df.collect()) == [(1, 1.0), (2, 0.0)]
    assert "incomplete" in caplog.text


def test_model_without_splits_returns_empty_explanation(spark):
    assert explain_trees(spark.range(3), TreeEnsemble.coin_flip(), ["id"]).isEmpty()


def test_lead_monotonicity_verdicts(spark, dirty_data):
    def make_stump(threshold, margin_delta):
        below = Node(1.0, 0.0)
        above = Node(1.0, margin_delta)
        return Node(
            2.0, feature="score_differential", threshold=threshold, yes=below, no=above
        )

    models = {
        "CORRECT": TreeEnsemble([make_stump(0.5, 1.0)]),
        "INVERTED": TreeEnsemble([make_stump(0.5, -1.0)]),
        "NON_MONOTONIC": TreeEnsemble([make_stump(-0.5, 1.0), make_stump(1.5, -1.0)]),
    }
    probes = probe_lead_monotonicity(
        load_table(spark, dirty_data, "feature_rows"), models
    ).collect()
    assert len(probes) == 15
    assert all(probe.verdict == probe.model for probe in probes)
