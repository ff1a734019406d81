"""Tests for gradient boosting hyperparameter tuning."""

import inspect
import statistics
from unittest.mock import patch

import numpy as np
import pytest
from rinkcast.models import boosting
from rinkcast.models.tree_kernels import Node
from rinkcast.models.trees import TreeEnsemble
from rinkcast.sources.feature_files import read_features
from rinkcast.sources.tables import table_path
from tests.support import read_csv, read_json


@pytest.fixture
def features(dirty_data):
    return table_path(dirty_data, "feature_rows")


@pytest.mark.parametrize("splits", [True, False])
def test_score_each_round_uses_cumulative_margins(spark, splits):
    split_node = Node(2.0, 0.0, "period", 2.0, 1.0, Node(1.0, -1.0), Node(1.0, 3.0))
    model = TreeEnsemble(
        [Node(2.0, 0.5), split_node if splits else Node(2.0, 3.0), Node(2.0, -2.0)]
    )
    input_df = spark.range(0, 2500, 1, 1).selectExpr("id", "int(id % 3) AS period")
    scored_df = model.score_each_round(input_df).toPandas().sort_values(["id", "round"])
    second_round_margins = np.where(splits & (np.arange(2500) % 3 < 2), -0.5, 3.5)
    expected_margins = np.column_stack(
        [np.full(2500, 0.5), second_round_margins, second_round_margins - 2]
    ).ravel()
    assert list(scored_df["round"]) == [1, 2, 3] * 2500
    assert np.allclose(scored_df.p, 1 / (1 + np.exp(-expected_margins)))
