"""Tests for scoring the feature vectors of a training matrix."""

import numpy as np
import pytest

from rinkcast.models.tree_kernels import Node
from tests.fitting import make_synthetic_matrix, make_synthetic_rows
from tests.support import get_physical_plan


def test_vector_is_unpacked_once_when_trees_read_multiple_features(spark):
    trees = [
        Node(2.0, 0.0, feature, 1.0, 1.0, Node(1.0, 0.0), Node(1.0, 1.0))
        for feature in "dba"
    ]
    scored_df = make_synthetic_matrix(spark).with_margin(trees).select("margin")
    assert get_physical_plan(scored_df).count("UDF(features") == 1
    expected = (make_synthetic_rows(spark).select(*"dba").toPandas() >= 1).sum(axis=1)
    assert np.sort(scored_df.toPandas().margin) == pytest.approx(np.sort(expected))
