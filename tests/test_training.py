"""Validate fitted models against exact reference solutions and held-out games."""

from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from rinkcast.models import boosting
from rinkcast.models.boosting import FAMILIES, Booster, TrainingMatrix, fit_ensemble
from rinkcast.models.encoding import Encoding
from rinkcast.models.tree_choice import BoostingSettings
from rinkcast.operators.features import get_labelled_rows
from rinkcast.schemas import (
    FEATURE_KEY_COLUMNS,
    FEATURE_ROWS_SCHEMA,
    MODEL_INPUTS_SCHEMA,
    STATE_KEY_COLUMNS,
    TARGET,
)
from rinkcast.sources.feature_files import read_features
from rinkcast.sources.tables import table_path
from tests import made_up
from tests.support import (
    pairwise_auc,
    read_csv,
    read_json,
    write_rows,
)

FEW_TREES_SETTINGS = BoostingSettings(
    n_trees=8, learning_rate=0.2, max_depth=3, min_leaf_rows=20
)

ROWS = pd.DataFrame(made_up.feature_rows()).drop_duplicates(list(FEATURE_KEY_COLUMNS))
LABELLED = ROWS[ROWS[TARGET].notna()]


@pytest.fixture
def features(dirty_data):
    return table_path(dirty_data, "feature_rows")


def write_modified_features(tmp_path, transform):
    rows = [transform(dict(row)) for row in made_up.feature_rows()]
    return write_rows(
        tmp_path / "changed.parquet", filter(None, rows), FEATURE_ROWS_SCHEMA
    )


def predict_reference_logistic(
    train_df: pd.DataFrame, eval_df: pd.DataFrame, l2_strength: float = 1.0
) -> np.ndarray:
    """Fit an exact logistic regression with Newton's method and return probabilities for `eval_df`."""
    codes = {
        state: code for code, state in enumerate(sorted(set(train_df.strength_state)))
    }

    def encode_features(df):
        encoded_df = df.assign(
            strength_state=df.strength_state.map(codes).fillna(len(codes))
        )
        return encoded_df[list(MODEL_INPUTS_SCHEMA)].astype(float).fillna(0).to_numpy()

    center = encode_features(train_df).mean(0)
    scale = np.where(
        np.ptp(encode_features(train_df), axis=0) > 0,
        encode_features(train_df).std(0),
        1,
    )
    x, x_eval = (
        np.c_[(encode_features(df) - center) / scale, np.ones(len(df))]
        for df in (train_df, eval_df)
    )
    y = train_df[TARGET].to_numpy(float)
    weights = len(y) / 2 / np.where(y == 1, y.sum(), (1 - y).sum())
    penalty = np.diag([l2_strength] * len(MODEL_INPUTS_SCHEMA) + [0.0])
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = x.T @ (x * (weights * p * (1 - p))[:, None]) + penalty
        beta -= np.linalg.solve(hessian, x.T @ (weights * (p - y)) + penalty @ beta) / 2
    return 1 / (1 + np.exp(-x_eval @ beta))


def compute_score_baseline_auc() -> float:
    test_df = LABELLED[LABELLED.split == "test"]
    return pairwise_auc(test_df.score_differential.fillna(0), test_df[TARGET])


def test_leaf_limited_trees_can_split_on_rare_feature(spark, features):
    is_rare = F.pmod(F.hash(*STATE_KEY_COLUMNS), F.lit(50)) == 0
    train_df = get_labelled_rows(read_features(spark, features), "train").withColumns(
        {"is_empty_net": is_rare, TARGET: is_rare, "label": is_rare.cast("int")}
    )
    model = fit_ensemble(
        train_df, replace(FAMILIES["boosted_leaves"], n_trees=1, min_leaf_rows=2)
    )
    assert model.trees[0].feature == "is_empty_net"


def test_model_families_have_expected_default_settings():
    for family, limits in (("boosted_depth", (6, None)), ("boosted_leaves", (7, 31))):
        settings = FAMILIES[family]
        assert (settings.n_trees, settings.learning_rate) == (500, 0.05)
        assert (settings.max_depth, settings.max_leaves) == limits
        assert (settings.row_share, settings.feature_share, settings.seed) == (
            0.8,
            0.8,
            42,
        )


def test_trees_are_independent_of_default_parallelism(spark, features, monkeypatch):
    monkeypatch.setattr(boosting, "_MIN_ROWS_PER_TASK", len(LABELLED) // 10)
    train_df = get_labelled_rows(read_features(spark, features), "train")
    root_splits = []
    for parallelism in (2, 4):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        model = fit_ensemble(train_df, replace(FEW_TREES_SETTINGS, n_trees=2))
        root_splits.append(
            [(tree.feature, tree.threshold, tree.cover) for tree in model.trees]
        )
    assert root_splits[0] == root_splits[1]


def fit_reference_isotonic(points: pd.DataFrame) -> np.ndarray:
    """Fit an isotonic regression using the max-min formula over interval win rates."""
    cum_wins, cum_counts = (
        np.append(0, points[name].cumsum()) for name in ("sum", "size")
    )

    def min_win_rate(start: int, index: int) -> float:
        return (
            (cum_wins[index + 1 :] - cum_wins[start])
            / (cum_counts[index + 1 :] - cum_counts[start])
        ).min()

    return np.array(
        [
            max(min_win_rate(start, i) for start in range(i + 1))
            for i in range(len(points))
        ]
    )
