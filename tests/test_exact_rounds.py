"""Tests for how much data training reads with one boosting round per pass."""

from unittest.mock import patch

from rinkcast.models import boosting
from rinkcast.models.tree_choice import BoostingSettings
from tests.fitting import get_checkpoint_file_sizes, make_synthetic_matrix

EXACT_SETTINGS = BoostingSettings(learning_rate=0.01, max_depth=2, rounds_per_pass=1)


def test_exact_round_reads_leaf_indices_for_limited_number_of_rounds(
    spark, monkeypatch
):
    matrix = make_synthetic_matrix(spark)
    monkeypatch.setattr(boosting, "_MIN_BINNED_ROWS", 1)
    boosting.Booster(matrix, EXACT_SETTINGS).grow_to(1)
    existing_files = get_checkpoint_file_sizes(spark)
    booster = boosting.Booster(matrix, EXACT_SETTINGS).grow_to(12)
    checkpoint_bytes = sum(
        size
        for path, size in get_checkpoint_file_sizes(spark).items()
        if path not in existing_files
    )
    assert 0 < checkpoint_bytes < 25 * matrix.counts.rows
    with patch.object(boosting, "_REPLAYED_ROUNDS", 50):
        assert (
            boosting.Booster(matrix, EXACT_SETTINGS).grow_to(12).trees == booster.trees
        )
