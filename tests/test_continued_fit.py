"""Tests for warm-starting training from saved trees."""

from rinkcast.models import boosting
from rinkcast.models.tree_choice import BoostingSettings
from rinkcast.models.tree_kernels import Node
from tests.fitting import make_synthetic_matrix


def test_warm_start_trees_score_each_row_once(spark, monkeypatch):
    matrix = make_synthetic_matrix(spark)
    scored_row_count = spark.sparkContext.accumulator(0)
    original_margin_by = boosting.margin_by

    def spy_on_margin_by(*args):
        margins = original_margin_by(*args)
        scored_row_count.add(len(margins))
        return margins

    monkeypatch.setattr(boosting, "margin_by", spy_on_margin_by)
    monkeypatch.setattr(boosting, "_MIN_BINNED_ROWS", 1)
    initial_trees = [Node(2.0, 0.0, "a", 10.0, 1.0, Node(1.0, -0.5), Node(1.0, 0.5))]
    settings = BoostingSettings(max_depth=2, refresh_after=0.1, rounds_per_pass=1)
    booster = boosting.Booster(matrix, settings, initial_trees).grow_to(3)
    assert scored_row_count.value == matrix.counts.rows
    margins_df = booster.margins().withColumn(
        "walked", booster.ensemble().margin_of_vector("features")
    )
    assert (
        margins_df.where("abs(margin - walked) < 1e-12").count() == matrix.counts.rows
    )
