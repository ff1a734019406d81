"""Helpers for building a small synthetic training matrix and measuring checkpoint disk usage."""

from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from rinkcast.models import boosting
from rinkcast.models.encoding import Encoding


def make_synthetic_rows(spark: SparkSession, n_rows: int = 3000) -> DataFrame:
    """Generate rows with four features and a noisy label that depends on the first three."""
    cardinalities = {"a": 20, "b": 7, "c": 2, "d": 3}
    features = (
        f"pmod(hash(id, '{name}'), {n}) AS {name}" for name, n in cardinalities.items()
    )
    keys = ("id div 10 AS game_id_unique", "id AS shot_id")
    label = "int(pmod(hash(shot_id), 100) < 2 * a + b * b + 15 * c) AS label"
    return (
        spark.range(0, n_rows, 1, 2).selectExpr(*keys, *features).selectExpr("*", label)
    )


def make_synthetic_matrix(
    spark: SparkSession, n_rows: int = 3000
) -> boosting.TrainingMatrix:
    with patch.object(boosting, "_MIN_ROWS_PER_TASK", n_rows // 2):
        return boosting.TrainingMatrix.of(
            make_synthetic_rows(spark, n_rows), Encoding(list("abcd"))
        )


def get_checkpoint_file_sizes(spark: SparkSession) -> dict[Path, int]:
    """Return the size in bytes of each of the session's checkpoint files."""
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    return {
        path: path.stat().st_size
        for path in checkpoint_dir.glob("*/part-*")
        if path.exists()
    }
