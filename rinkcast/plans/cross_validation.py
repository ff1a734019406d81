"""Tune the logistic model's regularization penalty with k-fold cross-validation grouped by game."""

import statistics
from collections.abc import Sequence
from contextlib import ExitStack
from functools import cache, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkcast.errors import InputError
from rinkcast.frames import cached, compute_fingerprint
from rinkcast.models.encoding import Encoding
from rinkcast.models.linear import LinearModel, prepared_rows
from rinkcast.models.outcome_counts import OutcomeCounts
from rinkcast.operators.features import get_labelled_rows
from rinkcast.operators.metrics import binary_metrics
from rinkcast.operators.splits import with_folds
from rinkcast.plans.reports import (
    get_triggered_messages,
    write_and_log_report,
    write_records,
)
from rinkcast.schemas import MODEL_INPUTS_SCHEMA
from rinkcast.session import map_concurrently
from rinkcast.sources.feature_files import read_features
from rinkcast.sources.journal import Journal

PENALTIES = (1.0, 10.0, 100.0, 1000.0, 10000.0)

FOLD_RESULTS_SCHEMA = {
    "penalty": "double",
    "fold": "int",
    "n_fit": "bigint",
    "n_validation": "bigint",
    "log_loss": "double",
    "roc_auc": "double",
    "mean_log_loss": "double",
    "sd_log_loss": "double",
    "penalty_rank": "int",
}


def cross_validate_logistic_model(
    spark: SparkSession,
    features: str,
    output: str,
    *,
    penalties: Sequence[float] = PENALTIES,
    n_folds: int = 5,
    parallelism: int = 5,
) -> DataFrame:
    """Evaluate each penalty on each fold of games, and refit the best on all training rows.

    A fold's encoding, scaling and class weights are fitted on the other folds only. Each result is
    journaled on completion, so restarting or adding penalties does not repeat finished fits. With
    fewer games than folds, the result is empty and no model is saved.
    """
    if n_folds < 2 or parallelism < 1 or min(penalties, default=0) <= 0:
        raise InputError(
            "cross-validation needs two or more folds and positive penalties"
        )
    penalty_grid = sorted(set(map(float, penalties)))
    with cached(get_labelled_rows(read_features(spark, features), "train")) as train_df:
        rows = with_folds(train_df, n_folds)
    results = []
    if not rows.where(F.col("fold") == n_folds - 1).isEmpty():
        fingerprint = compute_fingerprint(
            rows.select("fold", "label", *MODEL_INPUTS_SCHEMA)
        )
        evaluate = partial(
            _evaluate_fold,
            rows,
            penalty_grid,
            Journal(spark, f"{output}/journal", fingerprint),
        )
        results_by_fold = map_concurrently(spark, evaluate, range(n_folds), parallelism)
        results = _rank_penalties(list(zip(*results_by_fold)))

    best = next(
        (result for result in results if result["mean_log_loss"] is not None), {}
    )
    if best:
        model = LinearModel.fit(rows, OutcomeCounts.of(rows), best["penalty"])
        model.save(spark, f"{output}/model")
    best_setting = {
        name: best.get(name) for name in ("penalty", "mean_log_loss", "sd_log_loss")
    }
    warnings = get_triggered_messages(
        {"no fold could be fitted, so no model was saved": not best}
    )
    write_and_log_report(
        spark, f"{output}/best_setting.json", {**best_setting, "warnings": warnings}
    )
    return write_records(spark, f"{output}/results.csv", results, FOLD_RESULTS_SCHEMA)


def _evaluate_fold(
    rows: DataFrame, penalties: Sequence[float], journal: Journal, fold: int
) -> list[dict[str, Any]]:
    """Return the validation metrics for each penalty on one fold."""
    train_df = rows.where(F.col("fold") != fold)
    validation_df = rows.where(F.col("fold") == fold)
    counts = OutcomeCounts.of(train_df)
    exit_stack = ExitStack()
    get_prepared_rows = cache(
        lambda: exit_stack.enter_context(prepared_rows(train_df, counts))
    )

    def evaluate_penalty(penalty: float) -> dict[str, float | None]:
        if not counts.has_both:
            return {"log_loss": None, "roc_auc": None}
        forecasts = LinearModel.fit(
            train_df, counts, penalty, prepared=get_prepared_rows()
        ).score(validation_df)
        return (
            binary_metrics(forecasts, []).select("log_loss", "roc_auc").first().asDict()
        )

    split_sizes = {"n_fit": counts.rows, "n_validation": validation_df.count()}
    journal_keys = {
        penalty: {"penalty": penalty, "fold": fold + 1} for penalty in penalties
    }
    with exit_stack:
        return [
            key | split_sizes | journal.result(key, partial(evaluate_penalty, penalty))
            for penalty, key in journal_keys.items()
        ]


def _rank_penalties(
    results_by_penalty: Sequence[Sequence[dict[str, Any]]],
) -> list[dict[str, Any]]:
    """Add each penalty's log loss mean, standard deviation and rank to its results, best first."""

    def add_summary_stats(
        fold_results: Sequence[dict[str, Any]],
    ) -> list[dict[str, Any]]:
        losses = [
            fold["log_loss"] for fold in fold_results if fold["log_loss"] is not None
        ]
        mean = statistics.fmean(losses) if losses else None
        stddev = statistics.stdev(losses) if len(losses) > 1 else None
        return [
            fold | {"mean_log_loss": mean, "sd_log_loss": stddev}
            for fold in fold_results
        ]

    def sort_key(fold_results: Sequence[dict[str, Any]]) -> tuple:
        mean = fold_results[0]["mean_log_loss"]
        return mean is None, mean or 0, fold_results[0]["penalty"]

    ranked = enumerate(
        sorted(map(add_summary_stats, results_by_penalty), key=sort_key), start=1
    )
    return [
        fold | {"penalty_rank": rank}
        for rank, fold_results in ranked
        for fold in fold_results
    ]
