"""Jobs that select and release the best saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkcast.errors import InputError
from rinkcast.frames import cached, checkpoint_dataframe, collect_records
from rinkcast.models.calibration import (
    CalibratedScorer,
    Calibration,
    Isotonic,
    Unchanged,
    apply_by_model,
    calibration_points,
)
from rinkcast.models.inspection import score_with_models
from rinkcast.models.outcome_counts import OutcomeCounts
from rinkcast.models.serving import build_scoring_pipeline
from rinkcast.models.stored import WinModel, find_model, load_model
from rinkcast.operators.features import get_labelled_rows, with_model_inputs
from rinkcast.operators.metrics import binary_metrics
from rinkcast.operators.splits import holdout_split
from rinkcast.plans.calibration import LOGGED_DECIMALS
from rinkcast.plans.reports import write_and_log_report
from rinkcast.schemas import GAME_KEY, GAME_STATES_SCHEMA, STATE_KEY_COLUMNS, TARGET
from rinkcast.session import map_concurrently
from rinkcast.sources import storage
from rinkcast.sources.feature_files import read_features
from rinkcast.sources.tables import read_table, write_table

_COMPARISON_DECIMALS = 9


def release_best_model(
    spark: SparkSession,
    candidates: str,
    features: str,
    states: str,
    output: str,
    *,
    fallback: str | None = None,
) -> DataFrame:
    """Calibrate and compare models, then publish the best model's probability for every state.

    `candidates` is a comma-separated list of NAME=LOCATION entries for logistic or tree models.
    Each isotonic calibration is fitted on the same half of the test games, and the model with the
    lowest log loss on the other half is selected. If there are no games to evaluate on, `fallback`
    is released, defaulting to the first candidate.
    """
    states_df = read_table(spark, states, needs=GAME_STATES_SCHEMA).selectExpr(
        *GAME_STATES_SCHEMA
    )
    scorers, best_name, best_loss = _select_best_model(
        spark, candidates, features, output, fallback
    )
    scorers[best_name].save(spark, f"{output}/scorer")
    scorers[best_name] = CalibratedScorer.load(spark, f"{output}/scorer")
    scored_df = with_model_inputs(states_df.distinct())
    for name, scorer in scorers.items():
        scored_df = scorer.score(scored_df, f"{name}_p").drop("raw_ps", "calibrated_ps")
    probabilities_df = scored_df.select(
        *STATE_KEY_COLUMNS,
        "season",
        *(f"{name}_p" for name in scorers),
        F.lit(best_name).alias("released_model"),
        F.lit(best_loss).cast("double").alias("final_log_loss"),
        F.col(f"{best_name}_p").alias("home_win_prob"),
    )
    return write_table(
        probabilities_df, f"{output}/win_probabilities", partition_by=["season"]
    )


def release_pipeline(
    spark: SparkSession,
    candidates: str,
    features: str,
    output: str,
    *,
    fallback: str | None = None,
) -> None:
    """Select a model as in `release_best_model` and save it as a single Spark ML pipeline.

    The pipeline is saved to ``pipeline`` under `output`. It derives features, scores and calibrates
    for both batch and streaming states.
    """
    location = f"{output}/pipeline"
    if storage.exists(spark, location) and not storage.has_entry(
        spark, location, "metadata"
    ):
        raise InputError(
            f"{location} holds something other than the output of an earlier run"
        )
    scorers, best_name, _ = _select_best_model(
        spark, candidates, features, output, fallback
    )
    pipeline = build_scoring_pipeline(
        *scorers[best_name].members[0], best_name, LOGGED_DECIMALS
    )
    pipeline.write().session(spark).overwrite().save(location)


def _select_best_model(
    spark: SparkSession,
    candidates: str,
    features: str,
    output: str,
    fallback: str | None,
) -> tuple[dict[str, CalibratedScorer], str, float | None]:
    """Return a calibrated scorer per candidate, plus the best model's name and log loss."""
    models = _load_candidates(spark, candidates)
    if fallback not in (None, *models):
        raise InputError(f"the fallback {fallback} is not among the candidates")
    with cached(get_labelled_rows(read_features(spark, features), "test")) as test_df:
        scored_df = score_with_models(
            test_df.join(holdout_split(test_df), GAME_KEY), models
        )
        rounded_prob = F.round("p", LOGGED_DECIMALS).alias("p")
        predictions_df = checkpoint_dataframe(
            scored_df.select("model", "holdout_set", TARGET, "label", rounded_prob)
        )

    def fit_calibration(name: str) -> Calibration:
        calibration_df = predictions_df.where(
            (F.col("model") == name) & (F.col("holdout_set") == "calibration")
        )
        has_both_classes = OutcomeCounts.of(calibration_df).has_both
        return (
            Isotonic.fit(calibration_points(calibration_df))
            if has_both_classes
            else Unchanged()
        )

    calibrations = dict(zip(models, map_concurrently(spark, fit_calibration, models)))
    metrics = _compute_calibration_metrics(
        apply_by_model(predictions_df.where("holdout_set = 'final'"), calibrations)
    )
    losses = [
        (round(row["log_loss"], _COMPARISON_DECIMALS), row["model"])
        for row in metrics
        if row["method"] == "isotonic"
    ]
    best_loss, best_name = min(losses, default=(None, fallback or next(iter(models))))
    write_and_log_report(
        spark,
        f"{output}/candidates.json",
        {"released_model": best_name, "metrics": metrics},
    )
    scorers = {
        name: CalibratedScorer([(model, calibrations[name])], LOGGED_DECIMALS, name)
        for name, model in models.items()
    }
    return scorers, best_name, best_loss


def _load_candidates(spark: SparkSession, candidates: str) -> dict[str, WinModel]:
    entries = [entry.partition("=") for entry in candidates.split(",")]
    if not all(name.isidentifier() and location for name, _, location in entries):
        raise InputError("list the candidates as NAME=LOCATION, separated by commas")
    # Models in a node table are selected by name; a trained model's directory holds only one model.
    return {
        name: find_model(spark, location, name) or load_model(spark, location)
        for name, _, location in entries
    }


def _compute_calibration_metrics(calibrated_df: DataFrame) -> list[dict]:
    """Compute each model's metrics before and after calibration."""
    methods = {
        "uncalibrated": F.col("p"),
        "isotonic": F.round("calibrated_p", LOGGED_DECIMALS),
    }
    unpivoted_df = calibrated_df.withColumns(methods).unpivot(
        ["model", "label"], list(methods), "method", "p"
    )
    return collect_records(binary_metrics(unpivoted_df, ["model", "method"]))
