"""Jobs that evaluate and compare models without modifying them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkcast.errors import InputError
from rinkcast.frames import checkpoint_dataframe, from_records, collect_records
from rinkcast.functions.probability import (
    correlation,
    predicted_label,
    round_for_comparison,
)
from rinkcast.joins import broadcast_if_few
from rinkcast.models.inspection import (
    IMPORTANCE_MEASURES,
    probe_lead_monotonicity,
    compute_feature_importance,
    score_with_models,
)
from rinkcast.models.stored import load_model
from rinkcast.models.trees import TreeEnsemble
from rinkcast.operators import comparison, forecasts, metrics
from rinkcast.operators.features import get_distinct_rows, get_labelled_rows
from rinkcast.operators.splits import DEFAULT_VALIDATION_SHARE, ordered_split
from rinkcast.plans.reports import (
    get_triggered_messages,
    write_and_log_report,
    format_text_table,
    write_records,
)
from rinkcast.schemas import FEATURE_KEY_COLUMNS, GAME_KEY, PREDICTIONS_SCHEMA, TARGET
from rinkcast.session import run_concurrently
from rinkcast.sources import storage
from rinkcast.sources.feature_files import read_features
from rinkcast.sources.tables import read_table, write_csv, write_json_lines, write_table

COMPARED_METRICS = (
    "roc_auc",
    "log_loss",
    "brier",
    "accuracy",
    "precision_score",
    "recall_score",
    "f1_score",
)


def report_model_metrics(
    spark: SparkSession, predictions: str, output: str
) -> DataFrame:
    """Evaluate every logged model on every split, and write the metrics as CSV and JSON."""
    predictions_df = read_table(
        spark, predictions, needs=PREDICTIONS_SCHEMA
    ).selectExpr(*PREDICTIONS_SCHEMA)
    metrics_df = metrics.binary_metrics(
        forecasts.get_distinct_labelled(predictions_df), forecasts.MODEL_AND_SPLIT
    )
    report_df = checkpoint_dataframe(metrics_df)
    run_concurrently(
        spark,
        lambda: write_csv(report_df, f"{output}/model_metrics.csv"),
        lambda: write_json_lines(report_df, f"{output}/model_metrics.json"),
    )
    return report_df


def score_feature_files(spark: SparkSession, features: str, models: str) -> DataFrame:
    """Score the feature files with every tree model in a node table, returning long-format rows."""
    features_df = get_distinct_rows(read_features(spark, features))
    predicted = predicted_label(round_for_comparison(F.col("p"))).alias("predicted")
    scored = score_with_models(features_df, _load_tree_models(spark, models))
    return scored.select(
        "model", *FEATURE_KEY_COLUMNS, "label", "margin", "p", predicted
    )


def compare_models(
    spark: SparkSession,
    features: str,
    baseline: str,
    tuned: str,
    output: str,
    *,
    baseline_name: str | None = None,
    tuned_name: str | None = None,
    validation_share: float = DEFAULT_VALIDATION_SHARE,
) -> DataFrame:
    """Compare a baseline and a tuned model on two subsets of the training data, split by game.

    Writes the metrics, ROC and calibration curve points, and probability histograms.
    """
    features_df = read_features(spark, features)
    train_keys = get_labelled_rows(
        features_df.select(*FEATURE_KEY_COLUMNS, TARGET), "train"
    )
    baseline_model, tuned_model, game_splits = run_concurrently(
        spark,
        lambda: load_model(spark, baseline, baseline_name),
        lambda: load_model(spark, tuned, tuned_name),
        lambda: ordered_split(train_keys, validation_share),
    )
    subsets = game_splits.selectExpr(GAME_KEY, "comparison_set AS subset").where(
        "subset <> 'train'"
    )
    evaluation_df = get_labelled_rows(features_df, "train").join(
        broadcast_if_few(subsets), GAME_KEY
    )
    group_by = ["model", "subset"]
    scored = score_with_models(
        evaluation_df, {"baseline": baseline_model, "tuned": tuned_model}
    )
    scored = checkpoint_dataframe(
        scored.select(*group_by, "label", round_for_comparison(F.col("p")).alias("p"))
    )

    baseline_auc = F.max(F.when(F.col("model") == "baseline", F.col("roc_auc")))
    metrics_df = (
        metrics.binary_metrics(scored, group_by)
        .select(*group_by, "n", *COMPARED_METRICS)
        .withColumns(
            comparison.auc_gains(baseline_auc.over(Window.partitionBy("subset")))
        )
    )
    results, *_ = run_concurrently(
        spark,
        lambda: sorted(
            collect_records(metrics_df), key=lambda row: (row["subset"], row["model"])
        ),
        lambda: write_table(
            metrics.roc_curve(scored, group_by), f"{output}/roc_points"
        ),
        lambda: write_csv(
            metrics.reliability_curve(scored, group_by), f"{output}/reliability.csv"
        ),
        lambda: write_csv(
            metrics.probability_histogram(scored, group_by), f"{output}/histograms.csv"
        ),
    )
    storage.write_text(
        spark,
        f"{output}/comparison.txt",
        format_text_table(results, metrics_df.columns),
    )
    return write_records(
        spark, f"{output}/comparison.csv", results, dict(metrics_df.dtypes)
    )


def measure_feature_importance(
    spark: SparkSession,
    features: str,
    models: str,
    output: str,
    *,
    by: str = "gain",
    top: int = 20,
) -> DataFrame:
    """Compute feature importance for each tree model on each feature file.

    Reports the `top` features ranked `by` count, gain or cover.
    """
    if by not in IMPORTANCE_MEASURES:
        raise InputError(
            f"features are ranked by one of {', '.join(IMPORTANCE_MEASURES)}"
        )
    features_df = get_distinct_rows(
        read_features(spark, features).where(F.col(TARGET).isNotNull())
    )
    importance_df = compute_feature_importance(
        features_df, _load_tree_models(spark, models)
    )
    report_df = write_table(importance_df, f"{output}/importance")
    top_features = report_df.where(F.col(f"{by}_rank") <= top).orderBy(
        "model", "split", f"{by}_rank"
    )
    write_and_log_report(
        spark,
        f"{output}/top_features.json",
        {"ranked_by": by, "features": collect_records(top_features)},
    )
    return report_df


def check_model_inversion(
    spark: SparkSession, features: str, models: str, output: str
) -> DataFrame:
    """Check that each stored model's home win probability increases with the home side's lead.

    The report also includes the correlation between the lead and the training label, and model
    predictions for test states in which the eventual winner is already two goals up.
    """
    features_df = read_features(spark, features)
    tree_models = _load_tree_models(spark, models)
    train_df = features_df.where("split = 'train'")
    probes = probe_lead_monotonicity(train_df, tree_models)
    correlation_df = train_df.agg(
        correlation(F.col("score_differential"), F.col(TARGET).cast("int"))
    )
    decisive_df = comparison.decisive_states(
        score_with_models(get_labelled_rows(features_df, "test"), tree_models)
    )
    results, (lead_correlation,), decisive_results = run_concurrently(
        spark,
        lambda: collect_records(probes),
        correlation_df.first,
        lambda: collect_records(decisive_df),
    )
    warnings = {
        f"{r['model']} is {r['verdict']}": r["verdict"] != "CORRECT" for r in results
    }
    report = {
        "lead_label_correlation": lead_correlation,
        "probes": results,
        "decisive_states": decisive_results,
        "warnings": get_triggered_messages(warnings),
    }
    write_and_log_report(spark, f"{output}/inversion_check.json", report)
    return from_records(spark, results, dict(probes.dtypes))


def _load_tree_models(spark: SparkSession, location: str) -> dict[str, TreeEnsemble]:
    models = TreeEnsemble.load_all(spark, location)
    if not models:
        raise InputError(f"no models at {location}")
    return models
