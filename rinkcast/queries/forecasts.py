"""Queries that evaluate and calibrate logged model forecasts."""

from pyspark.sql import DataFrame, SparkSession

from rinkcast.operators import clubs, comparison, forecasts, intervals, metrics
from rinkcast.operators.forecasts import MODEL_AND_SPLIT
from rinkcast.plans import archiving, calibration, evaluation
from rinkcast.queries import sql_parts as sql
from rinkcast.session import new_work_folder
from rinkcast.sources.tables import load_table, table_path

_WITH_STATES = f"{sql.DISTINCT_LABELLED_FORECASTS} JOIN {sql.DISTINCT_STATES} USING (game_id_unique, shot_id)"
_VAL = f"(FROM {sql.DISTINCT_LABELLED_FORECASTS} WHERE split = 'val')"
_TEST = """(
    SELECT DISTINCT model, game_id_unique, shot_id, label, p FROM predictions
    WHERE split = 'test' AND p BETWEEN 0 AND 1
)"""


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute probability and classification metrics per model and split."""
    predictions_path = table_path(data_dir, "predictions")
    return evaluation.report_model_metrics(
        spark, predictions_path, new_work_folder(spark, "metrics")
    )


MODEL_METRICS_SQL = sql.binary_metrics(sql.DISTINCT_LABELLED_FORECASTS, "model, split")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve per model and split."""
    return metrics.roc_curve(_load_labelled_forecasts(spark, data_dir), MODEL_AND_SPLIT)


ROC_CURVE_SQL = f"""
    SELECT DISTINCT model, split, p AS threshold,
        (sum(label) OVER above)::bigint AS true_positives,
        (sum(1 - label) OVER above)::bigint AS false_positives,
        true_positives / nullif(sum(label) OVER whole, 0) AS tpr,
        false_positives / nullif(sum(1 - label) OVER whole, 0) AS fpr
    FROM {sql.DISTINCT_LABELLED_FORECASTS}
    WINDOW whole AS (PARTITION BY model, split), above AS (whole ORDER BY p DESC)
    """


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply approximate ROC AUC per model and split, with guaranteed lower and upper bounds."""
    return metrics.approx_roc_auc(
        _load_labelled_forecasts(spark, data_dir), MODEL_AND_SPLIT
    )


def reliability_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed home win rates in ten probability bins."""
    return metrics.reliability_curve(
        _load_labelled_forecasts(spark, data_dir), MODEL_AND_SPLIT
    )


RELIABILITY_CURVE_SQL = f"""
    SELECT model, split, {sql.UPPER_CLOSED_BIN} AS bin_no, count(*) AS n, avg(p) AS mean_p,
        avg(label) AS home_win_rate
    FROM {sql.DISTINCT_LABELLED_FORECASTS} GROUP BY 1, 2, 3"""


def calibration_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected and maximum calibration error per model and split."""
    return metrics.calibration_errors(
        _load_labelled_forecasts(spark, data_dir), MODEL_AND_SPLIT
    )


CALIBRATION_ERRORS_SQL = sql.calibration_errors(
    sql.DISTINCT_LABELLED_FORECASTS, "model, split"
)


def prediction_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of predicted probabilities per model, split and label."""
    return metrics.probability_histogram(
        _load_labelled_forecasts(spark, data_dir), MODEL_AND_SPLIT
    )


PREDICTION_HISTOGRAM_SQL = f"""
    SELECT model, split, label, bin_no, bin_no / 30 AS bin_low, (bin_no + 1) / 30 AS bin_high,
        count(*) AS n
    FROM (SELECT *, least(floor(30 * p), 29)::int AS bin_no FROM {sql.DISTINCT_LABELLED_FORECASTS}) GROUP BY ALL"""


def model_gain_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate confidence intervals for pairwise model gains, with games as the sampling unit."""
    return intervals.gain_intervals(
        forecasts.filter_labelled(load_table(spark, data_dir, "predictions"))
    )


def archived_forecast_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive co-bucketed states and forecasts, then evaluate models by season and period."""
    input_paths = (
        table_path(data_dir, name) for name in ("game_states", "predictions")
    )
    archive_dir = new_work_folder(spark, "archive")
    parallelism = spark.sparkContext.defaultParallelism
    archiving.archive_seasons(spark, *input_paths, archive_dir, n_buckets=parallelism)
    return archiving.report_archived_forecasts(spark, archive_dir)


ARCHIVED_FORECAST_QUALITY_SQL = f"""
    SELECT model, season, least(period, 4) AS period, count(*) AS n,
        {sql.log_loss("p")} AS log_loss, avg((p - label) ** 2) AS brier,
        avg(((p >= 0.5)::int = label)::int) AS accuracy, avg(p - label) AS home_bias
    FROM {_WITH_STATES} GROUP BY 1, 2, 3"""


def model_improvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metric improvements for each pair of models on the shots both have forecasts for."""
    predictions_df = load_table(spark, data_dir, "predictions")
    return comparison.pairwise_improvement(forecasts.filter_labelled(predictions_df))


MODEL_IMPROVEMENT_SQL = f"""
    WITH shared AS (
        SELECT a.*, b.model AS rival
        FROM {sql.DISTINCT_LABELLED_FORECASTS} a JOIN {sql.DISTINCT_LABELLED_FORECASTS} b USING (split, game_id_unique, shot_id)
        WHERE a.model <> b.model
    ), measured AS ({sql.binary_metrics("shared", "split, model, rival")})
    SELECT b.split, b.model AS baseline, c.model AS candidate, b.n,
        100 * (1 - c.brier / nullif(b.brier, 0)) AS brier_gain_pct,
        100 * (1 - c.log_loss / nullif(b.log_loss, 0)) AS log_loss_gain_pct,
        c.roc_auc - b.roc_auc AS auc_gain, 100 * auc_gain / nullif(b.roc_auc, 0) AS auc_gain_pct
    FROM measured b JOIN measured c ON (b.split, b.model, b.rival) = (c.split, c.rival, c.model)"""


def performance_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check test split metrics against the release thresholds and flag the best model."""
    test_df = _load_labelled_forecasts(spark, data_dir).where("split = 'test'")
    return comparison.performance_gate(metrics.binary_metrics(test_df, ["model"]))


PERFORMANCE_GATE_SQL = f"""
    WITH tested AS (FROM ({MODEL_METRICS_SQL}) WHERE split = 'test'),
    gates(model, metric, metric_value, threshold, passed) AS (
        SELECT model, 'log_loss', log_loss, 0.69::double, log_loss <= 0.69 FROM tested UNION ALL
        SELECT model, 'roc_auc', roc_auc, 0.60, (roc_auc >= 0.60) IS TRUE FROM tested UNION ALL
        SELECT model, 'brier', brier, 0.25, brier <= 0.25 FROM tested UNION ALL
        SELECT model, 'accuracy', accuracy, 0.58, accuracy >= 0.58 FROM tested
    )
    SELECT *, bool_and(passed) OVER (PARTITION BY model) AS model_passed,
        model = (SELECT first(model ORDER BY round(log_loss, 9), model) FROM tested) AS is_best
    FROM gates"""


def probability_by_score_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each model's mean home win probability is non-decreasing in score differential."""
    return comparison.probability_by_margin(
        _load_forecasts_with_states(spark, data_dir, "score_differential")
    )


PROBABILITY_BY_SCORE_MARGIN_SQL = f"""
    SELECT model, score_differential, count(*) AS n, avg(p) AS mean_p, avg(label) AS home_win_rate,
        (round(avg(p), 9) < lag(round(avg(p), 9)) OVER (
            PARTITION BY model ORDER BY score_differential)) IS TRUE AS falls
    FROM {_WITH_STATES} WHERE score_differential IS NOT NULL GROUP BY 1, 2"""


def decisive_state_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that models favour the winner in test states where it leads by at least two goals."""
    test_df = _load_forecasts_with_states(spark, data_dir, "score_differential").where(
        "split = 'test'"
    )
    return comparison.decisive_states(test_df)


DECISIVE_STATE_CHECK_SQL = f"""
    SELECT model, if(label = 1, 'HOME', 'AWAY') AS winner, count(*) AS n, avg(p) AS mean_p,
        count(*) FILTER (if(label = 1, p > 0.5, p < 0.5)) AS n_correct,
        n_correct / n AS correct_share
    FROM {_WITH_STATES}
    WHERE split = 'test' AND if(label = 1, score_differential > 1, score_differential < -1)
    GROUP BY 1, 2"""


def team_forecast_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed win rates per model, season and team."""
    return clubs.forecast_quality(
        _load_forecasts_with_states(spark, data_dir, "season", *clubs.TEAM_CODE_COLUMNS)
    )


TEAM_FORECAST_QUALITY_SQL = f"""
    WITH sides(model, season, game, team_code, chance, outcome) AS (
        SELECT model, season, game_id_unique, home_team_code, p, label FROM {_WITH_STATES}
        UNION ALL
        SELECT model, season, game_id_unique, away_team_code, 1 - p, 1 - label FROM {_WITH_STATES}
    )
    SELECT model, season, team_code, count(*) AS n, count(DISTINCT game) AS n_games,
        avg(chance) AS mean_chance, avg(outcome) AS win_rate, avg((chance - outcome) ^ 2) AS brier
    FROM sides WHERE team_code IS NOT NULL GROUP BY ALL"""


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit isotonic calibration per model on the validation split and apply it to the test split."""
    predictions_path = table_path(data_dir, "predictions")
    output_dir = new_work_folder(spark, "isotonic")
    return calibration.calibrate_forecasts(
        spark, predictions_path, output_dir, method="isotonic"
    )


ISOTONIC_CALIBRATION_SQL = sql.isotonic(_VAL, _TEST)


def sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit sigmoid calibration per model on the validation split and apply it to the test split."""
    predictions_path = table_path(data_dir, "predictions")
    output_dir = new_work_folder(spark, "sigmoid")
    return calibration.calibrate_forecasts(
        spark, predictions_path, output_dir, method="sigmoid"
    )


SIGMOID_CALIBRATION_SQL = sql.sigmoid(_VAL, _TEST)


def calibration_by_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate isotonic calibration by score margin, period, time remaining and strength state."""
    input_paths = (
        table_path(data_dir, name) for name in ("predictions", "game_states")
    )
    output_dir = new_work_folder(spark, "contexts")
    return calibration.report_calibration_by_context(spark, *input_paths, output_dir)


CALIBRATION_BY_CONTEXT_SQL = f"""
    WITH situated AS (
        SELECT model, label, p, round(calibrated_p, 9) AS q,
            CASE WHEN abs(score_differential) <= 1 THEN 'close'
                WHEN abs(score_differential) > 1 THEN 'blowout' END AS score,
            if(s.period > 3, 'OT', 'Period ' || s.period) AS period,
            CASE WHEN game_seconds_remaining <= 300 THEN 'final'
                WHEN game_seconds_remaining <= 900 THEN 'mid' ELSE 'early' END AS time_left,
            strength_state AS strength
        FROM ({ISOTONIC_CALIBRATION_SQL})
        JOIN {sql.DISTINCT_STATES} s USING (game_id_unique, shot_id) WHERE label IN (0, 1)
    )
    SELECT model, dimension, context, count(*) AS n, avg((p - label) ^ 2) AS brier_raw,
        avg((q - label) ^ 2) AS brier_calibrated, brier_calibrated - brier_raw AS brier_change,
        {sql.log_loss("p")} AS log_loss_raw, {sql.log_loss("q")} AS log_loss_calibrated
    FROM (UNPIVOT situated ON score, period, time_left, strength INTO NAME dimension VALUE context)
    GROUP BY 1, 2, 3
    HAVING n > CASE dimension WHEN 'period' THEN 50 WHEN 'strength' THEN 200 ELSE 0 END"""


def _load_labelled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.get_distinct_labelled(load_table(spark, data_dir, "predictions"))


def _load_forecasts_with_states(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    states_df = load_table(spark, data_dir, "game_states")
    return forecasts.join_states(
        _load_labelled_forecasts(spark, data_dir), states_df, columns
    )
