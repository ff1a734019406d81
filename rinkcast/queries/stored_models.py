"""Queries for scoring, inspecting and explaining the stored models."""

from pyspark.sql import DataFrame, SparkSession

from rinkcast.models import inspection
from rinkcast.models.linear import LinearModel
from rinkcast.models.trees import TreeEnsemble, split_importance
from rinkcast.operators.features import get_distinct_rows, with_model_inputs
from rinkcast.operators.outcomes import label_shots
from rinkcast.operators.players import rank_by_win_probability_added
from rinkcast.operators.states import build_game_states
from rinkcast.plans import calibration, evaluation, publishing, release
from rinkcast.queries import sql_parts as sql
from rinkcast.queries.features import (
    CALIBRATION_HOLDOUT_SPLIT_SQL,
    ORDERED_VALIDATION_SPLIT_SQL,
)
from rinkcast.queries.shots import BUILD_GAME_STATES_SQL
from rinkcast.schemas import FEATURE_KEY_COLUMNS, GAME_STATES_SCHEMA
from rinkcast.session import new_work_folder
from rinkcast.sources.tables import load_table, table_path
from rinkcast.streaming import feed

BASELINE, TUNED = "baseline", "tuned"

_FEATURE_ROWS = "(SELECT DISTINCT *, target_home_win::int AS label FROM feature_rows)"


def score_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score both feature files with every stored tree model and return a long-format table."""
    return evaluation.score_feature_files(
        spark, *_get_feature_and_model_paths(data_dir)
    )


SCORE_FEATURE_FILES_SQL = f"""
    SELECT model, split, game_id_unique, shot_id, label, margin, p,
        (round(p, 9) >= 0.5)::int AS predicted
    FROM ({sql.tree_scores(_FEATURE_ROWS)})"""


def publish_win_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored game state with the tuned model and publish the dashboard table."""
    input_paths = (
        table_path(data_dir, name) for name in ("game_states", "model_nodes")
    )
    output_dir = new_work_folder(spark, "win-probabilities")
    return publishing.publish_win_probabilities(
        spark, *input_paths, output_dir, model_name=TUNED
    )


PUBLISH_WIN_PROBABILITIES_SQL = f"""
    WITH inputs AS ({sql.model_inputs(sql.DISTINCT_STATES)})
    SELECT game_id_unique, shot_id, season, period, time_elapsed,
        time_elapsed / 60 AS minutes_elapsed, home_team_code, away_team_code, score_differential,
        strength_state, cumulative_home_xg AS home_xg, cumulative_away_xg AS away_xg,
        p AS home_win_prob, 1 - p AS away_win_prob
    FROM ({sql.tree_scores("inputs")}) WHERE model = 'tuned'"""


def publish_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all dashboard tables, using the tuned model for scores and explanations."""
    input_paths = (table_path(data_dir, name) for name in ("shots", "model_nodes"))
    output_dir = new_work_folder(spark, "dashboard")
    return publishing.publish_dashboard(
        spark, *input_paths, output_dir, model_name=TUNED
    )


def player_win_probability_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each season's shooters by the win probability their shots added for their team."""
    shots = load_table(spark, data_dir, "shots")
    model = TreeEnsemble.load(spark, table_path(data_dir, "model_nodes"), TUNED)
    states = build_game_states(label_shots(shots))
    return rank_by_win_probability_added(model.score(with_model_inputs(states)), shots)


SCORED_SHOTS_SQL = f"""
    WITH built AS (SELECT {", ".join(GAME_STATES_SCHEMA)} FROM ({BUILD_GAME_STATES_SQL})),
    inputs AS MATERIALIZED ({sql.model_inputs("built")})
    FROM ({sql.tree_scores("inputs")}) WHERE model = 'tuned'"""

PLAYER_WIN_PROBABILITY_ADDED_SQL = f"""
    WITH changes AS (
        SELECT season, game_id, shot_id, coalesce(
            lead(p) OVER (PARTITION BY season, game_id ORDER BY time_elapsed, shot_id),
            target_home_win::int, p) - p AS change
        FROM ({SCORED_SHOTS_SQL})
    ), without_shootout AS (
        SELECT season, game_id FROM shots
        GROUP BY ALL HAVING max(period) < 5 OR bool_or(is_playoff_game)
    ), shooters AS (
        SELECT season, shooter_player_id, count(DISTINCT game_id) AS n_games, count(*) AS n_shots,
            count(*) FILTER (is_goal) AS n_goals,
            round(sum(if(team = 'HOME', change, -change)), 6) AS probability_added
        FROM {sql.DISTINCT_SHOTS} JOIN changes USING (season, game_id, shot_id)
        JOIN without_shootout USING (season, game_id)
        WHERE team IN ('HOME', 'AWAY') AND shooter_player_id IS NOT NULL GROUP BY ALL
    )
    SELECT *, (row_number() OVER (
        PARTITION BY season ORDER BY probability_added DESC, shooter_player_id))::int AS season_rank
    FROM shooters"""


def measured_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each tree model's features by split count, gain and cover on each feature file."""
    input_paths = _get_feature_and_model_paths(data_dir)
    output_dir = new_work_folder(spark, "importance")
    return evaluation.measure_feature_importance(spark, *input_paths, output_dir)


MEASURED_FEATURE_IMPORTANCE_SQL = f"""
    WITH RECURSIVE walk AS (
        SELECT r.*, n.node_id FROM {_FEATURE_ROWS} r, model_nodes n
        WHERE n.node_depth = 0 AND label IS NOT NULL
        UNION ALL
        SELECT w.* REPLACE (
            if({sql.model_input_by_name("n.feature")} < n.threshold, n.yes_id, n.no_id) AS node_id)
        FROM walk w JOIN model_nodes n ON n.node_id = w.node_id WHERE n.feature IS NOT NULL
    ), visits AS (
        SELECT split, node_id, label, 1 / (1 + exp(-coalesce(sum(leaf_value) OVER (
            PARTITION BY model, split, game_id_unique, shot_id ORDER BY tree_no, node_depth
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS p
        FROM walk JOIN model_nodes USING (node_id)
    ), reached AS (
        SELECT split, node_id, sum(p * (1 - p)) AS h, pow(sum(label - p), 2) / (h + 1) AS worth
        FROM visits GROUP BY split, node_id
    ), features AS (
        SELECT model, s.split, feature, count(*) AS n_nodes,
            round(avg(coalesce(y.worth, 0) + coalesce(o.worth, 0) - coalesce(r.worth, 0)), 6)
                AS mean_gain,
            round(avg(coalesce(r.h, 0)), 6) AS mean_cover
        FROM model_nodes n CROSS JOIN (SELECT DISTINCT split FROM reached) s
        LEFT JOIN reached r ON r.split = s.split AND r.node_id = n.node_id
        LEFT JOIN reached y ON y.split = s.split AND y.node_id = n.yes_id
        LEFT JOIN reached o ON o.split = s.split AND o.node_id = n.no_id
        WHERE feature IS NOT NULL GROUP BY ALL
    )
    SELECT *, (row_number() OVER (w ORDER BY n_nodes DESC, feature))::int AS count_rank,
        (row_number() OVER (w ORDER BY mean_gain DESC, feature))::int AS gain_rank,
        (row_number() OVER (w ORDER BY mean_cover DESC, feature))::int AS cover_rank
    FROM features WINDOW w AS (PARTITION BY model, split)"""


def compare_baseline_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline and tuned models on held-out games."""
    features_path, models_path = _get_feature_and_model_paths(data_dir)
    output_dir = new_work_folder(spark, "comparison")
    return evaluation.compare_models(
        spark,
        features_path,
        models_path,
        models_path,
        output_dir,
        baseline_name=BASELINE,
        tuned_name=TUNED,
    )


COMPARE_BASELINE_TUNED_SQL = f"""
    WITH scored AS (
        SELECT model, comparison_set AS subset, label, round(p, 9) AS p
        FROM ({SCORE_FEATURE_FILES_SQL})
        JOIN ({ORDERED_VALIDATION_SPLIT_SQL}) USING (game_id_unique)
        WHERE split = 'train' AND label IS NOT NULL AND subset <> 'train'
            AND model IN ('baseline', 'tuned')
    ), measured AS ({sql.binary_metrics("scored", "model, subset")})
    SELECT m.model, subset, m.n, m.roc_auc, m.log_loss, m.brier, m.accuracy, m.precision_score,
        m.recall_score, m.f1_score, m.roc_auc - b.roc_auc AS auc_gain,
        100 * auc_gain / nullif(b.roc_auc, 0) AS auc_gain_pct
    FROM measured m JOIN measured b USING (subset) WHERE b.model = 'baseline'"""


def calibrate_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the tuned model on half of the test games and evaluate it on the other half."""
    input_paths = _get_feature_and_model_paths(data_dir)
    output_dir = new_work_folder(spark, "calibration")
    return calibration.calibrate_and_report(
        spark, *input_paths, output_dir, model_name=TUNED
    )


CALIBRATE_AND_REPORT_SQL = f"""
    WITH scored AS MATERIALIZED (
        SELECT model, holdout_set, label, round(p, 6) AS p
        FROM ({SCORE_FEATURE_FILES_SQL})
        JOIN ({CALIBRATION_HOLDOUT_SPLIT_SQL}) USING (game_id_unique)
        WHERE split = 'test' AND label IS NOT NULL AND model = 'tuned'
    ), fitting AS (FROM scored WHERE holdout_set = 'calibration'),
    measuring AS (FROM scored WHERE holdout_set = 'final'), methods AS MATERIALIZED (
        SELECT 'uncalibrated' AS method, label, p FROM measuring
        UNION ALL SELECT 'isotonic', label, round(calibrated_p, 6)
        FROM ({sql.isotonic("fitting", "measuring")})
        WHERE (SELECT count(DISTINCT label) FROM fitting) = 2
        UNION ALL SELECT 'sigmoid', label, round(calibrated_p, 6)
        FROM ({sql.sigmoid("fitting", "measuring")})
    )
    SELECT method, (SELECT count(*) FROM fitting) AS n_calibration, n AS n_final, brier, log_loss,
        roc_auc, ece, mce
    FROM ({sql.binary_metrics("methods", "method")})
    JOIN ({sql.calibration_errors("methods", "method")}) USING (method, n)"""


def release_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate and compare all stored models, then publish the best one's score for each state."""
    input_paths = (
        table_path(data_dir, name) for name in ("feature_rows", "game_states")
    )
    candidates = _build_candidate_spec(data_dir)
    output_dir = new_work_folder(spark, "release")
    return release.release_best_model(
        spark, candidates, *input_paths, output_dir, fallback=TUNED
    )


def stream_serve_released_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the best calibrated model as a pipeline and serve it on the live feed."""
    features_path, feed_path = (
        table_path(data_dir, name) for name in ("feature_rows", "shot_feed")
    )
    output_dir = new_work_folder(spark, "serving")
    release.release_pipeline(
        spark,
        _build_candidate_spec(data_dir),
        features_path,
        output_dir,
        fallback=TUNED,
    )
    return feed.serve_win_probabilities(
        spark, feed_path, f"{output_dir}/pipeline", f"{output_dir}/live"
    )


def _build_candidate_spec(data_dir: str) -> str:
    nodes_path, terms_path = (
        table_path(data_dir, name) for name in ("model_nodes", "model_terms")
    )
    return f"{BASELINE}={nodes_path},{TUNED}={nodes_path},linear={terms_path}"


def _candidate_scores_sql(rows: str, columns: str) -> str:
    term_sql = f"coefficient * ({sql.model_input_by_name('feature')} - center) / spread"
    return f"""SELECT *, round(raw_p, 6) AS p FROM (
        SELECT {columns}, model, p AS raw_p FROM ({sql.tree_scores(rows)})
        WHERE model IN ('baseline', 'tuned')
        UNION ALL SELECT {columns}, 'linear', 1 / (1 + exp(-sum({term_sql})))
        FROM {rows}, model_terms GROUP BY {columns})"""


def _release_ctes(states: str, columns: str) -> str:
    """Build the CTEs `calibrated` (`columns` of `states` per candidate) and `choice` (best model)."""
    return f"""
    WITH tested AS MATERIALIZED (
        SELECT f.*, holdout_set FROM {_FEATURE_ROWS} f
        JOIN ({CALIBRATION_HOLDOUT_SPLIT_SQL}) USING (game_id_unique)
        WHERE split = 'test' AND label IS NOT NULL
    ), inputs AS MATERIALIZED ({sql.model_inputs(states)}), scored AS MATERIALIZED (
        ({_candidate_scores_sql("tested", "game_id_unique, shot_id, holdout_set, label")})
        UNION ALL BY NAME ({_candidate_scores_sql("inputs", columns)})
    ), fitting AS (FROM scored WHERE holdout_set = 'calibration'), calibrated AS MATERIALIZED (
        FROM ({sql.isotonic("fitting", "scored")})
        WHERE (SELECT count(DISTINCT label) FROM fitting) = 2
        UNION ALL SELECT *, p FROM scored WHERE (SELECT count(DISTINCT label) FROM fitting) < 2
    ), best AS (
        SELECT model, round({sql.log_loss("round(calibrated_p, 6)")}, 9) AS loss
        FROM calibrated WHERE holdout_set = 'final' GROUP BY model ORDER BY loss, model LIMIT 1
    ), choice AS (
        SELECT coalesce(min(model), 'tuned') AS released_model, min(loss) AS final_log_loss
        FROM best
    )"""


RELEASE_BEST_MODEL_SQL = f"""{_release_ctes(sql.DISTINCT_STATES, "game_id_unique, shot_id, season")}
    SELECT game_id_unique, shot_id, season,
        max(calibrated_p) FILTER (model = 'baseline') AS baseline_p,
        max(calibrated_p) FILTER (model = 'tuned') AS tuned_p,
        max(calibrated_p) FILTER (model = 'linear') AS linear_p, released_model, final_log_loss,
        max(calibrated_p) FILTER (model = released_model) AS home_win_prob
    FROM calibrated, choice WHERE holdout_set IS NULL GROUP BY ALL"""

_LIVE_STATES = f"({sql.with_situation_columns(f'({sql.timelines(sql.TIMED_FEED)})')})"
_LIVE_LEADS = "period, time_elapsed, score_differential"
_LIVE_KEPT = (
    f"season, game_id, shot_id, {_LIVE_LEADS}, xg_differential, shot_differential"
)

STREAM_SERVE_RELEASED_MODEL_SQL = f"""{_release_ctes(_LIVE_STATES, _LIVE_KEPT)}
    SELECT season, game_id, shot_id,
        row_number() OVER (PARTITION BY season, game_id ORDER BY time_elapsed, shot_id)::int
            AS point_no,
        {_LIVE_LEADS}, round(xg_differential, 6) AS xg_differential, shot_differential,
        released_model, raw_p, calibrated_p AS home_win_prob
    FROM calibrated, choice WHERE holdout_set IS NULL AND model = released_model"""


def check_model_inversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each model's win probability increases with the lead in an average game state."""
    input_paths = _get_feature_and_model_paths(data_dir)
    output_dir = new_work_folder(spark, "inversion")
    return evaluation.check_model_inversion(spark, *input_paths, output_dir)


CHECK_MODEL_INVERSION_SQL = f"""
    WITH probes AS (
        SELECT * REPLACE (unnest([-2, -1, 0, 1, 2]) AS score_differential) FROM (
            SELECT coalesce(avg(COLUMNS(* EXCLUDE (split, strength_state))::double), 0)
            FROM feature_rows WHERE split = 'train'
        )
    ), curves AS (
        SELECT *, list(round(p, 9)) OVER (PARTITION BY model ORDER BY score_differential
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS curve
        FROM ({sql.tree_scores("probes")})
    )
    SELECT model, score_differential, p AS home_win_prob,
        CASE curve WHEN list_sort(curve) THEN 'CORRECT'
            WHEN list_reverse_sort(curve) THEN 'INVERTED'
            ELSE 'NON_MONOTONIC' END AS verdict
    FROM curves"""


def stored_model_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of both tree models by split count, with gain and cover."""
    return split_importance(
        load_table(spark, data_dir, "model_nodes"), [BASELINE, TUNED]
    )


STORED_MODEL_IMPORTANCE_SQL = """
    WITH used AS (
        SELECT model, feature, count(*) AS splits, avg(gain) AS gain, avg(cover) AS cover,
            row_number() OVER (PARTITION BY model ORDER BY count(*) DESC, feature)::int AS place
        FROM model_nodes WHERE feature IS NOT NULL GROUP BY model, feature
    )
    SELECT feature, coalesce(b.splits, 0) AS baseline_splits, b.gain AS baseline_gain,
        b.cover AS baseline_cover, b.place AS baseline_rank, coalesce(t.splits, 0) AS tuned_splits,
        t.gain AS tuned_gain, t.cover AS tuned_cover, t.place AS tuned_rank
    FROM (FROM used WHERE model = 'baseline') b
    FULL JOIN (FROM used WHERE model = 'tuned') t USING (feature)"""


def linear_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature row's ten largest feature contributions for the stored linear model."""
    model = LinearModel.from_terms(load_table(spark, data_dir, "model_terms"))
    features = get_distinct_rows(load_table(spark, data_dir, "feature_rows"))
    return inspection.explain_linear(features, model, keep=FEATURE_KEY_COLUMNS)


LINEAR_CONTRIBUTIONS_SQL = f"""
    SELECT split, game_id_unique, shot_id, feature, {sql.model_input_by_name("feature")} AS feature_value,
        coefficient * (feature_value - center) / spread AS contribution,
        row_number() OVER (PARTITION BY split, game_id_unique, shot_id
            ORDER BY round(abs(contribution), 9) DESC, feature)::int AS contribution_rank
    FROM {_FEATURE_ROWS}, model_terms QUALIFY contribution_rank <= 10"""


def tree_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature row's ten largest Shapley contributions for the tuned model."""
    features = get_distinct_rows(load_table(spark, data_dir, "feature_rows"))
    return inspection.explain_trees(
        features, _load_tuned_model(spark, data_dir), keep=FEATURE_KEY_COLUMNS
    )


def explain_requested_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the win probability and top ten contributions for each requested game minute."""
    input_dfs = (
        load_table(spark, data_dir, name) for name in ("moment_requests", "game_states")
    )
    return inspection.explain_moments(*input_dfs, _load_tuned_model(spark, data_dir))


def _get_feature_and_model_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "feature_rows"), table_path(data_dir, "model_nodes")


def _load_tuned_model(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    return TreeEnsemble.load(spark, table_path(data_dir, "model_nodes"), TUNED)
