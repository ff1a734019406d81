"""Streaming queries that process all available input and return the persisted output."""

from pyspark.sql import DataFrame, SparkSession

from rinkcast.export_columns import SOURCE_HEADERS
from rinkcast.operators.states import RUNNING_COLUMNS
from rinkcast.queries import sql_parts as sql
from rinkcast.queries.forecasts import CALIBRATION_ERRORS_SQL, MODEL_METRICS_SQL
from rinkcast.queries.raw import RAW_SHOTS_TO_FEATURES_SQL
from rinkcast.queries.stored_models import TUNED
from rinkcast.schemas import SIDES
from rinkcast.session import new_work_folder
from rinkcast.sources.tables import table_path
from rinkcast.streaming import deliveries, feed, game_log, monitoring


def stream_load_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivered season file exactly once and record it in the load ledger."""
    files_path = table_path(data_dir, "shot_files")
    return deliveries.load_new_files(
        spark, files_path, new_work_folder(spark, "file-loads")
    )


_CAN_BE_PLACED = " AND ".join(
    sql.parse_as(f"fields[list_position(header, '{name}')]", dtype) + " IS NOT NULL"
    for name, dtype in (
        ("season", "int"),
        ("game_id", "bigint"),
        ("period", "int"),
        ("time", "int"),
    )
)

STREAM_LOAD_NEW_FILES_SQL = f"""
    SELECT file_name, delivered_at, count(fields) AS rows_read,
        count(*) FILTER ({_CAN_BE_PLACED}) AS rows_loaded, rows_read - rows_loaded AS rows_rejected
    FROM {sql.SEASON_FILES} LEFT JOIN {sql.SEASON_LINES} USING (file_name) GROUP BY 1, 2"""


def stream_publish_delivered_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish win probabilities as season files arrive, recomputing only the affected games."""
    input_paths = (table_path(data_dir, name) for name in ("shot_files", "model_nodes"))
    output_dir = new_work_folder(spark, "delivered-games")
    return deliveries.publish_delivered_games(
        spark, *input_paths, output_dir, model_name=TUNED
    )


_FIELDS = ", ".join(
    f"""fields[list_position(header, '{h}')] AS "{h}" """ for h in SOURCE_HEADERS
)

STREAM_PUBLISH_DELIVERED_GAMES_SQL = f"""
    WITH raw_shots AS MATERIALIZED (SELECT {_FIELDS} FROM {sql.SEASON_LINES}),
        inputs AS MATERIALIZED ({RAW_SHOTS_TO_FEATURES_SQL})
    SELECT game_id_unique, shot_id, season, period, time_elapsed, score_differential,
        strength_state, round(xg_differential, 6) AS xg_differential, shot_differential,
        target_home_win, p AS home_win_prob
    FROM ({sql.tree_scores("inputs")}) WHERE model = 'tuned'"""


def stream_ingest_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the live feed exactly once, filling missing elapsed time from the period clock."""
    feed_path = table_path(data_dir, "shot_feed")
    return feed.ingest_shots(spark, feed_path, new_work_folder(spark, "live-shots"))


STREAM_INGEST_SHOTS_SQL = """
    SELECT DISTINCT season, game_id, shot_id, event_ts, period,
        coalesce(f.time_elapsed, greatest(0, 1200 - time_remaining_seconds)
            + CASE period WHEN 1 THEN 0 WHEN 2 THEN 1200 WHEN 3 THEN 2400 ELSE 3600 END)
            AS time_elapsed,
        f.time_elapsed IS NULL AS clock_filled, team, is_goal, x_goal
    FROM shot_feed f
    WHERE period IS NOT NULL AND coalesce(f.time_elapsed, time_remaining_seconds) IS NOT NULL"""


def stream_game_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track cumulative xG, shot counts and five-minute momentum for each shot in the live feed."""
    feed_path = table_path(data_dir, "shot_feed")
    return feed.track_game_states(
        spark, feed_path, new_work_folder(spark, "live-states")
    )


STREAM_GAME_STATES_SQL = f"""
    SELECT season, game_id, shot_id, time_elapsed, score_differential, {", ".join(RUNNING_COLUMNS)}
    FROM ({sql.timelines(sql.TIMED_FEED, past_only=True)})"""


def stream_log_and_close_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed in send order, log each shot's point-in-time state, and close idle games."""
    work_dir = new_work_folder(spark, "game-log")
    game_log.order_feed(spark, table_path(data_dir, "shot_feed"), f"{work_dir}/feed")
    return game_log.log_and_close_games(spark, f"{work_dir}/feed", work_dir)


_KNOWN_AT_ARRIVAL = {
    "cumulative_{}_xg": "coalesce(sum(b.x_goal) FILTER (b.team = '{}'), 0)",
    "cumulative_{}_shots": "(count(*) FILTER (b.team = '{}'))::int",
    "shots_last_5min_{}": "(count(*) FILTER (b.team = '{}' AND b.time_elapsed >= a.since))::int",
}
_BY_SIDE = ", ".join(
    f"{expr.format(side.upper())} AS {name.format(side)}"
    for name, expr in _KNOWN_AT_ARRIVAL.items()
    for side in SIDES
)

STREAM_LOG_AND_CLOSE_GAMES_SQL = f"""
    WITH arrivals AS (
        SELECT *, row_number() OVER so_far AS arrival, max(time_elapsed) OVER so_far AS game_clock,
            game_clock::bigint - 300 AS since,
            sent_at > lag(sent_at) OVER so_far + INTERVAL 7200 SECOND AS follows_pause,
            max([time_elapsed, shot_id]) OVER so_far > [time_elapsed, shot_id] AS is_late
        FROM {sql.TIMED_FEED}
        WINDOW so_far AS (PARTITION BY season, game_id ORDER BY sent_at, shot_id)
    ), known AS (
        SELECT season, game_id, a.shot_id, a.game_clock, {_BY_SIDE}
        FROM arrivals a JOIN arrivals b USING (season, game_id) WHERE b.arrival <= a.arrival
        GROUP BY 1, 2, 3, 4 HAVING count(*) FILTER (b.follows_pause) = 0
    )
    SELECT season, game_id, shot_id, sent_at,
        CASE WHEN k.game_clock IS NULL THEN 'closed' WHEN is_late THEN 'late' ELSE 'current' END
            AS status,
        k.* EXCLUDE (season, game_id, shot_id)
    FROM arrivals LEFT JOIN known k USING (season, game_id, shot_id)"""


def stream_live_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live scoreboard of each game's score, xG differential and home win probability."""
    input_paths = (table_path(data_dir, name) for name in ("shot_feed", "model_nodes"))
    output_dir = new_work_folder(spark, "live-board")
    return feed.track_win_probability(spark, *input_paths, output_dir, model_name=TUNED)


STREAM_LIVE_WIN_PROBABILITY_SQL = f"""
    WITH latest AS (
        SELECT *, count(*) OVER (PARTITION BY season, game_id) AS n_shots
        FROM ({sql.timelines(sql.TIMED_FEED)})
        QUALIFY row_number() OVER (
            PARTITION BY season, game_id ORDER BY time_elapsed DESC, shot_id DESC) = 1
    ), situated AS ({sql.with_situation_columns("latest")}), inputs AS ({sql.model_inputs("situated")})
    SELECT season, game_id, shot_id, period, time_elapsed, score_differential, n_shots,
        xg_differential, shot_differential, p AS home_win_prob
    FROM ({sql.tree_scores("inputs")}) WHERE model = 'tuned'"""


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the feed hourly for duplicates, late shots, null clocks and invalid skater counts."""
    feed_path = table_path(data_dir, "shot_feed")
    return feed.watch_feed_quality(
        spark, feed_path, new_work_folder(spark, "feed-quality")
    )


STREAM_FEED_QUALITY_SQL = """
    SELECT date_trunc('hour', event_ts) AS hour_start, sum(copies)::bigint AS n_messages,
        count(*) AS n_shots, count(*) FILTER (sent_at > event_ts + INTERVAL 300 SECOND) AS n_late,
        count(*) FILTER (period IS NULL OR time_elapsed IS NULL) AS n_no_clock,
        count(*) FILTER (x_goal IS NULL) AS n_no_xg,
        count(*) FILTER (
            home_skaters_on_ice NOT BETWEEN 3 AND 6 OR away_skaters_on_ice NOT BETWEEN 3 AND 6
        ) AS n_unknown_strength,
        100 * n_unknown_strength > n_shots AS too_many_unknown
    FROM (SELECT *, count(*) AS copies FROM shot_feed GROUP BY ALL) GROUP BY 1"""


def stream_calibration_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each model's running accuracy and calibration metrics as predictions arrive."""
    predictions_path = table_path(data_dir, "predictions")
    return monitoring.monitor_calibration(
        spark, predictions_path, new_work_folder(spark, "monitor")
    )


STREAM_CALIBRATION_MONITOR_SQL = f"""
    SELECT model, split, n, brier, log_loss, accuracy, ece_standard
    FROM ({MODEL_METRICS_SQL}) JOIN ({CALIBRATION_ERRORS_SQL}) USING (model, split, n)"""
