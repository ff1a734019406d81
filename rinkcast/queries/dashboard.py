"""Dashboard queries: time series, scorecards, snapshots and selectors for all games."""

from pyspark.sql import DataFrame, SparkSession

from rinkcast.operators import clubs, game_views, moments
from rinkcast.queries import sql_parts as sql
from rinkcast.sources.tables import load_table

# The model whose logged predictions are displayed on the dashboard.
SHOWN_MODEL = "boost_v2"

_SHOWN_FORECASTS = f"""(
    SELECT DISTINCT game_id_unique, shot_id, p FROM predictions
    WHERE model = '{SHOWN_MODEL}' AND p BETWEEN 0 AND 1
) USING (game_id_unique, shot_id)"""
_PLAY = "(PARTITION BY game_id_unique ORDER BY time_elapsed, shot_id)"


def win_probability_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join forecasts to states to build each game's home and away win probability series."""
    return game_views.win_probability_series(
        *_load_states_and_forecasts(spark, data_dir)
    )


WIN_PROBABILITY_SERIES_SQL = f"""
    SELECT game_id_unique, shot_id, row_number() OVER {_PLAY}::int AS point_no, season, period,
        time_elapsed / 60 AS minutes_elapsed, score_differential, coalesce(p, 0.5) AS home_win_prob,
        1 - home_win_prob AS away_win_prob, p IS NULL AS is_default
    FROM {sql.DISTINCT_STATES} LEFT JOIN {_SHOWN_FORECASTS}"""


def game_state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each game's states for the detail table below the charts."""
    return game_views.state_table(*_load_states_and_forecasts(spark, data_dir))


GAME_STATE_TABLE_SQL = f"""
    SELECT game_id_unique, shot_id, time_elapsed, period, game_seconds_remaining,
        score_differential, cumulative_home_xg AS home_xg, cumulative_away_xg AS away_xg,
        strength_state, strength_state = '6v5_HOME' AS home_goalie_pulled,
        strength_state = '5v6_AWAY' AS away_goalie_pulled, coalesce(p, 0.5) AS home_win_prob
    FROM {sql.DISTINCT_STATES} LEFT JOIN {_SHOWN_FORECASTS}"""


def win_probability_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each game's turning point: the largest change between consecutive win probabilities."""
    return game_views.turning_points(*_load_states_and_forecasts(spark, data_dir))


WIN_PROBABILITY_SWINGS_SQL = f"""
    SELECT game_id_unique, shot_id, time_elapsed, score_differential, p_before, p AS p_after,
        sum(abs(p - p_before)) OVER (PARTITION BY game_id_unique) AS total_movement
    FROM (
        SELECT *, lag(p) OVER {_PLAY} AS p_before FROM {sql.DISTINCT_STATES} JOIN {_SHOWN_FORECASTS}
    ) WHERE p_before IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id_unique
        ORDER BY round(abs(p - p_before), 9) DESC, time_elapsed, shot_id) = 1"""


def comeback_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each season's games by the eventual winner's minimum win probability."""
    return game_views.comebacks(*_load_states_and_forecasts(spark, data_dir))


COMEBACK_GAMES_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY season ORDER BY lowest_chance, game_id_unique)::int
        AS season_rank
    FROM (
        SELECT game_id_unique, season, shot_id, time_elapsed, score_differential, target_home_win,
            round(if(target_home_win, p, 1 - p), 9) AS lowest_chance
        FROM {sql.DISTINCT_STATES} JOIN {_SHOWN_FORECASTS} WHERE target_home_win IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY game_id_unique ORDER BY lowest_chance, time_elapsed, shot_id) = 1
    )"""


def game_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each game's scorecard from its last state: goals, xG, win probabilities and result."""
    return game_views.scorecards(*_load_states_and_forecasts(spark, data_dir))


GAME_SCORECARDS_SQL = f"""
    SELECT game_id_unique, shot_id, home_team_code, away_team_code, home_team_goals,
        away_team_goals, cumulative_home_xg AS home_xg, cumulative_away_xg AS away_xg,
        coalesce(p, 0.5) AS home_win_prob, 1 - home_win_prob AS away_win_prob,
        CASE target_home_win WHEN true THEN coalesce(home_team_code, 'Home')
            WHEN false THEN coalesce(away_team_code, 'Away') END || ' won' AS final_result
    FROM game_states LEFT JOIN {_SHOWN_FORECASTS}
    QUALIFY row_number() OVER (
        PARTITION BY game_id_unique ORDER BY time_elapsed DESC, shot_id DESC) = 1"""


def moment_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each requested game minute to the nearest state and its win probability."""
    requests_df = load_table(spark, data_dir, "moment_requests")
    return moments.get_requested_snapshots(
        requests_df, *_load_states_and_forecasts(spark, data_dir)
    )


MOMENT_SNAPSHOTS_SQL = f"""
    WITH requests AS (SELECT DISTINCT request_id, game_id_unique, game_minute FROM moment_requests)
    SELECT * FROM requests LEFT JOIN (
        SELECT request_id, shot_id, time_elapsed, period, score_differential,
            coalesce(p, 0.5) AS home_win_prob
        FROM ({sql.nearest_states("requests")}) LEFT JOIN {_SHOWN_FORECASTS}
    ) USING (request_id)"""


def minute_grid_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute a snapshot for every selectable minute of each game."""
    return moments.build_minute_snapshots(*_load_states_and_forecasts(spark, data_dir))


MINUTE_GRID_SNAPSHOTS_SQL = f"""
    WITH grid AS (
        SELECT game_id_unique,
            unnest(range(1, greatest(max(time_elapsed) // 60, 1) + 1))::int AS game_minute
        FROM game_states GROUP BY game_id_unique
    )
    SELECT game_id_unique, game_minute, shot_id, time_elapsed, period, score_differential,
        coalesce(p, 0.5) AS home_win_prob
    FROM ({sql.nearest_states("grid")}) LEFT JOIN {_SHOWN_FORECASTS}"""


def xg_momentum_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per game with the home and away xG lead and shot momentum chart series."""
    return game_views.chart_series(load_table(spark, data_dir, "shots"))


XG_MOMENTUM_SERIES_SQL = f"""
    SELECT season, game_id,
        list(time_elapsed / 60 ORDER BY time_elapsed, shot_id) AS minutes_elapsed,
        list(greatest(ahead, 0) ORDER BY time_elapsed, shot_id) AS home_xg_lead,
        list(least(ahead, 0) ORDER BY time_elapsed, shot_id) AS away_xg_lead,
        list(shots_last_5min_home ORDER BY time_elapsed, shot_id) AS home_shots_5min,
        list(shots_last_5min_away ORDER BY time_elapsed, shot_id) AS away_shots_5min
    FROM (
        SELECT *, round(cumulative_home_xg - cumulative_away_xg, 6) AS ahead
        FROM ({sql.timelines(sql.DISTINCT_SHOTS)})
    ) GROUP BY season, game_id"""


def goal_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each game's goals with the minute, scoring side and a short chart label."""
    return game_views.goal_markers(load_table(spark, data_dir, "shots"))


GOAL_MARKERS_SQL = f"""
    SELECT season, game_id, shot_id, period, time_elapsed / 60 AS minutes_elapsed,
        (upper(team) = 'HOME') IS TRUE AS is_home, coalesce(shooter_name, team, 'Goal') AS scorer,
        if(length(scorer) < 20, scorer, 'GOAL') AS marker
    FROM {sql.DISTINCT_SHOTS} WHERE is_goal"""


def game_directory(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int | None = None,
    playoffs: bool | None = None,
    club: str | None = None,
) -> DataFrame:
    """List games for the selector, optionally filtered by season, playoff flag or club."""
    states_df = load_table(spark, data_dir, "game_states")
    return game_views.game_directory(
        states_df, season=season, playoffs=playoffs, club=club
    )


GAME_DIRECTORY_SQL = f"""
    SELECT game_id_unique, season, is_playoff_game, home_team_code, away_team_code,
        coalesce(away_team_code, 'AWAY') || ' @ ' || coalesce(home_team_code, 'HOME')
            || '  (ID ' || game_id_unique || ')' AS game_label,
        count(*) OVER (PARTITION BY game_id_unique) AS n_states
    FROM {sql.DISTINCT_STATES} QUALIFY row_number() OVER {_PLAY} = 1"""


def season_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the selectable seasons and playoffs with their game and state counts."""
    return game_views.season_directory(load_table(spark, data_dir, "game_states"))


SEASON_DIRECTORY_SQL = f"""
    SELECT season, is_playoff_game, count(*) AS n_games, sum(n_states)::bigint AS n_states
    FROM ({GAME_DIRECTORY_SQL}) GROUP BY ALL"""


def team_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each club's games, grouped by season and playoff flag."""
    return clubs.club_directory(load_table(spark, data_dir, "game_states"))


TEAM_DIRECTORY_SQL = """
    SELECT season, is_playoff_game, team_code, count(DISTINCT game_id_unique) AS n_games,
        count(DISTINCT game_id_unique) FILTER (side = 'home_team_code') AS home_games,
        count(DISTINCT game_id_unique) FILTER (side = 'away_team_code') AS away_games,
        list_sort(list(DISTINCT game_id_unique)) AS game_keys
    FROM (UNPIVOT game_states ON home_team_code, away_team_code INTO NAME side VALUE team_code)
    WHERE is_playoff_game IS NOT NULL GROUP BY ALL"""


def _load_states_and_forecasts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, str]:
    states_df = load_table(spark, data_dir, "game_states")
    return states_df, load_table(spark, data_dir, "predictions"), SHOWN_MODEL
