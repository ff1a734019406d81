"""Queries over typed shots and shot corrections."""

from pyspark.sql import DataFrame, SparkSession

from rinkcast.operators import clubs, outcomes, states
from rinkcast.plans import maintenance, preparation
from rinkcast.queries import sql_parts as sql
from rinkcast.schemas import BUILT_STATES_SCHEMA, SHOTS_SCHEMA
from rinkcast.session import new_work_folder
from rinkcast.sources.tables import load_table, table_path


def build_game_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the state of every game at each shot: score, running totals and momentum."""
    shots_path = table_path(data_dir, "shots")
    return preparation.build_game_states(
        spark, shots_path, new_work_folder(spark, "game-states")
    )


BUILD_GAME_STATES_SQL = f"""
    WITH timelines AS ({sql.timelines(sql.DISTINCT_SHOTS)}), results AS (
        SELECT season, game_id,
            first(home_team_won ORDER BY time_elapsed, home_team_won DESC)
                FILTER (home_team_won IS NOT NULL) AS target_home_win
        FROM shots GROUP BY ALL
    )
    SELECT {", ".join(BUILT_STATES_SCHEMA)} FROM (
        SELECT *, home_team_goals - away_team_goals AS score_differential,
            cumulative_home_xg - cumulative_away_xg AS xg_differential,
            cumulative_home_shots - cumulative_away_shots AS shot_differential
        FROM ({sql.with_situation_columns("timelines")}) JOIN results USING (season, game_id)
    )"""


def rolling_shots_past_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's shots over rolling 2- and 5-minute windows, without lookahead."""
    return states.compute_past_only_momentum(
        load_table(spark, data_dir, "shots"), "shots"
    )


ROLLING_SHOTS_PAST_ONLY_SQL = f"""
    SELECT season, game_id, shot_id, time_elapsed,
        shots_last_2min_home, shots_last_2min_away, shots_last_5min_home, shots_last_5min_away
    FROM ({sql.timelines(sql.DISTINCT_SHOTS, past_only=True)})"""


def rolling_xg_past_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each team's xG over rolling 2- and 5-minute windows, without lookahead."""
    return states.compute_past_only_momentum(load_table(spark, data_dir, "shots"), "xg")


ROLLING_XG_PAST_ONLY_SQL = f"""
    SELECT season, game_id, shot_id, time_elapsed,
        xg_last_2min_home, xg_last_2min_away, xg_last_5min_home, xg_last_5min_away
    FROM ({sql.timelines(sql.DISTINCT_SHOTS, past_only=True)})"""


def strength_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each shot's strength state from the neutral, home and away perspectives."""
    return states.strength_perspectives(load_table(spark, data_dir, "shots"))


STRENGTH_PERSPECTIVES_SQL = f"""
    SELECT season, game_id, shot_id,
        {sql.strength_state("home_skaters_on_ice", "away_skaters_on_ice")} AS overall_state,
        if(overall_state = '5v4_AWAY', '4v5_HOME', overall_state) AS home_view,
        if(overall_state = '5v4_HOME', '4v5_AWAY', overall_state) AS away_view
    FROM {sql.DISTINCT_SHOTS}"""


def game_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per game with its winner, playoff flag, last period and shootout flag."""
    return outcomes.game_outcomes(load_table(spark, data_dir, "shots"))


GAME_OUTCOMES_SQL = """
    SELECT *, max_period > 4 AND is_playoff_game IS NOT TRUE AS went_to_shootout FROM (
        SELECT season, game_id, season::bigint * 100000 + game_id AS game_id_unique,
            first(home_team_won ORDER BY time_elapsed, home_team_won DESC)
                FILTER (home_team_won IS NOT NULL) AS home_team_won,
            first(is_playoff_game ORDER BY time_elapsed, is_playoff_game DESC)
                FILTER (is_playoff_game IS NOT NULL) AS is_playoff_game,
            max(period) AS max_period
        FROM shots GROUP BY season, game_id
    )"""


def shootout_exclusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games and rows the shootout filter drops per season, with and without a playoff check."""
    return outcomes.shootout_exclusion(load_table(spark, data_dir, "shots"))


_SHOTS_BY_GAME_LENGTH = """(
    SELECT *, max(period) OVER game >= 5 AS is_long,
        is_long AND (bool_or(is_playoff_game) OVER game) IS NOT TRUE AS is_shootout
    FROM shots WINDOW game AS (PARTITION BY season, game_id)
)"""

SHOOTOUT_EXCLUSION_REPORT_SQL = f"""
    SELECT season, count(DISTINCT game_id) AS n_games, count(*) AS n_rows,
        count(DISTINCT game_id) FILTER (is_shootout) AS shootout_games,
        count(*) FILTER (is_shootout) AS shootout_rows,
        count(DISTINCT game_id) FILTER (is_long AND NOT is_shootout) AS long_playoff_games,
        count(*) FILTER (is_long AND NOT is_shootout) AS long_playoff_rows,
        n_rows - shootout_rows AS rows_kept, rows_kept - long_playoff_rows AS rows_kept_period_rule
    FROM {_SHOTS_BY_GAME_LENGTH} GROUP BY season"""


def game_state_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shots in regulation and in each overtime type, excluding shootout games."""
    return outcomes.stage_distribution(load_table(spark, data_dir, "shots"))


GAME_STATE_DISTRIBUTION_SQL = f"""
    WITH counted AS (SELECT * FROM ({sql.with_situation_columns(_SHOTS_BY_GAME_LENGTH)}) WHERE NOT is_shootout)
    SELECT game_state, count(shot_id) AS n_shots,
        coalesce(100 * n_shots / nullif((SELECT count(*) FROM counted), 0), 0) AS pct
    FROM (VALUES ('REG'), ('RS_OT_3V3'), ('PLAYOFF_OT')) stages(game_state)
    LEFT JOIN counted USING (game_state) GROUP BY game_state"""


def team_season_strength_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's shots, goals and xG, for and against, by season and strength."""
    return clubs.strength_splits(load_table(spark, data_dir, "shots"))


TEAM_SEASON_STRENGTH_SPLITS_SQL = f"""
    WITH played AS (
        SELECT *, coalesce(home_skaters_on_ice, 5) AS home, coalesce(away_skaters_on_ice, 5) AS away
        FROM {sql.DISTINCT_SHOTS} WHERE team IN ('HOME', 'AWAY') AND (period < 5 OR is_playoff_game)
    ), sides(season, team_code, is_own, own, other, is_goal, x_goal) AS (
        SELECT season, home_team_code, team = 'HOME', home, away, is_goal, x_goal FROM played
        UNION ALL
        SELECT season, away_team_code, team = 'AWAY', away, home, is_goal, x_goal FROM played
    )
    SELECT season, team_code,
        CASE WHEN least(own, other) < 3 OR greatest(own, other) > 6 THEN 'UNKNOWN'
            WHEN 6 IN (own, other) THEN 'EMPTY_NET' WHEN own = other THEN 'EVEN'
            WHEN own > other THEN 'POWER_PLAY' ELSE 'SHORT_HANDED' END AS situation,
        count(*) FILTER (is_own) AS shots_for, count(*) FILTER (NOT is_own) AS shots_against,
        count(*) FILTER (is_own AND is_goal) AS goals_for,
        count(*) FILTER (NOT is_own AND is_goal) AS goals_against,
        coalesce(sum(x_goal) FILTER (is_own), 0) AS xg_for,
        coalesce(sum(x_goal) FILTER (NOT is_own), 0) AS xg_against,
        xg_for / nullif(xg_for + xg_against, 0) AS xg_share
    FROM sides WHERE team_code IS NOT NULL GROUP BY 1, 2, 3"""


def merge_shot_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest correction for each shot into a working copy of the shots table."""
    input_paths = (table_path(data_dir, name) for name in ("shots", "shot_corrections"))
    return maintenance.merge_shot_corrections(
        spark, *input_paths, new_work_folder(spark, "shots")
    )


MERGE_SHOT_CORRECTIONS_SQL = f"""
    SELECT {", ".join(SHOTS_SCHEMA)}, correction_id
    FROM (SELECT * FROM shot_corrections UNION ALL BY NAME SELECT * FROM shots)
    QUALIFY is_deleted IS NOT TRUE AND row_number() OVER (
        PARTITION BY season, game_id, shot_id
        ORDER BY issued_at DESC NULLS LAST, correction_id DESC) = 1"""


def refresh_corrected_game_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh stored running totals and momentum, rebuilding only corrected games."""
    input_paths = (table_path(data_dir, name) for name in ("shots", "shot_corrections"))
    return maintenance.refresh_game_states(
        spark, *input_paths, new_work_folder(spark, "game-states")
    )


REFRESH_CORRECTED_GAME_STATES_SQL = f"""
    WITH corrected AS MATERIALIZED ({MERGE_SHOT_CORRECTIONS_SQL})
    SELECT season, game_id, shot_id, time_elapsed, {", ".join(states.RUNNING_COLUMNS)},
        EXISTS (FROM shot_corrections c WHERE c.season = t.season AND c.game_id = t.game_id)
            AS was_rebuilt
    FROM ({sql.timelines("corrected")}) t"""
