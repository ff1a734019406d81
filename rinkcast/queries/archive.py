"""Completeness and data quality checks for the shot archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rinkcast.operators import coverage
from rinkcast.operators.profiles import value_profile
from rinkcast.plans import maintenance
from rinkcast.queries import sql_parts as sql
from rinkcast.session import new_work_folder
from rinkcast.sources.tables import load_table, table_path

XG_CLOCK_AND_LOCATION = ("x_goal", "*xg*", "*time*", "*_coord", "*distance", "*angle")


def shot_column_profile(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = XG_CLOCK_AND_LOCATION
) -> DataFrame:
    """Profile the xG, clock and location columns to catch empty or all-zero inputs early."""
    return value_profile(load_table(spark, data_dir, "shots"), patterns)


SHOT_COLUMN_PROFILE_SQL = sql.value_profile(
    "shots",
    ("x_goal", "time_elapsed", "x_coord", "y_coord", "shot_distance", "shot_angle"),
)


def diagnose_season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each season's game count with the expected count."""
    return coverage.season_coverage(load_table(spark, data_dir, "shots"))


DIAGNOSE_SEASON_COVERAGE_SQL = """
    SELECT season, n_rows, len(ids) AS n_games, n_rows / n_games AS shots_per_game,
        100 * n_games / 1312 AS pct_of_expected, if(n_games > 1000, 'OK', 'LOW') AS status,
        ids[:5] AS first_game_ids, ids[greatest(1, n_games - 4):] AS last_game_ids,
        (sum(len(ids)) OVER ())::bigint AS total_games, total_games < 5000 AS is_critical
    FROM (
        SELECT season, count(*) AS n_rows, list_sort(list(DISTINCT game_id)) AS ids
        FROM shots GROUP BY season
    )"""


def approx_season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of games, shooters and goalies per season and overall."""
    return coverage.approx_coverage(load_table(spark, data_dir, "shots"))


def game_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List game IDs that are reused across seasons and would collide if used as a key."""
    return coverage.game_id_collisions(load_table(spark, data_dir, "shots"))


GAME_ID_COLLISIONS_SQL = """
    SELECT game_id, count(DISTINCT season)::int AS n_seasons,
        list_sort(list(DISTINCT season)) AS seasons, count(*) AS n_rows
    FROM shots GROUP BY game_id HAVING n_seasons > 1"""


def repair_game_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite a working copy of the shots with a key that is unique across seasons."""
    shots_path = table_path(data_dir, "shots")
    return maintenance.repair_game_keys(
        spark, shots_path, new_work_folder(spark, "shots")
    )


REPAIR_GAME_KEYS_SQL = """
    WITH keyed AS (
        SELECT season, game_id, season::bigint * 100000 + game_id AS key,
            count(DISTINCT season) OVER (PARTITION BY game_id) > 1 AS id_reused,
            count(DISTINCT season) OVER (PARTITION BY key) > 1 AS key_reused
        FROM shots
    )
    SELECT count(*) AS n_rows, count(DISTINCT game_id) AS game_ids_before,
        count(DISTINCT game_id) FILTER (id_reused) AS reused_before,
        count(DISTINCT key) AS game_keys_after,
        count(DISTINCT key) FILTER (key_reused) AS reused_after,
        count(DISTINCT (season, game_id)) AS season_game_pairs,
        min(key) AS min_key, max(key) AS max_key,
        game_keys_after = season_game_pairs AS passed, game_keys_after >= 13000 AS enough_games
    FROM keyed"""


def skater_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with out-of-range or null skater counts per season."""
    return coverage.skater_range_audit(load_table(spark, data_dir, "shots"))


SKATER_RANGE_AUDIT_SQL = """
    SELECT season, count(*) AS n_rows,
        count(*) FILTER (home NOT BETWEEN 3 AND 6) AS invalid_home,
        count(*) FILTER (away NOT BETWEEN 3 AND 6) AS invalid_away,
        count(*) FILTER (home IS NULL OR away IS NULL) AS n_missing,
        count(*) FILTER (home NOT BETWEEN 3 AND 6 OR away NOT BETWEEN 3 AND 6) AS n_unknown,
        100 * n_unknown / n_rows AS unknown_pct, 100 * n_unknown > n_rows AS too_many_unknown
    FROM (SELECT season, home_skaters_on_ice AS home, away_skaters_on_ice AS away FROM shots)
    GROUP BY season"""
