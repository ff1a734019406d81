"""Per-team statistics. Each row counts for both teams in its game; team codes must match exactly.

Rows are partially aggregated within each task before the shuffle, so skew by team is not an issue.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkcast.functions.clock import SHOOTOUT_PERIOD
from rinkcast.functions.games import is_shot_by
from rinkcast.functions.probability import squared_error
from rinkcast.functions.strength import assumed_skaters, club_situation
from rinkcast.schemas import GAME_KEY, SHOT_KEY_COLUMNS

TEAM_CODE_COLUMNS = ("home_team_code", "away_team_code")


def club_games(states: DataFrame) -> DataFrame:
    """Return one row per team and game played, with `at_home` and `away` flags."""
    season_cols = ("season", "is_playoff_game")
    games = (
        states.select(*season_cols, GAME_KEY, *TEAM_CODE_COLUMNS)
        .dropna(subset=season_cols)
        .distinct()
    )
    return (
        _explode_by_team(games)
        .groupBy(*season_cols, "team_code", GAME_KEY)
        .agg(
            F.bool_or("is_home").alias("at_home"),
            F.bool_or(~F.col("is_home")).alias("away"),
        )
    )


def club_directory(states: DataFrame) -> DataFrame:
    """Return each team's game counts and game keys by season and playoff flag."""
    return (
        club_games(states)
        .groupBy("season", "is_playoff_game", "team_code")
        .agg(
            F.count("*").alias("n_games"),
            F.count_if("at_home").alias("home_games"),
            F.count_if("away").alias("away_games"),
            F.sort_array(F.collect_list(GAME_KEY)).alias("game_keys"),
        )
    )


def strength_splits(shots: DataFrame) -> DataFrame:
    """Sum each team's shots, goals and xG, for and against, by season and strength situation."""
    is_not_shootout = (F.col("period") < SHOOTOUT_PERIOD) | F.col("is_playoff_game")
    home_skaters = assumed_skaters("home")
    away_skaters = assumed_skaters("away")
    attempts = (
        shots.where((is_shot_by("home") | is_shot_by("away")) & is_not_shootout)
        .select(
            *SHOT_KEY_COLUMNS,
            *TEAM_CODE_COLUMNS,
            is_shot_by("home").alias("by_home"),
            home_skaters.alias("home_skaters"),
            away_skaters.alias("away_skaters"),
            F.col("is_goal").eqNullSafe(True).cast("int").alias("goals"),
            F.coalesce("x_goal", F.lit(0.0)).alias("xg"),
        )
        .distinct()
    )
    team_skaters = _select_by_side(F.col("home_skaters"), F.col("away_skaters"))
    opponent_skaters = _select_by_side(F.col("away_skaters"), F.col("home_skaters"))
    is_team_shot = F.col("by_home") == F.col("is_home")
    metrics = {"shots": F.lit(1), "goals": F.col("goals"), "xg": F.col("xg")}
    splits = (
        _explode_by_team(attempts)
        .groupBy(
            "season",
            "team_code",
            club_situation(team_skaters, opponent_skaters).alias("situation"),
        )
        .agg(
            *(
                F.sum(F.when(condition, value).otherwise(0)).alias(
                    f"{name}_{direction}"
                )
                for name, value in metrics.items()
                for direction, condition in (
                    ("for", is_team_shot),
                    ("against", ~is_team_shot),
                )
            )
        )
    )
    return splits.withColumn(
        "xg_share", F.expr("try_divide(xg_for, xg_for + xg_against)")
    )


def forecast_quality(forecasts: DataFrame) -> DataFrame:
    """Compare mean win probability with the observed win rate per model, season and team."""
    games = forecasts.groupBy("model", "season", GAME_KEY, *TEAM_CODE_COLUMNS).agg(
        F.count("*").alias("n"),
        F.sum("p").alias("home_chance"),
        F.sum("label").alias("home_wins"),
        F.sum(squared_error(F.col("p"), F.col("label"))).alias("squared_error"),
    )

    def mean_for_team(home_sum_col: str) -> Column:
        return F.sum(
            _select_by_side(F.col(home_sum_col), F.col("n") - F.col(home_sum_col))
        ) / F.sum("n")

    return (
        _explode_by_team(games)
        .groupBy("model", "season", "team_code")
        .agg(
            F.sum("n").alias("n"),
            F.count_distinct(GAME_KEY).alias("n_games"),
            mean_for_team("home_chance").alias("mean_chance"),
            mean_for_team("home_wins").alias("win_rate"),
            (F.sum("squared_error") / F.sum("n")).alias("brier"),
        )
    )


def _explode_by_team(df: DataFrame) -> DataFrame:
    """Explode each row into one row per non-null team, adding `team_code` and `is_home`."""
    stack_expr = (
        "stack(2, home_team_code, true, away_team_code, false) AS (team_code, is_home)"
    )
    return df.selectExpr("*", stack_expr).where("team_code IS NOT NULL")


def _select_by_side(if_home: Column, if_away: Column) -> Column:
    return F.when(F.col("is_home"), if_home).otherwise(if_away)
