"""Feature engineering for game states. Features are computed row by row, without a shuffle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkcast.functions.clock import REGULATION_SECONDS
from rinkcast.operators.states import with_differentials
from rinkcast.schemas import (
    FEATURE_ROWS_SCHEMA,
    GAME_STATES_SCHEMA,
    MODEL_INPUTS_SCHEMA,
    STATE_KEY_COLUMNS,
    TARGET,
)

DEFAULT_SPLIT_SEASON = 2024
LATE_GAME_SECONDS = 300
CLOSE_GAME_GOALS = 1

# The game state columns that the model inputs are derived from.
INPUT_SOURCES = tuple(
    name
    for name in GAME_STATES_SCHEMA
    if name in MODEL_INPUTS_SCHEMA or name.startswith("cumulative_")
)


def with_game_context(states: DataFrame) -> DataFrame:
    """Add game clock features, period indicators and a close-game flag."""
    remaining = F.col("game_seconds_remaining")
    period = F.col("period")
    flags = {
        "is_late_game": remaining < LATE_GAME_SECONDS,
        "is_close_game": F.abs("score_differential") <= CLOSE_GAME_GOALS,
        "is_period_1": period == 1,
        "is_period_2": period == 2,
        "is_period_3plus": period >= 3,
    }
    return states.withColumns(
        {
            "time_remaining_normalized": remaining / REGULATION_SECONDS,
            "game_phase": F.greatest("time_elapsed", F.lit(0)) / REGULATION_SECONDS,
            **{name: flag.cast("int") for name, flag in flags.items()},
        }
    )


def with_interactions(states: DataFrame) -> DataFrame:
    """Add interaction terms so a linear model can give more weight to a late lead."""
    score_diff = F.col("score_differential")
    time_left = F.col("time_remaining_normalized")
    return states.withColumns(
        {
            "score_time_interaction": score_diff * time_left,
            "xg_time_interaction": F.col("xg_differential") * time_left,
            "is_clutch_moment": F.col("is_late_game") * F.col("is_close_game"),
            "powerplay_score_interaction": F.col("is_power_play").cast("int")
            * score_diff,
        }
    )


def with_model_inputs(states: DataFrame) -> DataFrame:
    """Add all derived model inputs. Null operands produce null."""
    return with_interactions(with_game_context(with_differentials(states)))


def engineer_features(
    states: DataFrame, split_season: int = DEFAULT_SPLIT_SEASON
) -> DataFrame:
    """Build one feature row per state, assigned to train before `split_season`, else to test."""
    split = F.when(F.col("season") < split_season, "train").otherwise("test")
    return (
        with_model_inputs(states)
        .withColumn("split", split)
        .selectExpr(*FEATURE_ROWS_SCHEMA)
    )


def get_distinct_rows(features: DataFrame, split: str | None = None) -> DataFrame:
    """Return distinct feature rows with the target as `label`, optionally filtered to `split`."""
    if split is not None:
        features = features.where(F.col("split") == split)
    return features.distinct().withColumn("label", F.col(TARGET).cast("int"))


def get_labelled_rows(features: DataFrame, split: str) -> DataFrame:
    """Return the distinct rows of `split` with a non-null target, for training or evaluation."""
    return get_distinct_rows(features.where(F.col(TARGET).isNotNull()), split)


def deduplicate_across_splits(features: DataFrame) -> DataFrame:
    """Return one labelled row per shot, keeping the one whose split name sorts last."""
    dedup_window = Window.partitionBy(*STATE_KEY_COLUMNS).orderBy(F.desc("split"))
    return (
        features.where(F.col(TARGET).isNotNull())
        .withColumn("_choice", F.row_number().over(dedup_window))
        .where("_choice = 1")
        .drop("_choice")
        .withColumn("label", F.col(TARGET).cast("int"))
    )
