"""Expressions for game keys, home/away metrics and game-level flags repeated on every shot."""

from pyspark.sql import Column
from pyspark.sql import functions as F

GAME_IDS_PER_SEASON = 100_000


def game_key() -> Column:
    """Combine `season` and `game_id` into a 64-bit game key that is unique across seasons."""
    return F.try_add(
        F.col("season").cast("bigint") * GAME_IDS_PER_SEASON, F.col("game_id")
    )


def shuffled_game_order(seed: int) -> Column:
    """Return a deterministic pseudorandom sort key for games."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("game_id_unique").cast("string")))


def is_shot_by(side: str) -> Column:
    """Check whether `side` ('home' or 'away') took the shot. Other `team` values match neither."""
    return F.col("team") == side.upper()


def shots_by(side: str) -> Column:
    """Return 1 if `side` took the shot, otherwise 0."""
    return F.when(is_shot_by(side), 1).otherwise(0)


def xg_by(side: str) -> Column:
    """Return the shot's expected goals if `side` took it, otherwise 0. Null xG is treated as 0."""
    return F.coalesce(F.when(is_shot_by(side), F.col("x_goal")), F.lit(0.0))


def home_lead(column_template: str) -> Column:
    """Return home minus away for a column template like ``"{}_team_goals"``; null on overflow."""
    return F.try_subtract(
        column_template.format("home"), column_template.format("away")
    )


def encode_timed_flag(flag: str) -> Column:
    """Pack `time_elapsed` and `flag` into a single integer.

    The minimum over a game encodes its earliest non-null flag, with ties resolved to true. Using
    an integer instead of a struct lets Spark use hash aggregation.
    """
    return F.col("time_elapsed").cast("bigint") * 2 + (~F.col(flag)).cast("int")


def decode_timed_flag(encoded: Column) -> Column:
    """Extract the flag from a value produced by `encode_timed_flag`."""
    return encoded % 2 == 0
