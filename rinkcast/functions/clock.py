"""Game clock expressions. All times are whole seconds since the opening faceoff."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_SECONDS = 1200
REGULATION_PERIODS = 3
REGULATION_SECONDS = REGULATION_PERIODS * PERIOD_SECONDS
SHOOTOUT_PERIOD = 5

# Sudden death has no fixed end; the models count down to the end of a fifth overtime.
OVERTIME_HORIZON_SECONDS = REGULATION_SECONDS + 5 * PERIOD_SECONDS

# Labels for regulation, regular season overtime and playoff overtime.
GAME_STAGES = ("REG", "RS_OT_3V3", "PLAYOFF_OT")


def game_stage(period: Column, is_playoff: Column) -> Column:
    """Return the `GAME_STAGES` label for a shot. A null playoff flag means regular season."""
    regulation, season_overtime, playoff_overtime = GAME_STAGES
    return (
        F.when(period <= REGULATION_PERIODS, regulation)
        .when(is_playoff, playoff_overtime)
        .otherwise(season_overtime)
    )


def clip(value: Column, low: float, high: float) -> Column:
    """Clip `value` to the range [`low`, `high`], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def seconds_in_period(elapsed: Column, period: Column) -> Column:
    """Return seconds since the period began, clipped to its bounds to handle clock errors."""
    period_start = (period.cast("bigint") - 1) * PERIOD_SECONDS
    return clip(elapsed - period_start, 0, PERIOD_SECONDS).cast("int")


def seconds_remaining(
    elapsed: Column, period: Column, *, to_period_end: bool = False
) -> Column:
    """Return the seconds remaining in regulation or, in overtime, until the overtime horizon.

    The value therefore jumps up when overtime starts. With `to_period_end`, overtime counts down
    to the end of the current period instead.
    """
    elapsed = elapsed.cast("bigint")
    end = (
        period.cast("bigint") * PERIOD_SECONDS
        if to_period_end
        else OVERTIME_HORIZON_SECONDS
    )
    return (
        F.when(period <= REGULATION_PERIODS, REGULATION_SECONDS - elapsed)
        .when(elapsed > end, 0)
        .otherwise(end - elapsed)
        .try_cast("int")
    )


def elapsed_from_period_clock(period: Column, remaining_in_period: Column) -> Column:
    """Convert the period countdown to elapsed seconds. All overtimes start at regulation's end."""
    start = F.when(
        period.between(1, REGULATION_PERIODS), (period - 1) * PERIOD_SECONDS
    ).when(period.isNotNull(), REGULATION_SECONDS)
    seconds_played = PERIOD_SECONDS - remaining_in_period.cast("bigint")
    return (start + F.when(seconds_played < 0, 0).otherwise(seconds_played)).try_cast(
        "int"
    )


def minutes_elapsed() -> Column:
    """Return elapsed game time in minutes, used as the time axis in charts."""
    return (F.col("time_elapsed") / 60).alias("minutes_elapsed")


def clock_columns(*, to_period_end: bool = False) -> dict[str, Column]:
    """Return all clock columns derived from `time_elapsed` and `period`, keyed by name."""
    elapsed = F.col("time_elapsed")
    period = F.col("period")
    elapsed_in_period = seconds_in_period(elapsed, period)
    remaining = seconds_remaining(elapsed, period, to_period_end=to_period_end)
    return {
        "game_seconds_elapsed": elapsed,
        "time_in_period_seconds": elapsed_in_period,
        "time_in_period_minutes": elapsed_in_period / 60,
        "game_seconds_remaining": remaining,
        "time_decay_factor": clip(remaining / REGULATION_SECONDS, 0.0, 1.0),
    }
