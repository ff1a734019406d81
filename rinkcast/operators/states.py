"""The state of a game at each shot: score, running totals and momentum."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkcast.functions.clock import seconds_remaining
from rinkcast.functions.games import (
    decode_timed_flag,
    home_lead,
    shots_by,
    encode_timed_flag,
    xg_by,
)
from rinkcast.functions.strength import skaters, strength_state
from rinkcast.operators.cleaning import with_situation
from rinkcast.operators.timeline import (
    WindowMeasure,
    PreviousValue,
    RunningSum,
    RollingSum,
    GameAggregate,
    with_game_measures,
)
from rinkcast.schemas import (
    BUILT_STATES_SCHEMA,
    GAME_ID_COLUMNS,
    PLAY_ORDER,
    SHOT_KEY_COLUMNS,
    SHOTS_SCHEMA,
    SIDES,
    TARGET,
)

MOMENTUM_MINUTES = (2, 5)

# Shot columns required for running totals and momentum.
TIMELINE_COLUMNS = (*SHOT_KEY_COLUMNS, "time_elapsed", "team", "x_goal")

RUNNING_COLUMNS = (
    "cumulative_home_xg",
    "cumulative_away_xg",
    "cumulative_home_shots",
    "cumulative_away_shots",
    "shots_last_5min_home",
    "shots_last_5min_away",
)

# Shot columns required to build a full state, excluding the game result.
STATE_INPUTS = tuple(
    name
    for name in SHOTS_SCHEMA
    if name in BUILT_STATES_SCHEMA
    or name in TIMELINE_COLUMNS
    or name.endswith("_skaters_on_ice")
)

# Fields of the `game_faults` struct: data quality flags for the game clock.
GAME_QUALITY_FLAGS = ("falling_time", "missing_periods", "rising_time_remaining")

_QUANTITIES = {"shots": shots_by, "xg": xg_by}


def totals() -> RunningSum:
    """Build the running sums of each side's xG and shots."""
    return RunningSum(
        {
            f"cumulative_{side}_{quantity}": value_fn(side)
            for quantity, value_fn in _QUANTITIES.items()
            for side in SIDES
        }
    )


def build_momentum_measure(
    quantity: str, minutes: int, *, past_only: bool = False
) -> RollingSum:
    """Build the rolling sum of each side's 'shots' or 'xg' over the last `minutes`."""
    value_fn = _QUANTITIES[quantity]
    sums = {f"{quantity}_last_{minutes}min_{side}": value_fn(side) for side in SIDES}
    return RollingSum(sums, minutes * 60, past_only)


def build_game_states(
    shots: DataFrame,
    *,
    to_period_end: bool = False,
    blank_unknown_xg: bool = False,
    in_game_order: bool = False,
    with_faults: bool = False,
) -> DataFrame:
    """Build the full game state at every distinct shot.

    Cleaned shots keep their label; unlabelled shots use the earliest result recorded in their game.
    A shot with null xG adds 0 to the totals; with `blank_unknown_xg`, its own xG totals are null.
    `with_faults` adds `game_faults` using the same shuffle and sort: a struct of the
    `GAME_QUALITY_FLAGS` on the first state of each game, and null on the others.
    """
    is_labelled = TARGET in shots.columns
    measures: list[WindowMeasure] = [
        totals(),
        *(build_momentum_measure("shots", m) for m in MOMENTUM_MINUTES),
    ]
    if not is_labelled:
        measures.insert(
            1, GameAggregate({"_result": F.min(encode_timed_flag("home_team_won"))})
        )
    inputs = shots.selectExpr(*STATE_INPUTS, TARGET if is_labelled else "home_team_won")
    output_columns = [
        F.col(name).cast(data_type) for name, data_type in BUILT_STATES_SCHEMA.items()
    ]
    if with_faults:
        previous_values, game_checks, quality_flags = _build_clock_checks(to_period_end)
        measures.insert(1, previous_values)
        states = with_game_measures(
            inputs,
            GAME_ID_COLUMNS,
            *measures,
            then=[game_checks],
            in_game_order=in_game_order,
        )
        output_columns.append(quality_flags)
    else:
        states = with_game_measures(
            inputs, GAME_ID_COLUMNS, *measures, in_game_order=in_game_order
        )
    if not is_labelled:
        states = states.withColumn(TARGET, decode_timed_flag(F.col("_result")))
    if blank_unknown_xg:
        xg_totals = (f"cumulative_{side}_xg" for side in SIDES)
        has_xg = F.isnotnull("x_goal")
        states = states.withColumns(
            {name: F.when(has_xg, F.col(name)) for name in xg_totals}
        )
    states = with_differentials(with_situation(states, to_period_end=to_period_end))
    states = states.withColumn("score_differential", home_lead("{}_team_goals"))
    if in_game_order:
        states = states.sortWithinPartitions(*GAME_ID_COLUMNS, *PLAY_ORDER)
    return states.select(output_columns)


def with_differentials(states: DataFrame) -> DataFrame:
    """Add the xG and shot differentials (home minus away) from the running totals."""
    return states.withColumns(
        {
            "xg_differential": home_lead("cumulative_{}_xg"),
            "shot_differential": home_lead("cumulative_{}_shots"),
        }
    )


def with_running_state(
    shots: DataFrame, *, past_only: bool = False, sized_by: DataFrame | None = None
) -> DataFrame:
    """Deduplicate shots and add the `RUNNING_COLUMNS`."""
    momentum = build_momentum_measure("shots", 5, past_only=past_only)
    states = with_game_measures(
        shots, GAME_ID_COLUMNS, totals(), momentum, sized_by=sized_by
    )
    cast_exprs = (
        f"{BUILT_STATES_SCHEMA[name]}({name}) AS {name}" for name in RUNNING_COLUMNS
    )
    return states.selectExpr(*shots.columns, *cast_exprs)


def compute_past_only_momentum(
    shots: DataFrame, quantity: str, window_minutes: Sequence[int] = MOMENTUM_MINUTES
) -> DataFrame:
    """Compute each side's rolling 'shots' or 'xg', excluding later shots in the same second."""
    measures = [
        build_momentum_measure(quantity, minutes, past_only=True)
        for minutes in window_minutes
    ]
    data_type = "int" if quantity == "shots" else "double"
    cast_exprs = (
        f"{data_type}({name}) AS {name}"
        for measure in measures
        for name in measure.values
    )
    timeline = with_game_measures(
        shots.select(*TIMELINE_COLUMNS), GAME_ID_COLUMNS, *measures
    )
    return timeline.selectExpr(*SHOT_KEY_COLUMNS, "time_elapsed", *cast_exprs)


def strength_perspectives(shots: DataFrame) -> DataFrame:
    """Return each distinct shot's strength state from the neutral, home and away perspectives."""
    home, away = skaters("home"), skaters("away")
    views = {"overall_state": "overall", "home_view": "home", "away_view": "away"}
    return (
        shots.select(*SHOT_KEY_COLUMNS, home, away)
        .distinct()
        .select(
            *SHOT_KEY_COLUMNS,
            *(
                strength_state(home, away, view).alias(name)
                for name, view in views.items()
            ),
        )
    )


def _build_clock_checks(
    to_period_end: bool,
) -> tuple[PreviousValue, GameAggregate, Column]:
    """Build the lagged values, per-game aggregates and `game_faults` column for clock checks."""
    time = F.col("time_elapsed")
    period = F.col("period")
    remaining = seconds_remaining(time, period, to_period_end=to_period_end)
    # Time decreases somewhere in recording order if and only if `shot_id` does in play order.
    timed_shot_id = F.when(time.isNotNull(), F.col("shot_id"))
    lag_columns = {
        "_follows": F.lit(True),
        "_shot_before": timed_shot_id,
        "_remaining_before": remaining,
    }
    aggregates = {
        "_time_falls": F.max(timed_shot_id < F.col("_shot_before")),
        "_periods": F.collect_set(F.when(period >= 1, period)),
        "_remaining_rises": F.max(remaining > F.col("_remaining_before")),
    }
    conditions = (
        "_time_falls",
        "size(_periods) < array_max(_periods)",
        "_remaining_rises",
    )
    flags = (
        F.expr(f"({condition}) IS TRUE").alias(name)
        for name, condition in zip(GAME_QUALITY_FLAGS, conditions)
    )
    quality_flags = F.when(F.isnull("_follows"), F.struct(*flags)).alias("game_faults")
    return PreviousValue(lag_columns), GameAggregate(aggregates), quality_flags
