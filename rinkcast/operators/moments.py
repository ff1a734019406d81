"""Per-minute game state lookups and snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkcast.functions.clock import REGULATION_SECONDS
from rinkcast.joins import look_up
from rinkcast.operators.forecasts import (
    get_inline_forecast_columns,
    with_win_probability,
)
from rinkcast.schemas import GAME_KEY, PLAY_ORDER, TARGET

MOMENT_KEY_COLUMNS = (GAME_KEY, "game_minute")

_SNAPSHOT_COLUMNS = ("period", "score_differential")


def count_requests_by_moment(requests: DataFrame) -> DataFrame:
    """Count distinct requests per game and minute.

    Aggregating requests keeps a popular game as cheap to serve as any other.
    """
    distinct_requests = (
        requests.select("request_id", *MOMENT_KEY_COLUMNS).dropna().distinct()
    )
    return distinct_requests.groupBy(*MOMENT_KEY_COLUMNS).agg(
        F.count("*").alias("n_requests")
    )


def join_nearest_states(
    moments: DataFrame, states: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join each moment to its game's nearest state in time, dropping games without states.

    Adds `shot_id`, `time_elapsed` and the state's `columns`. Ties go to the earlier state. Uses a
    union and a forward fill per game to avoid a many-to-many join of moments and states.
    """
    state_rows = _compute_minute_ranges(states, columns).select(
        GAME_KEY,
        F.col("first_minute").alias("place"),
        F.struct("shot_id", "time_elapsed", *columns).alias("state"),
    )
    moment_rows = moments.withColumn("place", F.col("game_minute").cast("bigint"))
    is_moment = F.col("game_minute").isNotNull()
    game_window = Window.partitionBy(GAME_KEY).orderBy(
        F.asc_nulls_first("place"), is_moment
    )
    latest_state = F.last("state", ignorenulls=True).over(
        game_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        moment_rows.unionByName(state_rows, allowMissingColumns=True)
        .withColumn("state", latest_state)
        .where(is_moment & F.col("state").isNotNull())
        .select(*moments.columns, "state.*")
    )


def get_requested_snapshots(
    requests: DataFrame, states: DataFrame, predictions: DataFrame, model: str
) -> DataFrame:
    """Return each distinct request with its snapshot, or nulls if no snapshot matches."""
    moments = requests.select(*MOMENT_KEY_COLUMNS).dropna().distinct()
    snapshots = _build_snapshots(
        join_nearest_states(moments, states, _SNAPSHOT_COLUMNS), predictions, model
    )
    return look_up(
        requests.select("request_id", *MOMENT_KEY_COLUMNS).distinct(),
        snapshots,
        MOMENT_KEY_COLUMNS,
        "left",
    )


def build_minute_snapshots(
    states: DataFrame, predictions: DataFrame | None, model: str
) -> DataFrame:
    """Build a snapshot for every whole minute of every game, starting at minute 1."""
    final_minute = F.greatest(F.floor(F.col("final_second") / 60), F.lit(1))
    first = F.greatest("first_minute", F.lit(1))
    last = F.least("last_minute", final_minute)
    minutes = F.explode(F.sequence(first.cast("int"), last.cast("int")))
    minute_ranges = _compute_minute_ranges(
        states, (*_SNAPSHOT_COLUMNS, *get_inline_forecast_columns(predictions))
    )
    minute_states = minute_ranges.where(first <= last).withColumn(
        "game_minute", minutes
    )
    return _build_snapshots(minute_states, predictions, model)


def empirical_win_rates(states: DataFrame) -> DataFrame:
    """Compute the home win rate by score differential at the end of each minute of regulation.

    Each game is first reduced to its last state per minute, and gaps are forward-filled.
    """
    last_minute = REGULATION_SECONDS // 60
    minute = F.greatest(F.ceil(F.col("time_elapsed") / 60).cast("int"), F.lit(1))
    valid_states = states.dropna(subset=["score_differential", TARGET])
    latest_state = F.max_by(
        F.struct("score_differential", TARGET), F.struct(*PLAY_ORDER)
    )
    minute_end_states = (
        valid_states.where(F.col("time_elapsed") <= REGULATION_SECONDS)
        .groupBy(GAME_KEY, minute.alias("since"))
        .agg(latest_state.alias("state"))
    )
    next_state_minute = F.lead("since", 1, last_minute + 1).over(
        Window.partitionBy(GAME_KEY).orderBy("since")
    )
    return (
        minute_end_states.withColumn("until", next_state_minute - 1)
        .select(F.explode(F.sequence("since", "until")).alias("game_minute"), "state.*")
        .groupBy("game_minute", "score_differential")
        .agg(F.count("*").alias("n_games"), F.count_if(TARGET).alias("home_wins"))
        .withColumn("home_win_rate", F.col("home_wins") / F.col("n_games"))
    )


def _build_snapshots(
    moments: DataFrame, predictions: DataFrame | None, model: str
) -> DataFrame:
    scored = with_win_probability(moments, predictions, model)
    return scored.select(
        *MOMENT_KEY_COLUMNS,
        "shot_id",
        "time_elapsed",
        *_SNAPSHOT_COLUMNS,
        "home_win_prob"
    )


def _compute_minute_ranges(states: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the range of minutes for which each state is nearest, dropping empty ranges.

    A game's ranges cover all minutes without overlap; the outer bounds are null. Only the first
    shot in a second can be nearest, so each window partition has at most one row per game second.
    """
    states_by_second = states.groupBy(GAME_KEY, "time_elapsed").agg(
        F.min("shot_id").alias("shot_id"),
        *(F.min_by(c, "shot_id").alias(c) for c in columns)
    )
    time_window = Window.partitionBy(GAME_KEY).orderBy("time_elapsed")
    full_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    time = F.col("time_elapsed").cast("bigint")
    minute_ranges = states_by_second.withColumns(
        {
            "first_minute": F.floor((F.lag(time).over(time_window) + time) / 120) + 1,
            "last_minute": F.floor((time + F.lead(time).over(time_window)) / 120),
            "final_second": F.max(time).over(full_window),
        }
    )
    return minute_ranges.where("(first_minute > last_minute) IS NOT TRUE")
