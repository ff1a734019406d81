"""Dashboard views, computed for all games at once. Filter the result to get a single game."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkcast.functions.clock import minutes_elapsed
from rinkcast.functions.games import home_lead
from rinkcast.functions.probability import round_for_comparison
from rinkcast.operators.forecasts import (
    get_inline_forecast_columns,
    join_forecasts,
    with_win_probability,
)
from rinkcast.operators.ordered import with_ordered_window_columns
from rinkcast.operators.states import TIMELINE_COLUMNS, with_running_state
from rinkcast.operators.timeline import PreviousValue, RunningSum, with_game_measures
from rinkcast.schemas import (
    GAME_ID_COLUMNS,
    GAME_KEY,
    PLAY_ORDER,
    SHOT_KEY_COLUMNS,
    STATE_KEY_COLUMNS,
    TARGET,
)

MAX_MARKER_LABEL_LENGTH = 19


def win_probability_series(
    states: DataFrame, predictions: DataFrame, model: str
) -> DataFrame:
    """Return distinct states, numbered within each game, with win probabilities from `model`."""
    projected = states.select(
        *STATE_KEY_COLUMNS, "season", "period", "time_elapsed", "score_differential"
    )
    points = with_game_measures(
        projected, [GAME_KEY], RunningSum({"point_no": F.lit(1)})
    )
    return with_win_probability(points, predictions, model).select(
        *STATE_KEY_COLUMNS,
        F.col("point_no").cast("int"),
        "season",
        "period",
        minutes_elapsed(),
        "score_differential",
        "home_win_prob",
        "away_win_prob",
        "is_default",
    )


def state_table(
    states: DataFrame, predictions: DataFrame | None, model: str
) -> DataFrame:
    """Build the dashboard's detail table, with one row per distinct state."""
    projected = states.selectExpr(
        *STATE_KEY_COLUMNS,
        "time_elapsed",
        "period",
        "game_seconds_remaining",
        "score_differential",
        "cumulative_home_xg AS home_xg",
        "cumulative_away_xg AS away_xg",
        "strength_state",
        "strength_state = '6v5_HOME' AS home_goalie_pulled",
        "strength_state = '5v6_AWAY' AS away_goalie_pulled",
        *get_inline_forecast_columns(predictions),
    )
    deduplicated = (
        projected
        if predictions is None
        else projected.dropDuplicates(list(STATE_KEY_COLUMNS))
    )
    scored = with_win_probability(deduplicated, predictions, model)
    return scored.select(*projected.drop("p").columns, "home_win_prob")


def turning_points(
    states: DataFrame, predictions: DataFrame | None, model: str
) -> DataFrame:
    """Return each game's largest and total absolute change between consecutive forecasts."""
    projected = states.select(
        *STATE_KEY_COLUMNS,
        "time_elapsed",
        "score_differential",
        *get_inline_forecast_columns(predictions),
    )
    changes = with_game_measures(
        join_forecasts(projected, predictions, model),
        [GAME_KEY],
        PreviousValue({"p_before": F.col("p")}),
        sized_by=states,
    ).where("p_before IS NOT NULL")
    abs_change = F.abs(F.col("p") - F.col("p_before"))
    change_struct = F.struct(
        "shot_id",
        "time_elapsed",
        "score_differential",
        "p_before",
        F.col("p").alias("p_after"),
    )
    games = changes.groupBy(GAME_KEY).agg(
        F.min_by(
            change_struct, F.struct(-round_for_comparison(abs_change), *PLAY_ORDER)
        ).alias("step"),
        F.sum(abs_change).alias("total_movement"),
    )
    return games.select(GAME_KEY, "step.*", "total_movement")


def comebacks(states: DataFrame, predictions: DataFrame, model: str) -> DataFrame:
    """Return each game's state with the winner's lowest win probability, ranked per season."""
    state_cols = ("season", "shot_id", "time_elapsed", "score_differential", TARGET)
    labelled_states = states.select(GAME_KEY, *state_cols).dropna(subset=[TARGET])
    winner_prob = round_for_comparison(
        F.when(F.col(TARGET), F.col("p")).otherwise(1 - F.col("p"))
    )
    min_prob_state = F.min_by(
        F.struct(*state_cols, "lowest_chance"), F.struct("lowest_chance", *PLAY_ORDER)
    )
    games = (
        join_forecasts(labelled_states, predictions, model)
        .withColumn("lowest_chance", winner_prob)
        .groupBy(GAME_KEY)
        .agg(min_prob_state.alias("low"))
        .select(GAME_KEY, "low.*")
    )
    ranked = with_ordered_window_columns(
        games, ["season"], ["lowest_chance", GAME_KEY], totals={"season_rank": F.lit(1)}
    )
    return ranked.withColumn("season_rank", F.col("season_rank").cast("int"))


def scorecards(states: DataFrame, predictions: DataFrame, model: str) -> DataFrame:
    """Summarize each game's last state: teams, goals, xG, win probabilities and result."""
    column_mapping = {
        "shot_id": "shot_id",
        "home_team_code": "home_team_code",
        "away_team_code": "away_team_code",
        "home_team_goals": "home_team_goals",
        "away_team_goals": "away_team_goals",
        "home_xg": "cumulative_home_xg",
        "away_xg": "cumulative_away_xg",
    }
    state = F.struct(
        *(F.col(source).alias(name) for name, source in column_mapping.items()), TARGET
    )
    games = states.groupBy(GAME_KEY).agg(
        F.max_by(state, F.struct(*PLAY_ORDER)).alias("last")
    )
    home_won = F.col(TARGET)
    winner = F.when(home_won, _team_code_or_default("home", "Home")).when(
        ~home_won, _team_code_or_default("away", "Away")
    )
    return with_win_probability(
        games.select(GAME_KEY, "last.*"), predictions, model
    ).select(
        GAME_KEY,
        *column_mapping,
        "home_win_prob",
        "away_win_prob",
        F.concat(winner, F.lit(" won")).alias("final_result"),
    )


def chart_points(states: DataFrame) -> DataFrame:
    """Return one row per precomputed state with each side's xG lead and momentum."""
    return states.withColumns(_build_chart_columns()).select(
        *STATE_KEY_COLUMNS, "season", *_build_chart_columns()
    )


def chart_series(shots: DataFrame) -> DataFrame:
    """Return per-game arrays of each side's xG lead and momentum, with one element per shot."""
    chart_cols = _build_chart_columns()
    point = F.struct(
        *PLAY_ORDER, *(value.alias(name) for name, value in chart_cols.items())
    )
    return (
        with_running_state(shots.select(*TIMELINE_COLUMNS))
        .groupBy(*GAME_ID_COLUMNS)
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
        .select(*GAME_ID_COLUMNS, *(f"points.{name}" for name in chart_cols))
    )


def goal_markers(shots: DataFrame) -> DataFrame:
    """Return each distinct goal with its minute, side and a label short enough for a chart."""
    goals = shots.where("is_goal").select(
        *SHOT_KEY_COLUMNS,
        "period",
        minutes_elapsed(),
        F.upper("team").eqNullSafe("HOME").alias("is_home"),
        F.coalesce("shooter_name", "team", F.lit("Goal")).alias("scorer"),
    )
    marker = F.when(
        F.length("scorer") <= MAX_MARKER_LABEL_LENGTH, F.col("scorer")
    ).otherwise("GOAL")
    return goals.distinct().withColumn("marker", marker)


def game_directory(
    states: DataFrame,
    *,
    season: int | None = None,
    playoffs: bool | None = None,
    club: str | None = None,
) -> DataFrame:
    """List the games matching the filters, with first-state attributes and a display label."""
    if season is not None:
        states = states.where(F.col("season") == season)
    game_cols = ("season", "is_playoff_game", "home_team_code", "away_team_code")
    games = (
        states.select(GAME_KEY, *PLAY_ORDER, *game_cols)
        .distinct()
        .groupBy(GAME_KEY)
        .agg(
            F.min_by(F.struct(*game_cols), F.struct(*PLAY_ORDER)).alias("first"),
            F.count("*").alias("n_states"),
        )
        .select(GAME_KEY, "first.*", "n_states")
    )
    if playoffs is not None:
        games = games.where(F.col("is_playoff_game") == playoffs)
    if club is not None:
        games = games.where(
            (F.col("home_team_code") == club) | (F.col("away_team_code") == club)
        )
    label = F.format_string(
        "%s @ %s  (ID %s)",
        _team_code_or_default("away", "AWAY"),
        _team_code_or_default("home", "HOME"),
        GAME_KEY,
    )
    return games.select(GAME_KEY, *game_cols, label.alias("game_label"), "n_states")


def season_directory(states: DataFrame) -> DataFrame:
    """List the available regular seasons and playoffs, with their game and state counts."""
    return (
        game_directory(states)
        .groupBy("season", "is_playoff_game")
        .agg(F.count("*").alias("n_games"), F.sum("n_states").alias("n_states"))
    )


def _build_chart_columns() -> dict[str, Column]:
    xg_lead = F.round(home_lead("cumulative_{}_xg"), 6)
    zero = F.lit(0.0)
    return {
        "minutes_elapsed": minutes_elapsed(),
        "home_xg_lead": F.greatest(xg_lead, zero),
        "away_xg_lead": F.least(xg_lead, zero),
        "home_shots_5min": F.col("shots_last_5min_home"),
        "away_shots_5min": F.col("shots_last_5min_away"),
    }


def _team_code_or_default(side: str, fallback: str) -> Column:
    return F.coalesce(f"{side}_team_code", F.lit(fallback))
