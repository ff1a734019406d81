"""Win probability added (WPA) by individual players."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkcast.functions.games import is_shot_by
from rinkcast.operators.ordered import with_ordered_window_columns
from rinkcast.operators.timeline import PreviousValue, with_game_measures
from rinkcast.schemas import GAME_ID_COLUMNS, SHOT_KEY_COLUMNS, TARGET


def rank_by_win_probability_added(
    scored_states: DataFrame, shots: DataFrame
) -> DataFrame:
    """Rank shooters within each season by the win probability their shots added for their team.

    `scored_states` holds each shot's state with the home win probability `p`. A shot is credited
    with the change to the game's next state, or to the final result if it is the last shot.
    """
    reverse_sort_keys = {
        "time_to_go": -F.col("time_elapsed"),
        "shots_to_go": -F.col("shot_id"),
    }
    transitions = with_game_measures(
        scored_states.select(
            *SHOT_KEY_COLUMNS, "time_elapsed", TARGET, "p"
        ).withColumns(reverse_sort_keys),
        GAME_ID_COLUMNS,
        PreviousValue({"p_next": F.col("p")}, order=list(reverse_sort_keys)),
        sized_by=shots,
    )
    home_prob_delta = F.coalesce("p_next", F.col(TARGET).cast("double"), "p") - F.col(
        "p"
    )
    side_sign = F.when(is_shot_by("home"), 1).when(is_shot_by("away"), -1).alias("side")
    shot_details = shots.select(
        *SHOT_KEY_COLUMNS, "shooter_player_id", "is_goal", side_sign
    )
    shooter_stats = (
        transitions.join(
            shot_details.dropna(subset=["shooter_player_id", "side"]).distinct(),
            list(SHOT_KEY_COLUMNS),
        )
        .groupBy("season", "shooter_player_id")
        .agg(
            F.count_distinct("game_id").alias("n_games"),
            F.count("*").alias("n_shots"),
            F.count_if("is_goal").alias("n_goals"),
            F.round(F.sum(F.col("side") * home_prob_delta), 6).alias(
                "probability_added"
            ),
        )
    )
    ranked = with_ordered_window_columns(
        shooter_stats.withColumn("lost", -F.col("probability_added")),
        ["season"],
        ["lost", "shooter_player_id"],
        totals={"season_rank": F.lit(1)},
    )
    return ranked.select(*shooter_stats.columns, F.col("season_rank").cast("int"))
