"""Tests for cumulative and rolling window values on the default and skew-handling code paths."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from rinkcast.frames import from_records
from rinkcast.operators import states
from rinkcast.operators.ordered import with_ordered_window_columns
from rinkcast.operators.timeline import (
    MAX_GAME_ROWS_SETTING,
    PreviousValue,
    RunningSum,
    with_game_measures,
)
from rinkcast.schemas import GAME_ID_COLUMNS, SHOTS_SCHEMA
from rinkcast.sources.tables import load_table
from tests.support import assert_same_rows, index_by_key


@pytest.fixture(params=["whole games", "slices"])
def either_route(request, settings):
    if request.param == "slices":
        request.getfixturevalue("many_slices")
        settings({MAX_GAME_ROWS_SETTING: "1"})


@pytest.fixture
def short_game(spark):
    plays = [
        (0, "HOME", 0.5),
        (120, "HOME", None),
        (120, "AWAY", 0.25),
        (120, "HOME", 0.125),
        (121, "home", 1.0),
        (300, None, 1.0),
        (421, "AWAY", 0.5),
    ]
    game = {"season": 2024, "game_id": 1, "period": 1}
    rows = [
        game
        | {"shot_id": shot_id, "time_elapsed": time_elapsed, "team": team, "x_goal": xg}
        for shot_id, (time_elapsed, team, xg) in enumerate(plays)
    ]
    for shot_id, home_won in ((1, False), (2, True), (4, False)):
        rows[shot_id]["home_team_won"] = home_won
    next_season_row = rows[0] | {"season": 2025, "shot_id": 99, "home_team_won": False}
    return from_records(
        spark, [*reversed(rows), rows[2], next_season_row], SHOTS_SCHEMA
    )


def get_column_values(rows_by_key, column):
    return [row[column] for _, row in sorted(rows_by_key.items())]


def test_builds_expected_states_for_short_game(short_game, either_route):
    actual = index_by_key(states.build_game_states(short_game), "shot_id")
    assert get_column_values(actual, "cumulative_home_shots") == [
        1,
        2,
        2,
        3,
        3,
        3,
        3,
        1,
    ]
    assert get_column_values(actual, "xg_differential") == [
        0.5,
        0.5,
        0.25,
        0.375,
        0.375,
        0.375,
        -0.125,
        0.5,
    ]
    assert get_column_values(actual, "shots_last_2min_home") == [1, 3, 3, 3, 2, 0, 0, 1]
    assert get_column_values(actual, "shots_last_5min_home") == [1, 3, 3, 3, 3, 3, 0, 1]
    assert get_column_values(actual, "target_home_win") == [True] * 7 + [False]


def test_blank_unknown_xg_nulls_only_the_affected_row(short_game):
    actual = index_by_key(
        states.build_game_states(short_game, blank_unknown_xg=True), "shot_id"
    )
    assert get_column_values(actual, "xg_differential")[:4] == [0.5, None, 0.25, 0.375]


def test_past_only_momentum_ignores_later_shots_in_same_second(
    short_game, either_route
):
    shots = index_by_key(
        states.compute_past_only_momentum(short_game, "shots"), "shot_id"
    )
    xg = index_by_key(states.compute_past_only_momentum(short_game, "xg"), "shot_id")
    assert get_column_values(shots, "shots_last_2min_home") == [1, 2, 2, 3, 2, 0, 0, 1]
    assert get_column_values(xg, "xg_last_5min_away") == [
        0.0,
        0.0,
        0.25,
        0.25,
        0.25,
        0.25,
        0.5,
        0.0,
    ]


def test_null_game_keys_form_one_group(spark, either_route):
    df = spark.createDataFrame(
        [(None, 1, 10), (None, 2, 20), (None, 2, 20), (7, 3, 5)],
        "game bigint, shot_id bigint, time_elapsed int",
    )
    measures = RunningSum({"n": F.lit(1)}), PreviousValue(
        {"before": F.col("time_elapsed")}
    )
    actual = index_by_key(with_game_measures(df, ["game"], *measures), "shot_id")
    assert get_column_values(actual, "n") == [1, 2, 1]
    assert get_column_values(actual, "before") == [None, 10, None]


def test_skew_handling_does_not_change_states(spark, dirty_data, request):
    shots_df = load_table(spark, dirty_data, "shots")
    expected = states.build_game_states(shots_df).toArrow()
    request.getfixturevalue("many_slices")
    assert_same_rows(states.build_game_states(shots_df), expected)


def test_skewed_game_is_split_across_partitions(spark, dirty_data, many_slices):
    timeline_df = with_game_measures(
        load_table(spark, dirty_data, "shots"), GAME_ID_COLUMNS, states.totals()
    )
    skewed_game_df = timeline_df.withColumn("task", F.spark_partition_id()).where(
        "game_id = 50"
    )
    partition_sizes = [
        row["count"] for row in skewed_game_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 290
    assert max(partition_sizes) < 290 * 0.6


def test_ordered_window_carries_values_across_slices(spark, many_slices):
    values = [None if 20 <= i < 70 or i % 3 else i for i in range(100)]
    df = spark.createDataFrame(list(enumerate(values)), "i int, value int")
    windowed_df = with_ordered_window_columns(
        df,
        [],
        ["i"],
        totals={"total": F.col("i")},
        previous={"before": F.col("value")},
        overall={"all": F.col("i")},
    )
    actual = index_by_key(windowed_df, "i")
    forward_filled = accumulate(
        values, lambda acc, value: acc if value is None else value
    )
    assert get_column_values(actual, "total") == list(accumulate(range(100)))
    assert get_column_values(actual, "before") == [None, *forward_filled][:-1]
    assert get_column_values(actual, "all") == [4950] * 100
