"""Test tie-breaking and boundary conditions of the named queries against hand-computed results."""

import hashlib
import math

import pytest

from rinkcast.queries.catalog import run_query
from rinkcast.schemas import GAME_KEY, TABLE_SCHEMAS, TARGET
from tests.support import write_rows

LOST, WON, UNLABELLED = 1, 2, 3


def table(columns: str, *rows: tuple, **constant_columns) -> list[dict]:
    return [
        dict(zip(columns.split(), row, strict=True)) | constant_columns for row in rows
    ]


STATES = table(
    f"{GAME_KEY} shot_id time_elapsed score_differential {TARGET}",
    (LOST, 1, 20, 0, False),
    (WON, 1, 30, 0, True),
    (WON, 2, 90, 1, True),
    (WON, 3, 90, -1, True),
    (WON, 4, 240, 2, True),
    (UNLABELLED, 1, 119, 0, None),
    season=2024,
    period=1,
)
FORECASTS = table(
    f"model {GAME_KEY} shot_id p",
    ("boost_v2", LOST, 1, 0.7),
    ("boost_v2", WON, 1, 0.6),
    ("boost_v2", WON, 2, 0.3),
    ("boost_v2", WON, 3, 0.6),
    ("boost_v2", WON, 4, 0.9),
    ("boost_v2", UNLABELLED, 1, -1.0),
    ("boost_v1", WON, 1, 0.01),
    split="test",
)


@pytest.fixture
def ask(spark, tmp_path):
    """Return a helper that runs a query with every input row duplicated and collects a dict by key."""

    def run_and_collect(
        query: str, key_expr: str, value_expr: str, **tables: list[dict]
    ) -> dict:
        for name, rows in (
            {"game_states": STATES, "predictions": FORECASTS} | tables
        ).items():
            write_rows(
                tmp_path / f"{name}.parquet", rows[::-1] + rows, TABLE_SCHEMAS[name]
            )
        result_df = run_query(spark, query, str(tmp_path))
        pairs = result_df.selectExpr(
            f"({key_expr}) AS key", f"({value_expr}) AS found"
        ).collect()
        assert len(pairs) == len(dict(pairs))
        return dict(pairs)

    return run_and_collect


def test_moment_snapshots_select_nearest_state_and_earliest_on_ties(ask):
    moments = [
        (WON, 1),
        (WON, 2),
        (WON, -5),
        (WON, 999),
        (UNLABELLED, 1),
        (WON, None),
        (9, 1),
    ]
    request_rows = ((request_id, *moment) for request_id, moment in enumerate(moments))
    requests = table(f"request_id {GAME_KEY} game_minute", *request_rows)
    actual = ask(
        "moment_snapshots",
        "request_id",
        "shot_id, home_win_prob",
        moment_requests=requests,
    )
    expected = [
        (1, 0.6),
        (2, 0.3),
        (1, 0.6),
        (4, 0.9),
        (1, 0.5),
        (None, None),
        (None, None),
    ]
    assert actual == dict(enumerate(expected))


def test_minute_grid_ends_at_last_full_minute_with_minimum_of_one(ask):
    assert ask("minute_grid_snapshots", f"{GAME_KEY}, game_minute", "shot_id") == {
        (LOST, 1): 1,
        (WON, 1): 1,
        (WON, 2): 2,
        (WON, 3): 4,
        (WON, 4): 4,
        (UNLABELLED, 1): 1,
    }


def test_win_table_forward_fills_latest_state_as_of_each_minute(ask):
    assert ask(
        "empirical_win_table", "game_minute, score_differential", "n_games, home_wins"
    ) == {
        (1, 0): (2, 1),
        **{(minute, 0): (1, 0) for minute in range(2, 61)},
        **{(minute, -1): (1, 1) for minute in (2, 3)},
        **{(minute, 2): (1, 1) for minute in range(4, 61)},
    }


def test_comeback_rank_ignores_rounding_error_and_breaks_ties_by_game_key(ask):
    actual = ask("comeback_games", GAME_KEY, "shot_id, lowest_chance, season_rank")
    assert actual == {LOST: (1, 0.3, 1), WON: (2, 0.3, 2)}


def test_turning_point_is_earliest_of_tied_swings(ask):
    actual = ask(
        "win_probability_swings", GAME_KEY, "shot_id, p_before, p_after, total_movement"
    )
    assert actual == {WON: (2, 0.6, 0.3, pytest.approx(0.9))}


def test_integrity_checks_skip_nulls_and_allow_equal_times_and_fifteen_goals(ask):
    columns = "shot_id period time_elapsed game_seconds_remaining home_team_goals away_team_goals"
    invalid_rows = table(
        columns,
        (1, 1, 10, 3590, 1, 0),
        (2, 1, 5, 3595, 0, 0),
        (3, 1, 10, 3590, None, 0),
        (4, 3, 2500, 1100, 0, 15),
        (5, 5, 4900, 4700, 0, 16),
        game_id_unique=1,
    )
    valid_rows = table(
        columns, (1, 1, 10, 3590, 0, 0), (2, 1, 10, 3590, 0, 15), game_id_unique=2
    )
    key_expr = f"{GAME_KEY}, issue"
    value_expr = "n_found, first_shot_id, missing_periods"
    assert ask(
        "game_integrity_issues",
        key_expr,
        value_expr,
        game_states=invalid_rows + valid_rows,
    ) == {
        (1, "non_monotonic_time"): (1, 2, None),
        (1, "home_score_decrease"): (1, 4, None),
        (1, "invalid_time_remaining"): (1, 5, None),
        (1, "unreasonable_score"): (1, 5, None),
        (1, "missing_periods"): (2, None, [2, 4]),
    }


def feature_rows(split: str, game_sizes: list[int]) -> list[dict]:
    """Build `game_sizes[i]` labelled rows and one unlabelled row for each zero-based game ID `i`."""
    return [
        {
            GAME_KEY: game_id,
            "shot_id": shot_id,
            "split": split,
            TARGET: True if shot_id else None,
        }
        for game_id, size in enumerate(game_sizes)
        for shot_id in range(size + 1)
    ]


def test_games_exactly_on_split_boundary_stay_in_training(ask):
    rows = feature_rows("train", [4, 1, 15, 1, 4]) + feature_rows("test", [9])
    value_expr = "rows_before, tuning_set, comparison_set"
    assert ask("ordered_validation_split", GAME_KEY, value_expr, feature_rows=rows) == {
        0: (0, "fit", "val"),
        1: (4, "fit", "train"),
        2: (5, "fit", "train"),
        3: (20, "validation", "test"),
        4: (21, "validation", "test"),
    }


def test_calibration_set_gets_smaller_half_when_game_count_is_odd(ask):
    rows = feature_rows("test", [1, 2, 3, 4, 5]) + feature_rows("train", [9] * 7)
    hash_order = sorted(
        range(5), key=lambda game_id: hashlib.md5(f"42:{game_id}".encode()).hexdigest()
    )
    actual = ask(
        "calibration_holdout_split", GAME_KEY, "n_rows, holdout_set", feature_rows=rows
    )
    expected_splits = ["calibration"] * 2 + ["final"] * 3
    assert actual == {
        game_id: (game_id + 1, split)
        for game_id, split in zip(hash_order, expected_splits)
    }


def test_model_comparison_uses_only_shots_scored_by_both_models(ask):
    predictions = table(
        "model shot_id label p",
        ("flat", 1, 1, 0.5),
        ("flat", 2, 0, 0.5),
        ("flat", 3, 1, -1.0),
        ("sharp", 1, 1, 0.75),
        ("sharp", 2, 0, 0.25),
        ("sharp", 3, 1, 0.0),
        game_id_unique=1,
        split="test",
    )
    value_expr = "n, brier_gain_pct, log_loss_gain_pct, auc_gain, auc_gain_pct"
    actual = ask("model_improvement", "candidate", value_expr, predictions=predictions)
    loss_ratio = math.log(0.75) / math.log(0.5)
    assert {model: list(gains) for model, gains in actual.items()} == {
        "sharp": pytest.approx([2, 75, 100 * (1 - loss_ratio), 0.5, 100]),
        "flat": pytest.approx([2, -300, 100 * (1 - 1 / loss_ratio), -0.5, -50]),
    }


def test_contexts_include_upper_bound_and_must_exceed_min_row_count(ask):
    shot_ids = range(101)
    states = table(
        "shot_id period game_seconds_remaining score_differential",
        *(
            (n, 4 if n < 51 else 1, (300, 301, 900, 901)[n % 4], (1, -2, None)[n % 3])
            for n in shot_ids
        ),
        game_id_unique=1,
        strength_state="5v5",
    )
    predictions = table(
        "split shot_id label p",
        ("val", 201, 0, 0.2),
        ("val", 202, 1, 0.8),
        *(("test", n, 1, 0.65) for n in shot_ids),
        game_id_unique=1,
        model="boost_v2",
    )
    value_expr = "n, brier_change"
    tables = {"game_states": states, "predictions": predictions}
    expected_counts = {
        "close": 34,
        "blowout": 34,
        "OT": 51,
        "final": 26,
        "mid": 50,
        "early": 25,
    }
    expected_brier_change = pytest.approx(0.25**2 - 0.35**2)
    actual = ask("calibration_by_context", "context", value_expr, **tables)
    assert actual == {
        context: (n, expected_brier_change) for context, n in expected_counts.items()
    }
