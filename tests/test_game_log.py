"""Tests for the streaming game log: late arrivals, restarts and per-game state."""

import os
from datetime import timedelta
from pathlib import Path

import pytest

from rinkcast.operators.states import RUNNING_COLUMNS, with_running_state
from rinkcast.queries.streams import STREAM_LOG_AND_CLOSE_GAMES_SQL
from rinkcast.schemas import SHOT_KEY_COLUMNS, SHOT_FEED_SCHEMA
from rinkcast.sources.tables import table_path
from rinkcast.streaming.game_log import log_and_close_games, order_feed
from rinkcast.streaming.open_games import StateTimeouts
from rinkcast.streaming.runner import TriggerSettings
from tests import made_up
from tests.support import assert_same_rows, index_by_key, run_sql, write_rows

SECONDS_PER_DAY = 86_400


@pytest.fixture(autouse=True)
def few_state_stores(settings):
    settings({"spark.sql.shuffle.partitions": "3"})


def make_message(
    shot_id: int,
    sent_offset: float,
    time_elapsed: int,
    team: str = "HOME",
    game_id: int = 1,
) -> dict:
    shot = {
        "season": 2024,
        "game_id": game_id,
        "shot_id": shot_id,
        "team": team,
        "x_goal": 0.25,
    }
    sent_at = made_up.START + timedelta(seconds=sent_offset)
    return shot | {"sent_at": sent_at, "period": 1, "time_elapsed": time_elapsed}


class FeedHarness:
    """Writes each batch of messages as one file, then restarts the streaming job."""

    def __init__(self, spark, base_dir: Path, limits: StateTimeouts = StateTimeouts()):
        self.spark = spark
        self.folder = base_dir
        self.limits = limits
        self.n_files = 0

    def deliver(self, *messages: dict):
        self.n_files += 1
        write_rows(
            self.folder / "feed" / f"{self.n_files}.parquet", messages, SHOT_FEED_SCHEMA
        )
        paths = (str(self.folder / name) for name in ("feed", "output"))
        return log_and_close_games(self.spark, *paths, limits=self.limits)

    def remembered(self) -> dict:
        state_df = self.spark.read.format("statestore").load(
            str(self.folder / "output/checkpoint")
        )
        return {key.game_id: value.groupState for key, value, _ in state_df.collect()}


def test_late_shots_count_from_arrival_and_inactivity_closes_game(spark, tmp_path):
    harness = FeedHarness(spark, tmp_path)
    harness.deliver(
        make_message(1, 0, 100),
        make_message(5, 10, 400, "AWAY"),
        make_message(5, 10, 400, "AWAY"),
    )
    log_df = harness.deliver(
        make_message(5, 10, 400, "AWAY"),
        make_message(6, 10, 99),
        make_message(4, 11, 400, "away"),
        make_message(7, 7211, 401) | {"x_goal": None},
        make_message(8, 9000, 402) | {"period": None},
        make_message(9, 14_411.000001, 403),
        make_message(10, 14_412, 404),
    )
    assert {row.shot_id: row[4:] for row in log_df.collect()} == {
        1: ("current", 100, 0.25, 0.0, 1, 0, 1, 0),
        5: ("current", 400, 0.25, 0.25, 1, 1, 1, 1),
        6: ("late", 400, 0.5, 0.25, 2, 1, 1, 1),
        4: ("late", 400, 0.5, 0.25, 2, 1, 1, 1),
        7: ("current", 401, 0.5, 0.25, 3, 1, 1, 1),
        **dict.fromkeys((9, 10), ("closed", *[None] * 7)),
    }
    assert log_df.count() == 7


def test_idle_game_clears_totals_stays_closed_and_is_evicted(spark, tmp_path, caplog):
    harness = FeedHarness(spark, tmp_path, StateTimeouts(forget_days=10))
    harness.deliver(
        make_message(1, 0, 100), make_message(2, SECONDS_PER_DAY, 100, game_id=2)
    )
    idle_state, active_state = (harness.remembered()[game_id] for game_id in (1, 2))
    assert idle_state[1:] == (True, [], [], [])
    assert active_state[1:] == (False, [100, 2], [0.25, 0, 1, 0], [[100, 1, 0]])

    log_df = harness.deliver(
        make_message(1, 0, 100),
        make_message(3, 2 * SECONDS_PER_DAY, 200),
        make_message(4, 20 * SECONDS_PER_DAY, 1, "", 3),
    )
    statuses = {
        shot_id: row["status"]
        for shot_id, row in index_by_key(log_df, "shot_id").items()
    }
    assert statuses == {1: "current", 2: "current", 3: "closed", 4: "current"}
    assert set(harness.remembered()) == {3}
    assert "dropped 1 rows behind the watermark" in caplog.text


def test_in_order_shots_match_batch_result_across_restart(spark, tmp_path):
    valid_rows = (
        row
        for row in made_up.shot_feed()
        if None not in (row["period"], row["time_elapsed"])
    )
    sorted_rows = sorted(
        valid_rows, key=lambda row: (row["time_elapsed"], row["shot_id"])
    )
    messages = [
        row | {"sent_at": made_up.START + timedelta(seconds=row["time_elapsed"] / 10)}
        for row in sorted_rows
    ]
    harness = FeedHarness(spark, tmp_path)
    harness.deliver(*messages[: len(messages) // 2])
    log_df = harness.deliver(*messages[len(messages) // 2 :])
    batch_df = with_running_state(
        spark.read.parquet(str(tmp_path / "feed")), past_only=True
    )
    assert log_df.where("status <> 'current'").isEmpty()
    assert_same_rows(
        *(df.select(*SHOT_KEY_COLUMNS, *RUNNING_COLUMNS) for df in (log_df, batch_df))
    )


def test_replaying_feed_one_file_per_trigger_matches_sql(
    spark, dirty_data, tmp_path, many_slices
):
    ordered_path = str(tmp_path / "feed")
    order_feed(spark, table_path(dirty_data, "shot_feed"), ordered_path)
    log_df = log_and_close_games(
        spark, ordered_path, str(tmp_path), pace=TriggerSettings(max_files=1)
    )
    assert sum(name.endswith(".parquet") for name in os.listdir(ordered_path)) == 3
    assert_same_rows(log_df, run_sql(STREAM_LOG_AND_CLOSE_GAMES_SQL, dirty_data))
    assert log_df.select("status").distinct().count() == 3
