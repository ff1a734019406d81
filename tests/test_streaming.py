"""Check that streaming jobs match batch results regardless of arrival order or restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from rinkcast.queries import streams
from rinkcast.schemas import MODEL_NODES_SCHEMA, TABLE_SCHEMAS
from rinkcast.sources import parted
from rinkcast.sources.revisions import MergeOnReadTable
from rinkcast.sources.tables import table_path
from rinkcast.streaming import deliveries, feed, monitoring
from rinkcast.streaming.runner import TriggerSettings
from tests import made_up
from tests.support import assert_same_rows, run_sql, write_rows

JOBS = {
    "files": (
        deliveries.load_new_files,
        "shot_files",
        streams.STREAM_LOAD_NEW_FILES_SQL,
    ),
    "games": (
        deliveries.publish_delivered_games,
        "shot_files",
        streams.STREAM_PUBLISH_DELIVERED_GAMES_SQL,
    ),
    "shots": (feed.ingest_shots, "shot_feed", streams.STREAM_INGEST_SHOTS_SQL),
    "states": (feed.track_game_states, "shot_feed", streams.STREAM_GAME_STATES_SQL),
    "board": (
        feed.track_win_probability,
        "shot_feed",
        streams.STREAM_LIVE_WIN_PROBABILITY_SQL,
    ),
    "quality": (feed.watch_feed_quality, "shot_feed", streams.STREAM_FEED_QUALITY_SQL),
    "monitor": (
        monitoring.monitor_calibration,
        "predictions",
        streams.STREAM_CALIBRATION_MONITOR_SQL,
    ),
}


class StreamHarness:
    """Runs a streaming job on a source directory that receives out-of-order rows in three chunks."""

    def __init__(self, spark, name: str, base_dir: Path):
        job, self.table, self.statement = JOBS[name]
        self.folder, self.source = base_dir, base_dir / f"{self.table}.parquet"
        self.source.mkdir()
        if job in (feed.track_win_probability, deliveries.publish_delivered_games):
            model_path = write_rows(
                base_dir / "model_nodes.parquet",
                made_up.model_nodes(),
                MODEL_NODES_SCHEMA,
            )
            job = partial(job, model=model_path, model_name="tuned")
        output_dir = str(base_dir / "output")
        trigger = TriggerSettings(max_files=1)
        self.run = partial(
            job, spark, str(self.source), output=output_dir, pace=trigger
        )

    def deliver(self, *chunks: int) -> None:
        rows = getattr(made_up, self.table)()
        for chunk in chunks:
            # Hard-link the file after writing it so a running stream never reads a partial file.
            staged_path = write_rows(
                self.folder / f"{chunk}.parquet",
                rows[chunk::3],
                TABLE_SCHEMAS[self.table],
            )
            (self.source / f"{chunk}.parquet").hardlink_to(staged_path)

    def assert_caught_up(self) -> None:
        assert_same_rows(self.run(), run_sql(self.statement, self.folder))


@pytest.mark.parametrize("name", JOBS)
def test_handles_late_and_duplicate_rows_across_restarts(spark, tmp_path, name):
    harness = StreamHarness(spark, name, tmp_path)
    assert harness.run().isEmpty()
    harness.deliver(0)
    harness.assert_caught_up()
    harness.deliver(1, 2)
    harness.assert_caught_up()
    harness.assert_caught_up()


@pytest.mark.parametrize(
    ("name", "owner", "writer"),
    [
        ("files", deliveries, "write_table"),
        ("states", parted, "replace_partitions"),
        ("quality", MergeOnReadTable, "patch"),
    ],
)
def test_failure_between_write_and_commit_creates_no_duplicates(
    spark, tmp_path, monkeypatch, name, owner, writer
):
    harness = StreamHarness(spark, name, tmp_path)
    original_write = getattr(owner, writer)
    harness.deliver(0)
    harness.run()
    harness.deliver(1)

    def write_and_fail(*args):
        original_write(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patched.setattr(owner, writer, write_and_fail)
        harness.run()
    harness.assert_caught_up()


def test_failure_during_partition_replacement_loses_no_data(
    spark, tmp_path, monkeypatch
):
    harness = StreamHarness(spark, "states", tmp_path)
    harness.deliver(0)
    harness.run()
    harness.deliver(1)

    def delete_partition_and_fail(*_):
        staged_partition = next((tmp_path / "output" / "table-staged").glob("part=*"))
        shutil.rmtree(
            tmp_path / "output" / "table" / staged_partition.name, ignore_errors=True
        )
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patched.setattr(parted, "replace_partitions", delete_partition_and_fail)
        harness.run()
    harness.assert_caught_up()


def test_batch_skips_unaffected_partitions_and_keeps_job_count_bounded(spark, tmp_path):
    harness = StreamHarness(spark, "states", tmp_path)
    scheduler = spark._jsc.sc().dagScheduler()
    harness.deliver(0)
    harness.run()
    # Temporarily corrupt the existing files to detect any batch that reads or overwrites them.
    original_contents = {
        file: file.read_bytes() for file in (tmp_path / "output").rglob("*.parquet")
    }
    for file in original_contents:
        file.write_bytes(b"unreadable")

    def run_and_count_jobs(seasons: range) -> int:
        new_rows = [
            row | {"season": season}
            for season in seasons
            for row in made_up.shot_feed()[:9]
        ]
        write_rows(
            harness.source / f"{seasons.start}.parquet",
            new_rows,
            TABLE_SCHEMAS["shot_feed"],
        )
        jobs_before = scheduler.numTotalJobs()
        harness.run()
        return scheduler.numTotalJobs() - jobs_before

    assert run_and_count_jobs(range(2030, 2031)) + 3 >= run_and_count_jobs(
        range(2040, 2052)
    )
    for file, content in original_contents.items():
        assert file.read_bytes() == b"unreadable"
        file.write_bytes(content)
    harness.assert_caught_up()


def test_later_file_updates_relabels_or_deletes_only_its_games(
    spark, tmp_path, monkeypatch
):
    harness = StreamHarness(spark, "games", tmp_path)
    output_dir = tmp_path / "output"

    def deliver_csv(name: str, *lines: str) -> None:
        content = "\n".join(["season,game_id,shotID,period,time,homeTeamWon", *lines])
        delivery = {"file_name": f"shots_{name}.csv", "content": content}
        write_rows(
            harness.source / f"{name}.parquet", [delivery], TABLE_SCHEMAS["shot_files"]
        )

    games = ("2023,1", "2024,1", "2024,2", "2024,3", "2025,1")
    deliver_csv("first", *(f"{game},1,1,50,1" for game in games))
    assert harness.run().count() == 5
    unaffected_files = set(output_dir.glob("*/part=games-20230/*"))
    duplicate = "2024,1,1,1,50,1"
    earlier_result = "2024,1,2,1,10,0"
    shootout = "2024,2,2,5,3900,1"
    conflicting = "2024,3,1,1,51,1"
    deliver_csv(
        "second", duplicate, earlier_result, shootout, conflicting, "2025,1,2,5,3900,1"
    )
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patched.setattr(
            deliveries, "_scored_states", Mock(side_effect=RuntimeError("stopped"))
        )
        harness.run()

    published_rows = (
        harness.run().select("game_id_unique", "shot_id", "target_home_win").collect()
    )
    assert sorted(published_rows) == [
        (202300001, 1, True),
        (202400001, 1, False),
        (202400001, 2, False),
    ]
    quarantined_df = (
        MergeOnReadTable(spark, str(output_dir / "set_aside"))
        .read()
        .select("time_elapsed", "reason")
    )
    assert sorted(quarantined_df.collect()) == [
        (50, "conflicting_rows"),
        (51, "conflicting_rows"),
    ]
    assert unaffected_files and unaffected_files == set(
        output_dir.glob("*/part=games-20230/*")
    )


def test_job_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    harness = StreamHarness(spark, "shots", tmp_path)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            harness.run, pace=TriggerSettings(interval="100 milliseconds")
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            for chunk in range(2):
                harness.deliver(chunk)
                query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(future.result(), run_sql(harness.statement, tmp_path))


def test_rejected_shots_are_stored_with_reason(spark, tmp_path, dirty_data):
    feed.ingest_shots(spark, table_path(dirty_data, "shot_feed"), str(tmp_path))
    rejected_df = spark.read.parquet(str(tmp_path / "shots")).where(
        "status = 'rejected'"
    )
    expected_sql = """
        SELECT DISTINCT shot_id, if(period IS NULL, 'no_period', 'no_clock') AS reason
        FROM shot_feed
        WHERE period IS NULL OR coalesce(time_elapsed, time_remaining_seconds) IS NULL
    """
    assert_same_rows(
        rejected_df.select("shot_id", "reason"), run_sql(expected_sql, dirty_data)
    )


def test_loaded_rows_are_typed_and_match_ledger_counts(spark, tmp_path, dirty_data):
    ledger_df = deliveries.load_new_files(
        spark, table_path(dirty_data, "shot_files"), str(tmp_path)
    )
    loaded_df = spark.read.parquet(str(tmp_path / "shots")).where("status = 'loaded'")
    expected_counts_df = ledger_df.where("rows_loaded > 0").selectExpr(
        "file_name", "rows_loaded AS count"
    )
    assert dict(loaded_df.dtypes)["time_elapsed"] == "int"
    assert_same_rows(loaded_df.groupBy("file_name").count(), expected_counts_df)


def test_stream_leaves_session_config_unchanged(spark, tmp_path, dirty_data):
    original_conf = spark.conf.getAll
    feed.watch_feed_quality(spark, table_path(dirty_data, "shot_feed"), str(tmp_path))
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active
