"""Tests for the bucketed archive: shuffle-free joins and per-season partition overwrites."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rinkcast.errors import InputError
from rinkcast.operators.forecasts import get_distinct_labelled, join_states
from rinkcast.plans import archiving
from rinkcast.schemas import GAME_STATES_SCHEMA
from rinkcast.sources.bucketed import BucketedTable
from rinkcast.sources.tables import load_table, table_path
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture
def archive(spark, dirty_data, tmp_path) -> Path:
    archive_dir = tmp_path / "it's archived"
    input_paths = (
        table_path(dirty_data, name) for name in ("game_states", "predictions")
    )
    archiving.archive_seasons(spark, *input_paths, str(archive_dir), n_buckets=3)
    return archive_dir


def test_joins_states_and_forecasts_without_shuffle_in_fresh_catalog(
    spark, dirty_data, archive, many_slices
):
    for table in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {table.name}")
    joined_df = archiving.read_archived_forecasts(spark, str(archive), "period")
    assert "SortMergeJoin" in get_physical_plan(
        joined_df
    ) and "Exchange" not in get_physical_plan(joined_df)
    predictions_df, states_df = (
        load_table(spark, dirty_data, n) for n in ("predictions", "game_states")
    )
    assert_same_rows(
        joined_df,
        join_states(
            get_distinct_labelled(predictions_df), states_df, ["season", "period"]
        ),
    )
    assert all(
        len(list(season_dir.glob("*.parquet"))) <= 3
        for season_dir in archive.glob("*/season=*")
    )


def test_season_overwrite_leaves_other_partitions_untouched(
    spark, dirty_data, archive, tmp_path
):
    def get_file_mtimes() -> set[tuple[Path, int]]:
        return {(file, file.stat().st_mtime_ns) for file in archive.rglob("*.parquet")}

    states_df = load_table(spark, dirty_data, "game_states")
    mtimes_before = get_file_mtimes()
    (latest_season,) = states_df.where("period = 1").agg(F.max("season")).first()
    corrected_path = str(tmp_path / "corrected")
    empty_predictions_path = str(tmp_path / "withdrawn")
    states_df.where("period = 1").write.parquet(corrected_path)
    load_table(spark, dirty_data, "predictions").limit(0).write.parquet(
        empty_predictions_path
    )
    archiving.archive_seasons(
        spark,
        corrected_path,
        empty_predictions_path,
        str(archive),
        from_season=latest_season,
        n_buckets=3,
    )
    assert {file.parent.name for file, _ in mtimes_before ^ get_file_mtimes()} == {
        f"season={latest_season}"
    }
    expected_df = states_df.where(f"season <> {latest_season} OR period = 1").distinct()
    assert_same_rows(
        BucketedTable.open(spark, str(archive / "states")).read(), expected_df
    )
    report_rows = archiving.report_archived_forecasts(spark, str(archive)).collect()
    assert report_rows and all(row.season != latest_season for row in report_rows)


def test_rejects_bucket_count_mismatch_and_non_table_directories(spark, tmp_path):
    BucketedTable.create(spark, str(tmp_path / "states"), GAME_STATES_SCHEMA, 2)
    with pytest.raises(InputError, match="other columns or buckets"):
        BucketedTable.create(spark, str(tmp_path / "states"), GAME_STATES_SCHEMA, 4)
    with pytest.raises(InputError, match="something other"):
        BucketedTable.create(spark, str(tmp_path), GAME_STATES_SCHEMA, 2)
    with pytest.raises(InputError, match="no bucketed table"):
        BucketedTable.open(spark, str(tmp_path))
