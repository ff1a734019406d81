"""Tests for feature files, overwrite protection and merge-on-read tables."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rinkcast.errors import InputError
from rinkcast.sources import feature_files
from rinkcast.sources.revisions import MergeOnReadTable
from rinkcast.sources.tables import load_table, read_table, write_table
from tests.support import assert_same_rows


@pytest.mark.parametrize("file_format", feature_files.FORMATS)
def test_feature_files_round_trip(spark, dirty_data, tmp_path, file_format):
    features_df = load_table(spark, dirty_data, "feature_rows")
    feature_files.write_feature_files(features_df.limit(3), str(tmp_path), file_format)
    feature_files.write_feature_files(features_df, str(tmp_path), file_format)
    assert_same_rows(feature_files.read_features(spark, str(tmp_path)), features_df)


def test_missing_feature_file_is_skipped_unless_required(spark, dirty_data, tmp_path):
    train_df = load_table(spark, dirty_data, "feature_rows").where("split = 'train'")
    train_df.write.parquet(str(tmp_path / "features_train.parquet"))
    assert_same_rows(feature_files.read_features(spark, str(tmp_path)), train_df)
    with pytest.raises(InputError, match="no test features"):
        feature_files.read_features(spark, str(tmp_path), "train", "test")
    with pytest.raises(InputError, match="no feature files"):
        feature_files.read_features(spark, str(tmp_path / "elsewhere"))


@pytest.mark.parametrize("label", feature_files.LABEL_NAMES)
def test_read_features_normalizes_label_and_adds_split_and_game_key(
    spark, dirty_data, tmp_path, label
):
    train_df = load_table(spark, dirty_data, "feature_rows").where("split = 'train'")
    raw_df = train_df.withColumn(
        "target_home_win", F.col("target_home_win").cast("int")
    )
    raw_df = raw_df.withColumnRenamed("target_home_win", label).drop(
        "split", "game_id_unique"
    )
    raw_df.write.parquet(str(tmp_path / "plain.parquet"))
    assert_same_rows(
        feature_files.read_features(spark, str(tmp_path / "plain.parquet")), train_df
    )


def test_standalone_test_file_is_read_as_test_split(spark, dirty_data, tmp_path):
    path = str(tmp_path / "features_test.parquet")
    load_table(spark, dirty_data, "feature_rows").drop("split").write.parquet(path)
    assert feature_files.read_features(spark, path).where("split <> 'test'").isEmpty()


def test_read_features_raises_if_any_file_lacks_label(spark, dirty_data, tmp_path):
    features_df = load_table(spark, dirty_data, "feature_rows").drop("split")
    features_df.write.parquet(str(tmp_path / "features_train.parquet"))
    features_df.drop("target_home_win").write.parquet(
        str(tmp_path / "features_test.parquet")
    )
    with pytest.raises(
        InputError, match="features_test.parquet lacks the columns target_home_win"
    ):
        feature_files.read_features(spark, str(tmp_path))


@pytest.mark.parametrize("partition_by", [(), ["game"]])
def test_write_table_overwrites_only_its_own_output(spark, tmp_path, partition_by):
    output_dir = tmp_path / "own"
    external_dir = tmp_path / "foreign"
    for note in ("earlier", "later"):
        written_df = write_table(
            make_df(spark, (1, note)), str(output_dir), partition_by
        )
    assert written_df.collect() == [(1, "later")]

    (output_dir / "notes.txt").write_text("keep")
    make_df(spark, (2, "keep")).write.parquet(
        str(external_dir), partitionBy=partition_by or None
    )
    for path in (output_dir, output_dir / "notes.txt", external_dir, tmp_path):
        with pytest.raises(InputError, match="earlier run"):
            write_table(spark.range(1), str(path))
    assert (output_dir / "notes.txt").read_text() == "keep"
    assert spark.read.parquet(str(external_dir)).count() == 1


def make_df(spark, *rows):
    return spark.createDataFrame(rows, "game int, note string")


@pytest.mark.parametrize("max_patches", [2, 32])
def test_patches_upsert_and_delete_by_key(spark, tmp_path, max_patches):
    table = MergeOnReadTable(spark, str(tmp_path / "table"), max_patches)
    table.replace(make_df(spark, (1, "a"), (1, "b"), (2, "c"), (3, "d")))
    snapshot_df = table.read()
    for _ in range(2):
        table.patch(
            make_df(spark, (1, "e"), (4, "f")),
            ["game"],
            cleared=make_df(spark, (2, "")),
        )
    table.patch(
        make_df(spark, (2, "g")), ["game"], cleared=make_df(spark, (4, ""), (2, ""))
    )
    assert sorted(read_table(spark, table.location).collect()) == [
        (1, "e"),
        (2, "g"),
        (3, "d"),
    ]
    assert snapshot_df.count() == 4


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path / "table"))
    table.replace(make_df(spark, (1, "a"), (2, "b")))
    failing_expr = F.when(F.col("game") == 2, F.raise_error(F.lit("stop"))).otherwise(
        "changed"
    )
    with pytest.raises(PySparkException):
        table.replace(table.read().withColumn("note", failing_expr))
    assert sorted(table.read().collect()) == [(1, "a"), (2, "b")]
    table.patch(make_df(spark, (2, "c")), ["game"])
    assert sorted(table.read().collect()) == [(1, "a"), (2, "c")]
