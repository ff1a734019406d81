"""Read and write the train and test feature files as CSV or Parquet.

A feature location is a folder with ``features_train`` and ``features_test`` in either format, or a
single file. A file with no `split` column is training data unless it is named ``features_test``.
"""

from collections.abc import Collection
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkcast.errors import InputError
from rinkcast.frames import union_all
from rinkcast.functions.games import game_key
from rinkcast.functions.parsing import build_parse_sql
from rinkcast.schemas import (
    FEATURE_ROWS_SCHEMA,
    GAME_ID_COLUMNS,
    GAME_KEY,
    TARGET,
    find_mistyped_columns,
)
from rinkcast.session import map_concurrently
from rinkcast.sources import storage
from rinkcast.sources.tables import CSV_OPTIONS, require_columns, write_csv, write_table

SPLITS = ("train", "test")
FORMATS = ("csv", "parquet")

# Accepted names for a feature file's label column, in order of preference.
LABEL_NAMES = (TARGET, "home_team_won", "target", "y")


def write_feature_files(
    features: DataFrame, folder: str, file_format: str = "csv"
) -> None:
    """Write each split to its own file, overwriting any previous output."""
    if file_format not in FORMATS:
        raise InputError(
            f"the format must be one of {', '.join(FORMATS)}, not {file_format}"
        )
    write = write_csv if file_format == "csv" else write_table

    def write_split(split: str) -> None:
        split_df = features.where(F.col("split") == split)
        write(split_df, f"{folder}/features_{split}.{file_format}")

    map_concurrently(features.sparkSession, write_split, SPLITS)


def find_feature_files(spark: SparkSession, location: str) -> dict[str, str]:
    """Map each feature file at `location` to the split inferred from its name.

    If a split exists in both formats, the most recently modified file is used.
    """
    if location.rstrip("/").endswith(tuple(f".{suffix}" for suffix in FORMATS)):
        split = "test" if PurePosixPath(location).stem == "features_test" else "train"
        return {location: split} if storage.exists(spark, location) else {}
    split_by_path = {}
    for split in SPLITS:
        candidates = [f"{location}/features_{split}.{suffix}" for suffix in FORMATS]
        existing = [path for path in candidates if storage.exists(spark, path)]
        if existing:
            split_by_path[
                max(
                    existing,
                    key=lambda path: storage.get_modification_time(spark, path),
                )
            ] = split
    return split_by_path


def is_csv(path: str) -> bool:
    return path.rstrip("/").endswith(".csv")


def read_raw_feature_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature file without casting: CSV as strings, Parquet with its stored types."""
    if storage.get_size_bytes(spark, path) == 0:
        return spark.range(0).select()
    return (
        spark.read.options(**CSV_OPTIONS).csv(path)
        if is_csv(path)
        else spark.read.parquet(path)
    )


def with_declared_schema(raw_df: DataFrame, split: str) -> DataFrame:
    """Rename and cast columns to the declared schema. Missing feature columns are not added."""
    label_col = next((name for name in LABEL_NAMES if name in raw_df.columns), TARGET)
    df = raw_df.withColumnRenamed(label_col, TARGET)
    actual_types = dict(df.dtypes)
    mistyped = find_mistyped_columns(actual_types, FEATURE_ROWS_SCHEMA)
    if mistyped:
        df = df.withColumns({name: F.col(name).cast("string") for name in mistyped})
        df = df.withColumns(
            {
                name: F.expr(build_parse_sql(name, FEATURE_ROWS_SCHEMA[name]))
                for name in mistyped
            }
        )
    if "split" not in actual_types:
        df = df.withColumn("split", F.lit(split))
    if GAME_KEY not in actual_types and actual_types.keys() >= set(GAME_ID_COLUMNS):
        df = df.withColumn(GAME_KEY, game_key())
    return df


def read_available_features(
    spark: SparkSession, location: str, needs: Collection[str] = ()
) -> DataFrame:
    """Read and union the feature files at `location`; each must have the columns in `needs`."""
    split_by_path = find_feature_files(spark, location)
    if not split_by_path:
        raise InputError(f"no feature files at {location}")
    return union_all(
        require_columns(
            with_declared_schema(read_raw_feature_file(spark, path), split), needs, path
        )
        for path, split in split_by_path.items()
    )


def read_features(
    spark: SparkSession, location: str, *required_splits: str
) -> DataFrame:
    """Read and union the feature files at `location`, requiring every declared column.

    Missing files are skipped, but every split in `required_splits` must be non-empty.
    """
    features = read_available_features(spark, location, needs=FEATURE_ROWS_SCHEMA)
    for split in required_splits:
        if features.where(F.col("split") == split).isEmpty():
            raise InputError(f"no {split} features at {location}")
    return features.selectExpr(*FEATURE_ROWS_SCHEMA)
