"""Game state tables, bucketed by join key and overwritten by season partition."""

from dataclasses import dataclass
from hashlib import sha256
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from rinkcast.errors import InputError
from rinkcast.schemas import STATE_KEY_COLUMNS, ColumnTypes, to_ddl
from rinkcast.sources import storage

# The leading underscore hides the file from Parquet readers.
_LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table partitioned by season, and bucketed and sorted by the state key.

    Tables with the same bucket count can be joined and deduplicated on the state key without a
    shuffle. The key combines game and shot, so a skewed game is spread across all buckets.

    Spark reads bucketing metadata only from its catalog. The layout is therefore stored with the
    data, and each session registers the table in its own catalog on open; no metastore is needed.
    """

    spark: SparkSession
    name: str
    columns: ColumnTypes
    n_buckets: int

    @classmethod
    def create(
        cls, spark: SparkSession, location: str, columns: ColumnTypes, n_buckets: int
    ) -> Self:
        """Open the table at `location`, creating it if needed. `columns` must include `season`."""
        if n_buckets < 1:
            raise InputError("a table needs at least one bucket")
        layout = {"columns": columns, "n_buckets": n_buckets}
        if storage.has_entry(spark, location, _LAYOUT_FILE):
            if storage.read_json(spark, f"{location}/{_LAYOUT_FILE}") != layout:
                raise InputError(
                    f"the table at {location} has other columns or buckets"
                )
        elif storage.is_file(spark, location) or storage.has_entry(
            spark, location, "*"
        ):
            raise InputError(f"{location} holds something other than a bucketed table")
        else:
            storage.write_json(spark, f"{location}/{_LAYOUT_FILE}", layout)
        return cls.open(spark, location)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Self:
        if not storage.has_entry(spark, location, _LAYOUT_FILE):
            raise InputError(f"no bucketed table at {location}")
        layout = storage.read_json(spark, f"{location}/{_LAYOUT_FILE}")
        path = storage.to_absolute_path(spark, location)
        bucket_key = ", ".join(STATE_KEY_COLUMNS)
        name = f"rinkcast_{sha256(f'{path} {layout}'.encode()).hexdigest()[:16]}"
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {name} ({to_ddl(layout["columns"])}) USING parquet
            OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (season)
            CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {layout["n_buckets"]:d} BUCKETS
            LOCATION '{escaped_path}'"""
        )
        spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
        return cls(spark, name, **layout)

    def read(self) -> DataFrame:
        return self.spark.table(self.name).selectExpr(*self.columns)

    def replace_seasons(self, df: DataFrame) -> None:
        """Overwrite the season partitions present in `df`, leaving other partitions untouched.

        Each task writes one bucket, so a season gets one file per bucket. Duplicate rows are dropped.
        """
        aligned_df = df.selectExpr(*self.spark.table(self.name).columns)
        bucketed_df = aligned_df.distinct().repartition(
            self.n_buckets, *STATE_KEY_COLUMNS
        )
        bucketed_df.write.insertInto(self.name, overwrite=True)
