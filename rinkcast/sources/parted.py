"""A range-partitioned Parquet table for upserting whole games from streaming micro-batches."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkcast.frames import from_records, union_all
from rinkcast.joins import broadcast_if_few, look_up
from rinkcast.schemas import ColumnTypes, to_ddl
from rinkcast.sources import storage
from rinkcast.sources.tables import replace_partitions, write_table

# A partition holds about a million rows, all of which are rewritten when one game changes.
GAMES_PER_PART = 10_000


@dataclass(frozen=True)
class RangePartitionedTable:
    """A table with the schema `columns`, range-partitioned by the `game` key.

    Each batch rewrites only the affected partitions in a single write and leaves no stale rows.
    The partitions are first written to a sibling staging folder, so a failure during the
    overwrite loses no data. Concurrent writers are not supported.
    """

    location: str
    columns: ColumnTypes
    game: Sequence[str]

    def read(self, spark: SparkSession) -> DataFrame:
        return self._stored(spark, self.location).drop("part")

    def rows_of(self, games: DataFrame) -> DataFrame:
        """Return the stored rows for `games`, which must have distinct keys."""
        return look_up(self._parts_of(games), games, self.game, "left_semi").drop(
            "part"
        )

    def replace_games(
        self, batch: int, games: DataFrame, rebuild: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace the stored rows for the distinct `games` with the result of `rebuild` on them.

        A batch retried after a failure publishes its staged output. Only the first batch, which
        skips staging because there is no data to lose, may read its own output on retry.
        """
        spark = games.sparkSession
        staging_dir = f"{self.location}-staged"
        if not storage.exists(spark, self.location):
            replace_partitions(
                self._parted(rebuild(self.read(spark))), self.location, ["part"]
            )
            return
        marker_path = f"{staging_dir}/_batch-{batch}.json"
        if not storage.exists(spark, marker_path):
            games = broadcast_if_few(games)
            existing_df = self._parts_of(games).drop("part")
            matched_df, unmatched_df = (
                look_up(existing_df, games, self.game, how)
                for how in ("left_semi", "left_anti")
            )
            merged_df = self._parted(unmatched_df).union(
                self._parted(rebuild(matched_df))
            )
            write_table(merged_df.hint("rebalance", "part"), staging_dir, ["part"])
            storage.write_json(spark, marker_path, {"batch": batch})
        staged_df = self._stored(spark, staging_dir)
        # Dynamic overwrite skips partitions with no rows, so add a null placeholder to emptied ones.
        empty_partitions = games.select(self._part()).subtract(
            staged_df.select("part").distinct()
        )
        replace_partitions(
            union_all([staged_df, empty_partitions]), self.location, ["part"]
        )

    def _part(self) -> Column:
        *prefix_cols, range_col = self.game
        concat_args = ", ".join([*prefix_cols, f"{range_col} div {GAMES_PER_PART}"])
        return F.expr(f"concat_ws('-', 'games', {concat_args})").alias("part")

    def _parted(self, rows: DataFrame) -> DataFrame:
        cast_exprs = (
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        return rows.selectExpr(*cast_exprs).select("*", self._part())

    def _parts_of(self, games: DataFrame) -> DataFrame:
        """Read the partitions that contain `games`, using a range filter for partition pruning."""
        partitions = broadcast_if_few(games.select(self._part()).distinct())
        lower_bound, upper_bound = map(
            F.lit, partitions.agg(F.min("part"), F.max("part")).first()
        )
        existing_df = self._stored(games.sparkSession, self.location)
        return existing_df.where(F.col("part").between(lower_bound, upper_bound)).join(
            partitions, "part", "left_semi"
        )

    def _stored(self, spark: SparkSession, location: str) -> DataFrame:
        schema = self.columns | {"part": "string"}
        if not storage.exists(spark, location):
            return from_records(spark, [], schema)
        df = spark.read.schema(to_ddl(schema)).parquet(location)
        return df.where(
            " OR ".join(f"{name} IS NOT NULL" for name in (*self.game, "season"))
        )
