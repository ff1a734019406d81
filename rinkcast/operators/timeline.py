"""Per-game window measures: running totals, rolling sums and previous values.

A game has about ninety shots, so all measures share one shuffle and one sort. A broken feed can
still skew much of a table onto one game key. These hot games are detected first and processed in
slices, so that no task holds an entire hot game. Both code paths produce the same rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkcast.frames import from_records, collect_records
from rinkcast.joins import look_up
from rinkcast.operators.ordered import with_ordered_window_columns
from rinkcast.schemas import PLAY_ORDER

MAX_GAME_ROWS_SETTING = "spark.rinkcast.maxGameRows"
DEFAULT_MAX_GAME_ROWS = 100_000

_HOT_GAME_SAMPLE_ROWS = 200
_MAX_BROADCAST_GAMES = 10_000
_TIME_COLUMN = "time_elapsed"


class WindowMeasure(Protocol):
    """Named columns that depend on other rows of the same game."""

    def windows(self, game_keys: Sequence[str]) -> dict[str, Column]:
        """Return the columns as window expressions partitioned by game."""

    def add_in_slices(self, df: DataFrame, game_keys: Sequence[str]) -> DataFrame:
        """Add the same columns to `df` without shuffling a whole game into one task."""


@dataclass(frozen=True)
class RunningSum:
    """Cumulative sums of non-null `values` from the start of the game through the current row."""

    values: Mapping[str, Column]

    def windows(self, game_keys: Sequence[str]) -> dict[str, Column]:
        game_window = Window.partitionBy(*game_keys).orderBy(*PLAY_ORDER)
        running_window = game_window.rowsBetween(Window.unboundedPreceding, 0)
        return {
            name: F.sum(value).over(running_window)
            for name, value in self.values.items()
        }

    def add_in_slices(self, df: DataFrame, game_keys: Sequence[str]) -> DataFrame:
        return with_ordered_window_columns(
            df, game_keys, PLAY_ORDER, totals=self.values
        )


@dataclass(frozen=True)
class PreviousValue:
    """The last non-null value of each of `values` before the current row, sorted by `order`."""

    values: Mapping[str, Column]
    order: Sequence[str] = PLAY_ORDER

    def windows(self, game_keys: Sequence[str]) -> dict[str, Column]:
        game_window = Window.partitionBy(*game_keys).orderBy(*self.order)
        preceding_window = game_window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: F.last(value, True).over(preceding_window)
            for name, value in self.values.items()
        }

    def add_in_slices(self, df: DataFrame, game_keys: Sequence[str]) -> DataFrame:
        return with_ordered_window_columns(
            df, game_keys, self.order, previous=self.values
        )


@dataclass(frozen=True)
class RollingSum:
    """Rolling sums of non-null `values` over the last `seconds`, with inclusive bounds.

    All shots in the current second are included; `past_only` excludes those after the current row.
    """

    values: Mapping[str, Column]
    seconds: int
    past_only: bool = False

    def windows(self, game_keys: Sequence[str]) -> dict[str, Column]:
        sums = {
            name: self._whole_seconds(value, game_keys)
            for name, value in self.values.items()
        }
        if self.past_only:
            same_second_window = Window.partitionBy(*game_keys, _TIME_COLUMN).orderBy(
                "shot_id"
            )
            running_window = same_second_window.rowsBetween(
                Window.unboundedPreceding, 0
            )
            for name, value in self.values.items():
                sums[name] += F.sum(value).over(running_window)
        return sums

    def add_in_slices(self, df: DataFrame, game_keys: Sequence[str]) -> DataFrame:
        time_keys = [*game_keys, _TIME_COLUMN]
        output_columns = {name: F.col(f"_sums.{name}") for name in self.values}
        if self.past_only:
            df = with_ordered_window_columns(
                df, time_keys, ["shot_id"], totals=self.values
            )
            output_columns = {
                name: prior_sum + F.col(name)
                for name, prior_sum in output_columns.items()
            }
        # Pre-aggregating by second limits a game to a few thousand rows, regardless of shot count.
        totals = (F.sum(value).alias(name) for name, value in self.values.items())
        sums = F.struct(
            *(self._whole_seconds(F.col(n), game_keys).alias(n) for n in self.values)
        )
        sums_by_second = (
            df.groupBy(*time_keys).agg(*totals).select(*time_keys, sums.alias("_sums"))
        )
        return (
            look_up(df, sums_by_second, time_keys)
            .withColumns(output_columns)
            .drop("_sums")
        )

    def _whole_seconds(self, value: Column, game_keys: Sequence[str]) -> Column:
        time_window = Window.partitionBy(*game_keys).orderBy(_TIME_COLUMN)
        rolling_window = time_window.rangeBetween(
            -self.seconds, -1 if self.past_only else 0
        )
        return F.coalesce(F.sum(value).over(rolling_window), F.lit(0))


@dataclass(frozen=True)
class GameAggregate:
    """Game-level aggregates, added to every row of the game."""

    aggregates: Mapping[str, Column]

    def windows(self, game_keys: Sequence[str]) -> dict[str, Column]:
        game_window = Window.partitionBy(*game_keys).orderBy(*PLAY_ORDER)
        full_window = game_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            name: aggregate.over(full_window)
            for name, aggregate in self.aggregates.items()
        }

    def add_in_slices(self, df: DataFrame, game_keys: Sequence[str]) -> DataFrame:
        agg_exprs = (
            aggregate.alias(name) for name, aggregate in self.aggregates.items()
        )
        return look_up(df, df.groupBy(*game_keys).agg(*agg_exprs), game_keys)


def with_game_measures(
    df: DataFrame,
    game_keys: Sequence[str],
    *measures: WindowMeasure,
    then: Sequence[WindowMeasure] = (),
    sized_by: DataFrame | None = None,
    in_game_order: bool = False,
) -> DataFrame:
    """Deduplicate rows by game and `shot_id`, and add the `measures`.

    Hot game detection runs eagerly on the key columns of `df`. If those are expensive to compute,
    pass their source table as `sized_by`. With `in_game_order`, the result is range-partitioned by
    game for a sorted write. Measures in `then` may reference the columns added by `measures`.
    """
    steps = [measures, then] if then else [measures]
    hot_games = _find_hot_games(df if sized_by is None else sized_by, game_keys)
    if not hot_games:
        return _apply_game_windows(df, game_keys, steps, in_game_order)
    if len(hot_games) > _MAX_BROADCAST_GAMES:
        result = _apply_sliced_windows(df, game_keys, steps)
    else:
        key_schema = dict(df.select(*game_keys).dtypes)
        hot_keys = F.broadcast(from_records(df.sparkSession, hot_games, key_schema))
        regular_df, hot_df = (
            look_up(df, hot_keys, game_keys, how) for how in ("left_anti", "left_semi")
        )
        result = _apply_game_windows(regular_df, game_keys, steps, False).unionByName(
            _apply_sliced_windows(hot_df, game_keys, steps)
        )
    return (
        result.repartitionByRange(*game_keys, *PLAY_ORDER) if in_game_order else result
    )


def _find_hot_games(df: DataFrame, game_keys: Sequence[str]) -> list[dict]:
    """Return the keys of oversized games. Sampling is safe, as it only selects the code path."""
    max_rows = int(
        df.sparkSession.conf.get(MAX_GAME_ROWS_SETTING, str(DEFAULT_MAX_GAME_ROWS))
    )
    fraction = min(1.0, _HOT_GAME_SAMPLE_ROWS / max_rows)
    sample_counts = (
        df.select(*game_keys).sample(fraction, seed=0).groupBy(*game_keys).count()
    )
    hot_keys = sample_counts.where(F.col("count") > max_rows * fraction).select(
        *game_keys
    )
    return collect_records(hot_keys.limit(_MAX_BROADCAST_GAMES + 1))


def _apply_game_windows(
    df: DataFrame,
    game_keys: Sequence[str],
    steps: Sequence[Sequence[WindowMeasure]],
    in_game_order: bool,
) -> DataFrame:
    if in_game_order:
        df = df.repartitionByRange(*game_keys)
    # Duplicates are adjacent in play order, so deduplication needs no extra shuffle.
    previous_shot_id = F.lag("shot_id").over(
        Window.partitionBy(*game_keys).orderBy(*PLAY_ORDER)
    )
    flagged = df.withColumn("_is_copy", previous_shot_id == F.col("shot_id"))
    shots = flagged.where("_is_copy IS NOT TRUE").drop("_is_copy")
    for step in steps:
        shots = shots.withColumns(
            {
                name: column
                for measure in step
                for name, column in measure.windows(game_keys).items()
            }
        )
    return shots


def _apply_sliced_windows(
    df: DataFrame, game_keys: Sequence[str], steps: Sequence[Sequence[WindowMeasure]]
) -> DataFrame:
    shots = df.dropDuplicates([*game_keys, "shot_id"])
    for measure in chain.from_iterable(steps):
        shots = measure.add_in_slices(shots, game_keys)
    return shots
