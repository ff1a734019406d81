"""Window calculations over groups that are too large for one task, such as a model's forecasts.

A regular window sends each group to a single task. Here rows are range-partitioned into slices of
bounded size and each slice is scanned independently. Values from earlier slices are propagated by
a window over just one summary row per slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkcast.frames import checkpoint_dataframe

SLICE_COLUMN = "_slice"
ROWS_PER_SLICE = 32_768
_GROUP_COLUMN = "_group"


def with_range_slice_id(df: DataFrame, *order_by: str) -> DataFrame:
    """Add `SLICE_COLUMN`, which numbers bounded-size slices along the unique `order_by` key.

    Range boundaries are sampled from the data, so they are robust to skew. They can differ between
    evaluations, so checkpoint the result before using it more than once in a plan.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn(
        SLICE_COLUMN, F.expr(f"monotonically_increasing_id() div {ROWS_PER_SLICE}")
    )


def with_ordered_window_columns(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    overall: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window columns over the ascending `order_by` key, which must be unique within a group.

    `totals` are running sums including the current row, `previous` the last non-null values before
    it, and `overall` sums over the whole group. An empty `group_by` treats the table as one group.
    """
    totals, previous, overall = totals or {}, previous or {}, overall or {}
    # A struct key supports an empty `group_by` and makes the join null-safe.
    keyed_df = df.withColumns(
        {**totals, **previous, **overall, _GROUP_COLUMN: F.struct(F.lit(0), *group_by)}
    )
    sliced_df = checkpoint_dataframe(
        with_range_slice_id(keyed_df, *group_by, *order_by)
    )

    slice_summaries = sliced_df.groupBy(_GROUP_COLUMN, SLICE_COLUMN).agg(
        *(F.sum(name).alias(name) for name in (*totals, *overall)),
        *(
            F.max_by(name, F.when(F.col(name).isNotNull(), F.struct(*order_by))).alias(
                name
            )
            for name in previous
        ),
    )
    group_window = Window.partitionBy(_GROUP_COLUMN)
    preceding_slices = group_window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = F.struct(
        *(F.sum(name).over(preceding_slices).alias(name) for name in totals),
        *(
            F.last(name, ignorenulls=True).over(preceding_slices).alias(name)
            for name in previous
        ),
        *(F.sum(name).over(group_window).alias(name) for name in overall),
    )
    carryover_df = slice_summaries.select(
        _GROUP_COLUMN, SLICE_COLUMN, carryover.alias("_carried")
    )

    slice_window = Window.partitionBy(_GROUP_COLUMN, SLICE_COLUMN).orderBy(*order_by)
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    output_columns = {name: F.col(f"_carried.{name}") for name in overall}
    for name in totals:
        output_columns[name] = F.sum(name).over(running_window) + F.coalesce(
            f"_carried.{name}", F.lit(0)
        )
    for name in previous:
        output_columns[name] = F.coalesce(
            F.last(name, ignorenulls=True).over(preceding_window), f"_carried.{name}"
        )
    result = sliced_df.join(carryover_df, [_GROUP_COLUMN, SLICE_COLUMN]).withColumns(
        output_columns
    )
    return result.drop(_GROUP_COLUMN, SLICE_COLUMN, "_carried")
