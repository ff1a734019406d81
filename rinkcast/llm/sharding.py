"""Split an ordered corpus into contiguous shards of approximately equal size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkcast.errors import InputError
from rinkcast.frames import checkpoint_dataframe
from rinkcast.llm.documents import text_or_empty
from rinkcast.sources.tables import write_table

MAX_SHARDS = 1_000_000


def stored_size() -> Column:
    """Return the text's size in UTF-8 bytes (0 if null), plus one for the record delimiter."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column,
    order_by: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Add `shard` and `slot` (the index within the shard), following the `order_by` sort order.

    Rows are range-partitioned. A row's byte offset is the total size of the preceding partitions
    plus a running sum within its own, so only the per-partition totals go through a single task.
    The byte range is split evenly, and each row is assigned to the shard containing its midpoint.
    A shard therefore deviates from the target size by less than the largest row, and can be empty
    only if a row exceeds the target size.

    `size` must be positive. Null keys sort first. Ties are broken by size and then by input order,
    so every row gets its own slot, however many share a key. Empty input returns no rows.
    Existing `shard` and `slot` columns are overwritten; all other columns are preserved.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise InputError(f"the number of shards must be from 1 to {MAX_SHARDS}")
    # Checkpoint first so that a task retry cannot assign different row IDs.
    indexed_df = checkpoint_dataframe(
        df.select(
            F.struct("*").dropFields("shard", "slot").alias("row"),
            F.struct(*order_by).alias("key"),
            size.cast("long").alias("size"),
            F.monotonically_increasing_id().alias("arrival"),
        )
    )
    sort_cols = ("key", "size", "arrival")
    partitioned_df = indexed_df.repartitionByRange(*sort_cols).withColumn(
        "part", F.spark_partition_id()
    )
    partitioned_df = checkpoint_dataframe(partitioned_df)

    window = (
        Window.partitionBy("part")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_df = partitioned_df.withColumns(
        {
            "bytes_so_far": F.sum("size").over(window),
            "rows_so_far": F.count("*").over(window),
        }
    )
    twice_midpoint = "CAST(2 * (bytes_before + bytes_so_far) - size AS DECIMAL(20))"
    sharded_df = cumulative_df.join(
        F.broadcast(_partition_offsets(partitioned_df)), "part"
    ).selectExpr(
        "row",
        f"CAST({twice_midpoint} * {n_shards:d} div (2 * all_bytes) AS INT) AS shard",
        "rows_before + rows_so_far AS position",
    )
    shard_starts_df = sharded_df.groupBy("shard").agg(F.min("position").alias("start"))
    return sharded_df.join(F.broadcast(shard_starts_df), "shard").selectExpr(
        "row.*", "shard", "position - start AS slot"
    )


def write_shards(docs: DataFrame, path: str, n_shards: int) -> DataFrame:
    """Write the documents partitioned into `shard=N` directories and return a shard manifest.

    Each shard is written by multiple tasks, and each file holds a contiguous, ascending range of
    slots. The texts are shuffled once to sort them; shard boundaries are computed from sizes alone.
    """
    row = F.struct("*").dropFields("shard", "slot")
    row_id = F.monotonically_increasing_id()
    sort_key = F.struct("doc_id", F.crc32("text"), row_id)
    keyed_df = checkpoint_dataframe(
        docs.select(row, sort_key, stored_size()).toDF("row", "key", "size")
    )
    sorted_df = keyed_df.repartitionByRange("key").sortWithinPartitions("key")
    partitioned_df = checkpoint_dataframe(
        sorted_df.withColumns({"part": F.spark_partition_id(), "place": row_id})
    )

    sizes_df = partitioned_df.select("part", "place", "size")
    # Each range starts at a partition or shard boundary, so there are at most partitions + shards.
    ranges_df = (
        assign_shards(sizes_df, n_shards, F.col("size"), ["place"])
        .groupBy("part", "shard")
        .agg(
            F.min("place").alias("first"),
            F.max("place").alias("last"),
            F.min("slot").alias("slot"),
        )
    )
    joined_df = partitioned_df.join(F.broadcast(ranges_df), "part").where(
        "place BETWEEN first AND last"
    )
    sharded_df = joined_df.selectExpr("row.*", "shard", "slot + place - first AS slot")
    written_df = write_table(
        sharded_df.sortWithinPartitions("shard", "slot"), path, ["shard"]
    )
    return written_df.groupBy("shard").agg(
        F.count("*").alias("n_docs"),
        F.sum(stored_size()).alias("n_bytes"),
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
    )


def _partition_offsets(partitioned_df: DataFrame) -> DataFrame:
    """Return each partition's starting byte and row offsets, along with the total byte count."""
    totals_df = partitioned_df.groupBy("part").agg(
        F.sum("size").alias("n_bytes"), F.count("*").alias("n_rows")
    )
    running_window = Window.orderBy("part")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return totals_df.select(
        "part",
        (F.sum("n_bytes").over(running_window) - F.col("n_bytes")).alias(
            "bytes_before"
        ),
        (F.sum("n_rows").over(running_window) - F.col("n_rows")).alias("rows_before"),
        F.sum("n_bytes").over(full_window).alias("all_bytes"),
    )
