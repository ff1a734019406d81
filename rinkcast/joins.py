"""Helpers for joining lookup tables to large tables with potentially skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkcast.frames import checkpoint_dataframe

MAX_BROADCAST_ROWS_SETTING = "spark.rinkcast.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def look_up(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table that is unique on `join_keys`, using null-safe equality.

    Spark's skew join optimization applies only if both sides are shuffled for that join. Wrapping
    the keys in a struct prevents reuse of the shuffle from the aggregation that built `lookup_df`.
    """
    key_struct = F.struct(*join_keys)
    keyed_lookup_df = lookup_df.withColumn("_key", key_struct).drop(*join_keys)
    return df.join(keyed_lookup_df, key_struct == F.col("_key"), how).drop("_key")


def broadcast_if_few(df: DataFrame, row_weight: int = 1) -> DataFrame:
    """Checkpoint and count a narrow DataFrame, adding a broadcast hint if it is small enough.

    Otherwise, Spark learns the size of an aggregate only after shuffling the other side of the
    join. Tables over the limit get no hint and use a shuffle join. For wider tables, set
    `row_weight` to scale the row count before it is compared with the limit.
    """
    conf = df.sparkSession.conf
    limit = int(conf.get(MAX_BROADCAST_ROWS_SETTING, str(DEFAULT_MAX_BROADCAST_ROWS)))
    checkpointed = checkpoint_dataframe(df)
    return (
        F.broadcast(checkpointed)
        if checkpointed.count() * row_weight <= limit
        else checkpointed
    )
