"""Join helpers whose broadcast side is bounded regardless of input size."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkcast.frames import checkpoint_dataframe
from rinkcast.joins import look_up

HOT_KEYS = 1000

# The Bloom filter has at most 2**20 rows of 64 bits. With five million hashes, its false positive
# rate is about 1 in 60.
_FILTER_ROW_BITS = 20
_BITS_PER_HASH = 3


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, weight: str
) -> DataFrame:
    """Join `rows` to `lookup_df` on `key`, broadcasting hot keys to avoid skew.

    `lookup_df` must have one row per key, with a `weight` that increases with the key's row count.
    The top `HOT_KEYS` keys by weight are broadcast, so only rows with other keys are shuffled.
    `rows` is read twice, and the join is null-safe.
    """
    lookup_df = checkpoint_dataframe(lookup_df)
    hot_lookup_df = checkpoint_dataframe(
        lookup_df.orderBy(F.desc(weight), key).limit(HOT_KEYS)
    )
    cold_rows = look_up(
        rows, F.broadcast(hot_lookup_df.select(key)), [key], "left_anti"
    )
    return look_up(rows, F.broadcast(hot_lookup_df), [key]).unionByName(
        look_up(cold_rows, lookup_df, [key])
    )


def apply_bloom_filter(
    rows: DataFrame, value: Column, members: DataFrame, member: Column
) -> DataFrame:
    """Keep rows whose 64-bit hash `value` may be in `members`, without shuffling `rows`.

    The Bloom filter is built from the `member` hashes and broadcast as a table. Follow it with an
    exact join to remove false positives.
    """
    bloom_df = members.groupBy(_bloom_row_index(member).alias("cell")).agg(
        F.bit_or(_bloom_bit_mask(member)).alias("bits")
    )
    mask = _bloom_bit_mask(value)
    might_contain = (bloom_df["cell"] == _bloom_row_index(value)) & (
        bloom_df["bits"].bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_df), might_contain, "left_semi")


def _bloom_row_index(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - _FILTER_ROW_BITS)


def _bloom_bit_mask(value: Column) -> Column:
    offsets = [
        F.shiftright(value, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_HASH)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in offsets
    ]
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
