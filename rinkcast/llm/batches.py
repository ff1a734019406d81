"""Helpers for applying Python functions to text in size-limited Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rinkcast.llm.documents import with_struct_fields

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to `BATCH_BYTES`, unless the session already sets a limit.

    Each task holds several off-heap copies of its batch, and Spark's default limit is 64 MB.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def chunk_bounds(weights: np.ndarray, target_weight: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges that exceed `target_weight` by at most their last weight."""
    offsets = np.cumsum(weights, dtype=np.int64) - weights
    starts = np.flatnonzero(np.diff(offsets // target_weight, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(weights)])


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list; 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute_fn: Callable[[pa.Array], pa.StructArray | list[tuple]],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema_ddl` by applying `compute_fn` to chunks of `input_col`.

    `compute_fn` must return one result per input row. Only `input_col` is sent from the JVM to
    Python. Values are never split, so a very long value forms its own chunk.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, end in chunk_bounds(get_lengths(batch), chunk_bytes):
                yield pa.array(compute_fn(batch[start:end]), arrow_type)
        pa.default_memory_pool().release_unused()

    return with_struct_fields(df, compute_udf(input_col), schema.names)
