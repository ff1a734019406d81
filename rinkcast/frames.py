"""DataFrame helpers for checkpointing, caching, unions and conversion to and from records."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rinkcast.schemas import ColumnTypes, to_ddl
from rinkcast.session import get_shared_folder


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


class RollingCheckpoint:
    """Retains only the latest checkpoint, so storage does not grow with the iteration count."""

    def __init__(self) -> None:
        self._stored: DataFrame | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint `rows` and delete the previous checkpoint, invalidating its DataFrame."""
        checkpointed_df = checkpoint_dataframe(rows)
        self.release()
        self._stored = checkpointed_df
        return checkpointed_df

    def release(self) -> None:
        """Delete the latest checkpoint created by `advance`, invalidating its DataFrame."""
        if self._stored is not None:
            spark = self._stored.sparkSession
            plan = self._stored._jdf.queryExecution().logical()
            path = spark._jvm.org.apache.hadoop.fs.Path(
                plan.rdd().getCheckpointFile().get()
            )
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
            self._stored = None


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` across the actions in a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def spread(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive processing if at least half the cores would otherwise idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda rows, other: rows.unionByName(other, allowMissingColumns=True), dfs
    )


def compute_fingerprint(rows: DataFrame) -> str:
    """Return a content fingerprint of `rows` that is independent of row order."""
    # Spark's hash skips nulls, so add null indicators to distinguish which column is null.
    inputs = (expr for name in rows.columns for expr in (F.col(name), F.isnull(name)))
    n_rows, hash_sum = rows.agg(
        F.count("*"), F.sum(F.xxhash64(*inputs).cast("decimal(28, 0)"))
    ).first()
    return f"{n_rows} rows hashing to {hash_sum}"


def collect_records(summary_df: DataFrame) -> list[dict[str, Any]]:
    """Collect rows to the driver as dictionaries. Use only for summaries of bounded size."""
    return [row.asDict(recursive=True) for row in summary_df.collect()]


def from_records(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], column_types: ColumnTypes
) -> DataFrame:
    """Create a small DataFrame from dicts. Missing keys become null and extra keys are ignored."""
    schema = StructType.fromDDL(to_ddl(column_types))
    table = pa.Table.from_pylist(list(rows), schema=to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)
