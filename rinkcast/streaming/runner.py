"""Source, trigger and checkpoint handling shared by all streaming jobs.

Each job stores its checkpoint alongside its tables in its output directory, so restarting it with
the same directory resumes where it stopped.
"""

import logging
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rinkcast.errors import InputError
from rinkcast.frames import from_records
from rinkcast.schemas import ColumnTypes, to_ddl
from rinkcast.sources import storage
from rinkcast.sources.revisions import MergeOnReadTable

log = logging.getLogger(__name__)

# Most jobs accept duplicate or late shots at any time, so they cannot evict state by watermark.
# RocksDB keeps state on disk instead of the heap, and changelog checkpointing writes only changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Start queries one at a time, since each temporarily modifies the shared session config.
_QUERY_START_LOCK = threading.Lock()

_POLL_INTERVAL_SECONDS = 5


@dataclass(frozen=True)
class TriggerSettings:
    """The trigger interval and micro-batch size limits of a stream.

    By default a job processes all available data and returns. With an `interval` such as
    '10 seconds' it keeps running. A batch is limited to `max_files` if set, or else to `max_bytes`.
    """

    interval: str | None = None
    max_files: int | None = None
    max_bytes: int = 64 * 2**30


def read_stream(
    spark: SparkSession, location: str, schema: ColumnTypes, pace: TriggerSettings
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream with an explicit schema."""
    if not storage.exists(spark, location):
        raise InputError(f"nothing to stream at {location}")
    if storage.is_file(spark, location):
        # The file source accepts a single file only as a glob pattern.
        location = f"{storage.escape_glob(location[:-1])}[{location[-1]}]"
    reader = spark.readStream.schema(to_ddl(schema))
    if pace.max_files:
        return reader.option("maxFilesPerTrigger", pace.max_files).parquet(location)
    return reader.option("maxBytesPerTrigger", pace.max_bytes).parquet(location)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on `keys`, regardless of how far apart the duplicates arrive."""
    return deduplicate_within_partitions(stream).dropDuplicates(list(keys))


def deduplicate_within_partitions(stream: DataFrame) -> DataFrame:
    """Drop exact duplicate rows within each Arrow batch, without a shuffle.

    Spark shuffles all duplicates of a key to one task before dropping them. This map-side step
    prevents a heavily duplicated message from skewing that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, to_ddl(dict(stream.dtypes)))


def run(
    spark: SparkSession, writer: DataStreamWriter, output: str, pace: TriggerSettings
) -> None:
    """Run a streaming query with the given trigger, resuming from the checkpoint in `output`."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    with _QUERY_START_LOCK, _state_store_defaults(spark):
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{output}/checkpoint"
        )
    try:
        _monitor_query(query)
    finally:
        query.stop()


def upsert_aggregates(
    aggregates: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    output: str,
    pace: TriggerSettings,
) -> DataFrame:
    """Upsert a streaming aggregation on `keys`, applying `transform` to each micro-batch.

    Only updated keys are written. A batch replayed after a restart writes the same rows again,
    so nothing is double-counted.
    """
    spark = aggregates.sparkSession
    table = MergeOnReadTable(spark, f"{output}/table")
    writer = aggregates.writeStream.outputMode("update").foreachBatch(
        lambda updates, _: table.patch(transform(updates), keys)
    )
    run(spark, writer, output, pace)
    return (
        table.read()
        if table.exists()
        else transform(from_records(spark, [], dict(aggregates.dtypes)))
    )


def _monitor_query(query: StreamingQuery) -> None:
    """Wait for a query to terminate, logging a warning when its watermark drops rows."""
    last_warned_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(_POLL_INTERVAL_SECONDS)
        for batch in (
            batch for batch in query.recentProgress if batch.batchId > last_warned_id
        ):
            dropped = sum(
                operator.numRowsDroppedByWatermark for operator in batch.stateOperators
            )
            if dropped:
                log.warning(
                    "batch %d dropped %d rows behind the watermark",
                    batch.batchId,
                    dropped,
                )
                last_warned_id = batch.batchId


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs; a query copies them at startup."""
    unset_keys = [
        name for name in _STATE_SETTINGS if spark.conf.get(name, None) is None
    ]
    for name in unset_keys:
        spark.conf.set(name, _STATE_SETTINGS[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
