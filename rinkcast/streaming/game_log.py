"""An append-only, point-in-time log of each live game's state as each shot was reported.

The other feed jobs update their rows when a shot arrives late. This one never does, so it records
what viewers actually saw, and only needs a game's running state while the game is open.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from rinkcast.errors import InputError
from rinkcast.functions.games import shots_by, xg_by
from rinkcast.schemas import (
    GAME_ID_COLUMNS,
    SHOT_KEY_COLUMNS,
    SHOT_FEED_SCHEMA,
    SIDES,
    to_ddl,
)
from rinkcast.sources import storage
from rinkcast.sources.tables import read_table, write_table
from rinkcast.streaming.open_games import (
    RUNNING_STATS_SCHEMA,
    GAME_LOG_SCHEMA,
    STATE_SCHEMA,
    GameLogger,
    StateTimeouts,
)
from rinkcast.streaming.runner import (
    TriggerSettings,
    read_stream,
    run,
    deduplicate_within_partitions,
)


def log_and_close_games(
    spark: SparkSession,
    feed: str,
    output: str,
    *,
    limits: StateTimeouts = StateTimeouts(),
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Append one row per shot with its game's clock and running totals, and close idle games.

    A shot is 'current', or 'late' if a shot later in play order arrived first. After a gap of more
    than `idle_seconds` a game is closed: its totals are evicted from state, and later shots are
    logged as 'closed' with null totals. Duplicates and messages missing a period or a time are
    dropped.

    Files must arrive in `sent_at` order, which `order_feed` ensures for a recorded feed. The output
    is then independent of batch sizes and restarts.
    """
    log_df = build_game_log(read_stream(spark, feed, SHOT_FEED_SCHEMA, pace), limits)
    run(
        spark,
        log_df.writeStream.format("parquet").option("path", f"{output}/log"),
        output,
        pace,
    )
    return spark.read.schema(log_df.schema).parquet(f"{output}/log")


def build_game_log(
    messages: DataFrame, limits: StateTimeouts = StateTimeouts()
) -> DataFrame:
    """Transform a stream of feed `messages` into a stream of game log rows."""
    if (
        limits.idle_seconds < 0
        or limits.disorder_seconds < 1
        or (limits.forget_days or 0) < 0
    ):
        raise InputError(
            "no limit may be negative, and the disorder must be a second or more"
        )
    # Watermarks need a zoned timestamp. Parse as UTC so the session time zone cannot shift it.
    sent_utc = F.concat(F.col("sent_at").cast("string"), F.lit("Z")).cast("timestamp")
    valid_shots = messages.dropna(
        subset=["period", "time_elapsed", "sent_at", "shot_id"]
    ).select(
        *SHOT_KEY_COLUMNS,
        "sent_at",
        "time_elapsed",
        *(xg_by(side).alias(f"{side}_xg") for side in SIDES),
        *(shots_by(side).alias(f"{side}_shots") for side in SIDES),
    )
    # Duplicates have the same send time, so the watermark can evict deduplication state.
    shots = (
        deduplicate_within_partitions(valid_shots)
        .withColumn("sent", sent_utc)
        .withWatermark("sent", f"{limits.disorder_seconds} seconds")
        .dropDuplicates([*SHOT_KEY_COLUMNS, "sent"])
    )
    log_df = shots.groupBy(*GAME_ID_COLUMNS).applyInPandasWithState(
        GameLogger(limits).log,
        to_ddl(GAME_LOG_SCHEMA),
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    is_open = F.col("status") != "closed"
    return log_df.withColumns(
        {name: F.when(is_open, F.col(name)) for name in RUNNING_STATS_SCHEMA}
    )


def order_feed(spark: SparkSession, recorded: str, output: str) -> None:
    """Write a recorded feed as files that a stream replays in `sent_at` order."""
    sort_keys = ("sent_at", "shot_id")
    messages = (
        read_table(spark, recorded, needs=SHOT_FEED_SCHEMA)
        .selectExpr(*SHOT_FEED_SCHEMA)
        .distinct()
    )
    write_table(
        messages.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys), output
    )
    # File names follow the sort order, but the file source orders files by modification time.
    base_mtime = storage.get_modification_time(spark, output)
    for index, name in enumerate(
        storage.list_matching_names(spark, output, "*.parquet")
    ):
        storage.set_modification_time(spark, f"{output}/{name}", base_mtime + index)
