"""Incremental ingestion of delivered season files and publishing of their games."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkcast.export_columns import SOURCE_COLUMNS
from rinkcast.frames import checkpoint_dataframe, from_records
from rinkcast.functions.games import game_key
from rinkcast.joins import broadcast_if_few
from rinkcast.models.serving import load_scorer
from rinkcast.operators import cleaning
from rinkcast.operators.states import build_game_states
from rinkcast.schemas import GAME_KEY, SHOT_FILES_SCHEMA, TARGET, to_ddl
from rinkcast.sources import storage
from rinkcast.sources.parted import RangePartitionedTable
from rinkcast.sources.revisions import MergeOnReadTable
from rinkcast.sources.season_files import parse_deliveries, season_deliveries
from rinkcast.sources.tables import write_table
from rinkcast.streaming.runner import TriggerSettings, read_stream, run

LEDGER = {
    "file_name": "string",
    "delivered_at": "timestamp_ntz",
    "rows_read": "bigint",
    "rows_loaded": "bigint",
    "rows_rejected": "bigint",
}

PUBLISHED_STATES = {
    GAME_KEY: "bigint",
    "shot_id": "bigint",
    "season": "int",
    "period": "int",
    "time_elapsed": "int",
    "score_differential": "int",
    "strength_state": "string",
    "xg_differential": "double",
    "shot_differential": "int",
    TARGET: "boolean",
    "home_win_prob": "double",
}

_STORED_SHOTS = {
    "file_name": "string",
    **{column.name: column.type for column in SOURCE_COLUMNS},
    GAME_KEY: "bigint",
}


def load_new_files(
    spark: SparkSession,
    deliveries: str,
    output: str,
    *,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Append the typed rows of each delivered season file to ``shots``, and return the load ledger.

    Rows missing a game or a time go to ``status=rejected``. Each micro-batch writes its own
    partition of both tables and overwrites it on replay, so no file is loaded twice.
    """

    def load_batch(files: DataFrame, batch_id: int) -> None:
        shots = _parse_shot_lines(files)
        status = F.when(cleaning.can_be_placed(), "loaded").otherwise("rejected")
        stored_shots = write_table(
            shots.withColumn("status", status),
            f"{output}/shots/batch={batch_id}",
            ["status"],
        )
        write_table(
            _build_load_ledger(files, stored_shots), f"{output}/ledger/batch={batch_id}"
        )

    stream = read_stream(spark, deliveries, SHOT_FILES_SCHEMA, pace)
    run(spark, stream.writeStream.foreachBatch(load_batch), output, pace)
    if not storage.exists(spark, f"{output}/ledger"):
        return from_records(spark, [], LEDGER)
    return spark.read.schema(to_ddl(LEDGER)).parquet(f"{output}/ledger").select(*LEDGER)


def publish_delivered_games(
    spark: SparkSession,
    deliveries: str,
    model: str,
    output: str,
    *,
    model_name: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Publish the win probability at every delivered shot, recomputing only the affected games.

    `model` is a released pipeline, a calibrated scorer or a bare model. A game can span files, so a
    later file can update its rows, change its label or remove it as a shootout. Each micro-batch
    therefore appends its typed rows to ``shots`` and rebuilds its games from all their stored
    shots. Shots with a missing or conflicting key are quarantined in ``set_aside`` with a
    reason. Replaying a batch after a restart is idempotent.
    """
    scorer = load_scorer(spark, model, model_name)
    shots_table = RangePartitionedTable(f"{output}/shots", _STORED_SHOTS, [GAME_KEY])
    states_table = RangePartitionedTable(
        f"{output}/published", PUBLISHED_STATES, [GAME_KEY]
    )

    def publish_batch(files: DataFrame, batch_id: int) -> None:
        accepted = _parse_shot_lines(files).where(cleaning.can_be_placed())
        new_shots = checkpoint_dataframe(accepted.withColumn(GAME_KEY, game_key()))
        affected_games = broadcast_if_few(new_shots.select(GAME_KEY).distinct())
        if affected_games.isEmpty():
            return
        shots_table.replace_games(batch_id, affected_games, new_shots.unionByName)
        cleaned = cleaning.clean_placed_shots(shots_table.rows_of(affected_games))
        ambiguous = checkpoint_dataframe(cleaning.ambiguous_shots(cleaned))
        quarantine_table = MergeOnReadTable(files.sparkSession, f"{output}/set_aside")
        quarantine_table.patch(ambiguous, [GAME_KEY], cleared=affected_games)
        valid = cleaning.unambiguous_shots(cleaned, ambiguous)
        states_table.replace_games(
            batch_id, affected_games, lambda _: _scored_states(valid, scorer)
        )

    stream = read_stream(spark, deliveries, SHOT_FILES_SCHEMA, pace)
    run(spark, stream.writeStream.foreachBatch(publish_batch), output, pace)
    return states_table.read(spark)


def _parse_shot_lines(files: DataFrame) -> DataFrame:
    # A few delivery rows hold millions of lines, so repartition to parallelize parsing.
    n_tasks = max(
        files.sparkSession.sparkContext.defaultParallelism, files.rdd.getNumPartitions()
    )
    lines = parse_deliveries(files.repartition(n_tasks, "file_name"))
    return cleaning.typed_shots(lines, keep=["file_name"])


def _scored_states(shots: DataFrame, scorer: PipelineModel) -> DataFrame:
    scored = scorer.transform(build_game_states(shots))
    return scored.withColumn("xg_differential", F.round("xg_differential", 6))


def _build_load_ledger(files: DataFrame, stored_shots: DataFrame) -> DataFrame:
    counts = stored_shots.groupBy("file_name").agg(
        F.count("*").alias("rows_read"),
        F.count_if(F.col("status") == "loaded").alias("rows_loaded"),
        F.count_if(F.col("status") == "rejected").alias("rows_rejected"),
    )
    return (
        season_deliveries(files)
        .join(counts, "file_name", "left")
        .select(*LEDGER)
        .fillna(0)
    )
