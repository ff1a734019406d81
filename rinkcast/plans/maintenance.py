"""Maintenance jobs that update stored tables.

Each job initializes its working copy from the shots table on the first run. Jobs are idempotent,
and an interrupted run loses no rows.
"""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkcast.frames import checkpoint_dataframe
from rinkcast.functions.games import game_key
from rinkcast.joins import look_up
from rinkcast.operators.corrections import apply_corrections, get_latest_corrections
from rinkcast.operators.coverage import game_key_report
from rinkcast.operators.states import (
    RUNNING_COLUMNS,
    TIMELINE_COLUMNS,
    with_running_state,
)
from rinkcast.schemas import (
    GAME_ID_COLUMNS,
    GAME_KEY,
    SHOT_KEY_COLUMNS,
    SHOT_CORRECTIONS_SCHEMA,
    SHOTS_SCHEMA,
)
from rinkcast.sources import storage
from rinkcast.sources.revisions import MergeOnReadTable
from rinkcast.sources.tables import read_table, write_table


def repair_game_keys(spark: SparkSession, shots: str, working_copy: str) -> DataFrame:
    """Backfill stored shots with a game key that is unique across seasons, and verify the result.

    Rows are written as plain Parquet to a staging path, which is then renamed to replace the
    working copy. The previous copy is backed up as ``NAME.before-repair-N``.
    """
    target_path = working_copy.rstrip("/")
    staging_path = f"{target_path}.repaired"
    target_exists = storage.exists(spark, target_path)
    interrupted_between_renames = not target_exists and storage.exists(
        spark, f"{staging_path}/_SUCCESS"
    )
    if not interrupted_between_renames:
        shots_df = read_table(
            spark,
            _resolve_shots_location(spark, shots, target_path),
            needs=GAME_ID_COLUMNS,
        )
        write_table(shots_df.withColumn(GAME_KEY, game_key()), staging_path)
    if target_exists:
        backup_paths = (
            f"{target_path}.before-repair-{version}" for version in count(1)
        )
        storage.rename(
            spark,
            target_path,
            next(path for path in backup_paths if not storage.exists(spark, path)),
        )
    storage.rename(spark, staging_path, target_path)
    return checkpoint_dataframe(game_key_report(read_table(spark, target_path)))


def merge_shot_corrections(
    spark: SparkSession, shots: str, corrections: str, working_copy: str
) -> DataFrame:
    """Upsert or delete stored shots using the latest logged correction for each shot.

    Only corrected shots are written; unchanged shots stay in their existing files.
    """
    table = MergeOnReadTable(spark, working_copy)
    if not table.exists():
        shots_df = read_table(
            spark,
            _resolve_shots_location(spark, shots, working_copy),
            needs=SHOTS_SCHEMA,
        )
        correction_id_expr = (
            "correction_id" if "correction_id" in shots_df.columns else "bigint(NULL)"
        )
        table.replace(
            shots_df.selectExpr(
                *SHOTS_SCHEMA, f"{correction_id_expr} AS correction_id"
            ).distinct()
        )
    corrections_df = read_table(spark, corrections, needs=SHOT_CORRECTIONS_SCHEMA)
    upserts_df = (
        get_latest_corrections(corrections_df)
        .where("NOT is_deleted")
        .selectExpr(*SHOTS_SCHEMA, "correction_id")
    )
    table.patch(
        upserts_df,
        SHOT_KEY_COLUMNS,
        cleared=corrections_df.where("is_deleted").select(*SHOT_KEY_COLUMNS).distinct(),
    )
    return table.read()


def refresh_game_states(
    spark: SparkSession, shots: str, corrections: str, working_copy: str
) -> DataFrame:
    """Incrementally refresh running totals and momentum by rebuilding only the corrected games."""
    table = MergeOnReadTable(spark, working_copy)
    shots_df = read_table(spark, shots, needs=TIMELINE_COLUMNS).select(
        *TIMELINE_COLUMNS
    )
    if not table.exists():
        table.replace(_build_running_states(shots_df, shots_df, was_rebuilt=False))
    corrections_df = read_table(spark, corrections, needs=SHOT_CORRECTIONS_SCHEMA)
    affected_games_df = corrections_df.select(*GAME_ID_COLUMNS).distinct()
    corrected_df = apply_corrections(
        look_up(shots_df, affected_games_df, GAME_ID_COLUMNS, "left_semi"),
        corrections_df,
    )
    all_keys_df = shots_df.select(*GAME_ID_COLUMNS).union(
        corrections_df.select(*GAME_ID_COLUMNS)
    )
    table.patch(
        _build_running_states(corrected_df, all_keys_df, was_rebuilt=True),
        GAME_ID_COLUMNS,
        cleared=affected_games_df,
    )
    return table.read()


def _resolve_shots_location(spark: SparkSession, shots: str, working_copy: str) -> str:
    """Return the working copy path if it contains a table, otherwise the source shots path."""
    has_parquet_files = storage.has_entry(spark, working_copy, "*.parquet")
    is_plain_table = has_parquet_files or storage.is_file(spark, working_copy)
    return (
        working_copy
        if is_plain_table or MergeOnReadTable(spark, working_copy).exists()
        else shots
    )


def _build_running_states(
    shots: DataFrame, sizing_df: DataFrame, *, was_rebuilt: bool
) -> DataFrame:
    return with_running_state(shots, sized_by=sizing_df).select(
        *SHOT_KEY_COLUMNS,
        "time_elapsed",
        *RUNNING_COLUMNS,
        F.lit(was_rebuilt).alias("was_rebuilt"),
    )
