"""Streaming jobs over the live shot feed, whose messages arrive at least once and up to days late.

The output of each job is independent of arrival order, batch sizes and restarts.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkcast.frames import cached
from rinkcast.functions.clock import elapsed_from_period_clock
from rinkcast.functions.games import home_lead
from rinkcast.functions.strength import has_impossible_skaters, too_many_unknown
from rinkcast.models.serving import load_scorer, get_model_name
from rinkcast.operators import states
from rinkcast.operators.timeline import RunningSum, with_game_measures
from rinkcast.schemas import (
    BUILT_STATES_SCHEMA,
    GAME_ID_COLUMNS,
    PLAY_ORDER,
    SHOT_KEY_COLUMNS,
    SHOT_FEED_SCHEMA,
    ColumnTypes,
)
from rinkcast.sources.parted import RangePartitionedTable
from rinkcast.streaming.runner import (
    TriggerSettings,
    deduplicate_stream,
    upsert_aggregates,
    read_stream,
    run,
)

LATE_AFTER_SECONDS = 300

# Columns added to each shot at serving time.
SERVING_SCHEMA = {
    "point_no": "int",
    "xg_differential": "double",
    "shot_differential": "int",
    "released_model": "string",
    "raw_p": "double",
    "home_win_prob": "double",
}

_HAS_CLOCK = "period IS NOT NULL AND time_elapsed IS NOT NULL"
_SITUATION_COLUMNS = (
    "period",
    "is_playoff_game",
    "home_skaters_on_ice",
    "away_skaters_on_ice",
)


def ingest_shots(
    spark: SparkSession,
    feed: str,
    output: str,
    *,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Ingest deduplicated shots, filling a missing elapsed time from the period clock.

    Returns the accepted shots. The rest are written to ``status=rejected`` with a reason.
    """
    messages = deduplicate_stream(
        read_stream(spark, feed, SHOT_FEED_SCHEMA, pace), SHOT_KEY_COLUMNS
    )
    period = F.col("period")
    raw_time = F.col("time_elapsed")
    time = F.coalesce(
        raw_time, elapsed_from_period_clock(period, F.col("time_remaining_seconds"))
    )
    reason = F.when(period.isNull(), "no_period").when(time.isNull(), "no_clock")
    shots = messages.select(
        *SHOT_KEY_COLUMNS,
        "event_ts",
        period,
        time.alias("time_elapsed"),
        raw_time.isNull().alias("clock_filled"),
        "team",
        "is_goal",
        "x_goal",
        reason.alias("reason"),
        F.when(reason.isNull(), "accepted").otherwise("rejected").alias("status"),
    )
    writer = shots.writeStream.format("parquet").partitionBy("status")
    run(spark, writer.option("path", f"{output}/shots"), output, pace)
    stored_shots = spark.read.schema(shots.schema).parquet(f"{output}/shots")
    return stored_shots.where("status = 'accepted'").drop("reason", "status")


def track_game_states(
    spark: SparkSession,
    feed: str,
    output: str,
    *,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Maintain the running totals and five-minute momentum at every shot.

    A late shot changes all subsequent states of its game, so each micro-batch rebuilds the affected
    games from their stored and new shots. The output table is the job's only state.
    """
    transform = partial(states.with_running_state, past_only=True)
    derived_schema = {
        name: BUILT_STATES_SCHEMA[name] for name in states.RUNNING_COLUMNS
    }
    table = _materialize_game_states(
        spark, feed, states.TIMELINE_COLUMNS, transform, derived_schema, output, pace
    )
    return table.select(
        *SHOT_KEY_COLUMNS, "time_elapsed", "score_differential", *derived_schema
    )


def serve_win_probabilities(
    spark: SparkSession,
    feed: str,
    scorer: str,
    output: str,
    *,
    model_name: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Publish each game's full win probability time series using a saved scorer.

    `scorer` is a released pipeline, a calibrated scorer or a bare model. A late shot is inserted
    into the series in play order, and all subsequent points are rescored.
    """
    pipeline = load_scorer(spark, scorer, model_name)
    running_sums = RunningSum({**states.totals().values, "point_no": F.lit(1)})
    output_exprs = {
        "xg_differential": F.round("xg_differential", 6),
        "released_model": F.lit(get_model_name(pipeline)),
    }

    def score_shots(shots: DataFrame) -> DataFrame:
        return pipeline.transform(
            with_game_measures(shots, GAME_ID_COLUMNS, running_sums)
        ).withColumns(output_exprs)

    input_columns = (*states.TIMELINE_COLUMNS, *_SITUATION_COLUMNS)
    table = _materialize_game_states(
        spark, feed, input_columns, score_shots, SERVING_SCHEMA, output, pace
    )
    context_columns = ("point_no", "period", "time_elapsed", "score_differential")
    return table.select(
        *SHOT_KEY_COLUMNS,
        *context_columns,
        *(name for name in SERVING_SCHEMA if name not in context_columns),
    )


def track_win_probability(
    spark: SparkSession,
    feed: str,
    model: str,
    output: str,
    *,
    model_name: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Maintain a live scoreboard with each game's score, xG differential and home win probability.

    `model` is a released pipeline, a calibrated scorer or a bare model.
    """
    scorer = load_scorer(spark, model, model_name)
    shots = deduplicate_stream(
        read_stream(spark, feed, SHOT_FEED_SCHEMA, pace).where(_HAS_CLOCK),
        SHOT_KEY_COLUMNS,
    )
    situation = F.struct(
        *PLAY_ORDER,
        "period",
        "is_playoff_game",
        home_lead("{}_team_goals").alias("score_differential"),
        "home_skaters_on_ice",
        "away_skaters_on_ice",
    )
    game_aggregates = shots.groupBy(*GAME_ID_COLUMNS).agg(
        F.max(situation).alias("latest"),
        F.count("*").alias("n_shots"),
        *(F.sum(value).alias(name) for name, value in states.totals().values.items()),
    )

    def build_scoreboard(updates: DataFrame) -> DataFrame:
        return scorer.transform(updates.select("*", "latest.*")).select(
            *SHOT_KEY_COLUMNS,
            "period",
            "time_elapsed",
            "score_differential",
            "n_shots",
            "xg_differential",
            F.col("shot_differential").cast("int"),
            "home_win_prob",
        )

    return upsert_aggregates(
        game_aggregates, GAME_ID_COLUMNS, build_scoreboard, output, pace
    )


def watch_feed_quality(
    spark: SparkSession,
    feed: str,
    output: str,
    *,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Track duplicates, late shots, nulls and invalid skater counts per event-time hour."""
    quality_flags = {
        "n_late": F.expr(f"sent_at > event_ts + INTERVAL {LATE_AFTER_SECONDS} SECONDS"),
        "n_no_clock": ~F.expr(_HAS_CLOCK),
        "n_no_xg": F.isnull("x_goal"),
        "n_unknown_strength": has_impossible_skaters(),
    }
    messages = read_stream(spark, feed, SHOT_FEED_SCHEMA, pace).select(
        *SHOT_KEY_COLUMNS,
        "event_ts",
        *(flag.alias(name) for name, flag in quality_flags.items()),
    )
    # Count messages from timestamp-only rows, and shots from deduplicated rows with ids and flags.
    shots_and_messages = deduplicate_stream(messages, SHOT_KEY_COLUMNS).unionByName(
        messages.select("event_ts"), allowMissingColumns=True
    )
    hourly_counts = shots_and_messages.groupBy(F.window("event_ts", "1 hour")).agg(
        F.count_if(F.isnull("shot_id")).alias("n_messages"),
        F.count("shot_id").alias("n_shots"),
        *(F.count_if(name).alias(name) for name in quality_flags),
    )

    def build_quality_report(updates: DataFrame) -> DataFrame:
        alert = too_many_unknown(F.col("n_unknown_strength"), F.col("n_shots"))
        hour_start = F.col("window.start").alias("hour_start")
        count_columns = ("n_messages", "n_shots", *quality_flags)
        return updates.select(
            hour_start, *count_columns, alert.alias("too_many_unknown")
        )

    return upsert_aggregates(
        hourly_counts, ["hour_start"], build_quality_report, output, pace
    )


def _materialize_game_states(
    spark: SparkSession,
    feed: str,
    input_columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    derived_schema: ColumnTypes,
    output: str,
    pace: TriggerSettings,
) -> DataFrame:
    """Store each shot's `input_columns`, score differential and derived columns.

    `transform` computes the derived columns from all shots of each affected game.
    """
    input_schema = {name: SHOT_FEED_SCHEMA[name] for name in input_columns} | {
        "score_differential": "int"
    }
    table = RangePartitionedTable(
        f"{output}/table", input_schema | derived_schema, GAME_ID_COLUMNS
    )
    score_diff = home_lead("{}_team_goals").alias("score_differential")

    def rebuild_affected_games(messages: DataFrame, batch_id: int) -> None:
        with cached(
            messages.where(_HAS_CLOCK).select(*input_columns, score_diff)
        ) as new_shots:
            affected_games = new_shots.select(*GAME_ID_COLUMNS).distinct()
            table.replace_games(
                batch_id,
                affected_games,
                lambda stored: transform(stored.select(*input_schema).union(new_shots)),
            )

    stream = read_stream(spark, feed, SHOT_FEED_SCHEMA, pace)
    run(spark, stream.writeStream.foreachBatch(rebuild_affected_games), output, pace)
    return table.read(spark)
