"""An archive of states and logged forecasts, bucketed on write so later joins need no shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkcast.functions.probability import log_loss, predicted_label, squared_error
from rinkcast.operators.forecasts import get_distinct_labelled, join_states
from rinkcast.schemas import GAME_STATES_SCHEMA, PREDICTIONS_SCHEMA
from rinkcast.sources.bucketed import BucketedTable
from rinkcast.sources.tables import read_table

ARCHIVED_FORECASTS_SCHEMA = PREDICTIONS_SCHEMA | {"season": "int"}

# This period and all later ones are grouped together as overtime.
_OVERTIME_PERIOD = 4


def archive_seasons(
    spark: SparkSession,
    states: str,
    predictions: str,
    archive: str,
    *,
    from_season: int | None = None,
    n_buckets: int = 256,
) -> None:
    """Write game states and their forecasts to co-bucketed tables partitioned by season.

    Overwrites only the seasons present in `states`, starting at `from_season` if given. A forecast
    inherits the season of its state and is dropped if no state matches. Set `n_buckets` once, to
    roughly the number of cores that will process the archive.
    """
    states_df = read_table(spark, states, needs=GAME_STATES_SCHEMA)
    predictions_df = read_table(
        spark, predictions, needs=PREDICTIONS_SCHEMA
    ).selectExpr(*PREDICTIONS_SCHEMA)
    if from_season is not None:
        states_df = states_df.where(F.col("season") >= from_season)
    states_table = BucketedTable.create(
        spark, f"{archive}/states", GAME_STATES_SCHEMA, n_buckets
    )
    forecasts_table = BucketedTable.create(
        spark, f"{archive}/forecasts", ARCHIVED_FORECASTS_SCHEMA, n_buckets
    )
    states_table.replace_seasons(states_df)
    # Placeholder rows ensure a season's stale files are replaced even if it has no forecasts left.
    forecasts_df = join_states(predictions_df, states_df, ["season"])
    forecasts_table.replace_seasons(
        forecasts_df.unionByName(states_df.select("season"), allowMissingColumns=True)
    )


def read_archived_forecasts(
    spark: SparkSession, archive: str, *state_columns: str
) -> DataFrame:
    """Read the archive's distinct labelled forecasts and join `state_columns` without a shuffle."""
    states, forecasts = (
        BucketedTable.open(spark, f"{archive}/{name}").read()
        for name in ("states", "forecasts")
    )
    return join_states(get_distinct_labelled(forecasts), states, state_columns)


def report_archived_forecasts(spark: SparkSession, archive: str) -> DataFrame:
    """Evaluate every archived model by season and period to detect performance drift."""
    p, label = F.col("p"), F.col("label")
    period = F.least("period", F.lit(_OVERTIME_PERIOD)).alias("period")
    return (
        read_archived_forecasts(spark, archive, "period")
        .groupBy("model", "season", period)
        .agg(
            F.count("*").alias("n"),
            F.avg(log_loss(p, label)).alias("log_loss"),
            F.avg(squared_error(p, label)).alias("brier"),
            F.avg((predicted_label(p) == label).cast("int")).alias("accuracy"),
            F.avg(p - label).alias("home_bias"),
        )
    )
