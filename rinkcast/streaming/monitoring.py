"""Monitoring of model quality as labelled forecasts arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkcast.functions import probability
from rinkcast.operators.forecasts import (
    FORECAST_KEY_COLUMNS,
    MODEL_AND_SPLIT,
    filter_labelled,
)
from rinkcast.operators.metrics import RELIABILITY_BINS
from rinkcast.schemas import PREDICTIONS_SCHEMA
from rinkcast.streaming.runner import (
    TriggerSettings,
    deduplicate_stream,
    upsert_aggregates,
    read_stream,
)


def monitor_calibration(
    spark: SparkSession,
    predictions: str,
    output: str,
    *,
    pace: TriggerSettings = TriggerSettings()
) -> DataFrame:
    """Maintain running losses, accuracy and calibration error per model and split.

    Forecasts are deduplicated regardless of how far apart the duplicates arrive.
    """
    stream = read_stream(spark, predictions, PREDICTIONS_SCHEMA, pace)
    p, label = F.col("p"), F.col("label")
    forecasts = deduplicate_stream(
        filter_labelled(stream), FORECAST_KEY_COLUMNS
    ).withColumn("bin_no", probability.upper_closed_bin(p, RELIABILITY_BINS))
    bin_errors = (
        F.abs(F.sum(F.when(F.col("bin_no") == bin_no, label - p).otherwise(0.0)))
        for bin_no in range(1, RELIABILITY_BINS + 1)
    )
    metrics = forecasts.groupBy(*MODEL_AND_SPLIT).agg(
        F.count("*").alias("n"),
        F.avg(probability.squared_error(p, label)).alias("brier"),
        F.avg(probability.log_loss(p, label)).alias("log_loss"),
        F.avg((probability.predicted_label(p) == label).cast("int")).alias("accuracy"),
        (sum(bin_errors) / F.count("*")).alias("ece_standard"),
    )
    return upsert_aggregates(
        metrics, MODEL_AND_SPLIT, lambda updates: updates, output, pace
    )
