"""Apply late-arriving corrections to recorded shots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkcast.joins import look_up
from rinkcast.schemas import SHOT_KEY_COLUMNS


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each shot, breaking ties by highest `correction_id`.

    Spark keeps only the top row per shot in each task before the shuffle, so hot keys are cheap.
    """
    latest_first = Window.partitionBy(*SHOT_KEY_COLUMNS).orderBy(
        F.desc("issued_at"), F.desc("correction_id")
    )
    ranked = corrections.withColumn("_age", F.row_number().over(latest_first))
    return ranked.where("_age = 1").drop("_age")


def apply_corrections(shots: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert or delete each corrected shot according to its latest correction."""
    unchanged = look_up(
        shots,
        corrections.select(*SHOT_KEY_COLUMNS).distinct(),
        SHOT_KEY_COLUMNS,
        "left_anti",
    )
    upserts = get_latest_corrections(corrections).where(~F.col("is_deleted"))
    return upserts.select(*shots.columns).unionByName(unchanged)
