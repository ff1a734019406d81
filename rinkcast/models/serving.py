"""Scoring pipelines that map game states to win probabilities, for any saved model format."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from rinkcast.models.calibration import CalibratedScorer, Calibration, Unchanged
from rinkcast.models.stages import (
    CalibratedProbability,
    EnsembleProbability,
    ModelInputs,
    WinProbability,
)
from rinkcast.models.stored import WinModel, load_model
from rinkcast.sources import storage


def build_scoring_pipeline(
    model: WinModel, calibration: Calibration, name: str, decimals: int | None = None
) -> PipelineModel:
    """Build a pipeline that derives features and adds `raw_p` and the calibrated `home_win_prob`.

    If `decimals` is set, the raw probability is rounded before calibration.
    """
    scoring_stage = WinProbability(model, modelName=name)
    calibration_stage = CalibratedProbability(calibration, decimals=decimals)
    return PipelineModel([ModelInputs(), scoring_stage, calibration_stage])


def load_scorer(
    spark: SparkSession, location: str, name: str | None = None
) -> PipelineModel:
    """Load a saved pipeline, calibrated scorer or standalone model as a scoring pipeline.

    `name` selects a model from a node table. See `build_scoring_pipeline` for the output columns.
    """
    if storage.has_entry(spark, location, "stages"):
        return PipelineModel.read().session(spark).load(location)
    if CalibratedScorer.is_saved_at(spark, location):
        scorer = CalibratedScorer.load(spark, location)
        ensemble_stage = EnsembleProbability(scorer, modelName=scorer.name)
        return PipelineModel([ModelInputs(), ensemble_stage])
    return build_scoring_pipeline(
        load_model(spark, location, name), Unchanged(), name or "model"
    )


def get_model_name(scorer: PipelineModel) -> str | None:
    """Return the scorer's model name, or None if it uses a built-in Spark ML model."""
    model_stages = (
        stage for stage in scorer.stages if isinstance(stage, WinProbability)
    )
    return next((stage.getOrDefault("modelName") for stage in model_stages), None)
