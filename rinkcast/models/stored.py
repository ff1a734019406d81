"""Load saved models, detecting the model type automatically."""

from pyspark.sql import SparkSession

from rinkcast.errors import InputError
from rinkcast.models.linear import LinearModel
from rinkcast.models.trees import TreeEnsemble
from rinkcast.sources import storage

WinModel = LinearModel | TreeEnsemble


def find_model(
    spark: SparkSession, location: str, name: str | None = None
) -> WinModel | None:
    """Load the logistic model, coefficient table or tree ensemble at `location`, or return None.

    `name` selects a model from a node table.
    """
    if not storage.exists(spark, location):
        return None
    if LinearModel.is_saved_at(spark, location):
        return LinearModel.load(spark, location)
    model_df = spark.read.parquet(location)
    if "coefficient" in model_df.columns:
        return LinearModel.from_terms(model_df)
    models = TreeEnsemble.load_all(spark, location, name)
    if len(models) > 1:
        raise InputError(f"name one of the models at {location}: {', '.join(models)}")
    return next(iter(models.values()), None)


def load_model(spark: SparkSession, location: str, name: str | None = None) -> WinModel:
    """Load a model with `find_model`, raising `InputError` if none is found."""
    model = find_model(spark, location, name)
    if model is None:
        raise InputError(f"found no model {f'{name!r} ' if name else ''}at {location}")
    return model
