"""Spark ML pipeline stages for the win probability models.

These stages work with Spark's built-in stages and tuning tools, and support pipeline persistence.
Fitted stages operate row by row, so the same `PipelineModel` can score batch and streaming data.
"""

from collections.abc import Sequence
from dataclasses import asdict
from typing import Any, Self

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasOutputCol
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkcast.errors import InputError
from rinkcast.frames import cached, checkpoint_dataframe
from rinkcast.models.boosting import fit_ensemble
from rinkcast.models.calibration import (
    METHODS,
    CalibratedScorer,
    Calibration,
    Unchanged,
    calibration_points,
    find_calibration,
)
from rinkcast.models.encoding import Encoding
from rinkcast.models.linear import LOGISTIC_SETTINGS, LinearModel
from rinkcast.models.outcome_counts import OutcomeCounts
from rinkcast.models.stored import load_model
from rinkcast.models.tree_choice import BoostingSettings
from rinkcast.operators.cleaning import with_situation
from rinkcast.operators.features import with_model_inputs
from rinkcast.operators.metrics import binary_metrics
from rinkcast.operators.splits import with_folds
from rinkcast.schemas import MODEL_INPUTS_SCHEMA, TARGET

RAW_PROBABILITY = "raw_p"
WIN_PROBABILITY = "home_win_prob"


def _make_param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc)


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base stage that accepts params as keyword arguments, overriding `_defaults`."""

    _defaults: dict[str, Any] = {}

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(**self._defaults)
        self._set(**params)


class _BaseEstimator(_Stage, HasLabelCol):
    def _labelled(self, df: DataFrame) -> DataFrame:
        """Drop rows with a null label and add the label as the integer column `label`."""
        label = F.col(self.getLabelCol())
        return df.where(label.isNotNull()).withColumn("label", label.cast("int"))


class _BaseModel(_Stage, Model, HasOutputCol):
    """Base model whose fitted state, `learned`, is saved in a subdirectory alongside the params."""

    def __init__(self, learned: Any = None, **params: Any) -> None:
        super().__init__(**params)
        self.learned = learned

    @staticmethod
    def load_learned(spark: SparkSession, location: str) -> Any:
        raise NotImplementedError

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader[Self]:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.learned.save(self.sparkSession, f"{path}/learned")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> _BaseModel:
        stage = super().load(path)
        stage.learned = stage.load_learned(self.sparkSession, f"{path}/learned")
        return stage


class ModelInputs(_Stage, Transformer):
    """Derives model features from game states, or from shots with running totals.

    A DataFrame that already has every feature column is returned unchanged.
    """

    def _transform(self, df: DataFrame) -> DataFrame:
        if set(MODEL_INPUTS_SCHEMA) <= set(df.columns):
            return df
        return with_model_inputs(
            df if "strength_state" in df.columns else with_situation(df)
        )


class InputEncoder(_Stage, Estimator, HasOutputCol):
    """Fits an encoding of the model inputs into the feature vector Spark ML classifiers expect."""

    standardize = _make_param(
        "standardize", "whether to scale each input by its mean and deviation"
    )
    _defaults = {"standardize": True, "outputCol": "features"}

    def _fit(self, df: DataFrame) -> "EncodedInputs":
        encoding = Encoding.fit(df, standardize=self.getOrDefault("standardize"))
        return EncodedInputs(encoding, outputCol=self.getOutputCol())


class EncodedInputs(_BaseModel):
    """Adds a feature vector using a fitted `Encoding`, leaving the input columns unchanged."""

    _defaults = {"outputCol": "features"}
    load_learned = staticmethod(Encoding.load)

    def _transform(self, df: DataFrame) -> DataFrame:
        input_cols = list(self.learned.inputs)
        output_col = self.getOutputCol()
        encoded_df = self.learned.encode(
            df.select(_pack_row_struct(output_col), *input_cols)
        )
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol=output_col
        ).transform(encoded_df)
        return assembled_df.select("row.*", output_col)


class LogisticWinClassifier(_BaseEstimator, Estimator, HasOutputCol):
    """Fits a class-balanced logistic regression, with built-in feature encoding and scaling."""

    penalty = _make_param(
        "penalty", "the weight of half the squared coefficients in the summed loss"
    )
    _defaults = {
        "penalty": LOGISTIC_SETTINGS["l2_penalty"],
        "labelCol": TARGET,
        "outputCol": RAW_PROBABILITY,
    }

    def _fit(self, df: DataFrame) -> "WinProbability":
        with cached(self._labelled(df)) as train_df:
            model = LinearModel.fit(
                train_df, _count_both_outcomes(train_df), self.getOrDefault("penalty")
            )
        return WinProbability(
            model, outputCol=self.getOutputCol(), modelName="logistic"
        )


class BoostedWinClassifier(_BaseEstimator, Estimator, HasOutputCol):
    """Fits gradient-boosted trees. Requires the row key columns; params mirror `BoostingSettings`."""

    _defaults = {
        **asdict(BoostingSettings()),
        "labelCol": TARGET,
        "outputCol": RAW_PROBABILITY,
    }

    def _fit(self, df: DataFrame) -> "WinProbability":
        param_values = {
            name: self.getOrDefault(name) for name in asdict(BoostingSettings())
        }
        with cached(self._labelled(df)) as train_df:
            _count_both_outcomes(train_df)
            model = fit_ensemble(train_df, BoostingSettings(**param_values))
        return WinProbability(model, outputCol=self.getOutputCol(), modelName="boosted")


for _name in asdict(BoostingSettings()):
    setattr(
        BoostedWinClassifier,
        _name,
        _make_param(_name, "the boosting setting of this name"),
    )


class WinProbability(_BaseModel):
    """Adds the home win probability predicted by a linear or tree model."""

    modelName = _make_param("modelName", "what the model is called in published tables")
    _defaults = {"modelName": "model", "outputCol": RAW_PROBABILITY}
    load_learned = staticmethod(load_model)

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.learned.score(df, self.getOutputCol())


class _ProbabilityInputMixin(HasInputCol):
    """Reads probabilities from a numeric column or a Spark ML classifier's `probability` vector."""

    decimals = _make_param(
        "decimals", "to how many decimals a probability is rounded first, if at all"
    )

    def _probability(self, df: DataFrame) -> Column:
        input_col = self.getInputCol()
        decimals = self.getOrDefault("decimals")
        p = (
            vector_to_array(input_col)[1]
            if dict(df.dtypes).get(input_col) == "vector"
            else F.col(input_col)
        )
        return (p if decimals is None else F.round(p, decimals)).alias("p")


_CALIBRATOR_DEFAULTS = {
    "inputCol": RAW_PROBABILITY,
    "outputCol": WIN_PROBABILITY,
    "decimals": None,
}


class Calibrator(_BaseEstimator, Estimator, _ProbabilityInputMixin, HasOutputCol):
    """Fits a probability calibration. Use games held out from model training.

    Falls back to the identity calibration unless both classes are present.
    """

    method = _make_param("method", f"one of {', '.join(METHODS)}")
    _defaults = {**_CALIBRATOR_DEFAULTS, "method": "isotonic", "labelCol": TARGET}

    def _fit(self, df: DataFrame) -> "CalibratedProbability":
        if self.getOrDefault("method") not in METHODS:
            raise InputError(f"the method must be one of {', '.join(METHODS)}")
        predictions_df = checkpoint_dataframe(
            self._labelled(df).select("label", self._probability(df))
        )
        calibration: Calibration = Unchanged()
        if OutcomeCounts.of(predictions_df).has_both:
            calibration = METHODS[self.getOrDefault("method")].fit(
                calibration_points(predictions_df)
            )
        shared_params = {name: self.getOrDefault(name) for name in _CALIBRATOR_DEFAULTS}
        return CalibratedProbability(calibration, **shared_params)


class CalibratedProbability(_BaseModel, _ProbabilityInputMixin):
    """Applies a fitted calibration and adds the calibrated probability column."""

    _defaults = _CALIBRATOR_DEFAULTS
    load_learned = staticmethod(find_calibration)

    def _transform(self, df: DataFrame) -> DataFrame:
        output_col = self.getOutputCol()
        calibrated_df = self.learned.apply(
            df.select(_pack_row_struct(output_col), self._probability(df))
        )
        return calibrated_df.select("row.*", F.col("calibrated_p").alias(output_col))


class EnsembleProbability(WinProbability):
    """Adds the mean raw and mean calibrated probabilities from a `CalibratedScorer`."""

    _defaults = {"modelName": "model", "outputCol": WIN_PROBABILITY}
    load_learned = staticmethod(CalibratedScorer.load)

    def _transform(self, df: DataFrame) -> DataFrame:
        mean_raw_p = F.expr(
            "aggregate(raw_ps, 0D, (total, p) -> total + p) / size(raw_ps)"
        )
        scored_df = self.learned.score(
            df.drop(self.getOutputCol()), self.getOutputCol()
        )
        return scored_df.withColumn(RAW_PROBABILITY, mean_raw_p).drop(
            "raw_ps", "calibrated_ps"
        )


class ForecastEvaluator(_BaseEstimator, Evaluator, _ProbabilityInputMixin):
    """Computes any metric in `binary_metrics` exactly, unlike Spark's binned ROC AUC."""

    metricName = _make_param(
        "metricName", "a column of binary_metrics, such as log_loss or roc_auc"
    )
    _defaults = {
        "metricName": "log_loss",
        "inputCol": RAW_PROBABILITY,
        "labelCol": TARGET,
        "decimals": None,
    }

    def isLargerBetter(self) -> bool:
        return self.getOrDefault("metricName") not in ("log_loss", "brier")

    def _evaluate(self, df: DataFrame) -> float:
        predictions_df = self._labelled(df).select("label", self._probability(df))
        (value,) = (
            binary_metrics(predictions_df, [])
            .select(self.getOrDefault("metricName"))
            .first()
        )
        if value is None:
            raise InputError(
                f"{self.getOrDefault('metricName')} is undefined on these rows"
            )
        return value


def cross_validate(
    estimator: Estimator,
    param_grid: Sequence[dict[Param, Any]],
    df: DataFrame,
    evaluator: Evaluator | None = None,
    n_folds: int = 5,
) -> CrossValidatorModel:
    """Cross-validate an estimator with Spark ML, keeping all rows of a game in the same fold."""
    validator = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=list(param_grid),
        evaluator=evaluator or ForecastEvaluator(),
        numFolds=n_folds,
        foldCol="fold",
        parallelism=len(param_grid),
    )
    return validator.fit(with_folds(df, n_folds))


def _pack_row_struct(exclude_col: str) -> Column:
    """Pack all columns except `exclude_col` into a `row` struct to avoid column name collisions."""
    return F.struct("*").dropFields(exclude_col).alias("row")


def _count_both_outcomes(labelled_df: DataFrame) -> OutcomeCounts:
    counts = OutcomeCounts.of(labelled_df)
    if not counts.has_both:
        raise InputError("the rows do not hold both outcomes")
    return counts
