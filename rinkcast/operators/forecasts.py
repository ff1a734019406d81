"""Filter logged forecasts and join them to game states."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkcast.functions.probability import NEUTRAL_PROBABILITY, is_probability
from rinkcast.schemas import STATE_KEY_COLUMNS

FORECAST_KEY_COLUMNS = ("model", *STATE_KEY_COLUMNS)
MODEL_AND_SPLIT = ("model", "split")


def filter_valid(predictions: DataFrame) -> DataFrame:
    """Return the forecasts whose `p` is a valid probability, including duplicates."""
    return predictions.where(is_probability(F.col("p")))


def filter_labelled(predictions: DataFrame) -> DataFrame:
    """Return the valid forecasts with a known outcome, including duplicates."""
    return filter_valid(predictions).where(F.col("label").isin(0, 1))


def get_distinct_labelled(predictions: DataFrame) -> DataFrame:
    """Return the valid, labelled forecasts with duplicates removed."""
    return filter_labelled(predictions).distinct()


def join_states(
    forecasts: DataFrame, states: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Inner join forecasts to deduplicated states, adding the given state `columns`."""
    return forecasts.join(
        _deduplicate_by_state_key(states.select(*STATE_KEY_COLUMNS, *columns)),
        list(STATE_KEY_COLUMNS),
    )


def get_inline_forecast_columns(predictions: DataFrame | None) -> tuple[str, ...]:
    """Return the state columns used when `predictions` is None; unique states may include `p`."""
    return ("p",) if predictions is None else ()


def join_forecasts(
    states: DataFrame, predictions: DataFrame | None, model: str
) -> DataFrame:
    """Return the distinct states that have a valid forecast from `model`, with it as `p`."""
    if predictions is None:
        return filter_valid(states)
    return _deduplicate_by_state_key(states).join(
        _get_model_probabilities(predictions, model), list(STATE_KEY_COLUMNS)
    )


def with_win_probability(
    states: DataFrame, predictions: DataFrame | None, model: str
) -> DataFrame:
    """Add home and away win probabilities from `model`, defaulting to 0.5 if missing or invalid."""
    home_prob = F.coalesce("p", F.lit(NEUTRAL_PROBABILITY))
    prob_cols = {
        "home_win_prob": home_prob,
        "away_win_prob": 1 - home_prob,
        "is_default": F.isnull("p"),
    }
    if predictions is None:
        scored = states.withColumn("p", F.when(is_probability(F.col("p")), F.col("p")))
    else:
        scored = states.join(
            _get_model_probabilities(predictions, model),
            list(STATE_KEY_COLUMNS),
            "left",
        )
    return scored.withColumns(prob_cols).drop("p")


def _get_model_probabilities(predictions: DataFrame, model: str) -> DataFrame:
    return _deduplicate_by_state_key(
        filter_valid(predictions)
        .where(F.col("model") == model)
        .select(*STATE_KEY_COLUMNS, "p")
    )


def _deduplicate_by_state_key(df: DataFrame) -> DataFrame:
    """Deduplicate on the state key, so a join on that key needs no additional shuffle."""
    return df.dropDuplicates(list(STATE_KEY_COLUMNS))
