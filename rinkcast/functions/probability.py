"""Probability expressions: link functions, loss functions, thresholding and binning."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

NEUTRAL_PROBABILITY = 0.5


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-margin))


def is_probability(p: Column) -> Column:
    """Check that `p` is in [0, 1]; false or null for sentinels and nulls in forecast logs."""
    return p.between(0, 1)


def predicted_label(p: Column) -> Column:
    """Return 1 if the home win probability is at least 0.5, otherwise 0."""
    return (p >= NEUTRAL_PROBABILITY).cast("int")


def round_for_comparison(value: Column) -> Column:
    """Round to nine decimals so floating-point summation order does not affect comparisons."""
    return F.round(value, 9)


def summed_log_loss(p: Column, positives: Column, negatives: Column) -> Column:
    """Return the total log loss over home and away win counts, clipping `p` to keep it finite."""
    eps = sys.float_info.epsilon
    clipped = F.greatest(F.lit(eps), F.least(p, F.lit(1 - eps)))
    return -(positives * F.log(clipped) + negatives * F.log(1 - clipped))


def summed_squared_error(p: Column, positives: Column, negatives: Column) -> Column:
    """Return the total squared error of forecast `p` over home and away win counts."""
    return positives * (1 - p) * (1 - p) + negatives * p * p


def log_loss(p: Column, label: Column) -> Column:
    """Return the log loss of a single forecast."""
    return summed_log_loss(p, label, 1 - label)


def squared_error(p: Column, label: Column) -> Column:
    """Return the squared error of a single forecast; its mean is the Brier score."""
    return (p - label) * (p - label)


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either side is constant.

    Constants are detected with min and max because their floating-point variance may be nonzero.
    """
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def upper_closed_bin(p: Column, n_bins: int) -> Column:
    """Return the 1-based index among equal-width, right-closed bins; 0 maps to the first bin."""
    edge = F.rint(p * n_bins)
    return F.greatest(edge.cast("int") + (p > edge / n_bins).cast("int"), F.lit(1))


def lower_closed_bin(p: Column, n_bins: int) -> Column:
    """Return the 1-based index among equal-width, left-closed bins; 1 maps to `n_bins + 1`."""
    edge = F.rint(p * n_bins)
    return edge.cast("int") + (p >= edge / n_bins).cast("int")
