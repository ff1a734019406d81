"""Evaluation metrics for forecasts: rows with a probability `p` and a `label` of 0 or 1.

Every metric is computed per `group_cols`. Groups are few and large, so none is sorted in a single
task: equal scores are aggregated first, and ranks are computed over range partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkcast.frames import checkpoint_dataframe
from rinkcast.functions import probability
from rinkcast.operators.ordered import (
    SLICE_COLUMN,
    with_range_slice_id,
    with_ordered_window_columns,
)

RELIABILITY_BINS = 10
HISTOGRAM_BINS = 30


def binary_metrics(forecasts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute log loss, Brier score, exact ROC AUC and classification metrics at threshold 0.5."""
    p = F.col("p")
    positives = F.col("positives")
    negatives = F.col("negatives")
    predicted_label = probability.predicted_label(p)
    score_counts = with_range_slice_id(
        _count_outcomes_by(forecasts, *group_cols, "p"), *group_cols, "p"
    )
    sum_exprs = {
        "positives": positives,
        "negatives": negatives,
        "pairs_won": F.col("pairs_won"),
        "log_loss": probability.summed_log_loss(p, positives, negatives),
        "squared_error": probability.summed_squared_error(p, positives, negatives),
        "true_positives": predicted_label * positives,
        "false_positives": predicted_label * negatives,
    }
    slice_totals = (
        score_counts.withColumn(
            "pairs_won",
            _count_concordant_pairs([*group_cols, SLICE_COLUMN], "p")
            + _count_tied_pairs() / 2,
        )
        .groupBy(*group_cols, SLICE_COLUMN)
        .agg(*(F.sum(value).alias(name) for name, value in sum_exprs.items()))
        .withColumn(
            "pairs_won",
            F.col("pairs_won") + _count_concordant_pairs(group_cols, SLICE_COLUMN),
        )
    )
    group_totals = slice_totals.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in sum_exprs)
    )

    def divide_or_zero(numerator: Column, denominator: Column) -> Column:
        return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))

    n = positives + negatives
    tp = F.col("true_positives")
    fp = F.col("false_positives")
    return group_totals.select(
        *group_cols,
        n.alias("n"),
        (F.col("log_loss") / n).alias("log_loss"),
        (F.col("squared_error") / n).alias("brier"),
        F.try_divide("pairs_won", _count_tied_pairs()).alias("roc_auc"),
        ((tp + negatives - fp) / n).alias("accuracy"),
        divide_or_zero(tp, tp + fp).alias("precision_score"),
        divide_or_zero(tp, positives).alias("recall_score"),
        divide_or_zero(negatives - fp, negatives).alias("specificity"),
        divide_or_zero(2 * tp, tp + fp + positives).alias("f1_score"),
    )


def roc_curve(forecasts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute true and false positive counts and rates using each distinct `p` as a threshold."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    points = with_ordered_window_columns(
        _count_outcomes_by(forecasts, *group_cols, "p").withColumn(
            "falling_p", -F.col("p")
        ),
        group_cols,
        ["falling_p"],
        totals={"true_positives": positives, "false_positives": negatives},
        overall={"all_positives": positives, "all_negatives": negatives},
    )
    return points.select(
        *group_cols,
        F.col("p").alias("threshold"),
        "true_positives",
        "false_positives",
        F.try_divide("true_positives", "all_positives").alias("tpr"),
        F.try_divide("false_positives", "all_negatives").alias("fpr"),
    )


def approx_roc_auc(
    forecasts: DataFrame,
    group_cols: Sequence[str],
    bins: int = 2048,
    max_error: float = 0.005,
) -> DataFrame:
    """Approximate ROC AUC from a histogram of `p`, with guaranteed bounds on the exact value.

    Only pairs within the same bin are ambiguous, and only if it holds several distinct scores.
    Groups whose scores fall into too few bins to meet `max_error` fall back to the exact AUC.
    """
    has_multiple_scores = (F.min("p") < F.max("p")).cast("int").alias("is_mixed")
    binned = forecasts.withColumn("bin", F.floor(F.col("p") * bins))
    histogram = _count_outcomes_by(
        binned, *group_cols, "bin", also=[has_multiple_scores]
    )
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    estimates = checkpoint_dataframe(
        histogram.withColumn(
            "pairs_won",
            _count_concordant_pairs(group_cols, "bin") + _count_tied_pairs() / 2,
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            F.try_divide(F.sum("pairs_won"), total_pairs).alias("approx_auc"),
            F.try_divide(
                F.sum(F.col("is_mixed") * _count_tied_pairs() / 2), total_pairs
            ).alias("error"),
        )
    )
    auc, error = F.col("approx_auc"), F.col("error")
    high_error_groups = estimates.where(error > max_error)
    if not high_error_groups.isEmpty():
        exact_metrics = binary_metrics(
            forecasts.join(high_error_groups, list(group_cols), "left_semi"), group_cols
        )
        estimates = estimates.join(
            exact_metrics.select(*group_cols, "roc_auc"), list(group_cols), "left"
        )
        auc = F.coalesce("roc_auc", auc)
        error = F.nvl2("roc_auc", F.lit(0.0), error)
    # Allow for floating-point error when the exact value lies on a bound.
    tolerance = error + 1e-12
    return estimates.select(
        *group_cols,
        "n_positive",
        "n_negative",
        auc.alias("approx_auc"),
        F.when(auc < tolerance, 0.0).otherwise(auc - tolerance).alias("auc_low"),
        F.when(auc + tolerance > 1, 1.0).otherwise(auc + tolerance).alias("auc_high"),
    )


def reliability_curve(
    forecasts: DataFrame, group_cols: Sequence[str], bins: int = RELIABILITY_BINS
) -> DataFrame:
    """Compare predicted and observed home win rates in each non-empty probability bin."""
    bin_no = probability.upper_closed_bin(F.col("p"), bins)
    return forecasts.groupBy(*group_cols, bin_no.alias("bin_no")).agg(
        F.count("*").alias("n"),
        F.avg("p").alias("mean_p"),
        F.avg("label").alias("home_win_rate"),
    )


def calibration_errors(
    forecasts: DataFrame, group_cols: Sequence[str], bins: int = RELIABILITY_BINS
) -> DataFrame:
    """Compute the expected and maximum calibration error.

    `ece_standard` and `mce` compare a bin's mean `p` with its home win rate. `ece` compares it
    with the bin's accuracy, which penalizes even well-calibrated forecasts below 0.5; it is kept
    so that new results stay comparable with published ones.
    """
    p, label = F.col("p"), F.col("label")
    is_correct = (label == (p > probability.NEUTRAL_PROBABILITY).cast("int")).cast(
        "int"
    )
    bin_totals = forecasts.groupBy(
        *group_cols,
        probability.lower_closed_bin(p, bins).alias("accuracy_bin"),
        probability.upper_closed_bin(p, bins).alias("rate_bin"),
    ).agg(
        F.count("*").alias("n"),
        F.sum(is_correct - p).alias("accuracy_gap"),
        F.sum(label - p).alias("rate_gap"),
    )
    grouping_sets = [[*group_cols, "accuracy_bin"], [*group_cols, "rate_bin"]]
    gaps = bin_totals.groupingSets(
        grouping_sets, *group_cols, "accuracy_bin", "rate_bin"
    ).agg(
        *(F.abs(F.sum(name)).alias(name) for name in ("n", "accuracy_gap", "rate_gap"))
    )
    accuracy_gap = F.when(
        F.col("accuracy_bin") <= bins, F.col("accuracy_gap")
    ).otherwise(0.0)
    row_count, rate_gap = (
        F.when(F.isnotnull("rate_bin"), F.col(name)) for name in ("n", "rate_gap")
    )
    return gaps.groupBy(*group_cols).agg(
        F.sum(row_count).alias("n"),
        (F.sum(accuracy_gap) / F.sum(row_count)).alias("ece"),
        (F.sum(rate_gap) / F.sum(row_count)).alias("ece_standard"),
        F.max(rate_gap / row_count).alias("mce"),
    )


def probability_histogram(
    forecasts: DataFrame, group_cols: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count the forecasts for each label in equal-width probability bins over [0, 1]."""
    bin_expr = F.least(F.floor(bins * F.col("p")).cast("int"), F.lit(bins - 1))
    bin_no = F.col("bin_no")
    return (
        forecasts.groupBy(*group_cols, "label", bin_expr.alias("bin_no"))
        .count()
        .select(
            *group_cols,
            "label",
            bin_no,
            (bin_no / bins).alias("bin_low"),
            ((bin_no + 1) / bins).alias("bin_high"),
            F.col("count").alias("n"),
        )
    )


def _count_outcomes_by(
    forecasts: DataFrame, *group_cols: str, also: Sequence[Column] = ()
) -> DataFrame:
    positives = F.sum("label")
    negatives = F.count("*") - positives
    return forecasts.groupBy(*group_cols).agg(
        positives.alias("positives"), negatives.alias("negatives"), *also
    )


def _count_tied_pairs() -> Column:
    """Count the positive-negative pairs within a row, as a double since it can exceed 2**63."""
    return F.col("positives").cast("double") * F.col("negatives")


def _count_concordant_pairs(partition_cols: Sequence[str], order_col: str) -> Column:
    """Count the pairs formed by a row's positives and the negatives of all preceding rows."""
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    negatives_before = F.sum("negatives").over(running_window) - F.col("negatives")
    return F.col("positives").cast("double") * negatives_before
