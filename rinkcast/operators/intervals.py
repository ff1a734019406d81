"""Bootstrap confidence intervals for pairwise model comparisons.

All shots in a game share its outcome, so games are the resampling unit. Treating shots as
independent would make the intervals several times too narrow.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkcast.frames import checkpoint_dataframe
from rinkcast.functions.probability import summed_log_loss, summed_squared_error
from rinkcast.joins import look_up
from rinkcast.operators.ordered import with_ordered_window_columns
from rinkcast.schemas import GAME_KEY, STATE_KEY_COLUMNS

MODEL_PAIR_COLUMNS = ("split", "baseline", "candidate")

# Enough resamples to estimate a standard error to within about two percent.
DEFAULT_RESAMPLES = 1000

# The normal critical value for a two-sided 95% confidence interval.
Z_95 = 1.96

_ROLES = ("baseline", "candidate")
_MAX_POISSON_COUNT = 12


def gain_intervals(
    forecasts: DataFrame, n_resamples: int = DEFAULT_RESAMPLES, seed: int = 42
) -> DataFrame:
    """Compute the candidate's exact `gain` and its 95% interval per split, model pair and metric.

    Each pair is evaluated on the distinct labelled shots that both models scored. `std_error` comes
    from a Poisson bootstrap (Chamandy et al. 2012), with weights derived from a hash of the game
    key and resample index. Resampling therefore reads one aggregated row per game and shuffles one
    row per resample and task.
    """
    game_totals = _aggregate_per_game(_count_paired_outcomes(forecasts))
    sum_cols = [
        name
        for name in game_totals.columns
        if name not in (*MODEL_PAIR_COLUMNS, GAME_KEY)
    ]
    # Resample 0 gives every game a weight of 1, so it yields the exact point estimates.
    resample_id = F.col("draw")
    weight = F.when(resample_id == 0, 1).otherwise(
        _poisson_from_hash(F.xxhash64(F.lit(seed), GAME_KEY, resample_id))
    )
    exploded = game_totals.withColumn(
        "draw", F.explode(F.sequence(F.lit(0), F.lit(n_resamples)))
    )
    resampled = (
        exploded.withColumn("weight", weight)
        .groupBy(*MODEL_PAIR_COLUMNS, resample_id)
        .agg(
            F.count("*").alias("n_games"),
            *(F.sum(F.col("weight") * F.col(name)).alias(name) for name in sum_cols),
        )
    )

    def get_full_sample_value(value: Column) -> Column:
        return F.max(F.when(resample_id == 0, value))

    gains = resampled.select("*", F.inline(_metric_gains_expr())).groupBy(
        *MODEL_PAIR_COLUMNS, "metric"
    )
    estimates = gains.agg(
        get_full_sample_value(F.col("n_games")).alias("n_games"),
        get_full_sample_value(F.col("baseline_wins") + F.col("baseline_losses")).alias(
            "n_shots"
        ),
        get_full_sample_value(F.col("gain")).alias("gain"),
        F.stddev("varying").alias("std_error"),
    )
    lower, upper = (
        F.col("gain") + sign * Z_95 * F.col("std_error") for sign in (-1, 1)
    )
    verdict = F.when(lower > 0, "better").when(upper < 0, "worse").otherwise("unclear")
    return estimates.withColumns(
        {"gain_low": lower, "gain_high": upper, "verdict": verdict}
    )


def _count_paired_outcomes(forecasts: DataFrame) -> DataFrame:
    """Count shots scored by both models as home `wins` or `losses` per pair, role, game and `p`."""
    model_scores = F.collect_set(F.struct("model", "label", "p")).alias("scored")
    shots = forecasts.groupBy("split", *STATE_KEY_COLUMNS).agg(model_scores)
    model_pairs = shots.select(
        "split", GAME_KEY, F.col("scored.model").alias("models"), F.inline("scored")
    ).withColumn("rival", F.explode(F.array_remove("models", F.col("model"))))
    grouped = model_pairs.groupBy(
        "split",
        F.least("model", "rival").alias("baseline"),
        F.greatest("model", "rival").alias("candidate"),
        F.expr("if(model < rival, 'baseline', 'candidate') AS role"),
        GAME_KEY,
        "p",
    )
    outcome_counts = F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    return checkpoint_dataframe(
        grouped.agg(outcome_counts[0].alias("wins"), outcome_counts[1].alias("losses"))
    )


def _aggregate_per_game(outcome_counts: DataFrame) -> DataFrame:
    """Sum each role's outcomes, loss metrics and AUC placements (against all games) per game."""
    partition_cols = [*MODEL_PAIR_COLUMNS, "role"]
    p = F.col("p")
    wins, losses = F.col("wins"), F.col("losses")
    placements = with_ordered_window_columns(
        outcome_counts.groupBy(*partition_cols, p).agg(
            F.sum(wins).alias("wins"), F.sum(losses).alias("losses")
        ),
        partition_cols,
        ["p"],
        totals={"wins_through": wins, "losses_through": losses},
        overall={"all_wins": wins, "all_losses": losses},
    ).selectExpr(
        *partition_cols,
        "p",
        "losses_through - losses / 2 AS losses_below",
        "all_wins - wins_through + wins / 2 AS wins_above",
        "all_wins",
        "all_losses",
    )
    sum_exprs = {
        "wins": wins,
        "losses": losses,
        "log_loss": summed_log_loss(p, wins, losses),
        "brier": summed_squared_error(p, wins, losses),
        "wins_placed": F.expr("try_divide(wins * losses_below, all_losses)"),
        "losses_placed": F.expr("try_divide(losses * wins_above, all_wins)"),
    }
    return (
        look_up(outcome_counts, placements, [*partition_cols, "p"])
        .groupBy(*MODEL_PAIR_COLUMNS, GAME_KEY)
        .agg(
            *(
                F.sum(F.when(F.col("role") == role, value)).alias(f"{role}_{name}")
                for role in _ROLES
                for name, value in sum_exprs.items()
            )
        )
    )


def _metric_gains_expr() -> Column:
    """Build one struct per `metric` with the full-sample `gain` and bootstrap statistic `varying`.

    ROC AUC is the mean fraction of losses ranked below a win, or equivalently of wins ranked above
    a loss. To first order, its change in a resample is the sum of the changes in both means
    (Obuchowski 1997), which avoids re-ranking every resample.
    """

    def compute_mean_diff(name: str, *count_names: str) -> Column:
        baseline, candidate = (
            F.try_divide(
                f"{role}_{name}",
                sum(F.col(f"{role}_{count_name}") for count_name in count_names),
            )
            for role in _ROLES
        )
        # Round so that floating-point error from summation order cannot change the verdict.
        return F.round(candidate - baseline, 13)

    def build_entry(metric: str, gain: Column, bootstrap_stat: Column) -> Column:
        return F.struct(
            F.lit(metric).alias("metric"),
            gain.alias("gain"),
            bootstrap_stat.alias("varying"),
        )

    loss_reductions = {
        metric: 0 - compute_mean_diff(metric, "wins", "losses")
        for metric in ("log_loss", "brier")
    }
    auc_gain_wins = compute_mean_diff("wins_placed", "wins")
    auc_gain_losses = compute_mean_diff("losses_placed", "losses")
    entries = [
        build_entry(metric, gain, gain) for metric, gain in loss_reductions.items()
    ]
    return F.array(
        *entries, build_entry("roc_auc", auc_gain_wins, auc_gain_wins + auc_gain_losses)
    )


def _poisson_from_hash(hash_col: Column) -> Column:
    """Map a 64-bit hash to a Poisson(1) count using inverse transform sampling."""
    cdf = accumulate(1 / math.e / math.factorial(k) for k in range(_MAX_POISSON_COUNT))
    return sum((hash_col >= round((prob - 0.5) * 2**64)).cast("int") for prob in cdf)
