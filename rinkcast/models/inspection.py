"""Model inspection: scoring, feature attribution, feature importance and monotonicity checks."""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkcast.functions.literals import text_array
from rinkcast.functions.probability import round_for_comparison, sigmoid
from rinkcast.models.encoding import CATEGORICAL_INPUT
from rinkcast.models.linear import LinearModel
from rinkcast.models.stored import WinModel
from rinkcast.models.tree_kernels import compute_split_gradient_sums, iter_split_nodes
from rinkcast.models.trees import TreeEnsemble
from rinkcast.operators import moments
from rinkcast.operators.features import INPUT_SOURCES, with_model_inputs
from rinkcast.schemas import MODEL_INPUTS_SCHEMA, PLAY_ORDER, to_ddl

TOP_CONTRIBUTIONS = 10
PROBED_LEADS = (-2, -1, 0, 1, 2)

# Maps each feature importance metric to the column that holds it.
IMPORTANCE_MEASURES = {"count": "n_nodes", "gain": "mean_gain", "cover": "mean_cover"}


def score_with_models(rows: DataFrame, models: Mapping[str, WinModel]) -> DataFrame:
    """Score in a single pass, returning `margin` and probability `p` per input row and `model`."""
    scored_df, predictions = rows, []
    for model_idx, (name, model) in enumerate(models.items()):
        scored_df = model.with_margin(scored_df, f"_margin_{model_idx}")
        margin = F.col(f"_margin_{model_idx}")
        predictions.append(F.struct(F.lit(name).alias("model"), margin.alias("margin")))
    unpivoted_df = scored_df.select(*rows.columns, F.inline(F.array(*predictions)))
    return unpivoted_df.withColumn("p", sigmoid(F.col("margin")))


def explain_linear(
    rows: DataFrame,
    model: LinearModel,
    keep: Sequence[str],
    top: int = TOP_CONTRIBUTIONS,
) -> DataFrame:
    """Return each row's `top` features by absolute contribution, with their `feature_value`."""
    contributions_df = model.with_contributions(rows)
    return _rank_top_contributions(
        contributions_df,
        keep,
        top,
        feature_value="numbers",
        contribution="contributions",
    )


def explain_trees(
    rows: DataFrame,
    model: TreeEnsemble,
    keep: Sequence[str],
    top: int = TOP_CONTRIBUTIONS,
) -> DataFrame:
    """Return each row's `top` features by absolute Shapley value, with `base_margin` and `margin`."""
    base_margin = F.lit(model.base_margin)
    total_contribution = F.expr(
        " + ".join(["0D", *(f"contributions.`{name}`" for name in model.features)])
    )
    contributions_df = model.with_contributions(rows).withColumn(
        "margin", base_margin + total_contribution
    )
    ranked_df = _rank_top_contributions(
        contributions_df, [*keep, "margin"], top, contribution="contributions"
    )
    return ranked_df.select(
        *keep,
        "feature",
        "contribution",
        "contribution_rank",
        base_margin.alias("base_margin"),
        "margin",
    )


def explain_moments(
    requests_df: DataFrame, states_df: DataFrame, model: TreeEnsemble
) -> DataFrame:
    """Return the win probability and top features at the state nearest each requested minute."""
    state_cols = [name for name in INPUT_SOURCES if name not in PLAY_ORDER]
    matched_df = moments.join_nearest_states(
        moments.count_requests_by_moment(requests_df), states_df, state_cols
    )
    passthrough_cols = (*moments.MOMENT_KEY_COLUMNS, "n_requests", "shot_id")
    return explain_trees(with_model_inputs(matched_df), model, passthrough_cols).select(
        *passthrough_cols,
        sigmoid(F.col("margin")).alias("home_win_prob"),
        "feature",
        "contribution",
        "contribution_rank",
    )


def probe_lead_monotonicity(
    rows: DataFrame, models: Mapping[str, TreeEnsemble]
) -> DataFrame:
    """Score each model at varying leads, holding other features at their mean or mode in `rows`.

    The `verdict` is 'CORRECT' if the probability is non-decreasing in the lead, 'INVERTED' if it is
    non-increasing instead, and 'NON_MONOTONIC' otherwise.
    """
    numeric_cols = (name for name in MODEL_INPUTS_SCHEMA if name != CATEGORICAL_INPUT)
    baseline_df = rows.selectExpr(
        *(f"coalesce(avg(double({name})), 0) AS {name}" for name in numeric_cols),
        f"mode({CATEGORICAL_INPUT}, true) AS {CATEGORICAL_INPUT}",
    )
    scenarios_df = baseline_df.withColumn(
        "score_differential", F.explode(F.lit(list(PROBED_LEADS)))
    )
    model_window = Window.partitionBy("model")
    p = round_for_comparison(F.col("p"))
    deltas_df = score_with_models(scenarios_df, models).withColumn(
        "step", p - F.lag(p).over(model_window.orderBy("score_differential"))
    )
    verdict = (
        F.when(F.min("step").over(model_window) >= 0, "CORRECT")
        .when(F.max("step").over(model_window) <= 0, "INVERTED")
        .otherwise("NON_MONOTONIC")
    )
    return deltas_df.select(
        "model",
        "score_differential",
        F.col("p").alias("home_win_prob"),
        verdict.alias("verdict"),
    )


def compute_feature_importance(
    rows: DataFrame, models: Mapping[str, TreeEnsemble]
) -> DataFrame:
    """Compute mean node gain and cover on labelled `rows` by model, dataset split and feature.

    Tasks pre-aggregate their rows to four sums per node, so only those sums are shuffled.
    """
    trees = {name: model.trees for name, model in models.items() if model.features}
    features_by_model = {
        name: [node.feature for tree in trees[name] for node in iter_split_nodes(tree)]
        for name in trees
    }
    sum_cols = ("g_yes", "h_yes", "g_no", "h_no")

    def sum_by_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch["split"].unique().drop_null():
                input_arrays = batch.filter(pc.equal(batch["split"], split)).columns[1:]
                for (name, features), model_inputs in zip(
                    features_by_model.items(), input_arrays
                ):
                    keys = {
                        "model": pa.repeat(name, len(features)),
                        "split": pa.repeat(split, len(features)),
                    }
                    nodes = {
                        "node": pa.array(range(len(features))),
                        "feature": features,
                    }
                    totals = dict(
                        zip(
                            sum_cols,
                            compute_split_gradient_sums(trees[name], model_inputs).T,
                        )
                    )
                    yield pa.record_batch(keys | nodes | totals)

    def build_input_struct(model: TreeEnsemble) -> Column:
        return F.struct(
            "label",
            *(model.encoding.number(name).alias(name) for name in model.features),
        )

    def compute_node_score(gradient: Column, hessian: Column) -> Column:
        return gradient * gradient / (hessian + 1)

    input_structs = (
        build_input_struct(models[name]).alias(f"inputs_{i}")
        for i, name in enumerate(trees)
    )
    key_schema = {
        "model": "string",
        "split": "string",
        "node": "bigint",
        "feature": "string",
    }
    g_yes, h_yes, g_no, h_no = map(F.sum, sum_cols)
    gain = (
        compute_node_score(g_yes, h_yes)
        + compute_node_score(g_no, h_no)
        - compute_node_score(g_yes + g_no, h_yes + h_no)
    )
    importance_df = (
        rows.select("split", *input_structs)
        .mapInArrow(sum_by_node, to_ddl(key_schema | dict.fromkeys(sum_cols, "double")))
        .groupBy(*key_schema)
        .agg(gain.alias("gain"), (h_yes + h_no).alias("cover"))
        .groupBy("model", "split", "feature")
        .agg(
            F.count("*").alias("n_nodes"),
            *(
                F.round(F.avg(name), 6).alias(f"mean_{name}")
                for name in ("gain", "cover")
            ),
        )
    )
    rank_window = Window.partitionBy("model", "split")
    return importance_df.withColumns(
        {
            f"{metric}_rank": F.row_number().over(
                rank_window.orderBy(F.desc(column), "feature")
            )
            for metric, column in IMPORTANCE_MEASURES.items()
        }
    )


def _rank_top_contributions(
    rows: DataFrame, keep: Sequence[str], top: int, **output_cols: str
) -> DataFrame:
    """Rank the fields of the `contributions` struct within each row, without a shuffle.

    `output_cols` maps each output column to the struct that supplies the ranked feature's value.
    Absolute contributions are compared to nine decimal places, with ties broken by feature name.
    """
    features = sorted(rows.schema["contributions"].dataType.names)
    entries_sql = ", ".join(
        f"struct(-rint(abs(contributions.`{name}`) * 1e9), {feature_idx}, "
        + ", ".join(
            f"{struct_col}.`{name}` AS {output_col}"
            for output_col, struct_col in output_cols.items()
        )
        + ")"
        for feature_idx, name in enumerate(features)
    )
    fields_ddl = ", ".join(f"{output_col}: double" for output_col in output_cols)
    array_sql = f"CAST(array({entries_sql}) AS array<struct<size: double, position: int, {fields_ddl}>>)"
    ranked_df = rows.select(
        *keep, F.posexplode(F.slice(F.sort_array(F.expr(array_sql)), 1, top))
    )
    return ranked_df.select(
        *keep,
        text_array(features)[F.col("col.position")].alias("feature"),
        *(f"col.{output_col}" for output_col in output_cols),
        (F.col("pos") + 1).alias("contribution_rank"),
    )
