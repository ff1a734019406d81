"""Tree ensembles, stored as tables of nodes.

Imported and newly trained models share this representation, so any of them can be scored,
compared, calibrated, explained and published.
"""

import logging
import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from itertools import accumulate, count
from statistics import fmean
from typing import Any, Self

import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from rinkcast.errors import InputError
from rinkcast.frames import from_records
from rinkcast.functions.literals import double_array_sql
from rinkcast.functions.probability import sigmoid
from rinkcast.models import tree_kernels
from rinkcast.models.encoding import Encoding
from rinkcast.models.tree_kernels import Node
from rinkcast.schemas import MODEL_NODES_SCHEMA, to_ddl
from rinkcast.sources import storage
from rinkcast.sources.tables import require_columns, write_table

log = logging.getLogger(__name__)

# Models are serialized and sent to every task, so their size is checked on load.
MAX_NODES = 2_500_000

# Models up to this size are compiled to a SQL expression; larger ones are scored in Arrow batches.
MAX_COMPILED_NODES = 2_500

# Parquet readers skip files with a leading underscore, so a saved model still reads as a table.
_ENCODING_FILE = "_encoding.json"


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble of trees whose leaf values sum to the log-odds of a home win."""

    trees: Sequence[Node]
    encoding: Encoding = field(default_factory=Encoding)

    @classmethod
    def coin_flip(cls) -> Self:
        """Return a baseline model that predicts 0.5 for every state."""
        return cls([Node(cover=1.0)])

    @cached_property
    def splits(self) -> dict[str, list[Node]]:
        """The split nodes, grouped by feature."""
        by_feature = defaultdict(list)
        for node in (node for tree in self.trees for node in _iter_nodes(tree)):
            if node.feature is not None:
                by_feature[node.feature].append(node)
        return dict(by_feature)

    @property
    def features(self) -> list[str]:
        """The sorted names of the features that the trees split on."""
        return sorted(self.splits)

    @property
    def n_nodes(self) -> int:
        return len(self.trees) + 2 * sum(map(len, self.splits.values()))

    @property
    def base_margin(self) -> float:
        """The expected margin: the sum of each tree's cover-weighted mean leaf value."""
        leaves = (
            leaf
            for tree in self.trees
            for leaf in tree_kernels.iter_leaf_paths(tree, {})
        )
        return sum(
            value * math.prod(c.share for c in path.values()) for value, path in leaves
        )

    def first(self, n_trees: int) -> Self:
        """Return the model truncated to its first `n_trees` boosting rounds."""
        return replace(self, trees=self.trees[:n_trees])

    def with_margin(self, rows: DataFrame, output_col: str = "margin") -> DataFrame:
        """Add the log-odds as `output_col`. Features are matched by name and left unchanged."""
        require_columns(rows, self.features, "the table to score")
        if self.features and self.n_nodes > MAX_COMPILED_NODES:
            margin = self._in_batches(tree_kernels.margins, "double", self._numbers())
            return rows.withColumn(output_col, margin)
        encoded_cols = {
            f"_{name}": self.encoding.number(name) for name in self.features
        }
        return (
            rows.withColumns(encoded_cols)
            .withColumn(output_col, _compile_margin_expr(self.trees))
            .drop(*encoded_cols)
        )

    def score(self, rows: DataFrame, output_col: str = "p") -> DataFrame:
        """Add the home win probability as `output_col`."""
        return self.with_margin(rows, output_col).withColumn(
            output_col, sigmoid(F.col(output_col))
        )

    def score_each_round(self, rows: DataFrame) -> DataFrame:
        """Explode `rows` by boosting `round` (1-based), with the staged probability as `p`."""
        require_columns(rows, self.features, "the table to score")
        margins = self._staged_margins(self._numbers())
        staged = rows.drop("round", "p").select(
            "*", F.posexplode(margins).alias("round", "p")
        )
        return staged.withColumns(
            {"round": F.col("round") + 1, "p": sigmoid(F.col("p"))}
        )

    def margin_of_vector(self, vector_col: str) -> Column:
        """Return the log-odds for a feature vector built by `Encoding.assemble`."""
        if not self.features:
            return F.lit(float(sum(tree.value for tree in self.trees)))
        kernel = partial(tree_kernels.margins_of_lists, self.encoding.inputs)
        return self._in_batches(kernel, "double", vector_to_array(vector_col))

    def with_contributions(self, rows: DataFrame) -> DataFrame:
        """Add a `contributions` struct with each feature's exact Shapley value in log-odds.

        Features outside a coalition are marginalized using branch cover as weights, so a row's
        contributions sum to its margin minus `base_margin`.
        """
        require_columns(rows, self.features, "the table to explain")
        if not self.features:
            return rows.withColumn("contributions", F.struct())
        schema = to_ddl(dict.fromkeys(self.features, "double"))
        contributions = self._in_batches(
            tree_kernels.shapley_values, schema, self._numbers()
        )
        return rows.withColumn("contributions", contributions)

    def importance(self) -> list[dict[str, Any]]:
        """Return the features by descending split count, with their mean gain and cover."""
        entries = (
            {
                "feature": feature,
                "importance": float(len(nodes)),
                "mean_gain": fmean(
                    [node.gain for node in nodes if node.gain is not None] or [0]
                ),
                "mean_cover": fmean(node.cover for node in nodes),
            }
            for feature, nodes in self.splits.items()
        )
        return sorted(
            entries, key=lambda entry: (-entry["importance"], entry["feature"])
        )

    def save(self, spark: SparkSession, location: str, name: str = "model") -> None:
        ids = count()
        records = (
            {"model": name, "tree_no": tree_no, **record}
            for tree_no, tree in enumerate(self.trees)
            for record in _iter_node_records(tree, next(ids), 0, ids)
        )
        write_table(
            from_records(spark, records, MODEL_NODES_SCHEMA).coalesce(1), location
        )
        self.encoding.save(spark, f"{location}/{_ENCODING_FILE}")

    @classmethod
    def load(cls, spark: SparkSession, location: str, name: str | None = None) -> Self:
        """Load the model `name` from `location`, or the only model there if no name is given."""
        models = cls.load_all(spark, location, name)
        if len(models) != 1:
            detail = f"no model '{name}'" if name else f"{len(models)} models, not one,"
            raise InputError(f"found {detail} at {location}")
        return next(iter(models.values()))

    @classmethod
    def load_all(
        cls, spark: SparkSession, location: str, name: str | None = None
    ) -> dict[str, Self]:
        """Load the models at `location`, keyed by name and optionally filtered to `name`."""
        if not storage.exists(spark, location):
            return {}
        nodes = spark.read.schema(to_ddl(MODEL_NODES_SCHEMA)).parquet(location)
        if name is not None:
            nodes = nodes.where(F.col("model") == name)
        rows = nodes.take(MAX_NODES + 1)
        if len(rows) > MAX_NODES:
            raise InputError(f"the models at {location} have over {MAX_NODES} nodes")
        encoding = Encoding()
        if storage.has_entry(spark, location, _ENCODING_FILE):
            encoding = Encoding.load(spark, f"{location}/{_ENCODING_FILE}")
        return {
            model: cls(trees, encoding)
            for model, trees in _build_trees_by_model(rows).items()
        }

    def _numbers(self) -> Column:
        """Return a struct of the numerically encoded `features`."""
        return F.struct(
            *(self.encoding.number(name).alias(name) for name in self.features)
        )

    def _staged_margins(self, encoded_features: Column) -> Column:
        if not self.features:
            return F.expr(
                double_array_sql(accumulate(tree.value for tree in self.trees))
            )
        return self._in_batches(
            tree_kernels.staged_margins, "array<double>", encoded_features
        )

    def _in_batches(
        self, kernel: Callable, return_type: str, encoded_features: Column
    ) -> Column:
        trees = self.trees

        @F.arrow_udf(return_type)
        def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return kernel(trees, batches)

        return apply_kernel(encoded_features)


def split_importance(nodes: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return each feature's split count, mean gain, mean cover and rank, pivoted by model."""
    rank_window = Window.partitionBy("model").orderBy(F.desc("splits"), "feature")
    ranked = (
        nodes.where(F.col("model").isin(*models) & F.col("feature").isNotNull())
        .groupBy("model", "feature")
        .agg(
            F.count("*").alias("splits"),
            *(F.avg(c).alias(c) for c in ("gain", "cover")),
        )
        .withColumn("rank", F.row_number().over(rank_window))
    )
    pivoted = ranked.groupBy("feature").agg(
        *(
            F.max(F.when(F.col("model") == model, F.col(metric))).alias(
                f"{model}_{metric}"
            )
            for model in models
            for metric in ("splits", "gain", "cover", "rank")
        )
    )
    return pivoted.fillna(0, [f"{model}_splits" for model in models])


def _iter_nodes(tree: Node) -> Iterator[Node]:
    yield tree
    if tree.feature is not None:
        yield from _iter_nodes(tree.yes)
        yield from _iter_nodes(tree.no)


def _iter_node_records(
    node: Node, node_id: int, depth: int, ids: Iterator[int]
) -> Iterator[dict]:
    record = {"node_id": node_id, "node_depth": depth, "cover": node.cover}
    if node.feature is None:
        yield {**record, "leaf_value": node.value}
        return
    yes_id, no_id = next(ids), next(ids)
    split = {"feature": node.feature, "threshold": node.threshold, "gain": node.gain}
    yield {**record, **split, "yes_id": yes_id, "no_id": no_id}
    yield from _iter_node_records(node.yes, yes_id, depth + 1, ids)
    yield from _iter_node_records(node.no, no_id, depth + 1, ids)


def _build_trees_by_model(rows: Sequence[Row]) -> dict[str, list[Node]]:
    """Rebuild each model's trees from its stored nodes.

    Incomplete nodes log a warning instead of raising: a missing child adds nothing to the margin,
    and a missing threshold sends every value to the `no` branch.
    """
    by_id = {row.node_id: row for row in rows}
    incomplete_ids = []

    def build_node(row: Row) -> Node:
        if row.feature is None:
            if row.leaf_value is None:
                incomplete_ids.append(row.node_id)
            return Node(row.cover, row.leaf_value or 0.0)
        children = [by_id.get(child_id) for child_id in (row.yes_id, row.no_id)]
        if None in (*children, row.threshold):
            incomplete_ids.append(row.node_id)
        yes, no = (
            build_node(child) if child else Node(row.cover / 2) for child in children
        )
        threshold = -sys.float_info.max if row.threshold is None else row.threshold
        return Node(row.cover, 0.0, row.feature, threshold, row.gain, yes, no)

    models: dict[str, list[Node]] = {}
    roots = (row for row in rows if row.node_depth == 0)
    for root in sorted(roots, key=lambda row: (row.model, row.tree_no, row.node_id)):
        models.setdefault(root.model, []).append(build_node(root))
    if incomplete_ids:
        log.warning(
            "%d model nodes are incomplete, the first being %d",
            len(incomplete_ids),
            min(incomplete_ids),
        )
    return models


def _compile_margin_expr(trees: Sequence[Node]) -> Column:
    """Compile the margin to nested SQL conditionals over the ``_<feature>`` columns."""

    def node_to_sql(node: Node) -> str:
        if node.feature is None:
            return f"{node.value!r}D"
        return f"if(`_{node.feature}` < {node.threshold!r}D, {node_to_sql(node.yes)}, {node_to_sql(node.no)})"

    def build_sum_sql(terms: Sequence[str]) -> str:
        mid = len(terms) // 2
        return (
            f"({build_sum_sql(terms[:mid])} + {build_sum_sql(terms[mid:])})"
            if mid
            else terms[0]
        )

    # Whole-stage codegen would put all trees into one method, too large for the JVM to compile
    # and seven times slower. Adding a zero from a higher-order function disables it here.
    zero_sql = "aggregate(array(0D), 0D, (total, term) -> total)"
    return F.expr(build_sum_sql([zero_sql, *map(node_to_sql, trees)]))
