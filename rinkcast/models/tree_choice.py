"""Build each boosting round's tree by pruning a candidate tree.

The candidate only proposes splits. The final splits and leaf values are determined by gradient
statistics for each candidate leaf, aggregated across all tasks.
"""

import heapq
import math
import re
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from rinkcast.models.blocks import (
    Block,
    read_block_inputs,
    concat_block_arrays,
    margin_after,
    unpack,
)
from rinkcast.models.row_sets import RowSets
from rinkcast.models.tree_kernels import Node

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Avoid division by zero: split finding divides residuals by weights, which are 0 when p is 0 or 1.
MIN_WEIGHT = 1e-6

# Matches a split or leaf in Spark ML's debug string, which lists nodes in preorder.
_DEBUG_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict:")


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters: ensemble size, tree constraints and regularization.

    `row_share` and `feature_share` are sampling fractions for split finding; gains and leaf values
    are then computed on all rows. A row's weight is its Hessian, p * (1 - p). The residuals used
    for split finding are refreshed when the cumulative learning rate since the last refresh reaches
    `refresh_after`, and less often as the fit converges. A value of 0 refreshes them every round.
    Each pass over the data evaluates up to `rounds_per_pass` rounds; a value of 1 gives exact
    gains and leaf values regardless of partitioning.
    """

    n_trees: int = 500
    learning_rate: float = 0.05
    max_depth: int = 6
    max_leaves: int | None = None
    row_share: float = 0.8
    feature_share: float = 0.8
    min_leaf_rows: int = 4
    min_leaf_weight: float = 1.0
    min_gain: float = 0.0
    l1_penalty: float = 0.0
    l2_penalty: float = 1.0
    refresh_after: float = 0.5
    rounds_per_pass: int = 50
    seed: int = 42

    def out_of_range(self) -> list[str]:
        """Return the names of settings that are outside their valid range."""
        count_fields = ("n_trees", "max_depth", "min_leaf_rows", "rounds_per_pass")
        fraction_fields = ("learning_rate", "row_share", "feature_share")
        non_negative_fields = (
            "min_leaf_weight",
            "min_gain",
            "l1_penalty",
            "l2_penalty",
            "refresh_after",
        )
        is_valid = {
            **{name: getattr(self, name) >= 1 for name in count_fields},
            **{name: 0 < getattr(self, name) <= 1 for name in fraction_fields},
            **{name: getattr(self, name) >= 0 for name in non_negative_fields},
            "max_leaves": self.max_leaves is None or self.max_leaves >= 2,
        }
        return [name for name in is_valid if not is_valid[name]]


class Candidate(NamedTuple):
    """A candidate tree node spanning the Spark ML leaf indices `first` to `end` - 1."""

    first: int
    end: int
    feature: str | None = None
    threshold: float = 0.0
    yes: "Candidate | None" = None
    no: "Candidate | None" = None


class GradientStats(NamedTuple):
    """Row count, sum of residuals (label - p) and sum of Hessian weights for a set of rows."""

    rows: float
    residual: float
    weight: float

    def step(self, settings: BoostingSettings) -> float:
        """Return the Newton step for the regularized log loss."""
        hessian = self.weight + settings.l2_penalty
        return self._shrunk(settings) / hessian if hessian else 0.0

    def score(self, settings: BoostingSettings) -> float:
        """Return twice the estimated loss reduction from applying `step`."""
        return self._shrunk(settings) * self.step(settings)

    def fill_a_leaf(self, settings: BoostingSettings) -> bool:
        return (
            self.rows >= settings.min_leaf_rows
            and self.weight >= settings.min_leaf_weight
        )

    def _shrunk(self, settings: BoostingSettings) -> float:
        return math.copysign(
            max(abs(self.residual) - settings.l1_penalty, 0.0), self.residual
        )


def candidates_of(listing: str, inputs: Sequence[str]) -> list[Candidate]:
    """Parse trees from a forest's debug string, the only form Spark ML exposes to Python."""
    matches = _DEBUG_NODE_PATTERN.finditer(listing)

    def parse_subtree(first_leaf: int) -> Candidate:
        feature_index, raw_threshold = next(matches).groups()
        if feature_index is None:
            return Candidate(first_leaf, first_leaf + 1)
        yes = parse_subtree(first_leaf)
        no = parse_subtree(yes.end)
        # Spark splits on `<=` but node tables split on `<`, so use the next larger float.
        threshold = math.nextafter(float(raw_threshold), math.inf)
        return Candidate(
            first_leaf, no.end, inputs[int(feature_index)], threshold, yes, no
        )

    return [parse_subtree(0) for _ in range(listing.count("\n  Tree "))]


def leaves_of(
    candidates: Sequence[Candidate], inputs: Sequence[str], block: Block
) -> np.ndarray:
    """Return the leaf index of each row in a block, with shape (n_candidates, n_rows)."""
    feature_matrix = read_block_inputs(block, len(inputs))
    features = dict(zip(inputs, feature_matrix))
    row_sets = RowSets(
        feature_matrix.shape[1],
        lambda feature, threshold: features[feature] < threshold,
    )
    return np.stack([row_sets.walk(candidate)[1] for candidate in candidates])


def choose_tree(
    candidate: Candidate, leaf_totals: np.ndarray, settings: BoostingSettings
) -> tuple[Node, list[float]]:
    """Return the pruned tree and the margin update for each candidate leaf.

    `leaf_totals` holds the `GradientStats` of each candidate leaf. The tree grows best-first, with
    ties going to the leftmost leaf, until no split exceeds `min_gain` or `max_leaves` is reached.
    """
    split_heap: list[tuple[float, Candidate]] = []
    gains: dict[tuple[int, int], float] = {}
    node_stats: dict[tuple[int, int], tuple[GradientStats, float]] = {}
    leaf_stats = leaf_totals.tolist()
    margin_updates = []

    def evaluate_node(node: Candidate) -> tuple[GradientStats, float]:
        first, end = leaf_range = node[:2]
        totals = (
            leaf_stats[first]
            if node.feature is None
            else leaf_totals[first:end].sum(0).tolist()
        )
        stats = GradientStats(*totals)
        node_stats[leaf_range] = result = stats, stats.score(settings)
        return result

    def enqueue_split(node: Candidate) -> None:
        if node.feature is None:
            return
        (yes, yes_score), (no, no_score) = evaluate_node(node.yes), evaluate_node(
            node.no
        )
        gain = yes_score + no_score - node_stats[node[:2]][1]
        if (
            gain > settings.min_gain
            and yes.fill_a_leaf(settings)
            and no.fill_a_leaf(settings)
        ):
            heapq.heappush(split_heap, (-gain, node))

    def build_subtree(node: Candidate) -> Node:
        (stats, _), gain = node_stats[node[:2]], gains.get(node[:2])
        if gain is None:
            value = settings.learning_rate * stats.step(settings)
            margin_updates.extend([value] * (node.end - node.first))
            return Node(stats.rows, value)
        children = (build_subtree(node.yes), build_subtree(node.no))
        return Node(stats.rows, 0.0, node.feature, node.threshold, gain, *children)

    evaluate_node(candidate)
    enqueue_split(candidate)
    while split_heap and len(gains) + 1 < (settings.max_leaves or math.inf):
        negated_gain, node = heapq.heappop(split_heap)
        gains[node.first, node.end] = -negated_gain
        enqueue_split(node.yes)
        enqueue_split(node.no)
    return build_subtree(candidate), margin_updates


def measure_rounds(
    blocks: Sequence[Block],
    added: Sequence[np.ndarray],
    candidates: Sequence[Candidate],
    settings: BoostingSettings,
    all_rows: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each candidate's position and its per-leaf gradient statistics for one partition.

    Each block holds `label`, `margin` and `leaves`. The leaf indices start with the rounds in
    `added`, whose updates are not yet included in the stored margin. Each round depends on the
    previous round's tree, which is only chosen after all tasks finish. Between rounds, each task
    therefore updates its margins with a tree chosen from its local rows, as in local SGD
    (Stich 2019). Partitions are random samples of the data, so their deviations from the global
    update cancel to first order when summed.
    """

    def unpack_block(block: Block) -> list[np.ndarray]:
        candidate_leaves = unpack(block["leaves"])[
            len(added) : len(added) + len(candidates)
        ]
        return [unpack(block["label"]), margin_after(added, block), candidate_leaves]

    labels, margins, leaves_by_round = concat_block_arrays(blocks, unpack_block)
    for position, (candidate, leaf_indices) in enumerate(
        zip(candidates, leaves_by_round)
    ):
        p, leaf_indices = 0.5 + 0.5 * np.tanh(margins / 2), leaf_indices.astype(np.intp)
        terms = (None, labels - p, p * (1 - p))
        totals = np.column_stack(
            [np.bincount(leaf_indices, term, candidate.end) for term in terms]
        )
        yield position, totals
        if position + 1 < len(candidates):
            scaled_totals = totals * (all_rows / len(leaf_indices))
            margins += np.take(
                choose_tree(candidate, scaled_totals, settings)[1], leaf_indices
            )
