"""The NumPy helpers that run inside tasks, on one Arrow batch of rows at a time."""

import sys
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

from rinkcast.models.row_sets import RowSets

# Shipped with each task, so that executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Eleven points on -1..1 are exact up to degree 21, enough for a path over all 22 model inputs.
_POINTS, _WEIGHTS = np.polynomial.legendre.leggauss(11)

# A task keeps 128 MB of Shapley values between batches, and works out any others again.
MAX_KEPT_VALUES = 1 << 24

_STAGED_ROWS = 1024

# Visiting a node costs about the same for a few rows as for many, so batches are scored together.
_BATCHES_PER_WALK = 12


class Node(NamedTuple):
    """A leaf with a `value`, or a split that sends a `feature` below `threshold` to `yes`."""

    cover: float
    value: float = 0.0
    feature: str | None = None
    threshold: float = 0.0
    gain: float | None = None
    yes: "Node | None" = None
    no: "Node | None" = None


class _PathCondition(NamedTuple):
    """What a path demands of one feature, and the share of the cover that meets the demand."""

    low: float = -np.inf
    high: float = np.inf
    share: float = 1.0


class _Leaf:
    """A leaf that remembers its Shapley values for the patterns of met conditions seen so far."""

    def __init__(self, value: float, path: Mapping[str, _PathCondition]) -> None:
        self.value, self.path = value, path
        self._patterns = np.empty(0, np.intp)
        self._values = np.empty((len(path), 0))

    def shapley_values(self, met: np.ndarray, room: int) -> np.ndarray:
        """Per feature of the path, its value for each pattern in `met`; up to `room` are kept."""
        n_known = len(self._patterns)
        values = self._values
        places, patterns = pd.factorize(np.concatenate([self._patterns, met]))
        if len(patterns) > n_known:
            shares = np.array([condition.share for condition in self.path.values()])
            values = np.hstack(
                [values, self.value * _path_weights(shares, patterns[n_known:])]
            )
            if values.size <= room:
                self._patterns, self._values = patterns, values
        return values.take(places[n_known:], axis=1)


def margins(
    trees: Sequence[Node], batches: Iterator[pa.StructArray]
) -> Iterator[pa.Array]:
    """The sum of the leaves that each row reaches."""
    for some in batched(batches, _BATCHES_PER_WALK):
        rows = pa.concat_arrays(some)
        total = sum(
            iter_leaf_values(trees, _struct_to_numpy(rows), len(rows)),
            np.zeros(len(rows)),
        )
        yield from map(
            pa.array, np.split(total, np.cumsum([len(batch) for batch in some])[:-1])
        )


def margins_of_lists(
    inputs: Sequence[str], trees: Sequence[Node], batches: Iterator[pa.ListArray]
) -> Iterator[pa.Array]:
    """The `margins` of rows that list their `inputs` in order."""
    lines = (batch.flatten().to_numpy().reshape(-1, len(inputs)).T for batch in batches)
    return margins(
        trees, (pa.StructArray.from_arrays(list(own), list(inputs)) for own in lines)
    )


def staged_margins(
    trees: Sequence[Node], batches: Iterator[pa.StructArray]
) -> Iterator[pa.Array]:
    """For each row, the list of its margins after the first tree, the first two, and so on."""
    for batch in batches:
        for start in range(0, len(batch), _STAGED_ROWS):
            rows = batch[start : start + _STAGED_ROWS]
            numbers = _struct_to_numpy(rows)
            steps = np.zeros((len(trees), len(rows)))
            for tree, step in zip(trees, steps):
                accumulate_leaf_values(tree, numbers, step)
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * len(trees)
            yield pa.ListArray.from_arrays(offsets, steps.cumsum(axis=0).T.ravel())


def shapley_values(
    trees: Sequence[Node], batches: Iterator[pa.StructArray]
) -> Iterator[pa.StructArray]:
    """Each feature's exact Shapley value for each row.

    A leaf's share depends only on which conditions of its path a row meets. A task works it out
    once for each pattern that occurs, so a deep path costs no more than the rows that it sees.
    """
    leaves = [_Leaf(*leaf) for tree in trees for leaf in iter_leaf_paths(tree, {})]
    for batch in batches:
        numbers = _struct_to_numpy(batch)
        totals = {feature: np.zeros(len(batch)) for feature in numbers}
        for leaf in leaves:
            met = np.zeros(len(batch), np.intp)
            for bit, (feature, (low, high, _)) in enumerate(leaf.path.items()):
                met += ((low <= numbers[feature]) & (numbers[feature] < high)) * (
                    1 << bit
                )
            values = leaf.shapley_values(met, MAX_KEPT_VALUES // len(leaves))
            for feature, own_values in zip(leaf.path, values):
                totals[feature] += own_values
        yield pa.StructArray.from_arrays(list(totals.values()), list(totals))


def compute_split_gradient_sums(
    trees: Sequence[Node], batch: pa.StructArray
) -> np.ndarray:
    """Per node of `branchings`, the gradient and hessian sums of the rows going yes, then no.

    Each tree sees the probabilities that the trees before it give. `batch` includes the `label`.
    """
    numbers = _struct_to_numpy(batch)
    margin = np.zeros(len(batch))
    sums = []
    for tree in trees:
        p = 1 / (1 + np.exp(-margin))
        terms = np.column_stack([numbers["label"] - p, p * (1 - p)])
        pending = [(tree, np.arange(len(batch)))]
        while pending:
            node, rows = pending.pop()
            if node.feature is None:
                margin[rows] += node.value
                continue
            is_below = numbers[node.feature].take(rows) < node.threshold
            yes = rows.compress(is_below)
            no = rows.compress(~is_below)
            sums.append([*terms[yes].sum(axis=0), *terms[no].sum(axis=0)])
            pending += [(node.no, no), (node.yes, yes)]
    return np.array(sums).reshape(-1, 4)


def iter_split_nodes(node: Node) -> Iterator[Node]:
    """The splits of a tree, each before its yes side and that before its no side."""
    if node.feature is not None:
        yield node
        yield from iter_split_nodes(node.yes)
        yield from iter_split_nodes(node.no)


def iter_leaf_paths(
    node: Node, path: Mapping[str, _PathCondition]
) -> Iterator[tuple[float, Mapping[str, _PathCondition]]]:
    """Every leaf's value with one condition per feature on the way to it."""
    if node.feature is None:
        yield node.value, path
        return
    low, high, share = path.get(node.feature, _PathCondition())
    yes_share = node.yes.cover / (node.yes.cover + node.no.cover)
    below = _PathCondition(low, min(high, node.threshold), share * yes_share)
    above = _PathCondition(max(low, node.threshold), high, share * (1 - yes_share))
    yield from iter_leaf_paths(node.yes, {**path, node.feature: below})
    yield from iter_leaf_paths(node.no, {**path, node.feature: above})


def iter_leaf_values(
    trees: Sequence[Node], numbers: Mapping[str, np.ndarray], n_rows: int
) -> Iterator[np.ndarray]:
    """Per tree, the value of the leaf that each of many rows reaches."""
    sets = RowSets(n_rows, lambda feature, threshold: numbers[feature] < threshold)
    for tree in trees:
        leaves, reached = sets.walk(tree)
        yield np.array([leaf.value for leaf in leaves], float).take(reached)


def accumulate_leaf_values(
    tree: Node, numbers: Mapping[str, np.ndarray], total: np.ndarray
) -> None:
    """Add to each row's `total` the value of the leaf that it reaches."""
    pending = [(tree, np.arange(len(total)))]
    while pending:
        node, rows = pending.pop()
        if node.feature is None:
            total[rows] += node.value
        elif rows.size:
            is_below = numbers[node.feature].take(rows) < node.threshold
            pending.append((node.yes, rows.compress(is_below)))
            pending.append((node.no, rows.compress(~is_below)))


def _path_weights(shares: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Per feature of a path, its Shapley value of a unit leaf for each pattern of met conditions.

    By Owen's multilinear extension this is (met - share) times the integral over t in 0..1 of the
    product of the other features' share + t * (met - share), a polynomial that Gauss-Legendre
    quadrature integrates exactly.
    """
    lift = (patterns >> np.arange(len(shares))[:, None] & 1) - shares[:, None]
    factors = shares[:, None, None] + lift[:, :, None] * (_POINTS + 1) / 2
    return lift * (factors.prod(axis=0) / factors @ _WEIGHTS) / 2


def _struct_to_numpy(batch: pa.StructArray) -> dict[str, np.ndarray]:
    return {
        field.name: array.to_numpy()
        for field, array in zip(batch.type, batch.flatten())
    }
