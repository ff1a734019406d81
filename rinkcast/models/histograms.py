"""Grow candidate trees on large datasets from histograms that Spark aggregates level by level.

Spark ML re-bins all rows for every forest, aggregates both sides of every split, and has no leaf
limit. This module bins rows once, derives the larger child's histogram by subtracting the smaller
child's from the parent's, and grows leaf-limited trees best-first. Split ranking matches Spark ML.
"""

import math
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache, partial
from itertools import accumulate, batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from rinkcast.models.blocks import (
    Block,
    BlockStats,
    iter_blocks,
    read_block_inputs,
    concat_block_arrays,
    serialize_array,
    part_of,
    sum_over_partitions,
    unpack,
)
from rinkcast.models.bundles import FeatureBundles
from rinkcast.models.row_sets import RowSets
from rinkcast.models.tree_choice import MIN_WEIGHT, BoostingSettings, Candidate
from rinkcast.session import map_concurrently

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches the Spark ML default.
MAX_BINS = 32

_POINTS_PER_TASK = 256

# Final splits are selected later by their gain on all rows, so candidates include several per leaf.
_SPLITS_PER_LEAF = 4

# Number of root histograms computed together by grouping rows on their sample membership.
_JOINT_ROOTS = 6

# Row count, residual sum and weight sum, in single precision.
_BYTES_PER_BIN = 12

# Once a level exceeds this many nodes, candidates are grown in concurrent groups, so one group's
# aggregation overlaps with another's split search. With a leaf limit, levels stay too narrow to
# justify the extra jobs.
_MANY_NODES = 1000
_GROUPS = 4

_BINNED = "place binary, label binary, inputs binary, cells binary, legend binary"

# Root-to-node path, with (feature index, last bin of the yes branch, branch taken) for each split.
Path = tuple[tuple[int, int, bool], ...]


def find_thresholds(blocks: DataFrame, n_inputs: int) -> list[np.ndarray]:
    """Compute bin thresholds per feature: between all distinct values if few, else at quantiles."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for feature_matrix in concat_block_arrays(
            iter_blocks(batches), lambda block: [read_block_inputs(block, n_inputs)]
        ):
            for feature_idx, feature_values in enumerate(feature_matrix):
                values, counts = np.unique(feature_values, return_counts=True)
                boundaries = _quantile_boundaries(counts, _POINTS_PER_TASK)
                summary = {
                    "value": values[boundaries],
                    "n": np.diff(counts.cumsum()[boundaries], prepend=0),
                }
                yield pa.record_batch(
                    {"input": np.full(len(boundaries), feature_idx)} | summary
                )

    summary_df = blocks.mapInArrow(
        summarize_partition, "input long, value double, n long"
    )
    merged = summary_df.groupBy("input", "value").sum("n").toArrow().sort_by("value")
    feature_indices, values, counts = (column.to_numpy() for column in merged.columns)

    def compute_bin_edges(mask: np.ndarray) -> np.ndarray:
        boundaries = _quantile_boundaries(counts[mask], MAX_BINS)[:-1]
        return np.nextafter(
            (values[mask][boundaries] + values[mask][boundaries + 1]) / 2, np.inf
        )

    return [
        compute_bin_edges(feature_indices == feature_idx)
        for feature_idx in range(n_inputs)
    ]


def with_bins(blocks: DataFrame, thresholds: Sequence[np.ndarray]) -> DataFrame:
    """Bin `blocks`, adding the `cells` and `legend` of each partition's `FeatureBundles`.

    Threshold n is the exclusive upper bound of bin n.
    """

    def bin_block(block: Block) -> np.ndarray:
        edges_and_values = zip(thresholds, read_block_inputs(block, len(thresholds)))
        return np.array(
            [edges.searchsorted(values, "right") for edges, values in edges_and_values],
            np.uint8,
        )

    def bin_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (partition_blocks := list(iter_blocks(batches))):
            return
        bins = [bin_block(block) for block in partition_blocks]
        cells, legend = FeatureBundles.of(np.concatenate(bins, axis=1))
        cells_by_block = np.split(
            cells, np.cumsum([block_bins.shape[1] for block_bins in bins]), axis=1
        )
        for block, block_cells in zip(partition_blocks, cells_by_block):
            row = {
                **block,
                "cells": serialize_array(block_cells),
                "legend": serialize_array(legend),
            }
            yield pa.RecordBatch.from_pylist([row])

    return blocks.select("place", "label", "inputs").mapInArrow(bin_partition, _BINNED)


def leaves_by_bins(
    candidates: Sequence[Candidate], thresholds: Mapping[str, np.ndarray], block: Block
) -> np.ndarray:
    """Return leaf indices by candidate and row, for candidates grown on the block's bins."""
    bundles = FeatureBundles(unpack(block["cells"]), unpack(block["legend"]))
    feature_names = list(thresholds)
    get_bins = cache(bundles.bins)

    def is_below(feature: str, threshold: float) -> np.ndarray:
        return get_bins(feature_names.index(feature)) <= int(
            thresholds[feature].searchsorted(threshold)
        )

    row_sets = RowSets(bundles.cells.shape[1], is_below)
    return np.stack([row_sets.walk(candidate)[1] for candidate in candidates])


def max_candidate_splits(settings: BoostingSettings) -> float:
    """Return a candidate's best-first split limit, before depth and row count constraints."""
    return _SPLITS_PER_LEAF * (settings.max_leaves or math.inf)


def grow_candidates(
    blocks: DataFrame,
    extent: BlockStats,
    margin: Callable[[Block], np.ndarray],
    thresholds: Mapping[str, np.ndarray],
    settings: BoostingSettings,
    n_candidates: int,
    seed: int,
) -> list[Candidate]:
    """Grow candidates from `with_bins` blocks in one pass per level, each on its own row sample."""
    widths = [len(edges) + 1 for edges in thresholds.values()]
    builders = [
        _TreeBuilder(widths, settings, [seed, candidate_id])
        for candidate_id in range(n_candidates)
    ]
    histogram_fn = partial(
        _compute_histograms,
        margin=margin,
        widths=widths,
        share=settings.row_share,
        seed=seed,
    )

    def grow_group(candidate_ids: range, max_nodes: float = math.inf) -> None:
        while pending_paths := {
            i: builders[i].wanted for i in candidate_ids if builders[i].wanted
        }:
            if sum(map(len, pending_paths.values())) > max_nodes:
                return
            byte_sizes = [
                _BYTES_PER_BIN * sum(widths) * len(paths)
                for paths in pending_paths.values()
            ]
            for candidate_id, histograms in sum_over_partitions(
                blocks, extent, partial(histogram_fn, wanted=pending_paths), byte_sizes
            ):
                builders[candidate_id].split(histograms)

    grow_group(range(n_candidates), math.inf if settings.max_leaves else _MANY_NODES)
    if any(builder.wanted for builder in builders):
        groups = (range(offset, n_candidates, _GROUPS) for offset in range(_GROUPS))
        map_concurrently(blocks.sparkSession, grow_group, groups)
    return [builder.candidate(list(thresholds.items())) for builder in builders]


class _TreeBuilder:
    """Level-wise candidate builder. `wanted` lists the nodes whose histograms it needs next."""

    def __init__(
        self, widths: Sequence[int], settings: BoostingSettings, seed: list[int]
    ) -> None:
        self.wanted: list[Path] = [()]
        self._widths = widths
        self._settings = settings
        self._random = np.random.default_rng(seed)
        self._input_of_bin = np.repeat(np.arange(len(widths)), widths)
        self._first_of_bin = np.repeat(np.cumsum(widths) - widths, widths)
        self._siblings: list[Path] = []
        self._parents: np.ndarray | None = None
        self._splits: dict[Path, tuple[int, int]] = {}
        # In best-first order, a split's priority is the minimum gain along its path from the root.
        self._least_gains: dict[Path, float] = {}
        self._needed = 0.0

    def split(self, histograms: np.ndarray) -> None:
        """Add a level. `histograms` holds counts, residuals and weights by `wanted` node and bin."""
        paths = self.wanted + self._siblings
        if self._siblings:
            histograms = np.concatenate(
                [histograms, self._parents - histograms], axis=1
            )
        best_splits = list(self._best_splits(histograms))
        for node, split, gain, _ in best_splits:
            path = paths[node]
            self._least_gains[path] = min(gain, self._least_gains.get(path[:-1], gain))
            self._splits[path] = split
        self.wanted, self._siblings, parents, self._needed = (
            [],
            [],
            [],
            self._gain_needed(),
        )
        for node, split, _, yes_is_smaller in best_splits:
            path = paths[node]
            if (
                len(path) + 1 < self._settings.max_depth
                and self._least_gains[path] >= self._needed
            ):
                self.wanted.append((*path, (*split, yes_is_smaller)))
                self._siblings.append((*path, (*split, not yes_is_smaller)))
                parents.append(node)
        self._parents = histograms[:, parents]

    def candidate(
        self,
        thresholds: Sequence[tuple[str, np.ndarray]],
        path: Path = (),
        first_leaf: int = 0,
    ) -> Candidate:
        if self._least_gains.get(path, -math.inf) < self._needed:
            return Candidate(first_leaf, first_leaf + 1)
        feature_idx, last_bin = self._splits[path]
        yes_child = self.candidate(
            thresholds, (*path, (feature_idx, last_bin, True)), first_leaf
        )
        no_child = self.candidate(
            thresholds, (*path, (feature_idx, last_bin, False)), yes_child.end
        )
        feature, edges = thresholds[feature_idx]
        return Candidate(
            first_leaf,
            no_child.end,
            feature,
            float(edges[last_bin]),
            yes_child,
            no_child,
        )

    def _gain_needed(self) -> float:
        max_splits = max_candidate_splits(self._settings)
        gains = self._least_gains.values()
        return sorted(gains)[-max_splits] if len(gains) > max_splits else 0.0

    def _best_splits(self, histograms: np.ndarray) -> Iterator[tuple]:
        """Return (node, best split, gain, yes_is_smaller) for each node with a positive gain."""
        settings = self._settings
        n_nodes = histograms.shape[1]
        n_inputs = len(self._widths)
        yes_stats = np.empty_like(histograms)
        for start, end in pairwise(accumulate(self._widths, initial=0)):
            histograms[:, :, start:end].cumsum(axis=2, out=yes_stats[:, :, start:end])
        totals = histograms[:, :, : self._widths[0]].sum(axis=2, keepdims=True)
        no_stats = totals - yes_stats
        random_ranks = self._random.random((n_nodes, n_inputs)).argsort(axis=1)
        is_sampled = random_ranks < math.ceil(settings.feature_share * n_inputs)
        is_valid = is_sampled.take(self._input_of_bin, axis=1)
        min_weight = max(settings.min_leaf_weight * settings.row_share, math.ulp(0))
        for counts, _, weights in (yes_stats, no_stats):
            is_valid &= (counts >= settings.min_leaf_rows) & (weights >= min_weight)
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = (
                yes_stats[1] ** 2 / yes_stats[2]
                + no_stats[1] ** 2 / no_stats[2]
                - totals[1] ** 2 / totals[2]
            )
        gains = np.where(is_valid, gains, 0.0)
        nodes = np.flatnonzero(gains.max(axis=1) > 0)
        best_bins = gains.argmax(axis=1)[nodes]
        splits = zip(
            self._input_of_bin[best_bins].tolist(),
            (best_bins - self._first_of_bin[best_bins]).tolist(),
        )
        yes_is_smaller = yes_stats[0, nodes, best_bins] <= no_stats[0, nodes, best_bins]
        return zip(
            nodes.tolist(),
            splits,
            gains[nodes, best_bins].tolist(),
            yes_is_smaller.tolist(),
        )


def _compute_histograms(
    blocks: Sequence[Block],
    wanted: Mapping[int, Sequence[Path]],
    margin: Callable[[Block], np.ndarray],
    widths: Sequence[int],
    share: float,
    seed: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield histograms of each candidate's `wanted` nodes over its row sample of one partition.

    Single precision is sufficient for ranking splits and represents per-partition counts exactly.
    """
    arrays = concat_block_arrays(
        blocks, lambda b: [unpack(b["label"]), margin(b), unpack(b["cells"])]
    )
    labels, margins, cells = arrays
    p = 0.5 + 0.5 * np.tanh(margins / 2)
    # Pack each row's residual and weight into a complex number to gather and sum both in one step.
    row_stats = np.empty(len(p), complex)
    row_stats.real, row_stats.imag = labels - p, np.maximum(p * (1 - p), MIN_WEIGHT)
    bundles = FeatureBundles(cells, unpack(blocks[0]["legend"]))
    get_bins = cache(bundles.bins)
    build_histograms = bundles.counter(row_stats, widths)
    row_sets = RowSets(
        len(p), lambda feature_idx, last_bin: get_bins(feature_idx) <= last_bin
    )

    def get_sample(candidate_id: int) -> np.ndarray:
        return _sample_rows([seed, candidate_id, 1 + part_of(blocks[0])], len(p), share)

    if all(paths == [()] for paths in wanted.values()):
        for candidate_ids in batched(wanted, _JOINT_ROOTS):
            membership = row_sets.numbered(
                (1 << bit, get_sample(candidate_id))
                for bit, candidate_id in enumerate(candidate_ids)
            )
            joint_histograms = build_histograms(
                membership, (1 << len(candidate_ids)) - 1
            )
            for bit, candidate_id in enumerate(candidate_ids):
                in_sample = (np.arange(1, 1 << len(candidate_ids)) >> bit) & 1 == 1
                yield candidate_id, np.float32(
                    joint_histograms[:, in_sample].sum(axis=1, keepdims=True)
                )
        return
    for candidate_id, paths in wanted.items():
        node_ids = row_sets.numbered(
            _iter_rows_by_path(row_sets, get_sample(candidate_id), paths)
        )
        yield candidate_id, np.float32(build_histograms(node_ids, len(paths)))


def _sample_rows(seed: list[int], n_rows: int, share: float) -> np.ndarray:
    """Return a bitset of rows sampled with probability `share`, using 24 random bits per row."""
    random_values = (
        np.random.PCG64(seed).random_raw((n_rows + 1) // 2).view(np.uint32)[:n_rows]
    )
    return np.packbits(random_values <= (math.ceil(np.float32(share) * 2**24) << 8) - 1)


def _iter_rows_by_path(
    row_sets: RowSets, sampled_rows: np.ndarray, paths: Sequence[Path]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each path's 1-based index and the bitset of `sampled_rows` that reach its node."""
    stack, previous_path = [sampled_rows], ()
    for path, node_id in sorted(
        (path, node_id) for node_id, path in enumerate(paths, start=1)
    ):
        while path[: len(stack) - 1] != previous_path[: len(stack) - 1]:
            stack.pop()
        for feature_idx, last_bin, is_yes in path[len(stack) - 1 :]:
            yes_rows = stack[-1] & row_sets.going_yes(feature_idx, last_bin)
            stack.append(yes_rows if is_yes else stack[-1] ^ yes_rows)
        previous_path = path
        yield node_id, stack[-1]


def _quantile_boundaries(counts: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return the last index of each of up to `n_buckets` buckets with roughly equal total counts."""
    if len(counts) <= n_buckets:
        return np.arange(len(counts))
    cumulative = counts.cumsum()
    return np.unique(
        cumulative.searchsorted(
            np.arange(1, n_buckets + 1) * cumulative[-1] / n_buckets
        )
    )
