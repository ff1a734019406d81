"""Resumable training of gradient-boosted trees with log loss.

Each row is stored with its margin, the log-odds predicted by the current ensemble. Candidate trees
are fitted to the residuals, using Spark ML or, for large datasets, histograms. An aggregation then
evaluates each candidate's splits and leaves.
"""

import math
import threading
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from typing import NamedTuple, Self

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkcast.errors import InputError
from rinkcast.frames import (
    RollingCheckpoint,
    cached,
    checkpoint_dataframe,
    compute_fingerprint,
)
from rinkcast.functions.probability import sigmoid
from rinkcast.models.blocks import (
    Block,
    BlockStats,
    blocks_to_rows,
    rows_to_blocks,
    margin_after,
    margin_by,
    sum_over_partitions,
    with_arrays,
)
from rinkcast.models.encoding import Encoding
from rinkcast.models.histograms import (
    find_thresholds,
    grow_candidates,
    leaves_by_bins,
    max_candidate_splits,
    with_bins,
)
from rinkcast.models.outcome_counts import OutcomeCounts
from rinkcast.models.tree_choice import (
    MIN_WEIGHT,
    BoostingSettings,
    Candidate,
    candidates_of,
    choose_tree,
    leaves_of,
    measure_rounds,
)
from rinkcast.models.tree_kernels import Node
from rinkcast.models.trees import TreeEnsemble
from rinkcast.schemas import STATE_KEY_COLUMNS
from rinkcast.session import map_concurrently

# Training runs many short Spark jobs, so partitions must be neither too small nor too large.
_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 1_000_000
_USUAL_TASKS = 12

# Datasets of at least this size are binned once. Tasks send full histograms, so they get more rows.
_MIN_BINNED_ROWS = 120_000
_MIN_BINNED_ROWS_PER_TASK = 100_000

# Cap the batch size: every candidate is sent to every task and widens the checkpointed rows.
_MAX_CANDIDATES = 50
_MAX_CANDIDATE_LEAVES = 1 << 15

# Cumulative learning rate after which training stabilizes and margin updates get smaller.
_SETTLED = 5

# Every pass replays the rounds since the last checkpoint from the stored leaf indices. Beyond this
# many rounds, checkpointing the margins again is cheaper.
_REPLAYED_ROUNDS = 10

# Row count, residual sum and weight sum, in double precision.
_BYTES_PER_LEAF = 24

# Default settings for the depth-wise and leaf-wise model families.
FAMILIES = {
    "boosted_depth": BoostingSettings(),
    "boosted_leaves": BoostingSettings(
        max_depth=7,
        max_leaves=31,
        min_leaf_rows=20,
        min_leaf_weight=0.001,
        l2_penalty=0.0,
    ),
}


class BinnedRows(NamedTuple):
    """Bin thresholds for each feature and the checkpointed output of `with_bins`."""

    thresholds: dict[str, np.ndarray]
    blocks: DataFrame


@dataclass(frozen=True)
class TrainingMatrix:
    """Labelled feature vectors, checkpointed for reuse across training runs."""

    vectors: DataFrame
    encoding: Encoding
    counts: OutcomeCounts
    n_tasks: int
    _binning: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )

    @classmethod
    def of(cls, rows: DataFrame, encoding: Encoding, keep: Sequence[str] = ()) -> Self:
        """Build a matrix from `rows`, retaining the `keep` columns for filtering with `where`.

        Partitioning and row order depend only on the data, so seeded sampling is reproducible on
        any cluster.
        """
        counts = OutcomeCounts.of(rows)
        n_tasks = _get_task_count(counts)
        partitioned_df = encoding.assemble(rows, *STATE_KEY_COLUMNS, *keep).repartition(
            n_tasks, *STATE_KEY_COLUMNS
        )
        vectors_df = partitioned_df.sortWithinPartitions(*STATE_KEY_COLUMNS).drop(
            *STATE_KEY_COLUMNS
        )
        # Use dense vectors: trees read one feature at a time, and sparse lookups need a search.
        dense_df = vectors_df.withColumn(
            "features", array_to_vector(vector_to_array("features"))
        )
        return cls(checkpoint_dataframe(dense_df), encoding, counts, n_tasks)

    @classmethod
    def pair(
        cls, train_df: DataFrame, validation_df: DataFrame, encoding: Encoding
    ) -> list[Self]:
        """Build the training and validation matrices with a shared encoding."""
        return map_concurrently(
            train_df.sparkSession,
            lambda df: cls.of(df, encoding),
            (train_df, validation_df),
        )

    @property
    def extent(self) -> BlockStats:
        return BlockStats(self.counts.rows, self.n_tasks)

    def where(self, condition: Column) -> Self:
        """Return a filtered matrix without shuffling or checkpointing again."""
        filtered_df = self.vectors.where(condition)
        return replace(self, vectors=filtered_df, counts=OutcomeCounts.of(filtered_df))

    def fingerprint(self) -> str:
        """Return a string that identifies this matrix by its feature names and data."""
        content_df = self.vectors.select(
            "label", vector_to_array("features").alias("numbers")
        )
        return f"{', '.join(self.encoding.inputs)} in {compute_fingerprint(content_df)}"

    def blocks(self, trees: Sequence[Node]) -> DataFrame:
        """Pack the rows into blocks, with the `margin` predicted by `trees`."""
        margin_fn = partial(margin_by, list(trees), self.encoding.inputs)
        return rows_to_blocks(
            self.vectors, vector_to_array("features"), margin=margin_fn
        )

    def binned(self) -> BinnedRows:
        """Return the binned rows, checkpointed once and shared by all runs. Thread-safe."""
        with self._binning:
            return self._binned

    def with_margin(self, trees: Sequence[Node]) -> DataFrame:
        """Return each row's `label` and `features` with the `margin` predicted by `trees`."""
        model = TreeEnsemble(trees, self.encoding)
        return self.vectors.withColumn("margin", model.margin_of_vector("features"))

    def forecasts(self, trees: Sequence[Node]) -> DataFrame:
        """Return each row's `label` and the probability `p` predicted by `trees`."""
        return self.with_margin(trees).select(
            "label", sigmoid(F.col("margin")).alias("p")
        )

    @cached_property
    def _binned(self) -> BinnedRows:
        feature_names = self.encoding.inputs
        checkpoint = RollingCheckpoint()
        blocks = checkpoint.advance(
            rows_to_blocks(self.vectors, vector_to_array("features"))
        )
        thresholds = find_thresholds(blocks, len(feature_names))
        return BinnedRows(
            dict(zip(feature_names, thresholds)),
            checkpoint.advance(with_bins(blocks, thresholds)),
        )


class Booster:
    """Incremental trainer that adds one tree per boosting round to the initial trees in `start`.

    Growing trees takes one pass per level regardless of how many are grown at once, so candidates
    for several rounds are grown in a batch, each on its own sample of rows and features.

    The trees depend on the data and settings, but not on `n_trees` or on where training paused.
    To resume after a process failure, pass the trees already trained as `grown`.
    """

    def __init__(
        self,
        matrix: TrainingMatrix,
        settings: BoostingSettings,
        start: Sequence[Node] = (),
        grown: Sequence[Node] = (),
    ) -> None:
        if settings.out_of_range():
            raise InputError(f"out of range: {', '.join(settings.out_of_range())}")
        if not matrix.counts.rows:
            raise InputError("there are no rows to fit trees on")
        self.matrix = matrix
        self.settings = settings
        self.start = list(start)
        # Candidates are not persisted, so resume from the end of the last complete batch.
        n_restored = 0
        while n_restored + self._candidates_after(n_restored) <= len(grown):
            n_restored += self._candidates_after(n_restored)
        self.trees = list(grown[:n_restored])
        self._blocks = matrix.blocks([*start, *self.trees])
        self._store = RollingCheckpoint()
        self._thresholds: dict[str, np.ndarray] = {}
        self._unplaced: list[Candidate] = []
        self._unmeasured: list[Candidate] = []
        self._measured: deque[tuple[Candidate, np.ndarray]] = deque()
        # Margin updates for each round since the last checkpoint, indexed by candidate leaf.
        self._added: list[np.ndarray] = []

    def grow_to(self, n_trees: int) -> Self:
        """Train until `n_trees` boosting rounds are complete."""
        while len(self.trees) < n_trees:
            if not (self._measured or self._unmeasured or self._unplaced):
                self._grow_candidates()
            if not (self._measured or self._unmeasured):
                self._place_rows()
            if not self._measured:
                self._measure_candidates()
            tree, margin_updates = choose_tree(*self._measured.popleft(), self.settings)
            self.trees.append(tree)
            self._added.append(np.array(margin_updates))
        return self

    def ensemble(self, n_trees: int | None = None) -> TreeEnsemble:
        """Return the initial trees plus those of the first `n_trees` rounds (all by default)."""
        return TreeEnsemble([*self.start, *self.trees[:n_trees]], self.matrix.encoding)

    def margins(self) -> DataFrame:
        """Return each row's `label`, `features` and `margin`. Valid only until training resumes."""
        blocks = self._blocks
        if self._thresholds:
            blocks = blocks.join(
                self.matrix.binned().blocks.select("place", "inputs"), "place"
            )
        return blocks_to_rows(blocks, len(self.matrix.encoding.inputs), self._margin())

    def release(self) -> None:
        """Delete the checkpointed margins. The trees remain, but training cannot continue."""
        self._store.release()

    def _candidates_after(self, n_rounds: int) -> int:
        """Return the candidate batch size to use after `n_rounds` rounds."""
        settings = self.settings
        n_rows = self.matrix.counts.rows
        target_size = settings.refresh_after * max(
            1 / settings.learning_rate, n_rounds / _SETTLED
        )
        max_leaves = min(
            2**settings.max_depth, math.ceil(n_rows / settings.min_leaf_rows)
        )
        if _should_bin(self.matrix.counts):
            max_leaves = min(max_leaves, max_candidate_splits(settings) + 1)
        return max(
            1,
            min(
                round(target_size), _MAX_CANDIDATES, _MAX_CANDIDATE_LEAVES // max_leaves
            ),
        )

    def _grow_candidates(self) -> None:
        n_rounds = len(self.trees)
        rng = np.random.default_rng(
            [self.settings.seed % 2**64, len(self.start) + n_rounds]
        )
        grow_fn = (
            self._from_histograms
            if _should_bin(self.matrix.counts)
            else self._from_forest
        )
        self._unplaced = grow_fn(
            self._candidates_after(n_rounds), int(rng.integers(2**31))
        )

    def _place_rows(self) -> None:
        """Checkpoint each row's current margin and its leaf indices for the next few passes."""
        rounds_per_pass = self.settings.rounds_per_pass
        n_candidates = rounds_per_pass * math.ceil(_REPLAYED_ROUNDS / rounds_per_pass)
        candidates, self._unplaced = (
            self._unplaced[:n_candidates],
            self._unplaced[n_candidates:],
        )
        if self._thresholds:
            leaves_fn = partial(leaves_by_bins, candidates, self._thresholds)
        else:
            leaves_fn = partial(leaves_of, candidates, self.matrix.encoding.inputs)
        self._keep(with_arrays(self._blocks, margin=self._margin(), leaves=leaves_fn))
        self._unmeasured = list(candidates)

    def _keep(self, blocks: DataFrame) -> None:
        """Checkpoint `blocks`, whose margins must include all completed rounds."""
        self._blocks, self._added = self._store.advance(blocks), []

    def _from_histograms(self, n_candidates: int, seed: int) -> list[Candidate]:
        """Grow candidates from histograms. The first call replaces feature values with bins."""
        matrix = self.matrix
        if not self._thresholds:
            thresholds, blocks = matrix.binned()
            margin_fn = partial(
                margin_by, [*self.start, *self.trees], matrix.encoding.inputs
            )
            self._keep(with_arrays(blocks, margin=margin_fn).drop("inputs"))
            self._thresholds = thresholds
        elif len(self._added) > _REPLAYED_ROUNDS:
            self._keep(with_arrays(self._blocks, margin=self._margin()).drop("leaves"))
        block_args = (self._blocks, matrix.extent, self._margin())
        return grow_candidates(
            *block_args, self._thresholds, self.settings, n_candidates, seed
        )

    def _from_forest(self, n_candidates: int, seed: int) -> list[Candidate]:
        """Grow candidates with a Spark ML random forest.

        Weighted least squares on residual / weight ranks splits the same way as Newton's method.
        """
        settings = self.settings
        p = sigmoid(F.col("margin"))
        weight = F.greatest(p * (1 - p), F.lit(MIN_WEIGHT))
        target_cols = {"weight": weight, "step": (F.col("label") - p) / weight}
        # Row weights are at most 0.25, so a leaf needs at least this fraction of the total weight.
        min_weight_fraction = (
            4 * settings.min_leaf_weight * settings.row_share / self.matrix.counts.rows
        )
        forest = RandomForestRegressor(
            labelCol="step",
            weightCol="weight",
            numTrees=n_candidates,
            maxDepth=settings.max_depth,
            bootstrap=False,
            subsamplingRate=settings.row_share,
            featureSubsetStrategy=str(float(settings.feature_share)),
            minInstancesPerNode=settings.min_leaf_rows,
            minWeightFractionPerNode=min(min_weight_fraction, 0.25),
            seed=seed,
        )
        with cached(self.margins()) as margins_df:
            debug_string = forest.fit(margins_df.withColumns(target_cols)).toDebugString
        return candidates_of(debug_string, self.matrix.encoding.inputs)

    def _measure_candidates(self) -> None:
        """Aggregate leaf statistics for the next rounds in a single pass over the data."""
        candidates = self._unmeasured[: self.settings.rounds_per_pass]
        del self._unmeasured[: len(candidates)]
        leaf_stats_fn = partial(
            measure_rounds,
            added=list(self._added),
            candidates=candidates,
            settings=self.settings,
            all_rows=self.matrix.counts.rows,
        )
        blocks = self._blocks.selectExpr("place", "label", "margin", "leaves")
        byte_sizes = [_BYTES_PER_LEAF * candidate.end for candidate in candidates]
        for candidate_idx, leaf_stats in sum_over_partitions(
            blocks, self.matrix.extent, leaf_stats_fn, byte_sizes
        ):
            self._measured.append((candidates[candidate_idx], leaf_stats))

    def _margin(self) -> Callable[[Block], np.ndarray]:
        """Return a function that computes the current margins of a checkpointed block."""
        return partial(margin_after, list(self._added))


def fit_ensemble(rows: DataFrame, settings: BoostingSettings) -> TreeEnsemble:
    """Train a boosted tree ensemble on labelled rows, using all model inputs."""
    booster = Booster(TrainingMatrix.of(rows, Encoding.fit(rows)), settings)
    return booster.grow_to(settings.n_trees).ensemble()


def _should_bin(counts: OutcomeCounts) -> bool:
    return counts.rows >= _MIN_BINNED_ROWS


def _get_task_count(counts: OutcomeCounts) -> int:
    min_rows_per_task = (
        _MIN_BINNED_ROWS_PER_TASK if _should_bin(counts) else _MIN_ROWS_PER_TASK
    )
    preferred_tasks = min(_USUAL_TASKS, counts.rows // min_rows_per_task)
    return max(1, preferred_tasks, math.ceil(counts.rows / _MAX_ROWS_PER_TASK))
