"""Pack labelled rows into blocks for iterative training that makes hundreds of passes.

A block is one Spark row whose columns are serialized NumPy arrays covering on the order of ten
thousand rows: `label`, compressed `inputs`, `margin` and any other training state. This avoids
per-row conversion on each pass. The `place` column identifies a block by its source partition ID
and its index within that partition.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.taskcontext import TaskContext

from rinkcast.models.tree_kernels import Node, iter_leaf_values

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Block = Mapping[str, bytes]

_BATCHES_PER_BLOCK = 8

# Up to this total size, collecting partial sums is cheaper than a shuffle and an extra stage.
_MAX_COLLECTED_BYTES = 16 << 20

# Approximate costs of starting a Python task and of reading a row, measured in tree visits
# (evaluating one tree on one row).
_VISITS_PER_TASK = 4_000_000
_VISITS_PER_READ = 4

_PARTIAL_SUMS = "key long, part long, cell binary"

_HEADER_BYTES = 64


class BlockStats(NamedTuple):
    """Row and partition counts for a set of blocks."""

    n_rows: int
    n_parts: int

    def tasks_for(self, n_trees: int, n_bytes: int) -> int:
        """Choose a task count for evaluating `n_trees` on every row and sending `n_bytes`."""
        cost = self.n_rows * (n_trees + _VISITS_PER_READ) + n_bytes
        partitions_per_task = math.ceil(
            self.n_parts / max(2, math.ceil(cost / _VISITS_PER_TASK))
        )
        return math.ceil(self.n_parts / partitions_per_task)


def rows_to_blocks(
    rows: DataFrame, inputs: Column, **array_fns: Callable[[Block], np.ndarray]
) -> DataFrame:
    """Pack each row's `label` and `inputs` array into blocks, preserving partitioning and order.

    `array_fns` compute additional columns from these two.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, batch_group in enumerate(
            batched(filter(len, batches), _BATCHES_PER_BLOCK)
        ):
            block_id = serialize_array(
                np.array([TaskContext.get().partitionId(), block_index])
            )
            labels, feature_lists = pa.concat_batches(list(batch_group)).columns
            feature_matrix = (
                feature_lists.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(labels), -1)
            )
            label_bytes = serialize_array(labels.to_numpy().astype(np.uint8))
            compressed = pa.compress(feature_matrix.T.tobytes(), "zstd", asbytes=True)
            yield _extend_block(
                {"place": block_id, "label": label_bytes, "inputs": compressed},
                array_fns,
            )

    selected_df = rows.select("label", inputs.alias("inputs"))
    return selected_df.mapInArrow(
        pack_batches, _block_schema("place", "label", "inputs", *array_fns)
    )


def with_arrays(
    blocks: DataFrame, **array_fns: Callable[[Block], np.ndarray]
) -> DataFrame:
    """Add or replace columns in `blocks`, computing each from the original block."""

    def extend_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_extend_block(block, array_fns) for block in iter_blocks(batches))

    return blocks.mapInArrow(extend_blocks, _block_schema(*blocks.columns, *array_fns))


def blocks_to_rows(
    blocks: DataFrame, n_inputs: int, margin: Callable[[Block], np.ndarray]
) -> DataFrame:
    """Unpack `blocks` into rows with a `label`, a `features` vector and a `margin`."""

    def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            labels = unpack(block["label"]).astype(np.int32)
            offsets = np.arange(len(labels) + 1, dtype=np.int32) * n_inputs
            feature_lists = pa.ListArray.from_arrays(
                offsets, read_block_inputs(block, n_inputs).T.ravel()
            )
            yield pa.record_batch(
                {"label": labels, "features": feature_lists, "margin": margin(block)}
            )

    rows = blocks.mapInArrow(
        unpack_blocks, "label int, features array<double>, margin double"
    )
    return rows.withColumn("features", array_to_vector("features"))


def sum_over_partitions(
    blocks: DataFrame,
    stats: BlockStats,
    partition_fn: Callable[[Sequence[Block]], Iterable[tuple[int, np.ndarray]]],
    array_sizes: Sequence[int],
) -> Iterator[tuple[int, np.ndarray]]:
    """Sum the arrays from `partition_fn` across partitions, yielding totals in ascending key order.

    `array_sizes` gives each array's size in bytes. Cheap passes coalesce several partitions into
    one task. Partitions are still processed individually and summed in order, so the totals do not
    depend on task assignment.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for partition_id, partition_blocks in groupby(iter_blocks(batches), part_of):
            for key, array in partition_fn(list(partition_blocks)):
                yield pa.record_batch(
                    {
                        "key": [key],
                        "part": [partition_id],
                        "cell": [serialize_array(array)],
                    }
                )

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        sort_indices = partial_sums["part"].to_numpy().argsort()
        cell = serialize_array(
            _sum_arrays(partial_sums["cell"][i].as_buffer() for i in sort_indices)
        )
        return pa.table({"key": partial_sums["key"][:1], "part": [0], "cell": [cell]})

    n_bytes = stats.n_parts * sum(array_sizes)
    sums_df = blocks.coalesce(stats.tasks_for(len(array_sizes), n_bytes)).mapInArrow(
        compute_partial_sums, _PARTIAL_SUMS
    )
    if n_bytes > _MAX_COLLECTED_BYTES:
        sums_df = sums_df.groupBy("key").applyInArrow(merge_partial_sums, _PARTIAL_SUMS)
    for key, group in groupby(sorted(sums_df.collect()), itemgetter(0)):
        yield key, _sum_arrays(cell for _, _, cell in group)


def part_of(block: Block) -> int:
    return int(unpack(block["place"])[0])


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def concat_block_arrays(
    blocks: Iterable[Block], get_arrays: Callable[[Block], Sequence[np.ndarray]]
) -> list[np.ndarray]:
    """Concatenate each array from `get_arrays` across blocks. Return [] if there are no blocks."""
    return [np.concatenate(arrays, axis=-1) for arrays in zip(*map(get_arrays, blocks))]


def serialize_array(array: np.ndarray) -> bytes:
    """Serialize an array as a text header (dtype and shape) followed by its raw data."""
    header = " ".join(map(str, (array.dtype.str, *array.shape)))
    return header.encode().ljust(_HEADER_BYTES) + np.ascontiguousarray(array).data


def unpack(cell: bytes) -> np.ndarray:
    """Deserialize an array as a zero-copy view of `cell`. Copy the result before modifying it."""
    dtype, *shape = bytes(cell[:_HEADER_BYTES]).decode().split()
    return np.frombuffer(cell, dtype, offset=_HEADER_BYTES).reshape(
        [int(dim) for dim in shape]
    )


def read_block_inputs(block: Block, n_inputs: int) -> np.ndarray:
    """Decompress the block's inputs into an array of shape (n_inputs, n_rows)."""
    n_bytes = 8 * n_inputs * len(unpack(block["label"]))
    return np.frombuffer(pa.decompress(block["inputs"], n_bytes, "zstd")).reshape(
        n_inputs, -1
    )


def margin_by(trees: Sequence[Node], inputs: Sequence[str], block: Block) -> np.ndarray:
    """Return each row's sum of leaf values across `trees`."""
    feature_matrix = read_block_inputs(block, len(inputs))
    features_by_name = dict(zip(inputs, feature_matrix))
    n_rows = feature_matrix.shape[1]
    return sum(iter_leaf_values(trees, features_by_name, n_rows), np.zeros(n_rows))


def compute_margin(
    trees: Sequence[Node], inputs: Sequence[str], block: Block
) -> np.ndarray:
    """Return the stored `margin` plus the contribution of the additional `trees`."""
    return unpack(block["margin"]) + margin_by(trees, inputs, block)


def margin_after(added: Sequence[np.ndarray], block: Block) -> np.ndarray:
    """Return the stored `margin` plus each later round's values in `added`, indexed by `leaves`."""
    margin = unpack(block["margin"]).copy()
    for leaf_values, leaf_indices in zip(
        added, unpack(block["leaves"]) if added else ()
    ):
        margin += leaf_values.take(leaf_indices)
    return margin


def _extend_block(
    block: Block, array_fns: Mapping[str, Callable[[Block], np.ndarray]]
) -> pa.RecordBatch:
    cells = {
        **block,
        **{name: serialize_array(fn(block)) for name, fn in array_fns.items()},
    }
    return pa.record_batch({name: [cell] for name, cell in cells.items()})


def _sum_arrays(cells: Iterable[bytes]) -> np.ndarray:
    arrays = map(unpack, cells)
    total = next(arrays).astype(float)
    for array in arrays:
        total += array
    return total


def _block_schema(*names: str) -> str:
    return ", ".join(f"{name} binary" for name in dict.fromkeys(names))
