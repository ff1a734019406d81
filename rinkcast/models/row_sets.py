"""Row bitsets for applying tree splits within a task without gathering row data."""

import sys
from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import lru_cache

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Exceeds the number of bin boundaries across all features, which fitted trees reuse as thresholds.
_MAX_CACHED_CONDITIONS = 1024


class RowSets:
    """Routes `n_rows` rows through trees, using `split_mask(feature, threshold)` as the yes mask."""

    def __init__(
        self, n_rows: int, split_mask: Callable[[Hashable, float], np.ndarray]
    ) -> None:
        self.n_rows = n_rows
        self.all = np.packbits(np.ones(n_rows, bool))
        self.going_yes = lru_cache(_MAX_CACHED_CONDITIONS)(
            lambda *split: np.packbits(split_mask(*split))
        )

    def walk(self, tree: tuple) -> tuple[list, np.ndarray]:
        """Return the leaves of a tree or candidate (yes branch first) and each row's leaf index."""
        leaves = []

        def iter_xor_deltas() -> Iterator[tuple[int, np.ndarray]]:
            # Each row carries the index of its node's first leaf, which changes only on a no branch.
            stack = [(tree, self.all, 0)]
            while stack:
                (node, bitset, parent_first_leaf), first_leaf = stack.pop(), len(leaves)
                yield parent_first_leaf ^ first_leaf, bitset
                while node.feature is not None:
                    yes_bitset = bitset & self.going_yes(node.feature, node.threshold)
                    stack.append((node.no, bitset ^ yes_bitset, first_leaf))
                    node, bitset = node.yes, yes_bitset
                leaves.append(node)

        return leaves, self.numbered(iter_xor_deltas())

    def numbered(self, indexed_bitsets: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
        """Return, for each row, the XOR of the indices of the bitsets containing it (0 if none)."""
        bit_planes: list[np.ndarray] = []
        for index, bitset in indexed_bitsets:
            while index >> len(bit_planes):
                bit_planes.append(np.zeros_like(self.all))
            while index:
                highest_bit = index.bit_length() - 1
                bit_planes[highest_bit] ^= bitset
                index ^= 1 << highest_bit
        indices = np.zeros(self.n_rows, np.min_scalar_type((1 << len(bit_planes)) - 1))
        for bit_plane in reversed(bit_planes):
            indices += indices
            indices += np.unpackbits(bit_plane, count=self.n_rows)
        return indices
