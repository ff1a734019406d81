"""Feature bundling, which lets several binned features share one histogram aggregation.

Correlated features, such as those derived from the game clock, have few distinct bin combinations.
A bundle assigns a cell ID to each observed combination, which is lossless however the features are
related.
"""

import sys
from collections.abc import Callable, Sequence
from typing import NamedTuple, Self

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Cell IDs must fit in one byte.
_MAX_CELLS = 256


class FeatureBundles(NamedTuple):
    """Dictionary-encoded groups of binned features.

    `cells` has one array per bundle, holding each row's cell ID.
    `legend` has one array per feature: its bundle index, followed by its bin for each cell.
    """

    cells: np.ndarray
    legend: np.ndarray

    @classmethod
    def of(cls, bins: np.ndarray) -> Self:
        """Build bundles from bin indices of shape (n_features, n_rows).

        In descending order of bin count, each feature is added to the bundle whose cell count grows
        by the smallest factor, or starts a new bundle if none has capacity.
        """
        widths = bins.max(axis=1).astype(int) + 1
        legend = np.zeros((len(bins), 1 + _MAX_CELLS), int)
        cells: list[np.ndarray] = []
        for feature_idx in np.argsort(-widths, kind="stable"):
            feature_bins = bins[feature_idx]
            width = widths[feature_idx]
            candidates = []
            for bundle_idx, cell_ids in enumerate(cells):
                is_observed = (
                    np.bincount(cell_ids.astype(np.intp) * width + feature_bins) > 0
                )
                if is_observed.sum() <= _MAX_CELLS:
                    candidates.append(
                        (
                            is_observed.sum() / (int(cell_ids.max()) + 1),
                            bundle_idx,
                            is_observed,
                        )
                    )
            if candidates:
                _, bundle_idx, is_observed = min(candidates)
                cell_lookup = (is_observed.cumsum() - 1).astype(np.uint8)
                cells[bundle_idx] = cell_lookup.take(
                    cells[bundle_idx].astype(np.intp) * width + feature_bins
                )
            else:
                bundle_idx = len(cells)
                cells.append(feature_bins)
            legend[feature_idx, 0] = bundle_idx
        for entry, feature_bins in zip(legend, bins):
            entry[1:][cells[entry[0]]] = feature_bins
        return cls(np.array(cells), legend.astype(np.min_scalar_type(legend.max())))

    def bins(self, feature_idx: int) -> np.ndarray:
        """Decode each row's bin index for the given feature."""
        entry = self.legend[feature_idx]
        bin_lookup = entry[1:].astype(np.uint8).tobytes()
        return np.frombuffer(
            self.cells[entry[0]].tobytes().translate(bin_lookup), np.uint8
        )

    def counter(
        self, row_stats: np.ndarray, widths: Sequence[int]
    ) -> Callable[[np.ndarray, int], np.ndarray]:
        """Return a function that counts rows and sums the complex `row_stats` by node and bin.

        Real and imaginary parts are summed separately. The function takes each row's 1-based node
        ID (0 excludes the row) and the number of nodes.
        """
        bin_offsets, layouts = np.cumsum([0, *widths]), []
        for bundle_idx, cell_ids in enumerate(self.cells):
            feature_indices, n_cells = (
                np.flatnonzero(self.legend[:, 0] == bundle_idx),
                int(cell_ids.max()) + 1,
            )
            cell_to_bins = np.hstack(
                [
                    np.eye(widths[i])[self.legend[i, 1 : 1 + n_cells]]
                    for i in feature_indices
                ]
            )
            layouts.append((cell_ids, n_cells, cell_to_bins, feature_indices.tolist()))

        def build_histograms(node_ids: np.ndarray, n_nodes: int) -> np.ndarray:
            active_rows = (node_ids > 0).nonzero()[0]
            active_nodes = node_ids.take(active_rows).astype(np.intp) - 1
            active_stats = row_stats.take(active_rows)
            histograms = np.empty((3, n_nodes, bin_offsets[-1]))
            for cell_ids, n_cells, cell_to_bins, feature_indices in layouts:
                flat_indices = active_nodes * n_cells
                flat_indices += cell_ids.take(active_rows)
                sums = np.zeros(n_nodes * n_cells, complex)
                np.add.at(sums, flat_indices, active_stats)
                cell_stats = np.stack(
                    [
                        np.bincount(flat_indices, minlength=len(sums)),
                        sums.real,
                        sums.imag,
                    ]
                )
                bin_stats = (cell_stats.reshape(-1, n_cells) @ cell_to_bins).reshape(
                    3, n_nodes, -1
                )
                for i in feature_indices:
                    histograms[:, :, bin_offsets[i] : bin_offsets[i + 1]] = bin_stats[
                        :, :, : widths[i]
                    ]
                    bin_stats = bin_stats[:, :, widths[i] :]
            return histograms

        return build_histograms
