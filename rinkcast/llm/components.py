"""Connected components of a graph given as an edge list of 64-bit node ids."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkcast.frames import checkpoint_dataframe
from rinkcast.joins import broadcast_if_few

EDGES_PER_TASK = 500_000

# Multiplying by a power of this odd number is an invertible hash of 64-bit values.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def build_spanning_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to one edge from each node to its component's smallest node."""
    star_edges = _find_component_roots(edges)
    return star_edges[:, star_edges[0] != star_edges[1]]


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the component `root` of each `node` that an edge (`a`, `b`) connects to another node.

    In every round, each task takes about `edges_per_task` edges and proposes a root for each of its
    nodes: the smallest reachable node in that round's pseudo-random order. Each node merges into
    its smallest candidate. As in randomised contraction (Bögeholz, Brand and Todor, 2020), the
    graph shrinks by a constant factor regardless of its shape, and no task needs all of a node's
    edges.
    """
    edges = _deduplicate_edges(edges)
    roots_by_round: list[DataFrame] = []
    while n_edges := edges.count():
        contract = partial(
            _contract_edges, round_no=len(roots_by_round) + 1, at_once=edges_per_task
        )
        coalesced = edges.coalesce(math.ceil(n_edges / edges_per_task))
        candidates = coalesced.mapInArrow(
            contract, "node long, root long, place long"
        ).groupBy("node")
        roots = broadcast_if_few(
            candidates.agg(F.min_by("root", "place").alias("root"))
        )
        roots_by_round.append(roots)
        with_roots = edges.join(roots.toDF("a", "root_a"), "a").join(
            roots.toDF("b", "root_b"), "b"
        )
        edges = _deduplicate_edges(with_roots.selectExpr("root_a AS a", "root_b AS b"))

    components = roots_by_round.pop() if roots_by_round else edges.toDF("node", "root")
    for previous_roots in reversed(roots_by_round):
        resolved = previous_roots.join(components.toDF("root", "final"), "root", "left")
        components = broadcast_if_few(
            resolved.selectExpr("node", "coalesce(final, root) AS root")
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return checkpoint_dataframe(canonical_edges.where("a <> b").distinct())


def _find_component_roots(edges: np.ndarray) -> np.ndarray:
    """Return the nodes of a (2, n) edge array (row 0) and their smallest reachable nodes (row 1)."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[roots]])


def _contract_edges(
    batches: Iterator[pa.RecordBatch], round_no: int, at_once: int
) -> Iterator[pa.RecordBatch]:
    multiplier, inverse = (
        np.uint64(pow(_HASH_MULTIPLIER, power, 2**64))
        for power in (round_no, -round_no)
    )
    for edges in _buffer_edges(batches, at_once):
        hashed_pairs = _find_component_roots(
            (edges.view(np.uint64) * multiplier).view(np.int64)
        )
        nodes, roots = (hashed_pairs.view(np.uint64) * inverse).view(np.int64)
        yield pa.record_batch({"node": nodes, "root": roots, "place": hashed_pairs[1]})


def _buffer_edges(
    batches: Iterator[pa.RecordBatch], at_once: int
) -> Iterator[np.ndarray]:
    edges = np.empty((2, 0), np.int64)
    for batch in batches:
        edges = np.hstack(
            [edges, np.stack([column.to_numpy() for column in batch.columns])]
        )
        while edges.shape[1] > at_once:
            yield edges[:, :at_once]
            edges = edges[:, at_once:]
    yield edges
