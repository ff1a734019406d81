"""Hamming distance similarity join on 64-bit fingerprints via anchor points (Afrati et al., 2012).

The anchors are the codewords of the length-31 Hamming code, a perfect code with covering radius 1:
every 31-bit value is within one bit of exactly one anchor, its home anchor. If two values differ in
at most t bits, each is therefore within 1 + t bits of the other's home anchor. Each fingerprint is
indexed under its home anchor (the build side, or "resident" in column names) and probes the anchors
within 1 + t bits (the probe side, or "visitor"). Candidate pairs are compared on all 64 bits.

A single code over all 64 bits would need over 100,000 probes per fingerprint at distance 4.
Instead, the threshold is split across two 31-bit blocks: a pair within distance 4 differs in at
most 2 bits of the first block or at most 1 bit of the second. This gives 2**27 anchors and no false
negatives. A pair only needs to be compared at the larger of its two home anchors, so each
fingerprint needs about 87 probes.
"""

import operator
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkcast.errors import InputError
from rinkcast.frames import from_records
from rinkcast.joins import broadcast_if_few
from rinkcast.llm.batches import chunk_bounds
from rinkcast.llm.components import build_spanning_edges

BLOCK_BITS = 31
COVERING_RADIUS = 1
MAX_DISTANCE = 7

# Approximate (build rows, probe rows) per tile when splitting a skewed anchor.
TILE_SHAPE = (1024, 131_072)

_CROWD_SAMPLING = 64
_COMPARISONS_AT_ONCE = 1 << 19
_LINKS_HELD = 1 << 18


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, tile_shape: tuple[int, int] = TILE_SHAPE
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as pairs within `max_distance`.

    `fingerprints` must be distinct and cheap to read twice. Each task reduces its pairs to a
    spanning forest, so the edge count of a dense cluster is proportional to its size.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise InputError(f"the bit distance must be from 0 to {MAX_DISTANCE}")
    fingerprints = fingerprints.select("fingerprint")
    # The sample is only used to size the tiles; it does not affect which pairs are compared.
    sample = fingerprints.where(
        F.pmod(F.hash("fingerprint"), F.lit(_CROWD_SAMPLING)) == 0
    )
    skewed_df = _find_skewed_anchors(_assign_anchors(sample, max_distance), tile_shape)
    tiled = _assign_tiles(
        _assign_anchors(fingerprints, max_distance), broadcast_if_few(skewed_df)
    )
    sorted_df = tiled.repartition("tile").sortWithinPartitions("tile", "is_visitor")
    return sorted_df.mapInArrow(
        partial(_build_tile_edges, max_distance=max_distance), "a long, b long"
    )


def block_thresholds(max_distance: int) -> list[int]:
    """Return per-block thresholds such that any pair within `max_distance` meets at least one."""
    return [
        limit for limit in (max_distance // 2, (max_distance - 1) // 2) if limit >= 0
    ]


def _bit_flips(max_distance: int) -> Iterator[dict]:
    """Yield the XOR masks that map a value to a nearby anchor by cancelling its syndrome."""
    for block, threshold in enumerate(block_thresholds(max_distance)):
        for n_bits in range(COVERING_RADIUS + threshold + 1):
            for bits in combinations(range(BLOCK_BITS), n_bits):
                mask_record = {
                    "block": block,
                    "syndrome": reduce(operator.xor, (bit + 1 for bit in bits), 0),
                    "flips": sum(1 << bit for bit in bits),
                }
                yield mask_record | {"is_visitor": True}
                if n_bits <= COVERING_RADIUS:
                    yield mask_record | {"is_visitor": False}


def _syndrome(value: Column) -> Column:
    """Return the 1-based bit position where `value` differs from its home anchor, or 0 if equal."""
    parities = []
    for check in range(BLOCK_BITS.bit_length()):
        parity_mask = sum(
            1 << bit for bit in range(BLOCK_BITS) if (bit + 1) >> check & 1
        )
        parities.append(
            F.shiftleft(F.bit_count(value.bitwiseAND(parity_mask)) % 2, check)
        )
    return reduce(operator.add, parities)


def _assign_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Assign each fingerprint to its home anchor (build side) and nearby anchors (probe side)."""
    schema = {
        "block": "int",
        "syndrome": "int",
        "flips": "bigint",
        "is_visitor": "boolean",
    }
    masks_df = from_records(fingerprints.sparkSession, _bit_flips(max_distance), schema)
    blocks = [
        F.shiftrightunsigned("fingerprint", block * BLOCK_BITS).bitwiseAND(
            2**BLOCK_BITS - 1
        )
        for block in range(len(block_thresholds(max_distance)))
    ]
    blocks_df = fingerprints.select(
        "*", F.posexplode(F.array(*blocks)).alias("block", "value")
    )
    syndromes_df = blocks_df.withColumn("syndrome", _syndrome(F.col("value")))
    anchor = F.expr("value ^ flips")
    home = F.expr("value ^ shiftright(shiftleft(1L, syndrome), 1)")
    return (
        syndromes_df.join(F.broadcast(masks_df), ["block", "syndrome"])
        .where(anchor >= home)
        .select(
            (2 * anchor + F.col("block")).alias("anchor"), "is_visitor", "fingerprint"
        )
    )


def _find_skewed_anchors(
    sample_df: DataFrame, tile_shape: tuple[int, int]
) -> DataFrame:
    """Return anchors that need multiple tiles, with their build and probe slice counts."""
    sides = {
        "resident_slices": ~F.col("is_visitor"),
        "visitor_slices": F.col("is_visitor"),
    }
    slices = [
        (F.floor(F.count_if(condition) * _CROWD_SAMPLING / capacity) + 1).alias(name)
        for (name, condition), capacity in zip(sides.items(), tile_shape)
    ]
    return (
        sample_df.groupBy("anchor")
        .agg(*slices)
        .where("resident_slices * visitor_slices > 1")
    )


def _assign_tiles(df: DataFrame, skewed_df: DataFrame) -> DataFrame:
    """Assign tile ids that pair each of an anchor's build slices with each of its probe slices."""
    joined = df.join(skewed_df, "anchor", "left").fillna(
        1, ["resident_slices", "visitor_slices"]
    )
    height = F.col("resident_slices")
    width = F.col("visitor_slices")
    row, column = (
        F.pmod(F.xxhash64("fingerprint"), n_slices) for n_slices in (height, width)
    )
    row_cells = F.sequence(row * width, row * width + width - 1)
    column_cells = F.sequence(column, height * width - 1, width)
    cells = F.when(F.col("is_visitor"), column_cells).otherwise(row_cells)
    return joined.select("*", F.explode(cells).alias("cell")).select(
        (F.shiftleft("cell", BLOCK_BITS + 1) + F.col("anchor")).alias("tile"),
        "is_visitor",
        "fingerprint",
    )


def _build_tile_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's edges, reducing pairs to a spanning forest whenever the buffer fills."""
    buffer, n_new = [np.empty((2, 0), np.int64)], 0
    for pairs in _find_close_pairs(batches, max_distance):
        buffer.append(pairs)
        n_new += pairs.shape[1]
        if n_new >= _LINKS_HELD:
            forest = build_spanning_edges(np.hstack(buffer))
            if forest.shape[1] >= _LINKS_HELD:
                yield pa.record_batch(list(forest), names=["a", "b"])
                forest = forest[:, :0]
            buffer, n_new = [forest], 0
    yield pa.record_batch(
        list(build_spanning_edges(np.hstack(buffer))), names=["a", "b"]
    )


def _find_close_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    """Yield each tile's non-identical (probe, build) fingerprint pairs within `max_distance`.

    Input must be sorted by tile, with build rows before probe rows.
    """
    build_tiles = build_values = np.empty(0, np.int64)
    for batch in filter(len, batches):
        tiles, is_probe, values = (
            col.to_numpy(zero_copy_only=False) for col in batch.columns
        )
        in_current_tile = build_tiles == tiles[0]
        build_tiles = np.concatenate([build_tiles[in_current_tile], tiles[~is_probe]])
        build_values = np.concatenate(
            [build_values[in_current_tile], values[~is_probe]]
        )
        probe_tiles = tiles[is_probe]
        probe_values = values[is_probe]
        stops = np.searchsorted(build_tiles, probe_tiles, "right")
        n_candidates = stops - np.searchsorted(build_tiles, probe_tiles, "left")
        for start, end in chunk_bounds(n_candidates, _COMPARISONS_AT_ONCE):
            counts = n_candidates[start:end]
            idx = np.repeat(stops[start:end] - counts.cumsum(), counts) + np.arange(
                counts.sum()
            )
            pairs = np.stack(
                [np.repeat(probe_values[start:end], counts), build_values[idx]]
            )
            distances = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
            yield pairs[:, (distances > 0) & (distances <= max_distance)]
