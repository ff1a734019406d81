"""Vectorized byte-pair encoding (BPE) merges over batches of pieces in padded NumPy matrices.

A token's id is its rank. Among adjacent pairs that form a vocabulary token, the lowest-ranked pair
is merged first, with ties going to the leftmost pair.
"""

import heapq
from array import array
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

# Each merge iteration is linear in the matrix width, so longer pieces would take quadratic time.
MAX_MATRIX_WIDTH = 1024

_NO_TOKEN = np.iinfo(np.int32).max
_EMPTY_SLOT = -1
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """An open-addressing hash table that maps a pair of adjacent tokens to their merged token."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        entries = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        keys, merged = np.array(entries, np.int64).reshape(-1, 2).T.copy()
        self._bits = (3 * len(keys) + 1).bit_length()
        self._keys = np.full(1 << self._bits, _EMPTY_SLOT, np.int64)
        self._merged = np.full(1 << self._bits, _NO_TOKEN, np.int32)
        slots = self._first_slots(keys)
        while len(keys):
            free = self._keys[slots] == _EMPTY_SLOT
            self._keys[slots[free]] = keys[free]
            stored = self._keys[slots] == keys
            self._merged[slots[stored]] = merged[stored]
            keys = keys[~stored]
            merged = merged[~stored]
            slots = self._after(slots[~stored])

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merged token, or a sentinel greater than any rank if it has none."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._first_slots(keys)
        slot_keys = self._keys[slots]
        probing = np.flatnonzero((slot_keys != keys) & (slot_keys != _EMPTY_SLOT))
        while len(probing):
            slots[probing] = self._after(slots[probing])
            slot_keys = self._keys[slots[probing]]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys != _EMPTY_SLOT)]
        return self._merged[slots].reshape(left.shape)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def _after(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)


class PairMerger:
    """Encodes text pieces as BPE tokens. The `ranks` vocabulary must contain every single byte."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = dict(ranks)
        self._pairs = PairTable(ranks)
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

    def merge(self, pieces: list[bytes]) -> pa.ListArray:
        """Return the tokens of each piece. A piece already in the vocabulary is never split."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = lengths.cumsum() - lengths
        piece_ranks = np.array(
            [self._ranks.get(piece, _NO_TOKEN) for piece in pieces], np.int32
        )
        byte_tokens = self._byte_tokens[np.frombuffer(b"".join(pieces), np.uint8)]
        # The buffer has one slot per byte; each piece's tokens fill the start of its byte range.
        tokens = np.full(len(byte_tokens), _NO_TOKEN, np.int32)
        tokens[starts] = piece_ranks

        widths = np.where(
            piece_ranks == _NO_TOKEN, 2 ** np.ceil(np.log2(lengths)).astype(int), 0
        )
        for width in np.unique(widths[(widths > 0) & (widths <= MAX_MATRIX_WIDTH)]):
            bucket = np.flatnonzero(widths == width)
            columns = np.arange(-1, lengths[bucket].max() + 1)
            mask = (columns >= 0) & (columns < lengths[bucket, None])
            positions = (starts[bucket, None] + columns)[mask]
            matrix = np.full(mask.shape, _NO_TOKEN, np.int32)
            matrix[mask] = byte_tokens[positions]
            tokens[positions] = self._merge_rows(matrix)[mask]
        for idx in np.flatnonzero(widths > MAX_MATRIX_WIDTH):
            merged = self._merge_by_heap(pieces[idx])
            tokens[starts[idx] : starts[idx] + len(merged)] = merged

        occupied = np.flatnonzero(tokens != _NO_TOKEN)
        offsets = np.append(np.searchsorted(occupied, starts), len(occupied)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, tokens[occupied])

    def _merge_rows(self, tokens: np.ndarray) -> np.ndarray:
        """Merge one pair per row per iteration. Input and output rows are padded on both sides."""
        result, row_ids = np.full_like(tokens, _NO_TOKEN), np.arange(len(tokens))
        ranks = self._pairs.look_up(tokens[:, :-1], tokens[:, 1:])
        while len(tokens):
            cols = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(cols)), cols]
            can_merge = merged != _NO_TOKEN
            if not can_merge.all():
                result[row_ids[~can_merge], : tokens.shape[1]] = tokens[~can_merge]
                tokens, ranks, row_ids, cols, merged = (
                    values[can_merge]
                    for values in (tokens, ranks, row_ids, cols, merged)
                )
            rows = np.arange(len(cols))
            shift_mask = np.arange(ranks.shape[1]) > cols[:, None]
            tokens = np.where(shift_mask, tokens[:, 1:], tokens[:, :-1])
            ranks = np.where(shift_mask[:, :-1], ranks[:, 1:], ranks[:, :-1])
            tokens[rows, cols] = merged
            ranks[rows, cols - 1] = self._pairs.look_up(tokens[rows, cols - 1], merged)
            ranks[rows, cols] = self._pairs.look_up(merged, tokens[rows, cols + 1])
        return result

    def _merge_by_heap(self, piece: bytes) -> array:
        """Apply the same merges as `_merge_rows`, in the same order, in O(n log n) time.

        Tokens are identified by start offset. Each heap entry packs a pair's rank and start offset
        into one integer, so entries sort by rank and then by offset.
        """
        size = len(piece)
        token_ends = array("i", range(1, size + 2))
        prev_starts = array("i", range(-1, size))
        pair_ranks = array("i", [_NO_TOKEN]) * size
        heap: list[int] = []

        def push_pair(start: int) -> None:
            end = token_ends[token_ends[start]]
            rank = (
                self._ranks.get(piece[start:end], _NO_TOKEN)
                if end <= size
                else _NO_TOKEN
            )
            pair_ranks[start] = rank
            if rank != _NO_TOKEN:
                heapq.heappush(heap, rank * size + start)

        for start in range(size):
            push_pair(start)
        while heap:
            rank, start = divmod(heapq.heappop(heap), size)
            if pair_ranks[start] == rank:
                pair_ranks[token_ends[start]] = _NO_TOKEN
                token_ends[start] = token_ends[token_ends[start]]
                prev_starts[token_ends[start]] = start
                push_pair(start)
                if start:
                    push_pair(prev_starts[start])
        tokens, start = array("i"), 0
        while start < size:
            tokens.append(self._ranks[piece[start : token_ends[start]]])
            start = token_ends[start]
        return tokens
