"""Build Re-Pair grammars for a batch of word sequences and find their periodic runs.

The sequences are concatenated into one array of ids, and no two sequences share an id. Position m
also denotes the boundary between words m - 1 and m.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np

from rinkcast.llm.batches import chunk_bounds

_PERIODS_AT_ONCE = 1 << 20


class Grammar(NamedTuple):
    """A binary derivation tree per sequence, with nodes indexed by the boundary between children.

    Each node derives the words in [`starts`, `ends`). Its `rules` entry identifies its nonterminal
    by the index of that nonterminal's first node, and is -1 between sequences.
    """

    starts: np.ndarray
    ends: np.ndarray
    rules: np.ndarray


class Runs(NamedTuple):
    """Intervals [`starts`, `ends`) in which words `periods` apart are equal."""

    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        return Runs(*(values[indices] for values in self))


def re_pair(ids: np.ndarray, offsets: np.ndarray) -> Grammar:
    """Replace the most frequent pair by a nonterminal until none repeats (Larsson and Moffat 1999).

    A pair that outranks all overlapping pairs keeps its count until it is replaced, and no pair
    created in the meantime can outrank it, so each pass replaces all such pairs at once. Each
    sequence's remaining symbols are then merged into a balanced tree. `offsets` gives the start of
    each sequence.
    """
    n = len(ids)
    grammar = Grammar(np.arange(-1, n), np.arange(1, n + 2), np.full(n + 1, -1))
    starts, ends, rules = grammar
    symbols = ids.astype(np.int64)
    rng = np.random.default_rng(0)
    candidates = np.setdiff1d(np.arange(n), offsets, assume_unique=True)
    while len(candidates):
        pairs = symbols[starts[candidates]] * 2 * n + symbols[candidates]
        _, first_indices, pair_ids = np.unique(
            pairs, return_index=True, return_inverse=True
        )
        overlaps = ends[candidates[:-1]] == candidates[1:]
        is_disjoint = _mark_alternating_in_streaks(
            overlaps & (pair_ids[:-1] == pair_ids[1:])
        )
        counts = np.bincount(pair_ids[is_disjoint], minlength=len(first_indices))
        # Break ties randomly so that a long repeat shrinks by a constant fraction per pass.
        ranks = counts * len(counts) + rng.permutation(len(counts))
        left = pair_ids[:-1][overlaps]
        right = pair_ids[1:][overlaps]
        is_selected = counts > 1
        is_selected[left[ranks[left] < ranks[right]]] = False
        is_selected[right[ranks[right] < ranks[left]]] = False

        is_replaced = is_selected[pair_ids] & is_disjoint
        merged = candidates[is_replaced]
        rules[merged] = candidates[first_indices[pair_ids[is_replaced]]]
        symbols[starts[merged]] = n + rules[merged]
        ends[starts[merged]], starts[ends[merged]] = ends[merged], starts[merged]
        candidates = candidates[(counts[pair_ids] > 1) & ~is_replaced]
    _merge_remaining_symbols(grammar, offsets)
    return grammar


def find_runs(
    ids: np.ndarray, grammar: Grammar, min_repeats: int, min_length: int
) -> Runs:
    """Return the maximal runs with their smallest periods, sorted by start and then period.

    A run has at least `min_repeats` periods (two or more) and at least `min_length` words. Every
    run crosses the boundary of the lowest node that derives all of it, so each nonterminal is
    searched once for runs crossing its boundary, and the results are shifted to all of its nodes.
    """
    block_ids = _compute_block_ids(ids)
    rules = grammar.rules
    nonterminals = np.flatnonzero(rules == np.arange(len(rules)))
    lengths = grammar.ends[nonterminals] - grammar.starts[nonterminals]
    nonterminals = nonterminals[lengths >= min_length]
    lengths = lengths[lengths >= min_length]
    run_chunks = [np.empty((4, 0), np.int64)]
    for start, end in chunk_bounds(lengths // min_repeats, _PERIODS_AT_ONCE):
        run_chunks += _find_crossing_runs(
            block_ids, grammar, nonterminals[start:end], min_repeats, min_length
        )
    boundaries, *fields = np.hstack(run_chunks)
    runs = Runs(*fields)

    # Deduplicate: a run is found for every multiple of its period that fits, and from both sides.
    order = np.lexsort((runs.periods, runs.ends, runs.starts, boundaries))
    unique_indices = order[
        _differs_from_previous(boundaries[order], *runs.take(order)[:2])
    ]
    boundaries, runs = boundaries[unique_indices], runs.take(unique_indices)

    nodes = np.flatnonzero(np.isin(rules, boundaries))
    first_run, end_run = (
        np.searchsorted(boundaries, rules[nodes], side) for side in ("left", "right")
    )
    node_indices, run_offsets = _expand_counts(end_run - first_run)
    runs = runs.take(first_run[node_indices] + run_offsets)
    shifts = (nodes - rules[nodes])[node_indices]
    return _merged(
        Runs(runs.starts + shifts, runs.ends + shifts, runs.periods), len(ids)
    )


def _merge_remaining_symbols(grammar: Grammar, offsets: np.ndarray) -> None:
    """Merge each sequence's remaining symbols into a balanced tree, with a new rule per node."""
    positions = np.flatnonzero(grammar.rules < 0)
    sequence_starts = np.searchsorted(positions, offsets)
    sequence_ids, ranks = _expand_counts(np.diff(sequence_starts))
    inner = np.flatnonzero(ranks)
    strides = ranks[inner] & -ranks[inner]
    boundaries = positions[inner]
    grammar.starts[boundaries] = positions[inner - strides]
    grammar.ends[boundaries] = positions[
        np.minimum(inner + strides, sequence_starts[sequence_ids[inner] + 1])
    ]
    grammar.rules[boundaries] = boundaries


def _find_crossing_runs(
    names: Sequence[np.ndarray],
    grammar: Grammar,
    nodes: np.ndarray,
    min_repeats: int,
    min_length: int,
) -> Iterator[np.ndarray]:
    """Yield (boundary, start, end, period) for runs at each node's boundary, clipped to the node.

    Such a run contains either the word after the boundary and the word one period earlier, or the
    word before the boundary and the word one period later (Main and Lorentz 1984). Each such
    matching pair is extended in both directions. `names` is the output of `_compute_block_ids`.
    """
    starts = grammar.starts[nodes]
    ends = grammar.ends[nodes]
    ids = names[0]
    for is_left, side_lengths in ((True, nodes - starts), (False, ends - nodes)):
        node_indices, period_offsets = _expand_counts(
            np.minimum(side_lengths, (ends - starts) // min_repeats)
        )
        periods = period_offsets + 1
        left = nodes[node_indices] - (periods if is_left else 1)
        matching = np.flatnonzero(ids[left] == ids[left + periods])
        node_indices = node_indices[matching]
        left = left[matching]
        periods = periods[matching]
        right = left + periods
        start = left - _longest_common_extension(
            names, left, right, left - starts[node_indices], backwards=True
        )
        end = right + _longest_common_extension(
            names, left, right, ends[node_indices] - right, backwards=False
        )
        is_run = end - start >= np.maximum(min_length, min_repeats * periods)
        yield np.array([nodes[node_indices], start, end, periods])[:, is_run]


def _compute_block_ids(ids: np.ndarray) -> list[np.ndarray]:
    """For each k, assign equal ids to equal blocks of 2**k words (Karp et al. 1972).

    Prefix doubling stops before the first block length at which all blocks are distinct.
    """
    n, block_ids = len(ids), [ids]
    repeated = np.flatnonzero(np.bincount(ids)[ids] > 1)
    while True:
        half_size = 1 << (len(block_ids) - 1)
        half_ids = block_ids[-1]
        repeated = repeated[repeated + 2 * half_size <= n]
        pairs = half_ids[repeated].astype(np.int64) * n + half_ids[repeated + half_size]
        _, first_indices, pair_ids, counts = np.unique_all(pairs)
        if len(first_indices) == len(pairs):
            return block_ids
        block_ids.append(np.arange(n, dtype=np.int32))
        block_ids[-1][repeated] = repeated[first_indices][pair_ids]
        repeated = repeated[counts[pair_ids] > 1]


def _longest_common_extension(
    names: Sequence[np.ndarray],
    a: np.ndarray,
    b: np.ndarray,
    max_length: np.ndarray,
    *,
    backwards: bool
) -> np.ndarray:
    """Count consecutive matching words from boundaries `a` and `b`, up to `max_length`."""
    length = np.zeros(len(a), np.int64)
    for k in reversed(range(len(names))):
        block_size = 1 << k
        shift = -length - block_size if backwards else length
        is_equal = names[k].take(a + shift, mode="clip") == names[k].take(
            b + shift, mode="clip"
        )
        length += block_size * (is_equal & (length + block_size <= max_length))
    return length


def _merged(partial_runs: Runs, n_words: int) -> Runs:
    """Merge partial runs that have the same period and overlap by at least that period."""
    starts, ends, periods = partial_runs.take(
        np.lexsort((partial_runs.starts, partial_runs.periods))
    )
    # Offset each period into a disjoint range so a single running maximum handles all periods.
    offsets = periods * (n_words + 1)
    max_ends = np.maximum.accumulate(ends + offsets)
    is_first = np.ones(len(starts), bool)
    is_first[1:] = (starts + offsets + periods)[1:] > max_ends[:-1]
    first_indices = np.flatnonzero(is_first)
    runs = Runs(
        starts[first_indices],
        np.maximum.reduceat(ends, first_indices),
        periods[first_indices],
    )
    return runs.take(np.lexsort((runs.periods, runs.starts)))


def _mark_alternating_in_streaks(continues: np.ndarray) -> np.ndarray:
    """Mark every other item in each streak, starting with the first.

    `continues[i]` is true if item i + 1 is in the same streak as item i.
    """
    positions = np.arange(len(continues) + 1)
    streak_starts = np.maximum.accumulate(
        np.where(np.append(False, continues), 0, positions)
    )
    return (positions - streak_starts) % 2 == 0


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index i repeated `counts[i]` times, and the 0-based offset within each group."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def _differs_from_previous(*columns: np.ndarray) -> np.ndarray:
    return (np.diff(np.array(columns), axis=1, prepend=-1) != 0).any(axis=0)
