"""MinHash LSH over sliding windows, for finding short passages in long texts.

A passage's Jaccard similarity to a full text is too low for their MinHashes to collide, so it is
compared with windows of about its own length. Passages are grouped into tiers by length, each with
its own window size.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import xxhash

# Any large odd number mixes well enough here.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SCREEN_SHIFT = 16
_WORDS_PER_CHUNK = 1 << 12


def bands_needed(similarity: float, rows_per_band: int, recall: float) -> int:
    """Return the minimum number of LSH bands needed to reach `recall` at the given `similarity`."""
    miss_prob = 1 - similarity**rows_per_band
    return math.ceil(math.log(1 - recall) / math.log(miss_prob)) if miss_prob else 1


def max_match_length(n_shingles: int, containment: float) -> int:
    """Return the maximum length of a passage match in shingles, allowing for insertions."""
    return math.ceil(n_shingles / containment) if n_shingles > 1 else 1


class Tier:
    """LSH index for passages of similar length, with `window` and `stride` measured in shingles.

    Windows overlap enough that any span up to a passage's `max_match_length` fits in one of them.
    If that span meets the `containment` threshold, the Jaccard similarity of window and passage is
    at least `similarity`, and one of the `n_bands` collides with probability at least `recall`.
    """

    def __init__(
        self,
        passages: Mapping[int, np.ndarray],
        containment: float,
        rows: int,
        recall: float,
    ) -> None:
        max_length = max_match_length(max(map(len, passages.values())), containment)
        self.stride = 1 << max(max_length.bit_length() - 2, 0)
        self.window = self.stride * math.ceil((max_length - 1) / self.stride + 1)
        self.similarity = min(
            n_shared / (self.window + size - n_shared)
            for size in {len(set(shingles)) for shingles in passages.values()}
            for n_shared in range(1, size + 1)
            if n_shared / size >= containment
        )
        self.n_bands = bands_needed(self.similarity, rows, recall)
        # Tiers with fewer bands get a prefix of the same permutations, so they can share minima.
        coefficients = np.random.default_rng(0).integers(
            2**32, size=(self.n_bands, rows), dtype=np.uint32
        )
        self._multipliers = np.ascontiguousarray(coefficients.T[:, None] | 1)

        self._passages: dict[int, list[int]] = {}
        for passage_id, shingles in passages.items():
            for key in _band_keys(self.permuted(shingles).min(axis=1)).tolist():
                self._passages.setdefault(key, []).append(passage_id)
        self._keys = np.array(sorted(self._passages), np.uint32)
        self._screen = np.zeros(2**32 >> _SCREEN_SHIFT, bool)
        self._screen[self._keys >> _SCREEN_SHIFT] = True

    def permuted(self, shingles: np.ndarray) -> np.ndarray:
        """Apply every permutation to each shingle hash, giving shape (rows, shingles, bands)."""
        return shingles[:, None] * self._multipliers

    def collisions(self, block_minima: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (passage ID, window start) for each band collision, given per-stride minima."""
        tier_minima = np.ascontiguousarray(block_minima[:, :, : self.n_bands])
        keys = _band_keys(
            _sliding_minima(tier_minima, self.window // self.stride)
        ).ravel()
        candidate_indices = self._screen.take(keys >> _SCREEN_SHIFT).nonzero()[0]
        nearest_keys = self._keys.take(
            self._keys.searchsorted(keys[candidate_indices]), mode="clip"
        )
        for hit in candidate_indices[nearest_keys == keys[candidate_indices]].tolist():
            for passage_id in self._passages[keys[hit].item()]:
                yield passage_id, hit // self.n_bands * self.stride


class WindowIndex:
    """Index for finding text spans with at least a `containment` fraction of a passage's shingles.

    A passage with fewer than `shingle_words` words is treated as a single shingle.
    """

    def __init__(
        self,
        passages: Sequence[Sequence[str]],
        shingle_words: int,
        containment: float,
        rows_per_band: int,
        recall: float,
    ) -> None:
        groups: dict[tuple[int, int], dict[int, np.ndarray]] = {}
        for passage_id, words in enumerate(passages):
            shingle_size = min(shingle_words, len(words))
            shingles = _shingle_hashes(_word_hashes(words), shingle_size)
            groups.setdefault((shingle_size, len(shingles).bit_length()), {})[
                passage_id
            ] = shingles
        # Maps each shingle size to its tiers, in ascending stride order.
        self.tiers: dict[int, list[Tier]] = {}
        for (shingle_size, _), group in sorted(groups.items()):
            tier = Tier(group, containment, rows_per_band, recall)
            self.tiers.setdefault(shingle_size, []).append(tier)

    def candidates(self, words: Sequence[str]) -> set[tuple[int, int, int]]:
        """Return (passage ID, start shingle, end shingle) for each window with a band collision."""
        hashes, matches = _word_hashes(words), set()
        for shingle_size, tiers in self.tiers.items():
            shingles = _shingle_hashes(hashes, shingle_size)
            max_bands_tier = max(tiers, key=lambda tier: tier.n_bands)
            for offset in range(0, len(shingles), _WORDS_PER_CHUNK):
                chunk = shingles[offset : offset + _WORDS_PER_CHUNK + tiers[-1].window]
                minima, stride = max_bands_tier.permuted(chunk), 1
                for tier in tiers:
                    while stride < tier.stride:
                        minima = _pairwise_minima(minima)
                        stride = 2 * stride
                    for passage_id, start in tier.collisions(minima):
                        matches.add(
                            (passage_id, offset + start, offset + start + tier.window)
                        )
        return matches


def _word_hashes(words: Sequence[str]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh32_intdigest, map(str.encode, words)), np.uint32, len(words)
    )


def _shingle_hashes(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    shingles = word_hashes
    for offset in range(1, shingle_size):
        shingles = shingles[:-1] * _HASH_MULTIPLIER + word_hashes[offset:]
    return shingles


def _band_keys(minima: np.ndarray) -> np.ndarray:
    keys = minima[0]
    for row in minima[1:]:
        keys = keys * _HASH_MULTIPLIER ^ row
    return keys


def _pairwise_minima(blocks: np.ndarray) -> np.ndarray:
    """Reduce each pair of adjacent blocks to its minimum, keeping an unpaired last block as is."""
    reduced = blocks[:, ::2].copy()
    odd_blocks = blocks[:, 1::2]
    even_blocks = reduced[:, : odd_blocks.shape[1]]
    np.minimum(even_blocks, odd_blocks, out=even_blocks)
    return reduced


def _sliding_minima(blocks: np.ndarray, width: int) -> np.ndarray:
    """Compute the rolling minimum over `width` blocks, or over all blocks if there are fewer."""
    width = min(width, blocks.shape[1])
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        blocks = np.minimum(blocks[:, :-step], blocks[:, step:])
        current_width = current_width + step
    return blocks
