"""Split texts into sentences and extract hashed word, stem and bigram features."""

import unicodedata
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

STEM_LENGTHS = (4, 5, 6, 7, 8)

# Terminators end a sentence only before whitespace; CJK terminators and line breaks always do.
_SENTENCE_TERMINATORS = ".!?…؟।"
_HARD_BREAKS = "。！？\n\r\x85\u2028\u2029"

_OTHER, _STOP, _BREAK, _LETTER, _IDEOGRAPH = range(5)
_FILTER_BITS = 22


class SentenceFeatures(NamedTuple):
    """Sentence spans and hashed features for a batch of texts.

    For each sentence, `texts` holds the index of its text, and `starts` and `ends` hold its
    half-open code point range, beginning at its first word. For each feature occurrence, `cues`
    holds the hash and `sentences` the sentence index. Segments without words are skipped.
    """

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    cues: np.ndarray
    sentences: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Extract sentences and case-insensitive features from `texts`.

        A word is a run of letters, marks and digits, or a single East Asian wide character.
        """
        lines = [f"{text}\n" for text in texts.to_pylist()]
        text_starts = np.cumsum([0, *map(len, lines)])
        code_points, char_types = _lowercase_and_classify("".join(lines))
        in_word = char_types >= _LETTER
        is_letter = char_types == _LETTER
        continues_word = np.append(False, is_letter[1:] & is_letter[:-1])
        word_starts = np.flatnonzero(in_word & ~continues_word)
        lengths = np.flatnonzero(in_word[:-1] & ~continues_word[1:]) + 1 - word_starts

        def is_space(positions: np.ndarray) -> np.ndarray:
            return np.strings.isspace(
                code_points.take(positions, mode="clip").view("U1")
            )

        delimiters = np.flatnonzero((char_types == _STOP) | (char_types == _BREAK))
        boundaries = delimiters[
            (char_types[delimiters] == _BREAK) | is_space(delimiters + 1)
        ]
        next_boundaries = boundaries[np.searchsorted(boundaries, word_starts)]
        is_sentence_start = np.diff(next_boundaries, prepend=-1) > 0
        starts = word_starts[is_sentence_start]
        terminators = next_boundaries[is_sentence_start]
        ends = terminators + ~is_space(terminators)
        text_ids = np.searchsorted(text_starts, starts, "right") - 1

        hashes, word_indices = _hash_features(
            code_points[in_word], lengths, is_sentence_start
        )
        spans = (positions - text_starts[text_ids] for positions in (starts, ends))
        return cls(
            text_ids, *spans, hashes, (np.cumsum(is_sentence_start) - 1)[word_indices]
        )

    def among(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Match features to a sorted `vocabulary`; return distinct (sentence, feature) indices."""
        mask = (1 << _FILTER_BITS) - 1
        prefilter = np.zeros(mask + 1, bool)
        prefilter[vocabulary & mask] = True
        candidates = np.flatnonzero(prefilter[self.cues & mask])
        vocab_ids = np.searchsorted(vocabulary, self.cues[candidates])
        in_vocab = vocabulary.take(vocab_ids, mode="clip") == self.cues[candidates]
        size = max(len(vocabulary), 1)
        return np.divmod(
            sorted_distinct((self.sentences[candidates] * size + vocab_ids)[in_vocab]),
            size,
        )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]]


def _lowercase_and_classify(text: str) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    alphabet = np.flatnonzero(np.bincount(code_points))
    lowercase = np.zeros(alphabet[-1] + 1, np.uint32)
    char_types = np.zeros(alphabet[-1] + 1, np.uint8)
    lowercase[alphabet] = [ord(chr(code).lower()[0]) for code in alphabet]
    char_types[alphabet] = [_classify_character(chr(code)) for code in alphabet]
    return lowercase[code_points], char_types[code_points]


def _classify_character(character: str) -> int:
    if unicodedata.category(character)[0] in "LMN":
        return _IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else _LETTER
    if character in _HARD_BREAKS:
        return _BREAK
    return _STOP if character in _SENTENCE_TERMINATORS else _OTHER


def _hash_features(
    code_points: np.ndarray, lengths: np.ndarray, is_sentence_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and word index of every word, bigram and stem feature.

    `code_points` holds the concatenated words, and `lengths` holds the length of each word.
    """
    starts = np.cumsum(lengths) - lengths
    positions = np.arange(len(code_points)) - np.repeat(starts, lengths)
    prefix_sums = np.append(
        np.uint64(0),
        _splitmix64_finalize((positions << 21 | code_points).view(np.uint64)).cumsum(),
    )
    word_hashes = _splitmix64_finalize(
        prefix_sums[starts + lengths] - prefix_sums[starts]
    )
    bigram_ends = np.flatnonzero(~is_sentence_start)
    hashes = [
        word_hashes,
        _splitmix64_finalize(word_hashes[bigram_ends - 1]) + word_hashes[bigram_ends],
    ]
    word_indices = [np.arange(len(lengths)), bigram_ends]
    for length in STEM_LENGTHS:
        long_words = np.flatnonzero(lengths > length)
        hashes.append(
            prefix_sums[starts[long_words] + length] - prefix_sums[starts[long_words]]
        )
        word_indices.append(long_words)
    return np.concatenate(hashes).view(np.int64), np.concatenate(word_indices)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser (Steele et al. 2014)."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
