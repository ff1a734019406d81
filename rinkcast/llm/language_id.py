"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of a text or a language. Each text is assigned
the language whose profile has the smallest out-of-place distance from its own.
"""

import sys
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkcast.errors import InputError
from rinkcast.llm.batches import (
    CHUNK_BYTES,
    limit_arrow_batch_size,
    chunk_bounds,
    get_lengths,
    with_computed_columns,
)
from rinkcast.llm.documents import text_or_empty
from rinkcast.sources.tables import require_columns

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
TEXT_PROFILE_SIZE = 300
MAX_LANGUAGES = 500
MIN_SCORE = 0.2

# Counting uses about 80 bytes per character, so longer texts are split in half recursively.
SECTION_CHARS = 1 << 16

# An n-gram of up to three characters is packed into one integer.
_CHARACTER_BITS = 21
_WORD_EDGE = ord(" ")
_IS_LETTER = np.strings.isalpha(
    np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct character 1- to 3-grams of `text` and their counts.

    Words are lowercased, and n-grams include word boundaries.
    """
    padded = f" {text.lower()}  "
    return _count_chunk_ngrams(padded, 0, len(padded) - 2)


@dataclass(frozen=True)
class LanguageProfiles:
    """Entries of all language profiles, sorted by n-gram. `owners` indexes into `languages`."""

    languages: tuple[str, ...]
    size: int
    ngrams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray

    def nearest(self, text: str, text_profile_size: int) -> tuple[str, float]:
        """Return the nearest language and its score: 1 minus the normalized out-of-place distance.

        Each n-gram contributes its rank difference, or `size` if the language profile lacks it.
        """
        ngrams, counts = count_ngrams(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[
            np.argsort(-counts, kind="stable")[: min(text_profile_size, self.size)]
        ]
        starts = np.searchsorted(self.ngrams, profile, "left")
        n_entries = np.searchsorted(self.ngrams, profile, "right") - starts
        text_ranks = np.repeat(np.arange(len(profile)), n_entries)
        entries = (
            np.arange(len(text_ranks))
            + (starts + n_entries - n_entries.cumsum())[text_ranks]
        )
        entry_scores = self.size - np.abs(self.ranks[entries] - text_ranks)
        language_scores = np.bincount(
            self.owners[entries], entry_scores, len(self.languages)
        )
        best = language_scores.argmax()
        return self.languages[best], float(
            language_scores[best] / (self.size * len(profile))
        )


def train_profiles(
    docs: DataFrame, size: int = LANGUAGE_PROFILE_SIZE
) -> LanguageProfiles:
    """Build a profile of the `size` most frequent n-grams per `lang`, counted over full texts.

    Rows with a null `lang` or no letters are ignored, and duplicate rows are all counted. Frequency
    ties are broken by n-gram length, then alphabetically. Raises `InputError` if there are more
    than `MAX_LANGUAGES` languages.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labelled = (
        require_columns(docs, ["lang", "text"], "the corpus")
        .select("lang", "text")
        .dropna()
    )
    counts = labelled.mapInArrow(_count_by_language, "lang string, ngram long, n long")
    totals = counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    ranked = totals.select("lang", "ngram", rank.alias("place")).where(
        F.col("place") <= size
    )
    entries = ranked.orderBy("ngram", "lang").limit(MAX_LANGUAGES * size + 1).toArrow()
    languages, lang_ids = np.unique(entries["lang"].to_numpy(), return_inverse=True)
    if len(languages) > MAX_LANGUAGES:
        raise InputError(f"lang has more than {MAX_LANGUAGES} different values")
    ranks = entries["place"].to_numpy() - 1
    return LanguageProfiles(
        tuple(languages), size, entries["ngram"].to_numpy(), lang_ids, ranks
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text_profile_size: int = TEXT_PROFILE_SIZE,
) -> DataFrame:
    """Add `lang_pred` and `lang_score` (0 to 1), computed from the full text without a shuffle.

    Texts that are null or have no letters get `und` with score 0, as do all texts if `profiles` is
    empty. Ties are broken alphabetically, and duplicate rows get the same result. Existing columns
    are preserved unless they share an output column's name. Empty input returns no rows.
    """
    return with_computed_columns(
        docs,
        text_or_empty(),
        lambda texts: [
            profiles.nearest(text, text_profile_size) for text in texts.to_pylist()
        ],
        "lang_pred string, lang_score double",
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    wanted: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows whose predicted language is in `wanted` and scores at least `min_score`.

    Rows are returned unchanged, and `wanted` defaults to all trained languages. Texts without
    letters are always dropped. If `profiles` is empty and `wanted` is None, there is no language to
    filter on, so all other texts are kept.
    """
    if wanted is None and not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    allowed_languages = sorted(
        set(profiles.languages if wanted is None else wanted) - {UNDETERMINED}
    )
    predictions = identify_languages(
        docs.select(F.struct("*").alias("row"), "text"), profiles
    )
    is_accepted = F.col("lang_pred").isin(allowed_languages) & (
        F.col("lang_score") >= min_score
    )
    return predictions.where(is_accepted).select("row.*")


def _count_chunk_ngrams(
    padded: str, start: int, end: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams of the three-character windows starting in `[start, end)`.

    Each window contributes its middle unigram, leading bigram and trigram.
    """
    if end - start > SECTION_CHARS:
        middle = (start + end) // 2
        halves = _count_chunk_ngrams(padded, start, middle), _count_chunk_ngrams(
            padded, middle, end
        )
        merged_ngrams, counts = map(np.concatenate, zip(*halves))
        distinct_ngrams, inverse = np.unique(merged_ngrams, return_inverse=True)
        return distinct_ngrams, np.bincount(inverse, counts).astype(np.int64)
    codes = np.frombuffer(padded[start : end + 2].encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    is_letter = _IS_LETTER[codes]
    codes[~is_letter] = _WORD_EDGE
    bigrams = codes[:-2] << _CHARACTER_BITS | codes[1:-1]
    trigrams = bigrams << _CHARACTER_BITS | codes[2:]
    in_word = is_letter[1:-1]
    ngrams = [
        codes[1:-1][in_word],
        bigrams[is_letter[:-2] | in_word],
        trigrams[in_word],
    ]
    return np.unique(np.concatenate(ngrams), return_counts=True)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in chunk_bounds(get_lengths(batch["text"]), CHUNK_BYTES):
            texts_by_language: dict[str, list[str]] = {}
            for row in batch[start:end].to_pylist():
                texts_by_language.setdefault(row["lang"], []).append(row["text"])
            for language, texts in texts_by_language.items():
                ngrams, counts = count_ngrams(" ".join(texts))
                lang_column = pa.repeat(language, len(ngrams))
                yield pa.record_batch(
                    {"lang": lang_column, "ngram": ngrams, "n": counts}
                )
