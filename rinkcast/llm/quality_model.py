"""A document quality classifier that uses boosted trees over full-text statistics."""

import math
import operator
import string
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkcast.llm.batches import with_computed_columns
from rinkcast.llm.documents import text_or_empty
from rinkcast.llm.histogram_trees import Forest, TreeSettings, fit_forest
from rinkcast.sources.tables import require_columns

MAX_TRAINING_ROWS = 100_000

# Each feature is the fraction of a text's UTF-8 bytes that belong to the class.
_BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": string.whitespace.encode(),
    "sentence_end_share": b".!?",
    "pause_share": b",;:",
    "symbol_share": b"#$%&*+/<=>@\\^_`{|}~",
    "non_ascii_share": bytes(range(128, 256)),
}
_CLASS_MEMBERS = np.array(
    [np.isin(range(256), list(members)) for members in _BYTE_CLASSES.values()]
)

STATISTICS = (
    "n_words",
    "mean_word_length",
    "word_length_spread",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "relative_word_entropy",
    "doubled_word_share",
    "distinct_pair_share",
    "words_per_line",
    "distinct_line_share",
    "distinct_line_text_share",
    "finished_line_share",
    *_BYTE_CLASSES,
)


def compute_text_statistics(text: str) -> list[float]:
    """Compute the `STATISTICS` features, or all zeros for blank text. No word lists are needed."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n_words = len(words)
    lengths = np.fromiter(map(len, words), float, n_words)
    word_freqs = np.fromiter(Counter(words).values(), float) / n_words
    lines = list(filter(None, map(str.strip, text.split("\n"))))
    distinct_lines = set(lines)
    byte_counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    return [
        n_words,
        lengths.mean(),
        lengths.std(),
        np.count_nonzero(lengths <= 3) / n_words,
        np.count_nonzero(lengths >= 15) / n_words,
        len(word_freqs) / n_words,
        word_freqs.max(),
        -(word_freqs * np.log(word_freqs)).sum() / math.log(n_words + 1),
        sum(map(operator.eq, words, words[1:])) / n_words,
        len(set(pairwise(words))) / n_words,
        n_words / len(lines),
        len(distinct_lines) / len(lines),
        sum(map(len, distinct_lines)) / sum(map(len, lines)),
        sum(line[-1] in ".!?" for line in lines) / len(lines),
        *(_CLASS_MEMBERS @ byte_counts / byte_counts.sum()),
    ]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    settings: TreeSettings = TreeSettings(),
) -> Forest:
    """Train a model to predict `labels.quality` on at most `max_training_rows` labelled documents.

    Documents are sampled by a hash of the id, so the model does not depend on row order or
    partitioning. Features are computed in Spark and collected for fitting; the texts are not.
    Labels other than 0 and 1, and those with a null id or no matching document, are ignored.
    Multiple labels for one id are averaged, and documents are deduplicated by id. With no labels,
    every score is 0.5.
    """
    require_columns(labels, ["doc_id", "quality"], "the table of labels")
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(doc_labels.count() + 1))
    sample = (
        doc_labels.where(bucket <= max_training_rows)
        .orderBy(bucket, "doc_id")
        .limit(max_training_rows)
    )
    features_df = with_computed_columns(
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"),
        text_or_empty(),
        lambda texts: [(compute_text_statistics(text),) for text in texts.to_pylist()],
        "statistics array<double>",
    )
    deduped_df = features_df.groupBy("doc_id", "label").agg(
        F.min("statistics").alias("statistics")
    )
    examples = deduped_df.toArrow().sort_by("doc_id")
    features = examples["statistics"].combine_chunks().flatten().to_numpy()
    return fit_forest(
        features.reshape(-1, len(STATISTICS)), examples["label"].to_numpy(), settings
    )


def score_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """Add `quality_score`, the probability that the text is high quality, without a shuffle.

    Every row, including duplicates, is scored on its full text. A task needs about 32 bytes per
    byte of its longest text. Null text is treated as empty. Other columns are preserved, an
    existing `quality_score` is overwritten, and empty input returns no rows.
    """

    def score_batch(texts: pa.Array) -> list[tuple]:
        features = np.array(
            [compute_text_statistics(text) for text in texts.to_pylist()]
        )
        return list(zip(model.probability(features).tolist()))

    return with_computed_columns(
        docs, text_or_empty(), score_batch, "quality_score double"
    )
