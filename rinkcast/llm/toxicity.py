"""Sentence-level toxicity scoring, trained on document-level labels.

A document is toxic if any of its sentences is, so its score is the noisy-OR of the sentence scores.
Training learns the features that predict toxic documents, which also identify the toxic sentences.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkcast.frames import checkpoint_dataframe
from rinkcast.llm.batches import (
    CHUNK_BYTES,
    limit_arrow_batch_size,
    chunk_bounds,
    get_lengths,
    with_computed_columns,
)
from rinkcast.llm.documents import text_or_empty
from rinkcast.llm.noisy_or import (
    Bags,
    FitSettings,
    hazard_to_probability,
    fit_noisy_or,
    hazard,
)
from rinkcast.llm.sentence_cues import SentenceFeatures, sorted_distinct
from rinkcast.operators.ordered import with_ordered_window_columns
from rinkcast.sources import storage
from rinkcast.sources.tables import require_columns

# Limits on the in-memory training set: labelled documents and total feature occurrences.
MAX_TRAINING_ROWS = 100_000
MAX_TRAINING_FEATURES = 3_000_000

# Model size limits. Candidates are the most frequent features in toxic texts, and only the most
# discriminative candidates get a weight.
_MAX_CANDIDATES = 1 << 18
_MAX_FEATURES = 10_000

# Minimum log-likelihood ratio for selecting a feature, against the null hypothesis that it is
# equally common in toxic and clean texts.
_MIN_G_STATISTIC = 6.0

_SCORES_SCHEMA = """
    toxicity_score double, toxic_sentences array<struct<start: bigint, end: bigint, score: double>>
"""


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model in which a sentence's log-odds are `bias` plus the `weights` of its features.

    `cues` holds the sorted feature hashes, aligned with `weights`.
    """

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array, sentence_threshold: float) -> pa.StructArray:
        features = SentenceFeatures.of(texts)
        sentence_ids, feature_ids = features.among(self.cues)
        hazards = hazard(
            self.bias
            + np.bincount(sentence_ids, self.weights[feature_ids], len(features.texts))
        )
        flagged = np.flatnonzero(hazard_to_probability(hazards) >= sentence_threshold)
        fields = [
            values[flagged]
            for values in (
                features.starts,
                features.ends,
                hazard_to_probability(hazards),
            )
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "score"])
        scores = hazard_to_probability(
            np.bincount(features.texts, hazards, len(texts)).astype(float)
        )
        spans_by_text = _group_by_text(spans, features.texts[flagged], len(texts))
        return pa.StructArray.from_arrays(
            [scores, spans_by_text], ["toxicity_score", "toxic_sentences"]
        )


def save_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    params = {
        "cues": model.cues.tolist(),
        "weights": model.weights.tolist(),
        "bias": model.bias,
    }
    storage.write_json(spark, path, params)


def load_model(spark: SparkSession, path: str) -> ToxicityModel:
    params = storage.read_json(spark, path)
    return ToxicityModel(
        np.array(params["cues"], int), np.array(params["weights"]), params["bias"]
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_cues: int = MAX_TRAINING_FEATURES,
    settings: FitSettings = FitSettings(),
) -> ToxicityModel:
    """Train a model for `labels.toxic` on the full text of up to `max_training_rows` documents.

    Feature counting and selection run in Spark. The driver collects no text, only each sentence's
    selected features, for as many documents as fit within `max_training_cues` feature occurrences.
    Both limits sample by ID hash, so the model does not depend on row order or partitioning.

    Labels other than 0 and 1, and labels with a null ID or no matching document, are ignored. Each
    ID counts once, using its first text in byte order, and is toxic if any of its labels is 1. Ties
    between features are broken by hash. With no toxic labels, every score is near 0.
    """
    limit_arrow_batch_size(docs.sparkSession)
    sample_df = _sample_labelled_documents(docs, labels, max_training_rows)
    vocabulary = _select_features(sample_df)
    weights, bias = fit_noisy_or(
        _build_bags(sample_df, vocabulary, max_training_cues), len(vocabulary), settings
    )
    return ToxicityModel(vocabulary[weights > 0], weights[weights > 0], bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Add `toxicity_score` (0 to 1) and `toxic_sentences` columns without a shuffle.

    `toxic_sentences` lists the sentences whose `score` is at least `sentence_threshold`, with
    zero-based code point offsets `start` and `end` (exclusive). Text that is null or has no words
    has no sentences and scores 0. Every row, including duplicates, is scored on its full text; a
    task needs about 100 bytes per character of its longest text. Existing result columns are
    overwritten and all other columns are preserved. Empty input returns no rows.
    """
    score_fn = partial(model.score, sentence_threshold=sentence_threshold)
    return with_computed_columns(docs, text_or_empty(), score_fn, _SCORES_SCHEMA)


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    valid_labels_df = require_columns(
        labels, ["doc_id", "toxic"], "the table of labels"
    ).where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max("toxic").cast("long").alias("label")
    )
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(doc_labels_df.count() + 1))
    sampled_labels_df = (
        doc_labels_df.where(bucket <= max_rows)
        .orderBy(bucket, "doc_id")
        .limit(max_rows)
    )
    labelled_df = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    deduplicated_df = labelled_df.groupBy("doc_id", "label").agg(
        F.min(text_or_empty()).alias("text")
    )
    return checkpoint_dataframe(deduplicated_df)


def _select_features(sample_df: DataFrame) -> np.ndarray:
    """Select the features significantly associated with toxic texts, using a G-test."""
    toxic_rate = sample_df.agg(F.avg("label")).first()[0]
    if toxic_rate in (None, 0, 1):
        return np.empty(0, np.int64)

    def sum_by_feature(df: DataFrame) -> DataFrame:
        return df.groupBy("cue").agg(
            *(F.sum(name).alias(name) for name in df.columns[1:])
        )

    def collect_top_features(df: DataFrame, sort_col: str, n: int) -> np.ndarray:
        return np.sort(
            df.orderBy(F.desc(sort_col), "cue").limit(n).toArrow()["cue"].to_numpy()
        )

    n_toxic, n_clean = F.col("toxic"), F.col("clean")
    toxic_counts_df = sum_by_feature(
        sample_df.where("label = 1").mapInArrow(
            _count_document_frequencies, "cue long, toxic long"
        )
    )
    candidates_df = toxic_counts_df.where(
        n_toxic * -math.log(toxic_rate) >= _MIN_G_STATISTIC
    )
    count_fn = partial(
        _count_features_by_label,
        vocabulary=collect_top_features(candidates_df, "toxic", _MAX_CANDIDATES),
    )
    label_counts_df = sum_by_feature(
        sample_df.mapInArrow(count_fn, "cue long, toxic long, clean long")
    )
    log_likelihood_ratio = sum(
        F.coalesce(n * F.log(n / (n_toxic + n_clean) / prior), F.lit(0.0))
        for n, prior in ((n_toxic, toxic_rate), (n_clean, 1 - toxic_rate))
    )
    toxic_features_df = label_counts_df.where(
        n_toxic > toxic_rate * (n_toxic + n_clean)
    ).withColumn("evidence", log_likelihood_ratio)
    return collect_top_features(
        toxic_features_df.where(F.col("evidence") >= _MIN_G_STATISTIC),
        "evidence",
        _MAX_FEATURES,
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of every feature in each chunk."""
    for _, features in _iter_feature_chunks(batches):
        vocabulary, feature_ids = np.unique(features.cues, return_inverse=True)
        _, feature_ids = _deduplicate_text_features(
            features.texts[features.sentences], feature_ids
        )
        yield pa.record_batch({"cue": vocabulary, "toxic": np.bincount(feature_ids)})


def _count_features_by_label(
    batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield per-task counts of the toxic and clean texts containing each `vocabulary` feature."""
    counts = np.zeros((2, len(vocabulary)), np.int64)
    for labels, features in _iter_feature_chunks(batches):
        sentence_ids, feature_ids = features.among(vocabulary)
        text_ids, feature_ids = _deduplicate_text_features(
            features.texts[sentence_ids], feature_ids
        )
        np.add.at(counts, (labels[text_ids], feature_ids), 1)
    seen = counts.any(axis=0)
    n_clean, n_toxic = counts[:, seen]
    yield pa.record_batch({"cue": vocabulary[seen], "toxic": n_toxic, "clean": n_clean})


def _iter_feature_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, SentenceFeatures]]:
    for batch in batches:
        for start, end in chunk_bounds(get_lengths(batch["text"]), CHUNK_BYTES):
            yield batch["label"][start:end].to_numpy(), SentenceFeatures.of(
                batch["text"][start:end]
            )


def _deduplicate_text_features(
    text_ids: np.ndarray, feature_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(sorted_distinct(text_ids << 32 | feature_ids), 1 << 32)


def _build_bags(
    sample_df: DataFrame, vocabulary: np.ndarray, max_total_features: int
) -> Bags:
    """Encode each document as a bag of sentences, represented by their `vocabulary` features."""

    def extract_features(texts: pa.Array) -> pa.StructArray:
        features = SentenceFeatures.of(texts)
        sentence_ids, feature_ids = features.among(vocabulary)
        is_sentence_start = np.diff(sentence_ids, prepend=-1) > 0
        list_arrays = (
            _group_by_text(pa.array(a), features.texts[sentence_ids], len(texts))
            for a in (feature_ids, is_sentence_start)
        )
        fields = [np.bincount(features.texts, minlength=len(texts)), *list_arrays]
        return pa.StructArray.from_arrays(
            fields, ["n_sentences", "cues", "opens_sentence"]
        )

    schema = "n_sentences long, cues array<long>, opens_sentence array<boolean>"
    features_df = checkpoint_dataframe(
        with_computed_columns(sample_df, F.col("text"), extract_features, schema).drop(
            "text"
        )
    )
    sizes_df = features_df.selectExpr(
        "doc_id", "xxhash64(doc_id) AS lot", "size(cues) AS size"
    )
    sizes_df = sizes_df.where(F.col("size") <= max_total_features)
    cumulative_df = with_ordered_window_columns(
        sizes_df, [], ["lot", "doc_id"], totals={"so_far": F.col("size")}
    )
    selected_ids_df = cumulative_df.where(F.col("so_far") <= max_total_features).select(
        "doc_id"
    )
    bags = (
        features_df.join(F.broadcast(selected_ids_df), "doc_id", "left_semi")
        .toArrow()
        .sort_by("doc_id")
    )

    feature_ids, is_sentence_start = (
        bags[name].combine_chunks() for name in ("cues", "opens_sentence")
    )
    is_sentence_start = is_sentence_start.flatten().to_numpy(zero_copy_only=False)
    bag_ids = feature_ids.value_parent_indices().to_numpy()[is_sentence_start]
    n_featureless = bags["n_sentences"].to_numpy() - np.bincount(
        bag_ids, minlength=len(bags)
    )
    instance_ids = np.cumsum(is_sentence_start) - 1
    return Bags(
        bags["label"].to_numpy(),
        n_featureless,
        bag_ids,
        instance_ids,
        feature_ids.flatten().to_numpy(),
    )


def _group_by_text(
    values: pa.Array, text_ids: np.ndarray, n_texts: int
) -> pa.ListArray:
    """Group `values` into one list per text. The indices in `text_ids` must be sorted ascending."""
    offsets = np.searchsorted(text_ids, np.arange(n_texts + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
