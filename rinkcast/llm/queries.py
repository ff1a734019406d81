"""Named queries that apply each corpus operator to a directory of tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkcast.errors import InputError
from rinkcast.frames import spread
from rinkcast.llm import (
    bpe,
    language_id,
    quality_model,
    quality_rules,
    sanitisation,
    sharding,
)
from rinkcast.llm.decontamination import flag_contaminated
from rinkcast.llm.documents import id_fold, load_corpus_table, text_or_empty
from rinkcast.llm.identifiers import IDENTIFIER_KINDS
from rinkcast.llm.licenses import scan_licenses
from rinkcast.llm.merkle import Manifest
from rinkcast.llm.periodic_runs import detect_runs, summarize_runs
from rinkcast.llm.simhash import group_near_duplicates
from rinkcast.llm.toxicity import score_toxicity, train_toxicity_model

N_SHARDS = 8
TOXICITY_THRESHOLD = 0.7
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def load_multilingual_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the `RANK_FILE` vocabulary from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {RANK_FILE}")
    return bpe.Tokenizer.from_rank_file(os.path.join(tokenizer_dir, RANK_FILE))


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_corpus_table(spark, data_dir, "documents")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = spread(_load_documents(spark, data_dir))
    labels = load_corpus_table(spark, data_dir, "labels")
    held_out = id_fold(3).eqNullSafe(1)
    model = quality_model.train_quality_model(docs, labels.where(~held_out))
    score = F.col("quality_score")
    return quality_model.score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = spread(_load_documents(spark, data_dir))
    held_out = id_fold(5).eqNullSafe(0)
    profiles = language_id.train_profiles(docs.where(~held_out))
    return language_id.identify_languages(docs, profiles).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def host_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, short-or-repetitive flag, `kept` flag and host results."""
    return quality_rules.apply_host_rules(
        spread(_load_documents(spark, data_dir))
    ).select(
        "doc_id",
        *quality_rules.COUNT_COLUMNS,
        F.expr("too_short OR repeats_phrases").alias("base_failed"),
        "kept",
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(spread(_load_documents(spark, data_dir)))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with its expected size and checksum.

    Shards are balanced by byte size. Adding a shard would move every boundary, so `grown_shard`
    is null.
    """
    records = _load_documents(spark, data_dir).select(
        "doc_id",
        sharding.stored_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    assignments = sharding.assign_shards(
        records, N_SHARDS, F.col("size"), records.columns
    )
    return assignments.selectExpr(
        *records.columns,
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark overlap per document, with the item count, span and matching word count."""
    benchmark = load_corpus_table(spark, data_dir, "benchmark")
    flagged = flag_contaminated(_load_documents(spark, data_dir), benchmark)
    overlap_columns = ("first_word", "end_word", "agreeing_words")
    return flagged.select("doc_id", "contaminated", "n_items", *overlap_columns)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = spread(_load_documents(spark, data_dir))
    encoded = bpe.encode_documents(docs, load_multilingual_tokenizer(), decode=True)
    digests = bpe.with_token_digests(encoded)
    return digests.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, their span digest, and all PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    docs = _load_documents(spark, data_dir).select("doc_id", "text")
    return sanitisation.sanitise(docs).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the matching passages."""
    return scan_licenses(spread(_load_documents(spark, data_dir))).select(
        "doc_id",
        (F.size("licenses") > 0).alias("has_license"),
        "licenses",
        "license_category",
        "license_matches",
    )


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's leaf in the Merkle manifest and its inclusion proof."""
    return Manifest.of(_load_documents(spark, data_dir)).proofs()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and toxic sentences, holding out a third of the labels."""
    docs = _load_documents(spark, data_dir)
    labels = load_corpus_table(spark, data_dir, "labels")
    held_out = id_fold(3).eqNullSafe(1)
    model = train_toxicity_model(docs, labels.where(~held_out))
    score = F.col("toxicity_score")
    return score_toxicity(spread(docs.select("doc_id", "text")), model).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxic_sentences",
    )


def repeated_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic run count and the run with the most repetitions."""
    return summarize_runs(detect_runs(spread(_load_documents(spark, data_dir))))
