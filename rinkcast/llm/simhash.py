"""Near-duplicate detection using SimHash (Charikar, 2002) over word shingles."""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkcast.errors import InputError
from rinkcast.frames import checkpoint_dataframe
from rinkcast.joins import broadcast_if_few
from rinkcast.llm.anchors import build_fingerprint_edges
from rinkcast.llm.batches import with_computed_columns
from rinkcast.llm.components import connected_components
from rinkcast.llm.documents import document_key, join_documents, text_or_empty
from rinkcast.llm.lookups import skew_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Hashing uses over 100 bytes per word, so long texts are processed in chunks of about this size.
SECTION_BYTES = 1 << 16

_WORD_END = re.compile(rb"\s|\Z")


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Only A-Z are lowercased, and words are split only on ASCII whitespace. Repeated shingles count
    once per occurrence. A text with fewer than `shingle_words` words is treated as one shingle,
    and a text with no words hashes to 0.
    """
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in _split_into_chunks(text):
        words += chunk.lower().split()
        n_complete = max(len(words) - shingle_words + 1, 0)
        bit_counts += _count_set_bits(
            zip(*(islice(words, offset, None) for offset in range(shingle_words)))
        )
        n_shingles, words = n_shingles + n_complete, words[n_complete:]
    if words and not n_shingles:
        bit_counts = _count_set_bits([words])
        n_shingles = 1
    return np.packbits(bit_counts > n_shingles // 2).view(np.int64).item()


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add `fingerprint`, the `simhash` of the full text. Null text is treated as empty."""
    if shingle_words < 1:
        raise InputError("a shingle needs at least one word")
    return with_computed_columns(
        docs,
        text_or_empty().cast("binary"),
        lambda texts: [(simhash(text, shingle_words),) for text in texts.to_pylist()],
        "fingerprint long",
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components of near-duplicates.

    Two fingerprints are linked if their Hamming distance is at most `max_distance`.

    Returns one row per input row with `doc_id`, the `document` key, `fingerprint`, `component_id`
    (the component's smallest ID, or null if all are null), `component_size` in rows, and
    `is_representative`. The representative is the document with the smallest ID, with ties broken
    by smallest text digest; its exact duplicates are flagged too.

    Texts with no words have fingerprint 0 and are linked like any other. Only `doc_id` and `text`
    are read. Fingerprints are deduplicated before the search. Empty input returns no rows.
    """
    fingerprinted_df = with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    keyed_df = checkpoint_dataframe(
        fingerprinted_df.select("doc_id", document_key(), "fingerprint")
    )
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "document")
    agg_exprs = (F.count("*").alias("n_rows"), F.min(sort_key).alias("first"))
    distinct_df = checkpoint_dataframe(keyed_df.groupBy("fingerprint").agg(*agg_exprs))

    roots_df = connected_components(build_fingerprint_edges(distinct_df, max_distance))
    joined_df = distinct_df.join(
        roots_df.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    members_df = checkpoint_dataframe(
        joined_df.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    components_df = members_df.groupBy("root").agg(
        F.sum("n_rows").alias("component_size"),
        F.min("first")["document"].alias("representative"),
    )
    lookup_df = skew_join(
        members_df.drop("first"), components_df, "root", "component_size"
    )
    return skew_join(keyed_df, lookup_df.drop("root"), "fingerprint", "n_rows").select(
        *keyed_df.columns,
        F.col("representative.doc_id").alias("component_id"),
        "component_size",
        (F.col("document") == F.col("representative")).alias("is_representative"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one representative row, unchanged, per `group_near_duplicates` component.

    Among rows with the same ID and text, keep the one that sorts first when cast to a string.
    """
    grouped_df = group_near_duplicates(docs, shingle_words, max_distance)
    counts_df = grouped_df.groupBy("document", "is_representative").count()
    duplicate_keys_df = broadcast_if_few(
        counts_df.where("NOT is_representative OR count > 1")
    )
    unique_df = join_documents(docs, duplicate_keys_df.select("document"), "left_anti")
    representative_keys_df = duplicate_keys_df.where("is_representative").select(
        "document"
    )
    exact_duplicates_df = join_documents(docs, representative_keys_df, "left_semi")
    keyed_df = exact_duplicates_df.select(document_key(), F.struct("*").alias("row"))
    deduplicated_df = keyed_df.groupBy("document").agg(
        F.min_by("row", F.col("row").cast("string")).alias("row")
    )
    return unique_df.union(deduplicated_df.select("row.*"))


def _split_into_chunks(text: bytes) -> Iterator[bytes]:
    """Yield consecutive chunks of the text, splitting only at word boundaries."""
    start = 0
    while start < len(text):
        end = _WORD_END.search(text, start + SECTION_BYTES).end()
        yield text[start:end]
        start = end


def _count_set_bits(shingles: Iterable[Sequence[bytes]]) -> np.ndarray:
    """Count how many shingle hashes have each of the 64 bits set."""
    shingle_bytes = map(b" ".join, shingles)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingle_bytes, repeat(HASH_SEED)), np.uint64
    )
    return (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
