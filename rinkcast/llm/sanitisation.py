"""Redact PII and the terms that could disclose it, using only Spark expressions.

Masking an address is not enough if the surrounding words are unique to it. Following Sánchez and
Batet (2016), a protected entity e has information content -log p(e), of which a term t discloses
log(p(e | t) / p(e)). Both are estimated from document frequencies. A term that discloses too large
a share is generalised to its prefix, or redacted if the prefix also discloses too much.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkcast.frames import checkpoint_dataframe, union_all
from rinkcast.joins import broadcast_if_few, look_up
from rinkcast.llm.arrays import let
from rinkcast.llm.documents import (
    WORD_PATTERN,
    text_digest,
    text_or_empty,
    with_struct_fields,
)
from rinkcast.llm.identifiers import find_identifiers
from rinkcast.llm.lookups import skew_join, apply_bloom_filter
from rinkcast.llm.meetings import find_candidate_cooccurrences
from rinkcast.llm.spans import locate_matches, drop_nested_spans, replace_spans

TERM = "term"
REMOVED = "[REDACTED]"
SPANS_TYPE = "array<struct<kind:string,start:int,end:int,replacement:string>>"


@dataclass(frozen=True)
class DisclosureLimits:
    """Disclosure thresholds: a term may reveal at most `max_share` of an entity's information.

    In a single text, any rare word appears to identify the entity, so a term must co-occur with it
    in at least `min_texts` texts. These must differ, ignoring numbers, in the `context_words` on
    either side of the term's first occurrence, so near-duplicates count once. A generalised term
    keeps its first `stem_length` characters.
    """

    max_share: float = 0.9
    min_texts: int = 3
    context_words: int = 5
    stem_length: int = 3

    def generalised(self, word: Column) -> Column:
        return F.concat(F.left(word, F.lit(self.stem_length)), F.lit("*"))


def sanitise(
    docs: DataFrame, limits: DisclosureLimits = DisclosureLimits()
) -> DataFrame:
    """Add `pii_spans` and `sanitised_text`, the text with each span's replacement applied.

    Protected entities are detected by `find_identifiers`. Their spans come first, sorted by kind
    and start, and are masked with their kind, e.g. `[EMAIL]`. Spans of kind `term` follow: words
    outside any identifier that disclose an entity in the same text.

    All rows are preserved. Texts without an identifier, including null and empty ones, have no
    spans and pass through unchanged without a shuffle. Identical texts get identical results,
    regardless of id. Duplicates count in the probabilities, but only once towards `min_texts`.
    Texts are never truncated. Existing result columns are overwritten, other columns are
    preserved, and empty input returns no rows.
    """
    spans_df = _with_spans(docs, limits)
    row, spans = F.col("row"), F.col("spans")
    updated_row = row.withField("pii_spans", spans).withField(
        "sanitised_text", _redact_text(row, spans)
    )
    return spans_df.select(F.inline(F.array(updated_row)))


def redact(docs: DataFrame, limits: DisclosureLimits = DisclosureLimits()) -> DataFrame:
    """Replace `text` with its sanitised form, updating `n_chars` (if present) on changed rows."""
    row = F.col("row")
    spans = F.col("spans")
    text = F.col("text")
    redacted = F.struct(_redact_text(row, spans).alias("text"))
    updated_row = row.withField("text", text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    spans_df = with_struct_fields(_with_spans(docs, limits), redacted, ["text"])
    return spans_df.select(
        F.inline(F.array(F.when(F.size(spans) > 0, updated_row).otherwise(row)))
    )


def _redact_text(row: Column, spans: Column) -> Column:
    return F.when(F.size(spans) > 0, replace_spans(row.text, spans)).otherwise(row.text)


def _with_spans(docs: DataFrame, limits: DisclosureLimits) -> DataFrame:
    """Return each input row as a `row` struct, along with the `spans` to redact."""
    mentions = F.struct(find_identifiers(F.col("row.text")).alias("mentions"))
    scanned = with_struct_fields(
        docs.select(F.struct("*").alias("row")), mentions, ["mentions"]
    )
    no_spans = F.array().cast(SPANS_TYPE)
    clean_docs = scanned.where(F.size("mentions") == 0).select(
        "row", no_spans.alias("spans")
    )

    pii_docs = checkpoint_dataframe(scanned.where(F.size("mentions") > 0))
    pii_docs = pii_docs.select("*", "row.text").withColumn("text_digest", text_digest())
    masks = F.transform(
        "mentions",
        lambda m: F.struct(m.kind, m.start, m.end, F.printf(F.lit("[%S]"), m.kind)),
    )
    term_spans = F.when(
        F.isnotnull("terms"),
        F.filter(
            drop_nested_spans(F.concat("masks", "terms")),
            lambda span: span.kind == TERM,
        ),
    )
    annotated_docs = (
        look_up(
            pii_docs,
            _find_disclosing_spans(docs, pii_docs, limits),
            ["text_digest"],
            "left",
        )
        .withColumn("masks", masks.cast(SPANS_TYPE))
        .select("row", F.concat("masks", term_spans.otherwise(no_spans)))
    )
    return clean_docs.union(annotated_docs)


def _find_disclosing_spans(
    docs: DataFrame, pii_docs: DataFrame, limits: DisclosureLimits
) -> DataFrame:
    """Return, for each `text_digest`, the spans of `terms` that disclose an entity in that text."""
    subjects = broadcast_if_few(_extract_subjects(pii_docs, limits.min_texts))
    candidate_docs = pii_docs.drop("row").join(subjects, "text_digest", "left_semi")
    texts = checkpoint_dataframe(candidate_docs.distinct())
    disclosures = _find_disclosing_terms(
        docs, _extract_term_occurrences(texts, limits), subjects, limits
    )
    disclosures = broadcast_if_few(
        disclosures.select("text_digest", "clue", F.lit(True)).distinct()
    )

    word = F.col("value")
    words = texts.select(
        "text_digest", F.inline(locate_matches(F.col("text"), WORD_PATTERN))
    ).withColumns({"term": _hash_term(word), "stem": _hash_stem(word, limits)})
    matches = words.join(
        disclosures.toDF("text_digest", "term", "term_reveals"), ["text_digest", "term"]
    )
    matches = matches.join(
        disclosures.toDF("text_digest", "stem", "stem_reveals"),
        ["text_digest", "stem"],
        "left",
    )
    can_generalise = F.isnull("stem_reveals") & (F.length(word) > limits.stem_length)
    replacement = F.when(can_generalise, limits.generalised(word)).otherwise(REMOVED)
    spans = F.collect_list(F.struct(F.lit(TERM), "start", "end", replacement))
    return matches.groupBy("text_digest").agg(spans.cast(SPANS_TYPE).alias("terms"))


def _extract_subjects(pii_docs: DataFrame, min_texts: int) -> DataFrame:
    """Return (text, subject) pairs with row counts per text (`copies`) and subject (`subject_docs`).

    Entities that occur in exactly the same texts are indistinguishable by co-occurrence, so they
    are grouped into one `subject`, keyed by a hash of that set of texts.
    """
    entities = F.transform("mentions", lambda m: F.xxhash64(m.kind, m.value))
    mentions = pii_docs.select(
        "text_digest", F.explode(F.array_distinct(entities)).alias("entity")
    )
    mentions = checkpoint_dataframe(
        mentions.groupBy("text_digest", "entity").agg(F.count("*").alias("copies"))
    )
    entity_stats = mentions.groupBy("entity").agg(
        F.count("*").alias("n_texts"),
        F.sum("copies").alias("subject_docs"),
        F.bit_xor(F.xxhash64("text_digest")).alias("subject"),
    )
    frequent_entities = entity_stats.where(F.col("n_texts") >= min_texts)
    joined = skew_join(mentions, frequent_entities, "entity", "n_texts")
    return joined.select("text_digest", "copies", "subject", "subject_docs").distinct()


def _extract_term_occurrences(texts: DataFrame, limits: DisclosureLimits) -> DataFrame:
    """Return one row per text and word or stem hash (`clue`).

    `context` hashes the window around the first occurrence, and `is_open` is true if the term also
    occurs outside the masked identifiers.
    """

    def with_contexts(words: Column) -> Column:
        def build_occurrence(word: Column, pos: Column) -> Column:
            start = F.greatest(pos - limits.context_words, F.lit(0))
            window = F.slice(words, start + 1, pos + limits.context_words + 1 - start)
            context_hash = F.xxhash64(
                F.regexp_replace(F.array_join(window, " "), r"\b\d+\b", "0")
            )
            return F.struct(
                word.alias("word"), pos.alias("at"), context_hash.alias("near")
            )

        return F.transform(words, build_occurrence)

    blank_spans = F.transform(
        "mentions", lambda m: m.withField("replacement", F.lit(" "))
    )
    unmasked = F.array_distinct(_tokenize(replace_spans(F.col("text"), blank_spans)))
    occurrences = texts.select(
        "text_digest", F.inline(let(_tokenize(F.col("text")), with_contexts))
    )
    occurrences = union_all(
        [occurrences, texts.select("text_digest", F.explode(unmasked).alias("word"))]
    )
    term_hashes = F.array(_hash_term(F.col("word")), _hash_stem(F.col("word"), limits))
    return (
        occurrences.withColumn("clue", F.explode(term_hashes))
        .groupBy("text_digest", "clue")
        .agg(
            F.min_by("near", "at").alias("context"),
            F.bool_or(F.isnull("at")).alias("is_open"),
        )
    )


def _find_disclosing_terms(
    docs: DataFrame,
    occurrences: DataFrame,
    subjects: DataFrame,
    limits: DisclosureLimits,
) -> DataFrame:
    """Find `occurrences` (`text_digest`, `clue`) that disclose a subject, using counts over `docs`.

    Avoids a cross join of each text's terms and subjects. Terms too common to disclose even the
    text's rarest subject are pruned by document frequency. Terms that occur in exactly the same
    texts as a subject, such as names in a directory, are matched by the hash of that set. The rest
    go through the prefix filter in `find_candidate_cooccurrences`, and the remaining pairs are
    counted exactly.
    """
    text_stats = subjects.groupBy("text_digest", "copies").agg(
        F.count("*").alias("n_subjects"),
        F.min("subject_docs").alias("rarest"),
        F.max("subject_docs").alias("commonest"),
    )
    occurrences = checkpoint_dataframe(
        look_up(occurrences, broadcast_if_few(text_stats), ["text_digest"])
    )
    terms = occurrences.groupBy("clue").agg(
        F.count_distinct("context").alias("n_witnesses"),
        F.bool_or("is_open").alias("is_ever_open"),
        F.sum("copies").alias("exposed_docs"),
        F.bit_xor(F.xxhash64("text_digest")).alias("twin"),
    )
    has_min_support = F.col("n_witnesses") >= limits.min_texts
    terms = checkpoint_dataframe(terms.where(has_min_support & F.col("is_ever_open")))
    corpus_terms = apply_bloom_filter(
        docs.select(_explode_term_hashes(limits)), F.col("clue"), terms, F.col("clue")
    )
    term_stats = terms.join(
        corpus_terms.groupBy("clue").agg(F.count("*").alias("clue_docs")), "clue"
    )
    n_docs = F.lit(docs.count())

    def is_disclosing(joint_docs: Column, subject_docs: Column) -> Column:
        information = F.log(n_docs / subject_docs)
        return (
            information + F.log(joint_docs / F.col("clue_docs"))
            > limits.max_share * information
        )

    n_pii_docs = F.col("exposed_docs")
    candidates = term_stats.where(
        is_disclosing(n_pii_docs, F.lit(max(limits.min_texts, 1)))
    )
    candidates = look_up(
        occurrences, broadcast_if_few(candidates.drop("n_witnesses")), ["clue"]
    )
    may_disclose = is_disclosing(F.least(n_pii_docs, "commonest"), F.col("rarest"))
    subject_keys = subjects.selectExpr("subject AS twin", "true AS has_twin").distinct()
    candidates = checkpoint_dataframe(
        look_up(candidates.where(may_disclose), subject_keys, ["twin"], "left")
    )
    is_confirmed = F.isnotnull("has_twin") & is_disclosing(n_pii_docs, n_pii_docs)

    unconfirmed = candidates.where(~is_confirmed)
    cooccurrences = find_candidate_cooccurrences(
        unconfirmed, subjects.drop("copies"), limits.min_texts, is_disclosing
    )
    pairs = cooccurrences.groupBy("subject", "subject_docs", "clue", "clue_docs").agg(
        F.count_distinct("context").alias("n_witnesses"),
        F.sum("copies").alias("joint_docs"),
    )
    disclosing_pairs = pairs.where(
        has_min_support & is_disclosing(F.col("joint_docs"), F.col("subject_docs"))
    )
    disclosing_pairs = broadcast_if_few(disclosing_pairs.select("subject", "clue"))
    matches = cooccurrences.join(disclosing_pairs, ["subject", "clue"], "left_semi")
    return union_all([candidates.where(is_confirmed), matches])


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _hash_term(word: Column) -> Column:
    return F.xxhash64(F.lower(word))


def _hash_stem(word: Column, limits: DisclosureLimits) -> Column:
    return F.xxhash64(limits.generalised(F.lower(word)))


def _explode_term_hashes(limits: DisclosureLimits) -> Column:
    """Explode the text into one `clue` row per distinct hash of a lowercase word or its stem."""

    def hash_terms(terms: Column) -> Column:
        stems = F.transform(terms, lambda term: F.xxhash64(limits.generalised(term)))
        return F.array_union(F.transform(terms, lambda term: F.xxhash64(term)), stems)

    words = F.array_distinct(_tokenize(text_or_empty()))
    return F.explode(
        let(F.transform(words, lambda word: F.lower(word)), hash_terms)
    ).alias("clue")
