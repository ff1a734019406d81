"""Find co-occurrences of clues and the subjects they may disclose, using a prefix-filter join.

A directory-style text can mention thousands of subjects and contain thousands of words, so
generating all pairs is quadratic. Instead, each clue's texts are ordered by subject count. Those
with the most subjects form the tail, which is limited so that it cannot disclose a subject on its
own. Any disclosed subject must therefore also occur in the remaining texts, the prefix, and only
those are joined in full.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkcast.joins import broadcast_if_few, look_up

# Tests whether a clue with document frequency `clue_docs` discloses a subject, given the number of
# documents containing both and the subject's document frequency.
DisclosurePredicate = Callable[[Column, Column], Column]

# Texts with similar subject counts are hashed into this many rank buckets. This caps each clue at
# 32 * _N_BUCKETS ranks, regardless of how many texts contain it.
_N_BUCKETS = 64


def find_candidate_cooccurrences(
    clues: DataFrame,
    subjects: DataFrame,
    min_texts: int,
    is_disclosure: DisclosurePredicate,
) -> DataFrame:
    """Return a subset of the `clues`-`subjects` join that includes all rows of disclosing pairs.

    `clues` has one row per (`text_digest`, `clue`), with `clue_docs` and the text's `copies` and
    `n_subjects`. `subjects` has one row per (`text_digest`, `subject`), with `subject_docs`. The
    join key is `text_digest`. A pair is disclosing if it co-occurs in at least `min_texts` texts
    and satisfies `is_disclosure`. The predicate must be monotonic: non-decreasing in shared
    documents and non-increasing in documents that contain only the subject.
    """
    bucket = F.pmod(F.xxhash64("text_digest"), F.lit(_N_BUCKETS))
    ranked = clues.withColumn(
        "rank", F.floor(F.log2("n_subjects")) * _N_BUCKETS + bucket
    )
    with_tail_stats = look_up(
        ranked,
        broadcast_if_few(_compute_tail_stats(ranked, min_texts, is_disclosure)),
        ["clue"],
        "left",
    )
    has_tail = F.isnotnull("tail_rank")
    is_in_tail = has_tail & (F.col("rank") >= F.col("tail_rank"))
    prefix_matches = with_tail_stats.where(~is_in_tail).join(subjects, "text_digest")

    pair_cols = ["clue", "subject", "subject_docs"]
    upper_bounds = (
        prefix_matches.where(has_tail)
        .groupBy(*pair_cols, "clue_docs")
        .agg(
            (F.count("*") + F.max("tail_texts")).alias("n_texts"),
            (F.sum("copies") + F.max("tail_docs")).alias("n_docs"),
        )
    )
    may_disclose = is_disclosure(
        F.least("n_docs", "subject_docs"), F.col("subject_docs")
    )
    candidates = upper_bounds.where(
        (F.col("n_texts") >= min_texts) & may_disclose
    ).select(*pair_cols)
    tail_candidates = look_up(
        with_tail_stats.where(is_in_tail), broadcast_if_few(candidates), ["clue"]
    )
    tail_matches = tail_candidates.join(
        subjects, ["text_digest", "subject"], "left_semi"
    )
    return prefix_matches.unionByName(tail_matches).select(
        *clues.columns, "subject", "subject_docs"
    )


def _compute_tail_stats(
    ranked: DataFrame, min_texts: int, is_disclosure: DisclosurePredicate
) -> DataFrame:
    """Return `tail_rank` (the lowest rank), `tail_texts` and `tail_docs` per `clue` with a tail.

    A tail of `min_texts` or more texts contains at most half of the documents a disclosure
    requires. Few pairs reach the other half in the prefix, which limits lookups in long tails.
    Single-subject texts are excluded from tails because joining them costs no more than a lookup.
    """
    multi_subject = ranked.where(F.col("n_subjects") > 1)
    rank_counts = multi_subject.groupBy("clue", "clue_docs", "rank").agg(
        F.count("*").alias("n_texts"), F.sum("copies").alias("n_docs")
    )
    window = Window.partitionBy("clue").orderBy(F.desc("rank"))
    running_totals = {name: F.sum(name).over(window) for name in ("n_texts", "n_docs")}
    doubled_docs = 2 * F.col("n_docs")
    is_below_threshold = (F.col("n_texts") < min_texts) | ~is_disclosure(
        doubled_docs, doubled_docs
    )
    return (
        rank_counts.withColumns(running_totals)
        .where(is_below_threshold)
        .groupBy("clue")
        .agg(
            F.min("rank").alias("tail_rank"),
            F.max("n_texts").alias("tail_texts"),
            F.max("n_docs").alias("tail_docs"),
        )
    )
