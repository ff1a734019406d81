"""Detect and collapse periodic runs: consecutive repetitions of the same word sequence."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkcast.errors import InputError
from rinkcast.llm.batches import with_computed_columns
from rinkcast.llm.documents import text_or_empty
from rinkcast.llm.grammar import find_runs, re_pair

MIN_REPEATS = 4
MIN_WORDS = 6

_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed_text string"
)


def detect_runs(
    docs: DataFrame, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Add `runs` and `collapsed_text` columns computed from each full text, without a shuffle.

    Words are split on ASCII whitespace and indexed from 0. Each run has a `start`, a `length` and
    a minimal `period`, which is unbounded. A run spans at least `min_words` words and `min_repeats`
    periods, and is maximal: no adjacent word extends it. Runs may overlap and are sorted by start,
    then period. The collapsed text drops every word that falls after the first period of a run
    containing it, and joins the rest with single spaces. Words are compared exactly, not by hash.

    Null or blank texts have no runs and collapse to an empty string. Duplicate rows get identical
    results. A task needs up to about 400 bytes per word of its longest text. Other columns are
    preserved, existing result columns are overwritten, and empty input returns no rows.
    """
    if min_repeats < 2:
        raise InputError("a run has two periods or more")
    compute = partial(runs_of_texts, min_repeats=min_repeats, min_words=min_words)
    return with_computed_columns(docs, text_or_empty(), compute, _RESULT_SCHEMA)


def strongest_run(runs: Column) -> Column:
    """Return the run with the highest length-to-period ratio, or null if there are no runs.

    Ratios are compared exactly, and ties go to the first run.
    """

    def max_by_exponent(best: Column, run: Column) -> Column:
        return F.when(
            run.length * best.period > best.length * run.period, run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_exponent)


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Return the run count, strongest run and result digests for each row of `detect_runs`."""
    lines = F.transform(
        "runs",
        lambda run: F.format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    return runs_df.withColumn("strongest", strongest_run(F.col("runs"))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def runs_of_texts(texts: pa.Array, min_repeats: int, min_words: int) -> pa.StructArray:
    """Compute the runs and collapsed text for each entry in a batch of `texts`."""
    pieces = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(pieces.flatten(), "")
    words = pieces.flatten().filter(is_word)
    text_ids = pc.list_parent_indices(pieces).filter(is_word).to_numpy()
    offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    vocab_ids = words.dictionary_encode().indices.to_numpy()
    ids = (
        pa.array(text_ids * len(words) + vocab_ids)
        .dictionary_encode()
        .indices.to_numpy()
    )

    starts, ends, periods = find_runs(
        ids, re_pair(ids, offsets), min_repeats, min_words
    )
    fields = [starts - offsets[text_ids[starts]], ends - starts, periods]
    runs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    n_starts, n_ends = (
        np.bincount(pos, minlength=len(ids) + 1) for pos in (starts + periods, ends)
    )
    keep_idx = np.flatnonzero(np.cumsum(n_starts - n_ends)[:-1] == 0)

    def group_by_text(values: pa.Array, indices: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.searchsorted(indices, offsets).astype(np.int32), values
        )

    collapsed = pc.binary_join(
        group_by_text(words.take(keep_idx), keep_idx), pa.scalar(" ", words.type)
    )
    results = {"runs": group_by_text(runs, starts), "collapsed_text": collapsed}
    return pa.StructArray.from_arrays(results.values(), list(results))
