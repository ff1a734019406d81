"""Rule-based quality filtering at the document and host level.

If most of a host's documents fail a rule, its remaining documents are rejected too. Failure rates
are shrunk towards a beta prior fitted across all hosts, so a small host is not rejected because of
a few bad pages.
"""

import operator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkcast.frames import checkpoint_dataframe
from rinkcast.joins import broadcast_if_few, look_up
from rinkcast.llm.batches import with_computed_columns
from rinkcast.llm.documents import text_or_empty
from rinkcast.llm.lookups import skew_join
from rinkcast.sources.tables import require_columns

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = list(b"#*$%&|<>")
# Bytes excluded from the word character count: ASCII whitespace and UTF-8 continuation bytes.
_IGNORED_BYTES = [*b" \t\n\v\f\r", *range(0x80, 0xC0)]

# Bounds on the prior strength: at least Laplace smoothing's two pseudo-counts, and always finite.
_PRIOR_STRENGTHS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and the maximum failure rate allowed per host."""

    min_words: int = 50
    max_repeat_share: float = 0.5
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.5
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over a document's count columns."""
        n_words, (min_len, max_len) = F.col("n_words"), self.mean_word_length
        return {
            "too_short": n_words < self.min_words,
            "repeats_phrases": F.col("n_repeat_words")
            > self.max_repeat_share * n_words,
            "repeats_lines": F.col("n_dup_lines")
            > self.max_dup_line_share * F.col("n_lines"),
            "many_symbols": F.col("n_symbols") > self.max_symbols_per_word * n_words,
            "odd_word_length": ~F.col("word_chars").between(
                min_len * n_words, max_len * n_words
            ),
        }


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on a host's failure rate, with an effective sample size of `strength`."""

    mean: float
    strength: float

    def shrink(self, n_failed: Column, n_docs: Column) -> Column:
        return (n_failed + self.mean * self.strength) / (n_docs + self.strength)


def compute_text_counts(text: bytes) -> tuple[int, ...]:
    """Return the `COUNT_COLUMNS` values for a UTF-8 text, followed by its non-blank line count.

    Words are split on ASCII whitespace. A word counts as repeated if it is part of a trigram that
    occurs at least twice in the text.
    """
    words = text.split()
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = zip(words, words[1:], words[2:])
    first_seen = np.fromiter(map({}.setdefault, trigrams, count()), np.intp)
    repeat_starts = np.flatnonzero(np.bincount(first_seen)[first_seen] > 1)
    return (
        len(words),
        len(text) - int(byte_counts[_IGNORED_BYTES].sum()),
        int(byte_counts[_SYMBOLS].sum()),
        len(lines) - len(set(lines)),
        int(np.minimum(np.diff(repeat_starts, prepend=-3), 3).sum()),
        len(lines),
    )


def extract_host(source: Column) -> Column:
    """Extract a URL's lowercase host without `www.`, or null if absent. The scheme is optional."""
    without_scheme = F.regexp_replace(
        F.trim(source), r"^(\w+:)?//|(:\d+)?([/?#].*)?$", ""
    )
    host = F.lower(F.coalesce(F.try_parse_url(source, F.lit("HOST")), without_scheme))
    return F.nullif(F.regexp_replace(host, r"^www\.", ""), F.lit(""))


def check_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each row's `doc_id`, `host`, counts, rule flags, and `failed` if any flag is set."""
    require_columns(docs, ["doc_id", "source", "text"], "the corpus")
    return _with_rule_flags(
        docs.select("doc_id", extract_host(F.col("source")).alias("host"), "text"),
        rules,
    )


def fit_beta_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta-binomial model to per-host `n_failed` and `n_docs` by the method of moments.

    Hosts are weighted equally, so a large host cannot dominate the prior. The less the rates vary
    beyond sampling noise, the stronger the prior.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    moments = host_stats.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n_docs")))
    mean, variance, mean_inverse_size = moments.first()
    min_strength, max_strength = _PRIOR_STRENGTHS
    if mean in (None, 0, 1) or mean_inverse_size == 1:
        return BetaPrior(mean or 0.0, min_strength)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    strength = 1 / correlation - 1 if correlation > 0 else max_strength
    return BetaPrior(mean, min(max(strength, min_strength), max_strength))


def evaluate_hosts(
    checked_docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate `check_documents` by host: failures per rule, smoothed rate and `host_rejected`.

    Documents without a host are unrelated, so the null host is excluded from the prior fit and is
    never rejected.
    """
    host_stats = checkpoint_dataframe(
        checked_docs.groupBy("host").agg(
            F.count("*").alias("n_docs"),
            *(
                F.count_if(flag).alias(f"n_{flag}")
                for flag in ("failed", *rules.failures())
            ),
        )
    )
    has_host = F.col("host").isNotNull()
    rate = fit_beta_prior(host_stats.where(has_host)).shrink(
        F.col("n_failed"), F.col("n_docs")
    )
    is_rejected = has_host & (rate > rules.max_host_failure_rate)
    return host_stats.withColumns(
        {"host_failure_rate": rate, "host_rejected": is_rejected}
    )


def apply_host_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Join `check_documents` rows to their host results, setting `kept` when both pass.

    Returns one row per input row, so duplicates are counted separately and empty input returns no
    rows. Null and empty texts have no words and fail. A host exactly at the threshold is accepted.
    Only `doc_id`, `source` and `text` are read, and no text is shuffled. A task needs about 34
    bytes per byte of its longest text.
    """
    checked_docs = checkpoint_dataframe(check_documents(docs, rules))
    host_results = evaluate_hosts(checked_docs, rules).select(
        "host", F.col("n_docs").alias("host_docs"), "host_failure_rate", "host_rejected"
    )
    joined = skew_join(checked_docs, host_results, "host", "host_docs")
    return joined.withColumn("kept", ~F.col("failed") & ~F.col("host_rejected"))


def filter_by_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the input rows that `apply_host_rules` marks as `kept`, with all columns unchanged.

    Counts are recomputed for documents on accepted hosts to avoid joining the texts by id.
    """
    host_results = evaluate_hosts(check_documents(docs, rules), rules)
    rejected_hosts = broadcast_if_few(
        host_results.where("host_rejected").select("host")
    )
    rows = docs.select(
        F.struct("*").alias("row"), extract_host(F.col("source")).alias("host"), "text"
    )
    accepted_host_rows = look_up(rows, rejected_hosts, ["host"], "left_anti")
    return (
        _with_rule_flags(accepted_host_rows, rules).where("NOT failed").select("row.*")
    )


def _with_rule_flags(df: DataFrame, rules: QualityRules) -> DataFrame:
    """Replace the `text` column with its counts and rule failure flags."""
    counts_df = with_computed_columns(
        df,
        text_or_empty().cast("binary"),
        lambda texts: [compute_text_counts(text) for text in texts.to_pylist()],
        ", ".join(f"{name} long" for name in (*COUNT_COLUMNS, "n_lines")),
    )
    failures = rules.failures()
    failed = reduce(operator.or_, failures.values())
    return counts_df.drop("text").withColumns({**failures, "failed": failed})
