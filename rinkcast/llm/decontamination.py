"""Detect benchmark contamination in training text with spaced seeds, using only Spark expressions.

A seed hashes the words selected by a mask and skips the rest. Matching seeds align a document with
a benchmark item, and the surrounding words are then compared to verify the overlap. Matching
ignores case, punctuation and whitespace.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkcast.errors import InputError
from rinkcast.frames import checkpoint_dataframe
from rinkcast.joins import broadcast_if_few, look_up
from rinkcast.llm.documents import document_key, join_documents, text_or_empty
from rinkcast.llm.lookups import apply_bloom_filter

# A seed and its context take about 250 bytes.
MAX_BROADCAST_SEEDS = 200_000

# The Unicode blocks of scripts that are written without spaces: Thai, Lao, Myanmar, Khmer, kana and
# Chinese characters. Each of their characters counts as a word.
_UNSPACED_SCRIPTS = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u30FF\u3400-\u9FFF\uF900-\uFAFF"
    r"\uFF66-\uFF9F\x{20000}-\x{3FFFF}"
)
_LETTER = r"\p{L}\p{M}\p{N}"
_WORD_PATTERN = (
    f"[a-z[{_LETTER}&&[^{_UNSPACED_SCRIPTS}]]]+|[{_UNSPACED_SCRIPTS}&&[{_LETTER}]]"
)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as `window` aligned words with at most `max_substitutions` mismatches.

    Positions past the end of either text count as mismatches. An item too short to meet this rule
    overlaps if it occurs in full and unchanged, with no minimum length. The masks are rejected
    unless one of them fits every possible placement of substitutions, so no overlap is missed.
    """

    window: int = 16
    max_substitutions: int = 3
    masks: tuple[str, ...] = ("1110111", "111010000011")

    def __post_init__(self) -> None:
        if not self.masks or not all(
            re.fullmatch("1([01]*1)?", mask) for mask in self.masks
        ):
            raise InputError("a mask consists of 0 and 1, and begins and ends with 1")
        if not self.shortest_span <= self.min_agreeing <= self.window <= 32:
            raise InputError("need shortest mask <= agreeing words <= window <= 32")
        mask_placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substitutions in combinations(range(self.window), self.max_substitutions):
            if not any(
                positions.isdisjoint(substitutions) for positions in mask_placements
            ):
                raise InputError(
                    f"the masks miss an overlap with substitutions at {substitutions}"
                )

    @property
    def min_agreeing(self) -> int:
        return self.window - self.max_substitutions

    @property
    def shortest_span(self) -> int:
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - self.shortest_span


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per `document` key and overlapping `item_id`.

    `first_word` and `end_word` (0-based, end exclusive) bound the document's matching words.
    `agreeing_words` is the highest match count in any window, which distinguishes short items from
    long ones. Every item with at least one word is searched; null and empty texts never match.
    Texts are never truncated and take eight bytes per word.

    A fixed-size Bloom filter drops seeds absent from the benchmark on the map side. If the
    benchmark is too large to broadcast, only the remaining seeds are shuffled, never the text. A
    passage shared by several items is verified once and then attributed to each of them.
    """
    windows, item_groups = _find_overlapping_windows(docs, benchmark, rule)
    per_group = windows.groupBy("document", "owners").agg(*_overlap_aggregates())
    return (
        look_up(per_group, item_groups, ["owners"])
        .groupBy("document", "item_id")
        .agg(*_overlap_aggregates())
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add `contaminated`, `n_items` and the `find_overlaps` metrics aggregated over all items.

    The metrics are null for documents without overlaps. Every row is kept and checked on its own
    text, even if its id is null or duplicated. An empty benchmark flags nothing, and empty input
    returns no rows. Other columns are kept unless they share an output column's name.
    """
    overlaps = find_overlaps(docs, benchmark, rule)
    per_document = overlaps.groupBy("document").agg(
        F.count("*").alias("n_items"), *_overlap_aggregates()
    )
    flagged = join_documents(docs, broadcast_if_few(per_document), "left")
    return flagged.withColumns(
        {
            "contaminated": F.isnotnull("n_items"),
            "n_items": F.coalesce("n_items", F.lit(0)),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag and return the rest unchanged."""
    windows, _ = _find_overlapping_windows(docs, benchmark, rule)
    contaminated_keys = windows.select("document").distinct()
    return join_documents(docs, broadcast_if_few(contaminated_keys), "left_anti")


def _find_overlapping_windows(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, DataFrame]:
    """Return the overlapping windows and a lookup table from `owners` to `item_id`.

    `owners` is a hash that identifies the group of items sharing a window's passage.
    """
    passages, short_lengths = _passages(benchmark, rule)
    passage_keys = ["seed", "expected", "needed"]
    group_id = F.bit_xor(F.xxhash64("item_id", F.isnull("item_id"))).alias("owners")
    seed_index = checkpoint_dataframe(passages.groupBy(*passage_keys).agg(group_id))
    item_groups = (
        look_up(passages, seed_index, passage_keys)
        .select("owners", "item_id")
        .distinct()
    )

    seeds = _generate_seeds(
        docs.select(document_key(), _word_hashes(rule)), rule, short_lengths
    )
    candidates = apply_bloom_filter(seeds, F.col("seed"), seed_index, F.col("seed"))
    hits = candidates.select(
        "document", "at", "seed", _seed_context(rule).alias("found")
    ).join(
        (
            F.broadcast(seed_index)
            if seed_index.count() <= MAX_BROADCAST_SEEDS
            else seed_index
        ),
        "seed",
    )

    # Bit n of `match_bits` is set if both texts have the same word at position n of the context.
    match_bits = F.aggregate(
        F.reverse(
            F.zip_with("found", "expected", lambda found, expected: found == expected)
        ),
        F.lit(0).cast("long"),
        lambda acc, is_match: 2 * acc + F.when(is_match, 1).otherwise(0),
    )
    window_masks = [(2**rule.window - 1) << start for start in range(rule.lead + 1)]
    window_bits = F.array(
        *(F.col("agreement").bitwiseAND(mask) for mask in window_masks)
    )
    windows = hits.withColumn("agreement", match_bits).withColumn(
        "bits", F.explode(window_bits)
    )
    context_start = F.col("at") - rule.lead
    overlapping = windows.where(F.bit_count("bits") >= F.col("needed")).select(
        "document",
        "owners",
        (context_start + F.expr("bit_count((bits & -bits) - 1)")).alias("first_word"),
        (context_start + F.length(F.bin("bits"))).alias("end_word"),
        F.bit_count("bits").alias("agreeing_words"),
    )
    return overlapping, item_groups


def _passages(benchmark: DataFrame, rule: OverlapRule) -> tuple[DataFrame, list[int]]:
    """Return each item's seeds with their context, and the lengths of items too short for any mask."""
    n_words = _n_words(rule)
    items = checkpoint_dataframe(benchmark.select("item_id", _word_hashes(rule)))
    short_items = items.where(n_words.between(1, rule.shortest_span - 1))
    short_lengths = sorted(
        length for (length,) in short_items.select(n_words).distinct().collect()
    )
    seeds = _generate_seeds(items, rule)
    for length in short_lengths:
        items_of_length = short_items.where(n_words == length).withColumn(
            "at", F.lit(0)
        )
        seeds = seeds.union(
            items_of_length.withColumn("seed", _hash_seed("1" * length, rule))
        )
    min_matches = F.least(n_words, F.lit(rule.min_agreeing)).alias("needed")
    passages = seeds.select(
        "seed", _seed_context(rule).alias("expected"), min_matches, "item_id"
    )
    return checkpoint_dataframe(passages.distinct()), short_lengths


def _overlap_aggregates() -> list[Column]:
    aggregations = {"first_word": F.min, "end_word": F.max, "agreeing_words": F.max}
    return [agg_func(name).alias(name) for name, agg_func in aggregations.items()]


def _word_hashes(rule: OverlapRule) -> Column:
    """Return the hashed `words`, left-padded with nulls so the first seed has a full context."""
    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)
    padding = F.array_repeat(F.lit(None).cast("long"), rule.lead)
    return F.concat(padding, F.transform(words, lambda word: F.xxhash64(word))).alias(
        "words"
    )


def _n_words(rule: OverlapRule) -> Column:
    return F.size("words") - rule.lead


def _seed_context(rule: OverlapRule) -> Column:
    """Return the slice of `words` that covers every window containing the seed."""
    return F.slice("words", F.col("at") + 1, rule.lead + rule.window)


def _generate_seeds(
    df: DataFrame, rule: OverlapRule, short_lengths: Sequence[int] = ()
) -> DataFrame:
    """Generate one seed row per mask and position (`at`) where the mask fits in the text.

    Each value in `short_lengths` adds a contiguous mask of that length.
    """
    masks = [*rule.masks, *("1" * length for length in short_lengths)]
    position, n_words = F.col("at"), _n_words(rule)
    seeds = F.array(
        *(
            F.when(position + len(mask) <= n_words, _hash_seed(mask, rule))
            for mask in masks
        )
    )
    positions = F.sequence(
        F.lit(0), F.greatest(n_words - min(map(len, masks)), F.lit(0))
    )
    exploded = df.withColumn("at", F.explode(positions))
    return exploded.withColumn("seed", F.explode(seeds)).where("seed IS NOT NULL")


def _hash_seed(mask: str, rule: OverlapRule) -> Column:
    selected_words = (
        F.get("words", F.col("at") + (rule.lead + offset))
        for offset in _mask_offsets(mask)
    )
    return F.xxhash64(F.lit(int(mask, 2)), *selected_words)
