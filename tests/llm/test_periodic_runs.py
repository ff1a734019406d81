"""Test periodic run detection against brute force, and the grammar against naive Re-Pair."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rinkcast.errors import InputError
from rinkcast.llm import grammar
from rinkcast.llm.periodic_runs import detect_runs, runs_of_texts, summarize_runs
from tests.llm import made_up
from tests.support import get_physical_plan

# Nested repeats over a small vocabulary produce overlapping and nested runs.
NESTED_REPEATS = st.recursive(
    st.lists(st.sampled_from("abc"), max_size=4),
    lambda parts: st.lists(st.tuples(parts, st.integers(1, 6)), max_size=3).map(
        lambda repeats: [word for part, count in repeats for word in part * count][:300]
    ),
    max_leaves=8,
)


def find_runs_brute_force(
    text: str | None, min_repeats: int = 4, min_words: int = 6
) -> dict:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    period_by_span = {}
    ids = np.unique(np.array(words, object), return_inverse=True)[1]
    for period in range(1, len(words) // min_repeats + 1):
        matches = (ids[:-period] == ids[period:]).tobytes()
        min_matches = max(min_words, min_repeats * period) - period
        for match in re.finditer(b"\x01{%d,}" % min_matches, matches):
            period_by_span.setdefault((match.start(), match.end() + period), period)
    runs = sorted(
        (start, period, end) for (start, end), period in period_by_span.items()
    )
    dropped = {pos for start, period, end in runs for pos in range(start + period, end)}
    return {
        "runs": [
            {"start": s, "length": end - s, "period": period} for s, period, end in runs
        ],
        "collapsed_text": " ".join(
            word for pos, word in enumerate(words) if pos not in dropped
        ),
    }


def find_runs_locally(
    texts: list[str], min_repeats: int = 4, min_words: int = 6
) -> list[dict]:
    return runs_of_texts(
        pa.array(texts, pa.string()), min_repeats, min_words
    ).to_pylist()


@settings(max_examples=300, deadline=None)
@given(st.lists(NESTED_REPEATS, max_size=4), st.sampled_from([(4, 6), (2, 2), (3, 10)]))
def test_runs_match_brute_force(sequences, thresholds):
    texts = [" ".join(words) for words in sequences]
    assert find_runs_locally(texts, *thresholds) == [
        find_runs_brute_force(text, *thresholds) for text in texts
    ]


def test_self_similar_texts_match_brute_force_with_small_batches(monkeypatch):
    monkeypatch.setattr(grammar, "_PERIODS_AT_ONCE", 50)
    previous, fibonacci = "a", "ab"
    while len(fibonacci) < 2000:
        previous, fibonacci = fibonacci, fibonacci + previous
    thue_morse = ["ab"[i.bit_count() % 2] for i in range(2048)]
    growing_runs = "".join("a" * length + "b" for length in range(60))
    random_words = random.Random(1).choices("ab", k=3000)
    texts = [
        " ".join(words)
        for words in (
            fibonacci,
            thue_morse,
            growing_runs,
            random_words,
            growing_runs[:99] * 9,
        )
    ]
    for thresholds in ((4, 6), (2, 2)):
        assert find_runs_locally(texts, *thresholds) == [
            find_runs_brute_force(text, *thresholds) for text in texts
        ]


@settings(max_examples=200, deadline=None)
@given(NESTED_REPEATS)
def test_grammar_is_consistent_with_naive_re_pair(words):
    ids = np.unique(np.array(words, object), return_inverse=True)[1]
    starts, ends, rules = grammar.re_pair(ids, np.array([0, len(ids)]))
    symbols = {pos: word for pos, word in enumerate(words)}
    while True:
        positions, pairs = [*symbols, len(words)], {}
        for start, boundary, end in zip(positions, positions[1:], positions[2:]):
            non_overlapping = pairs.setdefault((symbols[start], symbols[boundary]), [])
            if not non_overlapping or non_overlapping[-1][1] != start:
                non_overlapping.append((start, boundary, end))
        max_count = max(map(len, pairs.values()), default=0)
        if max_count < 2:
            break
        pair, nodes = next(
            (pair, nodes)
            for pair, nodes in pairs.items()
            if len(nodes) == max_count
            and all(
                (starts[b], ends[b], rules[b]) == (s, e, nodes[0][1])
                for s, b, e in nodes
            )
        )
        for start, boundary, _ in nodes:
            symbols[start] = pair
            del symbols[boundary]
    rule_counts = Counter(rules[1 : len(words)].tolist())
    assert [
        pos for pos in range(1, len(words)) if rule_counts[rules[pos]] == 1
    ] == list(symbols)[1:]


def test_detects_long_periods_and_long_runs_in_full():
    period = [f"w{i}" for i in range(30_000)]
    texts = [" ".join(["start", *period * 4, *period[:7], "end"]), "la " * 300_000]
    long_period, single_word = find_runs_locally(texts)
    assert long_period["runs"] == [{"start": 1, "length": 120_007, "period": 30_000}]
    assert long_period["collapsed_text"] == " ".join(["start", *period, "end"])
    assert single_word["runs"] == [{"start": 0, "length": 300_000, "period": 1}]
    assert single_word["collapsed_text"] == "la"


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    repetitive_texts = ["x\ty\x0bx\x0cy\rx\ny  x y ", "a a a", "a a a", "é\xa0é " * 6]
    rows = made_up.make_edge_case_documents() + made_up.numbered(repetitive_texts)
    docs_df = made_up.with_clashing_columns(
        made_up.make_df(spark, rows), "runs", "collapsed_text"
    )
    runs_df = detect_runs(docs_df)
    actual = runs_df.toArrow().to_pylist()
    assert len(actual) == len(rows) and "Exchange" not in get_physical_plan(runs_df)
    for row in actual:
        assert (
            row == row | find_runs_brute_force(row["text"])
            and row["dotted.name"] == "theirs"
        )


def test_summary_reports_first_run_with_most_repeats(spark):
    texts = [
        None,
        "a b " * 4 + "c " * 6 + "d e " * 6,
        "p q r " * 4 + "p x " + "s t " * 4 + "s",
    ]
    docs_df = made_up.with_clashing_columns(
        made_up.make_df(spark, made_up.numbered(texts)), "strongest"
    )
    no_runs, tied, fractional = (
        summarize_runs(detect_runs(docs_df)).orderBy("doc_id").collect()
    )
    empty_digest = sha256().hexdigest()
    assert no_runs == (0, 0, None, None, None, None, empty_digest, empty_digest)
    digests = (
        sha256(text).hexdigest() for text in (b"0,8,2\n8,6,1\n14,12,2\n", b"a b c d e")
    )
    assert tied == (1, 3, 8, 6, 1, 6000, *digests)
    assert fractional[:6] == (2, 2, 14, 9, 2, 4500)


def test_handles_empty_input_and_rejects_invalid_min_repeats(spark):
    assert summarize_runs(detect_runs(made_up.make_df(spark, []))).isEmpty()
    with pytest.raises(InputError):
        detect_runs(made_up.make_df(spark, []), min_repeats=1)
