"""Tests for quality rule counts against a reference implementation, and for host filtering."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rinkcast.errors import InputError
from rinkcast.frames import from_records
from rinkcast.llm import lookups, quality_rules, queries
from tests.llm import made_up
from tests.support import index_by_key


def reference_counts(text: str) -> tuple[int, ...]:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
    )


@given(
    st.lists(
        st.sampled_from(
            ["a ", "b ", "é", "😀", "#", "\n", "\r", "\x0b", "\x1c", "\xa0"]
        )
    )
)
def test_text_counts_match_reference(parts):
    text = "".join(parts)
    assert quality_rules.compute_text_counts(text.encode())[:5] == reference_counts(
        text
    )


def make_host_documents(
    source: str | None, n_good: int, n_bad: int, first_id: int
) -> list[dict]:
    texts = [made_up.prose(first_id + n) for n in range(n_good)] + ["too short"] * n_bad
    return made_up.numbered(texts, first_id, source=source)


def test_rejects_all_pages_of_failing_host_unless_sample_is_small(
    spark, many_slices, monkeypatch
):
    monkeypatch.setattr(lookups, "HOT_KEYS", 2)
    docs = [
        row
        for n in range(30)
        for row in make_host_documents(f"h{n}.example", 9, 1, 100 * n)
    ]
    docs += make_host_documents("https://WWW.Spam.example/page", 2, 20, 5000)
    docs += make_host_documents("spam.example", 3, 20, 6000)
    docs += make_host_documents("tiny.example", 1, 2, 7000)
    docs += make_host_documents(None, 1, 50, 8000)
    input_df = made_up.with_clashing_columns(
        made_up.make_df(spark, docs), "kept", "n_words", "failed"
    )
    rows_by_id = index_by_key(quality_rules.apply_host_rules(input_df), "doc_id")

    assert len(rows_by_id) == len(docs)
    assert {row["host"] for row in rows_by_id.values() if row["host_rejected"]} == {
        "spam.example"
    }
    assert [n for n in (0, 9, 5000, 7000, 8000) if rows_by_id[n]["kept"]] == [
        0,
        7000,
        8000,
    ]
    assert (rows_by_id[5000]["failed"], rows_by_id[5000]["host_docs"]) == (False, 45)
    assert 0.1 < rows_by_id[7000]["host_failure_rate"] < 0.5


def fit_prior(spark, n_docs, n_failed) -> quality_rules.BetaPrior:
    hosts = [{"n_docs": int(n), "n_failed": int(k)} for n, k in zip(n_docs, n_failed)]
    schema = {"n_docs": "bigint", "n_failed": "bigint"}
    return quality_rules.fit_beta_prior(from_records(spark, hosts, schema))


def test_prior_recovers_beta_distribution_parameters(spark):
    rng = np.random.default_rng(3)
    n_docs = rng.integers(1, 60, 5000)
    prior = fit_prior(spark, n_docs, rng.binomial(n_docs, rng.beta(3, 9, 5000)))
    assert (prior.mean, prior.strength) == pytest.approx((0.25, 12), rel=0.15)


@pytest.mark.parametrize(
    ("n_docs", "n_failed"),
    [([], []), ([5], [2]), ([1, 1], [0, 1]), ([3, 4], [0, 0]), ([3], [3])],
)
def test_prior_stays_in_bounds_for_degenerate_hosts(spark, n_docs, n_failed):
    prior = fit_prior(spark, n_docs, n_failed)
    assert 0 <= prior.mean <= 1 and 2 <= prior.strength <= 1000


def test_query_handles_edge_case_rows_and_threshold_boundaries(spark, tmp_path):
    unique_words = [f"word{n}" for n in range(50)]
    boundary_cases = [
        unique_words[:49],
        unique_words,
        unique_words + ["ha"] * 50,
        unique_words + ["ha"] * 51,
    ]
    docs = (
        made_up.numbered(map(" ".join, boundary_cases))
        + made_up.make_edge_case_documents()
    )
    data_dir = made_up.write_tables(tmp_path, documents=docs)
    rows = queries.host_rule_verdicts(spark, data_dir).collect()

    expected = Counter(
        (row.get("doc_id"), *reference_counts(row.get("text") or "")) for row in docs
    )
    assert Counter(tuple(row[:6]) for row in rows) == expected
    for row in rows:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    assert {row.doc_id for row in rows if row.kept} & set(range(4)) == {1, 2}


def test_filter_keeps_passing_rows_of_accepted_hosts_unchanged(spark):
    good_docs = made_up.numbered(map(made_up.prose, range(30)), source="good.example")
    passing = [*good_docs, good_docs[0], {"text": made_up.prose(30)}]
    spam = made_up.numbered(
        ["buy"] * 30 + [made_up.prose(31)], source="http://spam.example/a"
    )
    failing = made_up.numbered([None, "", "too short"], source="good.example")
    input_df = made_up.with_clashing_columns(
        made_up.make_df(spark, passing + spam + failing), "failed"
    )
    filtered_df = quality_rules.filter_by_quality_rules(input_df)
    assert filtered_df.dtypes == input_df.dtypes
    assert Counter(filtered_df.collect()) == Counter(input_df.take(len(passing)))


def test_empty_input_returns_no_rows(spark):
    assert quality_rules.apply_host_rules(made_up.make_df(spark, [])).collect() == []
    assert (
        quality_rules.filter_by_quality_rules(made_up.make_df(spark, [])).collect()
        == []
    )


def test_smoothed_rates_and_filtering_match_reference_across_url_formats(spark):
    sizes = np.array([30, 12, 3, 20, 8])
    failures = np.array([6, 9, 2, 5, 1])
    url_formats = [
        "h{}.example",
        "h{}.example/a/b",
        "H{}.example:8080",
        "http://www.h{}.example/a b",
    ]
    docs = [
        {
            "source": url_formats[n % 4].format(host),
            "text": "" if n < n_failed else made_up.prose(n),
        }
        for host, (size, n_failed) in enumerate(zip(sizes, failures))
        for n in range(size)
    ]
    mean = (failures / sizes).mean()
    mean_inverse_size = (1 / sizes).mean()
    strength = (1 - mean_inverse_size) / (
        (failures / sizes).var() / mean / (1 - mean) - mean_inverse_size
    ) - 1
    rates = (failures + mean * strength) / (sizes + strength)
    assert 2 < strength and list(rates > 0.5) == [False, True, True, False, False]
    for row in quality_rules.apply_host_rules(made_up.make_df(spark, docs)).collect():
        rate = rates[int(row.host.removeprefix("h").removesuffix(".example"))]
        assert row.host_failure_rate == pytest.approx(rate)
        assert row.kept == (row.n_words > 0 and rate <= 0.5)
    with pytest.raises(InputError, match="source"):
        quality_rules.apply_host_rules(made_up.make_df(spark, docs).drop("source"))
