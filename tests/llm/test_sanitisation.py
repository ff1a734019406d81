"""Tests for PII and quasi-identifier redaction. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from rinkcast.joins import broadcast_if_few
from rinkcast.llm import lookups, queries, sanitisation
from rinkcast.llm.identifiers import find_identifiers
from tests.llm import made_up
from tests.support import index_by_key, get_physical_plan

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def test_query_matches_reference_patterns(spark, tmp_path):
    rng = random.Random(10)
    fragments = [
        "a@b.example",
        "_",
        "@",
        ".",
        ".",
        " ",
        "-",
        "+",
        "+1 (555) ",
        "010-9999",
        "😀",
        "x",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "192.0.2.1",
        "256",
        "0000000000000000000255",
        "\n",
        "٣",
        "7",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)]
    docs = made_up.numbered(texts, 1000) + made_up.make_edge_case_documents()
    result_df = queries.personal_data_spans(
        spark, made_up.write_tables(tmp_path, documents=docs)
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result_df)
    )

    expected = Counter()
    for row in docs:
        spans = find_reference_spans(row.get("text"))
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        digest = hashlib.sha256(serialised_spans.encode()).hexdigest()
        expected[row.get("doc_id"), *counts, digest, serialised_spans] += 1
    assert (
        Counter(
            (*row[:-1], row.spans.split(",term:")[0]) for row in result_df.collect()
        )
        == expected
    )


def test_very_long_inputs_do_not_hang_or_overflow(spark):
    texts = [
        "7" * 300_000,
        "7 " * 150_000,
        "a" * 300_000 + " @",
        "a@" + "b." * 100_000 + "c",
    ]
    texts.append("é x@y.example " * 20_000)
    docs_df = made_up.make_df(spark, made_up.numbered(texts))
    counts = docs_df.select(F.size(find_identifiers(F.col("text")))).collect()
    assert [row[0] for row in counts] == [0, 0, 0, 1, 20_000]
    assert (
        index_by_key(sanitisation.redact(docs_df), "doc_id")[4]["text"]
        == "é [EMAIL] " * 20_000
    )


def make_overlapping_corpus() -> list[dict]:
    """Build documents about one person, plus unrelated ones sharing some words or prefixes."""
    subject_texts = [
        "Write to Qixley at q.one@mail.example, the baker of Marrowby.",
        "The baker QIXLEY (Q.ONE@mail.example) left Marrowby; write soon.",
        "\ufeffMarrowby: write to the baker, q.one@mail.example\ufeff or ask for qixley 😀",
    ]
    duplicates = ["Zelbourne is reached at lone@mail.example"] * 5
    background_texts = [
        f"Write to the baker at market {made_up.prose(n, 9)}" for n in range(200)
    ]
    return made_up.numbered(
        [*subject_texts, *duplicates, "Qixley, and no address", *background_texts]
    )


def test_generalises_or_redacts_quasi_identifiers_and_keeps_common_words(spark):
    docs = make_overlapping_corpus()
    rows_by_id = index_by_key(
        sanitisation.sanitise(made_up.make_df(spark, docs)), "doc_id"
    )
    assert [rows_by_id[n]["sanitised_text"] for n in range(4)] == [
        "Write to [REDACTED] at [EMAIL], the baker of Mar*.",
        "The baker [REDACTED] ([EMAIL]) left Mar*; write soon.",
        "\ufeffMar*: write to the baker, [EMAIL]\ufeff or ask for [REDACTED] 😀",
        "Zelbourne is reached at [EMAIL]",
    ]
    spans = [span[:3] for span in rows_by_id[0]["pii_spans"]]
    assert spans == [("email", 19, 37), ("term", 9, 15), ("term", 52, 60)]
    clean_rows = [rows_by_id[n] for n in range(8, len(docs))]
    assert all(
        row["sanitised_text"] == row["text"] and not row["pii_spans"]
        for row in clean_rows
    )


def test_preserves_ordinary_words_in_near_duplicates(spark):
    template = (
        "The quarterly newsletter, issue {}, covers orchards. Contact desk@mail.example"
    )
    docs = (
        made_up.numbered(map(template.format, (11, 12, 13)), -3)
        + make_overlapping_corpus()
    )
    rows_by_id = index_by_key(
        sanitisation.redact(made_up.make_df(spark, docs)), "doc_id"
    )
    assert rows_by_id[-1]["text"] == template.format(13).replace(
        "desk@mail.example", "[EMAIL]"
    )


def test_redacts_names_in_overlapping_directories_without_all_pairs_join(
    spark, monkeypatch
):
    rng, lookup_dfs = random.Random(3), []
    entries = [f"N{n}x <u{n % 40}.v{n // 40}@mail.example> and" for n in range(400)]
    directories = [" ".join(rng.sample(entries, 300)) for _ in range(12)]
    docs = made_up.numbered(
        [*directories, *(f"and {made_up.prose(n, 5)}" for n in range(100))]
    )

    def broadcast_spy(df):
        lookup_dfs.append(df)
        return broadcast_if_few(df)

    monkeypatch.setattr(sanitisation, "broadcast_if_few", broadcast_spy)
    rows_by_id = index_by_key(
        sanitisation.redact(made_up.make_df(spark, docs)), "doc_id"
    )
    assert rows_by_id[0]["text"] == " ".join(["[REDACTED] <[EMAIL]> and"] * 300)
    (pairs_df,) = (df for df in lookup_dfs if df.columns == ["subject", "clue"])
    assert pairs_df.select("clue").distinct().count() < 40


def test_redacts_name_that_reaches_threshold_only_with_directory_mentions(spark):
    people = [(f"N{n}x", f"u{n}@mail.example") for n in range(30)]
    directories = [
        separator.join(map(" ".join, people)) for separator in (" and ", " or ")
    ]
    personal_pages = [f"{name} has {address}" for name, address in people]
    other_mentions = [f"{name} asked desk@mail.example" for name, _ in people]
    background_texts = [f"and or has asked {made_up.prose(n, 5)}" for n in range(400)]
    docs_df = made_up.make_df(
        spark,
        made_up.numbered(
            [*directories, *personal_pages, *other_mentions, *background_texts]
        ),
    )
    rows_by_id = index_by_key(sanitisation.redact(docs_df), "doc_id")
    assert rows_by_id[0]["text"] == " and ".join(["[REDACTED] [EMAIL]"] * 30)
    assert rows_by_id[2]["text"] == "[REDACTED] has [EMAIL]"
    assert rows_by_id[32]["text"] == "N0x asked [EMAIL]"


def test_term_spans_match_reference_disclosure_rule(spark, many_slices, monkeypatch):
    monkeypatch.setattr(lookups, "HOT_KEYS", 1)
    rng, texts = random.Random(11), []
    for _ in range(400):
        people = [
            n
            for n, probability in enumerate([0.35, 0.05, 0.03, 0.02])
            if rng.random() < probability
        ]
        words = [f"w{rng.randrange(300)}" for _ in range(6)]
        words += [f"w{10 * n + rng.randrange(5)}" for n in people for _ in range(3)]
        texts.append(" ".join([*words, *(f"p{n}@mail.example" for n in people)]))
    texts += texts[:40]
    term_sets = [set(re.findall(r"\w+", text)) for text in texts]

    def is_quasi_identifier(term: str, entity: str) -> bool:
        cooccurrences = [
            text
            for text, terms in zip(texts, term_sets)
            if term in terms and entity in text
        ]
        p_entity = sum(entity in text for text in texts) / len(texts)
        p_given_term = len(cooccurrences) / sum(term in terms for terms in term_sets)
        return len(set(cooccurrences)) >= 3 and math.log(
            p_given_term / p_entity
        ) > -0.8 * math.log(p_entity)

    limits = sanitisation.DisclosureLimits(max_share=0.8)
    rows = sanitisation.sanitise(
        made_up.make_df(spark, made_up.numbered(texts)), limits
    ).collect()
    expected = {
        (row.doc_id, *match.span())
        for row in rows
        for match in re.finditer(r"w\d+", row.text)
        if any(
            is_quasi_identifier(match[0], entity)
            for entity in re.findall(r"p\d@", row.text)
        )
    }
    assert len(expected) > 50
    spans = [(row.doc_id, span) for row in rows for span in row.pii_spans]
    assert {
        (doc_id, span.start, span.end) for doc_id, span in spans if span.kind == "term"
    } == expected


def test_redaction_preserves_rows_and_schema_and_masks_overlapping_spans(spark):
    overlapping_doc = {
        "text": "call +4222222222222 or 192.0.2.1@mail.example, +1 192.0.2.200 1"
    }
    clean_docs = made_up.make_edge_case_documents()
    docs_df = made_up.make_df(spark, clean_docs + [overlapping_doc] * 2)
    input_df = made_up.with_clashing_columns(docs_df, "pii_spans")
    redacted_df = sanitisation.redact(input_df)
    assert redacted_df.dtypes == input_df.dtypes
    changed = Counter(redacted_df.collect())
    changed.subtract(input_df.take(len(clean_docs)))
    assert min(changed.values()) == 0
    masked = "call [PHONE] or [EMAIL], [PHONE]"
    assert [(row.text, row.n_chars) for row in changed.elements()] == [
        (masked, len(masked))
    ] * 2


def test_overwrites_existing_output_columns_and_handles_empty_input(spark):
    input_df = made_up.with_clashing_columns(
        made_up.make_df(spark, []), "pii_spans", "sanitised_text"
    )
    sanitised_df = sanitisation.sanitise(input_df)
    assert sanitised_df.columns == input_df.columns and sanitised_df.collect() == []
