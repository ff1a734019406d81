"""Test rank-order language identification against a reference implementation and held-out texts."""

import zlib
from collections import Counter

import pytest
import regex

from rinkcast.errors import InputError
from rinkcast.llm import language_id, queries
from tests.llm import made_up
from tests.support import index_by_key


def make_corpus(docs_per_language: int) -> list[dict]:
    return [
        {
            "doc_id": 3 * n + offset,
            "text": made_up.prose(n, 5 + 3 * n, lang),
            "lang": lang,
        }
        for n in range(docs_per_language)
        for offset, lang in enumerate(made_up.SYLLABLES)
    ]


def reference_profile(text: str, size: int) -> dict[str, int]:
    counts = Counter(
        padded[start : start + n]
        for word in regex.findall(r"\p{L}+", text.lower())
        for padded in [f" {word} "]
        for n in (1, 2, 3)
        for start in range(len(padded) - n + 1)
    )
    del counts[" "]
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def test_distances_match_out_of_place_measure(spark):
    size = 150
    text_size = 40
    docs = make_corpus(10) + made_up.make_edge_case_documents()
    expected_profiles = {
        lang: reference_profile(
            " ".join(row["text"] for row in docs if row.get("lang") == lang), size
        )
        for lang in made_up.SYLLABLES
    }
    input_df = made_up.with_clashing_columns(
        made_up.make_df(spark, docs), "lang_pred", "ngram", "n"
    )
    profiles = language_id.train_profiles(input_df, size)
    rows = language_id.identify_languages(input_df, profiles, text_size).collect()
    assert len(rows) == len(docs)
    for row in rows:
        doc_ranks = reference_profile(row.text or "", text_size)
        distance, lang = min(
            (
                sum(
                    abs(ranks[g] - rank) if g in ranks else size
                    for g, rank in doc_ranks.items()
                ),
                lang,
            )
            for lang, ranks in expected_profiles.items()
        )
        assert row.lang_pred == (lang if doc_ranks else "und")
        assert row.lang_score == pytest.approx(
            1 - distance / (size * len(doc_ranks)) if doc_ranks else 0
        )


def test_held_out_documents_are_excluded_from_training_and_classified_correctly(
    spark, tmp_path
):
    docs = make_corpus(40)
    held_out = {
        row["doc_id"]
        for row in docs
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    relabelled = [
        row | {"lang": "secret"} if row["doc_id"] in held_out else row for row in docs
    ]
    data_dir = made_up.write_tables(tmp_path, documents=relabelled)
    predictions = index_by_key(queries.language_predictions(spark, data_dir), "doc_id")
    assert {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    } == held_out
    assert [predictions[row["doc_id"]]["lang_pred"] for row in docs] == [
        row["lang"] for row in docs
    ]


def test_prediction_uses_full_text_and_breaks_ties_alphabetically(spark):
    tied_docs = [{"text": made_up.prose(1), "lang": lang} for lang in ("b", "a")]
    train_df = made_up.make_df(
        spark, [*tied_docs, {"text": made_up.prose(1, lang="east"), "lang": "c"}]
    )
    profiles = language_id.train_profiles(train_df)
    assert profiles.nearest(made_up.prose(2), 300)[0] == "a"
    mixed_text = made_up.prose(2, 3000) + made_up.prose(2, 30_000, "east")
    assert profiles.nearest(mixed_text, 100)[0] == "c"


def test_filter_keeps_known_language_rows_unchanged(spark):
    profiles = language_id.train_profiles(made_up.make_df(spark, make_corpus(10)))
    texts = [
        made_up.prose(1),
        made_up.prose(1, lang="east"),
        "ελληνικό κείμενο",
        "12 34",
        "",
        None,
    ]
    docs_df = made_up.with_clashing_columns(
        made_up.make_df(spark, made_up.numbered(texts)), "lang_pred"
    )
    assert language_id.filter_by_language(docs_df, profiles).collect() == docs_df.take(
        2
    )
    assert language_id.filter_by_language(
        docs_df, profiles, ["north"]
    ).collect() == docs_df.take(1)


def test_empty_training_set_predicts_und_and_drops_only_texts_without_letters(spark):
    empty_df = made_up.make_df(spark, [])
    docs_df = made_up.make_df(spark, made_up.numbered(["abc", "123"]))
    profiles = language_id.train_profiles(empty_df)
    assert language_id.identify_languages(empty_df, profiles).collect() == []
    assert language_id.identify_languages(docs_df, profiles).first().lang_pred == "und"
    assert language_id.filter_by_language(docs_df, profiles).collect() == docs_df.take(
        1
    )


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(InputError, match="more than 2"):
        language_id.train_profiles(made_up.make_df(spark, make_corpus(3)), size=10)


@pytest.mark.parametrize("section_chars", [1, 2, 7])
def test_ngram_counts_are_independent_of_section_size(monkeypatch, section_chars):
    def get_ngram_counts() -> list:
        texts = [
            "",
            "a",
            "12 ... 34",
            "İ ΟΔΟΣ  x",
            "言葉の間に空白がない" * 3,
            made_up.prose(1),
        ]
        return [
            [array.tolist() for array in language_id.count_ngrams(text)]
            for text in texts
        ]

    unsplit_counts = get_ngram_counts()
    monkeypatch.setattr(language_id, "SECTION_CHARS", section_chars)
    assert get_ngram_counts() == unsplit_counts
