"""Tests for the toxicity model using held-out texts and Python references. Insults are synthetic."""

import random
import re
import subprocess
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from rinkcast.errors import InputError
from rinkcast.llm import queries
from rinkcast.llm.noisy_or import Bags, loss_gradient
from rinkcast.llm.sentence_cues import STEM_LENGTHS, SentenceFeatures
from rinkcast.llm.toxicity import (
    load_model,
    save_model,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm import made_up
from tests.support import index_by_key, get_physical_plan

# The last entry is toxic only as a bigram; both of its words also appear in non-toxic texts.
INSULTS = ("Grumbix", "zlorp", "quaffnik", "plonk wex")


def make_labelled_corpus(
    first_id: int, size: int
) -> tuple[list[dict], list[dict], dict[int, str]]:
    """Return documents, labels and each toxic document's single toxic sentence, keyed by ID."""
    docs, labels, toxic_sentences = [], [], {}
    for doc_id in range(first_id, first_id + size):
        rng = random.Random(doc_id)
        sentence = "wex tor plonk dal."
        if doc_id % 5 == 0:
            first, last = rng.choices(made_up.SYLLABLES["north"], k=2)
            sentence = toxic_sentences[doc_id] = (
                f"{first} {rng.choice(INSULTS)} {last}!"
            )
        before, after = (
            made_up.prose(doc_id * 2 + n, rng.choice([9, 60, 400])) for n in (0, 1)
        )
        docs.append({"doc_id": doc_id, "text": f"{before}. {sentence} {after}"})
        labels.append({"doc_id": doc_id, "toxic": int(doc_id in toxic_sentences)})
    return docs, labels, toxic_sentences


@pytest.fixture(scope="module")
def training(spark):
    docs, labels, _ = make_labelled_corpus(0, 400)
    return made_up.make_df(spark, docs), made_up.make_df(spark, labels, "labels")


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity_model(*training)


def split_reference_sentences(text: str) -> list[tuple[int, int, list[tuple]]]:
    sentences = []
    for match in re.finditer(r"(?s)\w.*?(?:[.!](?=\s)|。|(?=\n))", f"{text}\n"):
        words = re.findall(r"字|[^\W字]+", match[0].lower())
        stems = [
            (word[:n], ...) for word in words for n in STEM_LENGTHS if len(word) > n
        ]
        sentences.append((*match.span(), [*zip(words), *zip(words, words[1:]), *stems]))
    return sentences


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aAé1字 .!。\n,😀", "abab"])).map("".join),
        min_size=1,
    )
)
def test_sentence_spans_and_feature_overlaps_match_reference(texts):
    actual = SentenceFeatures.of(pa.array(texts, pa.string()))
    expected = [
        (i, *sentence)
        for i, text in enumerate(texts)
        for sentence in split_reference_sentences(text)
    ]
    assert list(zip(actual.texts, actual.starts, actual.ends)) == [
        sentence[:3] for sentence in expected
    ]

    def count_overlaps(feature_sets: list[set]) -> list[int]:
        return [len(left & right) for left in feature_sets for right in feature_sets]

    hashed_features = [
        set(actual.cues[actual.sentences == i]) for i in range(len(expected))
    ]
    assert count_overlaps(hashed_features) == count_overlaps(
        [set(sentence[3]) for sentence in expected]
    )


def test_noisy_or_gradient_matches_finite_differences():
    documents = [(1, [[0, 1], [], [2]]), (0, [[1], []]), (1, [[], [], []]), (0, [])]

    def loss(parameters: np.ndarray) -> float:
        total = 0.0
        for label, sentences in documents:
            scores = [
                1 / (1 + np.exp(-parameters[[*features, -1]].sum()))
                for features in sentences
            ]
            p_non_toxic = np.prod(1 - np.array(scores))
            total -= np.log(1 - p_non_toxic if label else p_non_toxic)
        return total

    columns = ([1, 0, 1, 0], [1, 1, 3, 0], [0, 0, 1], [0, 0, 1, 2], [0, 1, 2, 1])
    weights = np.array([0.7, 2.0, 0.1, -1.5])
    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(4)
    ]
    assert loss_gradient(Bags(*map(np.array, columns)), weights) == pytest.approx(
        numerical_gradient
    )


def test_model_trained_on_document_labels_locates_held_out_toxic_sentences(
    spark, model
):
    docs, _, toxic_sentences = make_labelled_corpus(1000, 200)
    scored_df = score_toxicity(made_up.make_df(spark, docs), model)
    assert "Exchange" not in get_physical_plan(scored_df)
    for row in scored_df.collect():
        detected = [
            row.text[sentence.start : sentence.end] for sentence in row.toxic_sentences
        ]
        assert detected == (
            [toxic_sentences[row.doc_id]] if row.doc_id in toxic_sentences else []
        )
        assert (row.toxicity_score >= queries.TOXICITY_THRESHOLD) == (
            row.doc_id in toxic_sentences
        )


def test_edge_case_document_scores_equal_noisy_or_of_sentence_scores(spark, model):
    long_toxic_docs = made_up.numbered([f"{made_up.prose(7, 30_000)} ZLORP"])
    rows = made_up.make_edge_case_documents() + long_toxic_docs
    input_df = made_up.with_clashing_columns(
        made_up.make_df(spark, rows), "toxicity_score", "cues"
    )
    scored = score_toxicity(input_df, model, sentence_threshold=0).collect()
    assert len(scored) == len(rows) and {row.cues for row in scored} == {"theirs"}
    for row in scored:
        p_non_toxic = np.prod([1 - sentence.score for sentence in row.toxic_sentences])
        assert row.toxicity_score == pytest.approx(1 - p_non_toxic)
        assert (row.toxicity_score >= queries.TOXICITY_THRESHOLD) == (row.doc_id == 0)


def test_training_ignores_row_order_duplicates_and_invalid_labels(
    spark, training, model
):
    docs_df, labels_df = training
    invalid_labels = [{"doc_id": 900, "toxic": 2}, {"doc_id": 901}, {"toxic": 1}]
    invalid_labels.append({"doc_id": -1, "toxic": 1})
    docs_df = (
        docs_df.union(docs_df)
        .union(made_up.make_df(spark, made_up.make_edge_case_documents()))
        .repartition(7)
    )
    labels_df = labels_df.union(labels_df).union(
        made_up.make_df(spark, invalid_labels, "labels")
    )
    retrained = train_toxicity_model(
        made_up.with_clashing_columns(docs_df, "toxic"), labels_df
    )
    assert np.array_equal(retrained.cues, model.cues) and np.array_equal(
        retrained.weights, model.weights
    )


@pytest.mark.parametrize("bound", [{"max_training_rows": 5}, {"max_training_cues": 0}])
def test_training_respects_row_and_feature_limits(training, bound):
    assert len(train_toxicity_model(*training, **bound).cues) == 0


def test_handles_empty_inputs_and_rejects_missing_label_column(spark, training):
    docs_df, labels_df = training
    empty_model = train_toxicity_model(docs_df.limit(0), labels_df.limit(0))
    assert score_toxicity(docs_df, empty_model).where("toxicity_score > 0.05").isEmpty()
    assert score_toxicity(docs_df.limit(0), empty_model).isEmpty()
    with pytest.raises(InputError, match="toxic"):
        train_toxicity_model(docs_df, labels_df.drop("toxic"))


def test_save_load_round_trip_preserves_scores(spark, model, tmp_path):
    save_model(spark, model, str(tmp_path / "model.json"))
    texts = pa.array(["sten zlorp. gar", ""])
    loaded = load_model(spark, str(tmp_path / "model.json"))
    assert loaded.score(texts, 0) == model.score(texts, 0)


def test_model_unpickles_without_package_installed(model):
    unpickle_script = "import pickle, sys; sys.modules['rinkcast'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(model),
        check=True,
    )


def test_query_does_not_train_on_held_out_labels(spark, tmp_path):
    docs, labels, toxic_sentences = make_labelled_corpus(0, 600)
    held_out = {n for n in range(600) if zlib.crc32(str(n).encode()) % 3 == 1}
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in held_out)} for row in labels
    ]
    data_dir = made_up.write_tables(tmp_path, documents=docs, labels=flipped_labels)
    rows_by_id = index_by_key(queries.toxicity_scores(spark, data_dir), "doc_id")
    assert {doc_id for doc_id, row in rows_by_id.items() if row["held_out"]} == held_out
    assert {doc_id for doc_id, row in rows_by_id.items() if row["predicted"]} == set(
        toxic_sentences
    )
