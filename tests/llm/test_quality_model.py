"""Tests for the quality classifier: text statistics, gradient-boosted trees and scoring."""

import random
import zlib

import numpy as np
import pytest

from rinkcast.llm import queries
from rinkcast.llm.histogram_trees import TreeSettings, fit_forest
from rinkcast.llm.quality_model import (
    STATISTICS,
    score_quality,
    compute_text_statistics,
    train_quality_model,
)
from tests.llm import made_up
from tests.support import index_by_key


def corrupt_text(text: str, variant: int) -> str:
    """Return one of three synthetic low-quality variants of the text."""
    words = text.split()
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:2] * 50)][
        variant
    ]


def make_labelled_corpus(size: int) -> tuple[list[dict], list[dict]]:
    is_good = [n % 4 > 0 for n in range(size)]
    texts = [made_up.prose(n, 30 + n % 200) for n in range(size)]
    texts = [
        text if is_good[n] else corrupt_text(text, n % 3)
        for n, text in enumerate(texts)
    ]
    return made_up.numbered(texts), [
        {"doc_id": n, "quality": int(is_good[n])} for n in range(size)
    ]


def test_text_statistics_match_hand_computed_values():
    actual = dict(
        zip(
            STATISTICS,
            compute_text_statistics("go go Stop.\n\ngo go Stop.\n#1"),
            strict=True,
        )
    )
    expected = {
        "n_words": 7,
        "mean_word_length": 20 / 7,
        "distinct_word_share": 3 / 7,
        "top_word_share": 4 / 7,
        "doubled_word_share": 2 / 7,
        "distinct_line_share": 2 / 3,
        "finished_line_share": 2 / 3,
        "upper_case_share": 2 / 27,
        "symbol_share": 1 / 27,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_forest_learns_feature_interaction_and_matches_recursive_traversal():
    inputs = np.random.default_rng(1).normal(size=(4000, 5))
    labels = ((inputs[:, 0] > 0.3) ^ (inputs[:, 3] > -0.4)).astype(float)
    forest = fit_forest(inputs[:3000], labels[:3000], TreeSettings())
    probabilities = forest.probability(inputs[3000:])
    assert np.mean((probabilities >= 0.5) == labels[3000:]) > 0.97

    def traverse(tree: int, row: np.ndarray, node: int = 0) -> float:
        n_splits = forest.features.shape[1]
        if node >= n_splits:
            return forest.leaves[tree, node - n_splits]
        is_left = row[forest.features[tree, node]] <= forest.thresholds[tree, node]
        return traverse(tree, row, 2 * node + (1 if is_left else 2))

    for row, probability in zip(inputs[3000:3020], probabilities):
        margin = forest.base_margin + sum(
            traverse(tree, row) for tree in range(len(forest.leaves))
        )
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_stump_uses_best_split_and_newton_step():
    inputs = np.array([[5.0, 0], [5, 1], [5, 2], [5, 3]])
    settings = TreeSettings(n_trees=1, depth=1, learning_rate=1)
    stump = fit_forest(inputs, np.array([0.0, 0, 1, 1]), settings)
    assert (stump.features.item(), stump.thresholds.item()) == (1, 1.5)
    assert stump.leaves[0] == pytest.approx([-1 / 1.5, 1 / 1.5])


def test_held_out_documents_are_classified_without_label_leakage(spark, tmp_path):
    docs, labels = make_labelled_corpus(400)
    held_out = {n for n in range(400) if zlib.crc32(str(n).encode()) % 3 == 1}
    flipped_labels = [
        (
            label | {"quality": 1 - label["quality"]}
            if label["doc_id"] in held_out
            else label
        )
        for label in labels
    ]
    data_dir = made_up.write_tables(tmp_path, documents=docs, labels=flipped_labels)
    scored = index_by_key(queries.quality_scores(spark, data_dir), "doc_id")
    assert {n for n, row in scored.items() if row["held_out"]} == held_out
    assert (
        np.mean([scored[n]["predicted"] == labels[n]["quality"] for n in held_out])
        > 0.97
    )


def test_capped_training_sample_is_independent_of_row_order_and_partitioning(spark):
    docs, labels = make_labelled_corpus(120)
    models = []
    for seed, n_partitions in [(1, 1), (2, 5)]:
        shuffled = [
            random.Random(seed).sample(rows, len(rows)) for rows in (docs, labels)
        ]
        docs_df = made_up.make_df(spark, shuffled[0]).repartition(n_partitions)
        models.append(
            train_quality_model(
                docs_df, made_up.make_df(spark, shuffled[1], "labels"), 40
            )
        )
    assert np.array_equal(models[0].leaves, models[1].leaves)
    n_good = 41 / (1 + np.exp(-models[0].base_margin)) - 0.5
    assert n_good == pytest.approx(round(n_good))


def test_scores_all_rows_with_edge_case_documents_and_labels(spark):
    docs, labels = make_labelled_corpus(40)
    docs += made_up.make_edge_case_documents()
    labels += [
        {},
        {"doc_id": 900, "quality": 0},
        {"doc_id": 901},
        {"doc_id": 7777, "quality": 1},
    ]
    labels += [{"doc_id": 950, "quality": quality} for quality in (0, 1, 1, 5)]
    input_df = made_up.with_clashing_columns(
        made_up.make_df(spark, docs), "quality_score", "quality"
    )
    model = train_quality_model(input_df, made_up.make_df(spark, labels, "labels"))
    rows = score_quality(input_df, model).collect()
    assert len(rows) == len(docs)
    assert all(0 <= row.quality_score <= 1 and row.label == "theirs" for row in rows)
    assert len({row.quality_score for row in rows if not row.text}) == 1


def test_empty_tables(spark):
    empty_df = made_up.make_df(spark, [])
    docs_df = made_up.make_df(spark, made_up.numbered(["a b"]))
    model = train_quality_model(empty_df, made_up.make_df(spark, [], "labels"))
    assert score_quality(docs_df, model).first().quality_score == 0.5
    assert score_quality(empty_df, model).collect() == []


def test_fit_matches_boosting_with_exhaustive_split_search():
    rng = np.random.default_rng(2)
    inputs = rng.integers(0, 8, (600, 3)).astype(float)
    labels = (rng.random(600) < (1 + inputs[:, 0] * (inputs[:, 1] > 2)) / 9).astype(
        float
    )

    def compute_updates(node_mask: np.ndarray, p: np.ndarray, depth: int) -> np.ndarray:
        def newton_step(mask: np.ndarray) -> float:
            return (labels - p)[mask].sum() / ((p * (1 - p))[mask].sum() + 1)

        def score_split(masks: tuple[np.ndarray, ...]) -> float:
            return sum(newton_step(mask) * (labels - p)[mask].sum() for mask in masks)

        splits = [
            (node_mask & (x <= threshold), node_mask & (x > threshold))
            for x in inputs.T
            for threshold in range(7)
            if depth
        ]
        best_split = max([(node_mask,), *splits], key=score_split)
        return (
            sum(compute_updates(mask, p, depth - 1) for mask in best_split)
            if best_split[1:]
            else node_mask * newton_step(node_mask)
        )

    forest = fit_forest(
        inputs, labels, TreeSettings(n_trees=4, depth=3, learning_rate=0.5)
    )
    margins = np.full(600, forest.base_margin)
    for _ in range(4):
        margins += 0.5 * compute_updates(
            np.ones(600, bool), 1 / (1 + np.exp(-margins)), 3
        )
    assert forest.probability(inputs) == pytest.approx(1 / (1 + np.exp(-margins)))
