"""Test the prefix-filter join of clues and subjects against an all-pairs baseline."""

import random
from collections import Counter, defaultdict
from itertools import product
from typing import NamedTuple

import pytest
from pyspark.sql import functions as F

from rinkcast.llm.meetings import find_candidate_cooccurrences


class Text(NamedTuple):
    clues: list[int]
    subjects: list[int]
    copies: int = 1


def get_filtered_candidates(
    spark, texts: list[Text], min_texts: int, share: float
) -> list[tuple]:
    """Return (text, clue, subject) candidates for pairs in over `share` of the clue's documents."""
    clue_docs = Counter(clue for text in texts for clue in text.clues * text.copies)
    subject_docs = Counter(
        subject for text in texts for subject in text.subjects * text.copies
    )
    clues_df = spark.createDataFrame(
        [
            (n, clue, text.copies, len(text.subjects), clue_docs[clue])
            for n, text in enumerate(texts)
            for clue in text.clues
        ],
        "text_digest long, clue long, copies long, n_subjects long, clue_docs long",
    )
    subjects_df = spark.createDataFrame(
        [
            (n, subject, subject_docs[subject])
            for n, text in enumerate(texts)
            for subject in text.subjects
        ],
        "text_digest long, subject long, subject_docs long",
    )
    candidates_df = find_candidate_cooccurrences(
        clues_df,
        subjects_df,
        min_texts,
        lambda joint_docs, _: joint_docs > share * F.col("clue_docs"),
    )
    return [
        tuple(row)
        for row in candidates_df.select("text_digest", "clue", "subject").collect()
    ]


@pytest.mark.parametrize("min_texts, share", [(1, 0.6), (3, 0.4), (5, 0.1)])
def test_candidates_are_real_cooccurrences_and_cover_all_qualifying_pairs(
    spark, min_texts, share
):
    rng = random.Random(min_texts)
    texts = [
        Text(
            rng.sample(range(60), rng.choice([2, 5, 30])),
            rng.sample(range(40), rng.choice([1, 2, 6, 25])),
            rng.choice([1, 1, 1, 7]),
        )
        for _ in range(80)
    ]
    clue_docs = Counter(clue for text in texts for clue in text.clues * text.copies)
    text_ids_by_pair = defaultdict(list)
    for n, text in enumerate(texts):
        for pair in product(text.clues, text.subjects):
            text_ids_by_pair[pair].append(n)
    qualifying_pairs = [
        pair
        for pair, ids in text_ids_by_pair.items()
        if len(ids) >= min_texts
        and sum(texts[n].copies for n in ids) > share * clue_docs[pair[0]]
    ]
    assert len(qualifying_pairs) > 20

    actual = get_filtered_candidates(spark, texts, min_texts, share)
    assert len(actual) == len(set(actual))
    assert set(actual) >= {
        (n, *pair) for pair in qualifying_pairs for n in text_ids_by_pair[pair]
    }
    assert set(actual) < {
        (n, *pair) for pair in text_ids_by_pair for n in text_ids_by_pair[pair]
    }


@pytest.mark.parametrize("n_people", [0, 200, 400])
def test_candidate_count_scales_linearly_with_people_per_text(spark, n_people):
    people = list(range(n_people))
    texts = [Text(people, people)] * 2 + [Text([person], [person]) for person in people]
    assert len(get_filtered_candidates(spark, texts, 3, 0.5)) == 3 * n_people
