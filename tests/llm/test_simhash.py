"""Tests for SimHash fingerprints, anchor search and grouping against brute-force references."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations, product

import pytest
import xxhash

from rinkcast.frames import from_records
from rinkcast.llm import anchors, lookups, queries, simhash
from rinkcast.llm.components import connected_components
from tests.llm import made_up


def compute_reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(edges: Iterable[tuple[int, int]]) -> set[frozenset[int]]:
    component_by_node: dict[int, frozenset[int]] = {}
    for a, b in edges:
        if b not in component_by_node.get(a, ()):
            merged = frozenset(
                {a, b, *component_by_node.get(a, ()), *component_by_node.get(b, ())}
            )
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def find_pairs_within_distance(
    fingerprints: Iterable[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def flip_bits(value: int, bits: Iterable[int]) -> int:
    return ((value ^ sum(1 << bit for bit in bits)) + 2**63) % 2**64 - 2**63


def collect_fingerprint_links(
    spark, fingerprints: set[int], *settings
) -> list[tuple[int, int]]:
    df = from_records(
        spark, [{"fingerprint": v} for v in fingerprints], {"fingerprint": "bigint"}
    )
    return [
        tuple(edge) for edge in anchors.build_fingerprint_edges(df, *settings).collect()
    ]


@pytest.mark.parametrize("section_bytes", [1, 3, 17, 1 << 16])
def test_fingerprint_is_independent_of_chunk_boundaries(monkeypatch, section_bytes):
    monkeypatch.setattr(simhash, "SECTION_BYTES", section_bytes)
    rng = random.Random(section_bytes)
    texts = ["".join(rng.choices("aBé\x1c \n\x0b", k=length)) for length in range(120)]
    for text in [*texts, " " * 40, "a" + " " * 40 + "b", made_up.prose(4, 15_000)]:
        assert simhash.simhash(
            text.encode(), 4
        ) % 2**64 == compute_reference_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_anchor_search_finds_pairs_regardless_of_differing_bit_positions(
    spark, distance
):
    rng, fingerprints = random.Random(distance), set()
    for n_low, n_high, n_top, _ in product(range(6), range(6), range(3), range(5)):
        fingerprint = flip_bits(rng.getrandbits(64), [])
        bits = (
            rng.sample(range(31), n_low)
            + rng.sample(range(31, 62), n_high)
            + [63, 62][:n_top]
        )
        fingerprints |= {fingerprint, flip_bits(fingerprint, bits)}
    assert find_connected_components(
        collect_fingerprint_links(spark, fingerprints, distance)
    ) == find_connected_components(find_pairs_within_distance(fingerprints, distance))


def test_dense_group_is_tiled_without_emitting_all_pairs(spark, settings, monkeypatch):
    rng = random.Random(5)
    dense = {flip_bits(77, rng.sample(range(31, 48), 4)) for _ in range(1500)}
    sparse = {flip_bits(-77, rng.sample(range(31, 64), 7)) for _ in range(700)}
    pairs = find_pairs_within_distance(dense | sparse, 4)
    assert len(collect_fingerprint_links(spark, dense | sparse, 4)) < len(pairs) / 20

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "150"})
    monkeypatch.setattr(anchors, "_LINKS_HELD", 500)
    assert find_connected_components(
        collect_fingerprint_links(spark, dense | sparse, 4, (250, 300))
    ) == find_connected_components(pairs)


@pytest.mark.parametrize("links_per_task", [5, 1000])
def test_connected_components_handles_long_chain_star_and_self_loops(
    spark, links_per_task
):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(-1, -n) for n in range(2, 200)]
        + [(900, 901)] * 2
    )
    rows = [{"a": a, "b": b} for a, b in [*edges, (500, 500)]]
    edges_df = from_records(spark, rows, {"a": "bigint", "b": "bigint"})
    actual = connected_components(edges_df, links_per_task).collect()
    assert len(actual) == 402 and len({row.root for row in actual}) == 3
    assert find_connected_components(actual) == find_connected_components(edges)


def make_corpus() -> list[dict]:
    words = made_up.prose(1, 600).split()
    near_duplicates = [
        " ".join(["new"] * (n % 2) + words[n:]) for n in range(0, 120, 3)
    ]
    texts = [
        *near_duplicates,
        *[made_up.prose(2)] * 40,
        "A b",
        "a\tB",
        "É",
        "é",
        made_up.prose(3),
    ]
    return (
        made_up.numbered(random.Random(1).sample(texts, len(texts)))
        + made_up.make_edge_case_documents()
    )


def compute_expected_groups(docs: list[dict]) -> list[list[dict]]:
    fingerprints = [compute_reference_fingerprint(row.get("text")) for row in docs]
    groups = find_connected_components(
        [
            *zip(fingerprints, fingerprints),
            *find_pairs_within_distance(set(fingerprints), 4),
        ]
    )
    return [
        [row for row, fingerprint in zip(docs, fingerprints) if fingerprint in group]
        for group in groups
    ]


def smallest_id(group: list[dict]) -> int | None:
    return min((row["doc_id"] for row in group if "doc_id" in row), default=None)


def test_query_matches_brute_force(spark, tmp_path, many_slices, monkeypatch):
    monkeypatch.setattr(lookups, "HOT_KEYS", 2)
    docs = make_corpus()
    expected = Counter(
        (
            row.get("doc_id"),
            f"{compute_reference_fingerprint(row.get('text')):016x}",
            smallest_id(group),
        )
        for group in compute_expected_groups(docs)
        for row in group
    )
    assert len({row[1:] for row in expected}) > len({row[2] for row in expected}) + 5
    result_df = queries.near_duplicate_groups(
        spark, made_up.write_tables(tmp_path, documents=docs)
    )
    assert Counter(map(tuple, result_df.collect())) == expected


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    docs = make_corpus()
    input_df = made_up.with_clashing_columns(
        made_up.make_df(spark, docs), "is_representative"
    )
    deduplicated_df = simhash.drop_near_duplicates(input_df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == input_df.columns and set(rows) <= set(
        input_df.collect()
    )
    assert Counter(row.doc_id for row in rows) == Counter(
        map(smallest_id, compute_expected_groups(docs))
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.group_near_duplicates(made_up.make_df(spark, [])).collect() == []
