"""Test Merkle manifests, proofs and versions against a pure Python reference implementation."""

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rinkcast.errors import InputError
from rinkcast.llm.merkle import (
    LEAF_FIELDS,
    Manifest,
    compute_root_from_proof,
    leaf_digest,
    get_version_nodes,
    proof_digest,
)
from tests.llm import made_up
from tests.support import get_physical_plan

# Source sizes cover a single leaf, exactly full sibling groups and blocks, and one leaf over each.
SOURCE_SIZES = {"hot": 4097, "é": 257, "Z": 256, "😀": 17, "\uffff": 16, "": 2}
SOURCE_SIZES |= {f"lone{i}": 1 for i in range(12)}
ROWS = made_up.make_edge_case_documents() + [
    row
    for source, size in SOURCE_SIZES.items()
    for row in made_up.numbered(
        (f"Text {n} of {source}" for n in range(size)), -3, source=source
    )
]


def hash_concat(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def hash_leaf(row: dict) -> str:
    values = (row.get(name) for name in LEAF_FIELDS)
    return hash_concat(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_tree_levels(nodes: list[str]) -> list[list[str]]:
    if len(nodes) == 1:
        return [nodes]
    return [
        nodes,
        *build_tree_levels(
            [hash_concat(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        ),
    ]


def get_sibling_hashes(levels: list[list[str]], pos: int) -> list[str]:
    siblings = []
    for nodes in levels[:-1]:
        siblings += nodes[pos - pos % 16 : pos] + nodes[pos + 1 : pos - pos % 16 + 16]
        pos //= 16
    return siblings


def leaves_by_source(rows: list[dict]) -> dict[str | None, list[str]]:
    def sort_key(row: dict) -> tuple:
        source = row.get("source")
        doc_id = row.get("doc_id")
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id,
            hash_leaf(row),
        )

    sources = {}
    for row in sorted(rows, key=sort_key):
        sources.setdefault(row.get("source"), []).append(hash_leaf(row))
    return sources


def compute_merkle_root(sources: dict[str | None, list[str]]) -> str:
    return build_tree_levels(
        [build_tree_levels(leaves)[-1][0] for leaves in sources.values()]
    )[-1][0]


def expected_proofs(rows: list[dict]) -> Counter:
    trees = {
        source: build_tree_levels(leaves)
        for source, leaves in leaves_by_source(rows).items()
    }
    top_tree = build_tree_levels([levels[-1][0] for levels in trees.values()])
    return Counter(
        (
            source,
            pos,
            leaf,
            levels[-1][0],
            top_tree[-1][0],
            hash_concat(*get_sibling_hashes(levels, pos), *top_siblings),
        )
        for source_index, (source, levels) in enumerate(trees.items())
        for top_siblings in [get_sibling_hashes(top_tree, source_index)]
        for pos, leaf in enumerate(levels[0])
    )


def collect_verified_proofs(manifest: Manifest) -> Counter:
    leaf, proof = F.col("leaf"), F.col("proof")
    columns = ("source", "position", leaf, "subroot", "root", proof_digest(proof))
    rows = (
        manifest.proofs()
        .select(*columns, compute_root_from_proof(leaf, proof))
        .collect()
    )
    assert all(row[-1] == row.root for row in rows)
    return Counter(row[:-1] for row in rows)


@pytest.fixture(scope="module")
def docs(spark):
    extra_columns = ("digest", "position", "width", "node", "arrival")
    return made_up.with_clashing_columns(
        made_up.make_df(spark, ROWS), *extra_columns
    ).repartition(5)


@pytest.fixture(scope="module")
def manifest(docs):
    return Manifest.of(docs)


def test_proofs_match_reference_tree(manifest):
    assert collect_verified_proofs(manifest) == expected_proofs(ROWS)


def test_proofs_use_only_equi_joins(manifest):
    plan = get_physical_plan(manifest.proofs())
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_manifest_round_trips_and_is_independent_of_block_size_and_partitioning(
    spark, docs, many_slices, tmp_path
):
    Manifest.of(docs, block_levels=1).save(str(tmp_path))
    loaded = Manifest.load(spark, str(tmp_path))
    assert loaded.root == compute_merkle_root(leaves_by_source(ROWS))
    assert collect_verified_proofs(loaded) == expected_proofs(ROWS)


def test_version_copies_one_path_and_shares_all_other_nodes(docs, manifest):
    edits_df = docs.where("doc_id IS NULL OR doc_id IN (-3, 253, 950, 4093)").select(
        leaf_digest().alias("leaf"), leaf_digest(text=F.upper("text")).alias("new_leaf")
    )
    versions_df = manifest.versions(edits_df.union(edits_df)).cache()
    edited_rows = versions_df.where("new_leaf IS NOT NULL").collect()
    changed_leaves = {leaf for leaf, new_leaf in edits_df.collect() if leaf != new_leaf}
    assert versions_df.count() == len(ROWS)
    assert (
        len(edited_rows) == sum(hash_leaf(row) in changed_leaves for row in ROWS) > 20
    )

    shared_nodes = dict(manifest.nodes().collect())
    store = shared_nodes | dict(get_version_nodes(versions_df).collect())
    versions_df.unpersist()

    def get_leaves(digest: str) -> list[str]:
        return [
            leaf for child in store.get(digest, ()) for leaf in get_leaves(child)
        ] or [digest]

    original = leaves_by_source(ROWS)
    assert get_leaves(manifest.root) == sum(original.values(), [])
    for version in edited_rows:
        sources = original | {version.source: list(original[version.source])}
        sources[version.source][version.position] = version.new_leaf
        assert version.version_root == compute_merkle_root(sources) != version.root
        assert get_leaves(version.version_root) == sum(sources.values(), [])
        assert len(version.copied_nodes) == len(version.proof)
        assert not any(node.digest in shared_nodes for node in version.copied_nodes)


def test_single_row_leaf_is_the_root(spark):
    docs_df = made_up.make_df(spark, [{}])
    edits_df = docs_df.select(
        leaf_digest().alias("leaf"), F.lit("f" * 64).alias("new_leaf")
    )
    manifest = Manifest.of(docs_df)
    (version,) = manifest.versions(edits_df).collect()
    assert version.leaf == version.subroot == version.root == hash_concat("-----")
    assert (version.proof, version.copied_nodes, version.version_root) == (
        [],
        [],
        "f" * 64,
    )
    assert manifest.nodes().isEmpty()


def test_empty_input_has_no_root_and_missing_column_is_rejected(spark):
    empty_df = made_up.make_df(spark, [])
    manifest = Manifest.of(empty_df)
    assert manifest.root is None and manifest.proofs().isEmpty()
    with pytest.raises(InputError, match="lang"):
        Manifest.of(empty_df.drop("lang"))
