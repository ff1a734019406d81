"""Merkle manifest of a corpus, with an inclusion proof per row and a version per edit.

Each source has a tree over its rows, and a top-level tree combines the source subroots into one
root. An internal node is the hex SHA-256 of the hex digests of up to `FANOUT` children. Trees are
partitioned into tiers of aligned blocks, each a subtree that fits in one row, so no task has to
hold an entire source.

Nodes are immutable and reference their children by digest, which makes the tree persistent
(Driscoll et al. 1989): an edit copies the ancestors of its leaf and shares all unchanged nodes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkcast.errors import InputError
from rinkcast.frames import checkpoint_dataframe, union_all
from rinkcast.joins import look_up
from rinkcast.llm.arrays import let
from rinkcast.operators.ordered import with_ordered_window_columns
from rinkcast.sources import storage
from rinkcast.sources.tables import require_columns, write_table

FANOUT = 16
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Tree levels per block. Two levels give at most 256 nodes at the bottom of a block.
BLOCK_LEVELS = 2
_MAX_BLOCK_LEVELS = 4

# A proof has one step per level, from leaf to root, with the left and right sibling digests.
_EMPTY_PROOF_SQL = "CAST(array() AS array<struct<before: string, after: string>>)"


def leaf_digest(**overrides: Column) -> Column:
    """Hash a row's `LEAF_FIELDS`, substituting any values given in `overrides`.

    Each field is encoded as `<UTF-8 length>:<text>`, or as a dash if null, so distinct rows never
    share an encoding.
    """

    def encode_field(name: str) -> Column:
        value = overrides.get(name, F.col(name)).cast("string")
        return F.coalesce(
            F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-")
        )

    return F.sha2(F.concat(*map(encode_field, LEAF_FIELDS)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from `leaf` and `proof`. A valid proof yields the manifest's root."""
    return F.aggregate(
        proof,
        leaf,
        lambda digest, step: F.sha2(_concat_child_digests(digest, step), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in `proof`, from leaf to root and left to right."""
    return F.sha2(
        F.array_join(F.transform(proof, lambda s: F.concat(s.before, s.after)), ""), 256
    )


@dataclass(frozen=True)
class _MerkleForest:
    """One Merkle tree per `by` group, stored as materialized tiers from leaves to roots.

    A tier holds the bottom-level nodes of its blocks, each with its `position` in the level, the
    level's `width` and its `digest`. The last tier has one node per tree.
    """

    tiers: Sequence[DataFrame]
    by: Sequence[str]
    block_levels: int

    @classmethod
    def over(
        cls, leaves: DataFrame, by: Sequence[str], order_by: Sequence[str], levels: int
    ) -> Self:
        """Build trees bottom-up from materialized `leaves`, sorted by the unique key `order_by`."""
        one = F.lit(1)
        ranked = with_ordered_window_columns(
            leaves, by, order_by, totals={"position": one}, overall={"width": one}
        )
        tiers = [
            checkpoint_dataframe(
                ranked.withColumn("position", F.col("position") - 1).drop("arrival")
            )
        ]
        forest = cls(tiers, by, levels)
        block_size = FANOUT**levels
        max_width = tiers[0].agg(F.max("width")).first()[0] or 0
        while max_width > 1:
            width_expr = f"(width + {block_size - 1}) div {block_size} AS width"
            block_roots = forest._blocks(tiers[-1]).selectExpr(
                *by, "position", width_expr, "node.digest"
            )
            tiers.append(checkpoint_dataframe(block_roots))
            max_width = (max_width + block_size - 1) // block_size
        return forest

    def inner_nodes(self) -> list[DataFrame]:
        """Return the `digest` and `children` of internal nodes, as one DataFrame per level."""
        level_dfs = []
        for tier in self.tiers[:-1]:
            nodes = self._blocks(tier)
            for level in reversed(range(self.block_levels)):
                internal_nodes = nodes.where(_has_parents(level))
                level_dfs.append(
                    internal_nodes.selectExpr(
                        "node.digest", "node.children.digest AS children"
                    )
                )
                nodes = nodes.select("width", F.explode("node.children").alias("node"))
        return level_dfs

    def descend(self, roots: DataFrame, leaves: DataFrame) -> DataFrame:
        """Add proof steps to `leaves`, which is the first tier plus any extra columns.

        `roots` has one row per tree, with the root's `position` and the `upper_steps` above it; its
        other columns are propagated to the leaves. Steps are shuffled once per block, not per leaf.
        A leaf's `block_steps` cover its own block, and its `upper_steps` start at the block root.
        """
        steps = F.concat("block_steps", "upper_steps")
        join_keys = [*self.by, "position"]
        passthrough_cols = [name for name in roots.columns if name not in join_keys]
        rows = roots.withColumn("block_steps", F.expr(_EMPTY_PROOF_SQL))
        for tier in [*reversed(self.tiers[1:-1]), leaves]:
            block_roots = rows.withColumn("upper_steps", steps).select(
                *join_keys, *passthrough_cols
            )
            rows = self._opened(
                look_up(self._blocks(tier), block_roots, join_keys), passthrough_cols
            )
        return rows

    def _blocks(self, tier: DataFrame) -> DataFrame:
        """Return one row per aligned block, with its `position` and subtree nested in `node`."""
        block_id = F.expr(f"position div {FANOUT**self.block_levels}").alias("block")
        payload_cols = [
            name for name in tier.columns if name not in (*self.by, "position", "width")
        ]
        bottom_nodes = F.sort_array(
            F.collect_list(F.struct("position", *payload_cols))
        ).alias("nodes")
        blocks = tier.groupBy(*self.by, "width", block_id).agg(bottom_nodes)
        for level in range(self.block_levels):
            blocks = blocks.withColumn("nodes", _parents(F.col("nodes"), level))
        return blocks.selectExpr(
            *self.by, "width", "block AS position", "nodes[0] AS node"
        )

    def _opened(self, blocks: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Explode `blocks` into bottom-level nodes, each with `block_steps` to its block root."""
        base_cols = [*self.by, "width", *passthrough_cols]
        steps = F.col("block_steps")
        siblings, child_index = F.col("run"), F.col("at")
        step = F.struct(
            F.array_join(F.slice(siblings, 1, child_index), "").alias("before"),
            F.array_join(F.slice(siblings, child_index + 2, FANOUT), "").alias("after"),
        )
        rows = blocks.withColumn("block_steps", F.expr(_EMPTY_PROOF_SQL))
        for level in reversed(range(self.block_levels)):
            children = F.posexplode("node.children").alias("at", "child")
            rows = rows.select(
                *base_cols, steps, F.col("node.children.digest").alias("run"), children
            )
            new_steps = F.when(
                _has_parents(level), F.concat(F.array(step), steps)
            ).otherwise(steps)
            rows = rows.select(
                *base_cols, new_steps.alias("block_steps"), F.col("child").alias("node")
            )
        return rows.select(*base_cols, steps, "node.*")


@dataclass(frozen=True)
class Manifest:
    """Materialized Merkle trees over each source's rows, plus the top-level tree over sources."""

    rows: _MerkleForest
    sources: _MerkleForest

    @classmethod
    def of(cls, docs: DataFrame, block_levels: int = BLOCK_LEVELS) -> Self:
        """Build the manifest of `docs`. Full texts are hashed map-side and never shuffled.

        Leaves are sorted by `doc_id` within each source, and sources by their UTF-8 bytes, with
        nulls first. Rows with the same ID are ordered by digest, and each duplicate row gets its
        own leaf. Sibling groups, including a trailing group of one, are hashed until one node
        remains, so a single leaf is its source's subroot. Columns outside `LEAF_FIELDS` are
        ignored. Empty input yields no root and no rows. `block_levels` only affects how the work is
        partitioned.
        """
        if not 1 <= block_levels <= _MAX_BLOCK_LEVELS:
            raise InputError(f"a block spans 1 to {_MAX_BLOCK_LEVELS} levels")
        # `arrival` is a tiebreaker that lets heavily duplicated rows be split across tasks.
        leaves = require_columns(docs, LEAF_FIELDS, "the corpus").select(
            F.col("source").cast("string"),
            "doc_id",
            leaf_digest().alias("digest"),
            F.monotonically_increasing_id().alias("arrival"),
        )
        order_by = ["doc_id", "digest", "arrival"]
        row_forest = _MerkleForest.over(
            checkpoint_dataframe(leaves), ["source"], order_by, block_levels
        )
        subroots = row_forest.tiers[-1].select("source", "digest")
        return cls(
            row_forest, _MerkleForest.over(subroots, [], ["source"], block_levels)
        )

    @property
    def root(self) -> str | None:
        root_row = self.sources.tiers[-1].first()
        return root_row and root_row.digest

    def nodes(self) -> DataFrame:
        """Return the `digest` and `children` of every internal node."""
        empty_df = (
            self.rows.tiers[0]
            .selectExpr("digest", "array(digest) AS children")
            .limit(0)
        )
        return union_all(
            [empty_df, *self.rows.inner_nodes(), *self.sources.inner_nodes()]
        )

    def proofs(self) -> DataFrame:
        """Return `doc_id`, `source`, `position`, `leaf`, `subroot`, `root` and `proof` per row."""
        return self._descend(self.rows.tiers[0]).select(*_proof_columns())

    def versions(self, edits: DataFrame) -> DataFrame:
        """Return `proofs`, each with the tree version that replaces only its `leaf` by `new_leaf`.

        A version consists of `copied_nodes`, one per level up to `version_root`, and shares all
        other `nodes`. Path copying starts within the leaf's block and continues along the upper
        path joined to that block, so versions never create a hotspot at the root.

        An edit applies to all duplicates of a row. If a leaf has several edits, the smallest
        `new_leaf` is used. No-op edits and edits of unknown leaves are ignored. Unedited leaves
        have nulls in the three added columns.
        """
        changes = edits.where("leaf <> new_leaf").groupBy(F.col("leaf").alias("digest"))
        changes = changes.agg(F.min("new_leaf").alias("new_leaf"))
        leaves = self._descend(look_up(self.rows.tiers[0], changes, ["digest"], "left"))
        new_leaf = F.col("new_leaf")
        block_path = _copy_ancestors(
            F.array(_build_node(new_leaf, F.lit(""))), F.col("block_steps")
        )
        path = F.when(
            new_leaf.isNotNull(), _copy_ancestors(block_path, F.col("upper_steps"))
        )
        return leaves.withColumn("path", path).select(
            *_proof_columns(),
            new_leaf,
            F.expr("slice(path, 2, size(path))").alias("copied_nodes"),
            F.element_at("path", -1).digest.alias("version_root"),
        )

    def save(self, location: str) -> None:
        """Write the tiers as Parquet and the root as JSON, overwriting any existing manifest."""
        for name, forest in (("rows", self.rows), ("sources", self.sources)):
            for index, tier in enumerate(forest.tiers):
                write_table(tier, f"{location}/{name}-{index}")
        metadata = {
            "root": self.root,
            "block_levels": self.rows.block_levels,
            "tiers": {"rows": len(self.rows.tiers), "sources": len(self.sources.tiers)},
        }
        storage.write_json(
            self.rows.tiers[0].sparkSession, f"{location}/manifest.json", metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Self:
        if not storage.has_entry(spark, location, "manifest.json"):
            raise InputError(f"no manifest at {location}")
        metadata = storage.read_json(spark, f"{location}/manifest.json")

        def load_forest(name: str, by: Sequence[str]) -> _MerkleForest:
            tier_indices = range(metadata["tiers"][name])
            tiers = [
                spark.read.parquet(f"{location}/{name}-{index}")
                for index in tier_indices
            ]
            return _MerkleForest(tiers, by, metadata["block_levels"])

        return cls(load_forest("rows", ["source"]), load_forest("sources", []))

    def _descend(self, leaves: DataFrame) -> DataFrame:
        root_df = self.sources.tiers[-1].selectExpr(
            "position", "digest AS root", f"{_EMPTY_PROOF_SQL} AS upper_steps"
        )
        subroots = self.sources.descend(root_df, self.sources.tiers[0]).selectExpr(
            "source",
            "0L AS position",
            "root",
            "digest AS subroot",
            "concat(block_steps, upper_steps) AS upper_steps",
        )
        return self.rows.descend(subroots, leaves)


def get_version_nodes(versions: DataFrame) -> DataFrame:
    """Return the nodes created by `Manifest.versions`, with the schema of `Manifest.nodes`."""
    copied_nodes = versions.select(F.inline("copied_nodes"))
    return copied_nodes.selectExpr(
        "digest", "regexp_extract_all(run, '.{64}', 0) AS children"
    )


def _proof_columns() -> list[Column | str]:
    proof = F.concat("block_steps", "upper_steps").alias("proof")
    return [
        "doc_id",
        "source",
        "position",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        proof,
    ]


def _has_parents(level: int) -> Column:
    """Check whether more than one node remains `level` levels above the bottom of a tier."""
    return F.col("width") > FANOUT**level


def _parents(nodes: Column, level: int) -> Column:
    """Build a parent for each sibling group. Parents above the root just repeat its digest."""

    def build_parent(children: Column) -> Column:
        hashed = F.sha2(F.array_join(children.digest, ""), 256)
        digest = F.when(_has_parents(level), hashed).otherwise(children[0].digest)
        return F.struct(digest.alias("digest"), children.alias("children"))

    def build_parent_level(level_nodes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(level_nodes), F.lit(FANOUT))
        return F.transform(
            starts, lambda start: let(F.slice(level_nodes, start, FANOUT), build_parent)
        )

    return let(nodes, build_parent_level)


def _copy_ancestors(path: Column, steps: Column) -> Column:
    """Extend a `path` of new nodes with a rehashed copy of the parent at each proof step."""

    def append_parent(acc: Column, step: Column) -> Column:
        child_digests = _concat_child_digests(F.element_at(acc, -1).digest, step)
        return F.concat(
            acc,
            F.transform(
                F.array(child_digests), lambda x: _build_node(F.sha2(x, 256), x)
            ),
        )

    return F.aggregate(
        steps, path.cast("array<struct<digest: string, run: string>>"), append_parent
    )


def _build_node(digest: Column, child_digests: Column) -> Column:
    """Build a node struct whose `run` field is the hash input: the concatenated child digests."""
    return F.struct(digest.alias("digest"), child_digests.alias("run"))


def _concat_child_digests(digest: Column, step: Column) -> Column:
    return F.concat(step.before, digest, step.after)
