"""A dataset manifest stored as a persistent Merkle tree (Driscoll, Sarnak, Sleator and Tarjan, 1989).

Each row is a leaf. The leaves of one source, ordered by id, form a subtree under the source's *subroot*, and the
subroots form a tree under the overall *root*. A parent's digest is the SHA-256 of its children's joined hex digests.

The tree is built and stored in aligned blocks of a few levels, so a source of any size is distributed across tasks. The
block roots of one tier are the input nodes of the next. Each leaf block also stores its ancestor path (``spine``): its
ancestors up to the root, with their other children stored as digests only.

Nodes are immutable. A row that differs from its leaf creates a new *version* of the tree by path copying: the leaf's
ancestors are copied, first within the block and then along the ancestor path, and all other nodes are shared. A version
therefore costs one node per level and is computed entirely by its block's task, avoiding a bottleneck at the root.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemart.llm.batches import flat_map, short_lived_shuffles
from trovemart.operators.keys import assign_keys, with_unique_id
from trovemart.operators.skew import lookup_join
from trovemart.sources import filesystem
from trovemart.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    scratch_scope,
)

DEFAULT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 3
# Maximum number of nodes in a block's bottom level. A block spans as many whole levels as this allows.
NODES_PER_BLOCK = 1024

_BLOCK_SCHEMA = "tree string, n_nodes long, place long, nodes array<struct<block: long, top: string>>, height int, top string"
_ANCESTOR_PATH_TYPE = "array<struct<turn: int, children: array<string>>>"
_VERIFICATION_SCHEMA = (
    "doc_id long, leaf string, subroot string, proof array<string>, turns array<int>, copied array<string>, "
    "folded_root string"
)


class Node(NamedTuple):
    """An immutable tree node. A node without children is a leaf or a placeholder for a subtree in another block."""

    digest: str
    children: tuple[Node, ...] = ()

    @classmethod
    def above(cls, children: Sequence[Node]) -> Node:
        """Create the parent of ``children`` by hashing their digests."""
        return cls(
            hashlib.sha256(
                "".join([child.digest for child in children]).encode()
            ).hexdigest(),
            tuple(children),
        )

    def with_leaf(self, child_indices: Sequence[int], digest: str) -> Node:
        """Return a new version with the leaf at ``child_indices`` set to ``digest``. All other subtrees are shared."""
        if not child_indices:
            return Node(digest)
        idx, children = child_indices[0], self.children
        return Node.above(
            (
                *children[:idx],
                children[idx].with_leaf(child_indices[1:], digest),
                *children[idx + 1 :],
            )
        )

    def path(self, child_indices: Sequence[int]) -> list[Node]:
        """Return this node and the descendants visited by following ``child_indices``."""
        nodes = [self]
        for idx in child_indices:
            nodes.append(nodes[-1].children[idx])
        return nodes


@dataclass(frozen=True)
class Manifest:
    """A stored Merkle tree. ``leaves`` has ``doc_id, source, leaf, position`` and ``block`` (the block's offset)."""

    leaves: DataFrame
    blocks: DataFrame
    root: str | None
    columns: Sequence[str]
    arity: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Manifest:
        """Load a completed manifest written to ``path`` by :func:`write_manifest`."""
        metadata = json.loads(filesystem.read_text(spark, f"{path}/manifest.json"))
        return cls(
            spark.read.parquet(f"{path}/leaves"),
            spark.read.parquet(f"{path}/blocks"),
            **metadata,
        )


def leaf_digest(columns: Sequence[str] = DEFAULT_COLUMNS) -> Column:
    """Return the SHA-256 of a row, encoding nulls as ``-`` and other values as ``<UTF-8 byte length>:<text>``."""
    values = (F.col(f"`{name}`").cast("string") for name in columns)
    fields = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(F.concat(*(F.coalesce(field, F.lit("-")) for field in fields)), 256)


def write_manifest(
    docs: DataFrame,
    path: str,
    columns: Sequence[str] = DEFAULT_COLUMNS,
    arity: int = ARITY,
    block_nodes: int = NODES_PER_BLOCK,
) -> Manifest:
    """Build a Merkle tree over ``columns`` and write it to the new directory ``path``. Only digests are shuffled.

    Leaves are sorted by source (bytewise), id and digest, with nulls first. Duplicate rows each get their own leaf,
    and null text hashes differently from empty text. A source's only leaf is its subroot, a single subroot is the
    root, and an empty table has no root. Other columns are ignored.
    """
    if not 2 <= arity <= block_nodes:
        raise ValueError(
            "A node has at least two children, and a block at least one level."
        )
    spark = docs.sparkSession
    levels = _tree_height(block_nodes + 1, arity) - 1
    with scratch_scope(spark), short_lived_shuffles(spark):
        leaves, n_sources = _rank_leaves(docs, columns)
        block_expr = f"position - place % {arity**levels} AS block"
        leaves.selectExpr(
            "doc_id", "source", "leaf", "position", block_expr
        ).write.parquet(f"{path}/leaves")

        source_tiers = _build_block_tiers(
            leaves.withColumnsRenamed({"position": "block", "leaf": "top"}),
            arity,
            levels,
        )
        source_roots = (
            source_tiers[-1].select("block", "top").repartitionByRange("block")
        )
        subroots = assign_keys(source_roots, "place", -1, order=["block"])
        upper_tiers = _build_block_tiers(
            subroots.selectExpr("*", "'' AS tree", f"{n_sources}L AS n_nodes"),
            arity,
            levels,
        )
        root = upper_tiers[-1].agg(F.max("top")).first()[0]

        blocks = upper_tiers[-1].selectExpr(
            "*", f"cast(array() AS {_ANCESTOR_PATH_TYPE}) AS spine", "top AS subroot"
        )
        for tier in reversed([*source_tiers, *upper_tiers[:-1]]):
            parents = blocks.select("nodes", "height", "spine", "subroot")
            ancestor_paths = flat_map(
                parents,
                partial(_build_ancestor_paths, arity),
                f"block long, spine {_ANCESTOR_PATH_TYPE}, subroot string",
            )
            blocks = tier.join(ancestor_paths.hint("merge"), "block")
            blocks = (
                blocks.withColumn("subroot", F.col("top"))
                if tier is source_tiers[-1]
                else blocks
            )
        blocks.selectExpr(
            "block", "height", "nodes.top AS digests", "spine", "subroot"
        ).write.parquet(f"{path}/blocks")
    metadata = {"root": root, "columns": columns, "arity": arity}
    filesystem.create_text(spark, f"{path}/manifest.json", json.dumps(metadata))
    return Manifest.open(spark, path)


def verify_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify each row against the manifest independently, assuming all other rows are unchanged.

    Returns ``doc_id``; the stored ``leaf``, ``subroot`` and ``root``; ``proof``, the sibling digests from leaf to root;
    and ``turns``, the child index at each level. A changed row creates a new tree version, with its new nodes from leaf
    to root in ``copied`` and its root in ``folded_root``. An unchanged row is ``verified`` and copies no nodes.

    Each row is compared with the first leaf that has the same digest, falling back to the first with the same id. If
    neither exists, the row is not verified and only ``doc_id`` and ``root`` are populated.
    """
    located = _locate_leaves(manifest, docs)
    matched = located.filter("block IS NOT NULL")
    skewed_blocks = (
        matched.groupBy("block")
        .agg(F.expr(f"ceil(count(*) / {NODES_PER_BLOCK}) AS pieces"))
        .filter("pieces > 1")
    )
    with_salt_counts = lookup_join(matched, materialize(skewed_blocks), "block", "left")
    rows = F.collect_list(F.struct("doc_id", "slot", "presented")).alias("rows")
    batches = (
        with_salt_counts.groupBy("block", F.expr("pmod(xxhash64(number), pieces)"))
        .agg(rows)
        .select("block", "rows")
    )
    batches_with_blocks = batches.join(manifest.blocks.hint("merge"), "block").drop(
        "block"
    )
    results = flat_map(
        batches_with_blocks,
        partial(_verify_block_rows, manifest.arity),
        _VERIFICATION_SCHEMA,
    )
    all_results = results.unionByName(
        located.filter("block IS NULL").select("doc_id"), allowMissingColumns=True
    )
    root = F.lit(manifest.root).cast("string")
    return all_results.withColumns(
        {
            "root": root,
            "verified": F.coalesce(F.col("folded_root") == root, F.lit(False)),
        }
    )


def find_missing_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Return ``doc_id, source, leaf`` for leaves with no matching row because the row was changed or removed."""
    current_digests = docs.select(
        leaf_digest(manifest.columns).alias("leaf")
    ).distinct()
    return lookup_join(manifest.leaves, current_digests, "leaf", "left_anti").select(
        "doc_id", "source", "leaf"
    )


def compare_manifests(old: Manifest, new: Manifest) -> DataFrame:
    """Return ``doc_id, source, leaf`` for rows that differ between two datasets, with the count delta in ``gained``.

    A removed row has a negative delta, and a changed row appears as one removal and one addition. No text is read.
    Equal roots short-circuit the comparison; otherwise only the leaves of blocks whose roots differ are shuffled.
    """
    if list(old.columns) != list(new.columns):
        raise ValueError("Manifests over different columns have no leaf in common.")

    def diff_counts(before: DataFrame, after: DataFrame, *keys: str) -> DataFrame:
        deltas = before.selectExpr(*keys, "-1 AS gained").union(
            after.selectExpr(*keys, "1 AS gained")
        )
        return (
            deltas.groupBy(*keys)
            .agg(F.sum("gained").alias("gained"))
            .filter("gained != 0")
        )

    def get_block_leaves(manifest: Manifest, block_roots: DataFrame) -> DataFrame:
        blocks = materialize(
            lookup_join(
                _get_block_roots(manifest), block_roots, "top", "left_semi"
            ).select("block")
        )
        return lookup_join(manifest.leaves, blocks, "block", "left_semi")

    if old.root == new.root:
        before = after = old.leaves.filter("false")
    else:
        changed_roots = materialize(
            diff_counts(_get_block_roots(old), _get_block_roots(new), "top").select(
                "top"
            )
        )
        before, after = get_block_leaves(old, changed_roots), get_block_leaves(
            new, changed_roots
        )
    return diff_counts(before, after, "doc_id", "source", "leaf")


def _get_block_roots(manifest: Manifest) -> DataFrame:
    """Return ``block, top``, reading each block's root from its parent, or using the tree root if it has no parent."""
    parents = manifest.blocks.selectExpr(
        "block", "subroot", "try_element_at(spine, -1) AS parent"
    )
    return parents.selectExpr(
        "block", "nvl(parent.children[parent.turn], subroot) AS top"
    )


def _rank_leaves(docs: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, int]:
    """Return leaves with their global ``position``, per-``tree`` index (``place``) and size, plus the tree count."""
    leaf = leaf_digest(columns).alias("leaf")
    sort_cols = ["source", "doc_id", "leaf"]
    leaves = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), leaf
    )
    ranked = assign_keys(
        materialize(leaves).repartitionByRange(*sort_cols),
        "position",
        -1,
        order=sort_cols,
    )
    ranked = ranked.withColumn("tree", F.expr("nvl('=' || source, '')"))
    tree_stats = ranked.groupBy("tree").agg(
        F.min("position").alias("first"), F.count("*").alias("n_nodes")
    )
    tree_stats, n_trees = materialize_with_metrics(tree_stats, F.count("*"))
    return (
        lookup_join(ranked, tree_stats, "tree").withColumn(
            "place", F.expr("position - first")
        ),
        n_trees,
    )


def _build_block_tiers(nodes: DataFrame, arity: int, levels: int) -> list[DataFrame]:
    """Build tiers of blocks bottom-up until each tree has one block. A block's id is the position of its first leaf."""
    tiers, block_width = [], arity**levels
    while True:
        grouped = nodes.groupBy(
            "tree", "n_nodes", F.expr(f"place div {block_width} AS place")
        )
        blocks = grouped.agg(
            F.sort_array(F.collect_list(F.struct("block", "top"))).alias("nodes")
        )
        with_roots = flat_map(
            blocks, partial(_compute_block_root, arity, levels), _BLOCK_SCHEMA
        ).withColumn("block", F.expr("nodes[0].block"))
        nodes, n_unfinished = materialize_with_metrics(
            with_roots, F.count_if(F.col("n_nodes") > 1)
        )
        tiers.append(nodes)
        if not n_unfinished:
            return tiers


def _locate_leaves(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, digest (``presented``), unique id (``number``) and its leaf's ``block, slot``."""
    first_leaf = F.min(F.struct("block", "position"))
    join_key = F.expr("nvl(string(doc_id), '') AS key")
    rows = docs.select(
        F.col("doc_id").cast("long"), leaf_digest(manifest.columns).alias("presented")
    )
    rows = materialize(rows.select("*", join_key))
    by_digest = manifest.leaves.groupBy(F.col("leaf").alias("presented")).agg(
        first_leaf.alias("equal")
    )
    matched = lookup_join(rows, by_digest, "presented", "left")
    matched = lookup_join(
        matched,
        manifest.leaves.groupBy(join_key).agg(first_leaf.alias("named")),
        "key",
        "left",
        census=rows,
    )
    positions = matched.selectExpr(
        "doc_id", "presented", "inline(array(nvl(equal, named)))"
    )
    with short_lived_shuffles(docs.sparkSession):
        located = with_unique_id(
            positions.withColumn("slot", F.expr("int(position - block)")), "number"
        )
    release(rows)
    return located


def _tree_height(n_nodes: int, arity: int) -> int:
    """Return the height of a tree with ``n_nodes`` leaves."""
    return 0 if n_nodes <= 1 else 1 + _tree_height(-(-n_nodes // arity), arity)


def _build_subtree(digests: Sequence[str], height: int, arity: int) -> Node:
    nodes = [Node(digest) for digest in digests]
    for _ in range(height):
        nodes = [
            Node.above(nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
    return nodes[0]


def _path_to_leaf(slot: int, height: int, arity: int) -> list[int]:
    return [slot // arity**level % arity for level in reversed(range(height))]


def _compute_block_root(
    arity: int, levels: int, tree: str, n_nodes: int, place: int, nodes: list[dict]
) -> Iterator[tuple]:
    """Yield the block with its root digest, as an input node for the next tier."""
    height = min(levels, _tree_height(n_nodes, arity))
    block_root = _build_subtree([node["top"] for node in nodes], height, arity)
    yield tree, -(-n_nodes // arity**levels), place, nodes, height, block_root.digest


def _build_ancestor_paths(
    arity: int, nodes: list[dict], height: int, spine: list[dict], subroot: str
) -> Iterator[tuple]:
    """Yield the ancestor path of each child block, ordered from the root down."""
    block_root = _build_subtree([node["top"] for node in nodes], height, arity)
    for slot, node in enumerate(nodes):
        child_indices = _path_to_leaf(slot, height, arity)
        steps = zip(child_indices, block_root.path(child_indices))
        local_path = [
            {"turn": idx, "children": [child.digest for child in parent.children]}
            for idx, parent in steps
        ]
        yield node["block"], spine + local_path, subroot


def _verify_block_rows(
    arity: int,
    rows: list[dict],
    height: int,
    digests: list[str],
    spine: list[dict],
    subroot: str,
) -> Iterator[tuple]:
    root = _build_subtree(digests, height, arity)
    for step in reversed(spine):
        root = Node.above(
            [
                root if i == step["turn"] else Node(digest)
                for i, digest in enumerate(step["children"])
            ]
        )
    path_to_block = [step["turn"] for step in spine]
    for row in rows:
        child_indices = path_to_block + _path_to_leaf(row["slot"], height, arity)
        leaf = digests[row["slot"]]
        new_root = (
            root
            if row["presented"] == leaf
            else root.with_leaf(child_indices, row["presented"])
        )
        leaf_to_root, proof_indices = (
            new_root.path(child_indices)[::-1],
            child_indices[::-1],
        )
        steps = zip(leaf_to_root[1:], proof_indices)
        proof = [
            child.digest
            for parent, idx in steps
            for i, child in enumerate(parent.children)
            if i != idx
        ]
        copied = [] if new_root is root else [node.digest for node in leaf_to_root]
        yield row[
            "doc_id"
        ], leaf, subroot, proof, proof_indices, copied, new_root.digest
