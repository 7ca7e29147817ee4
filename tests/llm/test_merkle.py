"""Tests for the dataset manifest against a reference Merkle tree built level by level in pure Python."""

from __future__ import annotations

import hashlib
from collections import Counter
from dataclasses import replace
from itertools import groupby

import pytest

from tests.llm.support import EDGE_CASE_ROWS, write_corpus
from tests.support.compare import assert_rows, collect_rows
from tests.support.work import work_done
from trovemart.llm import queries
from trovemart.llm.merkle import (
    Manifest,
    Node,
    compare_manifests,
    find_missing_documents,
    verify_documents,
    write_manifest,
)
from trovemart.operators.frames import create_small_df

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
# Row counts at, just below and just above block boundaries. The last two names sort in the opposite order in UTF-16.
SOURCES = {
    None: 2,
    "": 1,
    "a": 9,
    "b": 10,
    "hot": 83,
    "z": 26,
    "Z": 3,
    "é": 4,
    "\uffff": 1,
    "😀": 28,
}
ROWS = [
    (
        1000 * source_idx - 37 * row_idx,
        source,
        None if row_idx % 5 else "en",
        row_idx,
        f"line {row_idx}\nof é {source}",
    )
    for source_idx, (source, size) in enumerate(SOURCES.items())
    for row_idx in range(size)
]


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(row: tuple) -> str:
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple]]]:
    """Return the root hash and each leaf's Merkle proof, as (left, right) sibling hashes per level."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for proof, pos in zip(proofs, positions):
            start = pos - pos % arity
            proof.append((nodes[start:pos], nodes[pos + 1 : start + arity]))
        nodes = [
            sha256_hex(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [pos // arity for pos in positions]
    return nodes[0], proofs


def reference_manifest(rows: list[tuple], arity: int = 3) -> tuple[str, dict]:
    """Return the root hash and a mapping from each row to its subroot and Merkle proof."""

    def sort_key(row: tuple) -> tuple:
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            reference_leaf_hash(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    subtrees = [
        reference_merkle_tree([reference_leaf_hash(row) for row in group], arity)
        for group in source_groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    proofs_by_row = {}
    for group, (subroot, proofs), subroot_proof in zip(
        source_groups, subtrees, subroot_proofs
    ):
        for row, proof in zip(group, proofs):
            proofs_by_row.setdefault(row, (subroot, proof + subroot_proof))
    return root, proofs_by_row


def folded(leaf: str, proof: list[tuple]) -> list[str]:
    path_hashes = [leaf]
    for left, right in proof:
        path_hashes.append(sha256_hex(*left, path_hashes[-1], *right))
    return path_hashes


@pytest.mark.parametrize(("arity", "block_nodes"), [(3, 9), (2, 5), (3, 1024)])
def test_single_row_updates_match_full_tree_rebuild(
    spark, as_if_large, tmp_path, arity, block_nodes
):
    updated_rows = [
        (*row[:4], row[4].replace("\n", "")) if row[0] % 3 else row for row in ROWS
    ]
    docs = create_small_df(spark, ROWS, SCHEMA).repartition(3)
    write_manifest(
        docs, str(tmp_path / "manifest"), arity=arity, block_nodes=block_nodes
    )
    result = verify_documents(
        Manifest.open(spark, str(tmp_path / "manifest")),
        create_small_df(spark, updated_rows, SCHEMA),
    )

    (root, proofs_by_row), expected = reference_manifest(ROWS, arity), []
    for i, (row, new_row) in enumerate(zip(ROWS, updated_rows)):
        subroot, proof = proofs_by_row[row]
        siblings = [digest for left, right in proof for digest in left + right]
        child_indices = [len(left) for left, _ in proof]
        rebuilt_root, _ = reference_manifest(
            [*ROWS[:i], new_row, *ROWS[i + 1 :]], arity
        )
        copied_path = (
            [] if row == new_row else folded(reference_leaf_hash(new_row), proof)
        )
        expected.append(
            (
                row[0],
                reference_leaf_hash(row),
                subroot,
                siblings,
                child_indices,
                copied_path,
                rebuilt_root,
                root,
                row == new_row,
            )
        )
    assert_rows(result, expected)


def test_leaf_update_shares_unchanged_nodes():
    left = Node.above([Node("a"), Node("b")])
    right = Node.above([Node("c"), Node("d")])
    root = Node.above([left, right])
    new_root = root.with_leaf([1, 0], "x")
    assert (
        new_root.children[0] is left
        and new_root.children[1].children[1] is right.children[1]
    )
    assert (root.digest, new_root.digest) == (
        sha256_hex(sha256_hex("ab"), sha256_hex("cd")),
        sha256_hex(sha256_hex("ab"), sha256_hex("xd")),
    )


def test_verifies_edge_case_rows_and_many_duplicates(spark, tmp_path):
    rows = [(doc_id, None, None, None, text) for doc_id, text in EDGE_CASE_ROWS] + [
        (7, "web", "en", 4, "copy")
    ] * 2_500
    docs = create_small_df(spark, rows, SCHEMA).selectExpr(
        "*", "1 leaf", "2 tree", "3 position", "4 key", "5 `a.b`"
    )
    result = verify_documents(write_manifest(docs, str(tmp_path / "manifest")), docs)
    root, proofs_by_row = reference_manifest(rows)
    expected = [
        (row[0], reference_leaf_hash(row), proofs_by_row[row][0], root, True)
        for row in rows
    ]
    assert_rows(
        result.select("doc_id", "leaf", "subroot", "folded_root", "verified"), expected
    )


def test_detects_added_and_removed_rows(spark, tmp_path):
    original_df, added_df = (create_small_df(spark, [row], SCHEMA) for row in ROWS[:2])
    manifest = write_manifest(original_df, str(tmp_path / "manifest"))
    assert manifest.root == reference_leaf_hash(ROWS[0])
    result = verify_documents(manifest, original_df.union(added_df)).select(
        "doc_id", "proof", "verified"
    )
    assert_rows(result, [(ROWS[0][0], [], True), (ROWS[1][0], None, False)])
    assert find_missing_documents(manifest, original_df).isEmpty()
    assert_rows(
        find_missing_documents(manifest, added_df), [(*ROWS[0][:2], manifest.root)]
    )
    empty_manifest = replace(
        manifest,
        leaves=manifest.leaves.limit(0),
        blocks=manifest.blocks.limit(0),
        root=None,
    )
    assert_rows(
        compare_manifests(manifest, empty_manifest), [(*ROWS[0][:2], manifest.root, -1)]
    )


def test_manifest_comparison_diffs_tables_using_only_changed_blocks(spark, tmp_path):
    stable_rows = [(doc_id, "steady", "en", 4, "same") for doc_id in range(5_000)]
    duplicate_row = (7, "web", "en", 4, "copy")
    null_row = (None,) * 5
    old_rows = [*ROWS, *stable_rows, *[duplicate_row] * 162]
    new_rows = [
        *ROWS[3:],
        *stable_rows[:9],
        (9, "steady", "en", 4, None),
        *stable_rows[10:],
        *[duplicate_row] * 243,
        null_row,
    ]
    old_manifest, new_manifest = (
        write_manifest(
            create_small_df(spark, rows, SCHEMA), str(tmp_path / name), block_nodes=81
        )
        for name, rows in (("old", old_rows), ("new", new_rows))
    )
    (count_deltas := Counter(new_rows)).subtract(old_rows)
    with work_done(spark) as metrics:
        result = queries.manifest_comparison(
            spark, str(tmp_path / "old"), str(tmp_path / "new")
        )
        assert_rows(
            result,
            [
                (*row[:2], reference_leaf_hash(row), delta)
                for row, delta in count_deltas.items()
                if delta
            ],
        )
    assert metrics.rows_shuffled < len(stable_rows) / 5
    assert collect_rows(compare_manifests(new_manifest, new_manifest)) == []
    with pytest.raises(ValueError, match="different columns"):
        compare_manifests(old_manifest, replace(new_manifest, columns=["text"]))


def test_empty_table_has_no_root(spark, tmp_path):
    source_dir = write_corpus(tmp_path, [])
    manifest_path = str(tmp_path / "manifest")
    assert (
        collect_rows(queries.dataset_manifest(spark, source_dir, manifest_path)) == []
    )
    assert (
        collect_rows(queries.manifest_verification(spark, source_dir, manifest_path))
        == []
    )
    assert Manifest.open(spark, manifest_path).root is None
