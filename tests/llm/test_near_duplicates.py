"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    documents,
    replace_random_words,
    generate_words,
    text_of,
    split_words,
)
from tests.support.compare import assert_rows, collect_rows
from tests.support.work import work_done
from trovemart.llm import near_duplicates, queries, queries_sql, voronoi
from trovemart.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from trovemart.llm.regions import compute_bands
from trovemart.operators.frames import create_small_df


def brute_force_neighbours(sets: list[set], threshold: Fraction) -> list[list[int]]:
    def is_similar(left: set, right: set) -> bool:
        return (n_common := len(left & right)) > 0 and n_common >= threshold * (
            len(left) + len(right) - n_common
        )

    return [
        [j for j, right in enumerate(sets) if i != j and is_similar(left, right)]
        for i, left in enumerate(sets)
    ]


def find_reachable_nodes(start: int, adjacency) -> set[int]:
    visited, frontier = set(), {start}
    while frontier:
        visited |= frontier
        frontier = {
            neighbour for node in frontier for neighbour in adjacency[node]
        } - visited
    return visited


def expected_groups(
    rows: list[tuple], shingle_size: int, threshold: str
) -> list[tuple]:
    doc_words = [
        split_words(text and text.encode().lower().decode()) for _, text in rows
    ]
    sets = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size, 0) + bool(w))
        }
        for w in doc_words
    ]
    adjacency = brute_force_neighbours(sets, Fraction(threshold))
    component_ids = [
        min(
            {rows[j][0] for j in find_reachable_nodes(i, adjacency)} - {None},
            default=None,
        )
        for i in range(len(rows))
    ]
    return [
        (rows[i][0], len(sets[i]), component_ids[i], len(adjacency[i]))
        for i in range(len(rows))
    ]


def make_near_duplicate(
    node: int, start: int, n_removed: int, n_added: int
) -> set[int]:
    base_shingles = Random(node).sample(range(start, start + 100), 100 - n_removed)
    return {*base_shingles, *range(1_000 * (node + 1), 1_000 * (node + 1) + n_added)}


def make_single_region_df(spark, sets: list[set]):
    rows = [
        (0, node, 1 + node % 3, sorted(shingles)) for node, shingles in enumerate(sets)
    ]
    return create_small_df(
        spark, rows, "region long, node long, copies long, shingles array<long>"
    )


def assert_join_matches_brute_force(
    spark, sets: list[set], threshold: str, task_sets: int
) -> None:
    link_counts_df = voronoi.similarity_join(
        make_single_region_df(spark, sets), Fraction(threshold), task_sets
    )
    link_counts = Counter()
    forest = [[] for _ in sets]
    for node, leader, n_links in collect_rows(link_counts_df):
        link_counts[node] += n_links
        forest[node].append(leader)
        forest[leader].append(node)
    adjacency = brute_force_neighbours(sets, Fraction(threshold))
    assert [link_counts[node] for node in range(len(sets))] == [
        sum(1 + neighbour % 3 for neighbour in neighbours) for neighbours in adjacency
    ]
    assert all(
        find_reachable_nodes(node, forest) == find_reachable_nodes(node, adjacency)
        for node in range(0, len(sets), 7)
    )


def make_mixed_corpus() -> list[tuple]:
    cluster, chain, passage, exact = (
        generate_words(name, 400) for name in ("crowd", "chain", "passage", "exact")
    )
    texts = [replace_random_words(cluster[:150], n % 5, n) for n in range(150)]
    texts += [chain[start : start + 100] for start in range(0, 300, 4)]
    texts += [passage[:60] + generate_words(n, n % 30) for n in range(60)]
    texts += [
        replace_random_words(generate_words(n // 2 + 0.5, 90), n % 2 * (n % 5), n)
        for n in range(60)
    ]
    texts += [
        generate_words("template", 100) + generate_words(f"own {n}", n % 5 * 5)
        for n in range(20)
    ]
    texts += [
        generate_words("template without a plain copy", 100)
        + generate_words(f"more {n}", 10 + n % 2 * 10)
        for n in range(8)
    ]
    texts += [exact[:length] for length in (11, 12, 14, 92, 102)] + [
        [word.upper() for word in exact[:102]]
    ]
    return [
        *EDGE_CASE_ROWS,
        *zip(Random(1).sample(range(1_000, 9_000), len(texts)), map(text_of, texts)),
    ]


@pytest.mark.parametrize(
    ("size", "threshold", "task_sets"), [(3, "0.9", 512), (5, "0.8", 20), (1, "1", 512)]
)
def test_groups_and_link_counts_match_brute_force(
    spark, as_if_large, size, threshold, task_sets
):
    rows = make_mixed_corpus()
    groups_df = group_near_duplicates(
        documents(spark, rows), size, float(threshold), task_sets
    )
    assert_rows(groups_df, expected_groups(rows, size, threshold))


def test_disabling_link_counts_does_not_change_groups(spark):
    rows = make_mixed_corpus()
    groups_df = group_near_duplicates(
        documents(spark, rows), 3, 0.9, task_sets=16, count_links=False
    )
    assert_rows(groups_df, [row[:3] for row in expected_groups(rows, 3, "0.9")])


@pytest.mark.parametrize(
    "threshold", [Fraction(text) for text in ("0.5", "0.8", "0.9", "1")], ids=str
)
def test_band_mismatches_at_threshold_stay_below_rare_band_count(threshold):
    rng = np.random.default_rng(0)
    for n_common in range(1, 400):
        shingles = rng.integers(0, 2**64, int(n_common / threshold), np.uint64)
        overlap_start = rng.integers(len(shingles) - n_common + 1)
        bandings = [
            [*compute_bands(subset, threshold)]
            for subset in (
                shingles[: overlap_start + n_common],
                shingles[overlap_start:],
            )
        ]
        pairs = [
            (min(m, n), a, b)
            for m, a in bandings[0]
            for n, b in bandings[1]
            if len(a) == len(b)
        ]
        assert any((left != right).sum() < n_rare for n_rare, left, right in pairs)


def unrelated_text(number: int) -> list[str]:
    """Return 100 random words, each of which occurs in about six of 3,000 texts."""
    return [f"w{word}" for word in Random(number).sample(range(50_000), 100)]


def lightly_edited_text(number: int) -> list[str]:
    return replace_random_words(generate_words("copied", 200), 1 + number % 3, number)


@pytest.mark.parametrize(
    ("make", "size"),
    [(unrelated_text, 1), (lightly_edited_text, 3)],
    ids=["unrelated", "crowd"],
)
def test_large_region_avoids_all_pairs_block_join(spark, monkeypatch, make, size):
    original_blocks, row_counts = voronoi._blocks, []

    def blocks_spy(members_df):
        row_counts.append(original_blocks(members_df).count())
        return original_blocks(members_df)

    monkeypatch.setattr(voronoi, "_blocks", blocks_spy)
    docs = documents(
        spark, [(doc_id, text_of(make(doc_id))) for doc_id in range(3_000)]
    )
    groups_df = (
        group_near_duplicates(docs, size, 0.9, count_links=False)
        .select("component_id")
        .distinct()
    )
    assert (
        groups_df.count() == (3_000 if make is unrelated_text else 1)
        and sum(row_counts) < 2 * 3_000
    )


@pytest.mark.parametrize(
    ("threshold", "task_sets"), [("0.8", 12), ("0.8", 1_000), ("0.35", 40)]
)
def test_pivot_join_finds_all_links_across_cell_boundaries(
    spark, monkeypatch, threshold, task_sets
):
    rng = Random(2)
    sets = [
        set(range(start, start + rng.randint(40, 60)))
        for start in rng.sample(range(2_500), 700)
    ]
    original_divide = voronoi._divide
    divide_calls = []
    monkeypatch.setattr(
        voronoi,
        "_divide",
        lambda *args: divide_calls.append(1) or original_divide(*args),
    )
    assert_join_matches_brute_force(spark, sets, threshold, task_sets)
    assert (len(divide_calls) >= 2) == (task_sets < 700)


@pytest.mark.parametrize(
    ("threshold", "shifts"), [("0.8", [0]), ("0.9", [0, 0, 6, 300])]
)
def test_dense_clusters_with_outliers_match_brute_force(spark, threshold, shifts):
    sets = [
        make_near_duplicate(node, shifts[node % len(shifts)], node % 13, node % 17)
        for node in range(700)
    ]
    assert_join_matches_brute_force(spark, sets, threshold, 60)


def test_shuffled_rows_scale_linearly_with_cluster_size(spark):
    rows_shuffled = []
    for size in (3_000, 6_000):
        cluster_df = make_single_region_df(
            spark, [make_near_duplicate(node, 0, 3, 3) for node in range(size)]
        )
        with work_done(spark) as metrics:
            link_counts_df = voronoi.similarity_join(
                cluster_df, Fraction("0.8"), task_sets=100
            )
        assert_rows(
            link_counts_df.groupBy("node").sum("n_links"),
            [(node, 2 * size - 1 - node % 3) for node in range(size)],
        )
        rows_shuffled.append(metrics.rows_shuffled)
    assert rows_shuffled[1] < 2.2 * rows_shuffled[0] and rows_shuffled[1] < 3 * 6_000


def test_templated_pages_are_deduplicated_before_join(spark, monkeypatch):
    template = generate_words("page", 120)
    original_join = near_duplicates.similarity_join
    input_counts = []
    rows = [
        (n, text_of(template[: 20 + n % 3], [f"number{n}"], template[21 + n % 3 :]))
        for n in range(6_000)
    ]

    def join_spy(sets_df, *args):
        input_counts.append(sets_df.count())
        return original_join(sets_df, *args)

    monkeypatch.setattr(near_duplicates, "similarity_join", join_spy)
    groups_df = group_near_duplicates(documents(spark, rows))
    assert_rows(groups_df.select("component_id", "n_links"), [(0, 5_999)] * 6_000)
    assert input_counts == [3]


def test_deduplication_keeps_one_row_per_group_and_all_empty_texts(spark):
    words = generate_words("kept", 200)
    rows = [(5, text_of(words))] * 2 + [
        (None, text_of(words)),
        (7, text_of(replace_random_words(words, 2, 0))),
        (1, ""),
        (2, None),
    ]
    assert_rows(drop_near_duplicates(documents(spark, rows)), [rows[0], *rows[-2:]])


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, sample_dir),
        sample_dir,
        queries_sql.SIMILARITY_COMPONENTS,
    )
    groups_with_links_df = queries.near_duplicate_groups(
        spark, sample_dir, count_links=True
    )
    assert_matches_sql(
        groups_with_links_df, sample_dir, queries_sql.COMPONENTS_AND_LINKS
    )
