"""Tests for graph loading and graph algorithms, checked against Python reference implementations."""

from __future__ import annotations

import csv
import time
from collections import Counter, defaultdict
from datetime import date
from random import Random

import numpy as np
import pytest

from tests.support.compare import assert_matches_sql, assert_rows, collect_rows
from tests.support.tables import (
    hex_id,
    binary_id,
    read_rows,
    make_minimal_tables,
    write_sources,
)
from tests.support.work import work_done
from trovemart.graph import network
from trovemart.graph.cities import compute_city_reach
from trovemart.graph.lines import VISITS_CSV, parse_visits
from trovemart.graph.load import MALFORMED_LINES, Graph
from trovemart.graph.partners import STOPS_PER_TASK, find_top_link_per_city
from trovemart.graph.routes import Routes
from trovemart.plans import graph, graph_sql, streams_sql
from trovemart.sources.files import read_delivery
from trovemart.sources.operational import Sources
from trovemart.sources.store import Store

SAME_NAME_LINES = [
    "h1,Ann,l1,t1,X,A",
    "h1,Anna,l2,t1,X,A",
    "h1,Ann,l3,t2,Y,A",
    *(f"h2,Bob,l4,t{index},{city},A" for index, city in enumerate("XYZ", 1)),
    "h3,Ann,l5,t1,X,A",
    "h4,five,fields,t1,X",
    "h5,seven,fields,t1,X,A,",
]


def write_graph_source(directory, lines: list[str]) -> str:
    return write_sources(
        directory,
        graph_csv=[
            (line_no, date(2021, 7, 1), line) for line_no, line in enumerate(lines)
        ],
    )


def read_network(source_dir: str) -> tuple[dict, dict]:
    """Return the adjacency sets and hunter names, both keyed by (kind, id)."""
    neighbours, names = defaultdict(set), {}
    for _, _, line in sorted(read_rows(source_dir, "graph_csv")):
        if len(fields := next(csv.reader([line]))) == 6:
            hunter = ("Hunter", fields[0])
            treasure = ("Treasure", fields[3])
            neighbours[hunter].add(treasure)
            neighbours[treasure].add(hunter)
            names.setdefault(hunter, fields[1])
    return dict(neighbours), names


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def test_same_name_hunters_match_each_other_on_shared_treasures(spark, tmp_path, store):
    elements_df = graph.graph_load(
        spark, write_graph_source(tmp_path, SAME_NAME_LINES), store.root
    )
    assert elements_df.filter("kind = 'SEEKS'").count() == 6
    assert_rows(
        Store(spark, store.root).read(MALFORMED_LINES).select("line_text"),
        zip(SAME_NAME_LINES[-2:]),
    )
    matches_df = graph.fellow_hunters(spark, "unused", store.root, name="Ann")
    assert collect_rows(matches_df) == [
        ("h2", "Bob", 2),
        ("h1", "Ann", 1),
        ("h3", "Ann", 1),
    ]
    assert collect_rows(
        graph.linked_city(spark, "unused", store.root, city="X", count=5)
    ) == [("Y", 2), ("Z", 1)]
    assert graph.fellow_hunters(spark, "unused", store.root, name="Anna").isEmpty()
    assert_rows(
        graph.fellow_hunter_pairs(spark, "unused", store.root, min_shared=2),
        [("h1", "h2", 2, 2 / 3)],
    )


def test_same_treasure_in_two_cities_does_not_link_them(spark, tmp_path):
    source_dir = write_graph_source(tmp_path, ["h,Ann,l,t,X,A", "h,Ann,l,t,Y,A"])
    assert graph.linked_city(spark, source_dir, city="X").isEmpty()
    assert graph.linked_city_for_all(spark, source_dir).isEmpty()


@pytest.mark.parametrize("task_stops", [64, 1_000, STOPS_PER_TASK])
def test_top_links_are_exact_for_any_task_size(spark, tmp_path, task_stops):
    rng = Random(5)
    visits = [
        (hunter, rng.randrange(150))
        for hunter in range(90)
        for _ in range(1 + 120 // (hunter + 1))
    ]
    source_dir = write_graph_source(
        tmp_path, [f"h{h},,,t{t},c{t % 70 + (rng.random() < 0.1)}," for h, t in visits]
    )
    links_df = find_top_link_per_city(
        Graph.of(parse_visits(Sources.parquet(spark, source_dir).graph_csv)), task_stops
    )
    assert_matches_sql(links_df, source_dir, graph_sql.BEST_LINK_OF_EVERY_CITY)


@pytest.mark.parametrize(
    "shares",
    [(1, 1, 1, 0.01), (0.9, 0.5, 0.5, 0.1, 0.02), (0.3,) * 12, (0.03, 0.2), (0.001, 1)],
)
def test_pruned_search_matches_brute_force(shares):
    rng = np.random.default_rng(len(shares))
    visit_matrix = rng.integers(1, 6, (len(shares), 3_000)) * (
        rng.random((len(shares), 3_000)) < np.c_[list(shares)]
    )
    routes = Routes(*np.nonzero(visit_matrix), visit_matrix[visit_matrix > 0])
    extra_counts = rng.random(3_000) < 0.2
    for city in np.flatnonzero(visit_matrix.any(axis=0))[::7]:
        hunters = np.flatnonzero(visit_matrix[:, city])
        city_column = visit_matrix[:, [city]]
        counts = (
            (city_column > 0) & (visit_matrix > 0) & (visit_matrix != city_column)
        ).sum(axis=0)
        counts += extra_counts * (counts > 0) * (city % 2)
        actual = routes.best_partner(
            hunters,
            visit_matrix[hunters, city],
            extra_counts.take if city % 2 else None,
        )
        assert actual == ((counts.argmax(), counts.max()) if counts.any() else None)


def test_search_time_is_linear_in_city_count_when_hunters_visit_every_city():
    durations = []
    for n_cities in (2_000, 16_000):
        hunters, cities = np.nonzero(np.ones((6, n_cities)))
        start_time, routes = time.thread_time(), Routes(hunters, cities, cities)
        actual = [
            routes.best_partner(np.arange(6), np.full(6, city))
            for city in range(n_cities)
        ]
        durations.append(time.thread_time() - start_time)
        assert actual == [(1, 6)] + [(0, 6)] * (n_cities - 1)
    assert durations[1] < 20 * durations[0]


def test_shuffle_is_linear_in_city_count_with_many_high_degree_hunters(spark, tmp_path):
    rows_shuffled = []
    for n_cities in (200, 400):
        visited = np.random.default_rng(n_cities).random((200, n_cities)) < 0.5
        cooccurrence = visited.T.astype(int) @ visited
        np.fill_diagonal(cooccurrence, 0)
        lines = [
            f"h{hunter},,,t{city},c{city:03d}," for hunter, city in np.argwhere(visited)
        ]
        with work_done(spark) as metrics:
            links_df = graph.linked_city_for_all(
                spark, write_graph_source(tmp_path / str(n_cities), lines)
            )
            assert_rows(
                links_df,
                [
                    (f"c{city:03d}", f"c{row.argmax():03d}", row.max())
                    for city, row in enumerate(cooccurrence)
                ],
            )
        rows_shuffled.append(metrics.rows_shuffled)
    assert rows_shuffled[1] < 2.2 * rows_shuffled[0]


def test_shuffle_is_linear_in_city_count_with_one_treasure_in_thousands_of_cities(
    spark, tmp_path
):
    rows_shuffled = []
    for n_cities in (2_500, 5_000):
        lines = [f"h{city % 100},,,t,c{city:04d}," for city in range(n_cities)] + [
            "h7,,,other,c0003,"
        ]
        with work_done(spark) as metrics:
            links_df = graph.linked_city_for_all(
                spark, write_graph_source(tmp_path / str(n_cities), lines)
            )
            assert_rows(
                links_df,
                [
                    (f"c{city:04d}", "c0000" if city == 3 else "c0003", 1)
                    for city in range(n_cities)
                ],
            )
        rows_shuffled.append(metrics.rows_shuffled)
    assert rows_shuffled[1] < 2.2 * rows_shuffled[0]


def test_multi_city_treasures_are_counted_in_each_city(spark, tmp_path):
    rng = Random(7)
    visits = [
        (rng.randrange(150), rng.choice([0, 0, 1, *rng.sample(range(2, 200), 4)]))
        for _ in range(350)
    ]
    cities = ["Velmorath", *(f"c{index}" for index in range(59))]
    lines = [
        f"h{h},,,t{t},{rng.choice(cities[:45]) if t < 2 else cities[t % 60]},"
        for h, t in visits
    ]
    source_dir = write_graph_source(tmp_path, [*lines, "h0,,,t0,Velmorath,"])
    multi_city_graph = Graph.of(
        parse_visits(Sources.parquet(spark, source_dir).graph_csv)
    )
    assert_matches_sql(
        compute_city_reach(multi_city_graph), source_dir, streams_sql.CITY_REACH
    )
    assert_matches_sql(
        graph.linked_city(spark, source_dir), source_dir, graph_sql.LINKED_CITY
    )
    assert_matches_sql(
        find_top_link_per_city(multi_city_graph, 2_000),
        source_dir,
        graph_sql.BEST_LINK_OF_EVERY_CITY,
    )


def test_merge_is_idempotent_and_preserves_names_until_graph_is_replaced(
    spark, tmp_path, store
):
    initial_rows = collect_rows(
        graph.graph_load(
            spark, write_graph_source(tmp_path / "first", SAME_NAME_LINES), store.root
        )
    )
    update_dir = write_graph_source(tmp_path / "later", ["h1,Renamed,l9,t3,Z,A"])
    for _ in range(2):
        assert_rows(
            graph.graph_load(spark, update_dir, store.root),
            [*initial_rows, ("SEEKS", "h1", "t3", None)],
        )
    reloaded_rows = collect_rows(
        graph.graph_load(spark, update_dir, store.root, replace=True)
    )
    assert len(reloaded_rows) == 7 and ("Hunter", "h1", "", "Renamed") in reloaded_rows


def test_exported_visits_round_trip(spark, tmp_path, store):
    tables = make_minimal_tables(
        user_table=[(binary_id(1), ' "Bo", \\', "two\r\nlines ", None)],
        city=[(binary_id(1), None, None, None, None, "XA")],
    )
    source_dir = write_sources(tmp_path, **tables)
    for _ in range(2):
        assert_rows(
            graph.graph_csv_export(spark, source_dir, store.root),
            [(date(2021, 1, 1), 12, 1, 1, 1, 1)],
        )
    (output_dir,) = Store(spark, store.root).folders(VISITS_CSV)
    visits_df = parse_visits(
        read_delivery(spark, f"{output_dir}/month=2021-01-01", "2021-02-01")
    ).drop("line_no")
    assert_rows(
        visits_df,
        [(f"0x{hex_id(1)}", ' "Bo", \\ two  lines ', f"0x{hex_id(1)}", "", "Alpha")]
        * 12,
    )


def test_pagerank_is_within_one_percent_of_reference(spark, source_dir):
    neighbours, _ = read_network(source_dir)
    scores = dict.fromkeys(neighbours, 1.0)
    for _ in range(150):
        contributions = {
            vertex: score / len(neighbours[vertex]) for vertex, score in scores.items()
        }
        scores = {
            vertex: 0.15 + 0.85 * sum(map(contributions.get, adjacent))
            for vertex, adjacent in neighbours.items()
        }
    treasures = sorted(vertex for vertex in neighbours if vertex[0] == "Treasure")
    expected = [
        (vertex[1], len(neighbours[vertex]), pytest.approx(scores[vertex], rel=0.01))
        for vertex in treasures
    ]
    assert sorted(collect_rows(graph.treasure_pagerank(spark, source_dir))) == expected


def test_separation_is_shortest_distance_from_any_source(spark, source_dir):
    neighbours, names = read_network(source_dir)
    distances = defaultdict(list)
    for source in (
        hunter for hunter, name in names.items() if name == "Ilvane Torquessith"
    ):
        visited, frontier, hops = set(), {source}, 0
        while frontier:
            for _, hunter_id in frontier:
                distances[hunter_id].append((hops, source[1]))
            visited |= frontier
            frontier = {
                other
                for hunter in frontier
                for treasure in neighbours[hunter]
                for other in neighbours[treasure]
            } - visited
            hops += 1
    assert_rows(
        graph.hunter_separation(spark, source_dir),
        [(hunter, *min(candidates)) for hunter, candidates in distances.items()],
    )


def test_separation_has_no_depth_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(network, "MAX_OPEN_LEVELS", 3)
    lines = [
        f"h{hunter},{hunter},,t{hunter + offset},,"
        for hunter in range(7)
        for offset in (0, 1)
    ]
    separation_df = graph.hunter_separation(
        spark, write_graph_source(tmp_path, lines), name="0"
    )
    assert_rows(separation_df, [(f"h{hunter}", hunter, "h0") for hunter in range(7)])


def test_k_core_matches_reference(spark, source_dir):
    neighbours, _ = read_network(source_dir)
    core = set(neighbours)
    while low_degree := {
        vertex for vertex in core if len(neighbours[vertex] & core) < 3
    }:
        core -= low_degree
    expected = [(*vertex, len(neighbours[vertex] & core)) for vertex in core]
    assert_rows(graph.graph_dense_core(spark, source_dir), expected)


def test_k_core_peeling_processes_fewer_edges_each_pass(spark, tmp_path, monkeypatch):
    chain_lines = [
        f"h{hunter},,,t{hunter + offset},,"
        for hunter in range(9)
        for offset in range(3)
    ]
    core_lines = [
        f"a{hunter},,,b{treasure},," for hunter in range(3) for treasure in range(3)
    ]
    original_peel, edge_counts = network._peel, []
    monkeypatch.setattr(
        network,
        "_peel",
        lambda edges, *args: edge_counts.append(edges.count())
        or original_peel(edges, *args),
    )
    core_df = graph.graph_dense_core(
        spark, write_graph_source(tmp_path, chain_lines + core_lines)
    ).drop("kind")
    assert_rows(
        core_df, [(f"{prefix}{index}", 3) for prefix in "ab" for index in range(3)]
    )
    assert len(edge_counts) > 2 and edge_counts == sorted(
        set(edge_counts), reverse=True
    )


def test_hunter_and_treasure_with_same_id_are_distinct_vertices(spark, tmp_path):
    components_df = graph.graph_components(
        spark, write_graph_source(tmp_path, ["a,,,b,,", "b,,,c,,"])
    )
    assert_rows(components_df, [("a", "a", 1, 1), ("b", "b", 1, 1)])


def test_each_hunter_belongs_to_exactly_one_community(spark, source_dir):
    communities = collect_rows(graph.hunter_communities(spark, source_dir))
    assert sorted(row[0] for row in communities) == sorted(
        hunter for _, hunter in read_network(source_dir)[1]
    )
    sizes = Counter(row[1] for row in communities)
    for hunter, community_id, size, _, modularity in communities:
        assert (
            community_id <= hunter and size == sizes[community_id] and modularity > 0.2
        )


def test_planted_communities_are_detected_despite_hub_hunter(spark, tmp_path):
    rng = Random(6)
    visits = [
        (hunter, hunter // 25 * 30 + rng.randrange(30))
        for hunter in range(150)
        for _ in range(8)
    ]
    visits += [
        (hunter, treasure)
        for hunter in range(150)
        for treasure in (rng.randrange(180), 999)
    ]
    lines = [f"{hunter:03d},,,{treasure},," for hunter, treasure in visits] + [
        f"guest,,,{n},," for n in range(180)
    ]
    communities_df = graph.hunter_communities(
        spark, write_graph_source(tmp_path, lines)
    ).filter("hunter_id != 'guest'")
    assert_rows(
        communities_df.select("hunter_id", "community"),
        [(f"{n:03d}", f"{n // 25 * 25:03d}") for n in range(150)],
    )
