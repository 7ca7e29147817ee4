"""Tests comparing the generic operators with plain Python or Spark equivalents on skewed data."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows, collect_rows
from trovemart.operators.components import connected_components
from trovemart.operators.differences import diff_by_key, with_surrogate_keys
from trovemart.operators.frames import create_small_df, update_where
from trovemart.operators.keys import assign_keys
from trovemart.operators.nearest import find_nearest_site
from trovemart.operators.ordered import OrderedGroups, as_of_join, build_scd2_versions
from trovemart.operators.overlap import find_overlapping_sets
from trovemart.operators.sizes import fits_broadcast
from trovemart.operators.skew import (
    block_join,
    distinct_lookup_join,
    find_hot_keys,
    lookup_join,
)


def max_partition_fraction(df) -> float:
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    return spark.range(6_000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 > 1 THEN id % 997 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, as_if_large, skewed, how):
    lookup_df = spark.range(1_000).selectExpr("int(id % 500) AS key", "id AS value")
    assert_rows(
        lookup_join(skewed, lookup_df, "key", how),
        collect_rows(skewed.join(lookup_df, "key", how)),
    )


def test_salted_lookup_join_spreads_hot_key_across_partitions(
    spark, as_if_large, configure, skewed
):
    configure("spark.sql.shuffle.partitions", "16")
    lookup_df = spark.range(1_000).toDF("key")
    assert max_partition_fraction(skewed.join(lookup_df, "key")) > 1 / 3
    assert max_partition_fraction(lookup_join(skewed, lookup_df, "key")) < 2 / 16


@pytest.mark.parametrize("copies", [2, 3_000])
def test_distinct_lookup_join_removes_any_number_of_duplicates(
    spark, as_if_large, skewed, copies
):
    df = skewed.union(skewed.filter("id < 500")).union(
        spark.range(copies).selectExpr("3L AS id", "7L AS key")
    )
    lookup_df = spark.range(500).selectExpr("id AS key", "id % 7 AS value")
    joined_df = distinct_lookup_join(
        df, lookup_df, "key", ["id", "value + 1 AS next"], "left"
    )
    assert_rows(
        joined_df,
        collect_rows(
            skewed.join(lookup_df, "key", "left").selectExpr("id", "value + 1")
        ),
    )


def test_find_hot_keys_returns_only_keys_causing_partition_skew(spark, skewed):
    assert list(find_hot_keys(skewed, ["key"]).values()) == [
        pytest.approx(1 / 3, abs=0.01)
    ]
    assert (
        find_hot_keys(skewed, ["id"])
        == find_hot_keys(skewed.filter("false"), ["key"])
        == {}
    )


def test_sampling_detects_hot_key_in_large_input(spark):
    df = spark.range(3_000_000).selectExpr("if(id < 1000000, 0, id) AS key")
    assert list(find_hot_keys(df, ["key"]).values()) == [pytest.approx(1 / 3, abs=0.01)]


def test_lookup_join_rejects_join_type_unsafe_for_salting(skewed):
    with pytest.raises(ValueError):
        lookup_join(skewed, skewed, "key", "full")


def test_fits_broadcast_respects_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1000")
    assert fits_broadcast(spark.range(100))
    assert not fits_broadcast(spark.range(100).union(spark.range(100)))
    assert not fits_broadcast(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), "id int")
    )


def test_block_join_spreads_single_key_pairs_across_partitions(spark, as_if_large):
    left_df = spark.range(4_000).selectExpr("0 AS key", "4000 AS rows", "id AS a")
    pairs_df = block_join(
        left_df,
        spark.range(20).selectExpr("id div 20 AS key", "4000 AS rows", "id AS b"),
        "key",
        "rows",
    )
    assert pairs_df.distinct().count() == pairs_df.count() == 80_000
    assert max_partition_fraction(pairs_df) < 0.6


def test_assigned_keys_are_contiguous_and_ordered_within_partition(spark):
    df = (
        spark.range(1_000).selectExpr("id % 40 AS owner", "id").repartition(60, "owner")
    )
    keyed_rows = collect_rows(
        assign_keys(
            df, "key", after=70, where="id % 3 > 0", order=["owner", F.desc("id")]
        )
    )
    assert sorted(key for key, _, _ in keyed_rows if key) == list(range(71, 71 + 666))
    assert all((key is None) == (row_id % 3 == 0) for key, _, row_id in keyed_rows)
    for owner in range(40):
        row_ids = [
            row_id
            for _, _, row_id in sorted(
                row for row in keyed_rows if row[0] and row[1] == owner
            )
        ]
        assert row_ids == sorted(row_ids, reverse=True)


def test_skewed_group_row_numbers_continue_across_slices(
    spark, as_if_large, configure, skewed
):
    configure("spark.sql.shuffle.partitions", "16")
    df = skewed.dropna().withColumn("mark", F.expr("if(id % 1500 = 300, id, NULL)"))
    groups = OrderedGroups.of(df, ["key"], ["id"])
    assert groups.frame.filter("key = 7").select("_slice").distinct().count() >= 5

    rows_by_key, expected = defaultdict(list), []
    for row_id, key, mark in sorted(collect_rows(df)):
        rows_by_key[key].append((row_id, mark))
    for key, group in rows_by_key.items():
        marks = [mark for _, mark in group if mark]
        for position, (row_id, mark) in enumerate(group, 1):
            previous_mark = max(
                (other for other in marks if other < row_id), default=None
            )
            next_mark = min((other for other in marks if other > row_id), default=None)
            expected.append((row_id, key, mark, position, previous_mark, next_mark))
    result = (
        groups.with_number("position")
        .with_previous("before", F.col("mark"))
        .with_next("after", F.col("mark"))
    )
    assert_rows(result.rows(), expected)


@pytest.mark.parametrize("longest", [5, 300])
def test_as_of_join_matches_latest_row_at_or_before_each_event(
    spark, as_if_large, longest
):
    rng = Random(1)
    timeline_lengths = {0: longest, 1: 3, 2: 1}
    starts = [
        (key, since)
        for key, length in timeline_lengths.items()
        for since in rng.sample(range(400), length)
    ]
    timeline = [(*start, rng.choice([None, 1, 2])) for start in starts]
    events = [
        (n, rng.choice([0, 0, 1, 2, 3, None]), rng.choice([None, *range(-5, 400)]))
        for n in range(900)
    ]

    def get_value_as_of(key, event_time):
        candidates = [
            row
            for row in timeline
            if row[0] == key and event_time is not None and row[1] <= event_time
        ]
        return max(candidates)[2] if candidates else None

    duplicated_events_df = create_small_df(spark, events * 2, "n int, k int, t int")
    joined_df = as_of_join(
        duplicated_events_df,
        create_small_df(spark, timeline, "k int, since int, v int"),
        "k",
        "t",
        "since",
    )
    assert_rows(joined_df, [(*event, get_value_as_of(*event[1:])) for event in events])


def test_scd2_creates_version_only_when_value_changes(spark):
    states = [
        (1, valid_from, value)
        for valid_from, value in enumerate([None, None, "a", "a", "b", "a"])
    ]
    versions_df = build_scd2_versions(
        create_small_df(spark, states, "key int, valid_from int, value string"),
        "key",
        ["value"],
    )
    assert_rows(
        versions_df,
        [(1, 0, None, 2), (1, 2, "a", 4), (1, 4, "b", 5), (1, 5, "a", None)],
    )


@pytest.mark.parametrize("edges_per_task", [0, 300, 10_000])
def test_connected_components_handles_long_chain_star_and_self_loop(
    spark, edges_per_task
):
    chain = Random(2).sample(range(2_000), 2_000)
    star = range(3_000, 4_000)
    edges = [*zip(chain, chain[1:]), *((3_000, leaf) for leaf in star), (5_000, 5_000)]
    vertices_by_component = defaultdict(set)
    components_df = connected_components(
        create_small_df(spark, edges, "src bigint, dst bigint"), edges_per_task
    )
    for vertex, component in collect_rows(components_df):
        vertices_by_component[component].add(vertex)
    assert sorted(vertices_by_component.values(), key=min) == [
        set(chain),
        set(star),
        {5_000},
    ]


@pytest.mark.parametrize(
    ("min_shared", "min_similarity", "min_size"),
    [(3, 0.0, 1), (1, 0.5, 5), (3, 0.1, 1)],
)
def test_find_overlapping_sets_matches_brute_force(
    spark, min_shared, min_similarity, min_size
):
    rng = Random(3)
    sets = {
        n: {int(rng.paretovariate(0.6)) % 60 for _ in range(rng.choice([2, 6, 12, 90]))}
        for n in range(320)
    }
    sets |= {
        n: set(rng.sample(range(500), rng.randrange(250, 450))) for n in range(320, 330)
    }
    members_df = create_small_df(
        spark, [(n, item) for n in sets for item in sets[n]], "set_id int, item int"
    )
    eligible_ids = [n for n in sets if len(sets[n]) >= min_size]
    pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(eligible_ids, 2)
    ]
    expected = [
        (a, b, n, n / union_size)
        for a, b, n, union_size in pairs
        if n >= min_shared and n / union_size >= min_similarity
    ]
    assert expected
    assert_rows(
        find_overlapping_sets(members_df, min_shared, min_similarity, min_size),
        expected,
    )


def test_find_nearest_site_handles_dense_cluster_antimeridian_and_pole(spark):
    rng = Random(4)

    def make_random_points(count, latitude, longitude, max_offset):
        latitudes = (
            min(latitude + rng.uniform(-max_offset, max_offset), 90.0)
            for _ in range(count)
        )
        return [
            (lat, (longitude + rng.uniform(-max_offset, max_offset) + 180) % 360 - 180)
            for lat in latitudes
        ]

    def haversine_km(a, b):
        lat_term, lon_term = (
            math.sin(math.radians(y - x) / 2) ** 2 for x, y in zip(a, b)
        )
        return 12_742 * math.asin(
            math.sqrt(
                lat_term
                + math.prod(math.cos(math.radians(p[0])) for p in (a, b)) * lon_term
            )
        )

    sites = (
        make_random_points(900, 47.3, 10, 0.004)
        + make_random_points(40, -16, 180, 0.2)
        + [(89.99, 5.0)] * 3
        + [(89.98, -170.0)]
    )
    points = (
        make_random_points(150, 47.3, 10, 0.12)
        + make_random_points(80, -16, 180, 0.4)
        + [(90.0, 0.0), (89.95, 170.0), sites[0]]
    )
    expected_nearest = [
        (point, *min((haversine_km(point, site), n) for n, site in enumerate(sites)))
        for point in points
    ]
    point_schema = "latitude double, longitude double"
    sites_df = create_small_df(
        spark,
        [(*site, n) for n, site in enumerate(sites)],
        f"{point_schema}, site_id int",
    )
    nearest_df = find_nearest_site(
        create_small_df(spark, points * 2, point_schema), sites_df, radius_km=10
    )
    assert_rows(
        nearest_df,
        [(*point, site_id, km) for point, km, site_id in expected_nearest if km <= 10],
    )


def test_diff_preserves_surrogate_keys_and_assigns_new_ones_only_to_inserts(spark):
    old_df = create_small_df(
        spark,
        [(1, None, 11), (2, "a", 12), (3, "b", 13)],
        "id int, value string, key bigint",
    )
    new_df = create_small_df(
        spark, [(1, None), (2, None), (4, None)], "id int, value string"
    )
    changes_df = with_surrogate_keys(
        diff_by_key(old_df, new_df, ["id"]), "key", after=13
    )
    assert_rows(
        changes_df.select("id", "action", "key"),
        [(2, "update", 12), (3, "delete", 13), (4, "insert", 14)],
    )


def test_update_where_skips_rows_with_null_condition(spark):
    df = create_small_df(
        spark, [("a", 1), ("b", 2), (None, 3)], "name string, city int"
    )
    assert_rows(
        update_where(df, F.col("name") == "a", {"city": F.lit(9)}),
        [("a", 9), ("b", 2), (None, 3)],
    )
