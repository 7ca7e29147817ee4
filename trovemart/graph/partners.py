"""Find each city's top partner: the other city that shares the most hunters with it.

The counts are the product of the sparse visit matrix with itself. Only the maximum of each row is needed, so city
pairs are never enumerated. Cities are hash-partitioned into blocks, and each block receives the *routes* (adjacency
lists of visited cities, or *stops*) of its hunters. A task aggregates them city by city and keeps the top partner.

Four optimizations limit the work. Cities with identical treasure sets are deduplicated. The highest-degree hunter
(the hub, usually a shared account active in every city) is stored as a per-city signature instead of a route. Scans of
other long routes terminate early once an upper bound confirms the top partner. Skewed blocks, such as one containing
a very popular city, are subpartitioned into slices by partner city.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.graph.cities import single_treasure_or_null, treasure_set_fingerprint
from trovemart.graph.load import Graph
from trovemart.graph.routes import Routes
from trovemart.operators.frames import top_n_per_group
from trovemart.operators.sizes import broadcast_if_small, materialize_lookup
from trovemart.operators.skew import lookup_join
from trovemart.session import shuffle_partitions
from trovemart.sources.scratch import materialize, materialize_with_metrics
from trovemart.sources.shipping import ship_library

# Target number of route stops per task. A block holds about 1/8 as many visits, and a row 1/256 as many stops.
STOPS_PER_TASK = 1 << 20


def find_top_link_per_city(graph: Graph, task_stops: int = STOPS_PER_TASK) -> DataFrame:
    """Return the top ``city, other_city, shared_hunters`` for each linked city. Ties are broken by ascending name."""
    cities = materialize(
        graph.located_in.groupBy("city").agg(treasure_set_fingerprint().alias("kind"))
    )
    first_two = top_n_per_group(cities, ["kind"], ["city"], 2).groupBy("kind")
    groups = materialize(
        first_two.agg(
            F.min("city").alias("first"),
            F.expr("nullif(max(city), min(city)) AS second"),
        )
    )
    locations = lookup_join(
        graph.located_in, groups.selectExpr("first AS city"), "city", "left_semi"
    )
    hunter_cities = (
        lookup_join(graph.seeks, materialize_lookup(locations), "treasure_id")
        .groupBy("hunter_id", "city")
        .agg(single_treasure_or_null())
    )
    # Two visits by a hunter link their cities if and only if their signatures differ, which rules out self-links.
    signature = F.expr(
        "if(only_treasure IS NULL, xxhash64(0, city), xxhash64(1, only_treasure))"
    )
    visits, n_visits = materialize_with_metrics(
        hunter_cities.withColumn("mark", signature), F.count("*")
    )

    inter_group = top_n_per_group(
        _find_candidate_links(visits, n_visits, task_stops),
        ["city"],
        _link_sort_order(),
    )
    intra_group = (
        visits.filter("only_treasure IS NULL")
        .groupBy("city")
        .agg(F.count("*").alias("shared_hunters"))
    )
    candidates = materialize(
        inter_group.unionByName(intra_group, allowMissingColumns=True)
    )
    candidates = groups.join(candidates.withColumnRenamed("city", "first"), "first")
    other_city = "coalesce(other_city, if(city = first, second, first)) AS other_city"
    links = (
        lookup_join(cities, candidates, "kind")
        .selectExpr("city", other_city, "shared_hunters")
        .dropna()
    )
    return top_n_per_group(links, ["city"], _link_sort_order())


def _link_sort_order() -> list:
    return [F.desc("shared_hunters"), "other_city"]


def _find_candidate_links(
    visits: DataFrame, n_visits: int, task_stops: int
) -> DataFrame:
    """Return candidate ``city, other_city, shared_hunters`` rows, including each top partner with its exact count."""
    spark = visits.sparkSession
    ship_library(spark)
    degrees = (
        visits.groupBy("hunter_id")
        .agg(F.count("*").alias("cities"))
        .filter("cities > 1")
    )
    degrees, hub_id = materialize_with_metrics(
        degrees, F.max_by("hunter_id", F.struct("cities", "hunter_id"))
    )
    is_hub = F.col("hunter_id").eqNullSafe(hub_id)
    hub_visits = visits.filter(is_hub).selectExpr("city", "mark AS wide_mark")
    other_visits = lookup_join(visits, degrees.filter(~is_hub), "hunter_id")
    other_visits = materialize(
        lookup_join(
            other_visits, materialize_lookup(hub_visits), "city", "left", census=visits
        )
    )

    stops = F.collect_list(F.struct("city", "mark", "wide_mark"))
    n_blocks = max(
        math.ceil(8 * n_visits / task_stops), spark.sparkContext.defaultParallelism
    )
    sources = other_visits.groupBy(
        "hunter_id", "cities", F.expr(f"pmod(xxhash64(city), {n_blocks}) AS block")
    )
    sources = materialize(sources.agg(stops.alias("own")))
    chunk_id = F.expr(f"pmod(hash(city), ceil(256 * cities / {task_stops})) AS leg")
    routes = materialize(
        other_visits.groupBy("hunter_id", chunk_id)
        .agg(stops.alias("route"))
        .drop("leg")
    )
    slice_counts = sources.groupBy("block").agg(
        F.expr(f"ceil(sum(cities) / {task_stops}) AS slices")
    )
    sources = sources.join(
        broadcast_if_small(materialize_lookup(slice_counts)), "block"
    )

    slice_id = "pmod(xxhash64(stop.city, 0), slices)"
    # A hunter's source cities (``own``) share a row with the route, or get separate rows if the route is chunked.
    is_chunked = F.expr(f"256 * cities > {task_stops}")
    source_rows = sources.filter(is_chunked).selectExpr(
        "block", "explode(sequence(0, slices - 1)) AS slice", "hunter_id", "own"
    )
    rows = lookup_join(
        sources.withColumn("own", F.when(~is_chunked, F.col("own"))),
        routes,
        "hunter_id",
    )
    rows = rows.withColumn(
        "slice",
        F.expr(f"explode(array_distinct(transform(route, stop -> {slice_id})))"),
    )
    rows = rows.selectExpr(
        "block",
        "slice",
        "hunter_id",
        "own",
        f"filter(route, stop -> {slice_id} = slice) AS route",
    )
    rows = rows.unionByName(source_rows, allowMissingColumns=True)
    grouped = rows.repartition(shuffle_partitions(spark), "block", "slice").groupBy(
        "block", "slice"
    )
    candidates = grouped.applyInArrow(
        _find_top_partners, "city string, other_city string, shared_hunters long"
    )

    # For hub-only links, the partner is the first city by name with a different signature, always one of these two.
    first_two = (
        hub_visits.groupBy("wide_mark")
        .agg(F.min("city").alias("city"))
        .orderBy("city")
        .limit(2)
    )
    hub_partner = F.lit(None).cast("string")
    for hub_signature, name in reversed(first_two.collect()):
        hub_partner = F.when(F.col("wide_mark") != hub_signature, name).otherwise(
            hub_partner
        )
    return candidates.union(hub_visits.select("city", hub_partner, F.lit(1)).dropna())


def _find_top_partners(hunters: pa.Table) -> pa.Table:
    """Return the top partner on the hunters' routes for each source city in ``own``."""
    source_lists = hunters["own"].combine_chunks()
    chunks = hunters["route"].combine_chunks()
    sources = source_lists.flatten()
    stops = chunks.flatten()
    city_names = stops.field("city").unique().sort()
    city_ids = pc.index_in(stops.field("city"), city_names).to_numpy()
    hub_signatures = np.zeros(len(city_names), np.int64)
    hub_signatures[city_ids] = stops.field("wide_mark").fill_null(0).to_numpy()
    hunter_ids = hunters["hunter_id"].combine_chunks().dictionary_encode().indices
    routes = Routes(
        hunter_ids.take(chunks.value_parent_indices()).to_numpy(),
        city_ids,
        stops.field("mark").to_numpy(),
    )

    def is_linked_via_hub(hub_signature: int, partners: np.ndarray) -> np.ndarray:
        return (hub_signatures[partners] != 0) & (
            hub_signatures[partners] != hub_signature
        )

    visits = pa.Table.from_struct_array(sources).append_column(
        "by", hunter_ids.take(source_lists.value_parent_indices())
    )
    cities = visits.group_by(["city", "wide_mark"], use_threads=False).aggregate(
        [("by", "list"), ("mark", "list")]
    )
    results = []
    for city in cities.to_pylist():
        bonus = (
            None
            if city["wide_mark"] is None
            else partial(is_linked_via_hub, city["wide_mark"])
        )
        if best := routes.best_partner(
            np.array(city["by_list"]), np.array(city["mark_list"]), bonus
        ):
            results.append((city["city"], city_names[best[0]].as_py(), best[1]))
    row_type = pa.struct(
        {"city": pa.string(), "other_city": pa.string(), "shared_hunters": pa.int64()}
    )
    return pa.Table.from_struct_array(pa.array(results, row_type))
