"""Find cities linked by shared hunters.

A hunter links two cities by seeking a treasure in one and a *different* treasure in the other, so a single treasure
associated with both cities does not link them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trovemart.graph.load import Graph
from trovemart.operators.sizes import materialize_lookup
from trovemart.operators.skew import lookup_join
from trovemart.sources.scratch import materialize, materialize_with_metrics

# Treasures associated with more cities than this are treated as high-fanout.
LOW_FANOUT_MAX_CITIES = 8


def count_hunters_per_city(
    seeks: DataFrame, located_in: DataFrame, census: DataFrame
) -> DataFrame:
    """``city, hunters``: how many distinct hunters seek a treasure in each city.

    Joining a famous and widespread treasure would pair each of its hunters with each of its cities. So cities
    with the same widespread treasures form a *region*, whose hunters are listed once for all of them. A city
    then adds those hunters of its other treasures whom its region lacks.
    """
    high_fanout_ids = (
        located_in.groupBy("treasure_id")
        .count()
        .filter(f"count > {LOW_FANOUT_MAX_CITIES}")
        .drop("count")
    )
    high_fanout, high_fanout_count = materialize_with_metrics(
        high_fanout_ids, F.count("*")
    )
    low_fanout_edges = (
        lookup_join(located_in, high_fanout, "treasure_id", "left_anti")
        if high_fanout_count
        else located_in
    )
    city_hunters = (
        lookup_join(seeks, low_fanout_edges, "treasure_id", census=census)
        .select("city", "hunter_id")
        .distinct()
    )
    if not high_fanout_count:
        return city_hunters.groupBy("city").agg(F.count("*").alias("hunters"))

    high_fanout_edges = materialize(
        lookup_join(located_in, high_fanout, "treasure_id", "left_semi")
    )
    city_regions = materialize(
        high_fanout_edges.groupBy("city").agg(
            treasure_set_fingerprint().alias("region")
        )
    )
    region_treasures = (
        lookup_join(high_fanout_edges, city_regions, "city")
        .select("treasure_id", "region")
        .distinct()
    )
    region_hunters = lookup_join(
        seeks, region_treasures, "treasure_id", census=census
    ).select("region", "hunter_id")
    region_hunters = materialize(region_hunters.distinct())

    region_counts = lookup_join(
        city_regions, region_hunters.groupBy("region").count(), "region"
    ).drop("region")
    additional_hunters = lookup_join(
        lookup_join(city_hunters, city_regions, "city", "left"),
        region_hunters,
        ["region", "hunter_id"],
        "left_anti",
    )
    return (
        region_counts.unionByName(additional_hunters.groupBy("city").count())
        .groupBy("city")
        .agg(F.sum("count").alias("hunters"))
    )


def find_top_linked_cities(graph: Graph, city: str, count: int = 1) -> DataFrame:
    """Return the ``count`` cities that share the most hunters with ``city``, breaking ties by ascending name."""
    city_treasures = materialize_lookup(
        graph.located_in.filter(F.col("city") == city).select("treasure_id")
    )
    city_hunters = (
        lookup_join(graph.seeks, city_treasures, "treasure_id")
        .groupBy("hunter_id")
        .agg(single_treasure_or_null())
    )
    linking_seeks = lookup_join(
        graph.seeks, materialize_lookup(city_hunters), "hunter_id"
    ).filter("treasure_id IS DISTINCT FROM only_treasure")
    other_locations = materialize_lookup(graph.located_in.filter(F.col("city") != city))
    shared_counts = count_hunters_per_city(
        linking_seeks.drop("only_treasure"), other_locations, graph.seeks
    ).toDF("other_city", "shared_hunters")
    return shared_counts.orderBy(F.desc("shared_hunters"), "other_city").limit(count)


def compute_city_reach(graph: Graph) -> DataFrame:
    """Count each city's ``treasures``, the ``hunters`` who seek them, and its associated ``countries``."""
    treasure_counts = graph.located_in.groupBy("city").agg(
        F.count("*").alias("treasures")
    )
    hunter_counts = count_hunters_per_city(graph.seeks, graph.located_in, graph.seeks)
    country_counts = graph.in_country.groupBy("city").agg(
        F.count("*").alias("countries")
    )
    return treasure_counts.join(hunter_counts, "city").join(country_counts, "city")


def single_treasure_or_null() -> Column:
    """Return a group's ``treasure_id`` if it has exactly one distinct value, otherwise null."""
    return F.when(
        F.min("treasure_id") == F.max("treasure_id"), F.min("treasure_id")
    ).alias("only_treasure")


def treasure_set_fingerprint() -> Column:
    """Return a 128-bit fingerprint of a group of distinct treasures."""
    return F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(half), "treasure_id")).alias(half)
            for half in ("high", "low")
        )
    )
