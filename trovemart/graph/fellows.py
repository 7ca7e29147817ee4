"""Find hunters who seek the same treasures, and recommend treasures based on that overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.graph.load import Graph
from trovemart.graph.network import Network
from trovemart.operators.frames import top_n_per_group
from trovemart.operators.overlap import find_overlapping_sets
from trovemart.operators.sizes import materialize_lookup
from trovemart.operators.skew import lookup_join
from trovemart.sources.scratch import materialize


def find_hunters_by_name(graph: Graph, full_name: str) -> DataFrame:
    """Return the ``hunter_id`` of every hunter whose name exactly matches ``full_name``."""
    return materialize_lookup(
        graph.hunters.filter(F.col("full_name") == full_name).select("hunter_id")
    )


def find_hunters_sharing_treasures(graph: Graph, full_name: str) -> DataFrame:
    """Return hunters who share treasures with those named ``full_name``, by descending shared treasure count.

    Different hunters with that name can match each other.
    """
    target_treasures = lookup_join(
        graph.seeks, find_hunters_by_name(graph, full_name), "hunter_id", "left_semi"
    )
    # The min and max matching hunter id per treasure are enough to exclude self-matches.
    target_treasures = target_treasures.groupBy("treasure_id").agg(
        F.min("hunter_id").alias("low"), F.max("hunter_id").alias("high")
    )
    shared_counts = (
        lookup_join(graph.seeks, materialize_lookup(target_treasures), "treasure_id")
        .filter("hunter_id != low OR hunter_id != high")
        .groupBy("hunter_id")
        .agg(F.count_distinct("treasure_id").alias("shared_treasures"))
    )
    names = graph.hunters.selectExpr("hunter_id", "full_name AS fellow_hunter")
    return names.join(shared_counts, "hunter_id").orderBy(
        F.desc("shared_treasures"), "hunter_id"
    )


def find_similar_hunter_pairs(
    seeks: DataFrame,
    min_shared: int,
    min_similarity: float = 0.0,
    min_treasures: int = 1,
) -> DataFrame:
    """Return ``hunter_a < hunter_b, shared_treasures, similarity`` for exactly the pairs that meet all thresholds."""
    network = Network.of(seeks)
    set_items = network.edges.toDF("set_id", "item")
    pairs_with_ids = pairs = materialize_lookup(
        find_overlapping_sets(set_items, min_shared, min_similarity, min_treasures)
    )
    for side in "ab":
        pairs_with_ids = lookup_join(
            pairs_with_ids,
            network.hunter_ids.toDF(f"set_{side}", side),
            f"set_{side}",
            census=pairs,
        )
    ordered_ids = "least(a, b) AS hunter_a", "greatest(a, b) AS hunter_b"
    return pairs_with_ids.selectExpr(
        *ordered_ids, "shared AS shared_treasures", "similarity"
    )


def recommend_treasures(
    seeks: DataFrame, count: int = 5, min_shared: int = 3, min_similarity: float = 0.1
) -> DataFrame:
    """Recommend treasures each hunter does not yet seek, ranked by how many similar hunters (``fellows``) seek them."""
    pairs = find_similar_hunter_pairs(seeks, min_shared, min_similarity)
    similar_hunters = materialize(
        pairs.selectExpr(
            "stack(2, hunter_a, hunter_b, hunter_b, hunter_a) AS (hunter_id, fellow)"
        )
    )
    candidates = (
        lookup_join(
            seeks.withColumnRenamed("hunter_id", "fellow"), similar_hunters, "fellow"
        )
        .groupBy("hunter_id", "treasure_id")
        .agg(F.count("*").alias("fellows"))
        .join(seeks, ["hunter_id", "treasure_id"], "left_anti")
    )
    recommendations = top_n_per_group(
        candidates, ["hunter_id"], [F.desc("fellows"), "treasure_id"], count, "position"
    )
    return recommendations.select("hunter_id", "position", "treasure_id", "fellows")
