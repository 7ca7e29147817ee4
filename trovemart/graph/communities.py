"""Detect communities of hunters who mostly seek the same treasures.

The algorithm optimizes bipartite modularity (Barber, Physical Review E 76, 2007), which compares the number of
intra-community edges with the number expected from vertex degrees. This down-weights hubs, so a highly connected
guest account does not collapse all communities into one, as it does with plain label propagation.

Each iteration assigns the treasures and then the hunters to their best-scoring communities. Assignments on the same
side are independent, so they run in parallel without conflicts. Whole communities are then merged where that improves
modularity, which single-vertex moves cannot achieve (Liu and Murata, Physica A 389, 2010).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.graph.network import Network
from trovemart.operators.frames import top_n_per_group
from trovemart.operators.skew import lookup_join
from trovemart.sources.scratch import materialize, materialize_with_metrics, release


def detect_hunter_communities(network: Network, min_gain: float = 0.005) -> DataFrame:
    """Return each hunter's ``community``, identified by its lowest hunter id, and the community size (``hunters``).

    ``inside_share`` is the fraction of the hunter's treasures that belong to their community, and ``modularity``
    scores the overall clustering. Iteration stops when modularity improves by less than ``min_gain``.
    """
    edge_count = max(network.edge_count, 1)
    hunters = network.vertices.filter("kind = 'Hunter'")
    hunter_labels = hunters.selectExpr("vertex", "degree", "vertex AS label")
    best_labels, best_modularity = hunter_labels, -1.0
    while True:
        treasure_labels = materialize(
            _choose_best_labels(
                hunter_labels, network.to_treasures, network, edge_count
            )
        )
        release(hunter_labels)
        hunter_labels, surplus = materialize_with_metrics(
            _choose_best_labels(
                treasure_labels, network.to_hunters, network, edge_count
            ),
            F.sum("surplus"),
        )
        gain = (surplus or 0.0) / edge_count - best_modularity
        if gain > 0:
            release(best_labels)
            best_labels = hunter_labels
            best_modularity = best_modularity + gain
        if gain < min_gain:
            break
        hunter_labels = materialize(
            _merge_communities(hunter_labels, treasure_labels, network, edge_count)
        )
        release(treasure_labels)

    members = best_labels.join(hunters.select("vertex", "vertex_id"), "vertex")
    communities = members.groupBy("label").agg(
        F.min("vertex_id").alias("community"), F.count("*").alias("hunters")
    )
    return lookup_join(members, communities, "label", census=best_labels).select(
        F.col("vertex_id").alias("hunter_id"),
        "community",
        "hunters",
        (F.col("links") / F.col("degree")).alias("inside_share"),
        F.lit(round(best_modularity, 6)).alias("modularity"),
    )


def _compute_community_volumes(labels: DataFrame, output_column: str) -> DataFrame:
    return labels.groupBy("label").agg(
        F.sum("degree").cast("double").alias(output_column)
    )


def _choose_best_labels(
    source_labels: DataFrame,
    propagate: Callable[[DataFrame], DataFrame],
    network: Network,
    edge_count: int,
) -> DataFrame:
    """Assign each vertex on the opposite side the label that maximizes its observed minus expected edge count."""
    candidates = (
        propagate(source_labels.select("vertex", "label"))
        .groupBy("vertex", "label")
        .agg(F.count("*").alias("links"))
    )
    candidates = lookup_join(
        candidates,
        _compute_community_volumes(source_labels, "volume"),
        "label",
        census=source_labels,
    )
    candidates = lookup_join(
        candidates,
        network.vertices.select("vertex", "degree"),
        "vertex",
        census=network.ends,
    )
    scored = candidates.withColumn(
        "surplus", F.col("links") - F.col("degree") * F.col("volume") / edge_count
    )
    return top_n_per_group(scored, ["vertex"], [F.desc("surplus"), "label"]).drop(
        "volume"
    )


def _merge_communities(
    hunter_labels: DataFrame,
    treasure_labels: DataFrame,
    network: Network,
    edge_count: int,
) -> DataFrame:
    """Relabel hunters to merge each community into the neighbor that gives the highest modularity gain."""
    propagated_labels = network.to_treasures(
        hunter_labels.selectExpr("vertex", "label AS a")
    )
    labeled_edges = lookup_join(
        propagated_labels,
        treasure_labels.selectExpr("vertex", "label AS b"),
        "vertex",
        census=network.ends,
    )
    cross_edges = labeled_edges.filter("a != b").selectExpr(
        "stack(2, a, b, b, a) AS (label, partner)"
    )
    pairs = cross_edges.groupBy("label", "partner").agg(F.count("*").alias("links"))

    volumes = (
        _compute_community_volumes(hunter_labels, "seeks")
        .join(_compute_community_volumes(treasure_labels, "sought"), "label", "full")
        .fillna(0.0)
    )
    pairs = lookup_join(pairs, volumes, "label", census=hunter_labels)
    partner_volumes = volumes.toDF("partner", "partner_seeks", "partner_sought")
    pairs = lookup_join(
        pairs,
        partner_volumes,
        "partner",
        census=hunter_labels.selectExpr("label AS partner"),
    )
    gain = (
        F.col("links")
        - F.expr("seeks * partner_sought + partner_seeks * sought") / edge_count
    )
    best_partners = top_n_per_group(
        pairs.withColumn("gain", gain).filter("gain > 0"),
        ["label"],
        [F.desc("gain"), "partner"],
    )
    # Only merge the smaller community into the larger, so two communities never just swap labels.
    merges = materialize(
        best_partners.filter("(seeks, label) < (partner_seeks, partner)").select(
            "label", "partner"
        )
    )
    next_merges = merges.toDF("partner", "onward")
    merge_targets = lookup_join(merges, next_merges, "partner", "left")
    hunters_with_targets = lookup_join(hunter_labels, merge_targets, "label", "left")
    return hunters_with_targets.selectExpr(
        "vertex", "degree", "coalesce(onward, partner, label) AS label"
    )
