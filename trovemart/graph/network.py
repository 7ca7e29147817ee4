"""Iterative graph algorithms on the bipartite graph of hunters and the treasures they seek.

Each iteration is a lookup join on the edges followed by an aggregation, so the edges of a high-degree vertex are
spread across all tasks. Each iteration materializes its state (at most one row per vertex), which truncates the
lineage and limits recomputation after an executor failure to one iteration.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.operators.components import symmetrize_edges, connected_components
from trovemart.operators.frames import union_all
from trovemart.operators.keys import with_unique_id
from trovemart.operators.sizes import broadcast_if_small, materialize_lookup
from trovemart.operators.skew import lookup_join
from trovemart.sources.scratch import materialize, materialize_with_metrics, release

# Maximum number of separate BFS level tables before the older ones are compacted into one.
MAX_OPEN_LEVELS = 32


@dataclass(frozen=True)
class Network:
    """A graph of ``vertices`` (``vertex, kind, vertex_id, degree``) and ``edges`` (hunter ``src``, treasure ``dst``).

    Numeric surrogate keys are a quarter the size of the string ids and prevent hunter/treasure id collisions.
    """

    vertices: DataFrame
    edges: DataFrame
    edge_count: int

    @classmethod
    def of(cls, seeks: DataFrame) -> Network:
        """Build a network from distinct ``hunter_id, treasure_id`` rows. The input is scanned several times."""
        endpoints = seeks.selectExpr(
            "stack(2, 'Hunter', hunter_id, 'Treasure', treasure_id) AS (kind, vertex_id)"
        )
        vertices = with_unique_id(
            endpoints.groupBy("kind", "vertex_id").agg(F.count("*").alias("degree")),
            "vertex",
        )
        hunters = vertices.filter("kind = 'Hunter'").selectExpr(
            "vertex_id AS hunter_id", "vertex AS src"
        )
        treasures = vertices.filter("kind = 'Treasure'").selectExpr(
            "vertex_id AS treasure_id", "vertex AS dst"
        )
        edges = lookup_join(
            lookup_join(seeks, hunters, "hunter_id"),
            treasures,
            "treasure_id",
            census=seeks,
        )
        return cls(
            vertices,
            *materialize_with_metrics(edges.select("src", "dst"), F.count("*")),
        )

    @cached_property
    def hunter_ids(self) -> DataFrame:
        """The ``vertex, hunter_id`` mapping for all hunters."""
        return self.vertices.filter("kind = 'Hunter'").selectExpr(
            "vertex", "vertex_id AS hunter_id"
        )

    @cached_property
    def ends(self) -> DataFrame:
        """Edge endpoints, with one ``vertex`` row per incident edge."""
        return symmetrize_edges(self.edges).selectExpr("src AS vertex")

    def to_hunters(self, treasures: DataFrame) -> DataFrame:
        """Propagate each treasure's row to its adjacent hunters, setting ``vertex`` to the hunter."""
        messages = lookup_join(
            self.edges, treasures.withColumnRenamed("vertex", "dst"), "dst"
        )
        return messages.drop("dst").withColumnRenamed("src", "vertex")

    def to_treasures(self, hunters: DataFrame) -> DataFrame:
        """Propagate each hunter's row to its adjacent treasures, setting ``vertex`` to the treasure."""
        messages = lookup_join(
            self.edges, hunters.withColumnRenamed("vertex", "src"), "src"
        )
        return messages.drop("src").withColumnRenamed("dst", "vertex")


def find_hunter_components(network: Network) -> DataFrame:
    """Return each hunter's ``component`` (its minimum hunter id) with its ``hunters`` and ``treasures`` counts."""
    labelled = materialize(
        network.vertices.join(connected_components(network.edges), "vertex")
    )
    is_hunter = F.col("kind") == "Hunter"
    components = labelled.groupBy("component").agg(
        F.min(F.when(is_hunter, F.col("vertex_id"))).alias("name"),
        F.count_if(is_hunter).alias("hunters"),
        F.count_if(~is_hunter).alias("treasures"),
    )
    enriched = lookup_join(labelled.filter(is_hunter), components, "component")
    return enriched.selectExpr(
        "vertex_id AS hunter_id", "name AS component", "hunters", "treasures"
    )


def compute_treasure_pagerank(
    network: Network, damping: float = 0.85, tolerance: float = 0.008
) -> DataFrame:
    """Return each treasure's hunter count and PageRank ``score``, with a relative error of at most ``tolerance``.

    Propagating scores to hunters and back gives the linear system ``x = base + M x``, where M is non-negative with
    eigenvalues between 0 and ``damping**2``. Chebyshev iteration on that interval needs about a quarter as many
    iterations as fixed-point iteration. Once no residual exceeds ``tolerance * base``, no error exceeds
    ``tolerance * x``, so the convergence criterion guarantees the error bound.
    """
    half_width = damping**2 / 2
    centre = 1 - half_width
    momentum = 0.0
    gain = 1 / centre
    weight = half_width / centre
    treasures = network.vertices.filter("kind = 'Treasure'")
    state = treasures.selectExpr("vertex", "degree", "1d AS estimate", "0d AS step")
    while True:
        score = (1 - damping) + damping * F.sum("share")
        hunters = network.to_hunters(
            state.selectExpr("vertex", "estimate / degree AS share")
        ).groupBy("vertex")
        hunters = hunters.agg(
            (score / F.count("*")).alias("share"), (1 / F.count("*")).alias("attention")
        )
        base = (1 - damping) * (1 + damping * F.sum("attention"))
        new_scores = (
            network.to_treasures(hunters)
            .groupBy("vertex")
            .agg(score.alias("score"), base.alias("base"))
        )

        residual = F.col("score") - F.col("estimate")
        step = momentum * F.col("step") + gain * residual
        updates = {
            "error": F.abs(residual) / F.col("base"),
            "step": step,
            "estimate": F.col("estimate") + step,
        }
        next_state = (
            state.drop("score", "base").join(new_scores, "vertex").withColumns(updates)
        )
        next_state, max_error = materialize_with_metrics(next_state, F.max("error"))
        release(state)
        state = next_state
        if max_error is None or max_error <= tolerance:
            scores = treasures.join(state.select("vertex", "score"), "vertex")
            return scores.selectExpr(
                "vertex_id AS treasure_id", "degree AS hunters", "score"
            )
        prev_weight = weight
        weight = 1 / (2 * centre / half_width - weight)
        momentum = weight * prev_weight
        gain = 2 * weight / half_width


def compute_degrees_of_separation(network: Network, anchors: DataFrame) -> DataFrame:
    """Return ``hunter_id, steps, anchor_id``: the distance to the nearest anchor, in shared-treasure hops.

    Uses breadth-first search. The graph is undirected, so a neighbour that was already visited must be in the
    current or previous level, and the search never needs to check older levels.
    """
    hunters = network.hunter_ids
    sources = hunters.join(anchors, "hunter_id", "left_semi")
    levels = [
        materialize(
            sources.selectExpr("vertex", "hunter_id AS anchor_id", "0 AS steps")
        )
    ]
    min_anchor = F.min("anchor_id").alias("anchor_id")
    for depth in count(1):
        treasures = (
            network.to_treasures(levels[-1].drop("steps"))
            .groupBy("vertex")
            .agg(min_anchor)
        )
        neighbours = network.to_hunters(treasures).groupBy("vertex").agg(min_anchor)
        unvisited = neighbours.join(
            union_all(levels[-2:]), "vertex", "left_anti"
        ).withColumn("steps", F.lit(depth))
        frontier, frontier_size = materialize_with_metrics(unvisited, F.count("*"))
        if not frontier_size:
            break
        if len(levels) >= MAX_OPEN_LEVELS:
            *older_levels, latest_level = levels
            levels = [materialize(union_all(older_levels)), latest_level]
            release(*older_levels)
        levels.append(frontier)
    return hunters.join(union_all(levels), "vertex").select(
        "hunter_id", "steps", "anchor_id"
    )


def find_k_core(network: Network, min_degree: int = 3) -> DataFrame:
    """Return the vertices of the k-core for ``k = min_degree``, each with its degree within the core.

    Vertices below the minimum degree are peeled iteratively until none remain. Each iteration materializes only the
    affected vertices, and the graph is compacted whenever a fifth of its edges have been removed.
    """
    edges = network.edges
    edge_count = network.edge_count
    degrees = network.vertices.select("vertex", "degree")
    while True:
        affected, converged = _peel(edges, degrees, min_degree, edge_count / 5)
        remaining = degrees.join(affected.drop("degree"), "vertex", "left").filter(
            "is_peeled IS NOT TRUE"
        )
        remaining = materialize(
            remaining.selectExpr("vertex", "degree - nvl(lost, 0) AS degree")
        )
        if converged:
            core = network.vertices.join(
                remaining.toDF("vertex", "core_degree"), "vertex"
            )
            return core.select("kind", "vertex_id", "core_degree")
        peeled = affected.filter("is_peeled").select("vertex")
        active_edges = lookup_join(edges, peeled.toDF("src"), "src", "left_anti")
        active_edges = lookup_join(
            active_edges, peeled.toDF("dst"), "dst", "left_anti", census=edges
        )
        active_edges, edge_count = materialize_with_metrics(active_edges, F.count("*"))
        release(affected, degrees, *([] if edges is network.edges else [edges]))
        edges, degrees = active_edges, remaining


def _peel(
    edges: DataFrame, degrees: DataFrame, min_degree: int, max_dead: float
) -> tuple[DataFrame, bool]:
    """Peel low-degree vertices until none remain or ``max_dead`` edges are removed. Return ``(state, converged)``.

    The state has ``vertex, degree, lost, is_peeled`` for vertices that are below ``min_degree`` or lost a neighbour.
    """
    adjacency = symmetrize_edges(edges)
    is_below_min = F.col("degree") - F.col("lost") < min_degree
    is_pending = is_below_min & ~F.col("is_peeled")
    state = degrees.selectExpr("*", "0L AS lost", "false AS is_peeled").filter(
        is_below_min
    )
    while True:
        removed = lookup_join(
            adjacency,
            state.filter(is_pending).selectExpr("vertex AS src"),
            "src",
            "left_semi",
        )
        decrements = materialize_lookup(
            removed.groupBy(F.col("dst").alias("vertex")).agg(
                F.count("*").alias("lost")
            )
        )
        updates = degrees.join(broadcast_if_small(decrements), "vertex").withColumn(
            "is_peeled", F.lit(False)
        )
        aggs = (
            "max(degree) AS degree",
            "sum(lost) AS lost",
            "bool_or(is_peeled) AS is_peeled",
        )
        merged = (
            state.withColumn("is_peeled", is_below_min)
            .unionByName(updates)
            .groupBy("vertex")
            .agg(*map(F.expr, aggs))
        )
        merged, n_pending, n_removed = materialize_with_metrics(
            merged, F.count_if(is_pending), F.sum("lost")
        )
        release(state, decrements)
        if not n_pending or n_removed >= max_dead:
            return merged, not n_pending
        state = merged
