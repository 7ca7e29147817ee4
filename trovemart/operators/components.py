"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every vertex into a nearby vertex with the lowest hash. The graph shrinks by a constant
factor on average, so the number of iterations is logarithmic in its size, even for one long chain. An iteration
uses only aggregation and lookup joins, so high-degree vertices do not cause task skew. The final iterations
would be dominated by overhead, so once the graph is below a size threshold, a single task solves the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.operators.skew import lookup_join
from trovemart.sources.scratch import materialize, materialize_with_metrics, release
from trovemart.sources.shipping import ship_library

# Maximum number of edges to solve in a single task, which needs about 100 MB of memory.
EDGES_PER_TASK = 1_000_000


def symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    """Return each ``src, dst`` edge in both directions."""
    return edges_df.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``vertex, component`` for every vertex in the undirected ``src, dst`` edge list.

    Vertex IDs must be integers. Each component is labelled with the ID of one of its vertices.
    """
    ship_library(edges_df.sparkSession)
    leader_dfs = []
    edges_df, edge_count = materialize_with_metrics(
        edges_df.selectExpr("bigint(src) AS src", "bigint(dst) AS dst"), F.count("*")
    )
    while edge_count > edges_per_task:
        leader_dfs.append(_choose_leaders(edges_df, seed=len(leader_dfs)))
        contracted_df, edge_count = materialize_with_metrics(
            _contract_edges(edges_df, leader_dfs[-1]), F.count("*")
        )
        release(edges_df)
        edges_df = contracted_df
    labels_df = materialize(
        edges_df.coalesce(1).mapInArrow(
            _resolve_components_locally, "vertex long, leader long"
        )
    )
    release(edges_df)
    for leader_df in reversed(leader_dfs):
        joined_df = lookup_join(
            leader_df, labels_df.toDF("leader", "onward"), "leader", "left"
        )
        labels_df = joined_df.selectExpr("vertex", "coalesce(onward, leader) AS leader")
    return (materialize(labels_df) if leader_dfs else labels_df).toDF(
        "vertex", "component"
    )


def local_connected_components(
    num_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest reachable vertex for each vertex ``0 .. num_vertices - 1`` of an in-memory graph."""
    roots = np.arange(num_vertices)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def _resolve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        vertices, endpoint_indices = np.unique(
            np.concatenate([edges["src"], edges["dst"]]), return_inverse=True
        )
        roots = local_connected_components(
            len(vertices), *np.split(endpoint_indices, 2)
        )
        yield pa.record_batch({"vertex": vertices, "leader": vertices[roots]})


def _choose_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Return the ``vertex, leader`` mapping for one contraction step.

    The leader has the lowest hash among the vertex, its min-hash neighbour, and that neighbour's min-hash neighbour.
    The second hop merges all leaves of a hub in one iteration, even those with a lower hash than the hub.
    """
    min_neighbour = F.expr(f"min_by(dst, xxhash64(dst, {seed})) AS dst")
    neighbours_df = materialize(
        symmetrize_edges(edges_df).groupBy("src").agg(min_neighbour)
    )
    paths_df = lookup_join(neighbours_df, neighbours_df.toDF("dst", "onward"), "dst")
    candidates_sql = ", ".join(
        f"struct(xxhash64({name}, {seed}) AS rank, {name} AS vertex)"
        for name in paths_df.columns
    )
    return paths_df.selectExpr(
        "src AS vertex", f"least({candidates_sql}).vertex AS leader"
    )


def _contract_edges(edges_df: DataFrame, leader_df: DataFrame) -> DataFrame:
    relabelled_df = lookup_join(edges_df, leader_df.toDF("src", "a"), "src")
    relabelled_df = lookup_join(
        relabelled_df, leader_df.toDF("dst", "b"), "dst", census=edges_df
    )
    return (
        relabelled_df.filter("a != b")
        .selectExpr("least(a, b) AS src", "greatest(a, b) AS dst")
        .distinct()
    )
