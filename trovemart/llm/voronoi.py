"""Exact set similarity join under Jaccard distance, using Voronoi partitioning (based on Silva and Reed, 2012).

Each set is assigned to one region as a *resident* and replicated as a *probe* to every region that could contain a
resident within the join radius. A region is partitioned by sampling pivots from its residents:

- Computing distances to the pivots already finds their links, so pivots are removed from the residents.
- Every other resident is assigned to the Voronoi cell of its nearest pivot. Unrelated sets are roughly equidistant
  from all pivots, so those beyond :data:`MAX_PIVOT_DISTANCE` share one outlier cell instead.
- By the triangle inequality, a probe can have neighbours in a cell only if its distance to that cell's pivot exceeds
  the distance to its nearest pivot by at most twice the radius. It is replicated to the cells within that bound.
- Pivots cannot separate a dense cluster of near duplicates (``in_crowd``). The shingles shared by most pivots form
  the cluster's centre, and by the same inequality all sets within half the radius of it form a clique. Links inside
  this *core* are counted with a single sum, and its residents get a cell probed only by the sets around the core.

When link counts are not needed, the first partitioning round samples a few hundred *anchors*, which include the
pivots and connect most of a dense cluster. Further links within their largest connected component are redundant, so
the sets in that component are no longer used as probes.

Spark partitions regions until they fit in a task, which continues locally until no residents remain. Each
probe-resident pair is compared at most once, so links can be counted without being materialized. A large region that
fails to shrink contains unrelated sets and is split by :mod:`trovemart.llm.regions`. Regions that are still too large,
and dense cluster cells that further pivots would only replicate, are split into blocks of residents and probes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.llm.regions import split_by_bands
from trovemart.llm.words import sizes_to_offsets, combine_hashes, expand_ranges
from trovemart.operators.components import symmetrize_edges, local_connected_components
from trovemart.operators.frames import union_all
from trovemart.operators.sizes import materialize_lookup
from trovemart.operators.skew import lookup_join
from trovemart.sources.scratch import materialize, materialize_with_metrics, release
from trovemart.sources.shipping import ship_library

# Target number of residents, and of probes, per task. Every _SHINGLES_PER_SET shingles count as one extra set.
SETS_PER_TASK = 512
_SHINGLES_PER_SET = 1024
N_PIVOTS = 32
MAX_PIVOT_DISTANCE = 0.6
# Spark partitions a region again only if it has at most this fraction of its parent's residents.
_PROGRESS_THRESHOLD = 0.8
# Split a region by bands if block partitioning would exceed this replication factor.
_MAX_REPLICATION = 4
_EPSILON = 1e-9

_MEMBER_SCHEMA = "region long, node long, copies long, shingles array<long>, is_resident boolean, is_probe boolean"
_LINK_COUNT_SCHEMA = "node long, leader long, n_links long"


def similarity_join(
    sets: DataFrame,
    threshold: Fraction,
    task_sets: int = SETS_PER_TASK,
    count_links: bool = True,
) -> DataFrame:
    """Link rows of ``region, node, copies, shingles`` within a region whose Jaccard similarity meets ``threshold``.

    Returns zero or more ``node, leader, n_links`` rows per node. The node-to-leader edges have the same connected
    components as the full similarity graph, and a node's ``n_links`` sum to the total ``copies`` of its neighbours.
    If ``count_links`` is false, a positive sum only indicates that the node has a neighbour.
    """
    ship_library(sets.sparkSession)
    members = sets.selectExpr("*", "true is_resident", "true is_probe")
    link_counts = _join_regions(
        members,
        threshold,
        task_sets,
        n_anchors=0 if count_links else task_sets,
        may_split=True,
    )
    if count_links:
        return link_counts
    edges = link_counts.filter("node != leader").selectExpr(
        "node AS src", "leader AS dst"
    )
    return symmetrize_edges(edges).selectExpr(
        "src AS node", "dst AS leader", "1L AS n_links"
    )


def _join_regions(
    members: DataFrame,
    threshold: Fraction,
    task_sets: int,
    n_anchors: int,
    may_split: bool,
) -> DataFrame:
    columns = members.columns
    members = members.selectExpr("*", "false in_crowd", "double('inf') parent_load")
    load = f"(1 + size(shingles) div {_SHINGLES_PER_SET}) / {task_sets}"
    is_stalled = f"{may_split} AND NOT is_divided AND least(separable_load, probe_load) > {_MAX_REPLICATION}"
    blocks = []
    link_counts = []
    stalled = []
    intermediates = []
    while True:
        loads = members.groupBy("region").agg(
            F.expr(f"sum(if(is_resident, {load}, 0)) AS resident_load"),
            F.expr(f"sum(if(is_probe, {load}, 0)) AS probe_load"),
            F.expr(
                f"sum(if(is_resident AND NOT in_crowd, {load}, 0)) AS separable_load"
            ),
            F.expr(
                f"separable_load > 1 AND resident_load <= {_PROGRESS_THRESHOLD} * max(parent_load) AS is_divided"
            ),
        )
        loads = loads.filter("resident_load > 0 AND probe_load > 0").withColumn(
            "is_stalled", F.expr(is_stalled)
        )
        loads, n_divided, n_stalled = materialize_with_metrics(
            loads, F.count_if("is_divided"), F.count_if("is_stalled")
        )
        intermediates.append(loads)
        with_loads = lookup_join(members, loads, "region")
        blocks.append(_blocks(with_loads.filter("NOT is_divided AND NOT is_stalled")))
        stalled += (
            [with_loads.filter("is_stalled").select(*columns)] if n_stalled else []
        )
        if not n_divided:
            break
        n_round_anchors = n_anchors if len(blocks) == 1 else 0
        intermediates.append(
            partitioned := materialize(
                _divide(with_loads.filter("is_divided"), threshold, n_round_anchors)
            )
        )
        link_counts.append(
            partitioned.filter("leader IS NOT NULL").select("node", "leader", "n_links")
        )
        link_counts.append(_count_core_links(partitioned.filter("core IS NOT NULL")))
        members = partitioned.filter("region IS NOT NULL").drop(
            "core", "leader", "n_links"
        )
    if stalled:
        intermediates.append(materialize(split_by_bands(union_all(stalled), threshold)))
        link_counts.append(
            _join_regions(
                intermediates[-1], threshold, task_sets, n_anchors, may_split=False
            )
        )
    block_groups = union_all(blocks).groupBy("region", "block")
    result = materialize(
        union_all(
            [
                block_groups.applyInArrow(
                    lambda rows: _join_block(rows, threshold), _LINK_COUNT_SCHEMA
                ),
                *link_counts,
            ]
        )
    )
    release(*intermediates, *link_counts)
    return result


def _divide(members: DataFrame, threshold: Fraction, n_anchors: int) -> DataFrame:
    """Partition regions into cell members (``region`` set), core members (``core`` set) and pivot link counts."""
    members = members.withColumn("n_slices", F.expr("ceil(resident_load + probe_load)"))
    n_buckets = f"greatest({N_PIVOTS}, {n_anchors} div (1 + size(shingles) div {_SHINGLES_PER_SET}))"
    buckets = members.filter("is_resident").groupBy(
        "region", F.expr(f"pmod(xxhash64(node, region), {n_buckets})")
    )
    sample_key = F.expr(
        "struct(shiftrightunsigned(xxhash64(region, node), 1) div copies, node)"
    )
    pivots = buckets.agg(F.min_by(F.struct("*"), sample_key).alias("pivot")).select(
        "pivot.*"
    )
    pivots = pivots.withColumns({"is_resident": F.lit(False), "is_probe": F.lit(False)})
    replicated_pivots = pivots.withColumn(
        "slice", F.expr("explode(sequence(0, n_slices - 1))")
    )
    salted = members.withColumn(
        "slice", F.expr("pmod(xxhash64(node), n_slices)")
    ).unionByName(replicated_pivots)
    schema = f"{_MEMBER_SCHEMA}, in_crowd boolean, parent_load double, core long, leader long, n_links long"
    slices = salted.groupBy("region", "slice")
    return slices.applyInArrow(
        lambda rows: _partition_slice(rows, threshold, n_anchors > 0), schema
    )


def _count_core_links(members: DataFrame) -> DataFrame:
    """Count links from each probe in a core to all other residents of that core, without pairwise comparisons."""
    cores = members.filter("is_resident").groupBy("core")
    cores = materialize_lookup(
        cores.agg(F.min("node").alias("leader"), F.sum("copies").alias("all_copies"))
    )
    n_links = "if(is_probe, all_copies - if(is_resident, copies, 0), 0) AS n_links"
    joined = lookup_join(
        members.select("core", "node", "copies", "is_resident", "is_probe"),
        cores,
        "core",
    )
    return joined.selectExpr("node", "leader", n_links).filter(
        "n_links > 0 OR node != leader"
    )


def _blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each region into a block grid, residents by row and probes by column. Most need one block."""
    n_rows = "ceil(resident_load)"
    n_columns = "ceil(probe_load)"
    row = f"pmod(xxhash64(node), {n_rows})"
    column = f"pmod(xxhash64(node), {n_columns})"
    row_blocks = f"sequence({row} * {n_columns}, ({row} + 1) * {n_columns} - 1)"
    column_blocks = f"sequence({column}, {n_rows} * {n_columns} - 1, {n_columns})"
    block_ids = f"array_union(if(is_resident, {row_blocks}, array()), if(is_probe, {column_blocks}, array()))"
    return members.withColumn("block", F.explode(F.expr(block_ids))).selectExpr(
        "region",
        "block",
        "node",
        "copies",
        "shingles",
        f"is_resident AND block div {n_columns} = {row} AS is_resident",
        f"is_probe AND block % {n_columns} = {column} AS is_probe",
    )


class _LocalSimilarityGraph:
    """In-memory graph of one task's sets and the links found so far. Sets are identified by row index."""

    def __init__(self, rows: pa.Table, threshold: Fraction):
        shingles = rows["shingles"].combine_chunks()
        self.threshold = threshold
        self.nodes = rows["node"].to_numpy()
        self.copies = rows["copies"].to_numpy()
        self.sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        self.starts = sizes_to_offsets(self.sizes)[:-1]
        vocabulary, self.codes = np.unique(
            shingles.flatten().to_numpy(), return_inverse=True
        )
        self.pivots_with = np.zeros(
            len(vocabulary), np.min_scalar_type((1 << N_PIVOTS) - 1)
        )
        self.n_links = np.zeros(len(rows), np.int64)
        self.leaders = np.arange(len(rows))

    def divide(
        self,
        rows: np.ndarray,
        is_resident: np.ndarray,
        is_probe: np.ndarray,
        pivots: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Record probe-to-pivot links and return the resident and probe masks of each cell."""
        distances, is_pivot = self._link(rows, is_probe, pivots)
        return _assign_voronoi_cells(
            distances, is_resident & ~is_pivot, is_probe, float(1 - self.threshold)
        )

    def connect(self, anchors: np.ndarray) -> np.ndarray:
        """Record all links to the anchors and return a mask of the sets connected to the largest anchor component."""

        def link_to_anchors(rows: np.ndarray) -> None:
            for start in range(0, len(anchors) * bool(len(rows)), N_PIVOTS):
                self._link(
                    rows, np.ones(len(rows), bool), anchors[start : start + N_PIVOTS]
                )

        link_to_anchors(anchors)
        representative = anchors[
            np.bincount(self.leaders[anchors])[self.leaders[anchors]].argmax()
        ]
        link_to_anchors(np.setdiff1d(np.arange(len(self.nodes)), anchors))
        return self.leaders == self.leaders[representative]

    def _link(
        self, rows: np.ndarray, is_probe: np.ndarray, pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Record probe-to-pivot links and return the row-to-pivot distance matrix and a mask of the pivot rows."""
        intersection_sizes = self._overlaps(rows, pivots)
        union_sizes = self.sizes[rows, None] + self.sizes[pivots] - intersection_sizes
        is_self_pair = self.nodes[rows, None] == self.nodes[pivots]
        is_similar = (
            intersection_sizes * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        )
        is_link = is_similar & is_probe[:, None] & ~is_self_pair
        self.n_links[rows] += is_link @ self.copies[pivots]
        probe_indices, pivot_indices = np.nonzero(is_link)
        components = local_connected_components(
            len(self.nodes),
            self.leaders[rows[probe_indices]],
            self.leaders[pivots[pivot_indices]],
        )
        self.leaders = components[self.leaders]
        return 1 - intersection_sizes / union_sizes, is_self_pair.any(axis=1)

    def rings(self, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return core, boundary and dense cluster masks based on distance to the pivots' centre.

        Boundary sets lie outside the core but may link into it. The cluster extends up to twice the radius.
        """
        pivot_shingles = self.codes[
            expand_ranges(self.starts[pivots], self.sizes[pivots])
        ]
        in_centre = 2 * np.bincount(
            pivot_shingles, minlength=len(self.pivots_with)
        ) > len(pivots)
        intersection_sizes = np.add.reduceat(
            in_centre[self.codes], self.starts, dtype=np.int64
        )
        union_sizes = self.sizes + in_centre.sum() - intersection_sizes
        distance = (union_sizes - intersection_sizes) * self.threshold.denominator
        radius = union_sizes * (self.threshold.denominator - self.threshold.numerator)
        in_core = 2 * distance <= radius
        in_cluster = (distance <= 2 * radius) & (
            union_sizes - intersection_sizes <= MAX_PIVOT_DISTANCE * union_sizes
        )
        return in_core, ~in_core & (2 * distance <= 3 * radius), in_cluster

    def tallies(self) -> pa.Table:
        """Return ``node, leader, n_links`` for the sets with at least one link."""
        rows = np.flatnonzero(
            (self.n_links > 0) | (self.nodes[self.leaders] != self.nodes)
        )
        leaders = self.nodes[self.leaders[rows]]
        return pa.table(
            {"node": self.nodes[rows], "leader": leaders, "n_links": self.n_links[rows]}
        )

    def _overlaps(self, rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        for bit, pivot in enumerate(pivots):
            self.pivots_with[
                self.codes[self.starts[pivot] : self.starts[pivot] + self.sizes[pivot]]
            ] |= (1 << bit)
        bitmasks = self.pivots_with[
            self.codes[expand_ranges(self.starts[rows], self.sizes[rows])]
        ]
        self.pivots_with[
            self.codes[expand_ranges(self.starts[pivots], self.sizes[pivots])]
        ] = 0
        starts = sizes_to_offsets(self.sizes[rows])[:-1]
        counts = [
            np.add.reduceat(bitmasks >> bit & 1, starts, dtype=bitmasks.dtype)
            for bit in range(len(pivots))
        ]
        return np.column_stack(counts).astype(np.int64)


def _assign_voronoi_cells(
    distances: np.ndarray, is_resident: np.ndarray, is_probe: np.ndarray, radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    min_distances = distances.min(axis=1)
    assigned_cells = np.where(
        min_distances <= MAX_PIVOT_DISTANCE, distances.argmin(axis=1), -1
    )
    probe_bounds = (
        np.minimum(min_distances + 2 * radius, MAX_PIVOT_DISTANCE + radius) + _EPSILON
    )
    for cell in range(distances.shape[1]):
        yield is_resident & (assigned_cells == cell), is_probe & (
            distances[:, cell] <= probe_bounds
        )
    yield is_resident & (assigned_cells < 0), is_probe & (
        min_distances >= MAX_PIVOT_DISTANCE - radius - _EPSILON
    )


def _partition_slice(
    rows: pa.Table, threshold: Fraction, has_anchors: bool
) -> pa.Table:
    """Partition one slice of a region into cells.

    Pivots are the rows that are neither residents nor probes. Every slice gets all pivots and uses the same order.
    """
    graph = _LocalSimilarityGraph(rows, threshold)
    is_resident = rows["is_resident"].to_numpy()
    is_probe = rows["is_probe"].to_numpy()
    pivots = np.flatnonzero(~is_resident & ~is_probe)
    pivots = pivots[np.argsort(graph.nodes[pivots])]
    if has_anchors:
        # Residents in the largest anchor component need not probe, since the sets outside it find those links.
        is_probe = ~(graph.connect(pivots) & is_resident) & (is_resident | is_probe)
        pivots = pivots[:N_PIVOTS]
    in_core, in_boundary, in_cluster = graph.rings(pivots)
    # Keep only the first pivot inside the core, or the whole core would be replicated to each such pivot's cell.
    pivots = pivots[~in_core[pivots] | (np.cumsum(in_core[pivots]) == 1)]
    is_core_resident = (
        is_resident & in_core & ~np.isin(graph.nodes, graph.nodes[pivots])
    )
    cells = graph.divide(
        np.arange(len(rows)), is_resident & ~is_core_resident, is_probe, pivots
    )

    shared_columns = {name: rows[name] for name in ("node", "copies", "shingles")}
    shared_columns |= {"in_crowd": in_cluster, "parent_load": rows["resident_load"]}
    tables = []
    for cell, (residents, probes) in enumerate(
        [*cells, (is_core_resident, is_probe & in_boundary)]
    ):
        regions = combine_hashes(rows["region"].to_numpy(), np.array([cell])).view(
            np.int64
        )
        members = pa.table(
            {
                "region": regions,
                **shared_columns,
                "is_resident": residents,
                "is_probe": probes,
            }
        )
        tables.append(members.filter(residents | probes))
    roles = {"is_resident": is_core_resident, "is_probe": is_probe}
    core = pa.table(
        {
            "core": rows["region"],
            "node": rows["node"],
            "copies": rows["copies"],
            **roles,
        }
    )
    tables.append(core.filter(is_core_resident | is_probe & in_core))
    return pa.concat_tables([*tables, graph.tallies()], promote_options="default")


def _join_block(rows: pa.Table, threshold: Fraction) -> pa.Table:
    graph = _LocalSimilarityGraph(rows, threshold)
    hash_order = np.argsort(combine_hashes(graph.nodes, graph.sizes))
    regions = [
        (
            hash_order,
            rows["is_resident"].to_numpy()[hash_order],
            rows["is_probe"].to_numpy()[hash_order],
        )
    ]
    while regions:
        members, is_resident, is_probe = regions.pop()
        if not (is_resident.any() and is_probe.any()):
            continue
        cells = graph.divide(
            members, is_resident, is_probe, members[is_resident][:N_PIVOTS]
        )
        for residents, probes in cells if is_resident.sum() > N_PIVOTS else ():
            in_cell = residents | probes
            regions.append((members[in_cell], residents[in_cell], probes[in_cell]))
    return graph.tallies()
