"""Find the record boundaries of WARC files in parallel by verifying the record chain from the start of each file.

A task that starts mid-file cannot distinguish a real record from one quoted in a page, or from an archive nested in a
payload. However, the first record starts at offset 0, and each record's length gives the offset of its successor.

1. Each split is scanned for *candidate* records and their successors. Pointer jumping (Wyllie, 1979) then finds each
   candidate's *exit*, the offset at which its chain leaves the split.
2. Candidates at which a chain enters a split are *entry points*. Distributed pointer jumping, which doubles the
   distance covered in each pass, finds those reachable from the start of the file. There is at most one per split.
3. A split's records are the candidates reachable from that entry point (the ``gate`` column). All other candidates are
   false positives inside payloads.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemart.llm.batches import flat_map
from trovemart.llm.warc_format import Split
from trovemart.sources.scratch import materialize, materialize_with_metrics, release

SPLIT_BYTES = 2 << 20
_BYTES_PER_TASK = 128 << 20
_CHAIN_SCHEMA = "offsets array<long>, successors array<long>"


@dataclass(frozen=True)
class RecordBoundaries:
    """Verified record boundaries for a set of WARC files.

    ``splits`` has one row per byte range: ``file``, the ``offsets`` and ``successors`` of the records that start in it,
    and the offsets of the ``rejected`` candidates. ``n_tasks`` is the number of tasks to use when reading the records.
    """

    splits: DataFrame
    n_tasks: int

    def per_file(self) -> DataFrame:
        """Return ``file, size, n_records, n_rejected`` and ``verified_bytes`` (below ``size`` if the chain breaks)."""
        count_exprs = (
            "sum(size(offsets)) AS n_records",
            "sum(size(rejected)) AS n_rejected",
        )
        verified_bytes_expr = "nvl(max(array_max(successors)), 0) AS verified_bytes"
        return self.splits.groupBy("file", "size").agg(
            *map(F.expr, (*count_exprs, verified_bytes_expr))
        )


def find_boundaries(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> RecordBoundaries:
    """Find the record boundaries in all ``.warc`` and ``.warc.gz`` files under ``path``, skipping empty files."""
    listing = spark.read.load(
        path,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup="true",
    )
    files = listing.selectExpr("path AS file", "length AS size").filter("size > 0")
    files, total_size, max_size = materialize_with_metrics(
        files, F.expr("nvl(sum(size), 0)"), F.expr("nvl(max(size), 1)")
    )
    n_tasks = max(
        total_size // _BYTES_PER_TASK + 1, spark.sparkContext.defaultParallelism
    )
    ranges = files.selectExpr(
        "*", f"explode(sequence(0L, size - 1, {split_bytes})) AS start"
    )
    ranges = ranges.selectExpr(
        "*", f"least(start + {split_bytes}, size) AS end"
    ).repartition(n_tasks, "file", "start")
    schema = f"file string, size long, start long, {_CHAIN_SCHEMA}, exits array<long>"
    candidates = materialize(flat_map(ranges, _scan, schema))

    entry_points = _mark_reachable_entry_points(
        candidates, n_passes=((max_size - 1) // split_bytes).bit_length()
    )
    reachable_entries = entry_points.filter("is_reached").selectExpr(
        "file", "start", "offset AS gate"
    )
    joined = candidates.join(
        reachable_entries.hint("merge"), ["file", "start"], "left"
    ).drop("start", "exits")
    splits = materialize(
        flat_map(
            joined,
            _verify_split,
            f"file string, size long, {_CHAIN_SCHEMA}, rejected array<long>",
        )
    )
    release(files, candidates, entry_points)
    return RecordBoundaries(splits, n_tasks)


def resolve_chains(
    offsets: Sequence[int], successors: Sequence[int], origin: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the last index in each candidate's chain, and a mask of the candidates reachable from ``origin``.

    Candidates must be sorted by offset.
    """
    offsets, indices = np.array(offsets, np.int64), np.arange(len(offsets))
    next_indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    pointers = np.where(offsets[next_indices] == successors, next_indices, indices)
    is_reached = offsets == origin
    for _ in range(len(offsets).bit_length()):
        is_reached[pointers[is_reached]] = True
        pointers = pointers[pointers]
    return pointers, is_reached


def _scan(file: str, size: int, start: int, end: int) -> Iterator[tuple]:
    with Split.open(file, start, end) as split:
        successor_by_offset = {
            offset: successor
            for offset, successor in split.candidates()
            if successor <= size
        }
    offsets = list(successor_by_offset)
    successors = list(successor_by_offset.values())
    exits = [
        successors[last] if successors[last] >= end else None
        for last in resolve_chains(offsets, successors)[0]
    ]
    yield file, size, start, offsets, successors, exits


def _mark_reachable_entry_points(candidates: DataFrame, n_passes: int) -> DataFrame:
    """Return ``file, start, offset`` for all entry points.

    ``is_reached`` is true for those fewer than ``2 ** n_passes`` hops from the start of the file.
    """
    edges = candidates.selectExpr(
        "file", "start", "inline(arrays_zip(offsets, exits)) AS (offset, target)"
    )
    entry_offsets = candidates.selectExpr(
        "file", "explode(array_union(exits, array(0L))) AS offset"
    ).distinct()
    entry_points = edges.join(
        entry_offsets.hint("merge"), ["file", "offset"], "left_semi"
    )
    entry_points = materialize(
        entry_points.withColumn("is_reached", F.col("offset") == 0)
    )
    for _ in range(n_passes):
        reached = entry_points.filter("is_reached").selectExpr(
            "file", "target AS offset", "true AS is_hit"
        )
        next_hops = entry_points.selectExpr(
            "file", "offset AS target", "target AS onward"
        )
        joined = entry_points.join(reached, ["file", "offset"], "left").join(
            next_hops, ["file", "target"], "left"
        )
        jump_exprs = "onward AS target", "nvl(is_hit, is_reached) AS is_reached"
        previous = entry_points
        entry_points = materialize(
            joined.selectExpr("file", "start", "offset", *jump_exprs)
        )
        release(previous)
    return entry_points


def _verify_split(
    file: str, size: int, offsets: list[int], successors: list[int], gate: int | None
) -> Iterator[tuple]:
    _, is_record = resolve_chains(offsets, successors, gate)
    starts = np.array(offsets, np.int64)
    ends = np.array(successors, np.int64)
    yield file, size, starts[is_record], ends[is_record], starts[~is_record]
