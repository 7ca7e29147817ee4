"""Splits documents into contiguous shards of nearly equal size, using global prefix sums of their byte sizes.

Documents are ordered by text hash and then by id. This distributes sources evenly across shards, is independent of
the input partitioning, and makes duplicate texts adjacent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trovemart.llm.batches import text_bytes
from trovemart.llm.prefix_sums import with_running_totals

# A shard boundary may shift by up to this fraction of a shard to keep duplicate texts together.
TOLERANCE = 0.02
_GROUP, _POSITION, _OFFSET, _LOOKED_UP = (
    f"_trovemart_{name}" for name in ("group", "position", "offset", "value")
)


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    columns: Sequence[Column | str] = ("*",),
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Select ``columns``, which must include ``doc_id``, and add each document's ``size``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 byte length plus one for a separator, so a null text has size 1. ``slot`` is the
    zero-based row number within a shard, unique even for duplicate rows. Only ``columns`` are shuffled.

    Each shard boundary falls on the document boundary nearest to its target offset, so small inputs may leave some
    shards empty. It shifts to the edge of a group of duplicate texts unless that is further from the target than
    ``tolerance`` times the target shard size. Only then is the group split, so large groups cannot skew shard sizes.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    hashed = docs.select(
        *columns,
        F.xxhash64(text_bytes()).alias(_GROUP),
        F.length(text_bytes()).alias(_OFFSET),
    )
    sized = (
        hashed.drop("shard", "slot")
        .withColumn("size", F.col(_OFFSET).cast("long") + 1)
        .drop(_OFFSET)
    )
    df = with_running_totals(sized, [_GROUP, "doc_id"], "size", _POSITION, _OFFSET)
    total_size = df.agg(F.sum("size")).first()[0] or 1

    def get_shard(offset: str, size: str) -> Column:
        """Return the index of the shard that contains the midpoint of a byte range."""
        return F.expr(
            f"int(cast(2 * {offset} + {size} AS decimal(20)) * {n_shards} div {2 * total_size})"
        )

    df = df.withColumn("shard", get_shard(_OFFSET, "size"))
    target = get_shard(f"min({_OFFSET})", "sum(size)")
    shard_size = total_size / n_shards
    shift = F.greatest(
        target - F.min(_OFFSET) / shard_size,
        (F.min(_OFFSET) + F.sum("size")) / shard_size - target - 1,
    )
    shard_override = F.when(
        (F.min("shard") < F.max("shard")) & (shift <= tolerance), target
    ).alias(_LOOKED_UP)
    # Both lookup tables have at most one row per shard, so they are safe to broadcast.
    group_overrides = df.groupBy(_GROUP).agg(shard_override).dropna()
    df = df.join(F.broadcast(group_overrides), _GROUP, "left")
    df = df.withColumn("shard", F.coalesce(_LOOKED_UP, "shard")).drop(_LOOKED_UP)
    shard_starts = df.groupBy("shard").agg(F.min(_POSITION).alias(_LOOKED_UP))
    df = df.join(F.broadcast(shard_starts), "shard").withColumn(
        "slot", F.col(_POSITION) - F.col(_LOOKED_UP)
    )
    return df.drop(_GROUP, _POSITION, _OFFSET, _LOOKED_UP)


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write the documents to the new directory ``path``, partitioned by ``shard`` and sorted by ``slot``."""
    sharded = assign_shards(docs, n_shards)
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
