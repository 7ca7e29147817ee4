"""Surrogate key generation without a shuffle or a single-partition bottleneck."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trovemart.sources.scratch import materialize


def with_unique_id(df: DataFrame, name: str) -> DataFrame:
    """Add a unique row ID as column ``name``, materializing the result to keep the IDs stable."""
    return materialize(df.withColumn(name, F.monotonically_increasing_id()))


def assign_keys(
    df: DataFrame,
    name: str,
    after: int = 0,
    where: str | None = None,
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Add consecutive surrogate keys as column ``name``, starting at ``after + 1``.

    Rows are numbered within each partition, then offset by the row count of the preceding partitions. They are
    materialized in between, so the keys stay stable if an executor is lost and the result is cheap to reread.
    Within a partition, keys increase with ``order``, whose values must not be null.

    If the SQL predicate ``where`` is given, only matching rows get a key, and the others get null.
    """
    return assign_key_range(df, name, after, where, order)[0]


def assign_key_range(
    df: DataFrame,
    name: str,
    after: int = 0,
    where: str | None = None,
    order: Sequence[Column | str] = (),
) -> tuple[DataFrame, int]:
    """Like :func:`assign_keys`, but also return the high-water mark to pass as ``after`` for the next batch."""
    if where:
        # Non-matching rows get a null sort key, which keeps the matching rows contiguous.
        leading, *rest = order or [F.lit(0)]
        order = [
            F.when(
                F.expr(where), F.col(leading) if isinstance(leading, str) else leading
            ),
            *rest,
        ]
    df = df.sortWithinPartitions(*order) if order else df
    where = where or "true"
    numbered_df = with_unique_id(
        df.withColumn("_task", F.spark_partition_id()), "_number"
    )
    partition_stats = sorted(
        numbered_df.filter(where)
        .groupBy("_task")
        .agg(F.min("_number"), F.count("*"))
        .collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, min_id, count in partition_stats:
        offsets[partition_id] = after + 1 - min_id
        after += count
    offset_sql = f"get(array({', '.join(f'{offset}L' for offset in offsets)}), _task)"
    return (
        numbered_df.selectExpr(
            f"CASE WHEN {where} THEN _number + {offset_sql} END AS {name}", *df.columns
        ),
        after,
    )
