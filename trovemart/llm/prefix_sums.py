"""Distributed running totals over an ordered table, without moving all rows to a single partition.

Rows are range-partitioned and sorted, and each task computes local prefix sums. The result is materialized so that
partitions stay stable even if an executor is lost. Each partition is then offset by the totals of the preceding ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trovemart.llm.words import sizes_to_offsets
from trovemart.sources.scratch import materialize
from trovemart.sources.shipping import ship_library

_PART = "_trovemart_part"
_LOCAL = "_trovemart_local"


def compute_partition_offsets(
    rows: DataFrame, partition_col: str, **amounts: Column
) -> DataFrame:
    """For each value of ``partition_col``, return the sum of each amount over all preceding partitions.

    The result has one row per partition, so it is safe to collect and broadcast.
    """
    sums = (F.sum(amount).alias(name) for name, amount in amounts.items())
    totals = rows.groupBy(partition_col).agg(*sums).toArrow().sort_by(partition_col)
    offsets = {name: sizes_to_offsets(totals[name].to_numpy())[:-1] for name in amounts}
    return rows.sparkSession.createDataFrame(
        pa.table({partition_col: totals[partition_col].to_numpy(), **offsets})
    )


def with_running_totals(
    rows: DataFrame,
    order_by: Sequence[str],
    amount_col: str,
    position_col: str,
    offset_col: str,
) -> DataFrame:
    """Add the zero-based row index and the exclusive prefix sum of ``amount_col``, ordered by ``order_by``."""
    ship_library(rows.sparkSession)
    ordered = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    prefix_sum_udf = F.arrow_udf(
        _partition_prefix_sums, "position long, offset long"
    ).asNondeterministic()
    local_sums = materialize(
        ordered.withColumns(
            {_LOCAL: prefix_sum_udf(amount_col), _PART: F.spark_partition_id()}
        )
    )
    partition_offsets = compute_partition_offsets(
        local_sums, _PART, **{position_col: F.lit(1), offset_col: F.col(amount_col)}
    )
    global_sums = {
        position_col: F.col(position_col) + F.col(_LOCAL).position,
        offset_col: F.col(offset_col) + F.col(_LOCAL).offset,
    }
    return (
        local_sums.join(F.broadcast(partition_offsets), _PART)
        .withColumns(global_sums)
        .drop(_PART, _LOCAL)
    )


def _partition_prefix_sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    n_rows = total = 0
    for amounts in batches:
        offsets = sizes_to_offsets(amounts.to_numpy()) + total
        yield pa.StructArray.from_arrays(
            [np.arange(len(amounts)) + n_rows, offsets[:-1]], ["position", "offset"]
        )
        n_rows, total = n_rows + len(amounts), offsets[-1]
