"""Size estimates for deciding whether to broadcast or repartition a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.sources.scratch import materialize


def input_bytes(df: DataFrame) -> int | None:
    """Return the total stored size of the inputs of ``df``, or ``None`` if any input size is unknown."""
    inputs = df._jdf.queryExecution().analyzed().collectLeaves()
    total = sum(
        int(str(inputs.apply(index).stats().sizeInBytes()))
        for index in range(inputs.size())
    )
    return total if total < _sql_conf(df).defaultSizeInBytes() else None


def fits_broadcast(df: DataFrame) -> bool:
    """Whether all inputs of ``rows`` together are within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's own estimate multiplies the sizes of joined tables, so it never finds a joined dimension small. The
    inputs bound only a frame that does not multiply its rows; any other has to be written out and then checked.
    """
    return fits_broadcast_in_parts(df, 1)


def fits_broadcast_in_parts(df: DataFrame, num_parts: int) -> bool:
    """Return whether each of ``num_parts`` equal parts of ``df`` would fit within the broadcast threshold."""
    size = input_bytes(df)
    return (
        size is not None
        and size <= num_parts * _sql_conf(df).autoBroadcastJoinThreshold()
    )


def is_much_larger(df: DataFrame, other_df: DataFrame) -> bool:
    """Return whether ``df`` is too large to broadcast and known to be over four times the size of ``other_df``."""
    if fits_broadcast(df):
        return False
    size = input_bytes(df)
    other_size = input_bytes(other_df)
    return size is not None and other_size is not None and size > 4 * other_size


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough. Otherwise it is shuffled, so the join must have no hot keys."""
    return F.broadcast(df) if fits_broadcast(df) else df


def materialize_lookup(lookup_df: DataFrame) -> DataFrame:
    """Materialize a lookup that is likely much smaller than its inputs, so broadcast checks use its actual size."""
    return lookup_df if fits_broadcast(lookup_df) else materialize(lookup_df)


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` across all cores before expensive per-row work, such as parsing.

    An input that already has enough splits is returned unchanged, so large inputs are never shuffled.
    """
    size = input_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if size is None or size >= cores * _sql_conf(df).filesMaxPartitionBytes():
        return df
    return df.repartition(cores, *keys)


def _sql_conf(df: DataFrame):
    """Return the session's JVM ``SQLConf``, which has numeric sizes; ``spark.conf`` returns strings like ``10MB``."""
    return df.sparkSession._jsparkSession.sessionState().conf()
