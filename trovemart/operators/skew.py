"""Skew-resistant joins.

A shared guest account, a popular treasure or a large city can account for a large share of all rows. Spark's AQE
skew join optimization does not apply when the other side of a join comes directly from an aggregate or a window on
the same key, which is the usual case here. These joins do not depend on it.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trovemart.operators.sizes import (
    fits_broadcast,
    fits_broadcast_in_parts,
    input_bytes,
)
from trovemart.session import shuffle_partitions

# Approximate sample size for hot key detection, in stored bytes per shuffle partition.
PROFILE_BYTES_PER_PARTITION = 1 << 18
# Number of salt buckets a hot key gets for each partition it would fill.
SALT_BUCKETS_PER_PARTITION = 12
# When present, these columns alone identify a row, so unused columns can still be pruned.
ROW_ID_COLUMNS = ("id", "log_id", "line_no", "response_id")
# In a block join, each task joins about this many rows of a key to that key's rows on the other side.
BLOCK_ROWS = 256

# A DataFrame is often joined on the same key repeatedly, e.g. in each iteration of a graph algorithm or by concurrent
# loads. Hot keys are therefore cached for the DataFrame's lifetime, with a lock guarding their computation.
_skew_profiles: WeakKeyDictionary[DataFrame, tuple[Lock, dict]] = WeakKeyDictionary()


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map the hash of each key that would fill over half a shuffle partition to its fraction of the rows.

    The result is bounded, since fewer than two keys per partition can qualify. Large inputs are sampled;
    this only affects how rows are distributed, never the join result.
    """
    lock, profile = _skew_profiles.setdefault(df, (Lock(), {}))
    with lock:
        if tuple(keys) not in profile:
            profile |= _compute_skew_profile(df, [tuple(keys)])[0]
    return profile[tuple(keys)]


def profile_skew(df: DataFrame, keys: Sequence[str], of: DataFrame) -> bool:
    """Scan ``of`` once for each column's hot keys and cache them for ``df``. Return whether any rows were counted."""
    profile, row_count = _compute_skew_profile(of, [(key,) for key in keys])
    _skew_profiles[df] = Lock(), profile
    return row_count > 0


def share_skew_profile(df: DataFrame, subset_df: DataFrame) -> None:
    """Reuse the cached skew profile of ``df`` for a DataFrame with mostly the same rows."""
    _skew_profiles[subset_df] = _skew_profiles.setdefault(df, (Lock(), {}))


def has_few_duplicates(df: DataFrame) -> bool:
    """Return whether no row has enough duplicates to skew a task, so deduplication can reuse another shuffle.

    Small inputs return False without profiling, since a separate deduplication step is cheaper than a profile.
    """
    return not fits_broadcast(df) and not find_hot_keys(df, _row_id_columns(df))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    where: Column | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which has few rows per key.

    The lookup is broadcast if it is small enough. Otherwise both sides are shuffled: hot keys are salted across
    many partitions, and only their lookup rows are replicated to each salt bucket.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``, and ``where`` is an additional join condition.
    ``census`` is a cheaper DataFrame with the same key distribution as ``df``, used to detect hot keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be joined as {how!r}.")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return _join(df, F.broadcast(lookup_df), keys, how, where)
    # Hashing the partition ID spreads even duplicate rows. The salt ignores row order, so it is stable across retries.
    salt_hash = F.hash(F.spark_partition_id(), *_row_id_columns(df))
    hot_keys = find_hot_keys(df if census is None else census, keys)
    return _join(
        *_salt_join_inputs(df, lookup_df, keys, hot_keys, salt_hash), how, where
    ).drop("_salt")


def distinct_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    columns: Sequence[str],
    how: str = "inner",
    *,
    where: Column | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Run a :func:`lookup_join`, select ``columns`` (names or SQL expressions) and deduplicate the result.

    The columns must include the row ID. A shuffle join already co-locates duplicate rows, so deduplication
    needs no additional shuffle.
    """
    census = df if census is None else census
    if fits_broadcast(lookup_df) or not has_few_duplicates(census):
        return (
            lookup_join(df, lookup_df, on, how, where=where, census=census)
            .selectExpr(*columns)
            .distinct()
        )
    df, lookup_df, keys = _salt_join_inputs(
        df, lookup_df, [on], find_hot_keys(census, [on]), F.hash(*_row_id_columns(df))
    )
    partition_cols = {f"_by_{key}": F.col(key) for key in keys}
    joined_df = _join(df, lookup_df, keys, how, where).withColumns(partition_cols)
    return (
        joined_df.selectExpr(*partition_cols, *columns).distinct().drop(*partition_cols)
    )


def block_join(
    left: DataFrame, right: DataFrame, on: str, row_count_col: str
) -> DataFrame:
    """Run a many-to-many inner join, splitting the output of large keys across tasks.

    Both sides must hold the row count per key in the column ``row_count_col``.
    """
    num_blocks = F.ceil(F.col(row_count_col) / BLOCK_ROWS)
    split_df = left.withColumn("_block", F.pmod(F.xxhash64(*left.columns), num_blocks))
    replicated_df = right.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    ).drop(row_count_col)
    # The inputs are small relative to the output, so Spark would coalesce them without an explicit partition count.
    split_df, replicated_df = (
        side.repartition(shuffle_partitions(left.sparkSession), on, "_block")
        for side in (split_df, replicated_df)
    )
    return split_df.join(replicated_df, [on, "_block"]).drop("_block")


def _compute_skew_profile(
    df: DataFrame, keys: list[tuple[str, ...]]
) -> tuple[dict, int]:
    """Return the hot keys (see :func:`find_hot_keys`) for each set of columns, and the number of rows profiled."""
    num_partitions = shuffle_partitions(df.sparkSession)
    size_bytes = input_bytes(df)
    hashes_df = df.select(
        F.array(*(F.xxhash64(*key) for key in keys), F.lit(0)).alias("hashes")
    )
    if (
        size_bytes is not None
        and size_bytes > num_partitions * PROFILE_BYTES_PER_PARTITION
    ):
        hashes_df = hashes_df.sample(
            num_partitions * PROFILE_BYTES_PER_PARTITION / size_bytes, seed=0
        )
    # The constant after the key hashes appears in every row, so the highest count is the total row count.
    counts_df = hashes_df.select(F.posexplode("hashes")).groupBy("pos", "col").count()
    top_counts = (
        counts_df.orderBy(F.desc("count"))
        .limit(2 * num_partitions * len(keys) + 1)
        .collect()
    )
    total = top_counts[0]["count"] if top_counts else 0
    hot_keys = [
        (pos, key_hash, count / total)
        for pos, key_hash, count in top_counts
        if 2 * num_partitions * count > total
    ]
    return {
        key: {key_hash: fraction for pos, key_hash, fraction in hot_keys if pos == i}
        for i, key in enumerate(keys)
    }, total


def _row_id_columns(df: DataFrame) -> list[str]:
    return [name for name in ROW_ID_COLUMNS if name in df.columns] or df.columns


def _salt_join_inputs(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    hot_keys: Mapping[int, float],
    salt_hash: Column,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both inputs and the join keys for a shuffle join, with ``hot_keys`` salted by ``salt_hash``."""
    num_partitions = shuffle_partitions(df.sparkSession)
    # A shuffle hash join avoids sorting, but its hash table cannot spill, so each lookup partition must be small.
    use_shuffle_hash = fits_broadcast_in_parts(
        lookup_df, num_partitions
    ) and not fits_broadcast(df)
    if hot_keys:
        num_buckets = _salt_buckets_per_key(
            df.select(*keys).dtypes, hot_keys, num_partitions
        )
        df = df.withColumn("_salt", F.pmod(salt_hash, num_buckets))
        lookup_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        keys = [*keys, "_salt"]
    return df, lookup_df.hint("shuffle_hash") if use_shuffle_hash else lookup_df, keys


def _salt_buckets_per_key(
    key_dtypes: Sequence[tuple[str, str]],
    hot_keys: Mapping[int, float],
    num_partitions: int,
) -> Column:
    # Equal values of different types hash differently, so both sides cast their keys to the skewed side's types.
    cast_keys = ", ".join(f"try_cast({name} AS {dtype})" for name, dtype in key_dtypes)
    hash_expr = f"xxhash64({cast_keys})"
    bucket_counts = {
        f"{key_hash}L": math.ceil(
            fraction * num_partitions * SALT_BUCKETS_PER_PARTITION
        )
        for key_hash, fraction in hot_keys.items()
    }
    entries = ", ".join(
        f"{key_hash}, {count}" for key_hash, count in bucket_counts.items()
    )
    # Spark map lookups are linear scans, so a hash set check (IN) first rules out keys that are not hot.
    return F.expr(
        f"if({hash_expr} IN ({', '.join(bucket_counts)}), map({entries})[{hash_expr}], 1)"
    )


def _join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, where: Column | None
) -> DataFrame:
    if where is None:
        return left.join(right, keys, how)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    keys_match = F.expr(
        " AND ".join(f"{key} = {alias}" for key, alias in key_aliases.items())
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), keys_match & where, how
    ).drop(*key_aliases.values())
