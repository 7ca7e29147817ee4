"""Compare two snapshots of a table by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trovemart.operators.keys import assign_keys


def diff_by_key(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the changed keys with an ``action`` and each side's non-key columns as structs ``old`` and ``new``.

    Only the columns of ``new_df`` are compared, using null-safe equality. ``action`` is the operation to apply to
    ``old_df``: ``insert``, ``update`` or ``delete``. Keys must be unique and non-null on both sides.
    """

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(
            *key_cols, f"struct({', '.join(df.drop(*key_cols).columns)}) AS {alias}"
        )

    changed_sql = " OR ".join(
        f"old.{name} IS DISTINCT FROM new.{name}"
        for name in new_df.drop(*key_cols).columns
    )
    action_sql = f"CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' WHEN {changed_sql} THEN 'update' END"
    joined_df = pack_values(old_df, "old").join(
        pack_values(new_df, "new"), list(key_cols), "full"
    )
    return joined_df.withColumn("action", F.expr(action_sql)).filter(
        "action IS NOT NULL"
    )


def with_surrogate_keys(
    changes_df: DataFrame, name: str, after: int, order: Sequence[Column | str] = ()
) -> DataFrame:
    """Add the surrogate key column ``name`` to a :func:`diff_by_key` result.

    Existing rows keep their key, and inserts are numbered from ``after + 1``.
    """
    keyed_df = assign_keys(
        changes_df, name, after, where="action = 'insert'", order=order
    )
    return keyed_df.withColumn(name, F.coalesce(name, f"old.{name}"))


def get_upserted_rows(changes_df: DataFrame) -> DataFrame:
    """Return the inserted and updated rows from a :func:`diff_by_key` result."""
    return (
        changes_df.filter("action != 'delete'")
        .select("*", "new.*")
        .drop("old", "new", "action")
    )


def get_deleted_keys(changes_df: DataFrame) -> DataFrame:
    """Return the deleted keys from a :func:`diff_by_key` result."""
    return changes_df.filter("action = 'delete'").drop("old", "new", "action")
