"""Sync the store's replica of the user table with the source.

The source has no change feed, so each run diffs it against the previous run's snapshot and applies only the
differences. A city corrected manually in the replica is therefore preserved until the user's home city changes again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.functions.calendar import timestamp_ntz_literal
from trovemart.operators.differences import get_deleted_keys, diff_by_key
from trovemart.operators.frames import union_all
from trovemart.operators.screens import prefilter_by_keys, selective_semi_join
from trovemart.sources.operational import Sources
from trovemart.sources.scratch import materialize
from trovemart.sources.store import Change, Store
from trovemart.warehouse import tables
from trovemart.warehouse.logs import filter_found_logs
from trovemart.warehouse.tables import SOURCE_USERS, USER_JOURNAL, USER_TABLE

_OLD_HOME, _NEW_HOME = (
    f"nvl({side}.moved_to, {side}.city_city_id)" for side in ("old", "new")
)


def build_user_table_changes(
    sources: Sources,
    store: Store,
    moves: DataFrame | None = None,
    seen_at: str | None = None,
) -> list[Change]:
    """Build the changes that apply source inserts, updates and deletes to the replica and the snapshot.

    ``moves`` has ``id, moved_to`` and overrides a user's source city. If omitted, a stored override applies as long as
    the source city is unchanged. If ``seen_at`` is given, each change is journalled as ``insert``, ``delete``,
    ``update`` (city change) or ``rename``.
    """
    snapshot = store.read(SOURCE_USERS)
    if moves is None:
        stored_moves = snapshot.filter("moved_to IS NOT NULL").selectExpr(
            "id", "moved_to", "city_city_id AS moved_from"
        )
        moves = (
            stored_moves.join(sources.user_table, "id")
            .filter("moved_from <=> city_city_id")
            .select("id", "moved_to")
        )
    diff = materialize(
        diff_by_key(snapshot, sources.user_table.join(moves, "id", "left"), ["id"])
    )

    upserts = diff.filter("action != 'delete'")
    city_expr = f"if(action = 'update' AND {_OLD_HOME} <=> {_NEW_HOME}, city_city_id, {_NEW_HOME}) AS city_city_id"
    joined = upserts.join(store.read_for(USER_TABLE, upserts), "id", "left")
    replica_change = USER_TABLE.upsert(
        joined.selectExpr("id", "new.first_name", "new.last_name", city_expr),
        get_deleted_keys(diff),
    )

    action_expr = "if(action = 'update' AND old.city_city_id <=> new.city_city_id, 'rename', action) AS action"
    journal = diff.selectExpr("id AS user_id", action_expr).withColumn(
        "seen_at", timestamp_ntz_literal(seen_at)
    )
    return [
        SOURCE_USERS.apply(diff),
        replica_change,
        *([USER_JOURNAL.append(journal)] if seen_at else []),
    ]


def summarize_user_change_impact(
    sources: Sources, store: Store, seen_at: str
) -> DataFrame:
    """Return the address and warehouse row counts of each user who was inserted or changed city at ``seen_at``.

    ``released`` counts the finds released from quarantine by the refresh at that time.
    """
    journal = store.read(USER_JOURNAL).filter(
        F.col("seen_at") == timestamp_ntz_literal(seen_at)
    )
    changed = journal.filter("action IN ('insert', 'update')")
    users = materialize(changed.groupBy("user_id").agg(F.min("action").alias("action")))

    def filter_to_changed_users(df: DataFrame) -> DataFrame:
        return selective_semi_join(df.select("user_id", "log_id"), users, "user_id")

    # Rejects have no hunter ID, as the hunter may be unknown, so look it up in the source log.
    rejects = store.read(tables.FOUND_FACT_REJECTS)
    finds = filter_found_logs(sources.treasure_log).selectExpr(
        "hunter_id AS user_id", "id AS log_id"
    )
    finds = filter_to_changed_users(
        materialize(prefilter_by_keys(finds, rejects, "log_id"))
    ).distinct()
    facts = materialize(
        filter_to_changed_users(store.read(tables.FOUND_FACT, users, by="user_id"))
    )
    released = store.read(tables.RELEASED_FINDS).filter(
        F.col("released_at") == timestamp_ntz_literal(seen_at)
    )
    finds_by_kind = {
        "facts": facts,
        "rejected": finds.join(rejects, "log_id", "left_semi"),
        "released": facts.join(released, "log_id", "left_semi"),
    }
    tagged = union_all(
        df.select("user_id", F.lit(kind).alias("kind"))
        for kind, df in finds_by_kind.items()
    )
    counts = tagged.groupBy("user_id").agg(
        *(F.count_if(F.col("kind") == kind).alias(kind) for kind in finds_by_kind)
    )
    address_aggs = (
        F.expr(f"max(if(is_active, {name}, NULL)) AS {name}")
        for name in ("city", "country")
    )
    versions = (
        store.read(tables.USER_DIM)
        .groupBy("user_id")
        .agg(*address_aggs, F.count("*").alias("versions"))
    )
    return (
        users.join(versions, "user_id", "left")
        .join(counts, "user_id", "left")
        .fillna(0)
    )
