"""Rebuild each user's SCD Type 2 version chain from their finds and observed addresses.

A late-arriving find can move a promotion to before an address change, which alters the level, end date or address of
several versions at once. The user's whole chain is therefore recomputed and diffed against the stored one. A version
is identified by the level or move that opens it, and keeps its surrogate key as long as that stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trovemart.functions.calendar import timestamp_ntz_literal
from trovemart.operators.differences import diff_by_key, with_surrogate_keys
from trovemart.operators.sizes import broadcast_if_small, materialize_lookup
from trovemart.sources.operational import Sources
from trovemart.sources.store import Store
from trovemart.warehouse.tables import (
    ADDRESSES_SEEN,
    FACTS_OUTDATED,
    USER_DIM,
    VERSIONS_TOUCH,
)
from trovemart.warehouse.users import (
    minus_one_millisecond,
    level_order,
    build_level_versions,
    load_user_dimension,
    get_user_addresses,
    build_user_profiles,
)

_PROFILE_COLUMNS = ("first_name", "last_name", "is_dedicator")


def address_struct() -> Column:
    """Return city and country as a struct for null-safe comparison."""
    return F.struct("city", "country")


def build_address_observations(store: Store, moves: DataFrame) -> DataFrame:
    """Build ``ADDRESSES_SEEN`` rows for the moves whose address differs from the user's active version.

    ``moves`` has the columns ``user_id, seen_at, city, country``. A user's first move also records their previous
    address, with a null ``seen_at``.
    """
    active_addresses = (
        store.read(USER_DIM)
        .filter("is_active")
        .select("user_id", address_struct().alias("left"))
    )
    previously_moved = (
        store.read(ADDRESSES_SEEN)
        .select("user_id", F.lit(True).alias("moved_before"))
        .distinct()
    )
    changed = (
        moves.join(active_addresses, "user_id")
        .filter(address_struct() != F.col("left"))
        .join(previously_moved, "user_id", "left")
    )
    unpivot_expr = "stack(2, seen_at, city, country, NULL, left.city, left.country) AS (seen_at, city, country)"
    observations = changed.selectExpr(
        "user_id", "moved_before", unpivot_expr, f"{store.version} AS noted"
    )
    return observations.filter("seen_at IS NOT NULL OR moved_before IS NULL")


def detect_address_changes(sources: Sources, store: Store, as_of: str) -> DataFrame:
    """Return address observations, timestamped ``as_of``, for stored users whose source address has changed."""
    return build_address_observations(
        store,
        get_user_addresses(sources).withColumn("seen_at", timestamp_ntz_literal(as_of)),
    )


def diff_user_versions(
    sources: Sources,
    store: Store,
    users: DataFrame,
    observations: DataFrame,
    restate: bool = False,
) -> DataFrame:
    """Diff the rebuilt versions of ``users`` against the stored ones, adding surrogate keys and ``load_no``.

    The sources must contain the first finds of exactly those users. A user with no address ``observations`` keeps the
    stored address or, with ``restate``, gets the current address in every version.
    """
    stored = materialize_lookup(
        store.read(USER_DIM).join(broadcast_if_small(users), "user_id", "left_semi")
    )
    rebuilt = _build_version_chains(
        sources, stored, observations, store.note(VERSIONS_TOUCH, False), restate
    )
    # Restating never retracts a find, so a user without finds is just absent from these logs and is left unchanged.
    stored = (
        stored.join(rebuilt.select("user_id"), "user_id", "left_semi")
        if restate
        else stored
    )
    changes = diff_by_key(
        _add_version_identity(stored, "user_key"),
        _add_version_identity(rebuilt),
        ("user_id", "opened_by", "twin"),
    )
    last_key = store.highest(USER_DIM, "user_key")
    last_load = store.highest(USER_DIM, "load_no")
    key_order = ["user_id", "new.valid_from", level_order("new.experience_level")]
    keyed = with_surrogate_keys(
        changes.repartition("user_id"), "user_key", last_key, key_order
    )
    return keyed.withColumn("load_no", F.coalesce("old.load_no", F.lit(last_load + 1)))


def restate_user_dimension(sources: Sources, store: Store) -> None:
    """Restate the source users as in an initial load, preserving surrogate keys and versions opened by moves."""
    if not store.has(USER_DIM):
        return load_user_dimension(sources, store)
    users = sources.user_table.selectExpr("id AS user_id")
    changes = diff_user_versions(
        sources, store, users, store.read(ADDRESSES_SEEN), restate=True
    )
    store.commit(USER_DIM.apply(changes), notes={FACTS_OUTDATED: True})


def _build_version_chains(
    sources: Sources,
    stored: DataFrame,
    observations: DataFrame,
    contiguous: bool,
    restate: bool,
) -> DataFrame:
    """Build one version per level reached, plus one per move after the first find, at the level then in effect."""
    state = F.struct(*_PROFILE_COLUMNS, address_struct().alias("address"))
    stored_states = stored.groupBy("user_id").agg(
        F.min_by(state, F.struct("valid_from", "user_key")).alias("first"),
        F.max_by(state, "is_active").alias("active"),
    )
    current_states = build_user_profiles(sources).select(
        "user_id", state.alias("present")
    )

    moves = observations.select(
        "user_id",
        F.col("seen_at").alias("valid_from"),
        "noted",
        address_struct().alias("address"),
    )
    events = build_level_versions(sources.treasure_log).unionByName(
        moves, allowMissingColumns=True
    )
    running_window = Window.partitionBy("user_id").orderBy("valid_from")
    latest_address = F.max_by(
        "address", F.when(F.col("noted").isNotNull(), F.struct("valid_from", "noted"))
    ).over(running_window)
    level = F.coalesce(
        "experience_level",
        F.max_by("experience_level", level_order()).over(running_window),
    )
    filled_events = events.select(
        "user_id",
        "valid_from",
        level.alias("experience_level"),
        latest_address.alias("last_seen"),
    )
    version_starts = filled_events.filter("experience_level IS NOT NULL").distinct()
    enriched = version_starts.join(current_states, "user_id", "left").join(
        stored_states, "user_id", "left"
    )
    versions = enriched.filter(
        F.col("present").isNotNull() | F.col("first").isNotNull()
    )

    next_start = F.lead("valid_from").over(
        Window.partitionBy("user_id").orderBy("valid_from", level_order())
    )
    retained_state = F.when(next_start.isNull(), F.col("active")).otherwise(
        F.col("first")
    )
    fallback_state = (
        F.coalesce("present", retained_state)
        if restate
        else F.coalesce(retained_state, "present")
    )
    address = F.coalesce("last_seen", fallback_state["address"])
    profile = F.coalesce("present", "active")
    return versions.select(
        "user_id",
        *(profile[name].alias(name) for name in _PROFILE_COLUMNS),
        *(address[name].alias(name) for name in ("city", "country")),
        "experience_level",
        "valid_from",
        (next_start if contiguous else minus_one_millisecond(next_start)).alias(
            "end_date"
        ),
        next_start.isNull().alias("is_active"),
    )


def _add_version_identity(versions: DataFrame, *tie_breakers: str) -> DataFrame:
    """Add ``opened_by`` (the level or move timestamp) and ``twin`` (a row number distinguishing replayed versions)."""
    order = ["valid_from", *tie_breakers]
    is_level_start = (
        F.row_number().over(
            Window.partitionBy("user_id", "experience_level").orderBy(*order)
        )
        == 1
    )
    opened_by = F.when(is_level_start, F.col("experience_level")).otherwise(
        F.col("valid_from").cast("string")
    )
    duplicate_rank = F.row_number().over(
        Window.partitionBy("user_id", "opened_by").orderBy(*order)
    )
    return (
        versions.repartition("user_id")
        .withColumn("opened_by", opened_by)
        .withColumn("twin", duplicate_rank)
    )
