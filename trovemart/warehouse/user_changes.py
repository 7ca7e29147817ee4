"""Three strategies for updating a stored user dimension after new finds and address changes.

* :func:`merge_user_dimension` adds versions after the stored ones, so history never overlaps (SCD Type 2).
* :func:`replay_user_dimension` re-adds a relocated user's levels at the new address with their original start times.
* :func:`overwrite_addresses` updates the active versions in place and keeps no history (SCD Type 1).

Each writes only changed rows, preserves existing surrogate keys, and publishes in a single commit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trovemart.functions.calendar import timestamp_ntz_literal
from trovemart.functions.classes import min_finds_for_level
from trovemart.operators.frames import update_where
from trovemart.sources.operational import Sources
from trovemart.sources.store import Store
from trovemart.warehouse.chains import build_address_observations
from trovemart.warehouse.tables import (
    ADDRESSES_SEEN,
    FACTS_OUTDATED,
    RECEIVED_THROUGH,
    USER_DIM,
    VERSIONS_TOUCH,
)
from trovemart.warehouse.users import (
    assign_keys_and_load_no,
    minus_one_millisecond,
    level_order,
    get_user_addresses,
    build_user_versions,
)

ADDRESS_COLUMNS = ("city", "country")
# A replayed version already exists if a stored version has equal, non-null values in all of these columns.
VERSION_IDENTITY_COLUMNS = (
    "user_id",
    "first_name",
    "last_name",
    *ADDRESS_COLUMNS,
    "experience_level",
    "is_dedicator",
)


def get_current_versions(user_dim: DataFrame) -> DataFrame:
    """Return each user's active version."""
    return user_dim.filter("is_active")


def build_replayed_versions(user_dim: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the candidates that a replay inserts, each ending just before the user's next inserted version.

    Existing versions are skipped. Each insert becomes the active version, so only the lowest remaining level
    is compared with the stored active version; it is skipped if its level and address are unchanged.
    """
    level_window = Window.partitionBy("user_id").orderBy(level_order())
    state = F.struct("experience_level", *ADDRESS_COLUMNS)
    active = get_current_versions(user_dim).select(
        "user_id", state.alias("active_state")
    )
    unmatched = candidates.join(
        user_dim, list(VERSION_IDENTITY_COLUMNS), "left_anti"
    ).join(active, "user_id", "left")
    is_unchanged = (F.row_number().over(level_window) == 1) & state.eqNullSafe(
        F.col("active_state")
    )
    inserts = (
        unmatched.withColumn("skipped", is_unchanged)
        .filter("NOT skipped")
        .select(*candidates.columns)
    )
    return _with_end_date(
        inserts, minus_one_millisecond(F.lead("valid_from").over(level_window))
    )


def replay_user_dimension(
    sources: Sources, store: Store, levels: DataFrame | None = None
) -> None:
    """Rerun the user load against the stored dimension. A relocated user's old and new versions will overlap.

    The next warehouse refresh resolves the overlap, dating the move just after the logs loaded so far.
    """
    user_dim = store.read(USER_DIM)
    inserts = assign_keys_and_load_no(
        store, build_replayed_versions(user_dim, build_user_versions(sources, levels))
    )
    next_starts = inserts.groupBy("user_id").agg(
        F.min("valid_from").alias("next_start")
    )
    expired = _with_end_date(
        get_current_versions(user_dim).join(next_starts, "user_id"),
        minus_one_millisecond(F.col("next_start")),
    )
    seen_at = F.greatest(
        "valid_from", timestamp_ntz_literal(store.note(RECEIVED_THROUGH))
    ) + F.expr("INTERVAL 1 SECOND")
    address_change = ADDRESSES_SEEN.append(
        build_address_observations(
            store, get_current_versions(inserts).withColumn("seen_at", seen_at)
        )
    )
    store.commit(
        USER_DIM.upsert(inserts.unionByName(expired.drop("next_start"))),
        address_change,
        notes={FACTS_OUTDATED: True},
    )


def build_versions_to_merge(
    user_dim: DataFrame, candidates: DataFrame, as_of: str
) -> DataFrame:
    """Return the versions that a merge inserts, ordered per user by ``step``.

    Levels above the highest stored level come first, at the stored address, followed by one version effective
    from ``as_of`` if the address changed. No version starts before its predecessor.
    """
    stored_state = user_dim.groupBy("user_id").agg(
        F.max_by(F.struct("valid_from", *ADDRESS_COLUMNS), "is_active").alias("active"),
        F.max_by("experience_level", level_order()).alias("top_level"),
    )
    joined = candidates.join(stored_state, "user_id", "left")
    is_stored = F.col("active").isNotNull()
    stored_level = min_finds_for_level(F.col("top_level"))
    stored_address = {
        name: F.col("active")[name].alias(name) for name in ADDRESS_COLUMNS
    }
    is_new_level = ~is_stored | (level_order() > stored_level)
    is_new_address = (
        is_stored
        & F.col("is_active")
        & ~F.struct(*ADDRESS_COLUMNS).eqNullSafe(F.struct(*stored_address.values()))
    )

    # The active candidate can produce two versions: a level change followed by an address change.
    move_flags = F.array_compact(
        F.array(F.when(is_new_level, False), F.when(is_new_address, True))
    )
    inserts = joined.withColumn("is_move", F.explode(move_flags))
    is_move = F.col("is_move")
    inserts = update_where(inserts, is_stored & ~is_move, stored_address)
    inserts = update_where(
        inserts, is_move, {"valid_from": timestamp_ntz_literal(as_of)}
    )
    inserts = update_where(
        inserts, is_move & ~is_new_level, {"experience_level": F.col("top_level")}
    )

    window = Window.partitionBy("user_id").orderBy("is_move", level_order())
    valid_from = F.greatest(F.max("valid_from").over(window), "active.valid_from")
    inserts = inserts.withColumns(
        {"valid_from": valid_from, "step": F.row_number().over(window)}
    )
    return inserts.select(*candidates.columns, "step")


def merge_user_dimension(sources: Sources, store: Store, as_of: str) -> None:
    """Merge new levels, and new addresses effective from ``as_of``. Each version ends exactly when the next starts."""
    user_dim = store.read(USER_DIM)
    inserts = assign_keys_and_load_no(
        store,
        build_versions_to_merge(user_dim, build_user_versions(sources), as_of),
        F.col("step"),
    )
    versions = inserts.unionByName(user_dim, allowMissingColumns=True)
    next_start = F.lead("valid_from").over(_version_window())
    changed = versions.withColumn("next_start", next_start).filter(
        "step IS NOT NULL OR end_date IS DISTINCT FROM next_start"
    )
    address_change = ADDRESSES_SEEN.append(
        build_address_observations(
            store,
            get_current_versions(inserts).withColumn("seen_at", F.col("valid_from")),
        )
    )
    notes = {FACTS_OUTDATED: True, VERSIONS_TOUCH: True}
    store.commit(
        USER_DIM.upsert(_with_end_date(changed, F.col("next_start"))),
        address_change,
        notes=notes,
    )


def overwrite_addresses(sources: Sources, store: Store) -> None:
    """Overwrite the city and country of each user's active version with the current source values."""
    current_addresses = get_user_addresses(sources).select(
        "user_id", F.struct(*ADDRESS_COLUMNS).alias("present")
    )
    active = get_current_versions(store.read(USER_DIM)).join(
        current_addresses, "user_id"
    )
    outdated = active.filter(~F.struct(*ADDRESS_COLUMNS).eqNullSafe(F.col("present")))
    store.commit(
        USER_DIM.upsert(
            outdated.withColumns(
                {name: F.col("present")[name] for name in ADDRESS_COLUMNS}
            )
        )
    )


def with_version_numbers(user_dim: DataFrame) -> DataFrame:
    """Add ``version_no``, which numbers each user's versions from 1."""
    return user_dim.withColumn("version_no", F.row_number().over(_version_window()))


def _version_window() -> WindowSpec:
    return Window.partitionBy("user_id").orderBy(
        "valid_from", level_order(), "user_key"
    )


def _with_end_date(versions: DataFrame, end_date: Column) -> DataFrame:
    return versions.withColumn("end_date", end_date).withColumn(
        "is_active", F.col("end_date").isNull()
    )
