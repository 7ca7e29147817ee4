"""Validate address changes (moves) and apply them to users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trovemart.operators.frames import update_where
from trovemart.operators.ordered import build_scd2_versions
from trovemart.operators.skew import lookup_join
from trovemart.sources.operational import Sources
from trovemart.sources.store import Store
from trovemart.warehouse.source_users import build_user_table_changes
from trovemart.warehouse.tables import MOVE_REJECTS, USER_TABLE


def validate_moves(sources: Sources) -> DataFrame:
    """Return the distinct moves with a reject ``reason``, which is null if both the user and the city exist."""
    moves = sources.user_move
    users = sources.user_table.selectExpr("id AS user_id", "true AS known_user")
    cities = sources.city.selectExpr("city_id AS city_city_id", "true AS known_city")
    joined = lookup_join(moves.distinct(), users, "user_id", "left", census=moves)
    joined = lookup_join(joined, cities, "city_city_id", "left", census=moves)
    reason = (
        F.when(F.col("known_user").isNull(), "unknown_user")
        .when(F.col("city_city_id").isNull(), "no_city")
        .when(F.col("known_city").isNull(), "unknown_city")
    )
    return joined.select(*moves.columns, reason.alias("reason"))


def get_valid_moves(sources: Sources) -> DataFrame:
    """Return the moves that reference an existing user and city."""
    return validate_moves(sources).filter(F.col("reason").isNull()).drop("reason")


def deduplicate_moves(moves: DataFrame) -> DataFrame:
    """Return ``user_id, moved_at, city_id``, keeping the move with the highest ``move_id`` per user and timestamp."""
    return moves.groupBy("user_id", "moved_at").agg(
        F.max_by("city_city_id", "move_id").alias("city_id")
    )


def get_latest_moves(sources: Sources) -> DataFrame:
    """Return the user ``id`` and destination city (``moved_to``) of each user's latest valid move."""
    latest_city = F.max_by("city_city_id", F.struct("moved_at", "move_id")).alias(
        "moved_to"
    )
    return (
        get_valid_moves(sources).groupBy(F.col("user_id").alias("id")).agg(latest_city)
    )


def with_latest_addresses(sources: Sources) -> Sources:
    """Return the sources with each user's city updated from their latest valid move."""
    users = sources.user_table.join(get_latest_moves(sources), "id", "left")
    updated_users = update_where(
        users, F.col("moved_to").isNotNull(), {"city_city_id": F.col("moved_to")}
    )
    return sources.replacing(user_table=updated_users.drop("moved_to"))


def resolve_current_users(sources: Sources, store: Store) -> Sources:
    """Return the sources with the latest addresses, updating and using the stored user table if it exists."""
    return (
        apply_moves(sources, store)
        if store.has(USER_TABLE)
        else with_latest_addresses(sources)
    )


def build_address_versions(moves: DataFrame, users: DataFrame) -> DataFrame:
    """Build one SCD Type 2 version for each valid move that changes the user's city."""
    move_events = deduplicate_moves(moves).withColumnRenamed("moved_at", "valid_from")
    initial_addresses = users.selectExpr(
        "id AS user_id", "city_city_id AS city_id"
    ).join(move_events.select("user_id").distinct(), "user_id", "left_semi")
    # The initial address has a null valid_from, so it sorts first and suppresses a first move to the same city.
    states = move_events.unionByName(initial_addresses, allowMissingColumns=True)
    versions = build_scd2_versions(states, "user_id", ["city_id"], census=moves)
    return versions.filter(F.col("valid_from").isNotNull()).select(
        "user_id",
        "valid_from",
        "end_date",
        "city_id",
        F.col("end_date").isNull().alias("is_active"),
    )


def apply_moves(sources: Sources, store: Store) -> Sources:
    """Sync the stored user table with the source users and their moves, and return sources that read from it.

    Invalid moves are quarantined.
    """
    rejects = MOVE_REJECTS.replace(
        validate_moves(sources).filter(F.col("reason").isNotNull())
    )
    store.commit(
        *build_user_table_changes(sources, store, get_latest_moves(sources)), rejects
    )
    return sources.replacing(user_table=store.read(USER_TABLE))


def move_users(
    sources: Sources, store: Store, user_filter: Column, city_filter: Column
) -> None:
    """Assign the matching stored users to the matching city with the lowest id. If no city matches, none are moved."""
    city_id = sources.city.filter(city_filter).agg(F.min("city_id")).scalar()
    store.commit(*build_user_table_changes(sources, store))
    updated_users = (
        store.read(USER_TABLE).filter(user_filter).withColumn("city_city_id", city_id)
    )
    store.commit(USER_TABLE.upsert(updated_users.filter("city_city_id IS NOT NULL")))
