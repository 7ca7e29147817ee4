"""Build the user dimension, with one version for each experience level that a hunter has reached."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trovemart.functions.classes import LEVELS, experience_level, min_finds_for_level
from trovemart.operators.keys import assign_keys
from trovemart.operators.ordered import OrderedGroups
from trovemart.operators.sizes import broadcast_if_small, materialize_lookup
from trovemart.operators.skew import has_few_duplicates, lookup_join
from trovemart.sources.operational import Sources
from trovemart.sources.store import Store
from trovemart.warehouse.logs import get_qualifying_finds
from trovemart.warehouse.tables import FACTS_OUTDATED, USER_DIM


def minus_one_millisecond(timestamp: Column) -> Column:
    """Subtract one millisecond, giving the end time of a version whose successor starts at ``timestamp``."""
    return timestamp - F.expr("INTERVAL 1 MILLISECOND")


def level_order(column: str = "experience_level") -> Column:
    """Return a sort key that increases with experience level."""
    return min_finds_for_level(F.col(column))


def compute_running_find_counts(logs: DataFrame) -> DataFrame:
    """Return each find with the hunter's running count, ``total_found``, and the resulting experience level."""
    finds = OrderedGroups.of(
        get_qualifying_finds(logs).distinct(),
        ["hunter_id"],
        ["log_time", "log_id"],
        census=logs,
    )
    numbered = (
        finds.with_number("total_found")
        .rows()
        .select("log_id", "hunter_id", "log_time", "total_found")
    )
    return numbered.withColumn(
        "experience_level", experience_level(F.col("total_found"))
    )


def get_first_finds(
    logs: DataFrame, limit: int = max(LEVELS.values()), columns: Sequence[str] = ()
) -> DataFrame:
    """Return each hunter's first finds, ranked in ``total_found``, by default up to the highest level's threshold.

    Spark applies the limit in each task before the shuffle, so few rows are shuffled even for very active hunters.
    """
    finds = (
        get_qualifying_finds(logs, *columns)
        if has_few_duplicates(logs)
        else get_qualifying_finds(logs, *columns).distinct()
    )
    rank = F.dense_rank().over(
        Window.partitionBy("hunter_id").orderBy("log_time", "log_id")
    )
    return (
        finds.withColumn("total_found", rank)
        .filter(f"total_found <= {limit}")
        .distinct()
    )


def get_milestone_finds(logs: DataFrame) -> DataFrame:
    """Return the finds at which a hunter reaches a new level, ranked in ``total_found``."""
    return get_first_finds(logs).filter(F.col("total_found").isin(*LEVELS.values()))


def build_level_versions(logs: DataFrame) -> DataFrame:
    """Return ``user_id, experience_level, valid_from, end_date, is_active`` for each level a hunter reached."""
    next_start = F.lead("log_time").over(
        Window.partitionBy("hunter_id").orderBy("log_time", "log_id")
    )
    return (
        get_milestone_finds(logs)
        .select(
            F.col("hunter_id").alias("user_id"),
            experience_level(F.col("total_found")).alias("experience_level"),
            F.col("log_time").alias("valid_from"),
            minus_one_millisecond(next_start).alias("end_date"),
        )
        .withColumn("is_active", F.col("end_date").isNull())
    )


def get_city_addresses(sources: Sources, how: str = "inner") -> DataFrame:
    """Return ``city_id`` with ``city`` and ``country`` names. A ``left`` join keeps cities with no matching country."""
    cities = sources.city.selectExpr("city_id", "city_name AS city", "country_code")
    countries = sources.country.selectExpr("code AS country_code", "name AS country")
    return lookup_join(cities, countries, "country_code", how).drop("country_code")


def get_user_addresses(sources: Sources) -> DataFrame:
    """Return ``user_id, first_name, last_name, city, country`` for users with a matching city and country."""
    users = sources.user_table.selectExpr(
        "id AS user_id", "first_name", "last_name", "city_city_id AS city_id"
    )
    return lookup_join(users, get_city_addresses(sources), "city_id").drop("city_id")


def count_owned_treasures(treasures: DataFrame) -> DataFrame:
    """Count treasures per owner, returning ``user_id, owned``."""
    return treasures.groupBy(F.col("owner_id").alias("user_id")).agg(
        F.count("*").alias("owned")
    )


def build_user_profiles(sources: Sources) -> DataFrame:
    """Return user addresses with an ``is_dedicator`` flag for users who own a treasure."""
    profiles = get_user_addresses(sources).join(
        count_owned_treasures(sources.treasure), "user_id", "left"
    )
    return profiles.withColumn("is_dedicator", F.col("owned").isNotNull()).drop("owned")


def build_user_versions(sources: Sources, levels: DataFrame | None = None) -> DataFrame:
    """Build the dimension without surrogate keys. Every version has the user's current name and address.

    Pass ``levels`` to reuse an existing :func:`build_level_versions` result for the source logs.
    """
    levels = build_level_versions(sources.treasure_log) if levels is None else levels
    return broadcast_if_small(build_user_profiles(sources)).join(levels, "user_id")


def filter_by_hunters(sources: Sources, hunters: DataFrame) -> Sources:
    """Return the sources with logs filtered to ``hunters``, which must hold distinct ``hunter_id`` values."""
    return sources.replacing(
        treasure_log=lookup_join(
            sources.treasure_log, hunters, "hunter_id", "left_semi"
        )
    )


def is_named(first_name: str, last_name: str) -> Column:
    """Return a predicate for an exact match on first and last name."""
    return (F.col("first_name") == first_name) & (F.col("last_name") == last_name)


def filter_by_user_name(sources: Sources, first_name: str, last_name: str) -> Sources:
    """Return the sources filtered to users with exactly this name and their logs."""
    users = materialize_lookup(
        sources.user_table.filter(is_named(first_name, last_name))
    )
    return filter_by_hunters(sources, users.selectExpr("id AS hunter_id")).replacing(
        user_table=users
    )


def assign_keys_and_load_no(
    store: Store, versions: DataFrame, order: Column | None = None
) -> DataFrame:
    """Assign the next ``load_no`` and surrogate keys, which increase per user by ``order`` (default: level)."""
    sort_columns = ["user_id", level_order() if order is None else order]
    max_key = store.highest(USER_DIM, "user_key")
    keyed = assign_keys(
        versions.repartition("user_id"), "user_key", max_key, order=sort_columns
    )
    return keyed.withColumn("load_no", F.lit(store.highest(USER_DIM, "load_no") + 1))


def load_user_dimension(
    sources: Sources, store: Store, levels: DataFrame | None = None
) -> None:
    """Run the initial load of the user dimension. Do nothing if it already exists."""
    if not store.has(USER_DIM):
        versions = assign_keys_and_load_no(store, build_user_versions(sources, levels))
        store.commit(USER_DIM.append(versions), notes={FACTS_OUTDATED: True})
