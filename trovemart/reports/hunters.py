"""Hunter reports: find rates, travel distances, leaderboards and retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trovemart.functions.calendar import month_start
from trovemart.functions.classes import LEVELS, is_find
from trovemart.functions.geo import great_circle_km, is_valid_position
from trovemart.operators.frames import top_n_per_group
from trovemart.operators.ordered import as_of_join
from trovemart.operators.sizes import broadcast_if_small, materialize_lookup
from trovemart.operators.skew import lookup_join
from trovemart.sources.operational import Sources
from trovemart.sources.scratch import materialize
from trovemart.warehouse.logs import (
    get_qualifying_finds,
    filter_found_logs,
    get_logs_with_treasure,
    filter_timestamped_logs,
    join_treasures,
)
from trovemart.warehouse.moves import deduplicate_moves, get_valid_moves
from trovemart.warehouse.users import get_milestone_finds


def find_rates(logs: DataFrame, group_col: str) -> DataFrame:
    """Return ``logs``, ``finds`` and ``find_rate`` per group. Expects deduplicated logs."""
    counts = logs.groupBy(group_col).agg(
        F.count("*").alias("logs"), F.count_if(is_find()).alias("finds")
    )
    return counts.withColumn("find_rate", F.col("finds") / F.col("logs"))


def treasure_countries(sources: Sources, existing_only: bool = True) -> DataFrame:
    """Return ``treasure_id, country_code`` for treasures in an existing city and, by default, an existing country."""
    cities = sources.city.selectExpr("city_id AS city_city_id", "country_code").dropna()
    if existing_only:
        cities = lookup_join(
            cities,
            sources.country.selectExpr("code AS country_code"),
            "country_code",
            "left_semi",
        )
    treasures = sources.treasure.selectExpr("id AS treasure_id", "city_city_id")
    return lookup_join(treasures, cities, "city_city_id").drop("city_city_id")


def home_and_away_rates(sources: Sources) -> DataFrame:
    """Return find rates for treasures inside and outside the hunter's registered city."""
    logs_with_home = _join_hunters(
        sources.treasure_log, _registered_homes(sources), sources
    )
    flagged_logs = get_logs_with_treasure(
        logs_with_home, sources, "log_type", "city_id = registered_id AS is_home"
    )
    return find_rates(flagged_logs.filter("is_home IS NOT NULL"), "is_home")


def routes_to_finds(sources: Sources) -> DataFrame:
    """Count ``finds`` by ``experience_level``, hunter's ``home_id`` as of the find, and treasure's ``city_id``."""
    logs = sources.treasure_log
    moves = materialize(
        deduplicate_moves(get_valid_moves(sources)).toDF(
            "hunter_id", "moved_at", "moved_to"
        )
    )
    finds = as_of_join(
        get_qualifying_finds(logs, "treasure_id"),
        moves,
        "hunter_id",
        "log_time",
        "moved_at",
        census=logs,
    )
    # Derive the level by counting promotions (at most three per hunter) up to each find, to avoid ranking all finds.
    promotions = (
        get_milestone_finds(logs)
        .groupBy("hunter_id")
        .agg(F.expr("collect_list((log_time, log_id)) AS promotions"))
    )
    hunters = materialize_lookup(
        promotions.join(broadcast_if_small(_registered_homes(sources)), "hunter_id")
    )
    promotion_count = F.expr(
        "size(filter(promotions, promotion -> promotion <= (log_time, log_id)))"
    )
    level = F.get(F.lit(list(LEVELS)), promotion_count).alias("experience_level")
    enriched_finds = join_treasures(_join_hunters(finds, hunters, sources), sources)
    home_id = F.coalesce("moved_to", "registered_id").alias("home_id")
    return enriched_finds.groupBy(level, home_id, "city_id").agg(
        F.count("*").alias("finds")
    )


def travel_distances(sources: Sources, threshold_km: float = 100) -> DataFrame:
    """Summarize, per level, the distance between each find and the hunter's home city at the time."""
    routes = materialize(routes_to_finds(sources))
    cities = sources.city.filter(
        is_valid_position(F.col("latitude"), F.col("longitude"))
    )
    homes = cities.selectExpr(
        "city_id AS home_id", "latitude AS home_lat", "longitude AS home_lon"
    )
    routes_with_coords = lookup_join(
        routes, cities.select("city_id", "latitude", "longitude"), "city_id"
    )
    routes_with_coords = lookup_join(
        routes_with_coords, homes, "home_id", census=routes
    )
    distance_km = great_circle_km(
        *map(F.col, ("home_lat", "home_lon", "latitude", "longitude"))
    )
    return (
        routes_with_coords.withColumn("km", distance_km)
        .groupBy("experience_level")
        .agg(
            F.sum("finds").alias("finds"),
            F.expr("sum(km * finds) / sum(finds)").alias("avg_km"),
            F.sum(
                F.when(F.col("km") > threshold_km, F.col("finds")).otherwise(0)
            ).alias("far_finds"),
        )
    )


def leaderboard(sources: Sources, top_n: int = 10) -> DataFrame:
    """Return the top hunters by distinct treasures found, per treasure country and year."""
    logs = sources.treasure_log
    finds = filter_found_logs(filter_timestamped_logs(logs)).select(
        "hunter_id", "treasure_id", F.year("log_time").alias("year")
    )
    scores = (
        lookup_join(
            finds.distinct(), treasure_countries(sources), "treasure_id", census=logs
        )
        .groupBy("country_code", "year", "hunter_id")
        .agg(F.count("*").alias("treasures_found"))
        .join(
            sources.user_table.selectExpr("id AS hunter_id"), "hunter_id", "left_semi"
        )
    )
    ranked = top_n_per_group(
        scores,
        ["country_code", "year"],
        [F.desc("treasures_found"), "hunter_id"],
        top_n,
        "position",
    )
    return ranked.select(
        "country_code", "year", "position", "hunter_id", "treasures_found"
    )


def cohort_retention(logs: DataFrame) -> DataFrame:
    """Group hunters into cohorts by month of first find, and return the share with a find in each month since."""
    months = (
        filter_found_logs(logs)
        .select("hunter_id", month_start(F.col("log_time")).alias("month"))
        .dropna()
        .distinct()
    )
    # In both windows, each partition has at most one row per calendar month.
    members = months.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("hunter_id"))
    )
    months_since = F.months_between("month", "cohort").cast("int").alias("months_since")
    active_counts = members.groupBy("cohort", months_since).agg(
        F.count("*").alias("active_hunters")
    )
    with_size = active_counts.withColumn(
        "cohort_size", F.max("active_hunters").over(Window.partitionBy("cohort"))
    )
    return with_size.withColumn(
        "retention", F.col("active_hunters") / F.col("cohort_size")
    )


def level_population(
    history: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Count users per country and level at the start of each month from ``first_month`` to ``last_month``."""

    def last_snapshot_before(timestamp_col: str) -> Column:
        return month_start(F.col(timestamp_col) - F.expr("INTERVAL 1 MICROSECOND"))

    first_snapshot = F.greatest(
        F.add_months(last_snapshot_before("valid_from"), 1),
        month_start(F.lit(first_month)),
    )
    last_snapshot = F.least(
        last_snapshot_before("end_date"), month_start(F.lit(last_month))
    )
    # Pre-aggregate versions with the same snapshot range before exploding to one row per snapshot.
    range_counts = (
        history.fillna({"country": "Unknown"})
        .groupBy(
            "country",
            "experience_level",
            first_snapshot.alias("first"),
            last_snapshot.alias("last"),
        )
        .count()
        .filter("first <= last")
    )
    snapshots = range_counts.withColumn(
        "snapshot_date", F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)"))
    )
    return snapshots.groupBy("snapshot_date", "country", "experience_level").agg(
        F.sum("count").alias("users")
    )


def _registered_homes(sources: Sources) -> DataFrame:
    return sources.user_table.selectExpr(
        "id AS hunter_id", "city_city_id AS registered_id"
    )


def _join_hunters(logs: DataFrame, hunters: DataFrame, sources: Sources) -> DataFrame:
    return lookup_join(logs, hunters, "hunter_id", census=sources.treasure_log)
