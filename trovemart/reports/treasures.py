"""Reports for treasure owners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.functions.classes import is_find
from trovemart.operators.sizes import materialize_lookup
from trovemart.operators.skew import distinct_lookup_join
from trovemart.sources.operational import Sources
from trovemart.warehouse.logs import (
    deduplicate_logs,
    filter_found_logs,
    get_logs_with_treasure,
    filter_timestamped_logs,
)
from trovemart.warehouse.users import count_owned_treasures


def owner_summary(sources: Sources) -> DataFrame:
    """Summarize other users' visits and finds for each treasure owner."""
    columns = ("owner_id", "hunter_id", "treasure_id", "log_type", "log_time")
    non_owner_logs = get_logs_with_treasure(
        sources.treasure_log, sources, *columns
    ).filter("hunter_id != owner_id")
    activity = non_owner_logs.groupBy("owner_id").agg(
        F.count("*").alias("visits"),
        F.count_if(is_find()).alias("finds"),
        F.count_distinct(F.when(is_find(), F.col("hunter_id"))).alias("finders"),
        F.count_distinct(F.when(is_find(), F.col("treasure_id"))).alias("found"),
        F.max(F.when(is_find(), F.col("log_time"))).alias("last_found"),
    )
    users = sources.user_table.selectExpr("id AS user_id")
    owners = (
        count_owned_treasures(sources.treasure)
        .join(users, "user_id", "left_semi")
        .toDF("owner_id", "owned")
    )
    summary = (
        owners.join(activity, "owner_id", "left")
        .fillna(0)
        .withColumn("never_found", F.expr("owned - found"))
    )
    return summary.select(
        "owner_id", "owned", "visits", "finds", "finders", "never_found", "last_found"
    )


def possibly_missing(sources: Sources, min_hunters: int = 3) -> DataFrame:
    """Return treasures that at least ``min_hunters`` hunters visited unsuccessfully since the last find, if any."""
    logs = filter_timestamped_logs(sources.treasure_log)
    last_finds = materialize_lookup(
        filter_found_logs(logs)
        .groupBy("treasure_id")
        .agg(F.max("log_time").alias("last_found"))
    )
    columns = ("id", "treasure_id", "hunter_id", "log_time", "last_found")
    candidates = (
        distinct_lookup_join(
            logs.filter(~is_find()), last_finds, "treasure_id", columns, "left"
        )
        .filter("last_found IS NULL OR log_time > last_found")
        .groupBy("treasure_id", "last_found")
        .agg(
            F.count("*").alias("vain_visits"),
            F.count_distinct("hunter_id").alias("hunters"),
            F.max("log_time").alias("last_visit"),
        )
        .filter(F.col("hunters") >= min_hunters)
    )
    return sources.treasure.selectExpr("id AS treasure_id", "owner_id").join(
        candidates, "treasure_id"
    )


def most_found_treasures(logs: DataFrame, top_n: int) -> DataFrame:
    """Return ``treasure_id, finds`` for the ``top_n`` most found treasures, breaking ties by lowest ID."""
    finds = deduplicate_logs(filter_found_logs(logs), "treasure_id").dropna()
    find_counts = finds.groupBy("treasure_id").agg(F.count("*").alias("finds"))
    return find_counts.orderBy(F.desc("finds"), "treasure_id").limit(top_n)
