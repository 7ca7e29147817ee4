"""Reports that depend on the user dimension, computed from tables bucketed by user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.functions.classes import is_find
from trovemart.operators.skew import has_few_duplicates
from trovemart.sources.catalog import Catalog
from trovemart.warehouse.by_user import BUCKET_KEY, JOINED, join_user_version_as_of


def finds_by_home(catalog: Catalog) -> DataFrame:
    """Return find counts and mean search time in seconds by home ``country``, dedicator status and level."""
    grouped = catalog.read(JOINED).groupBy(
        "country", "is_dedicator", "experience_level"
    )
    return grouped.agg(
        F.count("*").alias("finds"),
        F.avg(F.col("search_time").cast("double")).alias("avg_search_time"),
    )


def find_rate_by_experience(catalog: Catalog, logs: DataFrame) -> DataFrame:
    """Return log count, find count and find rate by level at session start, excluding sessions before any level."""
    visits = logs.selectExpr(
        "id AS log_id", "hunter_id AS user_id", "session_start", "log_type"
    )
    joined = join_user_version_as_of(
        catalog,
        visits if has_few_duplicates(logs) else visits.distinct(),
        "session_start",
    )
    # The join already co-locates duplicate logs, so deduplicating needs no extra shuffle.
    deduped = joined.select(
        *BUCKET_KEY, "log_id", "log_type", "experience_level"
    ).distinct()
    counts = deduped.groupBy("experience_level").agg(
        F.count("*").alias("logs"), F.count_if(is_find()).alias("finds")
    )
    return counts.withColumn("find_rate", F.col("finds") / F.col("logs"))
