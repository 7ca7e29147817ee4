"""Approximate reports built on small, mergeable sketches, which avoid shuffling every hunter or value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.functions.calendar import month_start
from trovemart.operators.skew import lookup_join
from trovemart.reports.hunters import treasure_countries
from trovemart.sources.operational import Sources
from trovemart.sources.scratch import materialize
from trovemart.sources.store import Table
from trovemart.warehouse.star import Star

# Sketches keep 2**14 entries, for a standard error of 0.8%: 16 KB for HyperLogLog and 128 KB for theta.
SKETCH_BITS = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

HUNTER_SKETCHES = Table(
    "hunter_sketches", "country_code string, month string, sketch binary"
)


def hunter_sketches(sources: Sources) -> DataFrame:
    """Build a HyperLogLog sketch of hunter IDs for each country and month."""
    logs = sources.treasure_log
    visits = logs.select(
        "hunter_id", "treasure_id", month_start(F.col("log_time")).alias("month")
    ).dropna()
    joined = lookup_join(
        visits,
        treasure_countries(sources, existing_only=False),
        "treasure_id",
        census=logs,
    )
    sketches = joined.groupBy("country_code", "month").agg(
        F.hll_sketch_agg("hunter_id", SKETCH_BITS).alias("sketch")
    )
    return sketches.withColumn("month", F.date_format("month", "yyyy-MM"))


def distinct_hunters(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct hunters per country and month, per country, per month and overall."""
    hunters = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("hunters")
    return (
        sketches.cube("country_code", "month")
        .agg(hunters)
        .filter("hunters > 0")
        .fillna("All")
    )


def country_overlap(sources: Sources) -> DataFrame:
    """Estimate the number of hunters shared by each pair of countries by intersecting their theta sketches."""
    logs = sources.treasure_log
    visits = logs.select("hunter_id", "treasure_id").dropna()
    joined = lookup_join(
        visits, treasure_countries(sources), "treasure_id", census=logs
    )
    sketch = F.theta_sketch_agg("hunter_id", SKETCH_BITS).alias("sketch")
    sketches = materialize(joined.groupBy("country_code").agg(sketch))

    # The result needs every country pair. Two-letter codes limit the collected array to a few hundred entries.
    codes = sketches.agg(F.sort_array(F.collect_list("country_code")).alias("codes"))
    pairs = codes.selectExpr(
        "codes", "posexplode(codes) AS (index, country_a)"
    ).selectExpr(
        "country_a", "explode(slice(codes, index + 2, size(codes))) AS country_b"
    )
    for side in "ab":
        pairs = pairs.join(
            sketches.toDF(f"country_{side}", f"sketch_{side}"), f"country_{side}"
        )
    overlap = F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b"))
    return pairs.select("country_a", "country_b", overlap.alias("shared_hunters"))


def search_time_quantiles(star: Star) -> DataFrame:
    """Estimate search time quantiles per experience level and difficulty. Each estimate is an observed value."""
    quantiles = F.percentile_approx(
        F.col("search_time").cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    estimates = (quantiles[index].alias(name) for index, name in enumerate(QUANTILES))
    grouped = star.facts("experience_level", "difficulty", "search_time").groupBy(
        "experience_level", "difficulty"
    )
    return grouped.agg(F.count("*").alias("finds"), *estimates)


def heavy_cities(sources: Sources, min_share: float = 0.002) -> DataFrame:
    """Return the cities that account for at least ``min_share`` of the raw log rows, including duplicates.

    Skipping deduplication is the only approximation. It allows partial aggregation per treasure before the join,
    so only one log column is scanned and no raw log rows are shuffled.
    """
    per_treasure = sources.treasure_log.groupBy("treasure_id").count()
    treasures = sources.treasure.selectExpr(
        "id AS treasure_id", "city_city_id AS city_id"
    ).dropna()
    cities = (
        per_treasure.join(treasures, "treasure_id")
        .groupBy("city_id")
        .agg(F.sum("count").alias("estimated_rows"))
    )
    with_total = cities.withColumn(
        "total_rows", cities.agg(F.sum("estimated_rows")).scalar()
    )
    return with_total.filter(F.col("estimated_rows") / F.col("total_rows") >= min_share)
