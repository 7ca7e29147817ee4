"""Reports on rainfall and its effect on treasure hunting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.functions.classes import is_raining, weather_label
from trovemart.operators.sizes import materialize_lookup, ensure_parallelism
from trovemart.operators.skew import lookup_join
from trovemart.reports.hunters import find_rates
from trovemart.sources.operational import Sources
from trovemart.sources.scratch import materialize
from trovemart.warehouse.logs import (
    deduplicate_logs,
    filter_found_logs,
    filter_timestamped_logs,
)
from trovemart.warehouse.readings import (
    LOCATION_KEY,
    LOCATION_DATE_KEY,
    extract_all_readings,
)
from trovemart.warehouse.weather import get_hourly_rainfall, join_rainfall


def find_rate_by_rainfall(sources: Sources, weather: DataFrame) -> DataFrame:
    """Return the find rate per rainfall amount, using only logs with rainfall data for their city and hour."""
    return find_rates(
        _logs_with_rain(sources, sources.treasure_log, weather), "amount_of_rain"
    )


def finds_per_hour(sources: Sources, weather: DataFrame) -> DataFrame:
    """Return each city's finds per wet hour and per dry hour, to normalize for how rarely it rains."""
    finds = _logs_with_rain(sources, filter_found_logs(sources.treasure_log), weather)
    counts = (
        get_hourly_rainfall(weather)
        .unionByName(finds, allowMissingColumns=True)
        .groupBy("city_id", weather_label(F.col("amount_of_rain")).alias("weather"))
        .agg(F.count("hour").alias("hours"), F.count("log_id").alias("finds"))
    )
    return counts.withColumn("finds_per_hour", F.col("finds") / F.col("hours"))


def daily_rain(sources: Sources) -> DataFrame:
    """Aggregate rain readings per city and UTC day. Coordinates shared by several cities are aggregated once."""
    amount = F.col("amount_of_rain")
    daily_stats = (
        extract_all_readings(sources.rain_response)
        .groupBy(*LOCATION_DATE_KEY)
        .agg(
            F.count("*").alias("readings"),
            F.count_if(amount.isNull()).alias("missing"),
            F.count_if(is_raining(amount)).alias("wet"),
            F.sum(amount).alias("total_rain"),
            F.max(amount).alias("peak_rain"),
        )
    )
    cities = ensure_parallelism(
        sources.city.select("city_id", *LOCATION_KEY), "city_id"
    )
    return lookup_join(cities, materialize(daily_stats), LOCATION_KEY).drop(
        *LOCATION_KEY
    )


def _logs_with_rain(sources: Sources, logs: DataFrame, weather: DataFrame) -> DataFrame:
    """Return deduplicated logs with rainfall data. Few cities have weather data, so filter to those first."""
    treasures = sources.treasure.selectExpr(
        "id AS treasure_id", "city_city_id AS city_id"
    )
    lookup = materialize_lookup(
        lookup_join(
            treasures, weather.select("city_id").distinct(), "city_id", "left_semi"
        )
    )
    logs_with_city = lookup_join(filter_timestamped_logs(logs), lookup, "treasure_id")
    return deduplicate_logs(
        join_rainfall(logs_with_city, weather, "inner"),
        "city_id",
        "log_type",
        "amount_of_rain",
    )
