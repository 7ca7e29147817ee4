"""Backfill weather for all cities, not just the busiest, and for the facts that were loaded without it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.functions.calendar import hour_floor
from trovemart.functions.classes import weather_key
from trovemart.operators.differences import get_upserted_rows
from trovemart.operators.keys import assign_key_range
from trovemart.operators.skew import lookup_join
from trovemart.sources.operational import Sources
from trovemart.sources.scratch import materialize
from trovemart.sources.store import Change, Store
from trovemart.warehouse.answers import answer_changes
from trovemart.warehouse.logs import filter_found_logs, get_logs_with_treasure
from trovemart.warehouse.readings import LOCATION_KEY, extract_all_readings
from trovemart.warehouse.tables import (
    FOUND_FACT,
    WEATHER_CORRECTIONS,
    WEATHER_EXTENDED,
    WEATHER_HISTORY,
)
from trovemart.warehouse.weather import diff_weather, join_rainfall


def backfill_weather(sources: Sources, store: Store) -> DataFrame:
    """Upsert readings for all cities and reclassify each fact's weather in one commit, preserving surrogate keys.

    Return ``log_id, amount_of_rain, weather_key`` for every fact, with ``changed`` set if a backfill reclassified it.
    """
    staged_weather = store.staged(_build_weather_backfill_change(sources, store))

    # Facts store neither city nor hour, so look them up from the source logs.
    finds = filter_found_logs(sources.treasure_log).withColumn(
        "log_time", hour_floor(F.col("log_time"))
    )
    finds_with_city = materialize(
        get_logs_with_treasure(finds, sources, "city_id", "log_time")
    )
    rainfall = materialize(
        join_rainfall(finds_with_city, store.preview(staged_weather)).select(
            "log_id", "amount_of_rain"
        )
    )
    facts = store.read(FOUND_FACT).withColumnRenamed("weather_key", "old_weather_key")
    facts_with_rainfall = facts.join(rainfall, "log_id")
    classified = facts_with_rainfall.withColumn(
        "weather_key", weather_key(F.col("amount_of_rain"))
    )
    corrected = materialize(classified.filter("weather_key != old_weather_key"))
    first_corrections = WEATHER_CORRECTIONS.append(
        store.unseen(WEATHER_CORRECTIONS, corrected)
    )
    answer_updates = answer_changes(
        store, corrected, corrected.withColumn("weather_key", F.col("old_weather_key"))
    )
    store.commit(
        staged_weather,
        FOUND_FACT.upsert(corrected),
        first_corrections,
        *answer_updates,
        notes={WEATHER_EXTENDED: True},
    )

    facts = store.read(FOUND_FACT).join(
        store.read(WEATHER_CORRECTIONS), "log_id", "left"
    )
    is_changed = "nvl(weather_key != old_weather_key, false) AS changed"
    non_null_rainfall = rainfall.filter("amount_of_rain IS NOT NULL")
    return facts.join(non_null_rainfall, "log_id", "left").selectExpr(
        "log_id", "amount_of_rain", "weather_key", is_changed
    )


def _build_weather_backfill_change(sources: Sources, store: Store) -> Change:
    """Build the upsert of new and revised readings.

    Series are joined to cities before being exploded, and only cities with stored weather are diffed.
    """
    cities_with_weather = (
        store.read(WEATHER_HISTORY)
        .selectExpr("city_id", "true AS has_weather")
        .distinct()
    )
    cities = sources.city.select("city_id", *LOCATION_KEY).join(
        cities_with_weather, "city_id", "left"
    )
    series = materialize(
        lookup_join(sources.rain_response, cities, LOCATION_KEY).drop(*LOCATION_KEY)
    )
    new_city_readings, existing_city_readings = (
        extract_all_readings(series.filter(condition), ["city_id"]).select(
            "city_id", "log_time", "amount_of_rain"
        )
        for condition in ("has_weather IS NULL", "has_weather")
    )
    inserts, last_id = assign_key_range(
        new_city_readings, "id", store.highest(WEATHER_HISTORY, "id")
    )
    weather_diff = diff_weather(
        store, existing_city_readings, is_complete=False, last_id=last_id
    )
    return WEATHER_HISTORY.upsert(inserts.unionByName(get_upserted_rows(weather_diff)))
