"""Build rainfall requests and maintain the weather history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trovemart.functions.calendar import (
    calendar_date,
    hour_floor,
    timestamp_ntz_literal,
    iso_date,
)
from trovemart.operators.differences import diff_by_key, with_surrogate_keys
from trovemart.operators.frames import create_small_df
from trovemart.operators.keys import assign_keys
from trovemart.operators.sizes import broadcast_if_small, fits_broadcast
from trovemart.operators.skew import lookup_join, share_skew_profile
from trovemart.sources.operational import Sources
from trovemart.sources.rain_providers import (
    REQUEST_SCHEMA,
    RainProvider,
    fetch_with_retries,
    stored_response_provider,
)
from trovemart.sources.scratch import materialize
from trovemart.sources.store import Change, Store
from trovemart.warehouse.dimensions import build_rain_dimension_seed
from trovemart.warehouse.loads import IncrementalLoad
from trovemart.warehouse.logs import (
    get_new_logs,
    get_logs_with_treasure,
    filter_timestamped_logs,
)
from trovemart.warehouse.rain_ledger import fetch_with_cache
from trovemart.warehouse.readings import (
    LOCATION_KEY,
    split_into_daily_slices,
    get_latest_readings,
    lookup_readings_at,
)
from trovemart.warehouse.tables import (
    FACTS_OUTDATED,
    WEATHER_ACTIVITY,
    WEATHER_EXTENDED,
    WEATHER_HISTORY,
    WEATHER_THROUGH,
)

WEATHER_CITY_LIMIT = 10


def compute_city_activity(sources: Sources, *group_cols: str) -> DataFrame:
    """Aggregate logs of all types into ``logs``, ``start_date`` and ``end_date`` per city and any ``group_cols``."""
    dated_logs = filter_timestamped_logs(sources.treasure_log).withColumn(
        "date", calendar_date(F.col("log_time"))
    )
    logs = get_logs_with_treasure(dated_logs, sources, "city_id", "date", *group_cols)
    return logs.groupBy("city_id", *group_cols).agg(
        F.count("*").alias("logs"),
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
    )


def accumulate_city_activity(
    sources: Sources, previous_activity: DataFrame, watermark: str | None
) -> DataFrame:
    """Add the logs in ``sources`` to the running totals in ``previous_activity``.

    Logs received exactly at ``watermark`` are reread by the next load, so they are counted separately as non-final.
    """
    logs = sources.treasure_log.withColumn(
        "is_final", F.col("received_at") < timestamp_ntz_literal(watermark)
    )
    share_skew_profile(sources.treasure_log, logs)
    new_activity = compute_city_activity(
        sources.replacing(treasure_log=logs), "is_final"
    )
    return materialize(
        _aggregate_activity(
            previous_activity.filter("is_final").unionByName(new_activity), "is_final"
        )
    )


def get_busiest_cities(
    sources: Sources, limit: int = WEATHER_CITY_LIMIT, activity: DataFrame | None = None
) -> DataFrame:
    """Return the top cities by log count, with their coordinates and activity.

    Uses the precomputed ``activity`` if given, otherwise calls :func:`compute_city_activity`.
    """
    activity = (
        compute_city_activity(sources)
        if activity is None
        else _aggregate_activity(activity)
    )
    matched_cities = activity.join(
        broadcast_if_small(sources.city.select("city_id", *LOCATION_KEY)), "city_id"
    )
    return matched_cities.orderBy(F.desc("logs"), "city_id").limit(limit)


def build_ranked_requests(
    sources: Sources, limit: int = WEATHER_CITY_LIMIT
) -> DataFrame:
    """Build requests for the busiest cities, ranked from 1, with the ISO date strings a weather service expects."""
    city_struct = F.struct(
        (-F.col("logs")).alias("rank"),
        "city_id",
        "logs",
        *LOCATION_KEY,
        "start_date",
        "end_date",
    )
    ranking = get_busiest_cities(sources, limit).agg(
        F.sort_array(F.collect_list(city_struct)).alias("cities")
    )
    return ranking.select(F.posexplode("cities").alias("index", "city")).select(
        "city.city_id",
        (F.col("index") + 1).alias("position"),
        "city.logs",
        "city.latitude",
        "city.longitude",
        iso_date(F.col("city.start_date")).alias("start_date"),
        iso_date(F.col("city.end_date")).alias("end_date"),
    )


def build_busiest_city_requests(
    sources: Sources, activity: DataFrame | None = None
) -> DataFrame:
    """Build one request for each of the ten busiest cities, collected to the driver to avoid recomputation."""
    top_cities = get_busiest_cities(sources, activity=activity).select(
        "city_id", *LOCATION_KEY, "start_date", "end_date"
    )
    return create_small_df(
        top_cities.sparkSession, top_cities.collect(), REQUEST_SCHEMA
    )


def extract_requested_readings(responses: DataFrame) -> DataFrame:
    """Extract ``city_id, log_time, amount_of_rain`` from provider responses, for the requested dates only."""
    slices = split_into_daily_slices(
        responses, ["city_id", "start_date", "end_date"]
    ).filter("date BETWEEN start_date AND end_date")
    return get_latest_readings(slices, ["city_id"]).drop("response_id")


def build_weather_history(sources: Sources) -> DataFrame:
    """Return the busiest cities' readings over their active date ranges, directly from the stored responses."""
    return materialize(
        extract_requested_readings(
            stored_response_provider(sources.rain_response)(
                build_busiest_city_requests(sources)
            )
        )
    )


def fetch_readings(
    sources: Sources, store: Store, requests: DataFrame, provider: RainProvider | None
) -> DataFrame:
    """Fetch the requested readings.

    Results from ``provider`` are cached so each day is requested once. Without one, the source responses are reread.
    """
    if provider:
        return extract_requested_readings(fetch_with_cache(store, provider, requests))
    return extract_requested_readings(
        fetch_with_retries(stored_response_provider(sources.rain_response), requests)
    )


def get_hourly_rainfall(weather: DataFrame) -> DataFrame:
    """Return ``city_id, hour, amount_of_rain`` for on-the-hour readings with a non-null amount."""
    hourly_readings = weather.filter(
        "amount_of_rain IS NOT NULL AND minute(log_time) = 0 AND second(log_time) = 0"
    )
    return hourly_readings.selectExpr("city_id", "log_time AS hour", "amount_of_rain")


def join_rainfall(df: DataFrame, weather: DataFrame, how: str = "left") -> DataFrame:
    """Add ``amount_of_rain`` by joining on ``city_id`` and ``log_time`` truncated to the hour.

    ``how`` is ``left`` or ``inner``. Weather data too large to broadcast is first packed into one row per city and day.
    """
    log_time = F.col("log_time")
    if fits_broadcast(weather):
        with_hour_df = df.withColumn("hour", hour_floor(log_time))
        return lookup_join(
            with_hour_df, get_hourly_rainfall(weather), ["city_id", "hour"], how
        ).drop("hour")
    daily_rainfall = materialize(_build_daily_rainfall_arrays(weather))
    joined_df = lookup_join(
        df.withColumn("_day", calendar_date(log_time)),
        daily_rainfall,
        ["city_id", "_day"],
        how,
    )
    enriched_df = joined_df.withColumn(
        "amount_of_rain", F.get("_amounts", F.hour(log_time))
    ).drop("_day", "_amounts")
    return (
        enriched_df.filter("amount_of_rain IS NOT NULL")
        if how == "inner"
        else enriched_df
    )


def build_backfill_requests(sources: Sources) -> DataFrame:
    """Build one request per city and contiguous range of dates with logs whose hour lacks rainfall data."""
    truncated_logs = filter_timestamped_logs(sources.treasure_log).withColumn(
        "log_time", hour_floor(F.col("log_time"))
    )
    # Pre-aggregate to at most one row per city and hour, regardless of log volume.
    hourly_counts = (
        get_logs_with_treasure(truncated_logs, sources, "city_id", "log_time")
        .groupBy("city_id", "log_time")
        .count()
    )
    cities = sources.city.select("city_id", *LOCATION_KEY).filter(
        "latitude IS NOT NULL AND longitude IS NOT NULL"
    )
    counts_with_location = materialize(
        hourly_counts.join(broadcast_if_small(cities), "city_id")
    )

    covered_hours = lookup_readings_at(
        counts_with_location, split_into_daily_slices(sources.rain_response)
    ).filter("amount_of_rain IS NOT NULL")
    uncovered_days = (
        lookup_join(
            counts_with_location,
            covered_hours,
            [*LOCATION_KEY, "log_time"],
            "left_anti",
        )
        .groupBy(
            "city_id", *LOCATION_KEY, calendar_date(F.col("log_time")).alias("date")
        )
        .agg(F.sum("count").alias("logs"))
    )
    range_id = F.unix_date("date") - F.row_number().over(
        Window.partitionBy("city_id").orderBy("date")
    )
    date_ranges = uncovered_days.withColumn("run", range_id).groupBy(
        "city_id", *LOCATION_KEY, "run"
    )
    return date_ranges.agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.sum("logs").alias("uncovered_logs"),
    ).drop("run")


def diff_weather(
    store: Store, readings: DataFrame, is_complete: bool, last_id: int = 0
) -> DataFrame:
    """Diff ``readings`` against the stored history, reusing existing ids and assigning new ones above ``last_id``.

    If ``is_complete``, stored rows missing from ``readings`` are marked for deletion, unless the history was
    explicitly extended.
    """
    changes = diff_by_key(store.read(WEATHER_HISTORY), readings, WEATHER_HISTORY.key)
    if not is_complete or store.note(WEATHER_EXTENDED):
        changes = changes.filter("action != 'delete'")
    return with_surrogate_keys(
        changes, "id", store.highest(WEATHER_HISTORY, "id", last_id)
    )


def build_weather_change(
    store: Store, readings: DataFrame, is_complete: bool
) -> Change:
    """Build the change that applies the :func:`diff_weather` result, or appends all readings on the initial load."""
    if not store.has(WEATHER_HISTORY):
        return WEATHER_HISTORY.append(assign_keys(readings, "id"))
    return WEATHER_HISTORY.apply(diff_weather(store, readings, is_complete))


def load_weather(
    sources: Sources,
    store: Store,
    provider: RainProvider | None = None,
    requests: DataFrame | None = None,
) -> None:
    """Refresh the weather history for the current busiest cities, or backfill its gaps if ``requests`` is given.

    On a refresh, revised amounts overwrite the stored values and keep the same ids.
    """
    readings = fetch_readings(
        sources,
        store,
        build_busiest_city_requests(sources) if requests is None else requests,
        provider,
    )
    notes = {FACTS_OUTDATED: True}
    if requests is not None:
        readings = readings.join(
            store.read(WEATHER_HISTORY).dropna(), list(WEATHER_HISTORY.key), "left_anti"
        )
        notes[WEATHER_EXTENDED] = True
    change = build_weather_change(store, readings, is_complete=requests is None)
    store.commit(change, *build_rain_dimension_seed(store), notes=notes)


def extend_weather(
    load: IncrementalLoad, store: Store, provider: RainProvider | None = None
) -> None:
    """Append missing readings for the current busiest cities, counting only new logs and keeping all stored readings."""
    sources, new_logs, watermark = get_new_logs(
        load.sources, store.note(WEATHER_THROUGH)
    )
    activity = accumulate_city_activity(
        sources.replacing(treasure_log=new_logs),
        store.read(WEATHER_ACTIVITY),
        watermark,
    )
    provider = provider or stored_response_provider(sources.rain_response)
    readings = extract_requested_readings(
        fetch_with_cache(
            store, provider, build_busiest_city_requests(sources, activity), load.number
        )
    )
    new_readings = assign_keys(
        store.unseen(WEATHER_HISTORY, readings),
        "id",
        store.highest(WEATHER_HISTORY, "id"),
    )
    notes = {
        WEATHER_THROUGH: watermark,
        WEATHER_EXTENDED: True,
        **({} if new_readings.isEmpty() else {FACTS_OUTDATED: True}),
    }
    changes = (
        WEATHER_HISTORY.append(new_readings),
        WEATHER_ACTIVITY.replace(activity),
        *build_rain_dimension_seed(store),
    )
    store.commit(*changes, notes=load.notes | notes)


def _build_daily_rainfall_arrays(weather: DataFrame) -> DataFrame:
    """Aggregate :func:`get_hourly_rainfall` into ``city_id, _day, _amounts``, with ``_amounts`` indexed by hour."""
    day = calendar_date(F.col("hour")).alias("_day")
    hourly_rainfall = get_hourly_rainfall(weather).select(
        "city_id", day, F.hour("hour").alias("hour"), "amount_of_rain"
    )
    amounts_sql = ", ".join(
        f"max(amount_of_rain) FILTER (WHERE hour = {hour})" for hour in range(24)
    )
    return hourly_rainfall.groupBy("city_id", "_day").agg(
        F.expr(f"array({amounts_sql}) AS _amounts")
    )


def _aggregate_activity(activity: DataFrame, *group_cols: str) -> DataFrame:
    agg_exprs = (
        "sum(logs) AS logs",
        "min(start_date) AS start_date",
        "max(end_date) AS end_date",
    )
    return activity.groupBy("city_id", *group_cols).agg(*map(F.expr, agg_exprs))
