"""Convert rain time series into individual readings.

A series has one value per step from its start time. Where refetched series overlap, the latest response takes
precedence, even if its value is null. Readings far outnumber series, so each series is first split into one
*slice* per day, and individual readings are shuffled only when unavoidable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.functions.calendar import (
    EPOCH_RANGE,
    SECONDS_PER_DAY,
    calendar_date,
    epoch_seconds,
    from_epoch_seconds,
)
from trovemart.functions.classes import rain_amount
from trovemart.operators.sizes import ensure_parallelism
from trovemart.operators.skew import find_hot_keys, lookup_join
from trovemart.session import shuffle_partitions
from trovemart.sources.scratch import materialize

LOCATION_KEY = ("latitude", "longitude")
LOCATION_DATE_KEY = (*LOCATION_KEY, "date")
SLICE_COLUMNS = "date date, response_id bigint, start_epoch bigint, step_seconds int, rain array<float>"


def split_into_daily_slices(
    responses: DataFrame, key_columns: Sequence[str] = LOCATION_KEY
) -> DataFrame:
    """Return one row of ``key_columns`` and :data:`SLICE_COLUMNS` per series and UTC date with readings.

    Failed calls and values at or after the end of a series are dropped.
    """
    min_epoch, max_epoch = EPOCH_RANGE
    valid_responses = responses.filter(
        f"step_seconds > 0 AND size(rain) > 0 AND start_epoch BETWEEN {min_epoch} AND {max_epoch} "
        "AND start_epoch < end_epoch"
    )
    with_counts = valid_responses.selectExpr(
        "*",
        f"least(size(rain), (least(end_epoch - 1, {max_epoch}) - start_epoch) div step_seconds + 1) AS readings",
        f"pmod(start_epoch, {SECONDS_PER_DAY}) AS into_day",
    )

    def start_index_sql(slice_no: str) -> str:
        """Return SQL for a slice's start index. If the step exceeds a day, each reading gets its own slice."""
        day_start_index = f"(({slice_no}) * {SECONDS_PER_DAY} - into_day + step_seconds - 1) div step_seconds"
        return f"int(least(readings, greatest({slice_no}, {day_start_index})))"

    last_slice_no = f"least(readings - 1, (into_day + (readings - 1) * step_seconds) div {SECONDS_PER_DAY})"
    numbered = with_counts.selectExpr(
        "*", f"explode(sequence(0, {last_slice_no})) AS number"
    )
    with_bounds = numbered.selectExpr(
        "*",
        f"{start_index_sql('number')} AS low",
        f"{start_index_sql('number + 1')} AS high",
    )
    day_offset = (
        f"greatest(number, (into_day + number * step_seconds) div {SECONDS_PER_DAY})"
    )
    return with_bounds.selectExpr(
        *key_columns,
        f"date_from_unix_date(int((start_epoch - into_day) div {SECONDS_PER_DAY} + {day_offset})) AS date",
        "response_id",
        "start_epoch + bigint(low) * step_seconds AS start_epoch",
        "step_seconds",
        "slice(rain, low + 1, high - low) AS rain",
    )


def get_latest_readings(slices: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return ``key_columns, log_time, response_id, amount_of_rain`` from the latest response per key and timestamp."""
    return _to_readings(
        _keep_latest_values(_explode_slices(slices), key_columns), key_columns
    )


def extract_all_readings(
    responses: DataFrame, location_key: Sequence[str] = LOCATION_KEY
) -> DataFrame:
    """Return the latest reading for every location and timestamp in the responses, with its ``date``.

    Most locations have one slice per day, which is exploded directly. Only days with several are deduplicated.
    """
    day_key = (*location_key, "date")
    slices = split_into_daily_slices(
        ensure_parallelism(responses, "response_id", *location_key), location_key
    )
    duplicate_keys = materialize(
        slices.groupBy(*day_key).count().filter("count > 1").drop("count")
    )
    unique_slices, slices_to_dedup = (
        lookup_join(slices, duplicate_keys, day_key, how)
        for how in ("left_anti", "left_semi")
    )
    if not find_hot_keys(slices, day_key):
        # Slices are small until exploded, so set an explicit partition count to stop Spark from coalescing them.
        slices_to_dedup = slices_to_dedup.repartition(
            shuffle_partitions(responses.sparkSession), *day_key
        )
    return _to_readings(_explode_slices(unique_slices), day_key).unionByName(
        get_latest_readings(slices_to_dedup, day_key)
    )


def lookup_readings_at(timestamps: DataFrame, slices: DataFrame) -> DataFrame:
    """Look up the latest reading, if any, for each ``latitude, longitude, log_time`` by array index."""
    log_time = F.col("log_time")
    lookup_keys = timestamps.select(*LOCATION_KEY, "log_time").distinct()
    lookup_keys = lookup_keys.withColumns(
        {"date": calendar_date(log_time), "epoch": epoch_seconds(log_time)}
    )
    index = "(epoch - start_epoch) div step_seconds"
    has_reading = F.expr(
        f"epoch >= start_epoch AND (epoch - start_epoch) % step_seconds = 0 AND {index} < size(rain)"
    )
    # Hint a sort-merge join: rain data compresses so well that Spark would underestimate and broadcast the slices.
    matched = lookup_join(
        slices.hint("merge"), lookup_keys, LOCATION_DATE_KEY, where=has_reading
    )
    return _to_readings(
        _keep_latest_values(
            matched.selectExpr("*", f"rain[{index}] AS value"), LOCATION_KEY
        ),
        LOCATION_KEY,
    )


def _explode_slices(slices: DataFrame) -> DataFrame:
    values = slices.selectExpr("*", "posexplode(rain) AS (index, value)")
    return values.selectExpr("*", "start_epoch + index * step_seconds AS epoch")


def _keep_latest_values(values: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    latest_aggs = F.expr("max(response_id) AS response_id"), F.expr(
        "max_by(value, response_id) AS value"
    )
    return values.groupBy(*key_columns, "epoch").agg(*latest_aggs)


def _to_readings(values: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    log_time = from_epoch_seconds(F.col("epoch"))
    amount = rain_amount(F.col("value"))
    return values.select(
        *key_columns,
        log_time.alias("log_time"),
        "response_id",
        amount.alias("amount_of_rain"),
    )
