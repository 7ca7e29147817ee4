"""Join a stream of logs with a stream of weather responses, regardless of arrival order.

Spark's stream-stream join is append-only, so it cannot update a match when a weather series is revised.
Instead, the two feeds are unioned into one stream and each side is persisted for later batches to join against.
Both tables are clustered by event date, and a batch reads only the dates it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.functions.calendar import hour_floor
from trovemart.functions.classes import weather_label
from trovemart.operators.frames import run_concurrently
from trovemart.operators.skew import lookup_join
from trovemart.sources.operational import Sources
from trovemart.sources.scratch import materialize
from trovemart.sources.store import Change, Store, Table
from trovemart.streaming.runtime import (
    SMALL_PAGES,
    collect_epoch_days,
    filter_unseen_logs,
    log_ledger,
    date_overlap_predicate,
)
from trovemart.warehouse.logs import filter_timestamped_logs
from trovemart.warehouse.readings import (
    LOCATION_KEY,
    LOCATION_DATE_KEY,
    SLICE_COLUMNS,
    split_into_daily_slices,
    lookup_readings_at,
)

# Here log_time is truncated to the hour, which is the timestamp used to look up the reading.
LOCATED_LOGS = log_ledger(
    "located_logs", "latitude double, longitude double, log_time timestamp_ntz", "date"
)
RAIN_SLICES = Table(
    "rain_slices",
    f"latitude double, longitude double, {SLICE_COLUMNS}",
    cluster_by=("date",),
    options=SMALL_PAGES,
)
RAIN_MATCHES = Table(
    "rain_matches",
    "log_id binary, response_id bigint, amount_of_rain decimal(5,2), weather string",
    key=("log_id",),
)


def treasure_positions(sources: Sources) -> DataFrame:
    """Return each ``treasure_id`` with its city's coordinates, excluding treasures without coordinates."""
    cities = sources.city.select("city_id", *LOCATION_KEY).filter(
        "latitude IS NOT NULL AND longitude IS NOT NULL"
    )
    treasures = sources.treasure.selectExpr(
        "id AS treasure_id", "city_city_id AS city_id"
    )
    return lookup_join(treasures, cities, "city_id").drop("city_id")


def rain_match_changes(
    store: Store, positions: DataFrame, batch: DataFrame
) -> list[Change]:
    """Match new logs to rain readings, and rematch stored logs whose location and date have a new response.

    Batch rows with a non-null ``id`` are logs; the rest are weather responses.
    """
    hourly_logs = (
        filter_timestamped_logs(batch)
        .drop("response_id", *LOCATION_KEY)
        .withColumn("log_time", hour_floor(F.col("log_time")))
    )
    located_logs = lookup_join(hourly_logs, positions, "treasure_id")
    staged_logs, staged_slices = run_concurrently(
        store.spark,
        lambda: store.stage(
            LOCATED_LOGS, filter_unseen_logs(located_logs, store, LOCATED_LOGS)
        ),
        lambda: store.stage(
            RAIN_SLICES,
            split_into_daily_slices(batch.filter("id IS NULL")).sortWithinPartitions(
                "date"
            ),
        ),
    )

    logs_to_match = staged_logs.rows
    if store.has(LOCATED_LOGS):
        stored_logs = store.read(LOCATED_LOGS).filter(
            date_overlap_predicate(
                collect_epoch_days(staged_slices.rows, "date"), "date"
            )
        )
        affected_logs = lookup_join(
            stored_logs,
            staged_slices.rows.select(*LOCATION_DATE_KEY).distinct(),
            LOCATION_DATE_KEY,
            "left_semi",
        )
        logs_to_match = logs_to_match.unionByName(materialize(affected_logs))
    readings = lookup_readings_at(
        logs_to_match,
        store.preview(staged_slices).filter(
            date_overlap_predicate(collect_epoch_days(logs_to_match, "date"), "date")
        ),
    )
    matches = lookup_join(
        logs_to_match, readings, [*LOCATION_KEY, "log_time"]
    ).withColumnRenamed("id", "log_id")
    return [
        RAIN_MATCHES.upsert(
            matches.withColumn("weather", weather_label(F.col("amount_of_rain")))
        ),
        staged_logs,
        staged_slices,
    ]
