"""Sessionize each hunter's logs into trips, which late-arriving logs may extend or merge.

Time is divided into slots as long as the session gap, so a hunter's logs within one slot always belong to the same
trip. Only slots and stored trips are sorted per hunter, never individual logs. Their count is bounded by the time
span regardless of log volume, and logs are joined to their trip by slot. Logs and trips are clustered by date, and
a batch reads only its own and adjacent dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trovemart.functions.calendar import SECONDS_PER_HOUR, epoch_seconds, hours_interval
from trovemart.functions.classes import is_find
from trovemart.operators.sizes import broadcast_if_small, materialize_lookup
from trovemart.operators.skew import lookup_join
from trovemart.sources.scratch import materialize
from trovemart.sources.store import Change, Store, Table
from trovemart.streaming.runtime import (
    SMALL_PAGES,
    collect_epoch_days,
    filter_unseen_logs,
    log_ledger,
    date_overlap_predicate,
)

SESSION_GAP_HOURS = 3
_SLOT_KEY = ("hunter_id", "slot")
_DATES = ("first_date", "last_date")

TRIP_LOGS = log_ledger(
    "trip_logs",
    "hunter_id binary, slot bigint, treasure_id binary, log_type int, log_time timestamp_ntz",
    "date",
)
TRIPS = Table(
    "trips",
    "hunter_id binary, trip_start timestamp_ntz, trip_end timestamp_ntz, visits bigint, finds bigint, "
    "treasures bigint, first_date date, last_date date",
    key=("hunter_id", "trip_start"),
    cluster_by=_DATES,
    options=SMALL_PAGES,
)


def trip_changes(store: Store, batch: DataFrame) -> list[Change]:
    """Upsert the trips that have new logs, and delete the stored trips they supersede.

    Distinct treasure counts are not additive, so a merged trip is re-aggregated from its stored and new logs.
    """
    slotted_logs = batch.dropna(subset=["hunter_id", "log_time"]).withColumn(
        "slot", _time_slot("log_time")
    )
    staged_logs = store.stage(
        TRIP_LOGS, filter_unseen_logs(slotted_logs, store, TRIP_LOGS)
    )
    logs = staged_logs.rows
    candidate_trips = store.read(TRIPS).filter(
        date_overlap_predicate(collect_epoch_days(logs, "date", margin=1), *_DATES)
    )
    segments = materialize(_changed_trip_segments(logs, candidate_trips))
    superseded_trips = segments.filter("slot IS NULL")

    trip_logs = lookup_join(
        logs, segments.select(*_SLOT_KEY, "merged_start"), _SLOT_KEY
    )
    if store.has(TRIP_LOGS):
        trip_slots = superseded_trips.withColumn(
            "slot",
            F.explode(F.sequence(_time_slot("trip_start"), _time_slot("trip_end"))),
        )
        stored_logs = store.read(TRIP_LOGS).filter(
            date_overlap_predicate(
                collect_epoch_days(
                    superseded_trips, "date(trip_start)", "date(trip_end)"
                ),
                "date",
            )
        )
        affected_logs = lookup_join(
            stored_logs,
            materialize_lookup(trip_slots.select(*_SLOT_KEY, "merged_start")),
            _SLOT_KEY,
        )
        trip_logs = trip_logs.unionByName(affected_logs)
    trips = trip_logs.groupBy(
        "hunter_id", F.col("merged_start").alias("trip_start")
    ).agg(
        F.max("log_time").alias("trip_end"),
        F.count("*").alias("visits"),
        F.count_if(is_find()).alias("finds"),
        F.count_distinct("treasure_id").alias("treasures"),
    )
    dated_trips = trips.selectExpr(
        "*", "date(trip_start) AS first_date", "date(trip_end) AS last_date"
    )
    return [
        TRIPS.upsert(
            dated_trips.sortWithinPartitions(*_DATES), removed=superseded_trips
        ),
        staged_logs,
    ]


def _time_slot(time_column: str) -> Column:
    return F.floor(
        epoch_seconds(F.col(time_column)) / (SESSION_GAP_HOURS * SECONDS_PER_HOUR)
    )


def _changed_trip_segments(logs: DataFrame, stored_trips: DataFrame) -> DataFrame:
    """Return the new logs' slots and the stored trips they merge with, each with its trip's ``merged_start``.

    ``slot`` is null for stored trips.
    """
    slots = logs.groupBy(*_SLOT_KEY).agg(
        F.min("log_time").alias("trip_start"), F.max("log_time").alias("trip_end")
    )
    hunter_trips = stored_trips.join(
        broadcast_if_small(logs.select("hunter_id").distinct()),
        "hunter_id",
        "left_semi",
    )
    segments = slots.unionByName(
        hunter_trips.select("hunter_id", "trip_start", "trip_end"),
        allowMissingColumns=True,
    )

    hunter_window = Window.partitionBy("hunter_id").orderBy("trip_start", "slot")
    max_previous_end = F.max("trip_end").over(
        hunter_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_trip_start = max_previous_end.isNull() | (
        F.col("trip_start") > max_previous_end + hours_interval(SESSION_GAP_HOURS)
    )
    return (
        segments.withColumn("merged_start", F.when(is_trip_start, F.col("trip_start")))
        .withColumn("merged_start", F.max("merged_start").over(hunter_window))
        .withColumn(
            "new_slots",
            F.count("slot").over(Window.partitionBy("hunter_id", "merged_start")),
        )
        .filter("new_slots > 0")
        .drop("new_slots")
    )
