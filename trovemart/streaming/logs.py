"""Streaming jobs on the log feed: ingestion, daily counts, hunter levels and facts.

Each ``*_changes`` function converts a micro-batch into table changes for :func:`trovemart.streaming.runtime.start`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trovemart.functions.calendar import calendar_date, hours_interval
from trovemart.functions.classes import (
    LEVELS,
    experience_level,
    min_finds_for_level,
    is_find,
)
from trovemart.sources.operational import SCHEMAS, Sources
from trovemart.sources.store import Change, Store, Table
from trovemart.streaming.runtime import filter_unseen_logs, log_ledger
from trovemart.warehouse.facts import FactLookups, build_fact_appends, resolve_finds
from trovemart.warehouse.logs import (
    filter_found_logs,
    filter_timestamped_logs,
    join_treasures,
)
from trovemart.warehouse.tables import FOUND_FACT, FOUND_FACT_REJECTS
from trovemart.warehouse.users import get_first_finds

_CONTENT = SCHEMAS["treasure_log"].removeprefix("id binary, ")

ACCEPTED_LOGS = log_ledger("accepted_logs", _CONTENT)
QUARANTINED_LOGS = log_ledger("quarantined_logs", f"{_CONTENT}, reason string")

COUNTED_LOGS = log_ledger(
    "counted_logs", "treasure_id binary, log_type int, log_time timestamp_ntz"
)
LATE_LOGS = log_ledger("late_logs", _CONTENT)
DAILY_CITY_FINDS = Table(
    "daily_city_finds",
    "city_id binary, date date, visits bigint, finds bigint",
    key=("city_id", "date"),
)

LEVEL_LOGS = log_ledger(
    "levelled_logs", "hunter_id binary, log_type int, log_time timestamp_ntz"
)
# first_finds holds a hunter's earliest find times, up to the highest level's threshold, so late finds can be merged in.
HUNTER_LEVELS = Table(
    "hunter_levels",
    "hunter_id binary, finds bigint, experience_level string, level_since timestamp_ntz, last_find timestamp_ntz, "
    "first_finds array<timestamp_ntz>",
    key=("hunter_id",),
)

STREAMED_FINDS = log_ledger("streamed_finds", _CONTENT)


def is_late(threshold_hours: int) -> Column:
    """Return whether a log arrived more than ``threshold_hours`` after its ``log_time``, or null if it has none."""
    return F.col("received_at") > F.col("log_time") + hours_interval(threshold_hours)


def ingest_changes(store: Store, batch: DataFrame) -> list[Change]:
    """Validate new logs, appending valid ones to the accepted table and quarantining the rest with a reason."""
    required_columns = (
        "hunter_id",
        "treasure_id",
        "log_type",
        "session_start",
        "log_time",
    )
    reason = F.coalesce(
        *(
            F.when(F.col(column).isNull(), f"no_{column}")
            for column in required_columns
        ),
        F.when(F.col("session_start") > F.col("log_time"), "ends_before_start"),
    )
    logs = filter_unseen_logs(batch, store, ACCEPTED_LOGS, QUARANTINED_LOGS).withColumn(
        "reason", reason
    )
    return [
        ACCEPTED_LOGS.append(logs.filter("reason IS NULL")),
        QUARANTINED_LOGS.append(logs.filter("reason IS NOT NULL")),
    ]


def ingest_summary(store: Store, late_hours: int = 24) -> DataFrame:
    """Count accepted, quarantined and accepted-but-late logs per arrival date."""
    logs = store.read(ACCEPTED_LOGS).unionByName(
        store.read(QUARANTINED_LOGS), allowMissingColumns=True
    )
    is_accepted = F.col("reason").isNull()
    return logs.groupBy("received_date").agg(
        F.count_if(is_accepted).alias("accepted"),
        F.count("reason").alias("quarantined"),
        F.count_if(is_accepted & is_late(late_hours)).alias("late"),
    )


def daily_city_changes(
    sources: Sources, store: Store, batch: DataFrame, late_hours: int = 48
) -> list[Change]:
    """Add new logs to the daily counts per city, routing those more than ``late_hours`` late to ``LATE_LOGS``."""
    logs = filter_unseen_logs(
        filter_timestamped_logs(batch), store, COUNTED_LOGS, LATE_LOGS
    )
    staged_on_time = store.stage(COUNTED_LOGS, logs.filter(~is_late(late_hours)))
    batch_counts = (
        join_treasures(
            staged_on_time.rows, sources.replacing(treasure_log=staged_on_time.rows)
        )
        .filter(F.col("city_id").isNotNull())
        .groupBy("city_id", calendar_date(F.col("log_time")).alias("date"))
        .agg(F.count("*").alias("new_visits"), F.count_if(is_find()).alias("new_finds"))
    )
    joined = batch_counts.join(
        store.read_for(DAILY_CITY_FINDS, batch_counts),
        list(DAILY_CITY_FINDS.key),
        "left",
    ).fillna(0)
    totals = joined.selectExpr(
        "city_id", "date", "visits + new_visits AS visits", "finds + new_finds AS finds"
    )
    return [
        DAILY_CITY_FINDS.upsert(totals),
        staged_on_time,
        LATE_LOGS.append(logs.filter(is_late(late_hours))),
    ]


def hunter_level_changes(store: Store, batch: DataFrame) -> list[Change]:
    """Upsert the levels of hunters who are new or have new finds. State size per hunter is bounded."""
    staged_logs = store.stage(
        LEVEL_LOGS,
        filter_unseen_logs(batch.filter("hunter_id IS NOT NULL"), store, LEVEL_LOGS),
    )
    logs = staged_logs.rows
    found_at = F.when(is_find(), F.col("log_time"))
    batch_stats = logs.groupBy("hunter_id").agg(
        F.count(found_at).alias("new_finds"), F.max(found_at).alias("new_last")
    )
    first_finds = (
        get_first_finds(logs)
        .groupBy("hunter_id")
        .agg(F.collect_list("log_time").alias("new_times"))
    )

    joined = batch_stats.join(first_finds, "hunter_id", "left").join(
        store.read_for(HUNTER_LEVELS, batch_stats), "hunter_id", "left"
    )
    find_times = F.sort_array(
        F.flatten(F.array_compact(F.array("first_finds", "new_times")))
    )
    hunters = joined.filter("finds IS NULL OR new_finds > 0").select(
        "hunter_id",
        F.expr("coalesce(finds, 0) + new_finds").alias("finds"),
        F.greatest("last_find", "new_last").alias("last_find"),
        F.slice(find_times, 1, max(LEVELS.values())).alias("first_finds"),
    )
    hunter_levels = hunters.withColumn(
        "experience_level", experience_level(F.col("finds"))
    )
    level_since = F.get(
        "first_finds", min_finds_for_level(F.col("experience_level")) - 1
    )
    return [
        HUNTER_LEVELS.upsert(hunter_levels.withColumn("level_since", level_since)),
        staged_logs,
    ]


def fact_changes(store: Store, lookups: FactLookups, batch: DataFrame) -> list[Change]:
    """Append each new find to the fact or reject table. The stream must be the only loader of those tables."""
    if store.has(FOUND_FACT) and not store.has(STREAMED_FINDS):
        raise ValueError(
            "These facts were loaded in a batch; refresh the warehouse instead of streaming into it."
        )
    staged_finds = store.stage(
        STREAMED_FINDS,
        filter_unseen_logs(filter_found_logs(batch), store, STREAMED_FINDS),
    )
    resolved = resolve_finds(staged_finds.rows, lookups, keep_copies=True)
    return [
        *build_fact_appends(
            store, resolved, lookups.versions, FOUND_FACT, FOUND_FACT_REJECTS
        ),
        staged_finds,
    ]
