"""Common filters, joins and profiling for the log table.

A log can be delivered more than once. Duplicates are identical in every column, so they are removed with ``distinct``
over the id and only the columns a job needs, which also deduplicates map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from trovemart.functions.classes import is_find
from trovemart.operators.sizes import fits_broadcast
from trovemart.operators.skew import (
    distinct_lookup_join,
    lookup_join,
    share_skew_profile,
    profile_skew,
)
from trovemart.sources.operational import Sources
from trovemart.sources.scratch import materialize_with_metrics

FIRST_DAY = "unix_date(date(min(session_start)))"
LATEST_ARRIVAL = "string(max(received_at))"
_JOIN_KEYS = ("id", "hunter_id", "treasure_id")


def profile_logs(logs: DataFrame, *aggregates: str) -> tuple:
    """Compute SQL aggregates over the logs. For large inputs, the same scan profiles key skew for later joins."""
    metrics = [
        F.expr(aggregate).alias(f"measure_{index}")
        for index, aggregate in enumerate(aggregates)
    ]
    if not fits_broadcast(logs):
        observation = Observation()
        skew_profile = profile_skew(
            logs,
            _JOIN_KEYS,
            of=logs.observe(observation, *metrics) if metrics else logs,
        )
        # Spark discards the observed metrics if the skew profile is empty.
        if skew_profile and metrics:
            return tuple(observation.get.values())
    return tuple(logs.agg(*metrics).first()) if metrics else ()


def get_new_logs(
    sources: Sources, watermark: str | None
) -> tuple[Sources, DataFrame, str | None]:
    """Return the sources bounded by the latest arrival time, the logs since ``watermark``, and the new watermark."""
    if watermark is None:
        (latest_arrival,) = profile_logs(sources.treasure_log, LATEST_ARRIVAL)
        bounded_sources = sources.received_through(latest_arrival)
        share_skew_profile(sources.treasure_log, bounded_sources.treasure_log)
        return bounded_sources, bounded_sources.treasure_log, latest_arrival
    # The watermark is inclusive; reprocessing logs that were already loaded is a no-op.
    new_logs, latest_arrival = materialize_with_metrics(
        sources.logs_since(watermark), F.expr(LATEST_ARRIVAL)
    )
    return (
        sources.received_through(latest_arrival or watermark),
        new_logs,
        latest_arrival or watermark,
    )


def deduplicate_logs(logs: DataFrame, *columns: str) -> DataFrame:
    """Return one row per log, with ``log_id`` and the given columns or SQL expressions."""
    return logs.selectExpr("id AS log_id", *columns).distinct()


def filter_timestamped_logs(logs: DataFrame) -> DataFrame:
    """Return the logs with a non-null ``log_time``."""
    return logs.filter("log_time IS NOT NULL")


def filter_found_logs(logs: DataFrame) -> DataFrame:
    """Return the logs that report a find."""
    return logs.filter(is_find())


def get_qualifying_finds(logs: DataFrame, *columns: str) -> DataFrame:
    """Return ``log_id, hunter_id, log_time`` and the given columns for finds that count toward a hunter's level."""
    qualifying_finds = filter_found_logs(filter_timestamped_logs(logs)).filter(
        "hunter_id IS NOT NULL"
    )
    return qualifying_finds.selectExpr(
        "id AS log_id", "hunter_id", "log_time", *columns
    )


def join_treasures(df: DataFrame, sources: Sources) -> DataFrame:
    """Add ``difficulty, terrain, city_id, owner_id`` to log-derived rows, dropping those with no matching treasure."""
    return lookup_join(
        df, _get_treasure_lookup(sources), "treasure_id", census=sources.treasure_log
    )


def get_logs_with_treasure(
    logs: DataFrame, sources: Sources, *columns: str
) -> DataFrame:
    """Inner-join logs to treasures and deduplicate them as in :func:`deduplicate_logs`.

    ``columns`` may reference the treasure columns listed in :func:`join_treasures`.
    """
    output_columns = ["id AS log_id", *columns]
    return distinct_lookup_join(
        logs,
        _get_treasure_lookup(sources),
        "treasure_id",
        output_columns,
        census=sources.treasure_log,
    )


def _get_treasure_lookup(sources: Sources) -> DataFrame:
    return sources.treasure.withColumnsRenamed(
        {"id": "treasure_id", "city_city_id": "city_id"}
    )
