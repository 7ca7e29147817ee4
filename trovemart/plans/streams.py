"""Backfill jobs that replay all available rows of a source table as a stream and return the stored result.

Reruns with the same ``store_dir`` resume from the checkpoint. To process a live feed instead, pass
:func:`~trovemart.streaming.runtime.read_feed_stream` and the same micro-batch handler to
:func:`~trovemart.streaming.runtime.start`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trovemart.functions.text import hex_encode_ids
from trovemart.graph.cities import compute_city_reach
from trovemart.graph.load import Graph, streamed_graph_changes
from trovemart.sources.operational import Sources
from trovemart.sources.scratch import materialize
from trovemart.sources.store import Store
from trovemart.streaming import addresses, logs, rain, trips
from trovemart.streaming.runtime import backfill
from trovemart.warehouse.build import build_dimensions
from trovemart.warehouse.facts import FactLookups
from trovemart.warehouse.tables import FOUND_FACT

BATCHES = 3


def stream_log_ingest(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Ingest the log feed exactly once, quarantining invalid rows, and return row counts per arrival date."""
    store = Store(spark, store_dir)
    batch_handler = partial(logs.ingest_changes, store)
    backfill(store, "log_ingest", batch_handler, source_dir, ["treasure_log"], batches)
    return logs.ingest_summary(store)


def stream_daily_city_finds(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain daily visit and find counts per city, excluding logs that exceed the allowed lateness."""
    sources = Sources.parquet(spark, source_dir)
    store = Store(spark, store_dir)
    batch_handler = partial(logs.daily_city_changes, sources, store)
    backfill(
        store, "daily_city_finds", batch_handler, source_dir, ["treasure_log"], batches
    )
    return hex_encode_ids(store.read(logs.DAILY_CITY_FINDS))


def stream_hunter_levels(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Track every hunter's number of finds and experience level as logs arrive."""
    store = Store(spark, store_dir)
    batch_handler = partial(logs.hunter_level_changes, store)
    backfill(
        store, "hunter_levels", batch_handler, source_dir, ["treasure_log"], batches
    )
    return hex_encode_ids(store.read(logs.HUNTER_LEVELS).drop("first_finds"))


def stream_found_facts(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Load the fact table from the log stream, building any missing dimensions first."""
    sources = Sources.parquet(spark, source_dir)
    store = Store(spark, store_dir)
    build_dimensions(sources, store)
    lookups = FactLookups.stored(sources, store)
    batch_handler = partial(logs.fact_changes, store, lookups)
    backfill(store, "found_facts", batch_handler, source_dir, ["treasure_log"], batches)
    return hex_encode_ids(store.read(FOUND_FACT).drop("fact_key", "user_key"))


def stream_hunting_trips(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Sessionize each hunter's incoming logs into trips, splitting on inactivity gaps of more than three hours."""
    store = Store(spark, store_dir)
    batch_handler = partial(trips.trip_changes, store)
    backfill(store, "trips", batch_handler, source_dir, ["treasure_log"], batches)
    return hex_encode_ids(store.read(trips.TRIPS).drop(*trips.TRIPS.cluster_by))


def stream_log_rain_match(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Join the log stream with the weather response stream, regardless of arrival order."""
    store = Store(spark, store_dir)
    positions = materialize(rain.treasure_positions(Sources.parquet(spark, source_dir)))
    batch_handler = partial(rain.rain_match_changes, store, positions)
    backfill(
        store,
        "rain_matches",
        batch_handler,
        source_dir,
        ["treasure_log", "rain_response"],
        batches,
    )
    return hex_encode_ids(store.read(rain.RAIN_MATCHES))


def stream_address_history(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain an SCD Type 2 address history from the stream of user moves, including late-arriving events."""
    sources = Sources.parquet(spark, source_dir)
    store = Store(spark, store_dir)
    batch_handler = partial(addresses.address_changes, sources, store)
    backfill(
        store, "address_history", batch_handler, source_dir, ["user_move"], batches
    )
    return hex_encode_ids(store.read(addresses.ADDRESS_HISTORY))


def stream_graph_upsert(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert incoming CSV lines into the stored graph and report each city's reach."""
    store = Store(spark, store_dir)
    batch_handler = partial(streamed_graph_changes, store)
    backfill(store, "graph", batch_handler, source_dir, ["graph_csv"], batches)
    return compute_city_reach(Graph.stored(store))
