"""Incremental jobs that run repeatedly against one store and process only the changes since the last run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trovemart.functions.text import hex_encode_ids
from trovemart.sources.operational import Sources
from trovemart.sources.rain_providers import web_provider
from trovemart.sources.store import Store
from trovemart.warehouse import (
    answers,
    quality,
    rain_ledger,
    refresh,
    source_users,
    tables,
    weather,
)
from trovemart.warehouse.archive import LogArchive, daily_summary
from trovemart.warehouse.build import build_warehouse
from trovemart.warehouse.loads import iter_pending_loads


def log_archive_load(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    last_extract: str = "2021-12-01 12:00",
) -> DataFrame:
    """Archive logs by arrival date, overwriting from the last extract's date onward, and return a daily summary.

    An empty archive is first initialized with the logs received before ``last_extract``.
    """
    sources = Sources.parquet(spark, source_dir)
    archive = LogArchive(Store(spark, store_dir))
    if not archive.deliveries:
        archive.deliver(sources.received_before(last_extract).treasure_log)
    _deliver_since(sources, archive, last_extract)
    return daily_summary(archive.read())


def archived_fact_increment(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    last_extract: str = "2021-12-01",
    weather_url: str | None = None,
) -> DataFrame:
    """Archive the days since the last extract, refresh the warehouse from the archive, and return the changed facts.

    An empty store is first initialized with the logs received before ``last_extract``. After that, the source log
    table only needs to retain complete days from the last extract's date onward.
    """
    sources = Sources.parquet(spark, source_dir)
    store = Store(spark, store_dir)
    archive = LogArchive(store)
    initial_sources = sources.received_before(last_extract)
    if not archive.deliveries:
        if not store.has(tables.FOUND_FACT):
            refresh.refresh_warehouse(initial_sources, store, web_provider(weather_url))
        archive.deliver(initial_sources.treasure_log)
    _deliver_since(sources, archive, last_extract)
    refresh.refresh_warehouse(
        archive.as_source(sources), store, web_provider(weather_url)
    )
    return hex_encode_ids(refresh.latest_fact_changes(store))


def double_log_withdrawal(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    weather_url: str | None = None,
) -> DataFrame:
    """Remove duplicate logs of the same visit from the archive and warehouse, and return the changed facts.

    The affected hunters' later finds are renumbered, which can change their experience level. An empty store is
    first initialized with all logs.
    """
    sources = Sources.parquet(spark, source_dir)
    store = Store(spark, store_dir)
    archive = LogArchive(store)
    provider = web_provider(weather_url)
    build_warehouse(
        archive.as_source(sources) if archive.deliveries else sources, store, provider
    )
    if not archive.deliveries:
        archive.deliver(sources.treasure_log)
    pre_dedup_snapshot = store.snapshot()
    archive.withdraw(quality.find_duplicate_logs(archive.read()))
    refresh.refresh_warehouse(archive.as_source(sources), store, provider)
    return hex_encode_ids(refresh.fact_changes_since(store, pre_dedup_snapshot))


def weather_history_increment(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    catch_up: str = "2020-04-01,2021-01-01",
    weather_url: str | None = None,
) -> DataFrame:
    """Fetch missing rainfall for the busiest cities, requesting each day once, and return each load's date ranges.

    ``catch_up`` lists the cutoffs of earlier loads to backfill first, each using the logs available at that time.
    """
    sources = Sources.parquet(spark, source_dir)
    store = Store(spark, store_dir)
    for load in iter_pending_loads(
        sources, store, "weather_loads", catch_up, store.note(tables.WEATHER_THROUGH)
    ):
        weather.extend_weather(load, store, web_provider(weather_url))
    return hex_encode_ids(rain_ledger.compute_span_totals(store))


def question_answers_refresh(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    catch_up: str = "2021-01-01,2021-12-01",
    weather_url: str | None = None,
) -> DataFrame:
    """Refresh the warehouse and its materialized answers to the thirteen questions, and return the answers per load.

    ``catch_up`` lists the cutoffs of earlier loads to backfill first, each using the logs available at that time.
    """
    sources = Sources.parquet(spark, source_dir)
    store = Store(spark, store_dir)
    answers.enable_answer_maintenance(store)
    measures = refresh.shared_measures(sources)
    for load in iter_pending_loads(
        sources, store, "answered_loads", catch_up, store.note(tables.RECEIVED_THROUGH)
    ):
        refresh.refresh_warehouse(
            load.sources, store, web_provider(weather_url), measures=measures
        )
        answers.record_answers(store, load)
    return store.read(tables.ANSWER_HISTORY)


def source_user_changes(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    as_of: str = "2022-04-01",
    weather_url: str | None = None,
) -> DataFrame:
    """Refresh the warehouse from the live user table, and summarize the impact for each new or relocated user."""
    sources = Sources.parquet(spark, source_dir)
    store = Store(spark, store_dir)
    refresh.refresh_from_live_users(sources, store, as_of, web_provider(weather_url))
    return hex_encode_ids(
        source_users.summarize_user_change_impact(sources, store, as_of)
    )


def _deliver_since(sources: Sources, archive: LogArchive, last_extract: str) -> None:
    """Archive complete days, leaving no gap if a later run's ``last_extract`` is past the end of the archive."""
    last_archived_day = archive.days()[-1:] if archive.deliveries > 1 else []
    archive.deliver(
        sources.logs_since(
            min([str(datetime.fromisoformat(last_extract).date()), *last_archived_day])
        )
    )
