"""Jobs that publish the warehouse to the Spark catalog and query the published tables.

Each job builds the warehouse first if it does not exist. ``database`` defaults to a separate database per store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trovemart.reports import homes
from trovemart.sources.catalog import Catalog
from trovemart.sources.operational import Sources
from trovemart.sources.rain_providers import web_provider
from trovemart.sources.store import Store
from trovemart.warehouse.build import build_warehouse
from trovemart.warehouse.by_user import publish_by_user
from trovemart.warehouse.publish import query_all_questions, open_catalog, publish_star
from trovemart.warehouse.refresh import refresh_warehouse
from trovemart.warehouse.tables import RECEIVED_THROUGH


def warehouse_sql_questions(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the star schema to the catalog and answer all thirteen business questions in SQL from a new session."""
    store, catalog = _build_and_open_catalog(spark, source_dir, store_dir, database)
    publish_star(store, catalog)
    return query_all_questions(spark.newSession(), catalog.database)


def finds_by_home(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    database: str | None = None,
    buckets: int = 0,
) -> DataFrame:
    """Aggregate finds by home country, dedicator status and experience level, using a shuffle-free bucketed join."""
    store, catalog = _build_and_open_catalog(spark, source_dir, store_dir, database)
    publish_by_user(store, catalog, buckets)
    return homes.finds_by_home(catalog)


def finds_by_home_refresh(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    database: str | None = None,
    buckets: int = 0,
    first_load_before: str = "2021-12-01",
    weather_url: str | None = None,
) -> DataFrame:
    """Refresh the warehouse, publish only changed facts to the bucketed tables, and rerun the finds-by-home report.

    If the store is empty, first build and publish an initial load of the logs received before ``first_load_before``.
    """
    sources = Sources.parquet(spark, source_dir)
    store = Store(spark, store_dir)
    initial_sources = (
        sources
        if store.note(RECEIVED_THROUGH)
        else sources.received_before(first_load_before)
    )
    build_warehouse(initial_sources, store, web_provider(weather_url))
    publish_by_user(store, catalog := open_catalog(store, database), buckets)
    refresh_warehouse(sources, store, web_provider(weather_url))
    publish_by_user(store, catalog, buckets)
    return homes.finds_by_home(catalog)


def find_rate_by_experience(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    database: str | None = None,
    buckets: int = 0,
) -> DataFrame:
    """Compute the find rate per experience level, joining the bucketed user dimension without shuffling it."""
    store, catalog = _build_and_open_catalog(spark, source_dir, store_dir, database)
    publish_by_user(store, catalog, buckets)
    return homes.find_rate_by_experience(
        catalog, Sources.parquet(spark, source_dir).treasure_log
    )


def _build_and_open_catalog(
    spark: SparkSession, source_dir: str, store_dir: str | None, database: str | None
) -> tuple[Store, Catalog]:
    store = Store(spark, store_dir)
    build_warehouse(Sources.parquet(spark, source_dir), store)
    return store, open_catalog(store, database)
