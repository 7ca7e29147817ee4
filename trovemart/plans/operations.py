"""Jobs that ingest data from raw files or a relational database, and that query or maintain a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trovemart.geography.xml_pieces import read_xml_files
from trovemart.operators.frames import create_small_df
from trovemart.sources import files
from trovemart.sources.database import Database
from trovemart.sources.rain_providers import web_provider
from trovemart.sources.store import Store
from trovemart.warehouse.answers import current_answers
from trovemart.warehouse.archive import LogArchive
from trovemart.warehouse.publish import open_catalog, publish_star
from trovemart.warehouse.sync import sync_warehouse
from trovemart.warehouse.tables import FOUND_FACT, QUESTION_TOTALS


def land_xml_files(spark: SparkSession, source_dir: str, path: str) -> DataFrame:
    """Ingest geography XML files under ``path`` into the ``geo_xml`` source table and return the new file names."""
    return files.land_files(read_xml_files(spark, path), source_dir, "geo_xml").select(
        "file_name"
    )


def land_stage_files(spark: SparkSession, source_dir: str, path: str) -> DataFrame:
    """Ingest stage CSV files under ``path`` into the ``stage_csv`` source table and return the new file names."""
    return files.land_files(
        files.read_csv_files(spark, path), source_dir, "stage_csv"
    ).select("file_name")


def land_graph_delivery(
    spark: SparkSession, source_dir: str, path: str, export_date: str
) -> DataFrame:
    """Ingest the daily CSV export under ``path`` into the ``graph_csv`` source table and return its line count."""
    return (
        files.land_delivery(spark, path, source_dir, export_date)
        .groupBy("export_date")
        .count()
    )


def database_sync(
    spark: SparkSession,
    source_url: str,
    target_url: str,
    store_dir: str | None = None,
    connections: int = 8,
    weather_url: str | None = None,
    weather_table: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Extract the operational tables from one database in parallel, and write the warehouse to another.

    Reruns with the same ``store_dir`` are incremental: only new logs are extracted and only changed rows are written.
    Rainfall data is read from ``weather_url`` or from ``weather_table`` in the source database.
    """
    source, target = (
        Database(spark, url, connections) for url in (source_url, target_url)
    )
    return sync_warehouse(
        source,
        target,
        Store(spark, store_dir),
        web_provider(weather_url),
        weather_table,
        as_of,
    )


def warehouse_sql(
    spark: SparkSession, store_dir: str, statement: str, database: str = "trovemart"
) -> DataFrame:
    """Publish any changes to an existing warehouse, then run a SQL statement against its tables and views."""
    store = Store(spark, store_dir)
    if not store.has(FOUND_FACT):
        raise FileNotFoundError(f"No warehouse has been built in {store_dir}")
    publish_star(store, open_catalog(store, database))
    session = spark.newSession()
    session.catalog.setCurrentDatabase(database)
    return session.sql(statement)


def stored_answers(spark: SparkSession, store_dir: str) -> DataFrame:
    """Answer the thirteen business questions from stored aggregates, without scanning the fact table."""
    store = Store(spark, store_dir)
    if not store.has(QUESTION_TOTALS):
        raise FileNotFoundError(f"No answers are kept in {store_dir}")
    return current_answers(store)


def unused_folders(
    spark: SparkSession, store_dir: str, database: str | None = None
) -> DataFrame:
    """List a store's superseded and orphaned directories, which are safe to delete while no job is using the store.

    If ``database`` is given, also list old versions of the tables published to it.
    """
    store = Store(spark, store_dir)
    if not store.version:
        raise FileNotFoundError(f"Nothing has been published in {store_dir}")
    old_version_dirs = (
        open_catalog(store, database).unused_folders() if database else []
    )
    unused_dirs = [
        *store.unused_folders(),
        *LogArchive(store).unused_folders(),
        *old_version_dirs,
    ]
    return create_small_df(spark, zip(unused_dirs), "folder string")
