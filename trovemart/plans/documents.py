"""Jobs that import, search and export documents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemart.documents import places, reconcile, stages, treasures
from trovemart.functions.text import id_to_hex, hex_encode_ids
from trovemart.plans.defaults import CITY_NAME, COUNTRY_CODE
from trovemart.reports.treasures import most_found_treasures
from trovemart.sources.operational import Sources
from trovemart.sources.store import Store

DEFAULT_LOOKUP = {"country_code": COUNTRY_CODE, "city_name": CITY_NAME}


def stage_documents_import(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Import new CSV files as documents with string fields, range-partitioned by longitude and latitude."""
    documents_df = _import_into_store(spark, source_dir, store_dir).read(
        stages.STAGE_DOCUMENTS
    )
    return documents_df.select("doc_id", "file_name", *stages.FIELDS)


def stage_documents_lookup(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    equals: Mapping[str, str] = DEFAULT_LOOKUP,
) -> DataFrame:
    """Fetch the stored documents that match the given field values, such as a country code and a city name."""
    matched_df = stages.find_documents(
        _open_or_import_collection(spark, source_dir, store_dir), equals
    )
    return matched_df.select(*stages.FIELDS)


def stage_documents_in_box(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    west: float = 9.95,
    east: float = 10.05,
    south: float = 47.28,
    north: float = 47.35,
) -> DataFrame:
    """Fetch the stored documents inside a bounding box."""
    matched_df = stages.find_documents_in_box(
        _open_or_import_collection(spark, source_dir, store_dir),
        west,
        east,
        south,
        north,
    )
    return matched_df.select(*stages.FIELDS)


def stage_documents_near(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    latitude: float = 47.3,
    longitude: float = 10.0,
    radius_km: float = 5.0,
) -> DataFrame:
    """Fetch the stored documents within ``radius_km`` of a point, with their distance from it."""
    matched_df = stages.find_documents_within_radius(
        _open_or_import_collection(spark, source_dir, store_dir),
        latitude,
        longitude,
        radius_km,
    )
    return matched_df.select(*stages.FIELDS, "distance_km")


def stage_documents_of_top_treasures(
    spark: SparkSession, source_dir: str, store_dir: str | None = None, count: int = 10
) -> DataFrame:
    """Fetch all stored documents for the most frequently found treasures, by treasure ID."""
    top_ids_df = most_found_treasures(
        Sources.parquet(spark, source_dir).treasure_log, count
    ).select(id_to_hex(F.col("treasure_id")))
    filters = {"treasure_id": [treasure_id for (treasure_id,) in top_ids_df.collect()]}
    return stages.find_documents(
        _open_or_import_collection(spark, source_dir, store_dir), filters
    ).select(*stages.FIELDS)


def stage_documents_shard_status(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report the collection's size and its distribution across coordinate range shards."""
    return stages.get_shard_status(
        _open_or_import_collection(spark, source_dir, store_dir)
    )


def stage_documents_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the CSV documents whose stage is unknown, belongs to another treasure or has different content."""
    sources = Sources.parquet(spark, source_dir)
    return hex_encode_ids(
        reconcile.find_mismatched_documents(
            stages.parse_documents(sources.stage_csv), sources
        )
    )


def stage_nearest_city(
    spark: SparkSession, source_dir: str, radius_km: float = 10.0
) -> DataFrame:
    """Find the nearest city to each stage's coordinates, to validate the city it is assigned to."""
    sources = Sources.parquet(spark, source_dir)
    return hex_encode_ids(
        places.find_nearest_cities(
            stages.parse_documents(sources.stage_csv), sources.city, radius_km
        )
    )


def stage_hotspots(
    spark: SparkSession,
    source_dir: str,
    cells_per_degree: int = 64,
    min_stages: int = 5,
) -> DataFrame:
    """Find contiguous areas with a high density of stages."""
    documents_df = stages.parse_documents(Sources.parquet(spark, source_dir).stage_csv)
    return places.find_hotspots(documents_df, cells_per_degree, min_stages)


def treasure_documents_export(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export one nested JSON document per treasure, with its location and ordered stages."""
    return treasures.export_treasure_documents(
        Sources.parquet(spark, source_dir), Store(spark, store_dir)
    )


def _import_into_store(
    spark: SparkSession, source_dir: str, store_dir: str | None
) -> Store:
    store = Store(spark, store_dir)
    stages.import_files(store, Sources.parquet(spark, source_dir).stage_csv)
    return store


def _open_or_import_collection(
    spark: SparkSession, source_dir: str, store_dir: str | None
) -> Store:
    """Return the document store, importing the documents first if the collection does not exist."""
    store = Store(spark, store_dir)
    return (
        store
        if store.has(stages.STAGE_DOCUMENTS)
        else _import_into_store(spark, source_dir, store_dir)
    )
