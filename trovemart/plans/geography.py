"""Jobs that import the geography XML and clean the city table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trovemart.functions.text import hex_encode_ids
from trovemart.geography import (
    duplicates,
    reconcile,
    xml_export,
    xml_import,
    xml_pieces,
)
from trovemart.sources.operational import Sources
from trovemart.sources.store import Store


def xml_country_inserts(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Generate a SQL INSERT script for the countries in the XML files."""
    files_df = Sources.parquet(spark, source_dir).geo_xml
    return xml_import.write_script(
        Store(spark, store_dir), files_df, xml_import.COUNTRY_SCRIPT
    )


def xml_city_inserts(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Generate a SQL INSERT script for the cities in the XML files."""
    files_df = Sources.parquet(spark, source_dir).geo_xml
    return xml_import.write_script(
        Store(spark, store_dir), files_df, xml_import.CITY_SCRIPT
    )


def xml_city_load(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Flatten the XML files into typed city and country staging tables, and return the cities."""
    store = Store(spark, store_dir)
    xml_import.load_staging(store, Sources.parquet(spark, source_dir).geo_xml)
    return hex_encode_ids(store.read(xml_import.STAGED_CITIES))


def xml_city_load_in_pieces(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    elements_per_piece: int = 100,
) -> DataFrame:
    """Load the same tables as :func:`xml_city_load`, splitting large XML files into chunks for parallel parsing."""
    store = Store(spark, store_dir)
    files_df = Sources.parquet(spark, source_dir).geo_xml
    xml_import.load_staging(
        store, xml_pieces.split_large_files(files_df, elements_per_piece)
    )
    return hex_encode_ids(store.read(xml_import.STAGED_CITIES))


def geo_xml_export(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    cities_per_file: int = xml_export.CITIES_PER_FILE,
) -> DataFrame:
    """Export the countries and cities as XML files in the import format, and read the cities back."""
    sources = Sources.parquet(spark, source_dir)
    store = Store(spark, store_dir)
    xml_export.export_geography(store, sources.country, sources.city, cities_per_file)
    return xml_export.read_exported_cities(store)


def reconcile_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which countries exactly match the XML import."""
    sources = Sources.parquet(spark, source_dir)
    return reconcile.match_countries(
        sources.country, xml_import.countries(xml_import.parse_files(sources.geo_xml))
    )


def reconcile_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether each city exactly matches the XML import."""
    sources = Sources.parquet(spark, source_dir)
    return hex_encode_ids(
        reconcile.match_cities(sources.city, _imported_cities(sources))
    )


def city_import_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """List field-level differences between the XML cities and the stored cities, with the source file of each."""
    sources = Sources.parquet(spark, source_dir)
    return hex_encode_ids(
        reconcile.diff_city_values(sources.city, _imported_cities(sources))
    )


def city_upsert_from_xml(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the XML cities into a stored copy of the city table, and report the outcome for each."""
    sources = Sources.parquet(spark, source_dir)
    return hex_encode_ids(
        reconcile.upsert_cities(
            Store(spark, store_dir), sources.city, _imported_cities(sources)
        )
    )


def duplicate_city_groups(
    spark: SparkSession, source_dir: str, max_km: float = 10.0
) -> DataFrame:
    """Group duplicate cities with different IDs, keeping distant cities that share a name separate."""
    return hex_encode_ids(
        duplicates.find_duplicate_groups(
            Sources.parquet(spark, source_dir).city, max_km
        )
    )


def _imported_cities(sources: Sources) -> DataFrame:
    return xml_import.cities(xml_import.parse_files(sources.geo_xml))
