"""Reconcile imported countries and cities with the source tables, and upsert the cities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.operators.skew import lookup_join
from trovemart.sources.operational import SCHEMAS
from trovemart.sources.scratch import materialize
from trovemart.sources.store import Store, Table

CITY_VALUE_COLUMNS = (
    "city_name",
    "latitude",
    "longitude",
    "postal_code",
    "country_code",
)

CITY = Table("city", SCHEMAS["city"], key=("city_id",))
CITY_REJECTS = Table(
    "city_rejects", f"file_name string, {SCHEMAS['city']}, reason string"
)


def match_countries(countries: DataFrame, imported: DataFrame) -> DataFrame:
    """Return the countries that match imported rows on both codes and name, with the number of ``matches``."""
    join_keys = ["code", "code3", "name"]
    match_counts = (
        imported.groupBy(*join_keys)
        .agg(F.count("*").alias("matches"))
        .withColumn("imported_name", F.col("name"))
    )
    return countries.join(match_counts, join_keys).select(
        "code", "name", "imported_name", "matches"
    )


def match_cities(cities: DataFrame, imported: DataFrame) -> DataFrame:
    """Return every city, with its imported name if an imported row matches on all columns except the country."""
    join_keys = ["city_id", "city_name", "latitude", "longitude", "postal_code"]
    distinct_imported = (
        imported.select(*join_keys)
        .distinct()
        .withColumn("imported_name", F.col("city_name"))
    )
    identical_name = F.when(
        F.col("imported_name").isNotNull(), F.col("city_name")
    ).alias("identical_name")
    return cities.join(distinct_imported, join_keys, "left").select(
        "city_id", "city_name", "imported_name", identical_name
    )


def diff_city_values(cities: DataFrame, imported: DataFrame) -> DataFrame:
    """Return ``city_id, file_name, field, stored, imported`` for each mismatched field, with values cast to strings."""
    stored = cities.select("city_id", F.struct(*CITY_VALUE_COLUMNS).alias("city"))
    joined = lookup_join(materialize(imported), stored, "city_id")
    stack_args = ", ".join(
        f"'{name}', string(city.{name}), string({name}), city.{name} <=> {name}"
        for name in CITY_VALUE_COLUMNS
    )
    unpivot_expr = f"stack({len(CITY_VALUE_COLUMNS)}, {stack_args}) AS (field, stored, imported, is_equal)"
    return (
        joined.selectExpr("city_id", "file_name", unpivot_expr)
        .filter("NOT is_equal")
        .drop("is_equal")
    )


def upsert_cities(store: Store, cities: DataFrame, imported: DataFrame) -> DataFrame:
    """Upsert imported cities into the stored copy of ``cities``, and return every city with the ``action`` taken.

    Imported rows without a valid id are quarantined, as are all imported rows for an id with conflicting values.
    """
    if not store.has(CITY):
        store.commit(CITY.replace(cities), check=False)
    imported = materialize(imported)
    value_struct = F.struct(*CITY_VALUE_COLUMNS)
    updates = (
        imported.filter(F.col("city_id").isNotNull())
        .groupBy("city_id")
        .agg(
            F.min(value_struct).alias("offered"),
            (F.min(value_struct) != F.max(value_struct)).alias("conflict"),
        )
    )
    action = (
        F.when(F.col("offered").isNull(), "kept")
        .when(F.col("conflict"), "conflict")
        .when(F.col("stored").isNull(), "inserted")
        .when(F.col("stored") == F.col("offered"), "unchanged")
        .otherwise("updated")
    )
    should_upsert = F.col("action").isin("inserted", "updated")
    merged = materialize(
        store.read(CITY)
        .select("city_id", value_struct.alias("stored"))
        .join(updates, "city_id", "full")
        .filter("stored IS NOT NULL OR NOT conflict")
        .withColumn("action", action)
        .withColumn(
            "result", F.when(should_upsert, F.col("offered")).otherwise(F.col("stored"))
        )
        .select("city_id", "result.*", "action")
    )
    flagged = lookup_join(
        imported, updates.filter("conflict").drop("offered"), "city_id", "left"
    )
    reject_reason = F.when(F.col("city_id").isNull(), "bad_id").when(
        F.col("conflict"), "conflict"
    )
    rejects = flagged.withColumn("reason", reject_reason).filter(
        F.col("reason").isNotNull()
    )
    store.commit(
        CITY.upsert(merged.filter(should_upsert)), CITY_REJECTS.replace(rejects)
    )
    return merged
