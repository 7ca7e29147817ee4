"""Build and export one nested JSON document per treasure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.operators.skew import lookup_join
from trovemart.sources.operational import Sources
from trovemart.sources.store import Store, Table
from trovemart.warehouse.dimensions import join_treasure_stages

TREASURE_DOCUMENTS = Table(
    "treasure_documents",
    "id string, difficulty int, terrain int, "
    "city struct<name:string, country_code:string, latitude:double, longitude:double>, "
    "stages array<struct<id:string, sequence_number:int, container_size:int, visibility:int, description:string>>",
    format="json",
)


def build_treasure_documents(sources: Sources) -> DataFrame:
    """Return each treasure with its city and distinct stages. Stages sort by sequence number (nulls last), then id."""
    links = join_treasure_stages(
        sources.replacing(treasure_stages=sources.treasure_stages.distinct()),
        sources.stage,
    )
    stage = F.struct(
        F.hex("stage_id").alias("id"),
        "sequence_number",
        "container_size",
        "visibility",
        "description",
    )
    sortable_stage = F.struct(
        F.col("sequence_number").isNull(), "sequence_number", stage.alias("stage")
    )
    stages = links.groupBy("treasure_id").agg(
        F.sort_array(F.collect_list(sortable_stage))["stage"].alias("stages")
    )

    treasures = sources.treasure.selectExpr(
        "id AS treasure_id", "difficulty", "terrain", "city_city_id AS city_id"
    )
    cities = sources.city.selectExpr(
        "city_id",
        "struct(city_name AS name, country_code, latitude, longitude) AS city",
    )
    documents = lookup_join(treasures, cities, "city_id", "left").join(
        stages, "treasure_id", "left"
    )
    return documents.selectExpr(
        "hex(treasure_id) AS id",
        "difficulty",
        "terrain",
        "city",
        "coalesce(stages, array()) AS stages",
    )


def export_treasure_documents(sources: Sources, store: Store) -> DataFrame:
    """Write the documents as JSON Lines, then read them back and return a summary of each."""
    store.commit(TREASURE_DOCUMENTS.replace(build_treasure_documents(sources)))
    return store.read(TREASURE_DOCUMENTS).selectExpr(
        "id AS treasure_id",
        "city.name AS city_name",
        "city.country_code",
        "size(stages) AS stage_count",
        "array_join(stages.id, ',') AS stage_ids",
        "aggregate(stages.description, 0L, (total, text) -> total + coalesce(length(text), 0)) AS description_chars",
    )
