"""Build and load the date, weather-class, treasure-type and treasure dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemart.functions.calendar import calendar_parts, date_key
from trovemart.functions.classes import TYPE_ATTRIBUTES, WEATHER_LABELS, type_key
from trovemart.functions.text import text_length
from trovemart.operators.frames import top_n_per_group
from trovemart.operators.sizes import broadcast_if_small
from trovemart.operators.skew import lookup_join
from trovemart.sources.operational import Sources
from trovemart.sources.store import Change, Store
from trovemart.warehouse.logs import FIRST_DAY
from trovemart.warehouse.tables import (
    DATE_DIM,
    FACTS_OUTDATED,
    RAIN_DIM,
    TREASURE_DIM,
    TYPE_DIM,
)

CALENDAR_END = "2040-01-01"


def build_date_dimension(logs: DataFrame, end: str = CALENDAR_END) -> DataFrame:
    """Build one row per day from the earliest session start through ``end``."""
    return build_calendar(logs.sparkSession, logs.selectExpr(FIRST_DAY).first()[0], end)


def build_calendar(
    spark: SparkSession, first_day: int | None, end: str = CALENDAR_END
) -> DataFrame:
    """Build one row per day from ``first_day`` (days since the Unix epoch) through ``end``.

    The result is empty if ``first_day`` is None.
    """
    stop = (date.fromisoformat(end) - date(1970, 1, 1)).days + 1
    days = spark.range(
        stop if first_day is None else min(first_day, stop), stop, numPartitions=1
    ).toDF("number")
    day = F.date_from_unix_date(F.col("number").cast("int"))
    return days.select(date_key(day).alias("date_key"), day.alias("date")).withColumns(
        calendar_parts(F.col("date"))
    )


def build_rain_dimension(spark: SparkSession) -> DataFrame:
    """Build one row for each of the three weather classes."""
    labels = F.posexplode(F.lit(list(WEATHER_LABELS))).alias("weather_key", "weather")
    return spark.range(1, numPartitions=1).select(labels)


def build_type_dimension(spark: SparkSession) -> DataFrame:
    """Build all 300 combinations of difficulty, terrain, size and visibility."""
    types = spark.range(1, numPartitions=1)
    for attribute, max_value in TYPE_ATTRIBUTES.items():
        types = types.withColumn(
            attribute, F.explode(F.sequence(F.lit(0), F.lit(max_value)))
        )
    return types.select(type_key(*TYPE_ATTRIBUTES).alias("type_key"), *TYPE_ATTRIBUTES)


def join_treasure_stages(sources: Sources, stages: DataFrame) -> DataFrame:
    """Inner-join the bridge table to ``stages``, returning ``treasure_id, stage_id`` and the other stage columns.

    Project ``stages`` to ``id`` and the required columns first, to avoid shuffling long hints.
    """
    bridge = sources.treasure_stages.withColumnRenamed("stages_id", "stage_id")
    return lookup_join(bridge, stages.withColumnRenamed("id", "stage_id"), "stage_id")


def get_final_stages(sources: Sources) -> DataFrame:
    """Return each treasure's stage with the highest sequence number. Nulls sort last; the lowest id breaks ties."""
    description_length = text_length(F.col("description")).alias("description_length")
    stages = sources.stage.select(
        "id", "sequence_number", "container_size", "visibility", description_length
    )
    order = [F.desc_nulls_last("sequence_number"), "stage_id"]
    return top_n_per_group(
        join_treasure_stages(sources, stages), ["treasure_id"], order
    )


def compute_treasure_measures(sources: Sources) -> DataFrame:
    """Compute ``has_stage, city_id, type_key, description_length, total_stages`` per treasure for the fact load.

    ``total_stages`` is the final sequence number plus one, so it is not a true count if the sequence has gaps.
    """
    treasures = sources.treasure.withColumnRenamed("id", "treasure_id")
    return treasures.join(
        broadcast_if_small(get_final_stages(sources)), "treasure_id", "left"
    ).select(
        "treasure_id",
        F.col("stage_id").isNotNull().alias("has_stage"),
        F.col("city_city_id").alias("city_id"),
        type_key("difficulty", "terrain", "container_size", "visibility").alias(
            "type_key"
        ),
        "description_length",
        F.try_add("sequence_number", F.lit(1)).alias("total_stages"),
    )


def count_treasures_per_type(sources: Sources, type_dim: DataFrame) -> DataFrame:
    """Return the type dimension with a ``treasures`` count for each type."""
    counts = (
        compute_treasure_measures(sources)
        .groupBy("type_key")
        .agg(F.count("*").alias("treasures"))
    )
    return type_dim.join(counts, "type_key", "left").fillna({"treasures": 0})


def build_treasure_dimension(sources: Sources) -> DataFrame:
    """Build one row per treasure, flagged ``regular`` if its stages are numbered from 0 without gaps or duplicates."""
    stages = join_treasure_stages(
        sources, sources.stage.select("id", "sequence_number", "container_size")
    )
    sequence_stats = stages.groupBy("treasure_id", "sequence_number").agg(
        F.count_distinct("stage_id").alias("stages"),
        F.min_by("container_size", "stage_id").alias("size"),
    )
    # Wrap the sequence number in a struct so that nulls sort lowest instead of being skipped.
    stage_summary = sequence_stats.groupBy("treasure_id").agg(
        F.max_by("size", F.struct("sequence_number")).alias("container_size"),
        F.sum("stages").cast("int").alias("stage_count"),
        F.expr(
            "count(sequence_number) = sum(stages) AND min(sequence_number) = 0 "
            "AND max(sequence_number) = sum(stages) - 1"
        ).alias("regular"),
    )
    treasures = sources.treasure.selectExpr(
        "id AS treasure_id", "difficulty", "terrain", "city_city_id AS city_id"
    )
    cities = sources.city.selectExpr("city_id", "city_name AS city", "country_code")
    enriched = lookup_join(treasures, cities, "city_id", "left").join(
        stage_summary, "treasure_id", "left"
    )
    return TREASURE_DIM.conform(enriched.fillna({"stage_count": 0, "regular": False}))


def load_date_dimension(store: Store, days: DataFrame) -> None:
    """Append the days that are missing from the date dimension."""
    store.commit(
        DATE_DIM.append(store.unseen(DATE_DIM, days)), notes={FACTS_OUTDATED: True}
    )


def build_rain_dimension_seed(store: Store) -> list[Change]:
    """Return the change that seeds the weather classes, or an empty list if the table already has rows."""
    is_empty = not store.has(RAIN_DIM) or store.read(RAIN_DIM).isEmpty()
    return [RAIN_DIM.replace(build_rain_dimension(store.spark))] if is_empty else []


def load_type_dimension(store: Store) -> None:
    """Overwrite the type dimension. Keys are derived from the attributes, so the load is idempotent."""
    store.commit(TYPE_DIM.replace(build_type_dimension(store.spark)))


def load_treasure_dimension(sources: Sources, store: Store) -> None:
    """Overwrite the treasure dimension with the current source snapshot."""
    store.commit(TREASURE_DIM.replace(build_treasure_dimension(sources)))
