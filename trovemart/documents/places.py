"""Spatial analysis of stages: nearest-city lookup and hotspot detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trovemart.functions.geo import is_valid_position
from trovemart.operators.components import connected_components
from trovemart.operators.nearest import find_nearest_site
from trovemart.operators.skew import lookup_join
from trovemart.sources.scratch import materialize

# Adjacency is symmetric, so only four of a cell's eight neighbours need to be checked.
_FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def find_nearest_cities(
    documents: DataFrame, cities: DataFrame, radius_km: float = 10
) -> DataFrame:
    """Return the nearest ``city_id`` within the radius, or null, for each distinct stage and raw coordinate pair."""
    stage_positions = documents.filter("lon IS NOT NULL").select(
        "stage_id", "latitude", "longitude", "lat", "lon"
    )
    stages = materialize(stage_positions.distinct())
    sites = cities.filter(
        is_valid_position(F.col("latitude"), F.col("longitude"))
    ).withColumnRenamed("city_id", "site_id")
    nearest = find_nearest_site(
        stages.selectExpr("lat AS latitude", "lon AS longitude"), sites, radius_km
    )
    nearest = nearest.selectExpr(
        "latitude AS lat", "longitude AS lon", "site_id AS city_id", "distance_km"
    )
    return lookup_join(stages, nearest, ["lat", "lon"], "left").drop("lat", "lon")


def find_hotspots(
    documents: DataFrame, cells_per_degree: int = 64, min_stages: int = 5
) -> DataFrame:
    """Return the grid cells with at least ``min_stages`` stages, clustering adjacent cells into hotspots.

    A hotspot is identified by its cell with the lowest ``x``, then ``y``. The grid wraps at the antimeridian.
    """
    grid_width = 360 * cells_per_degree

    def encode_cell_id(x: Column, y: Column) -> Column:
        """Return a cell id that preserves (x, y) ordering."""
        return F.pmod(x + grid_width // 2, F.lit(grid_width)).cast(
            "long"
        ) * grid_width + (y + grid_width // 2)

    lon = F.when(F.col("lon") == 180, -180.0).otherwise(F.col("lon"))
    x, y = (
        F.floor(degrees * cells_per_degree).cast("int")
        for degrees in (lon, F.col("lat"))
    )
    dense_cells = materialize(
        documents.filter("lon IS NOT NULL")
        .groupBy(x.alias("x"), y.alias("y"))
        .agg(F.count_distinct("stage_id").alias("stages"))
        .filter(F.col("stages") >= min_stages)
        .withColumn("vertex", encode_cell_id(F.col("x"), F.col("y")))
    )
    neighbour_ids = F.array(
        *(
            encode_cell_id(F.col("x") + dx, F.col("y") + dy)
            for dx, dy in _FORWARD_NEIGHBOURS
        )
    )
    edges = dense_cells.select(
        F.col("vertex").alias("src"), F.explode(neighbour_ids).alias("dst")
    )
    edges = edges.join(dense_cells.selectExpr("vertex AS dst"), "dst", "left_semi")

    labelled_cells = dense_cells.join(connected_components(edges), "vertex", "left")
    cells = materialize(
        labelled_cells.withColumn("component", F.coalesce("component", "vertex"))
    )
    hotspots = cells.groupBy("component").agg(
        F.min_by("x", "vertex").alias("hotspot_x"),
        F.min_by("y", "vertex").alias("hotspot_y"),
        F.count("*").alias("hotspot_cells"),
        F.sum("stages").alias("hotspot_stages"),
    )
    return lookup_join(cells, hotspots, "component").drop("component", "vertex")
