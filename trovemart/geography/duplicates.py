"""Detect duplicate city records stored under different ids.

Cities match if they have the same country and name and are within a distance threshold. Matches are grouped
transitively. To avoid enumerating city pairs, cities are binned into grid cells small enough that those with the
same country and name in one cell always match. Two nearby cells are then connected if a city in one is within the
threshold of its nearest same-name city in the other.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.functions.geo import chord_km, to_cartesian, is_valid_position
from trovemart.operators.components import connected_components
from trovemart.operators.keys import with_unique_id
from trovemart.operators.nearest import find_nearest_site
from trovemart.operators.skew import lookup_join
from trovemart.session import shuffle_partitions
from trovemart.sources.scratch import materialize

_NAME_KEY = ("country_code", "name")
_AXES = ("x", "y", "z")
_CELL_KEY = (*_NAME_KEY, *_AXES)
# The distance threshold equals a cell's diagonal, so a match is at most this many cells away along any axis.
_MAX_CELL_OFFSET = 2


def find_duplicate_groups(cities: DataFrame, max_km: float = 10) -> DataFrame:
    """Return ``city_id, group_id, group_size`` for every city. ``group_id`` is the lowest city id in the group.

    Names are compared after trimming spaces and lowercasing ASCII letters only.
    """
    cell_size = chord_km(max_km) / math.sqrt(3) * (1 - 1e-9)
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    normalized_name = F.translate(
        F.trim("city_name"), string.ascii_uppercase, string.ascii_lowercase
    )
    has_valid_position = is_valid_position(latitude, longitude).eqNullSafe(True)
    is_comparable = (
        has_valid_position
        & normalized_name.isNotNull()
        & F.col("country_code").isNotNull()
    )
    cell_coords = {
        axis: F.floor(value / cell_size)
        for axis, value in to_cartesian(latitude, longitude).items()
    }
    binned = cities.filter(is_comparable).withColumns(
        {"name": normalized_name, **cell_coords}
    )
    binned = binned.select("city_id", "latitude", "longitude", *_CELL_KEY)
    duplicate_names = materialize(
        binned.groupBy(*_NAME_KEY).count().filter("count > 1").drop("count")
    )
    binned, unique_cities = (
        lookup_join(binned, duplicate_names, _NAME_KEY, how)
        for how in ("left_semi", "left_anti")
    )
    binned = materialize(binned)

    cells = with_unique_id(binned.select(*_CELL_KEY).distinct(), "cell")
    candidates = materialize(
        lookup_join(binned, cells, _CELL_KEY).select(
            "city_id", "latitude", "longitude", "cell"
        )
    )
    components = connected_components(
        _build_cell_edges(candidates, cells, max_km)
    ).withColumnRenamed("vertex", "cell")
    labelled_cities = lookup_join(candidates, components, "cell", "left")
    members = materialize(
        labelled_cities.selectExpr("city_id", "coalesce(component, cell) AS component")
    )

    groups = members.groupBy("component").agg(
        F.min("city_id").alias("group_id"), F.count("*").alias("group_size")
    )
    singletons = (
        cities.filter(~is_comparable)
        .select("city_id")
        .union(unique_cities.select("city_id"))
    )
    singletons = singletons.selectExpr(
        "city_id", "city_id AS group_id", "1L AS group_size"
    )
    return (
        lookup_join(members, groups, "component")
        .drop("component")
        .unionByName(singletons)
    )


def _find_nearby_cell_pairs(cells: DataFrame) -> DataFrame:
    """Return nearby same-name cell pairs with ``cell < target``. Joins on 64-cell blocks, probing eight per cell."""
    block_width = 2 * _MAX_CELL_OFFSET
    block_cols = [f"block_{axis}" for axis in _AXES]
    targets = cells.select(
        *_NAME_KEY,
        F.col("cell").alias("target"),
        *(F.col(axis).alias(f"target_{axis}") for axis in _AXES),
        *(
            F.floor(F.col(axis) / block_width).alias(block_col)
            for axis, block_col in zip(_AXES, block_cols)
        ),
    )
    for axis, block_col in zip(_AXES, block_cols):
        block_bounds = (
            F.floor((F.col(axis) + offset) / block_width)
            for offset in (-_MAX_CELL_OFFSET, _MAX_CELL_OFFSET)
        )
        cells = cells.withColumn(block_col, F.explode(F.array(*block_bounds)))
    cell_distance = F.greatest(
        *(F.abs(F.col(axis) - F.col(f"target_{axis}")) for axis in _AXES)
    )
    # Spark's file-based size estimate ignores the 8x explode, so it would broadcast the cells.
    # A sort-merge join buffers only one block at a time.
    join_keys = [*_NAME_KEY, *block_cols]
    num_partitions = shuffle_partitions(cells.sparkSession)
    cells, targets = (
        df.repartition(num_partitions, *join_keys).hint("merge")
        for df in (cells, targets)
    )
    pairs = cells.join(targets, join_keys).filter(
        (F.col("cell") < F.col("target")) & (cell_distance <= _MAX_CELL_OFFSET)
    )
    return pairs.select("cell", "target")


def _build_cell_edges(cities: DataFrame, cells: DataFrame, max_km: float) -> DataFrame:
    positions = cities.drop("city_id").distinct()
    probes = materialize(
        lookup_join(
            positions,
            materialize(_find_nearby_cell_pairs(cells)),
            "cell",
            census=cities,
        )
    )
    sites = cities.selectExpr(
        "cell AS target", "latitude", "longitude", "city_id AS site_id"
    )
    matched = find_nearest_site(probes, sites, max_km, within=["target"])
    edges = probes.join(matched, ["target", "latitude", "longitude"], "left_semi")
    return edges.selectExpr("cell AS src", "target AS dst").distinct()
