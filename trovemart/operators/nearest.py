"""An exact nearest-neighbour join on the sphere that is robust to spatial skew.

Sites are binned into a 3D grid, and each point probes the few cells within the search radius. A cell is pruned
if the bounding box of its sites is farther away than a site already seen. Of the remaining cells, sparse ones are
searched directly and dense ones are subdivided recursively. A point in a dense area is therefore compared with
only a few dozen sites, however many lie within the radius.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trovemart.functions.geo import chord_km, great_circle_km, to_cartesian
from trovemart.operators.frames import union_all
from trovemart.operators.skew import lookup_join
from trovemart.sources.scratch import materialize, materialize_with_metrics

# Cells with more sites than this are subdivided.
SITES_PER_CUBE = 64
# Maximum subdivision depth. Each level quarters the cell width; the finest cells span millimetres and are never split.
DIVISIONS = 12
# Floating-point tolerance, so that a site at exactly the best distance is never pruned.
_TOLERANCE_KM = 1e-6
_AXES = ("x", "y", "z")


def find_nearest_site(
    points_df: DataFrame,
    sites_df: DataFrame,
    radius_km: float,
    within: Sequence[str] = (),
) -> DataFrame:
    """Find the nearest site within ``radius_km`` of each distinct point, breaking ties by lowest ID.

    Both inputs must have valid ``latitude`` and ``longitude``, and ``sites_df`` must have ``site_id``. ``within``
    lists additional equi-join keys. The result contains those keys, the point's coordinates, ``site_id`` and
    ``distance_km``. Unmatched points are omitted.
    """
    chord_radius = chord_km(radius_km) + _TOLERANCE_KM
    min_cell_size = 4 * chord_radius / 4**DIVISIONS
    point_key = [*within, "latitude", "longitude"]
    cartesian_cols = to_cartesian(F.col("latitude"), F.col("longitude"))
    sites_df = materialize(
        sites_df.groupBy(*point_key)
        .agg(F.min("site_id").alias("site_id"))
        .withColumns(cartesian_cols)
    )

    query_points_df = (
        points_df.select(*point_key)
        .distinct()
        .withColumns({**cartesian_cols, "best": F.lit(chord_radius)})
    )
    probes_df = _initial_probes(query_points_df, chord_radius, min_cell_size)
    candidate_dfs = []
    for level in range(DIVISIONS + 1):
        binned_df = sites_df.withColumn("cube", _grid_cell(min_cell_size, level))
        cells_df = _summarize_cells(
            binned_df.withColumn(
                "parent", _grid_cell(min_cell_size, max(level - 1, 0))
            ),
            within,
        )
        needs_split = (F.col("sites") > SITES_PER_CUBE) & F.lit(level < DIVISIONS)
        remaining_df = _prune_probes(
            lookup_join(probes_df, cells_df, [*within, "parent"]), point_key
        )
        remaining_df, split_count = materialize_with_metrics(
            remaining_df, F.count_if(needs_split)
        )

        candidate_dfs.append(
            _search_cells(remaining_df.filter(~needs_split), binned_df, within)
        )
        if not split_count:
            break
        probes_df = remaining_df.filter(needs_split).select(
            *point_key, *_AXES, "best", F.col("cube").alias("parent")
        )

    distance = great_circle_km(
        *map(F.col, ("latitude", "longitude", "site.latitude", "site.longitude"))
    )
    distances_df = union_all(candidate_dfs).withColumn("distance_km", distance)
    nearest_df = distances_df.groupBy(*point_key).agg(
        F.min(F.struct("distance_km", "site_id")).alias("nearest")
    )
    return nearest_df.select(
        *point_key, "nearest.site_id", "nearest.distance_km"
    ).filter(F.col("distance_km") <= radius_km)


def _cell_index(coordinate: Column, min_cell_size: float, level: int) -> Column:
    return F.shiftright(F.floor(coordinate / min_cell_size), 2 * (DIVISIONS - level))


def _grid_cell(min_cell_size: float, level: int) -> Column:
    return F.struct(
        *(_cell_index(F.col(axis), min_cell_size, level).alias(axis) for axis in _AXES)
    )


def _initial_probes(
    points_df: DataFrame, chord_radius: float, min_cell_size: float
) -> DataFrame:
    """Return one row per point and top-level cell within its search radius (at most two cells per axis)."""
    probes_df = points_df
    for axis in _AXES:
        bounds = (
            _cell_index(F.col(axis) + offset, min_cell_size, 0)
            for offset in (-chord_radius, chord_radius)
        )
        probes_df = probes_df.withColumn(f"_{axis}", F.explode(F.sequence(*bounds)))
    parent = F.struct(*(F.col(f"_{axis}").alias(axis) for axis in _AXES))
    return probes_df.select(*points_df.columns, parent.alias("parent"))


def _summarize_cells(binned_df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Compute each cell's site count, the bounding box of its sites, and a representative site (``witness``)."""
    return binned_df.groupBy(*within, "parent", "cube").agg(
        F.count("*").alias("sites"),
        F.min(F.struct(*_AXES)).alias("witness"),
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
    )


def _prune_probes(probes_df: DataFrame, point_key: Sequence[str]) -> DataFrame:
    """Keep only the probes whose cell could contain the point's nearest site."""
    box_distance = _vector_norm(
        "greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0d)"
    )
    site_distance = _vector_norm("{axis} - witness.{axis}")
    bounds_df = probes_df.withColumns(
        {"to_box": box_distance, "best": F.least("best", site_distance + _TOLERANCE_KM)}
    )
    bounds_df = bounds_df.filter("to_box <= best").withColumn(
        "best", F.min("best").over(Window.partitionBy(*point_key))
    )
    return bounds_df.filter("to_box <= best").select(
        *point_key, *_AXES, "best", "cube", "sites"
    )


def _search_cells(
    probes_df: DataFrame, binned_df: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Join each probe to the sites in its cell that are within the best distance found so far."""
    sites_df = binned_df.select(
        *within,
        "cube",
        "site_id",
        F.struct("latitude", "longitude", *_AXES).alias("site"),
    )
    return lookup_join(
        probes_df,
        sites_df,
        [*within, "cube"],
        where=_vector_norm("{axis} - site.{axis}") <= F.col("best"),
    )


def _vector_norm(component_sql: str) -> Column:
    """Return the Euclidean norm of a vector, given a SQL template for its component along each ``{axis}``."""
    squares = (
        f"({component_sql}) * ({component_sql})".format(axis=axis) for axis in _AXES
    )
    return F.expr(f"sqrt({' + '.join(squares)})")
