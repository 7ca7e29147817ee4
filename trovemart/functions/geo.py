"""Geospatial functions for a spherical Earth. Angles are in degrees and distances in kilometres."""

from __future__ import annotations

import math
from itertools import product, starmap

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Bits per cell coordinate, and bits of each coordinate consumed per Hilbert table lookup.
_CELL_BITS, _STEP_BITS = 27, 3


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Check whether both coordinates are in range; never true for nulls or NaN."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert a position to Earth-centred Cartesian coordinates ``x``, ``y`` and ``z``.

    A grid over these coordinates has no discontinuity at the antimeridian and no distortion at the poles.
    """
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return {
        "x": EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_KM * F.sin(lat),
    }


def hilbert_index(latitude: Column, longitude: Column) -> Column:
    """Compute the Hilbert index on a grid of roughly 30 cm cells. Any contiguous index range covers a compact area."""
    x, y = (
        F.floor((degrees + 180) * ((2**_CELL_BITS - 1) / 360))
        for degrees in (longitude, latitude)
    )
    width = 1 << _STEP_BITS
    entries = starmap(_hilbert_step, product(range(4), range(width), range(width)))
    lookup_table = F.expr(f"array({', '.join(map(str, entries))})")

    def encode_level(acc: Column, shift: Column) -> Column:
        column, row = (
            F.call_function("shiftright", coord, shift) % width for coord in (x, y)
        )
        orientation = acc % 4
        return (acc - orientation) * width * width + F.get(
            lookup_table, ((orientation * width + column) * width + row).cast("int")
        )

    shifts = F.expr(f"sequence({_CELL_BITS - _STEP_BITS}, 0, -{_STEP_BITS})")
    return F.aggregate(shifts, F.lit(0).cast("long"), encode_level)


def bounding_box(
    latitude: float, longitude: float, radius_km: float
) -> tuple[float, float, float, float]:
    """Return a circle's bounding box as (west, east, south, north). If it crosses the antimeridian, west > east."""
    radius_deg = math.degrees(radius_km / EARTH_RADIUS_KM) + 1e-9
    if abs(latitude) + radius_deg >= 90:
        return -180, 180, latitude - radius_deg, latitude + radius_deg
    lon_delta = math.degrees(
        math.asin(
            min(
                math.sin(math.radians(radius_deg)) / math.cos(math.radians(latitude)), 1
            )
        )
    )
    west, east = (
        (bound + 180) % 360 - 180
        for bound in (longitude - lon_delta, longitude + lon_delta)
    )
    return west, east, latitude - radius_deg, latitude + radius_deg


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def _hilbert_step(turn: int, column: int, row: int) -> int:
    """Return a subcell's Hilbert index within its parent and its orientation, packed as ``4 * index + orientation``."""
    index, (is_flipped, is_swapped) = 0, divmod(turn, 2)
    for bit in reversed(range(_STEP_BITS)):
        x_bit, y_bit = (
            (value >> bit & 1) ^ is_flipped
            for value in ((row, column) if is_swapped else (column, row))
        )
        index = 4 * index + (3 * x_bit ^ y_bit)
        if not y_bit:
            is_flipped, is_swapped = is_flipped ^ x_bit, 1 - is_swapped
    return 4 * index + 2 * is_flipped + is_swapped
