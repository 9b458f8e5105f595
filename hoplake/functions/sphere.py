"""Geospatial expressions for a spherical Earth model.

Grids use Cartesian coordinates rather than degrees, so cells have the same size everywhere
and neither the antimeridian nor the poles need special handling.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    coalesce,
    col,
    cos,
    flatten,
    floor,
    lit,
    named_struct,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    transform,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

# Well above a coordinate's floating-point error. Added to search radii to avoid missing boundary matches.
TOLERANCE_KM = 1e-9


def coordinates_in_range() -> Column:
    """Check whether ``latitude`` and ``longitude`` are both non-null and in range. Never returns null."""
    return coalesce(
        col("latitude").between(-90, 90) & col("longitude").between(-180, 180),
        lit(False),
    )


def is_null_island() -> Column:
    """Check whether the position is (0, 0), a common placeholder for an unknown location."""
    return (col("latitude") == 0) & (col("longitude") == 0)


def has_valid_location() -> Column:
    """Check whether ``latitude`` and ``longitude`` are in range and not (0, 0)."""
    return (
        col("latitude").between(-90, 90)
        & col("longitude").between(-180, 180)
        & ~is_null_island()
    )


def position(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Build a struct of ``latitude`` and ``longitude`` in degrees."""
    return named_struct(lit("latitude"), latitude, lit("longitude"), longitude)


def distance_km(start: Column, end: Column) -> Column:
    """Compute the great-circle distance between two positions using the haversine formula."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    cos_product = cos(radians(start.latitude)) * cos(radians(end.latitude))
    hav_angle = haversine(end.latitude - start.latitude) + cos_product * haversine(
        end.longitude - start.longitude
    )
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(hav_angle), sqrt(F.abs(1 - hav_angle)))


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def to_cartesian(location: Column) -> dict[str, Column]:
    """Convert a position to Earth-centred ``x``, ``y`` and ``z`` coordinates in kilometres."""
    latitude = radians(location.latitude)
    longitude = radians(location.longitude)
    return {
        "x": EARTH_RADIUS_KM * cos(latitude) * cos(longitude),
        "y": EARTH_RADIUS_KM * cos(latitude) * sin(longitude),
        "z": EARTH_RADIUS_KM * sin(latitude),
    }


def _build_cell_struct(indexes: Sequence[Column]) -> Column:
    return struct(*(index.alias(axis) for index, axis in zip(indexes, AXES)))


def grid_cell(cell_size_km: Column | float, coord_cols: Sequence[str] = AXES) -> Column:
    """Return the cubic grid cell with side ``cell_size_km`` that contains a point."""
    return _build_cell_struct([floor(col(axis) / cell_size_km) for axis in coord_cols])


def cells_within(
    radius_km: Column | float,
    cell_size_km: Column | float,
    coord_cols: Sequence[str] = AXES,
) -> Column:
    """Return the grid cells that cover everything within ``radius_km`` of a point.

    There are at most eight cells if the cell size is at least twice the radius.
    """
    xs, ys, zs = (
        sequence(
            floor((col(axis) - radius_km) / cell_size_km),
            floor((col(axis) + radius_km) / cell_size_km),
        )
        for axis in coord_cols
    )
    nested = transform(
        xs,
        lambda x: transform(
            ys, lambda y: transform(zs, lambda z: _build_cell_struct([x, y, z]))
        ),
    )
    return flatten(flatten(nested))
