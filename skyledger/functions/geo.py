"""Positions and distances on a spherical Earth.

Positions are Earth-centred Cartesian coordinates in metres, so the antimeridian and the poles
need no special handling.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    least,
    lit,
    radians,
    rint,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check whether `lat` and `lon` are within their valid ranges. Never returns null."""
    return coalesce(
        col("lat").between(-90, 90) & col("lon").between(-180, 180), lit(False)
    )


def cartesian_position() -> Column:
    """Convert `lat` and `lon` to a struct of Cartesian x, y and z coordinates."""
    lat, lon = radians("lat"), radians("lon")
    xy_radius = cos(lat) * EARTH_RADIUS_M
    return struct(
        (xy_radius * cos(lon)).alias("x"),
        (xy_radius * sin(lon)).alias("y"),
        (sin(lat) * EARTH_RADIUS_M).alias("z"),
    )


def great_circle_metres(deltas: Iterable[Column]) -> Column:
    """Compute the great-circle distance from x, y and z deltas, rounded to the nearest metre."""
    dx, dy, dz = deltas
    half_angle_sine = sqrt(dx**2 + dy**2 + dz**2) / (2 * EARTH_RADIUS_M)
    return rint(asin(least(half_angle_sine, lit(1.0))) * (2 * EARTH_RADIUS_M)).cast(
        "int"
    )


def distance_metres(start: Column, end: Column) -> Column:
    """Compute the great-circle distance between two positions, rounded to the nearest metre."""
    return great_circle_metres(start[axis] - end[axis] for axis in AXES)
