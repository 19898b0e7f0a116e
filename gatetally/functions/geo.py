"""Geospatial helpers for a spherical Earth. Cartesian coordinates avoid special cases at the poles and date line."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def place(latitude: Column, longitude: Column) -> Column:
    """Convert latitude and longitude to an Earth-centred Cartesian struct of ``x``, ``y`` and ``z`` in metres."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    unit_vector = (
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    )
    return struct(
        *(
            (EARTH_RADIUS_M * component).alias(axis)
            for axis, component in zip(AXES, unit_vector)
        )
    )


def distance_m(point_a: Column, point_b: Column) -> Column:
    """Return the great-circle distance between two Cartesian points, rounded to the nearest metre."""
    return chord_to_arc_m(*(point_a[axis] - point_b[axis] for axis in AXES))


def chord_to_arc_m(dx: Column, dy: Column, dz: Column) -> Column:
    """Convert a chord vector to its great-circle arc length, rounded to the nearest metre."""
    half_chord = sqrt(dx * dx + dy * dy + dz * dz) / (2 * EARTH_RADIUS_M)
    return floor(2 * EARTH_RADIUS_M * asin(least(half_chord, lit(1.0))) + 0.5).cast(
        "int"
    )


def cell(point: Column, cell_size_m: Column | float) -> Column:
    """Return the cell containing a point, in a 3D grid with cells ``cell_size_m`` metres wide."""
    return struct(*(floor(point[axis] / cell_size_m).alias(axis) for axis in AXES))
