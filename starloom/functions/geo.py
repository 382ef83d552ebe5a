"""Geographic points and great-circle distances.

A point is a struct of x, y and z on the unit sphere. This avoids special cases at the poles and the
antimeridian, and chord (straight-line) distance gives the same ordering as great-circle distance.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    cos,
    expr,
    least,
    lit,
    radians,
    sin,
    struct,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def is_located(longitude: Column, latitude: Column) -> Column:
    """Return whether the coordinates are in range and not the (0, 0) placeholder; never null."""
    in_range = (F.abs(longitude) <= 180) & (F.abs(latitude) <= 90)
    return coalesce(in_range & ((longitude != 0) | (latitude != 0)), lit(False))


def to_point(longitude: Column, latitude: Column) -> Column:
    lon_rad = radians(longitude)
    lat_rad = radians(latitude)
    return struct(
        (cos(lat_rad) * cos(lon_rad)).alias("x"),
        (cos(lat_rad) * sin(lon_rad)).alias("y"),
        sin(lat_rad).alias("z"),
    )


def chord_distance(left_col: str, right_col: str) -> Column:
    """Return the Euclidean distance between two point columns, in Earth radii."""
    deltas = [f"({left_col}.{axis} - {right_col}.{axis})" for axis in AXES]
    return expr(f"sqrt({' + '.join(f'{delta} * {delta}' for delta in deltas)})")


def distance_km(left_col: str, right_col: str) -> Column:
    """Return the great-circle distance between two point columns, in kilometers."""
    return (
        2
        * EARTH_RADIUS_KM
        * asin(least(chord_distance(left_col, right_col) / 2, lit(1.0)))
    )


def km_to_chord(km: float) -> float:
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)
