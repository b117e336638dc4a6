"""Geometry on a spherical Earth. A point is a struct with `latitude` and `longitude` in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371


def great_circle_km(start: Column, end: Column) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    sin_half_dlat, sin_half_dlon = (
        F.sin(F.radians(end[axis] - start[axis]) / 2)
        for axis in ("latitude", "longitude")
    )
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(start["latitude"]))
        * F.cos(F.radians(end["latitude"]))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def chord_km(surface_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(surface_km / EARTH_RADIUS_KM / 2)


def to_cartesian_km(point: Column) -> list[Column]:
    """Convert to Earth-centred Cartesian coordinates, which have no discontinuity at the antimeridian or the poles."""
    latitude = F.radians(point["latitude"])
    longitude = F.radians(point["longitude"])
    unit_vector = (
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )
    return [EARTH_RADIUS_KM * component for component in unit_vector]


def cube(point: Column, cell_size_km: float) -> Column:
    """Return the 3D grid cell containing a point, as an array of three integer indices."""
    return F.array(
        [F.floor(coordinate / cell_size_km) for coordinate in to_cartesian_km(point)]
    )
