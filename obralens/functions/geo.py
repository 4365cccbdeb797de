"""Coordinate validation and distances on a spherical Earth. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, radians, sin, sqrt

EARTH_RADIUS_KM = 6_371.0

# (latitude, longitude)
Point = tuple[Column, Column]


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check whether latitude and longitude are within their valid ranges."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def has_known_location(latitude: Column, longitude: Column) -> Column:
    """Check for valid coordinates other than (0, 0), the sources' unknown-location placeholder."""
    return is_valid_coordinate(latitude, longitude) & (
        (latitude != 0) | (longitude != 0)
    )


def distance_km(point_1: Point, point_2: Point) -> Column:
    """Compute the haversine great-circle distance; null if any coordinate is null."""
    (lat_1, lon_1), (lat_2, lon_2) = map(radians, point_1), map(radians, point_2)
    lat_term = sin((lat_2 - lat_1) / 2) ** 2
    lon_term = cos(lat_1) * cos(lat_2) * sin((lon_2 - lon_1) / 2) ** 2
    haversine = lat_term + lon_term
    # For antipodal points, rounding error can push the haversine slightly above 1.
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))
