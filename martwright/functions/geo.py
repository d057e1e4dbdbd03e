"""Functions for coordinates in degrees, for a country west of Greenwich and almost entirely south of the equator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.columns import ColumnOrName, any_of, as_column, holds

# Bounding box for valid coordinates (inclusive).
SOUTH, NORTH = -33.0, 5.0
WEST, EAST = -73.0, -34.0

EARTH_RADIUS_KM = 6371.0


def is_latitude_sign_missing(latitude: ColumnOrName) -> Column:
    """Check whether a latitude is north of the country, which indicates a missing minus sign."""
    return holds(as_column(latitude) > NORTH)


def is_longitude_sign_missing(longitude: ColumnOrName) -> Column:
    """Check whether a longitude is east of Greenwich, which indicates a missing minus sign."""
    return holds(as_column(longitude) > 0)


def signed_latitude(latitude: ColumnOrName) -> Column:
    """Return the latitude, restoring the minus sign if it is missing."""
    latitude = as_column(latitude)
    return F.when(is_latitude_sign_missing(latitude), -latitude).otherwise(latitude)


def signed_longitude(longitude: ColumnOrName) -> Column:
    """Return the longitude, restoring the minus sign if it is missing."""
    longitude = as_column(longitude)
    return F.when(is_longitude_sign_missing(longitude), -longitude).otherwise(longitude)


def out_of_bounds(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check whether a sign-corrected point is outside the bounding box. A null coordinate is never out of bounds."""
    return any_of(
        [
            ~as_column(latitude).between(SOUTH, NORTH),
            ~as_column(longitude).between(WEST, EAST),
        ]
    )


def great_circle_km(
    lat_a: ColumnOrName, lng_a: ColumnOrName, lat_b: ColumnOrName, lng_b: ColumnOrName
) -> Column:
    """Return the haversine distance between two points in km, or null if any coordinate is null."""
    lat_a, lng_a, lat_b, lng_b = (
        F.radians(degrees) for degrees in (lat_a, lng_a, lat_b, lng_b)
    )
    haversine = (
        F.sin((lat_b - lat_a) / 2) ** 2
        + F.cos(lat_a) * F.cos(lat_b) * F.sin((lng_b - lng_a) / 2) ** 2
    )
    # Floating-point error can push the value just outside [0, 1]. Unlike least and greatest, abs propagates nulls.
    return (
        2
        * EARTH_RADIUS_KM
        * F.atan2(F.sqrt(F.abs(haversine)), F.sqrt(F.abs(1 - haversine)))
    )
