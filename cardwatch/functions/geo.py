"""Geospatial expressions. A position is a struct with a `latitude` and a `longitude` in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwatch.functions.numbers import clamp, is_finite

EARTH_RADIUS_KM = 6371.0
MAX_LATITUDE = 89.9


def position(latitude: Column, longitude: Column) -> Column:
    return F.struct(latitude.alias("latitude"), longitude.alias("longitude"))


def has_finite_coordinates(location: Column) -> Column:
    """Return whether both coordinates are finite. Their ranges are not checked."""
    return is_finite(location["latitude"]) & is_finite(location["longitude"])


def haversine_km(origin: Column, target: Column) -> Column:
    """Return the great-circle distance between two positions, or null if any coordinate is null or non-finite."""
    origin_lat = F.radians(origin["latitude"])
    target_lat = F.radians(target["latitude"])
    delta_lat = target_lat - origin_lat
    delta_lon = F.radians(target["longitude"]) - F.radians(origin["longitude"])
    haversine = F.pow(F.sin(delta_lat / 2), 2) + F.cos(origin_lat) * F.cos(
        target_lat
    ) * F.pow(F.sin(delta_lon / 2), 2)
    # Floating-point error can push the haversine just outside [0, 1], especially for antipodal points.
    half_chord = F.sqrt(F.least(F.abs(haversine), F.lit(1.0)))
    return F.when(
        F.abs(delta_lat + delta_lon) < math.inf,
        2 * EARTH_RADIUS_KM * F.asin(half_chord),
    )


def normalized(latitude: Column, longitude: Column) -> Column:
    """Return a position with the latitude clamped short of the poles and the longitude wrapped into [-180, 180]."""
    lon_mod_360 = F.pmod(longitude, F.lit(360.0))
    wrapped_lon = (
        F.when(F.abs(longitude) <= 180, longitude)
        .when(lon_mod_360 < 180, lon_mod_360)
        .otherwise(lon_mod_360 - 360)
    )
    return position(clamp(latitude, -MAX_LATITUDE, MAX_LATITUDE), wrapped_lon)


def moved(location: Column, delta_lat: Column, delta_lon: Column) -> Column:
    """Offset a position by the given degrees and normalize it. Return null unless its coordinates are finite."""
    return F.when(
        has_finite_coordinates(location),
        normalized(location["latitude"] + delta_lat, location["longitude"] + delta_lon),
    )
