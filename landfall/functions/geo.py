"""Coordinate parsing and distance calculations on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.columns import ColumnOrName, as_column
from landfall.functions.numbers import UNSIGNED_DECIMAL, parse_decimal

EARTH_RADIUS_KM = 6371.0


def make_position(latitude: Column, longitude: Column) -> Column:
    """Build a (latitude, longitude) struct in degrees; null if either is null or out of range."""
    is_valid = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return F.when(
        is_valid, F.struct(latitude.alias("latitude"), longitude.alias("longitude"))
    )


def parse_coordinates(text: ColumnOrName) -> Column:
    """Parse a ``longitude, latitude`` string, as used in the airport list."""
    parts = F.split(text, ",", 2)
    return make_position(parse_decimal(F.get(parts, 1)), parse_decimal(F.get(parts, 0)))


def _parse_signed_degrees(
    text: ColumnOrName, positive_suffix: str, negative_suffix: str
) -> Column:
    text = as_column(text)
    degrees = F.left(text, F.length(text) - 1).try_cast("double")
    signed = F.when(text.endswith(negative_suffix), -degrees).otherwise(degrees)
    return F.when(
        text.rlike(rf"\A{UNSIGNED_DECIMAL}[{positive_suffix}{negative_suffix}]\z"),
        signed,
    )


def parse_compass_position(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Parse coordinates such as ``41.61N`` and ``7.28W``, as used in the temperature history."""
    return make_position(
        _parse_signed_degrees(latitude, "N", "S"),
        _parse_signed_degrees(longitude, "E", "W"),
    )


def cartesian_km(position: Column) -> dict[str, Column]:
    """Convert to Earth-centred x, y and z, avoiding edge cases at the date line and the poles."""
    latitude = F.radians(position["latitude"])
    longitude = F.radians(position["longitude"])
    return {
        "x": EARTH_RADIUS_KM * F.cos(latitude) * F.cos(longitude),
        "y": EARTH_RADIUS_KM * F.cos(latitude) * F.sin(longitude),
        "z": EARTH_RADIUS_KM * F.sin(latitude),
    }


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance between two positions."""

    def haversine(axis: str) -> Column:
        return F.pow(F.sin(F.radians(end[axis] - start[axis]) / 2), 2)

    cos_lat_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    half_chord = F.sqrt(
        haversine("latitude") + cos_lat_product * haversine("longitude")
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(half_chord, F.lit(1.0)))
