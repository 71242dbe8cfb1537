"""Distances and directions on the celestial sphere. Angles are in degrees."""

import math

from pyspark.sql import DataFrame

from starloom.functions.numbers import double
from starloom.plans.steps import Sql, add_columns

ARCSEC_PER_DEGREE = 3600
MAS_PER_DEGREE = 3_600_000
AXES = ("vx", "vy", "vz")

# Maximum pointing error of an uncalibrated image: one arcminute.
POINTING_ERROR = 1 / 60


def great_circle_distance(ra1: Sql, dec1: Sql, ra2: Sql, dec2: Sql) -> Sql:
    """Compute the angular distance between two positions; 180 if a coordinate is NaN, and null if one is null.

    Uses the haversine formula, which stays accurate at arcsecond scales where the law of cosines does not.
    """
    haversine = (
        f"pow(sin(radians({dec1} - {dec2}) / 2), 2)"
        f" + cos(radians({dec1})) * cos(radians({dec2})) * pow(sin(radians({ra1} - {ra2}) / 2), 2)"
    )
    return f"nanvl(degrees(2 * asin(sqrt({haversine}))), 180D)"


def pad_radius(radius: Sql) -> Sql:
    """Pad a search radius so that it covers an image's stars despite pointing error."""
    return f"({radius} + {double(POINTING_ERROR)})"


def unit_vector(ra: Sql = "ra", dec: Sql = "dec") -> tuple[Sql, Sql, Sql]:
    """Convert a position to a Cartesian unit vector, which avoids polar singularities and the wraparound at ra 0."""
    return (
        f"cos(radians({dec})) * cos(radians({ra}))",
        f"cos(radians({dec})) * sin(radians({ra}))",
        f"sin(radians({dec}))",
    )


def with_unit_vector(df: DataFrame, ra: Sql = "ra", dec: Sql = "dec") -> DataFrame:
    """Add the unit vector of a position as the `AXES` columns."""
    return add_columns(df, **dict(zip(AXES, unit_vector(ra, dec))))


def vector_to_radec(x: Sql, y: Sql, z: Sql, ra_origin: Sql = "0") -> tuple[Sql, Sql]:
    """Convert a vector of any length to (ra, dec), with the x axis pointing at `ra_origin`."""
    return (
        f"pmod({ra_origin} + degrees(atan2({y}, {x})), 360)",
        f"degrees(atan2({z}, sqrt({x} * {x} + {y} * {y})))",
    )


def mean_position() -> tuple[Sql, Sql]:
    """Build aggregate expressions for the mean (ra, dec), defined as the direction of the summed unit vectors."""
    return vector_to_radec(*(f"sum({coordinate})" for coordinate in unit_vector()))


def chord_length(angle: float) -> float:
    """Return the Euclidean distance between two unit vectors separated by `angle`."""
    return 2 * math.sin(math.radians(angle) / 2)
