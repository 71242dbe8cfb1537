"""World coordinate system (WCS) transforms between a frame's pixel (x, y), plane (u, v) and sky (ra, dec) coordinates.

Plane coordinates are degrees east and north in the gnomonic (TAN) or orthographic (SIN) projection
about (crval1, crval2); see Calabretta & Greisen 2002, A&A 395, 1077. Input rows must include
`WCS_COLUMNS`.
"""

from pyspark.sql import DataFrame

from starloom.functions.numbers import is_finite
from starloom.functions.sphere import vector_to_radec, great_circle_distance, pad_radius
from starloom.plans.steps import Sql, add_columns, add_columns_with_barrier

MATRIX_COLUMNS = ("cd1_1", "cd1_2", "cd2_1", "cd2_2")
WCS_COLUMNS = ("is_tan", "crval1", "crval2", "crpix1", "crpix2", *MATRIX_COLUMNS)

# Header cards for the quadratic and cubic distortion terms, in pixel (SIP) and plane (TPV) coordinates.
SIP_CARDS = {
    "sip_a": ("A_2_0", "A_1_1", "A_0_2", "A_3_0", "A_2_1", "A_1_2", "A_0_3"),
    "sip_b": ("B_2_0", "B_1_1", "B_0_2", "B_3_0", "B_2_1", "B_1_2", "B_0_3"),
}
TPV_CARDS = {
    f"pv{axis}": tuple(f"PV{axis}_{term}" for term in range(4, 11)) for axis in (1, 2)
}

IS_TAN = "trim(ctype1) = 'RA---TAN'"
DETERMINANT = "(cd1_1 * cd2_2 - cd1_2 * cd2_1)"
VALID_WCS = f"""coalesce(
    ({IS_TAN} AND trim(ctype2) = 'DEC--TAN' OR trim(ctype1) = 'RA---SIN' AND trim(ctype2) = 'DEC--SIN')
    AND {is_finite("crval1", "crpix1", "crpix2", *MATRIX_COLUMNS)} AND abs(crval2) <= 90 AND {DETERMINANT} != 0,
    false)"""
ON_FRAME = "x >= 0.5D AND x < naxis1 + 0.5D AND y >= 0.5D AND y < naxis2 + 0.5D"
MIDPOINT = ("(naxis1 + 1D) / 2", "(naxis2 + 1D) / 2")


def pixel_to_plane(x: Sql, y: Sql) -> tuple[Sql, Sql]:
    """Convert pixel coordinates to plane coordinates."""
    return (
        f"(cd1_1 * ({x} - crpix1) + cd1_2 * ({y} - crpix2))",
        f"(cd2_1 * ({x} - crpix1) + cd2_2 * ({y} - crpix2))",
    )


def plane_to_pixel(u: Sql, v: Sql) -> tuple[Sql, Sql]:
    """Convert plane coordinates to pixel coordinates."""
    return (
        f"(crpix1 + try_divide(cd2_2 * {u} - cd1_2 * {v}, {DETERMINANT}))",
        f"(crpix2 + try_divide(cd1_1 * {v} - cd2_1 * {u}, {DETERMINANT}))",
    )


def plane_to_sky(
    df: DataFrame, u: Sql, v: Sql, ra_col: str = "ra", dec_col: str = "dec"
) -> DataFrame:
    """Add the sky position of a plane point; null if the point is not finite or lies beyond the SIN horizon."""
    longitude, latitude = vector_to_radec(
        "_outward", "_east", "_up", ra_origin="crval1"
    )
    # Depth is 1 for TAN, and NaN for a point that is not finite or is beyond the horizon.
    depth = "sqrt(1 - int(NOT is_tan) * (_east * _east + _north * _north))"
    return add_columns_with_barrier(
        df,
        _east=f"radians({u})",
        _north=f"radians({v})",
        _outward=f"{depth} * cos(radians(crval2)) - _north * sin(radians(crval2))",
        _up=f"{depth} * sin(radians(crval2)) + _north * cos(radians(crval2))",
        **{ra_col: f"nanvl({longitude}, NULL)", dec_col: f"nanvl({latitude}, NULL)"},
    )


def sky_to_plane(
    df: DataFrame, ra: Sql, dec: Sql, u_col: str = "u", v_col: str = "v"
) -> DataFrame:
    """Add the plane coordinates of a sky position; null on the far hemisphere."""
    divisor = "CASE WHEN _depth > 0 THEN if(is_tan, _depth, 1D) END"
    return add_columns_with_barrier(
        df,
        _outward=f"cos(radians({dec})) * cos(radians({ra} - crval1))",
        _depth=f"sin(radians({dec})) * sin(radians(crval2)) + _outward * cos(radians(crval2))",
        **{
            u_col: f"degrees(cos(radians({dec})) * sin(radians({ra} - crval1))) / {divisor}",
            v_col: f"degrees(sin(radians({dec})) * cos(radians(crval2)) - _outward * sin(radians(crval2))) / {divisor}",
        },
    )


def pixel_to_sky(
    df: DataFrame, x: Sql, y: Sql, ra_col: str = "ra", dec_col: str = "dec"
) -> DataFrame:
    """Add the sky position of a pixel, or null if it has none."""
    return plane_to_sky(df, *pixel_to_plane(x, y), ra_col, dec_col)


def sky_to_pixel(df: DataFrame, ra: Sql, dec: Sql) -> DataFrame:
    """Add the pixel (x, y) of a sky position, which may fall outside the frame; null on the far hemisphere."""
    x, y = plane_to_pixel("east", "north")
    return add_columns(sky_to_plane(df, ra, dec, "east", "north"), x=x, y=y).drop(
        "east", "north"
    )


def with_sky_disc(frames: DataFrame) -> DataFrame:
    """Add each frame's bounding disc: center_ra, center_dec, radius and the padded search_radius.

    The centre is the frame's midpoint and the radius extends to pixel (0, 0), just outside its corner.
    The radius is null if either point has no sky position.
    """
    with_center = pixel_to_sky(frames, *MIDPOINT, "center_ra", "center_dec")
    with_corner = pixel_to_sky(with_center, "0", "0", "corner_ra", "corner_dec")
    with_radius = add_columns_with_barrier(
        with_corner,
        radius=great_circle_distance(
            "center_ra", "center_dec", "corner_ra", "corner_dec"
        ),
    )
    return add_columns(with_radius, search_radius=pad_radius("radius")).drop(
        "corner_ra", "corner_dec"
    )
