"""Spatial joins of points with cones and frames of any size, implemented as equi-joins on HEALPix cells."""

from pyspark.sql import DataFrame

from starloom.functions.healpix import (
    CELL_RADIUS_SCALE,
    LAST_LAYOUT_CELL,
    LAYOUT_ORDER,
    compute_disc_cover,
    with_cell,
)
from starloom.functions.sphere import great_circle_distance
from starloom.functions.wcs import (
    MIDPOINT,
    ON_FRAME,
    pixel_to_plane,
    pixel_to_sky,
    sky_to_pixel,
)
from starloom.plans.joins import broadcast_if_small
from starloom.plans.steps import (
    Sql,
    add_columns,
    add_columns_with_barrier,
    aggregate_by,
)

CELL_RADIUS = CELL_RADIUS_SCALE / 2**LAYOUT_ORDER
CONE_COLUMNS = ("center_ra", "center_dec", "search_radius")
CENTRE_DISTANCE_EXPR = great_circle_distance("center_ra", "center_dec", "ra", "dec")
INSIDE_CONE_CONDITION = (
    f"abs(dec - center_dec) <= search_radius AND {CENTRE_DISTANCE_EXPR} < search_radius"
)

# Padding in degrees added to a bounding disc so that rounding cannot exclude points on its boundary.
BOUNDARY_MARGIN = "1e-6"


def cone_join(cones: DataFrame, points: DataFrame) -> DataFrame:
    """Join each cone (`CONE_COLUMNS`) to the points (ra, dec) strictly inside it and add their `distance`.

    Each point belongs to one cell and a cover lists each cell once, so there are no duplicate pairs. A large
    cone is distributed across tasks by cell. If the cones cover few cells, the points are not shuffled.
    """
    return cover_join(build_cover_with_join_hint(cones), points)


def build_cover_with_join_hint(cones: DataFrame) -> DataFrame:
    """Expand cones to their covering cells, with a broadcast hint only if the result is small.

    Every covering cell lies entirely within two cell radii of its cone, so the padded cone's area bounds the cell count.
    """
    sky_fraction = (
        f"pow(sin(radians(least(search_radius + {2 * CELL_RADIUS}D, 180)) / 2), 2)"
    )
    max_cells = cones.selectExpr(
        f"ceil(coalesce(sum({sky_fraction}), 0) * {LAST_LAYOUT_CELL + 1})"
    ).first()[0]
    return broadcast_if_small(compute_disc_cover(cones), max_cells)


def cover_join(cover: DataFrame, points: DataFrame) -> DataFrame:
    """Like `cone_join`, but for cones already expanded to cells. Reuses the points' `hid` column if present."""
    return add_columns(
        _ensure_cell_id(points).join(cover, "hid").filter(INSIDE_CONE_CONDITION),
        distance=CENTRE_DISTANCE_EXPR,
    )


def count_points_in_cones(
    cones: DataFrame, points: DataFrame, key: str, **conditions: Sql
) -> DataFrame:
    """Count points per cone `key`, in total (n_points) and for each named condition. Empty cones are omitted.

    A cell fully inside a cone contributes one pre-aggregated row, regardless of how many points it contains.
    Points are tested individually only in cells on the cone's boundary.
    """
    return count_points_in_cover(
        build_cover_with_join_hint(cones), points, key, **conditions
    )


def count_points_in_cover(
    cover: DataFrame, points: DataFrame, key: str, **conditions: Sql
) -> DataFrame:
    """Like `count_points_in_cones`, but for cones already expanded to cells."""
    flags = {
        name: f"if({condition}, 1L, 0L)"
        for name, condition in {"n_points": "true", **conditions}.items()
    }
    point_counts = add_columns(_ensure_cell_id(points), **flags).select(
        "hid", "ra", "dec", *flags
    )
    sum_exprs = {n: f"sum({n})" for n in flags}
    cell_counts = add_columns(
        aggregate_by(point_counts, ["hid"], **sum_exprs), whole="true"
    )
    counts = add_columns(point_counts, whole="false").unionByName(
        cell_counts, allowMissingColumns=True
    )
    cell_distance = great_circle_distance(
        "center_ra", "center_dec", "cell_ra", "cell_dec"
    )
    cells = add_columns(
        cover, whole=f"({cell_distance} + {CELL_RADIUS}D < search_radius) IS TRUE"
    )
    return aggregate_by(
        counts.join(cells, ["hid", "whole"]).filter(
            f"whole OR {INSIDE_CONE_CONDITION}"
        ),
        [key],
        **sum_exprs,
    )


def aggregate_by_position(
    points: DataFrame, *keys: str, **aggregations: Sql
) -> DataFrame:
    """Group points by position and `keys`, counting each group as n_points.

    Use this before a join that only feeds counts or sums, so that duplicate points produce a single pair.
    """
    return aggregate_by(
        points, ["ra", "dec", *keys], n_points="count(*)", **aggregations
    )


def footprint_join(frames: DataFrame, points: DataFrame) -> DataFrame:
    """Join each frame (WCS and size) to the points (ra, dec) in its footprint and add pixel coordinates (x, y)."""
    return sky_to_pixel(
        cone_join(with_bounding_disc(frames), points), "ra", "dec"
    ).filter(ON_FRAME)


def get_footprint_cells(frames: DataFrame) -> DataFrame:
    """Return one row per frame and cell (hid) whose centre lies in the frame's footprint."""
    return sky_to_pixel(
        compute_disc_cover(with_bounding_disc(frames)), "cell_ra", "cell_dec"
    ).filter(ON_FRAME)


def with_bounding_disc(frames: DataFrame) -> DataFrame:
    """Add a bounding disc (`CONE_COLUMNS`) that contains the whole frame, regardless of rotation or shear.

    A path on the sky is never longer than its TAN projection, and exceeds its SIN projection by at most
    the foreshortening factor at the frame's outermost point. Frames too large for these bounds fall
    back to the full hemisphere covered by their projection.
    """
    midpoint_u, midpoint_v = pixel_to_plane(*MIDPOINT)
    frames_with_bounds = add_columns_with_barrier(
        pixel_to_sky(frames.drop(*CONE_COLUMNS), *MIDPOINT, "middle_ra", "middle_dec"),
        _half_diagonal="""greatest(hypot(cd1_1 * naxis1 + cd1_2 * naxis2, cd2_1 * naxis1 + cd2_2 * naxis2),
                                   hypot(cd1_1 * naxis1 - cd1_2 * naxis2, cd2_1 * naxis1 - cd2_2 * naxis2)) / 2""",
        _outermost=f"radians(hypot({midpoint_u}, {midpoint_v}) + _half_diagonal)",
        _reach="if(is_tan, _half_diagonal, try_divide(_half_diagonal, sqrt(1 - _outermost * _outermost)))",
        _bounded="_reach < 90 AND middle_ra IS NOT NULL",
        center_ra="if(_bounded, middle_ra, crval1)",
        center_dec="if(_bounded, middle_dec, crval2)",
        search_radius=f"if(_bounded, _reach, 90) + {BOUNDARY_MARGIN}",
    )
    return frames_with_bounds.drop("middle_ra", "middle_dec")


def _ensure_cell_id(points: DataFrame) -> DataFrame:
    return points if "hid" in points.columns else with_cell(points)
