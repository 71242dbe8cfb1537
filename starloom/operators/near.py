"""Distance joins between two sets of positions within a small, fixed radius."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.cubes import MIN_CUBE_SIDE, cube_id, with_intersecting_cubes
from starloom.functions.numbers import double
from starloom.functions.sphere import (
    ARCSEC_PER_DEGREE,
    chord_length,
    great_circle_distance,
    unit_vector,
)
from starloom.plans.joins import hint_sort_merge
from starloom.plans.steps import Sql, add_columns

# Larger cubes replicate fewer rows across cube boundaries; smaller cubes compare fewer distant pairs.
CUBE_SIDE_IN_RADII = 16

SEPARATION = f"({great_circle_distance('ra', 'dec', 'near_ra', 'near_dec')} * {ARCSEC_PER_DEGREE})"


def as_partners(points: DataFrame) -> DataFrame:
    """Rename (ra, dec) to (near_ra, near_dec) for the right side of a `near_join`."""
    return points.withColumnsRenamed({"ra": "near_ra", "dec": "near_dec"})


def near_join(
    points: DataFrame,
    candidates: DataFrame,
    radius_arcsec: float,
    condition: Sql = "true",
    how: str = "inner",
) -> DataFrame:
    """Join points (ra, dec) to candidates (near_ra, near_dec) within `radius_arcsec` that satisfy `condition`.

    Each point is assigned to one cube, and each candidate is replicated to every cube in its search radius.
    All matches for a point therefore share a partition, so grouping by `home_cube` and the point's key needs
    no further shuffle. `SEPARATION` gives the angular distance of a joined row in arcseconds.
    """
    chord_radius = 1.001 * chord_length(radius_arcsec / ARCSEC_PER_DEGREE)
    side = max(CUBE_SIDE_IN_RADII * chord_radius, MIN_CUBE_SIDE)
    position = dict(
        zip(("near_x", "near_y", "near_z"), unit_vector("near_ra", "near_dec"))
    )
    lower_bounds = [f"{coordinate} - {double(chord_radius)}" for coordinate in position]
    upper_bounds = [f"{coordinate} + {double(chord_radius)}" for coordinate in position]
    replicated = with_intersecting_cubes(
        add_columns(candidates, **position), lower_bounds, upper_bounds, side
    ).drop(*position)
    # A cheap declination prefilter rejects most pairs in a cube before any trigonometry is evaluated.
    dec_filter = (
        f"abs(dec - near_dec) <= {double(1.001 * radius_arcsec / ARCSEC_PER_DEGREE)}"
    )
    join_condition = F.expr(
        f"home_cube = cube AND {dec_filter} AND {SEPARATION} <= {double(radius_arcsec)} AND ({condition})"
    )
    return (
        add_columns(points, home_cube=cube_id(unit_vector(), side))
        .join(hint_sort_merge(replicated), join_condition, how)
        .drop("cube")
    )


def plane_join(
    points: DataFrame, candidates: DataFrame, key: str, radius: float, side: float
) -> DataFrame:
    """Join points (u, v) to candidates (star_u, star_v) with the same `key` within a Euclidean distance of `radius`.

    Adds the offset (du, dv) from point to candidate, and the point's cell (square_u, square_v) in a grid
    with cell size `side`. The cell is part of the join key, so a large frame is distributed across many tasks.
    """
    for axis in "uv":
        min_cell, max_cell = (
            f"floor((star_{axis} {sign} {double(1.001 * radius)}) / {double(side)})"
            for sign in "-+"
        )
        candidates = add_columns(
            candidates,
            **{f"square_{axis}": f"explode(sequence({min_cell}, {max_cell}))"},
        )
    binned_points = add_columns(
        points, **{f"square_{axis}": f"floor({axis} / {double(side)})" for axis in "uv"}
    )
    pairs = add_columns(
        binned_points.join(hint_sort_merge(candidates), [key, "square_u", "square_v"]),
        du="star_u - u",
        dv="star_v - v",
    )
    return pairs.filter(f"du * du + dv * dv <= {double(radius**2)}")
