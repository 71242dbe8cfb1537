"""A cubic grid enclosing the unit sphere, for spatial joins with a small, fixed radius.

Unlike HEALPix cells, cubes can have any size, and a neighbour's ID is found by adding a constant offset.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from starloom.functions.numbers import double
from starloom.plans.steps import Sql, add_columns, add_columns_with_barrier

AXIS_BITS = 21
MIN_CUBE_SIDE = 2 / (2**AXIS_BITS - 4)


def pack(indices: Sequence[Sql]) -> Sql:
    """Pack three grid indices into a single integer."""
    return (
        "("
        + " + ".join(
            f"shiftleft({index}, {AXIS_BITS * axis})"
            for axis, index in enumerate(indices)
        )
        + ")"
    )


def grid_position(coordinate: Sql, cube_side: float) -> Sql:
    """Convert a coordinate to grid units, measured from the grid's corner. The grid has a one-cube margin."""
    if cube_side < MIN_CUBE_SIDE:
        raise ValueError(f"Cubes of side {cube_side} are too small to number.")
    return f"(({coordinate} + 1) / {double(cube_side)} + 1)"


def cube_id(point: Sequence[Sql], cube_side: float) -> Sql:
    """Return the ID of the cube containing a point. The ID is non-nullable, so joins skip the null check."""
    return f"coalesce({pack([f'floor({grid_position(coordinate, cube_side)})' for coordinate in point])}, -1)"


def with_intersecting_cubes(
    df: DataFrame, box_min: Sequence[Sql], box_max: Sequence[Sql], cube_side: float
) -> DataFrame:
    """Explode each row into one row per `cube` that its bounding box intersects. Boxes must not exceed a cube in size."""
    corner_offsets = ", ".join(
        pack(corner) for corner in product(("0L", "1L"), repeat=3)
    )
    cube_bounds = add_columns_with_barrier(
        df, low_cube=cube_id(box_min, cube_side), high_cube=cube_id(box_max, cube_side)
    )
    intersections = add_columns(
        cube_bounds, corner=f"explode(array({corner_offsets}))"
    ).filter("corner & (high_cube - low_cube) = corner")
    return add_columns(intersections, cube="low_cube + corner").drop(
        "low_cube", "high_cube", "corner"
    )
