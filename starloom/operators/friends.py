"""Friends-of-friends clustering on the sphere, without enumerating all point pairs in dense regions.

Points are binned into cubes small enough that each is a clique: all its points are within the linking
length of each other. Only cubes then need linking, and each has a bounded number of neighbours regardless
of its point count. Two cubes are linked if their sample points are within the linking length, and the pair
is pruned if their bounding boxes are not. The few unresolved pairs are subdivided until one test applies.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame

from starloom.functions.cubes import (
    AXIS_BITS,
    cube_id,
    grid_position,
    pack,
    with_intersecting_cubes,
)
from starloom.functions.numbers import double
from starloom.functions.sphere import AXES, chord_length, with_unit_vector
from starloom.operators.components import with_component
from starloom.plans.joins import hint_sort_merge
from starloom.plans.lineage import checkpoint
from starloom.plans.steps import Sql, add_columns, add_column_suffix, aggregate_by

# Just under 1 / sqrt(3), so that a cube's diagonal is shorter than the linking length.
CLIQUE_SIDE = 0.577
SEARCH_SIDE = 8

# A box is split into 2**CUT_BITS parts per axis, or into one box per distinct position if it has few points.
CUT_BITS = 3
MAX_BRUTE_FORCE_POINTS = 128


def friends_of_friends(points: DataFrame, radius: float) -> DataFrame:
    """Add a `component` label shared by points (ra, dec) transitively connected by links of at most `radius` degrees."""
    link_length = chord_length(radius)
    binned_points = checkpoint(
        add_columns(
            with_unit_vector(points), clique=cube_id(AXES, CLIQUE_SIDE * link_length)
        )
    )
    return with_component(
        binned_points.drop(*AXES),
        "clique",
        _find_clique_edges(binned_points, link_length),
    ).drop("clique")


def _find_clique_edges(points: DataFrame, link_length: float) -> DataFrame:
    """Return edges (a, b) between cubes that have a pair of points within the linking length."""
    box_points = points.selectExpr("clique", "0L AS box", *AXES)
    pairs = _classify_box_pairs(
        _find_neighbour_pairs(
            _compute_bounding_boxes(box_points, ["clique", "box"]), link_length
        ),
        link_length,
    )
    edges = pairs.filter("linked").select("clique_a", "clique_b")
    unresolved_pairs = pairs.filter("NOT linked")
    for level in count(1):
        if unresolved_pairs.isEmpty():
            break
        box_points = _split_unresolved_boxes(
            box_points, unresolved_pairs, level, link_length
        )
        child_boxes = _compute_bounding_boxes(box_points, ["clique", "parent", "box"])
        parent_pairs = unresolved_pairs.selectExpr(
            "clique_a", "clique_b", "box_a AS parent_a", "box_b AS parent_b"
        )
        left_boxes = parent_pairs.join(
            add_column_suffix(child_boxes, "_a"), ["clique_a", "parent_a"]
        )
        pairs = _classify_box_pairs(
            left_boxes.join(
                add_column_suffix(child_boxes, "_b"), ["clique_b", "parent_b"]
            ),
            link_length,
        )
        new_edges = pairs.filter("linked").select("clique_a", "clique_b").distinct()
        edges = edges.union(new_edges)
        unresolved_pairs = pairs.filter("NOT linked").join(
            new_edges, ["clique_a", "clique_b"], "left_anti"
        )
    return edges.toDF("a", "b")


def _compute_bounding_boxes(box_points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the point count, per-axis bounds and one sample point for each box."""
    aggregations = {"n_points": "count(*)"}
    for axis in AXES:
        aggregations[f"low_{axis}"] = f"min({axis})"
        aggregations[f"high_{axis}"] = f"max({axis})"
        aggregations[f"sample_{axis}"] = f"min_by({axis}, xxhash64({', '.join(AXES)}))"
    return aggregate_by(box_points, keys, **aggregations)


def _find_neighbour_pairs(boxes: DataFrame, link_length: float) -> DataFrame:
    """Return the unique candidate pairs of top-level cubes that are close enough to be linked."""
    side = SEARCH_SIDE * link_length
    binned_boxes = add_columns(
        add_column_suffix(boxes, "_a"),
        cube=cube_id([f"low_{axis}_a" for axis in AXES], side),
    )
    lower_bounds = [
        f"low_{axis}_b - {double(1.001 * (1 + CLIQUE_SIDE) * link_length)}"
        for axis in AXES
    ]
    upper_bounds = [f"high_{axis}_b + {double(1.001 * link_length)}" for axis in AXES]
    replicated_boxes = with_intersecting_cubes(
        add_column_suffix(boxes, "_b"), lower_bounds, upper_bounds, side
    )
    return binned_boxes.join(hint_sort_merge(replicated_boxes), "cube").filter(
        "clique_a < clique_b"
    )


def _classify_box_pairs(pairs: DataFrame, link_length: float) -> DataFrame:
    """Drop box pairs that are too far apart, and set `linked` where the sample points are within the linking length."""

    def within_link_length(deltas: Sequence[Sql]) -> Sql:
        return f"{' + '.join(f'pow({delta}, 2)' for delta in deltas)} <= {double(link_length**2)}"

    gaps = [
        f"greatest(0, low_{axis}_a - high_{axis}_b, low_{axis}_b - high_{axis}_a)"
        for axis in AXES
    ]
    sample_deltas = [f"sample_{axis}_a - sample_{axis}_b" for axis in AXES]
    pair_cols = [
        f"{name}_{suffix}" for suffix in "ab" for name in ("clique", "box", "n_points")
    ]
    return checkpoint(
        pairs.filter(within_link_length(gaps)).selectExpr(
            *pair_cols, f"{within_link_length(sample_deltas)} AS linked"
        )
    )


def _split_unresolved_boxes(
    box_points: DataFrame, unresolved_pairs: DataFrame, level: int, link_length: float
) -> DataFrame:
    """Subdivide unresolved boxes, returning their points with the previous box as `parent` and the child as `box`."""
    boxes_to_split = unresolved_pairs.selectExpr(
        "stack(2, clique_a, box_a, n_points_a, clique_b, box_b, n_points_b) AS (clique, parent, n_points)"
    ).distinct()
    box_id = f"xxhash64({', '.join(AXES)}, {level})"
    if level * CUT_BITS <= AXIS_BITS:
        bins_per_axis = 2 ** (level * CUT_BITS)
        bin_id = pack(
            [
                f"floor({grid_position(axis, CLIQUE_SIDE * link_length)} % 1 * {bins_per_axis})"
                for axis in AXES
            ]
        )
        box_id = f"if(n_points <= {MAX_BRUTE_FORCE_POINTS}, {box_id}, {bin_id})"
    return add_columns(
        box_points.selectExpr("clique", "box AS parent", *AXES).join(
            boxes_to_split, ["clique", "parent"]
        ),
        box=box_id,
    )
