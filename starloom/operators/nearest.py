"""Exact k-nearest-neighbour join on the sphere, using branch and bound over HEALPix cells.

Each cell is summarised by its point count and bounding box. Any cell with at least k points gives an
upper bound on a centre's search radius, and cells entirely beyond that bound are pruned.
The remaining dense cells are subdivided and pruned again, so each centre is compared with only
a few cells' worth of points, even in sparse regions or next to a dense cluster.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from starloom.functions.healpix import (
    CELL_RADIUS_SCALE,
    ancestor_cell,
    compute_disc_cover,
    with_cell,
)
from starloom.functions.sphere import AXES, with_unit_vector
from starloom.operators.cones import CENTRE_DISTANCE_EXPR, BOUNDARY_MARGIN
from starloom.plans.joins import broadcast_if_small, join_group_summary, hint_sort_merge
from starloom.plans.lineage import checkpoint
from starloom.plans.session import get_parallelism
from starloom.plans.steps import add_columns, aggregate_by, top_n_per_group

# Cells at these orders are aggregated for the whole sky. Finer orders are computed on demand.
PYRAMID_ORDERS = (1, 3, 5, 7, 9)
FINEST_ORDER = 15
SPLIT_ORDERS = 2
DENSE_CELL_CONDITION = f"n_points > 1000 AND cell_order < {FINEST_ORDER}"

# Splitting requires a scan of the points. Up to this many pairs from dense cells are cheaper to compare directly.
PAIRS_PER_CORE = 1_000_000

CENTRE_KEYS = ["center_ra", "center_dec"]
CELL_KEYS = ["cell_order", "hid"]
AXIS_BOUNDS = [(bound, axis) for bound in ("min", "max") for axis in AXES]
BOX_AGGREGATES = {
    "n_points": "count(*)",
    **{f"{bound}_{axis}": f"{bound}({axis})" for bound, axis in AXIS_BOUNDS},
}

# Minimum and maximum Euclidean distance from a centre to a cell's bounding box.
MIN_BOX_DISTANCE = f"sqrt({' + '.join(f'pow(greatest(0, min_{axis} - {axis}, {axis} - max_{axis}), 2)' for axis in AXES)})"
MAX_BOX_DISTANCE = f"sqrt({' + '.join(f'pow(greatest({axis} - min_{axis}, max_{axis} - {axis}), 2)' for axis in AXES)})"


def nearest_join(
    centres: DataFrame,
    points: DataFrame,
    id_col: str,
    k: int,
    rank_col: str,
    pairs_per_core: int = PAIRS_PER_CORE,
) -> DataFrame:
    """Join each centre (center_ra, center_dec) to its `k` nearest points (ra, dec), breaking ties by lowest id.

    Adds `id_col`, `distance` in degrees and `rank_col`. Centres are deduplicated before the search, and
    only the first k points at any one position are considered.
    """
    indexed_points = with_cell(
        with_unit_vector(points.select(id_col, "ra", "dec")),
        name="finest",
        order=FINEST_ORDER,
    )
    frontier = _prune_frontier(
        _find_candidate_cells(
            centres.select(*CENTRE_KEYS).distinct(), _build_pyramid(indexed_points), k
        ),
        k,
    )
    while True:
        stats_df = aggregate_by(
            frontier,
            ["cell_order"],
            n_cells="count(*)",
            load=f"sum(if({DENSE_CELL_CONDITION}, n_points, 0))",
        )
        level_stats = stats_df.collect()
        n_cells = sum(level.n_cells for level in level_stats)
        if sum(level.load for level in level_stats) <= pairs_per_core * get_parallelism(
            points.sparkSession
        ):
            break
        dense_orders = [level.cell_order for level in level_stats if level.load]
        dense_cells = frontier.filter(DENSE_CELL_CONDITION)
        subcells = _split_dense_cells(
            dense_cells,
            _filter_points_in_cells(indexed_points, dense_cells, dense_orders, n_cells),
        )
        frontier = _prune_frontier(
            frontier.filter(f"NOT ({DENSE_CELL_CONDITION})").unionByName(subcells), k
        )

    cell_points = _filter_points_in_cells(
        indexed_points,
        frontier,
        [level.cell_order for level in level_stats] or [0],
        n_cells,
    )
    candidates = top_n_per_group(
        cell_points.select(*CELL_KEYS, id_col, "ra", "dec"),
        [*CELL_KEYS, "ra", "dec"],
        id_col,
        k,
        rank_col,
    )
    pairs = candidates.join(
        broadcast_if_small(frontier.select(*CENTRE_KEYS, *CELL_KEYS), n_cells),
        CELL_KEYS,
    )
    distances = pairs.selectExpr(
        *CENTRE_KEYS, id_col, f"{CENTRE_DISTANCE_EXPR} AS distance"
    )
    return join_group_summary(
        centres,
        top_n_per_group(distances, CENTRE_KEYS, f"distance, {id_col}", k, rank_col),
        CENTRE_KEYS,
    )


def _explode_parent_cells(
    df: DataFrame, cell_col: str, order: int, parent_orders: Iterable[int]
) -> DataFrame:
    """Explode each row into one row per parent order, adding cell_order and the parent cell as hid."""
    exploded = add_columns(
        df, cell_order=f"explode(array({', '.join(map(str, parent_orders))}))"
    )
    return add_columns(exploded, hid=ancestor_cell(cell_col, order, "cell_order"))


def _build_pyramid(indexed_points: DataFrame) -> DataFrame:
    """Compute the point count and bounding box of every non-empty cell at `PYRAMID_ORDERS`."""
    order = max(PYRAMID_ORDERS)
    base = aggregate_by(
        add_columns(indexed_points, base=ancestor_cell("finest", FINEST_ORDER, order)),
        ["base"],
        **BOX_AGGREGATES,
    )
    extents = {
        f"{bound}_{axis}": f"{bound}({bound}_{axis})" for bound, axis in AXIS_BOUNDS
    }
    return checkpoint(
        aggregate_by(
            _explode_parent_cells(base, "base", order, PYRAMID_ORDERS),
            CELL_KEYS,
            n_points="sum(n_points)",
            **extents,
        )
    )


def _find_candidate_cells(centres: DataFrame, pyramid: DataFrame, k: int) -> DataFrame:
    """Bound each centre's search radius by its enclosing cells, and return the cells in range at a matching order."""
    order = max(PYRAMID_ORDERS)
    enclosing_cells = _explode_parent_cells(
        with_cell(with_unit_vector(centres, *CENTRE_KEYS), *CENTRE_KEYS, "base", order),
        "base",
        order,
        PYRAMID_ORDERS,
    )
    cell_boxes = enclosing_cells.join(
        hint_sort_merge(pyramid.filter(f"n_points >= {k}")), CELL_KEYS, "left"
    )
    # If no enclosing cell has k points, the minimum is null and `least` skips it, so the whole sky is searched.
    radius = f"degrees(2 * asin(least(min(if(n_points IS NULL, NULL, {MAX_BOX_DISTANCE})) / 2, 1))) + {BOUNDARY_MARGIN}"
    when_clauses = " ".join(
        f"WHEN search_radius > {CELL_RADIUS_SCALE / 2**level}D THEN {level}"
        for level in PYRAMID_ORDERS
    )
    discs = add_columns(
        aggregate_by(cell_boxes, [*CENTRE_KEYS, *AXES], search_radius=radius),
        cell_order=f"CASE {when_clauses} ELSE {order} END",
    )
    return (
        compute_disc_cover(discs, "cell_order")
        .select(*CENTRE_KEYS, *AXES, *CELL_KEYS)
        .join(hint_sort_merge(pyramid), CELL_KEYS)
    )


def _prune_frontier(frontier: DataFrame, k: int) -> DataFrame:
    upper_bound = f"min(if(n_points >= {k}, {MAX_BOX_DISTANCE}, 2)) OVER (PARTITION BY {', '.join(CENTRE_KEYS)})"
    return checkpoint(
        add_columns(frontier, proven=upper_bound)
        .filter(f"{MIN_BOX_DISTANCE} <= proven + 1e-12")
        .drop("proven")
    )


def _filter_points_in_cells(
    indexed_points: DataFrame, cells: DataFrame, orders: Iterable[int], n_cells: int
) -> DataFrame:
    target_cells = broadcast_if_small(cells.select(*CELL_KEYS), n_cells)
    return _explode_parent_cells(indexed_points, "finest", FINEST_ORDER, orders).join(
        target_cells, CELL_KEYS, "left_semi"
    )


def _split_dense_cells(dense_cells: DataFrame, cell_points: DataFrame) -> DataFrame:
    """Replace each centre's dense cells with their non-empty subcells."""
    subcell_id = ancestor_cell("finest", FINEST_ORDER, f"(cell_order + {SPLIT_ORDERS})")
    subcells = aggregate_by(
        add_columns(cell_points, part=subcell_id),
        [*CELL_KEYS, "part"],
        **BOX_AGGREGATES,
    )
    joined = dense_cells.select(*CENTRE_KEYS, *AXES, *CELL_KEYS).join(
        hint_sort_merge(subcells), CELL_KEYS
    )
    return joined.selectExpr(
        *CENTRE_KEYS,
        *AXES,
        f"cell_order + {SPLIT_ORDERS} AS cell_order",
        "part AS hid",
        *BOX_AGGREGATES,
    )
