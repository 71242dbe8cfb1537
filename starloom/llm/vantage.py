"""Exact Hamming-distance self-joins of 64-bit fingerprints using vantage-point trees.

Each node picks one fingerprint as its vantage point and splits its fingerprints at the median distance to it.
By the triangle inequality, fingerprints within `radius` of each other differ by at most `radius` in that
distance. The inner branch therefore extends `radius` past the split, and the two branches are never compared.

The cost of such a tree is the overlap between branches, which grows with the radius. Fingerprints within 3 bits are
within 1 bit in their upper or lower half, so two trees are built, one per half. This reduces the replication
factor from about s**0.58 to 2 * s**0.23, where s is the number of fingerprints divided by the shard size.
A node whose fingerprints barely differ in its half falls back to using all bits.

The upper levels are built with DataFrame operations and yield overlapping shards; each task builds the rest locally.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.operators.components import union_sets
from starloom.plans.joins import broadcast_if_small
from starloom.plans.lineage import checkpoint, delete_materialised
from starloom.plans.session import get_parallelism
from starloom.plans.steps import add_columns, aggregate_by

SHARD_ROWS = 100_000
LEAF_ROWS = 256
COMPARISON_BATCH_SIZE = 1 << 20

FULL_MASK = -1
HALF_MASKS = (2**32 - 1, -(2**32))


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return every pair a < b of distinct `fingerprint` values that differ in at most `max_distance` bits."""
    pairs = _search_shards(
        fingerprints, max_distance, shard_rows, _distinct_pairs
    ).distinct()
    return add_columns(pairs, distance="bit_count(a ^ b)")


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return edges (a, b) with the same connected components as `find_close_pairs`, but fewer edges than rows per shard."""
    return _search_shards(fingerprints, max_distance, shard_rows, _spanning_forest)


def _search_shards(
    fingerprints: DataFrame, max_distance: int, shard_rows: int, reduce_pairs
) -> DataFrame:
    distinct_fingerprints = fingerprints.select("fingerprint").dropna().distinct()
    roots = distinct_fingerprints.selectExpr(
        "fingerprint", f"explode(array({HALF_MASKS[0]}L, {HALF_MASKS[1]}L)) AS half"
    )
    shards = _build_shards(add_columns(roots, node="half"), max_distance, shard_rows)
    n_tasks = max(
        get_parallelism(shards.sparkSession), shards.count() // (10 * SHARD_ROWS)
    )

    def search(shard: pa.Table) -> pa.Table:
        points = np.sort(shard["fingerprint"].to_numpy())
        a, b = reduce_pairs(
            len(points),
            _find_leaf_pairs(
                points.view(np.uint64), shard["half"][0].as_py(), max_distance
            ),
        )
        return pa.table({"a": points[a], "b": points[b]})

    return (
        shards.repartition(n_tasks, "half", "node")
        .groupBy("half", "node")
        .applyInArrow(search, "a long, b long")
    )


def _build_shards(members: DataFrame, max_distance: int, shard_rows: int) -> DataFrame:
    """Split nodes level by level until each has at most `shard_rows` members or lies within one radius."""
    leaf_dfs = []
    members = checkpoint(members)
    for level in count():
        splits = _choose_splits(members, level, max_distance, shard_rows)
        if splits is None:
            return reduce(DataFrame.unionByName, leaf_dfs, members)
        leaf_dfs.append(checkpoint(members.join(splits, "node", "left_anti")))
        with_distances = add_columns(
            members.join(splits, "node"),
            distance="bit_count((fingerprint ^ vantage) & mask)",
        )
        branches = with_distances.selectExpr(
            "*", "explode(array(false, true)) AS is_outer"
        ).filter("if(is_outer, distance >= cut, distance < cut + radius)")
        child_members = checkpoint(
            branches.selectExpr(
                "fingerprint", "half", "xxhash64(node, is_outer) AS node"
            )
        )
        delete_materialised(members)
        members = child_members


def _choose_splits(
    members: DataFrame, level: int, max_distance: int, shard_rows: int
) -> DataFrame | None:
    """Return the `vantage`, `mask`, `radius` and threshold (`cut`) of each node to split, or None if there are none."""
    vantage_expr = f"min_by(fingerprint, xxhash64(fingerprint, {level}))"
    nodes = aggregate_by(members, ["node"], n_rows="count(*)", vantage=vantage_expr)
    oversized = checkpoint(nodes.filter(f"n_rows > {shard_rows}"))
    if (n_oversized := oversized.count()) == 0:
        return None
    with_masks = members.join(
        broadcast_if_small(oversized, n_oversized), "node"
    ).selectExpr(
        "*",
        f"stack(2, half, {max_distance // 2}, {FULL_MASK}L, {max_distance}) AS (mask, radius)",
    )
    distance_stats = aggregate_by(
        add_columns(with_masks, distance="bit_count((fingerprint ^ vantage) & mask)"),
        ["node", "vantage", "mask", "radius"],
        middle="percentile(distance, 0.5)",
        farthest="max(distance)",
        spread="stddev_pop(distance)",
    )
    # Each branch excludes at least one fingerprint: either the vantage point or the point farthest from it.
    candidates = add_columns(
        distance_stats.filter("farthest > radius"),
        cut="greatest(1, least(ceil(middle - radius / 2), farthest - radius))",
    )
    best_split_expr = (
        "max_by(struct(vantage, mask, radius, cut), spread / (radius + 0.5))"
    )
    splits = checkpoint(
        aggregate_by(candidates, ["node"], best=best_split_expr).select(
            "node", "best.*"
        )
    )
    return None if splits.isEmpty() else broadcast_if_small(splits, n_oversized)


def _find_leaf_pairs(
    points: np.ndarray, half_mask: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Build a shard's subtree and yield each leaf's pairs within `max_distance` as indices into `points`."""
    mask_options = [
        (np.uint64(half_mask % 2**64), max_distance // 2),
        (np.uint64(FULL_MASK % 2**64), max_distance),
    ]
    sample_index = partial(np.random.default_rng(0).integers, 0)
    pending = [np.arange(len(points))]
    while pending:
        indices = pending.pop()
        node_points = points[indices]
        for mask, radius in 2 * mask_options if len(indices) > LEAF_ROWS else ():
            distances = np.bitwise_count(
                (node_points ^ node_points[sample_index(len(node_points))]) & mask
            )
            threshold = max(
                1,
                int(np.bincount(distances).cumsum().searchsorted(len(node_points) / 2))
                - radius // 2,
            )
            inner = indices[distances < threshold + radius]
            outer = indices[distances >= threshold]
            if len(inner) ** 2 + len(outer) ** 2 < len(indices) ** 2:
                pending += [inner, outer]
                break
        else:
            batch_rows = max(1, COMPARISON_BATCH_SIZE // len(node_points))
            for start in range(0, len(node_points), batch_rows):
                distances = np.bitwise_count(
                    node_points[start : start + batch_rows, None] ^ node_points[start:]
                )
                a, b = np.divmod(
                    np.flatnonzero(distances <= max_distance), distances.shape[1]
                )
                yield indices[start + a[a < b]], indices[start + b[a < b]]


def _distinct_pairs(
    _: int, found: Iterator[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    return np.unique(
        np.concatenate([np.stack(pairs) for pairs in found], axis=1), axis=1
    )


def _spanning_forest(
    n_points: int, found: Iterator[tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    roots = np.arange(n_points)
    pair_buffer = []
    n_buffered = 0
    for pairs in found:
        if n_buffered > COMPARISON_BATCH_SIZE:
            roots = union_sets(roots, *np.concatenate(pair_buffer, axis=1))
            pair_buffer = []
            n_buffered = 0
        pair_buffer.append(np.stack(pairs))
        n_buffered += len(pairs[0])
    roots = union_sets(roots, *np.concatenate(pair_buffer, axis=1))
    non_roots = np.flatnonzero(roots != np.arange(n_points))
    return non_roots, roots[non_roots]
