"""Exact near-duplicate detection for embeddings using a dual-tree traversal of a cover tree.

Spark builds and traverses the top levels of the tree. An oversized node is split with an epsilon-net at half its
radius, and node pairs are expanded level by level by joining on the parent. A pair is pruned when its covering radii
rule out any link, and accepted without comparing its points when they guarantee every link. Each remaining pair of
blocks is compared inside a task, using per-block cover trees. Identical unit vectors are deduplicated first.

Pruning effectiveness depends on the data. Clustered vectors prune well. Uniformly distributed high-dimensional
vectors are nearly equidistant, so any exact method has to compare most block pairs. Runtime is then quadratic in
the input size, but disk usage is not: tasks read the materialised trees instead of copying them for each pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.batches import with_kernel_columns, lengths_to_offsets
from starloom.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    chord_distance,
    summarise_links,
    find_linked_nodes,
    build_epsilon_net,
    squared_distances,
)
from starloom.operators.components import with_component
from starloom.plans.joins import (
    join_group_summary,
    hint_sort_merge,
    split_by_group_size,
)
from starloom.plans.lineage import checkpoint, delete_materialised, stash
from starloom.plans.session import get_parallelism
from starloom.plans.steps import (
    add_columns,
    first_row_per_group,
    add_column_suffix,
    aggregate_by,
    top_n_per_group,
)

MIN_COSINE = 0.9
BLOCK_POINTS = 8192

# An oversized node gets at most MAX_FAN_OUT child centres, chosen from its first NET_SAMPLE_SIZE points in hash order.
# Every point is then assigned to its nearest centre before radii are computed, so sampling only affects performance.
MAX_FAN_OUT = 64
NET_SAMPLE_SIZE = 512

# Shuffle-join trees to block pairs only if the average number of copies per tree is within this limit.
MAX_TREE_COPIES = 3
# Otherwise cross join: each task compares two partitions of materialised trees with about this many points each.
POINTS_PER_PARTITION = 32_768


def _distance_expr(a: str, b: str) -> str:
    return f"sqrt(aggregate(zip_with({a}, {b}, (x, y) -> (x - y) * (x - y)), 0d, (total, square) -> total + square))"


@dataclass(frozen=True)
class TraversalResult:
    """The output of the distributed traversal of the tree's top levels."""

    rows: DataFrame
    """Each input vec_id with its `point`: the smallest vec_id with the same unit vector, or null if it is invalid."""
    points: DataFrame
    """Each point with its `weight` (row count) and the `path` of nodes that cover it."""
    whole: DataFrame
    """Fully linked node pairs, in which every pair of points meets the threshold."""
    blocks: DataFrame
    """Candidate block pairs to compare, as `tree_a` and `tree_b`; `tree_b` is null for a self-comparison."""


def group_near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, block_points: int = BLOCK_POINTS
) -> DataFrame:
    """Group rows (vec_id, embedding) into connected components of near-duplicates.

    Two rows are linked if their cosine similarity, computed in double precision, is at least `min_cosine`.

    Returns one row per input row with: vec_id; n_links, the number of other rows linked to it; component_id, the
    smallest vec_id in its component; and kept, true if vec_id equals component_id. Other input columns are ignored.

    Null, empty and zero vectors, and vectors with a null or non-finite element, have no links. Vectors of different
    dimensions are never linked. A row with a null vec_id has no links and is kept. Duplicate rows are linked to each
    other and are all returned. Empty input produces an empty result.
    """
    traversal = _traverse(vectors, min_cosine, block_points)
    block_links = traversal.blocks.mapInArrow(
        partial(_summarise_links, min_cosine), "point long, weight long, partner long"
    )
    node_links = traversal.whole.selectExpr(
        "node_a AS node", "weight_b AS weight", "point_b AS partner"
    ).union(
        traversal.whole.filter("node_a != node_b").select(
            "node_b", "weight_a", "point_a"
        )
    )
    # Every partner of a node is linked to all of the node's points, so one edge per point preserves connectivity.
    node_totals = aggregate_by(
        node_links, ["node"], weight="sum(weight)", partner="min(partner)"
    )
    inherited_links = join_group_summary(
        traversal.points.selectExpr("point", "explode(path) AS node"),
        node_totals,
        ["node"],
    )
    links = stash(block_links.unionByName(inherited_links.drop("node")))
    edges = links.selectExpr("point AS a", "partner AS b").union(
        traversal.whole.select("point_a", "point_b")
    )

    link_counts = aggregate_by(links, ["point"], n_links="sum(weight) - 1")
    labelled = checkpoint(
        with_component(link_counts, "point", edges.filter("a != b").distinct())
    )
    point_components = join_group_summary(
        labelled,
        aggregate_by(labelled, ["component"], smallest="min(point)"),
        ["component"],
    )
    valid_rows = join_group_summary(
        traversal.rows.filter("point IS NOT NULL"), point_components, ["point"]
    )
    result = valid_rows.unionByName(
        traversal.rows.filter("point IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(smallest, vec_id) AS component_id",
    )
    return add_columns(result, kept="vec_id <=> component_id")


def find_similar_pairs(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, block_points: int = BLOCK_POINTS
) -> DataFrame:
    """Return every linked pair (a, b) with a < b, identifying each distinct unit vector by its smallest vec_id.

    Links are defined as in `group_near_duplicate_vectors`, which avoids enumerating them: the number of links in a
    dense cluster is quadratic in its size.
    """
    traversal = _traverse(vectors, min_cosine, block_points)
    members = traversal.points.selectExpr("explode(path) AS node", "point AS member")
    member_pairs = traversal.whole.join(
        add_column_suffix(members, "_a"), "node_a"
    ).join(add_column_suffix(members, "_b"), "node_b")
    pairs = traversal.blocks.mapInArrow(
        partial(_list_links, min_cosine), "a long, b long"
    ).union(
        member_pairs.filter("node_a != node_b OR member_a < member_b").select(
            "member_a", "member_b"
        )
    )
    return pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")


def _traverse(
    vectors: DataFrame, min_cosine: float, block_points: int
) -> TraversalResult:
    if not -1 < min_cosine < 1:
        raise ValueError(
            f"The cosine threshold must lie between -1 and 1, not at {min_cosine}."
        )
    reach = chord_distance(min_cosine)
    inputs = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "if(vec_id IS NOT NULL, embedding, NULL) AS embedding",
    )
    unit_vectors = with_kernel_columns(
        inputs,
        _normalise,
        "unit array<double>",
        ["cast(embedding AS array<double>)"],
        drop=["embedding"],
    )
    rows, points = _deduplicate_unit_vectors(unit_vectors)
    points, levels = _build_top_tree(points, block_points)

    terminal_pairs = []
    pairs = levels[0].selectExpr("node AS parent_a", "node AS parent_b")
    for level in levels:
        child_pairs = pairs.join(add_column_suffix(level, "_a"), "parent_a").join(
            add_column_suffix(level, "_b"), "parent_b"
        )
        pair_distances = add_columns(
            child_pairs.filter("parent_a != parent_b OR node_a <= node_b"),
            gap=_distance_expr("centre_a", "centre_b"),
            is_whole=f"gap + radius_a + radius_b <= {reach - DISTANCE_TOLERANCE}d",
            is_settled="is_whole OR is_block_a AND is_block_b",
        )
        candidate_pairs = stash(
            pair_distances.filter(
                f"gap - radius_a - radius_b <= {reach + DISTANCE_TOLERANCE}d"
            ).drop("centre_a", "centre_b")
        )
        terminal_pairs.append(candidate_pairs.filter("is_settled"))
        pairs = candidate_pairs.filter("NOT is_settled").selectExpr(
            "node_a AS parent_a", "node_b AS parent_b"
        )
    pairs = reduce(DataFrame.unionByName, terminal_pairs)
    traversal = TraversalResult(
        rows,
        stash(points.drop("unit")),
        pairs.filter("is_whole"),
        _with_trees(pairs, points, reach),
    )
    delete_materialised(points)
    return traversal


def _deduplicate_unit_vectors(unit_vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the row-to-point mapping and the distinct points, assigned to their root nodes.

    Only vectors that share a hash are compared.
    """
    unit_vectors = checkpoint(add_columns(unit_vectors, digest="xxhash64(unit)"))
    singletons, duplicate_candidates = split_by_group_size(
        unit_vectors.dropna(), "digest", 1
    )
    points = singletons.selectExpr("unit", "vec_id AS point", "1L AS weight")
    rows = singletons.selectExpr("vec_id", "vec_id AS point").union(
        unit_vectors.filter("unit IS NULL").selectExpr("vec_id", "NULL")
    )
    if duplicate_candidates is not None:
        deduplicated = aggregate_by(
            duplicate_candidates,
            ["digest", "unit"],
            point="min(vec_id)",
            weight="count(*)",
        )
        points = points.unionByName(deduplicated.drop("digest"))
        rows = rows.union(
            join_group_summary(
                duplicate_candidates, deduplicated, ["digest", "unit"]
            ).select("vec_id", "point")
        )
    materialised = stash(rows), stash(
        add_columns(
            points, node="xxhash64(size(unit))", path="array(node)", parent="node"
        )
    )
    delete_materialised(unit_vectors)
    return materialised


def _build_top_tree(
    points: DataFrame, block_points: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split nodes until every leaf is a block of at most `block_points` points.

    Returns the points and the nodes of each level. A block appears in the next level as its own child.
    """
    levels = []
    while True:
        hash_order = f"xxhash64(point, {len(levels)})"
        centre_rows = first_row_per_group(
            points, ["node"], f"node = xxhash64(parent, point) DESC, {hash_order}"
        )
        # Materialise for accurate size statistics, so a small centres table is broadcast and points are not shuffled.
        centres = stash(
            centre_rows.selectExpr("node", "parent", "point", "unit AS centre")
        )
        node_stats = aggregate_by(
            join_group_summary(points, centres.select("node", "centre"), ["node"]),
            ["node"],
            n_points="count(*)",
            weight="sum(weight)",
            radius=f"max({_distance_expr('unit', 'centre')})",
        )
        levels.append(
            stash(
                add_columns(
                    centres.join(node_stats, "node"),
                    is_block=f"n_points <= {block_points}",
                )
            )
        )
        delete_materialised(centres)
        oversized_nodes = levels[-1].filter("NOT is_block")
        if oversized_nodes.isEmpty():
            return points, levels
        next_level_points = stash(
            _split_oversized_nodes(points, oversized_nodes, hash_order, block_points)
        )
        delete_materialised(points)
        points = next_level_points


def _split_oversized_nodes(
    points: DataFrame, oversized_nodes: DataFrame, draw: str, block_points: int
) -> DataFrame:
    """Reassign the points of oversized nodes to their nearest new child, salting by slice to limit group size."""
    split_plans = oversized_nodes.selectExpr(
        "node", "point AS head", f"ceil(n_points / {block_points}) AS n_slices"
    )
    points_with_plan = join_group_summary(
        points.drop("parent"), split_plans, ["node"], "left"
    )
    to_reassign = points_with_plan.filter("n_slices IS NOT NULL")
    sample = top_n_per_group(
        to_reassign, ["node"], f"point = head DESC, {draw}", NET_SAMPLE_SIZE, "place"
    )
    child_centres = sample.groupBy("node").applyInArrow(_choose_centres, sample.schema)
    replicated_centres = checkpoint(child_centres).selectExpr(
        "node", "explode(sequence(0, n_slices - 1)) AS slice", "point", "unit"
    )
    salted_points = to_reassign.selectExpr(
        "node",
        "pmod(xxhash64(point), n_slices) AS slice",
        "unit",
        "point",
        "weight",
        "path",
    )
    reassigned = (
        salted_points.groupBy("node", "slice")
        .cogroup(replicated_centres.groupBy("node", "slice"))
        .applyInArrow(
            _assign_nearest_centre, add_columns(salted_points, centre="point").schema
        )
    )
    common_columns = ("unit", "point", "weight", "node AS parent")
    child_id_expr = "xxhash64(node, centre)"
    unchanged = points_with_plan.filter("n_slices IS NULL").selectExpr(
        *common_columns, "node", "path"
    )
    return unchanged.union(
        reassigned.selectExpr(
            *common_columns, child_id_expr, f"path || array({child_id_expr})"
        )
    )


def _with_trees(pairs: DataFrame, points: DataFrame, reach: float) -> DataFrame:
    """Build each block's cover tree once and join the trees to the pairs that still need comparing."""

    def build_block_tree(block: pa.Table) -> pa.Table:
        block = block.sort_by("point")
        tree = CoverTree.build(
            block["point"].to_numpy(),
            block["weight"].to_numpy(),
            _to_matrix(block),
            reach,
        )
        return pa.table({"node": block["node"][:1], "tree": [tree.to_bytes()]})

    n_points = points.count()
    n_tasks = max(get_parallelism(points.sparkSession), n_points // BLOCK_POINTS)
    blocks = (
        points.select("node", "point", "weight", "unit")
        .repartition(n_tasks, "node")
        .groupBy("node")
    )
    trees = blocks.applyInArrow(build_block_tree, "node long, tree binary")
    candidate_pairs = pairs.filter("NOT is_whole")
    n_replicated_points, n_pairs = candidate_pairs.selectExpr(
        "coalesce(sum(n_points_a), 0)", "count(*)"
    ).first()
    if n_replicated_points <= MAX_TREE_COPIES * n_points:
        tree_pairs = _shuffle_join_trees(
            candidate_pairs.select("node_a", "node_b"), checkpoint(trees)
        )
    else:
        n_target_tasks = min(n_pairs, 4 * get_parallelism(points.sparkSession))
        tree_pairs = _cross_join_trees(
            candidate_pairs,
            trees,
            max(math.isqrt(n_target_tasks), n_points // POINTS_PER_PARTITION),
        )
    return tree_pairs.selectExpr(
        "tree_a", "if(node_a != node_b, tree_b, NULL) AS tree_b"
    )


def _shuffle_join_trees(pairs: DataFrame, trees: DataFrame) -> DataFrame:
    """Attach a copy of both trees to each pair using sort-merge joins."""
    return pairs.join(hint_sort_merge(add_column_suffix(trees, "_a")), "node_a").join(
        hint_sort_merge(add_column_suffix(trees, "_b")), "node_b"
    )


def _cross_join_trees(
    pairs: DataFrame, trees: DataFrame, n_partitions: int
) -> DataFrame:
    """Cross join the checkpointed trees with themselves and filter to `pairs`, avoiding per-pair shuffle writes."""
    partners = aggregate_by(
        pairs.withColumnRenamed("node_a", "node"),
        ["node"],
        partners="collect_list(node_b)",
    )
    checkpointed = checkpoint(
        trees.join(hint_sort_merge(partners), "node", "left").repartition(n_partitions)
    )
    tree_pairs = add_column_suffix(checkpointed, "_a").crossJoin(
        add_column_suffix(checkpointed.drop("partners"), "_b").hint(
            "shuffle_replicate_nl"
        )
    )
    return tree_pairs.filter("array_contains(partners_a, node_b)")


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["unit"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _normalise(vectors: pa.ListArray) -> list[pa.Array]:
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    row_indices = np.repeat(np.arange(len(vectors)), lengths)
    max_abs = np.zeros(len(vectors))
    with np.errstate(all="ignore"):
        np.maximum.at(max_abs, row_indices, np.abs(values))
        # Scaling by a power of two is exact, and prevents overflow when squaring extreme values.
        values = np.ldexp(values, -np.frexp(max_abs)[1][row_indices])
        normalised = (
            values
            / np.sqrt(np.bincount(row_indices, values**2, len(vectors)))[row_indices]
            + 0.0
        )
    is_invalid = ~(np.isfinite(max_abs) & (max_abs > 0))
    return [
        pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), normalised, mask=pa.array(is_invalid)
        )
    ]


def _choose_centres(sample: pa.Table) -> pa.Table:
    """Select child centres from an epsilon-net of the sample, with epsilon set to half its radius.

    The node's own centre comes first, followed by the centres of the cells with the most points.
    """
    sample = sample.sort_by("place")
    offsets = _to_matrix(sample) - _to_matrix(sample)[0]
    offsets /= np.abs(offsets).max()
    centres, cell_sizes = np.unique(
        build_epsilon_net(offsets, np.linalg.norm(offsets, axis=1).max() / 2),
        return_counts=True,
    )
    n_children = min(MAX_FAN_OUT, 2 * sample["n_slices"][0].as_py())
    return sample.take(centres[np.lexsort([-cell_sizes, centres != 0])[:n_children]])


def _assign_nearest_centre(points: pa.Table, centres: pa.Table) -> pa.Table:
    if not len(points):
        return points.append_column("centre", points["point"])
    centres = centres.sort_by("point")
    centre_vectors = _to_matrix(centres)
    origin = centre_vectors[0]
    scale = np.abs(centre_vectors - centre_vectors[0]).max()
    nearest = squared_distances(
        (_to_matrix(points) - origin) / scale, (centre_vectors - origin) / scale
    ).argmin(axis=1)
    return points.append_column("centre", centres["point"].take(nearest))


def _deserialize_tree_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[CoverTree, CoverTree]]:
    for batch in batches:
        for a, b in zip(batch["tree_a"], batch["tree_b"]):
            left = CoverTree.from_bytes(a.as_py())
            yield left, CoverTree.from_bytes(b.as_py()) if b.is_valid else left


def _summarise_links(
    min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for left, right in _deserialize_tree_pairs(batches):
        ids, (weights, roots) = np.concatenate([left.ids, right.ids]), summarise_links(
            left, right, min_cosine
        )
        linked = np.flatnonzero(weights[: len(left.ids)] if right is left else weights)
        yield pa.record_batch(
            {
                "point": ids[linked],
                "weight": weights[linked],
                "partner": ids[roots[linked]],
            }
        )


def _list_links(
    min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for left, right in _deserialize_tree_pairs(batches):
        for left_nodes, right_nodes in find_linked_nodes(left, right, min_cosine):
            partners = np.repeat(right_nodes, left.size[left_nodes])
            a = np.repeat(left.ids[left.members(left_nodes)], right.size[partners])
            b = right.ids[right.members(partners)]
            yield pa.record_batch({"a": a, "b": b}).filter(
                (a < b) | (right is not left)
            )
