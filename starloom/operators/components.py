"""Connected components by repeated local contraction (after Łącki, Mirrokni & Włodarczyk 2018)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.plans.joins import join_group_summary
from starloom.plans.lineage import checkpoint, stash
from starloom.plans.steps import add_columns, aggregate_by


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Return (node, component) for every node in the edge list (a, b). Each component is labelled by one of its nodes.

    Each task contracts the edges in its partition. A node found in several partitions is assigned its
    lowest-ranked root, and the remaining edges between roots form a smaller graph that is solved
    recursively. Ranks are rehashed at every depth, so even a long chain shrinks by a constant factor per
    level. Rebalancing splits the edges of high-degree nodes, so task size does not depend on node degree
    or component size.
    """
    ranked_edges = add_columns(
        edges.select("a", "b").hint("rebalance", "a"),
        rank_a=f"xxhash64(a, {depth})",
        rank_b=f"xxhash64(b, {depth})",
    )
    forest = checkpoint(
        ranked_edges.mapInArrow(_contract_edges, "node bigint, root bigint")
    )
    if forest.rdd.getNumPartitions() <= 1:
        return forest.withColumnRenamed("root", "component")

    parents = aggregate_by(
        forest, ["node"], parent=f"min_by(root, xxhash64(root, {depth}))"
    )
    parent_edges = join_group_summary(
        forest.join(parents.toDF("node", "b"), "node"),
        parents.toDF("root", "a"),
        ["root"],
    )
    contracted_edges = stash(parent_edges.filter("a != b").select("a", "b").distinct())
    if contracted_edges.isEmpty():
        return parents.withColumnRenamed("parent", "component")
    parent_labels = connected_components(contracted_edges, depth + 1).withColumnRenamed(
        "node", "parent"
    )
    return checkpoint(
        join_group_summary(parents, parent_labels, ["parent"], "left").selectExpr(
            "node", "coalesce(component, parent) AS component"
        )
    )


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the `component` of each row's node. An isolated node is its own component."""
    labels = connected_components(edges).toDF(node_col, "label")
    return add_columns(
        join_group_summary(df, labels, [node_col], "left"),
        component=f"coalesce(label, {node_col})",
    ).drop("label")


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find over the edges (left, right). `roots` maps each index to the smallest index in its set."""
    roots = roots.copy()
    while True:
        left, right = roots[left], roots[right]
        needs_merge = left != right
        if not needs_merge.any():
            return roots
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node reachable through this partition's edges."""
    edge_batches = list(batches)
    if not edge_batches:
        return
    a, b, rank_a, rank_b = (
        column.to_numpy() for column in pa.Table.from_batches(edge_batches).columns
    )
    # xxhash64 is a bijection on 64-bit integers, so a rank uniquely identifies a node.
    _, first_indices, inverse = np.unique(
        np.concatenate([rank_a, rank_b]), return_index=True, return_inverse=True
    )
    nodes = np.concatenate([a, b])[first_indices]
    roots = union_sets(np.arange(len(nodes)), inverse[: len(a)], inverse[len(a) :])
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})
