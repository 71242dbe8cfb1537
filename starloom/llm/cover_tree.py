"""Cover trees over a block of unit vectors (Beygelzimer, Kakade & Langford 2006), with dual-tree traversal.

Distances are chord lengths on the unit sphere: cosine similarity c corresponds to a distance of sqrt(2 - 2c).
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np

from starloom.llm.batches import lengths_to_offsets, concat_ranges
from starloom.operators.components import union_sets

# Bounds are padded by more than the distance rounding error, so borderline pairs are decided by the cosine itself.
DISTANCE_TOLERANCE = 1e-6
NET_CHUNK_SIZE = 256
PAIRS_AT_ONCE = 1 << 20

# With fewer nodes than this on either side, prefiltering costs more than it saves.
MIN_PREFILTER_SIZE = 256


def chord_distance(cosine: float) -> float:
    """Convert a cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * cosine)


@dataclass
class CoverTree:
    """Array-backed cover tree with nodes in breadth-first order. Each node covers `size` points starting at `first`.

    A node's first point is its center and also the center of its first child, so the levels are nested. Children
    are chosen at half their parent's scale; `radius` is the distance to the farthest point actually covered.
    """

    ids: np.ndarray
    weights: np.ndarray
    points: np.ndarray
    first: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, weights: np.ndarray, points: np.ndarray, reach: float
    ) -> "CoverTree":
        """Build a tree whose scales are `reach` times powers of two. A leaf is stored as its own only child."""
        order = np.arange(len(ids))
        nodes = [(0, len(ids))]
        node_attrs = []
        for node, (first, size) in enumerate(nodes):
            if size == 1:
                node_attrs.append((0.0, node, 1))
                continue
            members = order[first : first + size]
            offsets = points[members] - points[members[0]]
            radius = math.sqrt(np.einsum("ij,ij->i", offsets, offsets).max())
            if radius > DISTANCE_TOLERANCE:
                assignments = build_epsilon_net(
                    offsets,
                    reach
                    * 2.0
                    ** math.ceil(math.log2(radius / reach) - 1 - DISTANCE_TOLERANCE),
                )
            else:
                assignments = np.arange(size)
            members[:] = members[
                np.lexsort([assignments != np.arange(size), assignments])
            ]
            child_sizes = np.unique(assignments, return_counts=True)[1]
            node_attrs.append((radius, len(nodes), len(child_sizes)))
            nodes += zip(
                (first + lengths_to_offsets(child_sizes)).tolist(), child_sizes.tolist()
            )
        return cls(
            ids[order],
            weights[order],
            points[order],
            *map(np.array, [*zip(*nodes), *zip(*node_attrs)])
        )

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a Spark binary column."""
        buffer = io.BytesIO()
        for field in fields(self):
            np.save(buffer, getattr(self, field.name))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "CoverTree":
        """Deserialize a tree produced by `to_bytes`."""
        buffer = io.BytesIO(data)
        return cls(*(np.load(buffer) for _ in fields(cls)))

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all children of the given nodes."""
        return concat_ranges(self.first_child[nodes], self.n_children[nodes])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all points covered by the given nodes."""
        return concat_ranges(self.first[nodes], self.size[nodes])

    def node_weights(self) -> np.ndarray:
        """Return the total weight of each node's points."""
        prefix_sums = lengths_to_offsets(self.weights)
        return prefix_sums[self.first + self.size] - prefix_sums[self.first]


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between rows. Accurate at any scale if the origin lies among the rows."""
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T


def build_epsilon_net(points: np.ndarray, scale: float) -> np.ndarray:
    """Assign each point to a center within `scale`. Centers map to themselves and are more than `scale` apart."""
    assignments = np.arange(len(points))
    for start in range(0, len(points), NET_CHUNK_SIZE):
        unassigned = np.arange(start, min(start + NET_CHUNK_SIZE, len(points)))
        if start:
            centers = np.flatnonzero(assignments[:start] == np.arange(start))
            is_near = squared_distances(points[unassigned], points[centers]) <= scale**2
            is_covered = is_near.any(axis=1)
            assignments[unassigned[is_covered]] = centers[
                is_near[is_covered].argmax(axis=1)
            ]
            unassigned = unassigned[~is_covered]
        is_near = np.triu(
            squared_distances(points[unassigned], points[unassigned]) <= scale**2, 1
        )
        for i in np.flatnonzero(is_near.any(axis=1)):
            if assignments[unassigned[i]] == unassigned[i]:
                assignments[
                    unassigned[is_near[i] & (assignments[unassigned] == unassigned)]
                ] = unassigned[i]
    return assignments


def find_linked_nodes(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs that cover each point pair with similarity >= `min_cosine` exactly once, and no others.

    Uses a dual-tree traversal. A node pair is pruned if its centers are farther apart than both radii plus the
    distance threshold, and is yielded without descending further if even its farthest points are within the threshold.
    """
    reach, stack = chord_distance(min_cosine), [(np.array([0]), np.array([0]))]
    while stack:
        left_nodes, right_nodes = (
            tree.children(nodes) for tree, nodes in zip((left, right), stack.pop())
        )
        for a, b, cosines in _find_candidate_pairs(
            left, right, left_nodes, right_nodes, reach
        ):
            max_distances = (
                np.sqrt(np.maximum(2 - 2 * cosines, 0))
                + left.radius[a]
                + right.radius[b]
            )
            is_leaf_pair = (left.size[a] == 1) & (right.size[b] == 1)
            is_full_match = np.where(
                is_leaf_pair,
                cosines >= min_cosine,
                max_distances <= reach - DISTANCE_TOLERANCE,
            )
            yield a[is_full_match], b[is_full_match]
            stack += _group_pairs_by_hub(
                a[~(is_full_match | is_leaf_pair)], b[~(is_full_match | is_leaf_pair)]
            )


def summarise_links(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's total neighbor weight in the other tree and its component root, with `left` points first."""
    trees, offsets = (left, right), (0, len(left.ids))
    weights = [tree.node_weights() for tree in trees]
    linked_weights_by_tree = [np.zeros_like(tree_weights) for tree_weights in weights]
    roots = np.arange(len(left.ids) + len(right.ids))
    for a, b in find_linked_nodes(left, right, min_cosine):
        if len(a):
            np.add.at(linked_weights_by_tree[0], a, weights[1][b])
            np.add.at(linked_weights_by_tree[1], b, weights[0][a])
            roots = union_sets(roots, left.first[a], offsets[1] + right.first[b])
    neighbor_weights = np.zeros(len(roots), np.int64)
    for tree, offset, linked_weights in zip(trees, offsets, linked_weights_by_tree):
        nodes = np.flatnonzero(linked_weights)
        members = offset + tree.members(nodes)
        np.add.at(
            neighbor_weights,
            members,
            np.repeat(linked_weights[nodes], tree.size[nodes]),
        )
        roots = union_sets(
            roots, members, np.repeat(offset + tree.first[nodes], tree.size[nodes])
        )
    return neighbor_weights, roots


def _find_candidate_pairs(
    left: CoverTree,
    right: CoverTree,
    left_nodes: np.ndarray,
    right_nodes: np.ndarray,
    reach: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the node pairs that cannot be pruned by radius, with the cosine similarity of their centers."""
    # Once squared, |x - y| <= p + q can be tested with one matrix product of [x, p, 1] and [y, q, q**2 / 2].
    q = right.radius[right_nodes]
    targets = np.column_stack([right.points[right.first[right_nodes]], q, q**2 / 2])
    prefilter = (
        _Prefilter(targets)
        if min(len(left_nodes), len(right_nodes)) >= MIN_PREFILTER_SIZE
        else None
    )
    for chunk in np.array_split(
        left_nodes,
        min(len(left_nodes), 1 + len(left_nodes) * len(right_nodes) // PAIRS_AT_ONCE),
    ):
        p = left.radius[chunk] + reach + DISTANCE_TOLERANCE
        sources = np.column_stack([left.points[left.first[chunk]], p, np.ones_like(p)])
        thresholds = 1 - p**2 / 2
        candidates = (
            prefilter.passing(sources, thresholds) if prefilter else slice(None)
        )
        products = sources @ targets[candidates].T
        # Disable the prefilter if most targets pass, since it then saves no work.
        if 2 * products.shape[1] > len(right_nodes):
            prefilter = None
        rows, columns = np.divmod(
            np.flatnonzero(products >= thresholds[:, None]), products.shape[1]
        )
        b = right_nodes[candidates][columns]
        yield chunk[rows], b, products[rows, columns] - right.radius[b] * (
            p[rows] + right.radius[b] / 2
        )


class _Prefilter:
    """Prunes targets using two cheap float32 upper bounds on their dot products. It never confirms a match."""

    def __init__(self, targets: np.ndarray):
        self.targets = targets.astype(np.float32)
        self.folded = _collapse_half_to_norm(self.targets)
        # Radii and `reach` are at most 2, so the magnitudes of a dot product's terms sum to less than 12.
        self.error = 12 * (targets.shape[1] + 2) * float(np.finfo(np.float32).eps)

    def passing(self, sources: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the indices of targets whose dot product with any source may meet that source's threshold."""
        sources = sources.astype(np.float32)
        thresholds = (thresholds - self.error).astype(np.float32)[:, None]
        candidates = np.flatnonzero(
            (_collapse_half_to_norm(sources) @ self.folded.T >= thresholds).any(axis=0)
        )
        return candidates[
            (sources @ self.targets[candidates].T >= thresholds).any(axis=0)
        ]


def _collapse_half_to_norm(vectors: np.ndarray) -> np.ndarray:
    """Replace the first half of each vector with its norm. This never decreases a dot product (Cauchy-Schwarz)."""
    half = vectors.shape[1] // 2
    return np.column_stack(
        [np.linalg.norm(vectors[:, :half], axis=1), vectors[:, half:]]
    )


def _group_pairs_by_hub(
    a: np.ndarray, b: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Split node pairs into one-to-many groups, assigning each pair to its higher-degree node."""
    if not len(a):
        return []
    left_is_hub = _count_occurrences(a) >= _count_occurrences(b)
    return [
        *_group_partners(a[left_is_hub], b[left_is_hub]),
        *(group[::-1] for group in _group_partners(b[~left_is_hub], a[~left_is_hub])),
    ]


def _count_occurrences(nodes: np.ndarray) -> np.ndarray:
    return np.bincount(nodes)[nodes]


def _group_partners(
    nodes: np.ndarray, partners: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    order = np.argsort(nodes, kind="stable")
    unique_nodes, starts = np.unique(nodes[order], return_index=True)
    return zip(unique_nodes[:, None], np.split(partners[order], starts[1:]))
