import math
import re

import numpy as np
import pytest

from starloom.llm import cover_tree, embeddings
from starloom.llm.cover_tree import CoverTree, chord_distance, find_linked_nodes
from starloom.llm.embeddings import (
    _traverse,
    group_near_duplicate_vectors,
    find_similar_pairs,
)
from tests.llm import corpus
from tests.support.compare import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_points(seed, n_points, n_dimensions):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, n_dimensions))
    spreads = rng.choice([0, 1e-9, 0.02, 0.3, 1], size=(n_points, 1))
    points = centres[np.maximum(0, rng.integers(-6, 12, n_points))]
    points += spreads * rng.normal(size=(n_points, n_dimensions))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def build_cover_tree(points, cosine):
    return CoverTree.build(
        np.arange(len(points)),
        np.ones(len(points), int),
        points,
        chord_distance(cosine),
    )


@pytest.mark.parametrize("n_dimensions", [2, 5, 64])
@pytest.mark.parametrize("cosine", [0.3, 0.9, 0.999])
def test_dual_tree_traversal_yields_each_pair_once(n_dimensions, cosine):
    points = make_clustered_points(n_dimensions, 700, n_dimensions)
    left = build_cover_tree(points[:400], cosine)
    right = build_cover_tree(points[400:], cosine)
    pair_counts = np.zeros((400, 300), int)
    for left_nodes, right_nodes in find_linked_nodes(left, right, cosine):
        for a, b in zip(left_nodes[:, None], right_nodes[:, None]):
            pair_counts[
                np.ix_(left.ids[left.members(a)], right.ids[right.members(b)])
            ] += 1
    assert np.array_equal(pair_counts, points[:400] @ points[400:].T >= cosine)


def find_linked_pairs(left, right, cosine):
    return sorted(
        (x, y)
        for left_nodes, right_nodes in find_linked_nodes(left, right, cosine)
        for a, b in zip(left_nodes[:, None], right_nodes[:, None])
        for x in left.ids[left.members(a)]
        for y in right.ids[right.members(b)]
    )


def normalise_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@pytest.mark.parametrize("n_dimensions", [64, 769])
@pytest.mark.parametrize("n_close", [60, 600])
def test_near_threshold_pairs_are_checked_in_double_precision(
    n_dimensions, n_close, monkeypatch
):
    monkeypatch.setattr(cover_tree, "PAIRS_AT_ONCE", 250_000)
    rng = np.random.default_rng(4)
    left, right = (
        normalise_rows(rng.normal(size=(size, n_dimensions))) for size in (800, 600)
    )
    orthogonal = normalise_rows(
        right - (right * left[:600]).sum(axis=1, keepdims=True) * left[:600]
    )
    cosines = 0.9 + np.resize([1e-12, -1e-12], (n_close, 1))
    right[:n_close] = (
        cosines * left[:n_close] + np.sqrt(1 - cosines**2) * orthogonal[:n_close]
    )
    assert find_linked_pairs(
        build_cover_tree(left, 0.9), build_cover_tree(right, 0.9), 0.9
    ) == [(n, n) for n in range(0, n_close, 2)]


def test_comparisons_against_one_cluster_are_batched():
    rng = np.random.default_rng(5)
    axis = np.eye(201)[0]
    nearby_points = 0.8 * axis + 0.6 * np.eye(201)[1:]
    cluster = normalise_rows(
        np.vstack([axis, axis + 0.02 * rng.normal(size=(20, 201)), -axis])
    )
    trees = build_cover_tree(nearby_points, 0.9), build_cover_tree(cluster, 0.9)
    for left, right in (trees, trees[::-1]):
        assert len(list(find_linked_nodes(left, right, 0.9))) < 20


def test_unique_vectors_are_shuffled_only_for_centre_selection(spark, monkeypatch):
    plans, original_stash = [], embeddings.stash

    def record_plan_and_stash(df):
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
        )
        return original_stash(df)

    monkeypatch.setattr(embeddings, "stash", record_plan_and_stash)
    rows = list(enumerate(np.random.default_rng(6).normal(size=(50, 8)).tolist()))
    traversal = _traverse(spark.createDataFrame(rows, SCHEMA), 0.9, 100)
    assert sorted(map(tuple, traversal.rows.collect())) == [(n, n) for n in range(50)]
    # Only centre selection shuffles vectors, one per node per task.
    vector_shuffles = [
        plan
        for plan in plans
        for _ in re.findall(r"\) Exchange\nInput .*\bunit#", plan)
    ]
    assert (
        len(vector_shuffles) == 1 and "row_number(), 1, Partial" in vector_shuffles[0]
    )


def test_levels_are_nested_and_their_scales_halve():
    tree = build_cover_tree(make_clustered_points(0, 500, 4), 0.9)
    for node in np.flatnonzero(tree.radius > 1e-5):
        children = tree.children(np.array([node]))
        scale = chord_distance(0.9) * 2 ** math.ceil(
            math.log2(tree.radius[node] / chord_distance(0.9))
        )
        centres = tree.points[tree.first[children]]
        distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
            np.triu_indices(len(children), 1)
        ]
        assert (
            tree.first[children[0]] == tree.first[node]
            and tree.size[children].sum() == tree.size[node]
        )
        assert tree.radius[children].max() <= scale / 2 < distances.min()


def test_links_across_blocks_match_brute_force(spark):
    points = make_clustered_points(1, 900, 12)
    adjacency = (points @ points.T >= 0.9) & ~np.eye(len(points), dtype=bool)
    labels = corpus.label_connected_components(
        range(len(points)), np.argwhere(np.triu(adjacency)).tolist()
    )
    expected = [
        dict(vec_id=n, n_links=adjacency[n].sum(), component_id=label, kept=n == label)
        for n, label in labels.items()
    ]
    vectors = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    assert_same_rows(
        group_near_duplicate_vectors(vectors, block_points=100), expected, "vec_id"
    )


def test_unprunable_blocks_are_compared_without_shuffling_trees(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(400, 32))
    points[300:] = points[:100] + 0.45 * rng.normal(size=(100, 32))
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    vectors = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    assert (
        "Exchange"
        not in _traverse(vectors, 0.9, 50)
        .blocks._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    pairs = find_similar_pairs(vectors, block_points=50)
    assert (
        sorted(map(list, pairs.collect()))
        == np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1)).tolist()
        != []
    )


def test_similar_pairs_are_returned_once(spark):
    rng = np.random.default_rng(2)
    points = np.vstack(
        [rng.normal(size=(150, 4)), [-9, 0, 0, 0] + rng.normal(size=(50, 4)) / 50]
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    pairs = find_similar_pairs(
        spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA),
        block_points=120,
    )
    assert (
        sorted(map(list, pairs.collect()))
        == np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1)).tolist()
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    unlinked_rows = [
        *enumerate(invalid_vectors + invalid_vectors),
        (None, [1.0, 0.0]),
        (30, [1.0, 0.0, 0.0]),
        (31, [-1.0, 0.0]),
    ]
    near_duplicates = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, -0.0]),
        (22, [1e-300, 1e-301]),
    ]
    actual = group_near_duplicate_vectors(
        corpus.with_extra_columns(
            spark.createDataFrame(unlinked_rows + near_duplicates, SCHEMA),
            "unit",
            "kept",
        )
    )
    expected = [(n, 0, n, True) for n, _ in unlinked_rows] + [
        (n, 3, 20, n == 20) for n, _ in near_duplicates
    ]
    assert sorted(map(tuple, actual.collect()), key=repr) == sorted(expected, key=repr)


def test_empty_table(spark):
    assert (
        group_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    )
