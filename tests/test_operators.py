"""Test the distributed operators with inputs that force their large-scale code paths."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from starloom.functions.healpix import with_cell
from starloom.functions.sphere import great_circle_distance
from starloom.operators.clipping import clipped_mean
from starloom.operators.components import connected_components
from starloom.operators.cones import (
    CONE_COLUMNS,
    count_points_in_cones,
    cone_join,
    footprint_join,
)
from starloom.operators.friends import friends_of_friends
from starloom.operators.medians import with_median_proxy
from starloom.operators.nearest import nearest_join
from starloom.operators.offsets import solve_offsets
from starloom.plans.session import settings
from starloom.plans.steps import aggregate_by
from tests.support import odd_sky, sky
from tests.support.compare import assert_same_rows
from tests.support.fitting import clip, least_squares_offsets

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def rng():
    return np.random.default_rng(11)


def make_points_df(spark, ra, dec):
    return spark.createDataFrame(
        pd.DataFrame(dict(point=np.arange(len(ra)), ra=ra, dec=dec))
    )


def random_sky_positions(rng, n):
    return sky.vectors_to_radec(rng.normal(size=(n, 3)))


def group_members_by_label(pairs):
    """Group (member, label) pairs into one set of members per label."""
    return {
        frozenset(group.member)
        for _, group in pd.DataFrame(pairs, columns=["member", "label"]).groupby(
            "label"
        )
    }


@pytest.mark.parametrize(
    ("positions", "expected"),
    [
        ("10, 20, 10, 20", 0),
        ("10, 20, 190, -20", 180),
        ("359.9999999D, 0, 0.0000001D, 0", 2e-7),
        ("0, 90, 123, 0", 90),
        ("double('nan'), 0, 0, 0", 180),
        ("NULL, 0, 0, 0", None),
    ],
)
def test_great_circle_distance(spark, positions, expected):
    (distance,) = spark.sql(
        f"SELECT {great_circle_distance(*positions.split(', '))}"
    ).first()
    assert distance == pytest.approx(expected)


@pytest.mark.parametrize("order", [0, 3, 10, 16])
def test_healpix_cells_match_reference_projection(spark, rng, order):
    ra, dec = random_sky_positions(rng, 20_000)
    cells = (
        with_cell(make_points_df(spark, ra, dec), order=order)
        .toPandas()
        .sort_values("point")
        .hid
    )
    assert cells.tolist() == sky.radec_to_cell(ra, dec, order).tolist()


def test_cone_join_and_counts_with_large_radii(spark, rng):
    ra, dec = random_sky_positions(rng, 100_000)
    cones = [(0, 0.0, 90.0, 20.0), (1, 359.0, -75.0, 31.0), (2, 45.0, 41.8, 12.0)]
    join_inputs = spark.createDataFrame(cones, ["disc", *CONE_COLUMNS]), make_points_df(
        spark, ra, dec
    )
    expected = [
        (cone_id, point_id)
        for cone_id, *centre, radius in cones
        for point_id in np.flatnonzero(sky.angular_distance(*centre, ra, dec) < radius)
    ]
    assert sorted(cone_join(*join_inputs).select("disc", "point").collect()) == expected
    assert dict(count_points_in_cones(*join_inputs, "disc").collect()) == Counter(
        cone_id for cone_id, _ in expected
    )


def test_footprint_join_with_sheared_and_far_off_axis_frames(spark, rng):
    ra, dec = random_sky_positions(rng, 60_000)
    headers = [
        odd_sky.make_frame_header(5, 80, arcsec=200, cd1_2=0.05),
        odd_sky.make_frame_header(5, 80, arcsec=200, cd1_2=-0.05),
        odd_sky.make_frame_header(
            200, -10, arcsec=120, angle=30, projection="SIN", crpix1=-1000.0
        ),
        odd_sky.make_frame_header(200, -10, arcsec=300, crpix2=900.0),
    ]
    frames_df = spark.createDataFrame(
        [
            dict(header, frame=n, is_tan="TAN" in header["ctype1"])
            for n, header in enumerate(headers)
        ]
    )
    expected = [
        (n, point_id)
        for n, wcs in enumerate(map(sky.Wcs, headers))
        for point_id in np.flatnonzero(wcs.on_frame(wcs.sky_pixel(ra, dec)))
    ]
    assert (
        sorted(
            footprint_join(frames_df, make_points_df(spark, ra, dec))
            .select("frame", "point")
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize("n_points", [3, 4000])
def test_nearest_join_inside_and_far_from_cluster(spark, rng, n_points):
    ra, dec = sky.offsets_to_radec(0, 0, *rng.standard_cauchy((2, n_points)) / 3600)
    centres = [
        (0, 0.0, 0.0),
        (1, 180.0, 0.1),
        (2, 3.0, -90.0),
        (3, 359.999, 0.002),
        (4, 0.0, 0.0),
    ]
    actual_df = nearest_join(
        spark.createDataFrame(centres, ["centre", "center_ra", "center_dec"]),
        make_points_df(spark, ra, dec),
        "point",
        5,
        "place",
        pairs_per_core=0,
    )
    expected = [
        (centre_id, rank, point_id)
        for centre_id, *position in centres
        for rank, point_id in enumerate(
            np.argsort(sky.angular_distance(*position, ra, dec))[:5], 1
        )
    ]
    assert sorted(actual_df.select("centre", "place", "point").collect()) == expected


def test_connected_components_of_chain_hub_and_random_edges_across_partitions(
    spark, rng
):
    edges = [(n, n + 1) for n in range(3000)] + [(4000, n) for n in range(3100, 6000)]
    edges += rng.integers(6000, 9000, (1500, 2)).tolist()
    with settings(spark, NO_COALESCE_SETTINGS):
        labels = connected_components(
            spark.createDataFrame(edges, ["a", "b"])
        ).collect()
    roots = sky.label_connected_components(9000, edges)
    nodes = set(np.ravel(edges))
    assert len(labels) == len(nodes)
    assert group_members_by_label(labels) == group_members_by_label(
        [(node, roots[node]) for node in nodes]
    )


def test_friends_of_friends_with_cluster_gaps_near_linking_length(spark, rng):
    angles = rng.uniform(0, 2 * math.pi, (3, 1200))
    ring_centres = np.array([[0], [2.59], [5.2]])
    east = np.concatenate(
        [
            (ring_centres + 0.3 * np.cos(angles)).ravel(),
            rng.uniform(8, 60, 600),
            [-3] * 300,
        ]
    )
    north = np.concatenate(
        [(0.3 * np.sin(angles)).ravel(), rng.uniform(-25, 25, 600), [0] * 300]
    )
    ra, dec = sky.offsets_to_radec(37, 61, east / 3600, north / 3600)
    roots = sky.label_connected_components(
        len(ra),
        (
            (a, b)
            for a in range(len(ra))
            for b in np.flatnonzero(
                sky.angular_distance(ra[a], dec[a], ra[:a], dec[:a]) <= 2 / 3600
            )
        ),
    )
    assert roots[0] == roots[1200] != roots[2400]
    actual = (
        friends_of_friends(make_points_df(spark, ra, dec), 2 / 3600)
        .select("point", "component")
        .collect()
    )
    assert group_members_by_label(actual) == group_members_by_label(
        list(enumerate(roots))
    )


def test_median_proxy_is_exact_and_has_low_cardinality(spark, rng):
    groups = [
        rng.normal(size=size) for size in (*range(1, 40), 100, 101, 5000, 60_001)
    ] + [rng.integers(0, 2, 4000)]
    input_pdf = pd.DataFrame(
        [(key, float(value)) for key, values in enumerate(groups) for value in values],
        columns=["key", "value"],
    )
    proxies_df = with_median_proxy(
        spark.createDataFrame(input_pdf), ["key"], "value", "proxy", accuracy=200
    )
    for row in aggregate_by(
        proxies_df, ["key"], median="median(proxy)", n_values="count(DISTINCT proxy)"
    ).collect():
        assert row.median == pytest.approx(np.median(groups[row.key]), abs=1e-15)
        assert row.n_values <= 4 + 0.05 * len(groups[row.key])


def test_distributed_clipped_mean_matches_local_reference(spark, rng):
    groups = [rng.standard_t(3, (size, 2)) for size in (1, 9, 40, 300, 900)] + [
        np.full((200, 2), 0.1)
    ]
    input_df = spark.createDataFrame(
        [
            (key, *value)
            for key, values in enumerate(groups)
            for value in values.tolist()
        ],
        ["key", "u", "v"],
    )
    column_names = ("key", "n_rows", "n_kept", "n_rounds", "mean_u", "mean_v", "rms")
    expected = [
        dict(zip(column_names, (key, *clip(values))))
        for key, values in enumerate(groups)
    ]
    assert_same_rows(clipped_mean(input_df, "key", max_local_rows=100), expected, "key")


def test_distributed_offsets_match_dense_least_squares(spark, rng):
    groups = {
        0: [
            (frame, star, rng.normal(frame))
            for frame in range(4)
            for star in range(3 * frame, 3 * frame + 7)
        ],
        10: [(frame, star, rng.normal()) for frame in (10, 11) for star in range(3)],
    }
    input_df = spark.createDataFrame(
        [(key, *row) for key, rows in groups.items() for row in rows],
        ["group_id", "frame", "star", "value"],
    )
    expected = [
        dict(frame=frame, offset=offset)
        for rows in groups.values()
        for frame, offset in least_squares_offsets(rows).items()
    ]
    assert_same_rows(solve_offsets(input_df, max_local_rows=10), expected, "frame")
