"""Test fits and searches that SQL cannot express against NumPy results on the plain-SQL pairs and ground truth."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row

from starloom.calibration import joint, queries
from starloom.calibration.observations import Observations
from starloom.calibration.plain_sql import MATCHED_PAIRS
from starloom.jobs.queries import approx_sky_coverage
from tests.support import sky
from tests.support.compare import (
    assert_same_rows,
    columns,
    group_rows,
    run_duckdb_query,
)
from tests.support.fitting import clip, least_squares_offsets
from tests.support.odd_sky import (
    make_detection,
    make_frame_header,
    project_stars,
    make_star,
    write_table,
)


def run_matching_step(data_dir, from_clause):
    """Run one step of the plain-SQL matching query in DuckDB and return its rows."""
    return run_duckdb_query(data_dir, f"{MATCHED_PAIRS} SELECT * FROM {from_clause}")


def write_observations(data_dir, stars, headers, pixels):
    """Write the stars, exposures numbered from 0, and one high-SNR detection per pixel position."""
    positions = [
        (exposure_id, x, y)
        for exposure_id, exposure_pixels in enumerate(pixels)
        for x, y in exposure_pixels
    ]
    write_table(data_dir, "stars", stars)
    write_table(
        data_dir,
        "exposures",
        [
            header | dict(exposure_id=n, band="g", qrunid="run")
            for n, header in enumerate(headers)
        ],
    )
    write_table(
        data_dir,
        "detections",
        [make_detection(i, *pos) for i, pos in enumerate(positions)],
    )
    return str(data_dir)


def make_star_field(rng, ra, dec, n_stars, half_width, first_id=0):
    positions = zip(
        *sky.offsets_to_radec(
            ra, dec, *rng.uniform(-half_width, half_width, (2, n_stars))
        )
    )
    return [
        make_star(source_id, *pos) for source_id, pos in enumerate(positions, first_id)
    ]


@pytest.mark.runs(query=queries.clipped_shift)
def test_clipped_shift(result, data_dir):
    column_names = ("n_matched", "n_kept", "n_rounds", "shift_u", "shift_v", "rms")
    expected = [
        dict(exposure_id=exposure_id)
        | dict(zip(column_names, clip(columns(pairs, "du", "dv"))))
        for exposure_id, pairs in group_rows(
            run_matching_step(data_dir, "pairs"), "exposure_id"
        ).items()
    ]
    assert_same_rows(result, expected, "exposure_id")


@pytest.mark.runs(query=queries.fit_linear_wcs)
def test_linear_fit(result, data_dir):
    expected = []
    for exposure_id, pairs in group_rows(
        run_matching_step(data_dir, "pairs WHERE is_best"), "exposure_id"
    ).items():
        design = np.c_[
            columns(pairs, "xwin_image", "ywin_image")
            - columns(pairs, "crpix1", "crpix2"),
            np.ones(len(pairs)),
        ]
        stars = columns(pairs, "star_u", "star_v")
        coeffs, _, rank, _ = np.linalg.lstsq(design, stars)
        if len(pairs) >= 6 and rank == 3:
            values = (
                exposure_id,
                len(pairs),
                *(3600 * coeffs[:2].T.ravel()),
                *(3600 * coeffs[2]),
                *(3600 * (stars - design @ coeffs).std(0)),
            )
            expected.append(
                dict(
                    zip(
                        "exposure_id n_pairs cd1_1 cd1_2 cd2_1 cd2_2 shift_u shift_v rms_u rms_v".split(),
                        values,
                    )
                )
            )
    result_arcsec = [
        row | {name: 3600 * row[name] for name in row if name.startswith("cd")}
        for row in result
    ]
    assert_same_rows(result_arcsec, expected, "exposure_id")


@pytest.mark.runs(query=queries.fit_distortion)
def test_distortion_fit(result, data_dir):
    powers = [(i, j) for i in range(4) for j in range(4 - i)]
    expected = []
    for (band, qrunid), pairs in group_rows(
        run_matching_step(data_dir, "pairs JOIN shifts USING (exposure_id)"),
        "band",
        "qrunid",
    ).items():
        offsets = columns(pairs, "xwin_image", "ywin_image") - columns(
            pairs, "crpix1", "crpix2"
        )
        p, q = (offsets / columns(pairs, "naxis1", "naxis2")).T
        residuals = columns(pairs, "du", "dv") - columns(pairs, "shift_u", "shift_v")
        coeffs, _, rank, _ = np.linalg.lstsq(
            np.transpose([p**i * q**j for i, j in powers]), residuals
        )
        if None not in (band, qrunid) and len(pairs) >= 30 and rank == 10:
            for (i, j), (u, v) in zip(powers, coeffs):
                expected.append(
                    dict(
                        band=band,
                        qrunid=qrunid,
                        power_x=i,
                        power_y=j,
                        n_pairs=len(pairs),
                        coef_u=u,
                        coef_v=v,
                    )
                )
    assert_same_rows(result, expected, "band qrunid power_x power_y", tolerance=1e-7)


def test_collinear_detections_produce_no_fit(spark, tmp_path):
    header = make_frame_header(10, 10)
    pixels = [(5.0 + 7 * n, 9.0 + 3.5 * n) for n in range(40)]
    stars = [
        make_star(n, *pos)
        for n, pos in enumerate(zip(*sky.Wcs(header).pixel_sky(pixels)))
    ]
    data_dir = write_observations(tmp_path, stars, [header], [pixels])
    assert queries.calibrate_exposures(spark, data_dir).first().n_matched == 40
    assert (
        queries.fit_linear_wcs(spark, data_dir).count()
        == queries.fit_distortion(spark, data_dir).count()
        == 0
    )


@pytest.mark.runs(query=queries.relative_photometry)
def test_relative_photometry(result, data_dir):
    expected = []
    for band, pairs in group_rows(
        run_matching_step(data_dir, "pairs WHERE is_best AND band IS NOT NULL"), "band"
    ).items():
        by_exposure = group_rows(pairs, "exposure_id")
        ids = sorted(by_exposure)
        edges = [
            (ids.index(row["exposure_id"]), ids.index(rows[0]["exposure_id"]))
            for rows in group_rows(pairs, "source_id").values()
            for row in rows
        ]
        groups = defaultdict(list)
        for exposure_id, root in zip(
            ids, sky.label_connected_components(len(ids), edges)
        ):
            groups[ids[root]] += [
                (exposure_id, row["source_id"], -2.5 * np.log10(row["flux_auto"]))
                for row in by_exposure[exposure_id]
            ]
        for group_id, observations in groups.items():
            for exposure_id, offset in least_squares_offsets(observations).items():
                membership = dict(exposure_id=exposure_id, band=band, group_id=group_id)
                expected.append(
                    membership
                    | dict(
                        n_stars=len(by_exposure[exposure_id]),
                        flux_scale=10 ** (-0.4 * offset),
                    )
                )
    assert_same_rows(result, expected, "exposure_id")


@pytest.mark.runs(query=queries.coverage_depth)
def test_coverage_depth(result, data_dir):
    exposures_by_cell = defaultdict(list)
    for exposure in run_matching_step(data_dir, "frames"):
        wcs = sky.Wcs(exposure)
        cells = sky.find_cells_within_radius(
            exposure["center_ra"],
            exposure["center_dec"],
            1.5 * exposure["search_radius"],
        )
        for cell in cells[wcs.on_frame(wcs.sky_pixel(*sky.cell_centre(cells)))]:
            exposures_by_cell[cell].append(exposure)
    expected = [
        dict(
            hid=cell,
            n_exposures=len(rows),
            n_bands=len({row["band"] for row in rows} - {None}),
            total_exptime=sum(
                row["exptime"] for row in rows if 0 < (row["exptime"] or 0) < np.inf
            ),
            last_observed_at=max(
                filter(None, (row["observed_at"] for row in rows)), default=None
            ),
        )
        for cell, rows in exposures_by_cell.items()
    ]
    assert_same_rows(result, expected, "hid")


@pytest.mark.runs(query=queries.approx_separation_quantiles)
def test_separation_quantiles_are_within_rank_tolerance(result, data_dir):
    groups = group_rows(
        run_matching_step(
            data_dir,
            "(SELECT coalesce(band, 'unknown') AS band, high_sn, separation FROM pairs)",
        ),
        "band",
        "high_sn",
    )
    estimates = result
    assert {(row["band"], row["high_sn"]): row["n_pairs"] for row in estimates} == {
        key: len(rows) for key, rows in groups.items()
    }
    for row in estimates:
        values = columns(groups[row["band"], row["high_sn"]], "separation")
        n = row["n_pairs"]
        for name, quantile in dict(p50=0.5, p90=0.9, p99=0.99).items():
            assert (values < row[name] - 1e-8).sum() <= (quantile + 0.005) * n + 1
            assert (values <= row[name] + 1e-8).sum() >= (quantile - 0.005) * n - 1


@pytest.mark.runs(query=approx_sky_coverage)
def test_sky_coverage_approximates_distinct_cell_count(result, data_dir):
    detections = run_matching_step(
        data_dir,
        "(SELECT 'band' AS scope, coalesce(band, 'unknown') AS band, ra, dec FROM placed)",
    )
    groups = group_rows(detections, "scope", "band") | {("total", "all"): detections}
    estimates = [Row(**row) for row in result]
    assert {(row.scope, row.band): row.n_detections for row in estimates} == {
        key: len(rows) for key, rows in groups.items()
    }
    for row in estimates:
        n_cells = len(
            set(sky.radec_to_cell(*columns(groups[row.scope, row.band], "ra", "dec").T))
        )
        assert row.n_cells == pytest.approx(n_cells, rel=0.05, abs=2)


@pytest.mark.runs(query=queries.match_patterns)
def test_pattern_match_counts_are_exact_and_no_worse_than_identity_transform(
    result, data_dir
):
    def group_plane_coords(rows, u, v):
        return {
            key: 3600 * columns(group, u, v) @ [1, 1j]
            for key, group in group_rows(rows, "exposure_id").items()
        }

    def count_matches(points, stars):
        return sum(abs(stars - point).min() <= 2 for point in points)

    detections = group_plane_coords(run_matching_step(data_dir, "selected"), "u", "v")
    stars = group_plane_coords(run_matching_step(data_dir, "refs"), "star_u", "star_v")
    transforms = [Row(**row) for row in result]
    sizes = {
        key: (len(points), len(stars.get(key, [])))
        for key, points in detections.items()
    }
    assert sorted(
        (row.exposure_id, (row.n_detections, row.n_reference)) for row in transforms
    ) == sorted((key, size) for key, size in sizes.items() if min(size) >= 10)
    for row in transforms:
        points, shift = detections[row.exposure_id], complex(row.shift_u, row.shift_v)
        assert abs(row.angle) <= 5 and 1 / 1.2 <= row.scale <= 1.2 and abs(shift) <= 60
        assert row.n_matched == count_matches(
            points * row.scale * np.exp(1j * np.radians(row.angle)) + shift,
            stars[row.exposure_id],
        )
        assert row.n_matched >= count_matches(points, stars[row.exposure_id])


def test_recovers_known_transforms_and_corrects_headers(spark, tmp_path):
    rng = np.random.default_rng(3)
    # Star count, frame size, radius of the starless centre as a fraction of the frame radius, angle, scale and shift.
    cases = [
        (40, 400, 0, 4.9, 1.19, (42, -42)),
        (300, 400, 0, -4.9, 0.84, (-59, 3)),
        (200, 400, 0, 0, 1, (0.5, 0)),
        (6000, 12000, 0, 1.5, 1.03, (20, 30)),
        (1500, 2000, 0.6, -3, 0.95, (-10, 25)),
    ]
    stars, headers, pixels, n_true = [], [], [], []
    for i, (n_stars, size, inner_radius, angle, scale, shift) in enumerate(cases):
        field = make_star_field(rng, 40 * i, 20, n_stars, size / 3600 * 0.8, len(stars))
        headers.append(make_frame_header(40 * i, 20, (size, size)))
        projected = np.array(
            [
                pos
                for _, *pos in project_stars(
                    headers[-1], field, shift, scale * np.exp(1j * np.radians(angle))
                )
            ]
        )
        radius = np.hypot(*(projected - size / 2).T) / (size / 2)
        true_pixels = projected[(radius > inner_radius) & (radius < 1.1)]
        pixels.append(
            [
                *(true_pixels + rng.normal(0, 0.15, true_pixels.shape)),
                *rng.uniform(1, size, true_pixels.shape),
            ]
        )
        stars += field
        n_true.append(len(true_pixels))
    data_dir = write_observations(tmp_path, stars, headers, pixels)
    for row, case, n in zip(
        sorted(queries.match_patterns(spark, data_dir).collect()),
        cases,
        n_true,
        strict=True,
    ):
        assert row.n_matched >= n >= 10
        assert (row.angle, row.scale) == pytest.approx(case[3:5], abs=0.05)
    solutions = sorted(queries.calibrate_mispointed(spark, data_dir).collect())
    for row, header, (*_, angle, scale, shift), n in zip(
        solutions, headers, cases, n_true, strict=True
    ):
        assert row.status == "ok" and row.n_matched >= n
        assert (row.shift_u, row.shift_v) == pytest.approx(shift, abs=0.15)
        input_wcs = sky.Wcs(header)
        corners = np.array([[0, 0], [0, 1], [1, 1], [0.5, 0.5]]) * header["naxis1"]
        expected = (
            input_wcs.pixel_plane(corners)
            @ [1, 1j]
            * scale
            * np.exp(1j * np.radians(angle))
            + complex(*shift) / 3600
        )
        actual = input_wcs.sky_plane(
            *sky.Wcs(header | row.asDict()).pixel_sky(corners)
        ) @ [1, 1j]
        assert 3600 * abs(actual - expected).max() < 0.3


def test_recovers_transforms_in_dense_field_and_from_outer_detections_only(
    spark, tmp_path
):
    rng = np.random.default_rng(4)
    headers = [
        make_frame_header(10, 0, (100, 100)),
        make_frame_header(50, 0, (600, 600)),
    ]
    dense = make_star_field(rng, 10, 0, 2800, 100 / 3600)
    sparse = make_star_field(rng, 50, 0, 150, 0.11, first_id=5000)
    outer = [
        pos
        for _, *pos in project_stars(
            headers[1], sparse, (30, -25), 1.05 * np.exp(0.04j)
        )
    ]
    outer = sorted(outer, key=lambda pos: -np.hypot(*(np.array(pos) - 300)))[:30]
    pixels = [
        [pos for _, *pos in project_stars(headers[0], dense, (20, 15))],
        [*rng.uniform(200, 400, (30, 2)), *outer],
    ]
    data_dir = write_observations(tmp_path, dense + sparse, headers, pixels)
    assert [
        row.n_matched
        for row in sorted(queries.match_patterns(spark, data_dir).collect())
    ] in ([len(pixels[0]), 30 + n_spurious] for n_spurious in range(3))


def test_distant_low_noise_fields_do_not_cause_clipping_of_noisy_exposure(
    spark, tmp_path
):
    rng = np.random.default_rng(6)
    stars = []
    headers = []
    pixels = []
    for i, (n_stars, noise) in enumerate([(30, 0.45), *[(400, 0.005)] * 6]):
        field = make_star_field(rng, 30 * i, 10, n_stars, 0.05, len(stars))
        headers.append(make_frame_header(30 * i, 10, (400, 400)))
        true_pixels = np.array(
            [pos for _, *pos in project_stars(headers[-1], field, (0, 0.1))]
        )
        pixels.append(true_pixels + rng.normal(0, noise, true_pixels.shape))
        stars += field
    noisy = min(
        queries.joint_astrometry(
            spark, write_observations(tmp_path, stars, headers, pixels)
        ).collect()
    )
    assert (noisy.status, noisy.n_stars) == ("ok", 30)
    assert (
        noisy.shift_v == pytest.approx(0.1, abs=0.2)
        and 0.4 < noisy.rms_catalog < noisy.rms_before
    )


@pytest.mark.parametrize(
    "axes", [joint.PLANE_AXES, joint.DETECTOR_AXES], ids=["plane", "detector"]
)
def test_joint_fit_removes_distortion_and_recovers_pointing(spark, tmp_path, axes):
    rng = np.random.default_rng(5)
    stars = make_star_field(rng, 0, 89.98, 500, 0.1)
    shifts = rng.normal(0, 0.3, (8, 2))
    headers = []
    pixels = []
    for i, shift in enumerate(shifts):
        headers.append(
            make_frame_header(
                *sky.offsets_to_radec(0, 89.98, *rng.uniform(-0.03, 0.03, 2)),
                (400, 400),
                angle=45.0 * i,
            )
        )
        true_coords = np.array(
            [pos for _, *pos in project_stars(headers[-1], stars, shift)]
        )
        normalized = (true_coords - 200.5) / 400
        distortion = 3 * normalized * (normalized**2).sum(1, keepdims=True)
        if axes is joint.PLANE_AXES:
            distortion = (
                distortion @ np.linalg.inv(3600 * sky.Wcs(headers[-1]).matrix).T
            )
        pixels.append(true_coords + distortion + rng.normal(0, 0.02, true_coords.shape))
    data_dir = write_observations(
        tmp_path,
        stars[:300],
        [*headers, make_frame_header(100, 0)],
        [*pixels, [(5, 5)]],
    )
    *solved, unsolved = sorted(
        joint.solve_joint_astrometry(Observations.read(spark, data_dir), axes).collect()
    )
    assert (unsolved.status, unsolved.group_id) == ("too_few_stars", 8)
    for row, shift, header, observed in zip(
        solved, shifts, headers, pixels, strict=True
    ):
        true_coords = columns(
            [star for star, *_ in project_stars(header, stars, shift)], "ra", "dec"
        ).T
        wcs = sky.Wcs(header | row.asDict())
        assert (
            3600
            * sky.angular_distance(
                *wcs.pixel_sky(wcs.undistorted(observed, row.sip_a, row.sip_b)),
                *true_coords,
            ).mean()
            < 0.04
        )
        assert (row.status, row.group_id) == ("ok", 0)
        assert (row.shift_u, row.shift_v) == pytest.approx(shift, abs=0.015)
        assert row.n_shared > row.n_stars
        assert max(row.rms_catalog, row.rms_internal) < 0.04 and row.rms_before > 0.2


@pytest.mark.runs(query=queries.joint_astrometry)
def test_joint_fit_has_lower_rms_than_shift_only_fit(result, data_dir):
    solutions = pd.DataFrame(result)
    assert sorted(solutions.exposure_id) == sorted(
        row["exposure_id"] for row in run_matching_step(data_dir, "frames")
    )
    solved = solutions[solutions.status == "ok"]
    assert len(solved) > 0.8 * len(solutions)
    assert solved.rms_catalog.mean() < solved.rms_before.mean()
