"""Tests for per-frame solutions, checked against synthetic ground truth and by re-matching with the fitted WCS."""

from pathlib import Path

import numpy as np
import pytest

from starloom.calibration.settings import MatchSettings
from starloom.catalog.layout import build_scratch_layout
from starloom.jobs import astrometry, queries
from starloom.sources.files import read_text_files
from starloom.sources.tables import FLAG_COLUMNS, MEASURE_COLUMNS
from starloom.sources.text import parse_solutions
from tests.support import fits, sky
from tests.support.compare import columns, collect_rows, read_table_rows
from tests.support.extraction import images_of
from tests.support.full_extraction import extract_expected_catalog
from tests.support.odd_sky import (
    make_frame_header,
    image_header,
    make_star,
    write_table,
)
from tests.support.solving import base_name, parse_region_name, solve_catalog

UNSOLVED_RESULT = dict.fromkeys(
    ["crval1", "crval2", "astrrms1", "astrrms2"], -1
) | dict(n_matched=0)
UNSOLVED_RESULT |= dict.fromkeys(["cd1_1", "shift_u", "pv1", "pv2", "zeropoint"])


def compute_distortion_terms(u, v):
    return np.stack([u * u, u * v, v * v, u**3, u * u * v, u * v * v, v**3], axis=1)


def project_with_solution(header, solution, pixels):
    u, v = sky.Wcs(header | solution).pixel_plane(pixels).T
    return np.stack(
        [
            u + compute_distortion_terms(u, v) @ solution["pv1"],
            v + compute_distortion_terms(v, u) @ solution["pv2"],
        ],
        axis=1,
    )


def assert_solution_consistent(solution, header, objects, region, stars):
    """Assert that the counts, RMS, shift and zero point are consistent with the fitted WCS.

    Also check that an unweighted least-squares fit is at most marginally better.
    """
    detections = columns(
        objects, "xwin_image", "ywin_image", "flux_auto", "fluxerr_auto"
    ).reshape(-1, 4)
    detections = detections[
        np.isfinite(detections).all(1)
        & (detections[:, 3] > 0)
        & (detections[:, 2] >= 10 * detections[:, 3])
    ]
    stars = stars[
        sky.angular_distance(*region[:2], stars[:, 0], stars[:, 1]) < region[2] + 1 / 60
    ]
    assert (solution["n_reference"], solution["n_detections"]) == (
        len(stars),
        len(detections),
    )
    if solution["status"] != "ok":
        assert (
            solution["status"] == ("no_match" if len(stars) else "no_reference")
            and solution | UNSOLVED_RESULT == solution
        )
        return
    wcs = sky.Wcs(header | solution)
    plane = project_with_solution(header, solution, detections[:, :2])
    ra, dec = wcs.plane_sky(plane)
    separations = 3600 * np.array(
        [
            sky.angular_distance(*position, stars[:, 0], stars[:, 1])
            for position in zip(ra, dec)
        ]
    )
    matched_indices = np.flatnonzero(separations.min(1) <= 2)
    star_indices = separations.argmin(1)[matched_indices]
    targets = wcs.sky_plane(*stars[star_indices, :2].T)
    assert solution["n_matched"] == len(matched_indices)
    assert (solution["astrrms1"], solution["astrrms2"]) == pytest.approx(
        (targets - plane[matched_indices]).std(0), abs=1e-10
    )
    shift = 3600 * sky.Wcs(header).sky_plane(solution["crval1"], solution["crval2"])
    assert (solution["shift_u"], solution["shift_v"]) == pytest.approx(shift, abs=1e-6)
    assert len(matched_indices) >= 20 or not any(solution["pv1"] + solution["pv2"])

    nearest_by_star = {
        star_indices[n]: matched_indices[n]
        for n in np.argsort(separations.min(1)[matched_indices], kind="stable")[::-1]
    }
    has_photometry = np.isfinite(stars).all(1) & (stars[:, 2] > 0)
    zeropoints = [
        stars[n, 3] + 2.5 * np.log10(detections[detection_index, 2])
        for n, detection_index in nearest_by_star.items()
        if has_photometry[n]
    ]
    assert solution["zeropoint"] == (
        pytest.approx(np.median(zeropoints)) if zeropoints else None
    )
    if len(matched_indices) >= 10:
        x, y = ((detections[matched_indices, :2] - wcs.crpix) / 1000).T
        design_matrix = np.column_stack(
            [np.ones_like(x), x, y, compute_distortion_terms(x, y)]
        )[:, : 10 if len(matched_indices) >= 30 else 3]
        baseline_fit = design_matrix @ np.linalg.lstsq(design_matrix, targets)[0]
        solution_residual, baseline_residual = (
            3600 * np.median(np.hypot(*(targets - fit).T))
            for fit in (plane[matched_indices], baseline_fit)
        )
        assert solution_residual <= 1.25 * baseline_residual + 0.02


def read_star_columns(data_dir):
    stars = sorted(read_table_rows(data_dir, "stars"), key=lambda row: row["source_id"])
    return columns(stars, "ra", "dec", "phot_g_mean_flux", "phot_g_mean_mag")


def write_catalog(folder, name, header, pixels, errors, snr=100):
    column_formats = {
        column.upper(): "1D" for column in (*MEASURE_COLUMNS, *FLAG_COLUMNS)
    }
    defaults = dict.fromkeys(column_formats, 0.0) | dict(
        FLUX_AUTO=1e4, FLUXERR_AUTO=1e4 / snr
    )
    objects = [
        defaults
        | dict(XWIN_IMAGE=x, YWIN_IMAGE=y, ERRAWIN_IMAGE=error, ERRBWIN_IMAGE=error)
        for (x, y), error in zip(pixels, errors)
    ]
    file = (
        folder
        / "catalogs"
        / ("#".join([name, *map(repr, sky.Wcs(header).disc())]) + ".ldac")
    )
    file.parent.mkdir(exist_ok=True)
    file.write_bytes(fits.encode_ldac(image_header(header), column_formats, objects))


def run_solve_catalogs(spark, folder, stars, settings=MatchSettings()):
    layout = build_scratch_layout(spark, write_table(folder, "stars", stars))
    paths = (
        f"{folder}/catalogs",
        layout.table_path,
        layout.bounds_path,
        f"{folder}/solutions",
        f"{folder}/heads",
    )
    return collect_rows(astrometry.solve_catalogs(spark, *paths, settings))


@pytest.mark.runs(query=queries.solve_catalogs)
def test_catalog_solutions_are_consistent(result, data_dir):
    files = {file["path"]: file for file in read_table_rows(data_dir, "catalog_files")}
    stars = read_star_columns(data_dir)
    assert sorted(row["path"] for row in result) == sorted(files)
    for row in result:
        shift_solution = solve_catalog(data_dir, files[row["path"]])
        assert row["image"] == shift_solution["image"]
        if shift_solution["status"] != "no_match":
            assert row["status"] == shift_solution["status"]
        if row["status"].startswith("bad"):
            assert row | UNSOLVED_RESULT | dict(n_reference=0, n_detections=0) == row
            continue
        header, objects = fits.read_catalog(files[row["path"]]["content"])
        objects = [
            {name.lower(): value for name, value in record.items()}
            for record in objects
        ]
        _, *region = parse_region_name(row["path"])
        assert_solution_consistent(
            row,
            fits.parse_typed_header(fits.read_primary_cards(header)),
            objects,
            region,
            stars,
        )


@pytest.mark.runs(query=queries.solve_images)
def test_image_solutions_are_consistent(result, data_dir):
    files = [
        file
        for file in read_table_rows(data_dir, "image_files")
        if file["path"].endswith(".fits")
    ]
    solutions = {row["image"]: row for row in result}
    stars = read_star_columns(data_dir)
    assert len(result) == len(files) and any(row["status"] == "ok" for row in result)
    for file in files:
        if (status := fits.image_status(file["content"])) != "ok":
            row = solutions[base_name(file["path"])]
            assert (
                row
                | UNSOLVED_RESULT
                | dict(status=status, n_reference=0, n_detections=0)
                == row
            )
    for image in images_of(data_dir):
        assert_solution_consistent(
            solutions[base_name(image.path)],
            image.header,
            extract_expected_catalog(image),
            image.wcs.disc(),
            stars,
        )


def test_recovers_wcs_and_distortion_with_relaxed_match_limits(spark, tmp_path):
    rng, size = np.random.default_rng(4), (600, 500)
    distortion = dict(
        pv1=[0.03, 0.02, -0.01, 0.5, 0.1, 0.4, -0.2],
        pv2=[-0.02, 0.01, 0.03, 0.5, -0.2, 0.4, 0.1],
    )
    # (true header, inaccurate input header) for each synthetic frame.
    cases = {
        "far": (
            make_frame_header(200, 60, size, 1.05, 7),
            make_frame_header(200 + 120 / 3600, 60 - 50 / 3600, size),
        ),
        "pole": (
            make_frame_header(0, 89.99, size, angle=2),
            make_frame_header(0, 89.995, size),
        ),
        "seam": (
            make_frame_header(0.002, -5, size, projection="SIN"),
            make_frame_header(359.996, -5, size, projection="SIN"),
        ),
    }
    stars, pixels = [], rng.uniform(1, size, (90, 2))
    # Every third centroid is noisy and has a correspondingly large error ellipse.
    errors = np.where(np.arange(len(pixels)) % 3, 0.01, 0.45)
    noisy_pixels = pixels + errors[:, None] * rng.normal(size=pixels.shape)
    for name, (true_header, input_header) in cases.items():
        positions = sky.Wcs(true_header).plane_sky(
            project_with_solution(true_header, distortion, pixels)
        )
        stars += [
            make_star(len(stars) + index, *position)
            for index, position in enumerate(zip(*positions))
        ]
        write_catalog(tmp_path, name, input_header, noisy_pixels, errors, snr=7)
    solutions = run_solve_catalogs(
        spark, tmp_path, stars, MatchSettings(3, 5, max_shift_arcsec=90, max_angle=8)
    )

    heads_dir = f"{tmp_path}/heads"
    assert len(solutions) == len(cases)
    for row in solutions:
        true_header, input_header = cases[row["image"][:-5]]
        assert (row["status"], row["n_matched"], row["zeropoint"]) == (
            "ok",
            len(pixels),
            pytest.approx(25),
        )
        fitted_positions = sky.Wcs(input_header | row).plane_sky(
            project_with_solution(input_header, row, pixels)
        )
        assert (
            3600
            * sky.angular_distance(
                *fitted_positions,
                *sky.Wcs(true_header).plane_sky(
                    project_with_solution(true_header, distortion, pixels)
                ),
            ).mean()
            < 0.03
        )
    assert {file.stem for file in Path(heads_dir).glob("*/*.head")} == {
        Path(row["path"]).stem for row in solutions
    }
    assert all(
        row.complete
        for row in parse_solutions(read_text_files(spark, heads_dir)).collect()
    )


def test_pattern_matching_solves_sparse_field_and_rejects_chance_matches(
    spark, tmp_path
):
    rng, size = np.random.default_rng(8), (100, 100)
    pixels = rng.uniform(1, size, (7, 2))
    errors = np.zeros(7)
    positions = list(
        zip(*sky.Wcs(make_frame_header(50, 0, size, angle=3)).pixel_sky(pixels))
    )
    positions += zip(*sky.offsets_to_radec(50, 0, *rng.uniform(-0.035, 0.035, (2, 25))))
    write_catalog(
        tmp_path,
        "sparse",
        make_frame_header(50 - 30 / 3600, 20 / 3600, size),
        pixels,
        errors,
    )
    # Unrelated stars, dense enough that some transform fits most detections by chance. None match under the header WCS.
    crowded_header = make_frame_header(90, 0, size)
    unrelated_pixels = rng.uniform(-80, 180, (900, 2))
    unrelated_pixels = unrelated_pixels[
        np.linalg.norm(unrelated_pixels[:, None] - pixels, axis=2).min(1) > 3
    ]
    positions += zip(*sky.Wcs(crowded_header).pixel_sky(unrelated_pixels))
    write_catalog(tmp_path, "crowded", crowded_header, pixels, errors)
    solutions = {
        row["image"]: row
        for row in run_solve_catalogs(
            spark,
            tmp_path,
            [make_star(n, *position) for n, position in enumerate(positions)],
        )
    }
    sparse_solution = solutions["sparse.fits"]
    assert (
        sparse_solution["n_matched"],
        sparse_solution["shift_u"],
        sparse_solution["shift_v"],
    ) == pytest.approx((7, 30, -20), abs=0.001)
    assert solutions["crowded.fits"]["status"] == "no_match"


@pytest.mark.parametrize(
    "change", [dict(match_arcsec=0), dict(max_angle=90), dict(max_scale=0.8)]
)
def test_invalid_match_settings_are_rejected(change):
    with pytest.raises(ValueError):
        MatchSettings(**change)
