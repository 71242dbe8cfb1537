"""Test centroid errors and the full extraction pipeline against a brute-force reference."""

import numpy as np
import pytest

from starloom.imaging import queries as imaging
from starloom.imaging.extraction import extract_sources
from starloom.imaging.settings import ExtractionSettings
from starloom.jobs import queries as jobs
from starloom.sources.fits_headers import filter_valid_images
from starloom.sources.tables import BINARY_FILE_SCHEMA
from tests.support import odd_sky
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.extraction import Image, images_of
from tests.support.full_extraction import extract_expected_catalog
from tests.support.solving import base_name


def assert_same_sources(actual, expected, key):
    """Assert that source rows match, mapping angles to the unit circle so that they compare modulo 180 degrees."""

    def encode_angle(row):
        doubled_angle = 2 * np.radians(row["errthetawin_image"])
        assert abs(doubled_angle) <= np.pi
        return row | dict(
            errthetawin_image=[np.cos(doubled_angle), np.sin(doubled_angle)]
        )

    assert_same_rows(
        list(map(encode_angle, actual)),
        list(map(encode_angle, expected)),
        key,
        tolerance=1e-6,
    )


@pytest.mark.runs(query=imaging.centroid_errors)
def test_centroid_errors(result, data_dir):
    expected = [
        source.key | source.error_ellipse()
        for image in images_of(data_dir)
        for source in image.sources
    ]
    assert_same_sources(result, expected, "path source_no")


@pytest.mark.runs(query=jobs.extract_full_catalogs)
def test_extract_full_catalogs(result, data_dir):
    expected = [
        dict(stem=base_name(image.path)[:-5], row_no=row_no) | row
        for image in images_of(data_dir)
        for row_no, row in enumerate(extract_expected_catalog(image), 1)
    ]
    assert_same_sources(result, expected, "stem row_no")


def test_source_too_large_for_one_task_matches_reference(spark):
    size = (48, 40)
    pixels = sum(
        odd_sky.make_gaussian_source(size, *spec)
        for spec in [(18, 20, 900), (25, 21, 500), (40, 8, 60)]
    )
    pixels += np.random.default_rng(4).normal(100, 3, size[::-1])
    content = odd_sky.image(odd_sky.make_frame_header(10, 20, size), pixels)
    images_df = filter_valid_images(
        spark.createDataFrame([("pair.fits", None, content)], BINARY_FILE_SCHEMA)
    )
    settings = ExtractionSettings(n_levels=4)
    actual = collect_rows(
        extract_sources(images_df, settings, max_gathered=50).drop(
            "path", "flags_weight"
        )
    )
    assert max(row.pop("n_pixels") for row in actual) > 50
    expected = extract_expected_catalog(Image("pair.fits", content, settings))
    assert_same_sources(
        actual,
        [dict(source_no=n) | row for n, row in enumerate(expected, 1)],
        "source_no",
    )


def test_crowded_image_in_thin_strips_respects_header_cards_and_settings(spark):
    rng, size = np.random.default_rng(3), (110, 90)
    source_specs = zip(*rng.uniform(0, size, (40, 2)).T, 10 ** rng.uniform(1, 3.5, 40))
    pixels = sum(
        odd_sky.make_gaussian_source(size, *spec) for spec in source_specs
    ) + rng.normal(100, 3, size[::-1])
    pixels[rng.random(pixels.shape) < 0.01] = np.nan
    content = odd_sky.image(
        odd_sky.make_frame_header(10, 20, size), pixels, GAIN="2.5D0", SATURATE="1500"
    )
    settings = ExtractionSettings(
        sigmas=1.2,
        min_pixels=3,
        mesh_size=24,
        n_levels=16,
        min_contrast=0.001,
        kron_factor=2,
        min_kron_radius=4,
    )
    images_df = filter_valid_images(
        spark.createDataFrame([("crowd.fits", None, content)], BINARY_FILE_SCHEMA)
    )
    actual_df = extract_sources(images_df, settings, strip_pixels=1).drop(
        "path", "n_pixels", "flags_weight"
    )
    expected = extract_expected_catalog(Image("crowd.fits", content, settings))
    assert all(any(row["flags"] & flag for row in expected) for flag in (2, 4, 8))
    assert_same_sources(
        collect_rows(actual_df),
        [dict(source_no=n) | row for n, row in enumerate(expected, 1)],
        "source_no",
    )


@pytest.mark.parametrize(
    "change", [dict(sigmas=0), dict(min_pixels=0), dict(mesh_size=-1), dict(n_levels=1)]
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        ExtractionSettings(**change)
