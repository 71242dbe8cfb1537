"""Tests for the pixel data shuffled during source extraction. All images are synthetic."""

import numpy as np

from starloom.imaging import deblending, photometry
from starloom.imaging.background import build_signal_tiles
from starloom.imaging.extraction import extract_sources
from starloom.imaging.strips import split_into_strips
from starloom.imaging.tiles import build_partitioned_tiles
from starloom.sources.fits_headers import filter_valid_images
from starloom.sources.tables import BINARY_FILE_SCHEMA
from tests.support import odd_sky
from tests.test_tile_plans import get_shuffled_columns

IMAGE_SIZE = (49, 40)


def make_images_df(spark, *contents):
    files = [(f"{index}.fits", None, content) for index, content in enumerate(contents)]
    return filter_valid_images(spark.createDataFrame(files, BINARY_FILE_SCHEMA))


def test_packed_tiles_round_trip_for_every_pixel_type(spark):
    wcs = odd_sky.make_frame_header(10, 20, IMAGE_SIZE)
    pixels = np.random.default_rng(1).normal(100, 9, IMAGE_SIZE[::-1])
    masked_pixels = pixels.copy()
    masked_pixels[:16, :16], masked_pixels[20, 20] = np.nan, np.inf
    scaled_images = [
        odd_sky.image(wcs, pixels, bitpix, BSCALE="0.3", BZERO="-7")
        for bitpix in (8, 16, 32, 64)
    ]
    images = make_images_df(
        spark,
        *scaled_images,
        *(odd_sky.image(wcs, masked_pixels, bitpix) for bitpix in (-32, -64)),
    )
    strips = split_into_strips(images.union(images), strip_pixels=1, mesh_size=16)
    expected = sorted(map(repr, build_signal_tiles(strips).collect()))
    assert len(expected) == 2 * (6 * 12 - 2)
    assert sorted(map(repr, build_partitioned_tiles(strips, 3).collect())) == expected


def test_extraction_avoids_shuffling_decoded_tiles_and_single_strip_sources(
    spark, capsys, monkeypatch
):
    original_checkpoint = photometry.checkpoint_in_place
    original_sources_with_pixels = deblending.sources_with_pixels
    shuffled_columns = set()
    source_counts = []

    def checkpoint_spy(tiles):
        shuffled_columns.update(get_shuffled_columns(tiles, capsys))
        return original_checkpoint(tiles)

    def sources_with_pixels_spy(*args):
        small_sources, large_sources = original_sources_with_pixels(*args)
        source_counts.append(small_sources.count())
        return small_sources, large_sources

    monkeypatch.setattr(photometry, "checkpoint_in_place", checkpoint_spy)
    monkeypatch.setattr(deblending, "sources_with_pixels", sources_with_pixels_spy)
    size = (40, 128)
    pixels = (
        sum(odd_sky.make_gaussian_source(size, 20, y, 900) for y in (20, 64, 100))
        + 100
        + np.indices(size[::-1]).sum(0) % 3
    )
    images = make_images_df(
        spark, odd_sky.image(odd_sky.make_frame_header(10, 20, size), pixels)
    )
    sources = extract_sources(images, strip_pixels=1).collect()
    assert sorted((row.source_no, round(row.ywin_image)) for row in sources) == [
        (1, 20),
        (2, 64),
        (3, 100),
    ]
    assert source_counts == [1]
    assert "mesh_x" in shuffled_columns and "signals" not in shuffled_columns
