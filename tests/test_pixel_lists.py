"""Tests that source pixels are stored in array columns rather than one row per pixel."""

from starloom.imaging.deblending import assign_pixels
from starloom.imaging.segmentation import detect_sources
from starloom.imaging.strips import split_into_strips
from starloom.sources.fits_headers import filter_valid_images
from starloom.sources.tables import read_table
from tests.support.compare import group_rows, collect_rows


def test_assign_pixels_groups_pixels_by_nearest_peak(spark, sample_dir):
    strips = split_into_strips(
        filter_valid_images(read_table(spark, sample_dir, "image_files"))
    )
    pixel_counts = {
        (row.path, row.source_no): row.n_pixels
        for row in detect_sources(strips).collect()
    }
    parts_by_source = group_rows(
        collect_rows(assign_pixels(strips)), "path", "source_no"
    )
    assert {
        key: sum(len(part["pixels"]) for part in parts)
        for key, parts in parts_by_source.items()
    } == pixel_counts
    assert max(map(len, parts_by_source.values())) > 1
    for parts in parts_by_source.values():
        peaks = [(part["peak_y"], part["peak_x"]) for part in parts]
        assert len(set(peaks)) == len(peaks) and ((0, 0) in peaks) == (len(peaks) == 1)
        for peak, part in zip(peaks, parts):
            for pixel in part["pixels"]:
                assert (
                    min(
                        ((pixel["y"] - y) ** 2 + (pixel["x"] - x) ** 2, y, x)
                        for y, x in peaks
                    )[1:]
                    == peak
                )
