"""Test each extraction stage against a brute-force reference, with single-strip and multi-strip images."""

from collections import defaultdict
from statistics import median

import numpy as np
import pytest

from starloom.imaging import (
    background,
    centroids,
    cleaning,
    deblending,
    photometry,
    pixels,
    segmentation,
)
from starloom.imaging.strips import STRIP_PIXELS, split_into_strips
from starloom.jobs.publish import publish_coadd
from starloom.plans.lineage import checkpoint
from starloom.sources.fits_headers import filter_valid_images
from starloom.sources.queries import image_files
from starloom.sources.tables import BINARY_FILE_SCHEMA, read_table, table_path
from tests.support import odd_sky, sky
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.extraction import NEIGHBOUR_OFFSETS, images_of
from tests.support.solving import star_positions


@pytest.fixture(scope="module", params=[STRIP_PIXELS, 1], ids=["whole", "thin_strips"])
def strips(request, spark, data_dir):
    return checkpoint(
        split_into_strips(
            filter_valid_images(image_files(spark, data_dir)), request.param
        )
    )


@pytest.fixture
def max_gathered(request):
    """Return the maximum size, in pixels, of a source processed in a single task.

    For thin strips of the synthetic images, the limit is lowered so that all but the smallest sources exceed it.
    """
    params = request.node.callspec.params
    return (
        30
        if (params["data_dir"], params["strips"]) == ("odd_dir", 1)
        else segmentation.MAX_COLLECTED_PIXELS
    )


@pytest.fixture
def images(data_dir):
    return images_of(data_dir)


@pytest.fixture
def sources(images):
    return [source for image in images for source in image.sources]


def test_pixel_stats(strips, images):
    expected = []
    for image in images:
        valid_values = image.values[image.present]
        row = dict(
            path=image.path,
            n_present=len(valid_values),
            n_missing=(~image.present).sum(),
            n_saturated=(valid_values >= 50000).sum(),
        )
        stats = [None] * 5
        if len(valid_values):
            is_peak = image.values == valid_values.max()
            stats = (
                valid_values.min(),
                valid_values.max(),
                valid_values.mean(),
                image.x[is_peak][0],
                image.y[is_peak][0],
            )
        expected.append(
            row
            | dict(
                zip(("min_value", "max_value", "mean_value", "peak_x", "peak_y"), stats)
            )
        )
    assert_same_rows(pixels.compute_pixel_stats(strips), expected, "path")


def test_mesh_background(strips, images):
    expected = [
        dict(
            path=image.path,
            mesh_x=i,
            mesh_y=j,
            n_pixels=mesh_mask.sum(),
            background=image.background[mesh_mask][0],
            sigma=image.sigma[mesh_mask][0],
        )
        for image in images
        for (i, j), mesh_mask in image.meshes.items()
    ]
    assert_same_rows(
        background.estimate_mesh_background(strips),
        expected,
        "path mesh_x mesh_y",
        tolerance=0,
    )


def test_clipped_background(strips, images):
    expected = []
    for image in images:
        mesh_stats = {}
        for mesh, mesh_mask in image.meshes.items():
            values = image.values[mesh_mask]
            while (
                is_outlier := abs(values - np.median(values)) > 3 * values.std()
            ).any():
                values = values[~is_outlier]
            mesh_stats[mesh] = dict(
                n_kept=len(values), background=np.median(values), sigma=values.std()
            )
        for (i, j), row in mesh_stats.items():
            levels = [
                mesh_stats[i + di, j + dj]["background"]
                for di, dj in NEIGHBOUR_OFFSETS
                if (i + di, j + dj) in mesh_stats
            ]
            expected.append(
                dict(
                    path=image.path,
                    mesh_x=i,
                    mesh_y=j,
                    **row,
                    filtered_background=median(levels),
                )
            )
    assert_same_rows(
        background.estimate_clipped_background(strips), expected, "path mesh_x mesh_y"
    )


def test_smoothing(strips, images):
    actual = (
        pixels.smooth_pixels(strips)
        .toArrow()
        .sort_by([(name, "ascending") for name in ("path", "y", "x")])
    )
    for name in ("x", "y", "smoothed"):
        expected = [
            getattr(image, name)[image.present]
            for image in sorted(images, key=lambda image: image.path)
        ]
        np.testing.assert_allclose(actual[name], np.concatenate(expected), rtol=1e-13)


def test_threshold(strips, images):
    expected = [
        dict(path=image.path)
        | {
            name: getattr(image, name)[pixel]
            for name in ("x", "y", "signal", "excess", "sigma")
        }
        for image in images
        for pixel in zip(*np.nonzero(image.bright))
    ]
    assert_same_rows(pixels.threshold_pixels(strips), expected, "path x y")


def test_labels(strips, images):
    expected = [
        dict(
            path=image.path,
            x=x,
            y=y,
            source_no=source.key["source_no"],
            n_pixels=len(source.pixels),
        )
        for image in images
        for source in image.segments
        for x, y in source.places.T
    ]
    assert_same_rows(segmentation.label_pixels(strips), expected, "path x y")


def test_positions_fluxes_and_shapes(strips, sources):
    expected = []
    for source in sources:
        (x, y), ((x2, xy), (_, y2)) = source.centroid, source.moments
        minor, major = np.sqrt(np.linalg.eigvalsh(source.moments))
        saturated = (source.image.values[source.index] >= 50000).any()
        truncated = (source.places == 1).any() or (
            source.places.T == source.image.wcs.size
        ).any()
        flux_stats = dict(
            n_pixels=len(source.pixels),
            flux=source.flux,
            flux_error=source.flux_error,
            peak=source.signal.max(),
        )
        shape = dict(
            x=x,
            y=y,
            x2=x2,
            y2=y2,
            xy=xy,
            semi_major=major,
            semi_minor=minor,
            flags=4 * saturated + 8 * truncated,
        )
        expected.append(source.key | flux_stats | shape)
    assert_same_rows(
        segmentation.detect_sources(strips).select(*expected[0]),
        expected,
        "path source_no",
    )


def test_windowed_centroids(strips, sources, max_gathered):
    expected = [
        source.key | dict(zip(("xwin", "ywin"), source.windowed()))
        for source in sources
    ]
    centroids_df = centroids.compute_windowed_centroids(strips, max_gathered)
    assert_same_rows(centroids_df, expected, "path source_no")


def test_deblending(strips, sources, max_gathered):
    expected = []
    for source in sources:
        peaks, signals_by_peak = source.leaf_peaks(), defaultdict(list)
        if len(peaks) > 1:
            for (row, column), signal in zip(source.pixels, source.signal):
                signals_by_peak[
                    min(((row - y) ** 2 + (column - x) ** 2, y, x) for y, x in peaks)[
                        1:
                    ]
                ].append(signal)
        expected += [
            source.key
            | dict(peak_x=x + 1, peak_y=y + 1, n_pixels=len(signals), flux=sum(signals))
            for (y, x), signals in signals_by_peak.items()
        ]
    deblended_df = deblending.deblend(strips, max_gathered)
    assert_same_rows(deblended_df, expected, "path source_no peak_x peak_y")


def test_aperture_photometry(strips, sources):
    expected = [
        source.key | source.image.circle(*source.centroid) for source in sources
    ]
    expected = [
        row | dict(mag=-2.5 * np.log10(row["flux"]) if row["flux"] > 0 else None)
        for row in expected
    ]
    assert_same_rows(photometry.aperture_photometry(strips), expected, "path source_no")


def test_kron_photometry(strips, sources):
    column_names = ("kron_radius", "n_pixels", "flux_auto", "fluxerr_auto")
    expected = [
        source.key | dict(zip(column_names, source.kron())) for source in sources
    ]
    assert_same_rows(photometry.kron_photometry(strips), expected, "path source_no")


def test_forced_photometry(spark, data_dir, strips, images):
    source_ids, ra, dec = star_positions(data_dir)
    expected = []
    for image in images:
        pixel_coords = image.wcs.sky_pixel(ra, dec)
        in_frame = image.wcs.on_frame(pixel_coords)
        for source_id, (x, y) in zip(source_ids[in_frame], pixel_coords[in_frame]):
            expected.append(
                dict(path=image.path, source_id=source_id, x=x, y=y)
                | image.circle(x, y)
            )
    headers_df = filter_valid_images(image_files(spark, data_dir))
    stars_df = read_table(spark, data_dir, "stars")
    assert_same_rows(
        photometry.forced_photometry(headers_df, strips, stars_df),
        expected,
        "path source_id",
    )


def test_coadd(spark, data_dir, images, tmp_path):
    samples_by_cell = defaultdict(list)
    for image in images:
        valid = image.sigma > 0
        band = image.header["band"]
        cells = sky.radec_to_cell(
            *image.wcs.pixel_sky(np.stack([image.x[valid], image.y[valid]], 1)),
            order=16,
        )
        for cell, signal, sigma in zip(
            cells.tolist(), image.signal[valid].tolist(), image.sigma[valid].tolist()
        ):
            samples_by_cell["unknown" if band is None else band, cell].append(
                (image.path, signal / sigma**2, sigma**-2)
            )
    expected = []
    for (band, cell), samples in samples_by_cell.items():
        paths, signals, weights = zip(*samples)
        counts = dict(
            band=band, cell=cell, n_pixels=len(paths), n_images=len(set(paths))
        )
        expected.append(
            counts
            | dict(
                signal=sum(signals) / sum(weights), signal_error=sum(weights) ** -0.5
            )
        )
    assert_same_rows(
        publish_coadd(spark, table_path(data_dir, "image_files"), str(tmp_path)),
        expected,
        "band cell",
    )
    assert (tmp_path / "band=g").is_dir()


def test_cleaning_preserves_pixel_count_and_total_flux(strips, sources):
    cleaned = collect_rows(cleaning.clean_sources(strips))
    assert sum(row["n_merged"] + 1 for row in cleaned) == len(sources)
    assert sum(row["n_pixels"] for row in cleaned) == sum(
        len(source.pixels) for source in sources
    )
    assert sum(row["flux"] for row in cleaned) == pytest.approx(
        sum(source.flux for source in sources)
    )


def test_cleaning_merges_only_spurious_detections_in_bright_source_wings(spark):
    size = (64, 64)
    noise = np.indices(size).sum(0) % 4 - 1.5
    bright = (20, 20, 30000)
    spurious = (30, 20, 5.5)
    real_neighbour = (20, 33, 300)
    isolated = (55, 55, 5.5)
    signal = sum(
        odd_sky.make_gaussian_source(size, *source)
        for source in (bright, spurious, real_neighbour, isolated)
    )
    files = odd_sky.make_file_rows(
        "images",
        {
            "wings.fits": odd_sky.image(
                odd_sky.make_frame_header(10, 10, size), noise + signal
            )
        },
    )
    strips_df = split_into_strips(
        filter_valid_images(spark.createDataFrame(files, BINARY_FILE_SCHEMA))
    )
    assert segmentation.detect_sources(strips_df).count() == 4
    merge_counts = {
        (round(row.x), round(row.y)): row.n_merged
        for row in cleaning.clean_sources(strips_df).collect()
    }
    assert merge_counts == {bright[:2]: 1, real_neighbour[:2]: 0, isolated[:2]: 0}
