"""Gaussian-windowed centroids, which down-weight the noisy outer pixels of a source."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.imaging.segmentation import (
    MAX_COLLECTED_PIXELS,
    segment_strips,
    sources_with_pixels,
)
from starloom.imaging.strips import STRIP_COLUMNS
from starloom.plans.lineage import delete_materialised, stash
from starloom.plans.steps import add_columns, aggregate_by

WINDOW_ITERATIONS = 16
WINDOW_VARIANCE = "semi_major * semi_minor"
WINDOW_WEIGHT = (
    f"exp(-(pow(pixel.x - xwin, 2) + pow(pixel.y - ywin, 2)) / (2 * {WINDOW_VARIANCE}))"
)

# An ellipse is treated as circular when its minor-to-major axis ratio is at least this value.
ROUNDNESS_THRESHOLD = 0.999

SOURCE_KEYS = ["path", "source_no"]
MOMENTS = ("xx", "yy", "xy")
ERROR_ELLIPSE = ("errawin_image", "errbwin_image", "errthetawin_image")


def compute_windowed_centroids(
    strips: DataFrame, max_gathered: int = MAX_COLLECTED_PIXELS
) -> DataFrame:
    """Refine the position of every detected source, using a window scaled to the source's size.

    Sources with up to `max_gathered` pixels run all iterations in one task; larger ones need a Spark job per iteration.
    """
    small_sources, large_source_pixels = sources_with_pixels(strips, max_gathered)
    refined = _refine_locally(small_sources).select(*SOURCE_KEYS, "xwin", "ywin")
    return (
        refined
        if large_source_pixels is None
        else refined.union(_refine_distributed(large_source_pixels))
    )


def compute_centroid_errors(
    strips: DataFrame, max_gathered: int = MAX_COLLECTED_PIXELS
) -> DataFrame:
    """Compute the `ERROR_ELLIPSE` of each windowed centroid: its semi-axes in pixels and its position angle.

    Pixel variance is the sky variance, plus the source's photon noise if the image has a gain. The angle of the major
    axis is in degrees from x toward y, and 0 for a circular ellipse. All values are null if the windowed flux is zero.
    """
    segmented = segment_strips(strips.select(*STRIP_COLUMNS, "gain"), with_pixels=True)
    measured = _with_errors(
        *sources_with_pixels(segmented, max_gathered), segmented.filter("first_y = 1")
    )
    return measured.select(*SOURCE_KEYS, *ERROR_ELLIPSE)


def refine_pixel_rows(
    pixels: DataFrame, images: DataFrame, max_gathered: int = MAX_COLLECTED_PIXELS
) -> DataFrame:
    """Compute windowed centroids and errors from `pixels` arrays and their object's n_pixels, centroid and axes."""
    source_columns = [*SOURCE_KEYS, "x", "y", "semi_major", "semi_minor"]
    small_source_rows = pixels.filter(f"n_pixels <= {max_gathered}")
    # Most objects already have all their pixels in one array, so they need no shuffle.
    merged_sources = aggregate_by(
        small_source_rows.filter("size(pixels) < n_pixels"),
        source_columns,
        pixels="flatten(collect_list(pixels))",
    )
    small_sources = (
        small_source_rows.filter("size(pixels) = n_pixels")
        .select(*source_columns, "pixels")
        .union(merged_sources)
    )
    large_source_pixels = pixels.filter(f"n_pixels > {max_gathered}").selectExpr(
        *source_columns, "explode(pixels) AS pixel"
    )
    return _with_errors(
        small_sources,
        None if large_source_pixels.isEmpty() else stash(large_source_pixels),
        images,
    )


def _with_errors(
    small_sources: DataFrame, large_source_pixels: DataFrame | None, images: DataFrame
) -> DataFrame:
    """Refine the centroids and propagate pixel noise through the final window to get their error ellipses."""
    columns = [*SOURCE_KEYS, "xwin", "ywin", "semi_major", "semi_minor"]
    pixels = _refine_locally(small_sources).selectExpr(
        *columns, "explode(pixels) AS pixel"
    )
    if large_source_pixels is not None:
        pixels = pixels.union(
            large_source_pixels.join(
                _refine_distributed(large_source_pixels), SOURCE_KEYS
            ).select(*columns, "pixel")
        )
    offsets = add_columns(
        pixels,
        dx="pixel.x - xwin",
        dy="pixel.y - ywin",
        light="greatest(pixel.signal, 0)",
        g=WINDOW_WEIGHT,
    )
    sums = aggregate_by(
        offsets,
        [*SOURCE_KEYS, "xwin", "ywin"],
        windowed="sum(g * light)",
        **{
            f"sky_{a}{b}": f"sum(pow(g * pixel.sigma, 2) * d{a} * d{b})"
            for a, b in MOMENTS
        },
        **{f"own_{a}{b}": f"sum(g * g * light * d{a} * d{b})" for a, b in MOMENTS},
    )
    return add_columns(
        sums.join(images.select("path", "gain"), "path"),
        _scale="try_divide(4, windowed * windowed)",
        **{
            f"_{moment}": f"_scale * (sky_{moment} + coalesce(own_{moment} / gain, 0))"
            for moment in MOMENTS
        },
        _mean="(_xx + _yy) / 2",
        _split="hypot((_xx - _yy) / 2, _xy)",
        errawin_image="sqrt(_mean + _split)",
        errbwin_image="sqrt(_mean - least(_split, _mean))",
        errthetawin_image=f"if(errbwin_image >= {ROUNDNESS_THRESHOLD}D * errawin_image, 0, degrees(atan2(2 * _xy, _xx - _yy)) / 2)",
    ).select(*SOURCE_KEYS, "xwin", "ywin", *ERROR_ELLIPSE)


def _refine_locally(sources: DataFrame) -> DataFrame:
    position = F.arrow_udf(_refine_batch, "xwin double, ywin double")(
        "pixels", "x", "y", F.expr(WINDOW_VARIANCE)
    )
    return sources.select("*", position.alias("position")).select(
        *sources.columns, "position.*"
    )


def _refine_distributed(pixels: DataFrame) -> DataFrame:
    centroid_exprs = {
        f"{axis}win": f"coalesce(try_divide(sum(windowed * pixel.{axis}), sum(windowed)), any_value({axis}win))"
        for axis in "xy"
    }
    positions = stash(
        pixels.selectExpr(*SOURCE_KEYS, "x AS xwin", "y AS ywin").distinct()
    )
    for _ in range(WINDOW_ITERATIONS):
        weighted = add_columns(
            pixels.join(positions, SOURCE_KEYS),
            windowed=f"greatest(pixel.signal, 0) * {WINDOW_WEIGHT}",
        )
        previous_positions = positions
        positions = stash(aggregate_by(weighted, SOURCE_KEYS, **centroid_exprs))
        delete_materialised(previous_positions)
    return positions


def _refine_batch(
    pixels: pa.Array, start_x: pa.Array, start_y: pa.Array, window_variance: pa.Array
) -> pa.Array:
    """Refine all centroids in a batch at once, iteratively recentring each window on its weighted mean position."""
    source_idx = np.repeat(np.arange(len(pixels)), pixels.value_lengths())
    pixel_x, pixel_y, signal = (
        pixels.flatten().field(name).to_numpy() for name in ("x", "y", "signal")
    )
    weight = np.maximum(signal, 0)
    exponent_scale = -0.5 / window_variance.to_numpy()[source_idx]
    x = start_x.to_numpy().copy()
    y = start_y.to_numpy().copy()
    for _ in range(WINDOW_ITERATIONS):
        windowed_weight = weight * np.exp(
            exponent_scale
            * ((pixel_x - x[source_idx]) ** 2 + (pixel_y - y[source_idx]) ** 2)
        )
        total_weight = np.bincount(source_idx, windowed_weight)
        np.divide(
            np.bincount(source_idx, windowed_weight * pixel_x),
            total_weight,
            out=x,
            where=total_weight > 0,
        )
        np.divide(
            np.bincount(source_idx, windowed_weight * pixel_y),
            total_weight,
            out=y,
            where=total_weight > 0,
        )
    return pa.StructArray.from_arrays([x, y], ["xwin", "ywin"])
