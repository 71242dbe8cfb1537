"""Detect sources as connected components of above-threshold pixels and measure their flux, centroid and shape.

Connected pixels within a strip form fragments, which are pre-aggregated to partial sums before any shuffle.
Fragments that touch across strip boundaries (seams) are then linked in a graph and their sums are combined.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.imaging.pixels import BRIGHT_FIELDS, bright_pixels
from starloom.imaging.settings import DEFAULT_SETTINGS, ExtractionSettings
from starloom.imaging.strips import STRIP_COLUMNS, Strip, map_strips
from starloom.operators.components import union_sets, with_component
from starloom.plans.joins import hint_sort_merge
from starloom.plans.lineage import checkpoint, stash
from starloom.plans.steps import (
    Sql,
    add_columns,
    replace_columns,
    repartition_across_cores,
    aggregate_by,
)

# Maximum number of pixels of one source to collect into a single task.
MAX_COLLECTED_PIXELS = 100_000

SATURATED_FLAG = 4
TRUNCATED_FLAG = 8

SOURCE_KEY = ["path", "component"]
SUM_COLUMNS = (
    "flux",
    "variance",
    "weight",
    "weight_x",
    "weight_y",
    "weight_xx",
    "weight_yy",
    "weight_xy",
)
FRAGMENT_FIELDS = f"""first_pixel bigint, size bigint, peak double, flags int,
                      {", ".join(f"{name} double" for name in SUM_COLUMNS)}, seam array<struct<x: int, y: int>>"""
PIXEL_LIST_FIELD = f"pixels array<struct<{BRIGHT_FIELDS}, value double>>"


def segment_strips(
    strips: DataFrame,
    with_pixels: bool = False,
    settings: ExtractionSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Replace the `strip` column with a `fragments` array and checkpoint the result for reuse.

    All other columns are preserved, so prune unused ones first. Fragments include their pixels only when
    `with_pixels` is set, which makes the result about as large as the images.
    """
    fields = (
        f"{FRAGMENT_FIELDS}, {PIXEL_LIST_FIELD}" if with_pixels else FRAGMENT_FIELDS
    )
    fragments = map_strips(
        partial(_extract_fragments, with_pixels, settings), fields
    ).alias("fragments")
    return checkpoint(strips.select("*", fragments).drop("strip"))


def measure_sources(
    segmented_strips: DataFrame, image_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per positive-flux source with its size, flux, centroid, second moments, axes and flags.

    `image_columns` are passed through from the strips.
    """
    return _aggregate_fragments(
        _link_fragments(segmented_strips, image_columns), image_columns
    ).filter("flux > 0")


def detect_sources(strips: DataFrame) -> DataFrame:
    """Segment the strips and measure the resulting sources."""
    return measure_sources(segment_strips(strips.select(*STRIP_COLUMNS)))


def source_fragments(
    strips: DataFrame, min_pixels: int = DEFAULT_SETTINGS.min_pixels
) -> DataFrame:
    """Return one row per fragment with its `pixels` and its source's measurements, without filtering on flux."""
    fragments = _link_fragments(_with_pixel_lists(strips))
    return hint_sort_merge(fragments.select(*SOURCE_KEY, "pixels")).join(
        _aggregate_fragments(fragments, min_pixels=min_pixels), SOURCE_KEY
    )


def label_pixels(strips: DataFrame) -> DataFrame:
    """Build the segmentation map, with one row per source pixel."""
    pixels = source_fragments(strips).selectExpr(
        "path", "source_no", "n_pixels", "inline(pixels)"
    )
    return pixels.select("path", "x", "y", "source_no", "n_pixels")


def merge_fragments(fragments: DataFrame, **array_exprs: Sql) -> DataFrame:
    """Aggregate `source_fragments` output to one row per positive-flux source, concatenating each of `array_exprs`."""
    group_columns = [name for name in fragments.columns if name != "pixels"]
    aggregations = {
        name: f"flatten(collect_list({expr}))" for name, expr in array_exprs.items()
    }
    return aggregate_by(
        fragments.filter("flux > 0"), group_columns, **aggregations
    ).drop("component")


def sources_with_pixels(
    strips: DataFrame, max_gathered: int, min_pixels: int = DEFAULT_SETTINGS.min_pixels
) -> tuple[DataFrame, DataFrame | None]:
    """Return small and large sources separately, so that no task has to hold a very large source in memory.

    Sources with at most `max_gathered` pixels have one row each, with a `pixels` array. Larger sources have one
    row per `pixel`, with the source's measurements, a `source_id` and a `pixel_id`. The second result is None
    if there are no large sources.
    """
    fragments = _link_fragments(_with_pixel_lists(strips))
    pixel_lists = hint_sort_merge(fragments.select(*SOURCE_KEY, "pixels"))
    measurements = _aggregate_fragments(fragments, min_pixels=min_pixels).filter(
        "flux > 0"
    )
    sources = checkpoint(
        add_columns(measurements, source_id="monotonically_increasing_id()")
    )
    small_sources = merge_fragments(
        pixel_lists.join(sources.filter(f"n_pixels <= {max_gathered}"), SOURCE_KEY),
        pixels="pixels",
    )
    large_sources = sources.filter(f"n_pixels > {max_gathered}")
    if large_sources.count() == 0:
        return small_sources, None
    pixels = add_columns(
        repartition_across_cores(pixel_lists.join(large_sources, SOURCE_KEY)),
        pixel="explode(pixels)",
    ).drop("pixels", "component")
    return small_sources, stash(
        add_columns(pixels, pixel_id="monotonically_increasing_id()")
    )


def split_single_fragment_sources(
    segmented_strips: DataFrame, max_gathered: int
) -> tuple[DataFrame, DataFrame]:
    """Return single-fragment sources of at most `max_gathered` pixels, and the strips with their remaining fragments.

    These sources get their `pixels` array without a shuffle. Their source_no is negative and serves only as a
    unique identifier within the image.
    """
    single_fragment_condition = (
        f"size(fragment.seam) = 0 AND fragment.size <= {max_gathered}"
    )
    single_fragment_sources = segmented_strips.selectExpr(
        "path", "explode(fragments) AS fragment"
    ).filter(f"{single_fragment_condition} AND fragment.flux > 0")
    remaining_strips = replace_columns(
        segmented_strips,
        fragments=f"filter(fragments, fragment -> NOT ({single_fragment_condition}))",
    )
    return (
        single_fragment_sources.selectExpr(
            "path", "-1 - fragment.first_pixel AS source_no", "fragment.pixels"
        ),
        remaining_strips,
    )


def find_adjacent_pairs(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all pairs of distinct pixels that share a side or corner (8-connectivity)."""
    stride = int(x.max()) + 2
    flat_indices = y.astype(np.int64) * stride + x
    order = np.argsort(flat_indices, kind="stable")
    flat_indices = flat_indices[order]
    forward_neighbours = flat_indices + np.array(
        [[1], [stride - 1], [stride], [stride + 1]]
    )
    candidates = np.minimum(
        np.searchsorted(flat_indices, forward_neighbours), len(flat_indices) - 1
    )
    is_match = flat_indices[candidates] == forward_neighbours
    return order[np.nonzero(is_match)[1]], order[candidates[is_match]]


def with_shape(weighted_sums: DataFrame) -> DataFrame:
    """Add centroid, second-moment and semi-axis columns derived from each source's weighted pixel sums."""
    return add_columns(
        weighted_sums,
        x="try_divide(weight_x, weight)",
        y="try_divide(weight_y, weight)",
        # 1/12 is the variance of a uniform distribution over one pixel.
        x2="try_divide(weight_xx, weight) - x * x + 1 / 12",
        y2="try_divide(weight_yy, weight) - y * y + 1 / 12",
        xy="try_divide(weight_xy, weight) - x * y",
        _split="hypot((x2 - y2) / 2, xy)",
        semi_major="sqrt((x2 + y2) / 2 + _split)",
        semi_minor="sqrt((x2 + y2) / 2 - _split)",
    )


def _aggregate_fragments(
    fragments: DataFrame,
    image_columns: Sequence[str] = (),
    min_pixels: int = DEFAULT_SETTINGS.min_pixels,
) -> DataFrame:
    """Aggregate fragment sums by source, number the sources within each image, and derive their measurements."""
    totals = aggregate_by(
        fragments,
        [*SOURCE_KEY, *image_columns],
        n_pixels="sum(size)",
        first_pixel="min(first_pixel)",
        peak="max(peak)",
        flags="bit_or(flags)",
        **{name: f"sum({name})" for name in SUM_COLUMNS},
    )
    sources = totals.filter(f"n_pixels >= {min_pixels}")
    numbered_sources = add_columns(
        sources, source_no="row_number() OVER (PARTITION BY path ORDER BY first_pixel)"
    )
    return with_shape(add_columns(numbered_sources, flux_error="sqrt(variance)")).drop(
        "first_pixel", "variance", *SUM_COLUMNS[3:]
    )


def _with_pixel_lists(strips: DataFrame) -> DataFrame:
    """Segment the strips with pixel lists included, unless they are already segmented."""
    return (
        strips
        if "fragments" in strips.columns
        else segment_strips(strips.select(*STRIP_COLUMNS), with_pixels=True)
    )


def _link_fragments(
    segmented_strips: DataFrame, image_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per fragment. Within an image, fragments connected across strip boundaries share a `component`."""
    fragments = segmented_strips.selectExpr(
        "path", "first_y", *image_columns, "inline(fragments)"
    )
    interior_fragments = add_columns(
        fragments.filter("size(seam) = 0"), component="-1 - first_pixel"
    )
    boundary_fragments = fragments.filter("size(seam) > 0")
    if boundary_fragments.count() == 0:
        return interior_fragments
    boundary_fragments = checkpoint(
        add_columns(boundary_fragments, fragment_id="monotonically_increasing_id()")
    )
    boundary_pixels = boundary_fragments.selectExpr(
        "path", "first_y", "fragment_id", "inline(seam)"
    )
    pixels_above = boundary_pixels.filter("y != first_y").selectExpr(
        "path", "fragment_id AS a", "y + 1 AS y", "x"
    )
    pixels_below = boundary_pixels.filter("y = first_y").selectExpr(
        "path", "fragment_id AS b", "y", "explode(array(x - 1, x, x + 1)) AS x"
    )
    edges = (
        pixels_above.join(hint_sort_merge(pixels_below), ["path", "x", "y"])
        .select("a", "b")
        .distinct()
    )
    return interior_fragments.unionByName(
        with_component(boundary_fragments, "fragment_id", edges).drop("fragment_id")
    )


def _extract_fragments(
    with_pixels: bool, settings: ExtractionSettings, strip: Strip
) -> dict[str, pa.Array]:
    """Extract a strip's fragments that meet the minimum source size or may continue across a strip boundary."""
    pixels = bright_pixels(strip, settings.sigmas)
    if not len(pixels["x"]):
        return {}
    roots = union_sets(
        np.arange(len(pixels["x"])), *find_adjacent_pairs(pixels["x"], pixels["y"])
    )
    width, height, last_y = (
        strip.header[name] for name in ("naxis1", "naxis2", "last_y")
    )
    y = pixels["y"]
    pixels["on_seam"] = (y == strip.first_y) & (y > 1) | (y == last_y) & (y < height)
    is_candidate = (np.bincount(roots) >= settings.min_pixels) | (
        np.bincount(roots, pixels["on_seam"]) > 0
    )
    order = np.argsort(roots, kind="stable")
    order = order[is_candidate[roots[order]]]
    pixels = {name: values[order] for name, values in pixels.items()}
    starts = np.flatnonzero(np.diff(roots[order], prepend=-1))
    offsets = np.append(starts, len(order))

    def build_pixel_lists(
        field_names: tuple[str, ...], indices: np.ndarray
    ) -> pa.Array:
        rows = pa.StructArray.from_arrays(
            [pixels[name][indices] for name in field_names], field_names
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(indices, offsets).astype(np.int32), rows
        )

    x, y, signal = (
        pixels["x"].astype(np.int64),
        pixels["y"].astype(np.int64),
        pixels["signal"],
    )
    weight = np.maximum(signal, 0)
    terms = (
        signal,
        pixels["sigma"] ** 2,
        *(weight * factor for factor in (1, x, y, x * x, y * y, x * y)),
    )
    is_truncated = (x == 1) | (x == width) | (y == 1) | (y == height)
    flags = (
        SATURATED_FLAG * (pixels["value"] >= settings.saturation)
        + TRUNCATED_FLAG * is_truncated
    )
    columns = {
        "first_pixel": (y[starts] - 1) * width + x[starts] - 1,
        "size": np.diff(offsets),
        "peak": np.maximum.reduceat(signal, starts),
        "flags": np.bitwise_or.reduceat(flags, starts),
        **{
            name: np.add.reduceat(term, starts)
            for name, term in zip(SUM_COLUMNS, terms)
        },
        "seam": build_pixel_lists(("x", "y"), np.flatnonzero(pixels["on_seam"])),
    }
    if with_pixels:
        columns["pixels"] = build_pixel_lists(
            ("x", "y", "signal", "excess", "sigma", "value"), np.arange(len(order))
        )
    return columns
