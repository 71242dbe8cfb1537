"""End-to-end source extraction: segment once, then deblend, clean, and measure windowed centroids and Kron fluxes."""

from pyspark.sql import DataFrame

from starloom.functions.numbers import double
from starloom.imaging import centroids, cleaning, deblending, photometry
from starloom.imaging.segmentation import (
    MAX_COLLECTED_PIXELS,
    SATURATED_FLAG,
    TRUNCATED_FLAG,
    segment_strips,
    with_shape,
)
from starloom.imaging.settings import DEFAULT_SETTINGS, ExtractionSettings
from starloom.imaging.strips import (
    STRIP_COLUMNS,
    STRIP_PIXELS,
    split_into_strips,
    split_into_strips_no_shuffle,
)
from starloom.plans.joins import join_group_summary
from starloom.plans.lineage import checkpoint, delete_materialised, stash
from starloom.plans.steps import add_columns, aggregate_by

BLENDED_FLAG = 2

IMAGE_COLUMNS = ("naxis1", "naxis2", "gain", "saturate")
SOURCE_KEYS = ["path", "source_no"]
# An unblended detection has a single part with peak (0, 0).
PART_KEYS = ["path", "parent_no", "peak_y", "peak_x"]
MOMENT_TERMS = {
    "": "1",
    "_x": "x",
    "_y": "y",
    "_xx": "x * x",
    "_yy": "y * y",
    "_xy": "x * y",
}


def extract_sources(
    images: DataFrame,
    settings: ExtractionSettings = DEFAULT_SETTINGS,
    strip_pixels: int = STRIP_PIXELS,
    max_gathered: int = MAX_COLLECTED_PIXELS,
) -> DataFrame:
    """Extract one row per object from valid images: path, source_no, n_pixels and the eleven catalogue columns.

    Blends are split into their positive-flux parts, which are flagged. Spurious detections caused by a neighbour's
    wings are merged into that neighbour, and each remaining source is measured over all its pixels. Kron fluxes mask
    the other sources to avoid double counting. An image's GAIN card adds photon noise to the errors, and its
    SATURATE card sets the saturation level. Objects are numbered by their first pixel in row-major order.
    """
    strips = split_into_strips(images, strip_pixels, settings.mesh_size).select(
        *STRIP_COLUMNS, *IMAGE_COLUMNS
    )
    segmented = segment_strips(strips, with_pixels=True, settings=settings)
    headers = stash(segmented.filter("first_y = 1").select("path", *IMAGE_COLUMNS))
    assigned = deblending.assign_unranked(segmented, max_gathered, settings)
    pixels = checkpoint(assigned.withColumnRenamed("source_no", "parent_no"))
    delete_materialised(segmented)

    parts = stash(cleaning.with_merge_component(_measure_parts(pixels, settings)))
    merged_sources = stash(_measure_merged_sources(parts, headers, settings))
    shapes = merged_sources.select(
        *SOURCE_KEYS, "component", "n_pixels", "x", "y", "semi_major", "semi_minor"
    )
    part_to_source = parts.select(*PART_KEYS, "component").join(
        shapes, ["path", "component"]
    )
    source_pixels = checkpoint(join_group_summary(pixels, part_to_source, PART_KEYS))
    delete_materialised(pixels, parts)

    positions = centroids.refine_pixel_rows(source_pixels, headers, max_gathered)
    unshuffled_strips = split_into_strips_no_shuffle(
        images, strip_pixels, settings.mesh_size
    )
    fluxes = photometry.measure_kron_fluxes(
        merged_sources,
        unshuffled_strips,
        settings,
        source_pixels.select(*SOURCE_KEYS, "pixels"),
    )
    measured = merged_sources.join(positions, SOURCE_KEYS).join(
        fluxes.select(*SOURCE_KEYS, "flux_auto", "fluxerr_auto"), SOURCE_KEYS
    )
    return measured.selectExpr(
        *(
            *SOURCE_KEYS,
            "n_pixels",
            "x AS x_image",
            "y AS y_image",
            "xwin AS xwin_image",
            "ywin AS ywin_image",
        ),
        "flux_auto",
        "sqrt(fluxerr_auto * fluxerr_auto + coalesce(greatest(flux_auto, 0) / gain, 0)) AS fluxerr_auto",
        *(*centroids.ERROR_ELLIPSE, "flags", "0 AS flags_weight"),
    )


def _measure_parts(pixels: DataFrame, settings: ExtractionSettings) -> DataFrame:
    """Measure each positive-flux part as a source. Parts smaller than `settings.min_pixels` get a margin of 0."""
    sums = aggregate_by(
        pixels.selectExpr(*PART_KEYS, "inline(pixels)"),
        PART_KEYS,
        n_pixels="count(*)",
        flux="sum(signal)",
        flux_error="sqrt(sum(sigma * sigma))",
        first_pixel="min(shiftleft(bigint(y), 32) + x)",
        highest="max(value)",
        **{
            f"{agg}_{axis}": f"{agg}({axis})" for agg in ("min", "max") for axis in "xy"
        },
        **{
            f"weight{suffix}": f"sum(greatest(signal, 0) * {factor})"
            for suffix, factor in MOMENT_TERMS.items()
        },
    )
    pixel_margins_expr = f"transform(pixels, pixel -> pixel.excess - {double(settings.sigmas)} * pixel.sigma)"
    top_margins = pixels.selectExpr(
        *PART_KEYS,
        f"slice(sort_array({pixel_margins_expr}, false), 1, {settings.min_pixels}) AS clearest",
    )
    margin_expr = f"get(sort_array(flatten(collect_list(clearest)), false), {settings.min_pixels - 1})"
    margins = aggregate_by(top_margins, PART_KEYS, margin=margin_expr)
    return _with_source_no_and_shape(
        sums.filter("flux > 0").join(margins, PART_KEYS, "left").fillna(0, ["margin"])
    )


def _measure_merged_sources(
    parts: DataFrame, headers: DataFrame, settings: ExtractionSettings
) -> DataFrame:
    """Aggregate the parts of each `component`, and derive its shape and flags."""
    on_edge_expr = "least(min_x, min_y) = 1 OR max_x = naxis1 OR max_y = naxis2"
    flags_expr = f"""{SATURATED_FLAG} * int(bool_or(highest >= coalesce(saturate, {double(settings.saturation)})))
                + {TRUNCATED_FLAG} * int(bool_or({on_edge_expr})) + {BLENDED_FLAG} * int(max_by(peak_x > 0, flux))"""
    sums = aggregate_by(
        parts.join(headers, "path"),
        ["path", "component", *IMAGE_COLUMNS],
        n_pixels="sum(n_pixels)",
        first_pixel="min(first_pixel)",
        flags=flags_expr,
        **{f"weight{suffix}": f"sum(weight{suffix})" for suffix in MOMENT_TERMS},
    )
    return _with_source_no_and_shape(sums)


def _with_source_no_and_shape(sums: DataFrame) -> DataFrame:
    return with_shape(
        add_columns(
            sums, source_no="row_number() OVER (PARTITION BY path ORDER BY first_pixel)"
        )
    )
