"""Circular and elliptical aperture photometry, computed by joining apertures to the image tiles they overlap."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.catalog.layout import Catalog, find_stars_on_frames
from starloom.functions.numbers import double
from starloom.functions.photometry import instrumental_mag
from starloom.functions.wcs import WCS_COLUMNS
from starloom.imaging.background import build_signal_tiles
from starloom.imaging.segmentation import measure_sources, segment_strips
from starloom.imaging.settings import DEFAULT_SETTINGS, ExtractionSettings
from starloom.imaging.strips import MESH_SIZE, STRIP_COLUMNS
from starloom.imaging.tiles import TILE_KEY, build_partitioned_tiles
from starloom.plans.joins import hint_sort_merge
from starloom.plans.lineage import checkpoint_in_place, stash
from starloom.plans.session import estimate_task_count
from starloom.plans.steps import Sql, add_columns, aggregate_by

APERTURE_DIAMETER = 5

# The flux-weighted mean radius is measured within this multiple of the source's ellipse.
PROFILE_RADIUS = 6

# Target number of pixels per tile partition.
TASK_PIXELS = 8_000_000

TILE_SIGNAL_EXPR = (
    "nanvl(get(signals, (pixel_y - tile_y) * tile_width + pixel_x - tile_x), NULL)"
)
CIRCULAR_APERTURE = {
    "x2": "1D",
    "y2": "1D",
    "xy": "0D",
    "radius": f"{APERTURE_DIAMETER} / 2",
}
ELLIPSE_COLUMNS = ("naxis1", "naxis2", "x", "y", "x2", "y2", "xy")
FLUX_AGGREGATES = {
    "n_pixels": "count(signal)",
    "flux": "coalesce(sum(signal), 0)",
    "flux_error": "sqrt(sum(if(signal IS NULL, 0, sigma * sigma)))",
}


def elliptical_radius_squared(dx: Sql, dy: Sql) -> Sql:
    """Build SQL for the squared length of an offset, in units of the ellipse with second moments x2, y2 and xy."""
    return f"((y2 * {dx} * {dx} - 2 * xy * {dx} * {dy} + x2 * {dy} * {dy}) / (x2 * y2 - xy * xy))"


def aperture_photometry(strips: DataFrame) -> DataFrame:
    """Measure the flux in a fixed circular aperture around each detected source."""
    pixels = aperture_pixels(
        add_columns(
            detect_source_ellipses(strips).drop("x2", "y2", "xy"), **CIRCULAR_APERTURE
        ),
        build_signal_tiles(strips),
    )
    return add_columns(
        aggregate_by(pixels, ["path", "source_no"], **FLUX_AGGREGATES),
        mag=instrumental_mag("flux"),
    )


def forced_photometry(
    images: DataFrame, strips: DataFrame, catalog: Catalog
) -> DataFrame:
    """Measure the flux in a fixed circular aperture at each catalogue star on each image, detected or not."""
    frames = images.select("path", "naxis1", "naxis2", *WCS_COLUMNS)
    positions = find_stars_on_frames(frames, catalog).select(
        "path", "source_id", "naxis1", "naxis2", "x", "y"
    )
    pixels = aperture_pixels(
        add_columns(positions, **CIRCULAR_APERTURE), build_signal_tiles(strips)
    )
    return aggregate_by(
        pixels,
        ["path", "source_id"],
        x="any_value(x)",
        y="any_value(y)",
        **FLUX_AGGREGATES,
    )


def kron_photometry(strips: DataFrame) -> DataFrame:
    """Measure each source's total flux in an ellipse scaled by its flux-weighted mean radius (Kron 1980)."""
    return measure_kron_fluxes(detect_source_ellipses(strips), strips)


def measure_kron_fluxes(
    sources: DataFrame,
    strips: DataFrame,
    settings: ExtractionSettings = DEFAULT_SETTINGS,
    source_pixels: DataFrame | None = None,
) -> DataFrame:
    """Measure Kron fluxes for the given sources (path, source_no, `ELLIPSE_COLUMNS`) from their image strips.

    If `source_pixels` provides each source's `pixels` (x, y) arrays, neighbours are masked: their pixels use the signal
    mirrored about the centroid, or 0 if the mirrored pixel is out of bounds, missing or also belongs to a neighbour.
    """
    # Use a numeric surrogate key: it is hashed for every aperture pixel, which is far cheaper than hashing a path.
    sources = stash(
        sources.selectExpr(
            "path",
            "source_no",
            *ELLIPSE_COLUMNS,
            "monotonically_increasing_id() AS key",
        )
    )
    images = sources.select("path", "naxis1", "naxis2").distinct()
    n_pixels = images.selectExpr("coalesce(sum(bigint(naxis1) * naxis2), 0)").first()[0]
    n_partitions = estimate_task_count(strips.sparkSession, n_pixels, TASK_PIXELS)
    # Shuffle the tiles only once. Later joins shuffle just the apertures and mirrored pixels.
    tiles = build_partitioned_tiles(strips, n_partitions)
    if source_pixels is not None:
        tiles = _with_pixel_owners(
            tiles, source_pixels, settings.mesh_size, n_partitions
        )
    tiles = checkpoint_in_place(tiles.sortWithinPartitions(*TILE_KEY))

    def get_aperture_pixels(apertures: DataFrame) -> DataFrame:
        if source_pixels is None:
            return aperture_pixels(apertures, tiles, settings.mesh_size)
        return _masked_pixels(apertures, tiles, settings.mesh_size)

    mean_radius_expr = (
        "try_divide(sum(r * greatest(signal, 0)), sum(greatest(signal, 0)))"
    )
    radii = aggregate_by(
        get_aperture_pixels(add_columns(sources, radius=double(PROFILE_RADIUS))),
        ["key"],
        radius=f"greatest({double(settings.kron_factor)} * {mean_radius_expr}, {double(settings.min_kron_radius)})",
    )
    kron_apertures = stash(sources.join(radii, "key"))
    return kron_apertures.join(
        aggregate_by(get_aperture_pixels(kron_apertures), ["key"], **FLUX_AGGREGATES),
        "key",
    ).selectExpr(
        "path",
        "source_no",
        "radius AS kron_radius",
        "n_pixels",
        "flux AS flux_auto",
        "flux_error AS fluxerr_auto",
    )


def detect_source_ellipses(strips: DataFrame) -> DataFrame:
    """Detect sources and return their centroids, second moments and image dimensions."""
    segmented = segment_strips(strips.select(*STRIP_COLUMNS, "naxis1", "naxis2"))
    return measure_sources(segmented, ["naxis1", "naxis2"]).select(
        "path", "source_no", *ELLIPSE_COLUMNS
    )


def aperture_pixels(
    apertures: DataFrame, tiles: DataFrame, mesh_size: int = MESH_SIZE
) -> DataFrame:
    """Explode each aperture (path, `ELLIPSE_COLUMNS`, radius) into one row per image pixel in its bounding box.

    Adds the pixel's elliptical radius r, its sigma and its signal. The signal is null if the pixel is
    missing or outside the aperture, so an aperture with no valid pixels still has rows. These rows
    exist only between the join and the caller's partial aggregate; tiles, not pixels, are shuffled.
    """
    for axis, size_column in (("x", "naxis1"), ("y", "naxis2")):
        extent = f"(radius * sqrt({axis}2) + 1e-9)"
        bounds = {
            f"low_{axis}": f"int(greatest(ceil({axis} - {extent}), 1))",
            f"high_{axis}": f"int(least(floor({axis} + {extent}), {size_column}))",
        }
        first, last = (f"int(({bound} - 1) DIV {mesh_size})" for bound in bounds)
        apertures = add_columns(
            add_columns(apertures, **bounds),
            **{f"mesh_{axis}": f"explode(sequence({first}, {last}))"},
        )
    pixels = apertures.join(hint_sort_merge(tiles), TILE_KEY, "left")
    for axis in "yx":
        first = f"greatest(low_{axis}, mesh_{axis} * {mesh_size} + 1)"
        last = f"least(high_{axis}, (mesh_{axis} + 1) * {mesh_size})"
        pixels = add_columns(
            pixels, **{f"pixel_{axis}": f"explode(sequence({first}, {last}))"}
        )
    return add_columns(
        pixels,
        r=f"sqrt({elliptical_radius_squared('(pixel_x - x)', '(pixel_y - y)')})",
        signal=f"if(r <= radius, {TILE_SIGNAL_EXPR}, NULL)",
    )


def _with_pixel_owners(
    tiles: DataFrame, source_pixels: DataFrame, mesh_size: int, n_partitions: int
) -> DataFrame:
    """Add `owners`, a row-major segmentation map of the full mesh (source_no or 0), with trailing zeros omitted."""

    @F.arrow_udf("array<struct<mesh_x: int, mesh_y: int, start: int, stop: int>>")
    def find_runs(x: pa.Array, y: pa.Array) -> pa.Array:
        return _run_length_encode(x, y, mesh_size)

    runs = source_pixels.select(
        "path", "source_no", F.inline(find_runs("pixels.x", "pixels.y"))
    ).repartition(n_partitions, *TILE_KEY)
    runs_by_tile = aggregate_by(
        runs,
        TILE_KEY,
        listed="sort_array(collect_list(struct(start, stop, source_no)))",
    )
    gap_expr = "array_repeat(0, run.start - coalesce(get(listed, i - 1).stop, 0))"
    owners_expr = f"flatten(transform(listed, (run, i) -> {gap_expr} || array_repeat(run.source_no, run.stop - run.start)))"
    return tiles.join(
        hint_sort_merge(runs_by_tile.selectExpr(*TILE_KEY, f"{owners_expr} AS owners")),
        TILE_KEY,
        "left",
    )


def _run_length_encode(xs: pa.Array, ys: pa.Array, mesh_size: int) -> pa.Array:
    """Encode each pixel list as runs of consecutive zero-based, row-major indices within a mesh."""
    list_idx = np.repeat(np.arange(len(xs)), xs.value_lengths())
    (mesh_x, column), (mesh_y, row) = (
        np.divmod(list_array.flatten().to_numpy() - 1, mesh_size)
        for list_array in (xs, ys)
    )
    flat_idx = row * mesh_size + column
    is_start = np.ones(len(flat_idx), bool)
    is_start[1:] = (np.diff(flat_idx) != 1) | np.diff([list_idx, mesh_x, mesh_y]).any(
        axis=0
    )
    columns = dict(
        mesh_x=mesh_x[is_start],
        mesh_y=mesh_y[is_start],
        start=flat_idx[is_start],
        stop=flat_idx[np.roll(is_start, -1)] + 1,
    )
    offsets = np.searchsorted(list_idx[is_start], np.arange(len(xs) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, pa.record_batch(columns).to_struct_array())


def _masked_pixels(apertures: DataFrame, tiles: DataFrame, mesh_size: int) -> DataFrame:
    """Return `aperture_pixels` with neighbours masked. Only masked pixels are shuffled, to look up mirrored values."""
    owner_expr = f"get(owners, (pixel_y - tile_y) * {mesh_size} + pixel_x - tile_x)"
    is_neighbour_expr = f"coalesce({owner_expr} NOT IN (0, source_no), false)"
    columns = ["key", "path", "source_no", "naxis1", "r", "sigma"]
    pixels = add_columns(
        aperture_pixels(apertures, tiles, mesh_size),
        masked=f"r <= radius AND {is_neighbour_expr}",
    )
    mirrored_pixels = pixels.filter("masked").selectExpr(
        *columns,
        *(
            f"int(floor(2 * {axis} - pixel_{axis} + 0.5D)) AS pixel_{axis}"
            for axis in "xy"
        ),
    )
    mirrored_pixels = add_columns(
        mirrored_pixels,
        **{
            f"mesh_{axis}": f"int(floor((pixel_{axis} - 1) / {mesh_size}))"
            for axis in "xy"
        },
    )
    replacements = mirrored_pixels.join(
        hint_sort_merge(tiles.drop("sigma")), TILE_KEY, "left"
    ).selectExpr(
        *columns,
        f"coalesce(if(pixel_x > naxis1 OR {is_neighbour_expr}, NULL, {TILE_SIGNAL_EXPR}), 0) AS signal",
    )
    return pixels.filter("NOT masked").select(*columns, "signal").union(replacements)
