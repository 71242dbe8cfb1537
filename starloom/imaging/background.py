"""Per-mesh sky background and noise estimation, on the square mesh grid that image strips are aligned to."""

from collections import defaultdict
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from starloom.imaging.strips import Strip, flat_map_strips
from starloom.plans.steps import add_columns, aggregate_by

# Ratio of the standard deviation to the median absolute deviation (MAD) for a normal distribution.
SIGMA_PER_MAD = 1.4826
CLIP_SIGMAS = 3

MESH_FIELDS = "mesh_x int, mesh_y int, n_pixels bigint, background double, sigma double"

Estimator = Callable[[np.ndarray], tuple[int, float, float]]


def estimate_mesh_background(strips: DataFrame) -> DataFrame:
    """Estimate the background (median) and sigma (scaled MAD) of each non-empty mesh."""
    meshes = flat_map_strips(
        strips, partial(_build_mesh_rows, _robust_level, False), MESH_FIELDS
    )
    return meshes.select("path", "mesh_x", "mesh_y", "n_pixels", "background", "sigma")


def estimate_clipped_background(strips: DataFrame) -> DataFrame:
    """Estimate a background robust to bright sources: sigma-clip each mesh, then median-filter over 3x3 meshes."""
    meshes = flat_map_strips(
        strips, partial(_build_mesh_rows, _clipped_level, False), MESH_FIELDS
    )
    neighbourhoods = add_columns(meshes, place="explode(sequence(0, 8))").selectExpr(
        "path",
        "mesh_x + place % 3 - 1 AS mesh_x",
        "mesh_y + int(place DIV 3) - 1 AS mesh_y",
        "place = 4 AS own",
        *("n_pixels", "background", "sigma"),
    )
    return aggregate_by(
        neighbourhoods,
        ["path", "mesh_x", "mesh_y"],
        n_kept="max(n_pixels) FILTER (WHERE own)",
        background="max(background) FILTER (WHERE own)",
        sigma="max(sigma) FILTER (WHERE own)",
        filtered_background="median(background)",
    ).filter("n_kept IS NOT NULL")


def build_signal_tiles(strips: DataFrame) -> DataFrame:
    """Return one row per mesh with its sigma and background-subtracted pixels (`signals`, NaN where missing).

    `signals` is in row-major order, starts at pixel (tile_x, tile_y) and has tile_width values per row.
    """
    sized_strips = add_columns(strips, mesh_size="strip.mesh_size")
    tiles = flat_map_strips(
        sized_strips,
        partial(_build_mesh_rows, _robust_level, True),
        f"{MESH_FIELDS}, signals array<double>",
    )
    return add_columns(
        tiles,
        tile_x="mesh_x * mesh_size + 1",
        tile_y="mesh_y * mesh_size + 1",
        tile_width="least(mesh_size, naxis1 - tile_x + 1)",
    ).select(
        "path", "mesh_x", "mesh_y", "tile_x", "tile_y", "tile_width", "sigma", "signals"
    )


def compute_background_maps(strip: Strip) -> tuple[np.ndarray, np.ndarray]:
    """Return per-pixel background and sigma maps, where each pixel takes the values of its mesh."""
    background, sigma = np.zeros((2, *strip.values.shape))
    for _, _, window in strip.meshes():
        if sky_level := estimate_sky_level(strip.values[window]):
            background[window], sigma[window] = sky_level
    return background, sigma


def estimate_sky_level(values: np.ndarray) -> tuple[float, float] | None:
    """Return the background and sigma of one mesh, or None if all its pixels are missing."""
    valid_values = _sort_and_drop_nan(values)
    return _robust_level(valid_values)[1:] if len(valid_values) else None


def _build_mesh_rows(
    estimate: Estimator, with_signals: bool, strip: Strip
) -> dict[str, list]:
    columns = defaultdict(list)
    for mesh_x, mesh_y, window in strip.meshes():
        valid_values = _sort_and_drop_nan(strip.values[window])
        if len(valid_values):
            n_pixels, background, sigma = estimate(valid_values)
            row = dict(
                mesh_x=mesh_x,
                mesh_y=mesh_y,
                n_pixels=n_pixels,
                background=background,
                sigma=sigma,
            )
            if with_signals:
                row["signals"] = (strip.values[window] - background).ravel()
            for name, value in row.items():
                columns[name].append(value)
    return columns


def _sort_and_drop_nan(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values, axis=None)
    return ordered[: np.searchsorted(ordered, np.nan)]


def _median(ordered: np.ndarray) -> float:
    return (ordered[(len(ordered) - 1) // 2] + ordered[len(ordered) // 2]) / 2


def _robust_level(ordered: np.ndarray) -> tuple[int, float, float]:
    median = _median(ordered)
    return (
        len(ordered),
        median,
        SIGMA_PER_MAD * _median(np.sort(np.abs(ordered - median))),
    )


def _clipped_level(ordered: np.ndarray) -> tuple[int, float, float]:
    while True:
        median = _median(ordered)
        residuals = ordered - median
        sigma = residuals.std()
        is_outlier = np.abs(residuals) > CLIP_SIGMAS * sigma
        if not is_outlier.any():
            return len(ordered), median, sigma
        ordered = ordered[~is_outlier]
