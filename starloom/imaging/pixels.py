"""Pixel statistics, detection filtering and thresholding."""

import numpy as np
from pyspark.sql import DataFrame

from starloom.imaging.background import compute_background_maps
from starloom.imaging.settings import DEFAULT_SETTINGS
from starloom.imaging.strips import Strip, flat_map_strips
from starloom.plans.steps import aggregate_by

BRIGHT_FIELDS = "x int, y int, signal double, excess double, sigma double"
STATS_FIELDS = """n_present bigint, n_missing bigint, n_saturated bigint,
                  lowest double, highest double, total double, x int, y int"""


def compute_pixel_stats(strips: DataFrame) -> DataFrame:
    """Compute each image's present, missing and saturated pixel counts, min, max, mean and peak position."""
    return aggregate_by(
        flat_map_strips(strips, _compute_strip_stats, STATS_FIELDS),
        ["path"],
        n_present="sum(n_present)",
        n_missing="sum(n_missing)",
        n_saturated="sum(n_saturated)",
        min_value="min(lowest)",
        max_value="max(highest)",
        mean_value="try_divide(sum(total), sum(n_present))",
        peak_x="max_by(x, struct(highest, -y))",
        peak_y="max_by(y, struct(highest, -y))",
    )


def smooth_pixels(strips: DataFrame) -> DataFrame:
    """Apply the detection filter and return one row per non-missing pixel."""
    filtered = flat_map_strips(
        strips,
        lambda strip: {"values": [smooth_strip(strip).ravel()]},
        "values array<double>",
    )
    pixels = filtered.selectExpr(
        "path", "naxis1", "first_y", "posexplode(values) AS (position, smoothed)"
    )
    return pixels.filter("NOT isnan(smoothed)").selectExpr(
        "path",
        "position % naxis1 + 1 AS x",
        "first_y + int(position DIV naxis1) AS y",
        "smoothed",
    )


def threshold_pixels(strips: DataFrame) -> DataFrame:
    """Return the pixels whose filtered value exceeds the detection threshold of their mesh."""
    return flat_map_strips(strips, bright_pixels, BRIGHT_FIELDS).select(
        "path", "x", "y", "signal", "excess", "sigma"
    )


def smooth_strip(strip: Strip) -> np.ndarray:
    """Convolve with the kernel 1 2 1 / 2 4 2 / 1 2 1, normalised over the non-missing pixels."""

    def convolve(padded: np.ndarray) -> np.ndarray:
        rows = padded[:-2] + 2 * padded[1:-1] + padded[2:]
        return rows[:, :-2] + 2 * rows[:, 1:-1] + rows[:, 2:]

    is_valid = ~np.isnan(strip.framed)
    sums = convolve(np.where(is_valid, strip.framed, 0))
    weights = convolve(is_valid.view(np.uint8))
    return np.divide(
        sums, weights, out=np.full_like(sums, np.nan), where=is_valid[1:-1, 1:-1]
    )


def bright_pixels(
    strip: Strip, sigmas: float = DEFAULT_SETTINGS.sigmas
) -> dict[str, np.ndarray]:
    """Return the `BRIGHT_FIELDS` and raw value of each pixel above the threshold, ordered by y, then x."""
    background, sigma = compute_background_maps(strip)
    excess = smooth_strip(strip) - background
    rows, columns = bright_idx = np.nonzero((excess > sigmas * sigma) & (sigma > 0))
    values = strip.values[bright_idx]
    return {
        "x": (columns + 1).astype(np.int32),
        "y": (rows + strip.first_y).astype(np.int32),
        "signal": values - background[bright_idx],
        "excess": excess[bright_idx],
        "sigma": sigma[bright_idx],
        "value": values,
    }


def _compute_strip_stats(strip: Strip) -> dict[str, list]:
    valid_values = strip.values[~np.isnan(strip.values)]
    stats = dict.fromkeys(("lowest", "highest", "total", "x", "y"))
    if len(valid_values):
        row, column = np.unravel_index(np.nanargmax(strip.values), strip.values.shape)
        stats = dict(
            lowest=valid_values.min(),
            highest=valid_values.max(),
            total=valid_values.sum(),
            x=column + 1,
            y=row + strip.first_y,
        )
    stats.update(
        n_present=len(valid_values),
        n_missing=strip.values.size - len(valid_values),
        n_saturated=np.count_nonzero(valid_values >= DEFAULT_SETTINGS.saturation),
    )
    return {name: [value] for name, value in stats.items()}
