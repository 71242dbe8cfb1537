"""Vectorised pixel-to-cell conversion in NumPy, for workloads where one Spark row per pixel is too expensive.

The formulas mirror those in `wcs` and `healpix`.
"""

from collections.abc import Mapping

import numpy as np

from starloom.functions.healpix import SPREAD_MASKS


def pixels_to_cells(
    wcs: Mapping[str, float], x: np.ndarray, y: np.ndarray, order: int
) -> np.ndarray:
    """Return the HEALPix cell ID of each pixel in a frame, or -1 for pixels with no sky position."""
    dx, dy = x - wcs["crpix1"], y - wcs["crpix2"]
    east, north = (
        np.radians(wcs[f"cd{row}_1"] * dx + wcs[f"cd{row}_2"] * dy) for row in (1, 2)
    )
    depth_squared = 1.0 if wcs["is_tan"] else 1 - (east**2 + north**2)
    depth = np.sqrt(np.abs(depth_squared))
    ref_dec = np.radians(wcs["crval2"])
    vx = depth * np.cos(ref_dec) - north * np.sin(ref_dec)
    vz = depth * np.sin(ref_dec) + north * np.cos(ref_dec)
    quarter_turns = (360 - wcs["crval1"] - np.degrees(np.arctan2(east, vx))) / 90
    xy_norm_squared = vx**2 + east**2
    norm_squared = xy_norm_squared + vz**2
    z = vz / np.sqrt(norm_squared)
    pole_distance = np.sqrt(3 * xy_norm_squared / norm_squared / (1 + np.abs(z)))
    return np.where(
        depth_squared >= 0,
        _compute_cell_ids(
            quarter_turns - 4 * np.floor(quarter_turns / 4), z, pole_distance, order
        ),
        -1,
    )


def _compute_cell_ids(
    quarter_turns: np.ndarray, z: np.ndarray, pole_distance: np.ndarray, order: int
) -> np.ndarray:
    nside = 2**order
    is_equatorial = np.abs(z) <= 2 / 3
    quadrant = np.minimum(quarter_turns.astype(np.int64), 3)
    ascending_edge, descending_edge = (
        np.where(
            is_equatorial,
            nside * (0.5 + quarter_turns + slope * z),
            np.minimum(nside * fraction * pole_distance, nside - 1),
        ).astype(np.int64)
        for slope, fraction in (
            (-0.75, quarter_turns - quadrant),
            (0.75, 1 - (quarter_turns - quadrant)),
        )
    )
    ascending_face = ascending_edge >> order
    descending_face = descending_edge >> order
    face = np.select(
        [
            ~is_equatorial,
            ascending_face == descending_face,
            ascending_face < descending_face,
        ],
        [quadrant + 8 * (z < 0), ascending_face | 4, ascending_face],
        descending_face + 8,
    )
    ix = np.select(
        [is_equatorial, z > 0],
        [descending_edge & (nside - 1), nside - 1 - descending_edge],
        ascending_edge,
    )
    iy = np.where(
        is_equatorial | (z > 0),
        nside - 1 - (ascending_edge & (nside - 1)),
        descending_edge,
    )
    bits = ix | iy << 32
    for shift, mask in SPREAD_MASKS.items():
        bits = (bits | bits << shift) & mask
    return face << 2 * order | (bits | bits >> 31) & 0xFFFFFFFF
