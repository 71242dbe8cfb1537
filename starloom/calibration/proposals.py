"""RANSAC-style voting for the similarity transform that aligns an exposure's detections with reference stars.

In complex form the transform is star = rotation_scale * detection + shift, so two detections with one candidate star
each define a proposal. An exposure's detections are hashed into buckets (panels), and each is paired with the next few
in its panel: if over a third of them are catalogue stars, some pair contains two, so the true transform is proposed.
Each panel selects the proposal that best fits its own detections, and Spark sums the votes across panels.

For frames with many stars, the allowed rotations and scales are split into grid cells that are searched independently.
Each row therefore holds one panel and a few dozen stars per detection, regardless of the exposure's size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.calibration.observations import EXPOSURE_KEY
from starloom.calibration.settings import MatchSettings
from starloom.functions.numbers import double
from starloom.plans.joins import join_group_summary, hint_sort_merge
from starloom.plans.steps import add_columns, repartition_across_cores, aggregate_by

PANEL_SIZE = 48
PAIRS_PER_PANEL = 96
STARS_PER_CELL = 32

# A transform estimated from two noisy points is imprecise, so it may exceed the limits by this factor.
TOLERANCE_FACTOR = 1.15
# A transformed detection gets one vote per radius that contains a star. In dense fields only the smaller discriminates.
INLIER_RADII_ARCSEC = (3, 0.75)

COMBINATION_BATCH_SIZE = 250_000

PANEL_KEYS = [EXPOSURE_KEY, "panel", "cell"]
VOTES_SCHEMA = "array<struct<u: double, v: double, star_u: double, star_v: double, n_votes: bigint>>"


def compute_panel_votes(
    exposures: DataFrame,
    detections: DataFrame,
    stars: DataFrame,
    settings: MatchSettings,
) -> DataFrame:
    """Return the inlier pairs (u, v, star_u, star_v) of the best transform per `PANEL_KEYS` group, with their `n_votes`.

    `exposures` provides n_detections, n_reference and extent for each exposure to search.
    """
    angle_span = double(2 * math.radians(settings.max_angle))
    log_scale_span = double(2 * math.log(settings.max_scale))
    max_offset = double(settings.max_shift_arcsec + settings.match_arcsec)
    grids = add_columns(
        exposures.select(EXPOSURE_KEY, "n_detections", "n_reference", "extent"),
        _step=f"greatest(try_divide(2 * {max_offset}, extent), sqrt({STARS_PER_CELL} * pi() / n_reference))",
        n_angles=f"greatest(int(ceil({angle_span} / _step)), 1)",
        n_scales=f"greatest(int(ceil({log_scale_span} / _step)), 1)",
        leeway=f"{double(settings.max_scale)} * hypot({angle_span} / n_angles, {log_scale_span} / n_scales) / 2",
        side=f"{max_offset} + extent * leeway",
    )
    panel_detections = add_columns(
        add_columns(
            join_group_summary(detections, grids, [EXPOSURE_KEY]),
            cell="explode(sequence(0, n_angles * n_scales - 1))",
        ),
        draw="xxhash64(detection_id)",
        panel=f"pmod(draw, ceil(n_detections / {PANEL_SIZE}))",
        _angle=f"{angle_span} * ((cell % n_angles + 0.5D) / n_angles - 0.5D)",
        _scale=f"exp({log_scale_span} * ((cell DIV n_angles + 0.5D) / n_scales - 0.5D))",
        aim_u="_scale * (cos(_angle) * u - sin(_angle) * v)",
        aim_v="_scale * (sin(_angle) * u + cos(_angle) * v)",
        reach=f"{max_offset} + hypot(u, v) * leeway",
    )
    binned_detections = panel_detections
    binned_stars = join_group_summary(
        stars.distinct(), grids.select(EXPOSURE_KEY, "side"), [EXPOSURE_KEY]
    )
    for axis in "uv":
        first_bin, last_bin = (
            f"floor((aim_{axis} {sign} reach) / side)" for sign in "-+"
        )
        binned_detections = add_columns(
            binned_detections,
            **{f"square_{axis}": f"explode(sequence({first_bin}, {last_bin}))"},
        )
        binned_stars = add_columns(
            binned_stars, **{f"square_{axis}": f"floor(star_{axis} / side)"}
        )
    candidate_pairs = binned_detections.join(
        hint_sort_merge(binned_stars), [EXPOSURE_KEY, "square_u", "square_v"]
    ).filter("pow(star_u - aim_u, 2) + pow(star_v - aim_v, 2) <= reach * reach")
    panels = aggregate_by(
        panel_detections,
        PANEL_KEYS,
        members="sort_array(collect_list(struct(draw, u, v, aim_u, aim_v, reach)))",
    )
    candidate_stars = aggregate_by(
        candidate_pairs,
        PANEL_KEYS,
        stars="sort_array(collect_set(struct(star_u, star_v)))",
    )

    @F.arrow_udf(VOTES_SCHEMA)
    def compute_votes(detections: pa.Array, stars: pa.Array) -> pa.Array:
        return _vote_in_batch(detections, stars, settings)

    return repartition_across_cores(
        panels.join(hint_sort_merge(candidate_stars), PANEL_KEYS)
    ).select(*PANEL_KEYS, F.inline(compute_votes("members", "stars")))


def _vote_in_batch(
    detections: pa.Array, stars: pa.Array, settings: MatchSettings
) -> pa.Array:
    panel_votes = []
    for panel_detections, panel_stars in zip(detections, stars):
        _, u, v, predicted_u, predicted_v, search_radii = (
            column.to_numpy() for column in panel_detections.values.flatten()
        )
        star_u, star_v = (column.to_numpy() for column in panel_stars.values.flatten())
        residuals = _best_proposal_residuals(
            u + 1j * v,
            predicted_u + 1j * predicted_v,
            search_radii,
            star_u + 1j * star_v,
            settings,
        )
        nearest_idx, n_votes = residuals.argmin(axis=1), (
            residuals.min(axis=1)[:, None] <= INLIER_RADII_ARCSEC
        ).sum(axis=1)
        columns = {
            "u": u,
            "v": v,
            "star_u": star_u[nearest_idx],
            "star_v": star_v[nearest_idx],
            "n_votes": n_votes,
        }
        panel_votes.append(
            pa.StructArray.from_arrays(
                [column[n_votes > 0] for column in columns.values()], list(columns)
            )
        )
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, panel_votes)]), pa.concat_arrays(panel_votes)
    )


def _best_proposal_residuals(
    points: np.ndarray,
    predicted: np.ndarray,
    search_radii: np.ndarray,
    stars: np.ndarray,
    settings: MatchSettings,
) -> np.ndarray:
    """Return the detection-to-star distance matrix under the top-voted proposal, or infinities if none has votes."""
    corners = np.array([1 + 1j, 1 - 1j, -1 + 1j, -1 - 1j]) / 2
    n_slots = 1 << (1024 * len(stars)).bit_length()
    occupancy = np.zeros((len(INLIER_RADII_ARCSEC), n_slots), np.uint8)
    for table, bin_size in zip(occupancy, INLIER_RADII_ARCSEC):
        table[_hash_positions(stars[:, None] / bin_size + corners, n_slots)] = 1
    best_positions = np.full(len(points), np.inf)
    max_votes = 0
    for rotation_scales, shifts in _generate_proposals(
        points,
        stars,
        np.abs(stars - predicted[:, None]) <= search_radii[:, None],
        settings,
    ):
        transformed = rotation_scales[:, None] * points + shifts[:, None]
        votes = sum(
            table[_hash_positions(transformed / bin_size, n_slots)]
            for table, bin_size in zip(occupancy, INLIER_RADII_ARCSEC)
        ).sum(axis=1)
        if votes.max(initial=0) > max_votes:
            best_positions = transformed[votes.argmax()]
            max_votes = votes.max()
    return np.abs(stars - best_positions[:, None])


def _hash_positions(positions: np.ndarray, n_slots: int) -> np.ndarray:
    """Hash the unit grid square containing each position to a slot in a sparse hash table."""
    grid_coords = np.floor(positions.view(np.float64)).astype(np.int64)
    return (grid_coords[:, 0::2] * 40_503 + grid_coords[:, 1::2]) & (n_slots - 1)


def _generate_proposals(
    points: np.ndarray,
    stars: np.ndarray,
    candidate_mask: np.ndarray,
    settings: MatchSettings,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of rotation-scale factors and shifts, within the limits, that map two detections to candidate stars."""
    point_idx, star_idx = np.nonzero(candidate_mask)
    candidate_counts = candidate_mask.sum(axis=1)
    for offset in range(
        1, min(len(points) // 2, max(2, PAIRS_PER_PANEL // len(points))) + 1
    ):
        partner_idx = (point_idx + offset) % len(points)
        n_combinations = candidate_counts[partner_idx] * (
            points[partner_idx] != points[point_idx]
        )
        for batch in np.array_split(
            np.arange(len(point_idx)),
            1 + n_combinations.sum() // COMBINATION_BATCH_SIZE,
        ):
            sizes = n_combinations[batch]
            a = np.repeat(batch, sizes)
            b = np.arange(len(a)) + np.repeat(
                np.cumsum(candidate_counts)[partner_idx[batch]] - np.cumsum(sizes),
                sizes,
            )
            rotation_scales = (stars[star_idx[b]] - stars[star_idx[a]]) / (
                points[point_idx[b]] - points[point_idx[a]]
            )
            within_limits = (
                rotation_scales.real >= settings.max_scale**-TOLERANCE_FACTOR
            ) & (rotation_scales.real <= settings.max_scale**TOLERANCE_FACTOR)
            within_limits &= np.abs(
                rotation_scales.imag
            ) <= rotation_scales.real * math.tan(
                math.radians(settings.max_angle * TOLERANCE_FACTOR)
            )
            rotation_scales = rotation_scales[within_limits]
            a = a[within_limits]
            shifts = stars[star_idx[a]] - rotation_scales * points[point_idx[a]]
            within_limits = (
                np.abs(shifts) <= settings.max_shift_arcsec * TOLERANCE_FACTOR
            )
            yield rotation_scales[within_limits], shifts[within_limits]
