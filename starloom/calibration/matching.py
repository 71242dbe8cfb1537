"""Cross-match detections with reference stars and compute pointing corrections from the matches.

These functions work on any frame type (exposure, image file or catalogue file), identified by the
`key` column. Plane coordinates and residuals are in arcseconds.
"""

from pyspark.sql import DataFrame

from starloom.calibration.frames import filter_usable_frames
from starloom.functions.numbers import is_finite, is_positive
from starloom.functions.sphere import ARCSEC_PER_DEGREE, great_circle_distance
from starloom.functions.wcs import pixel_to_plane, plane_to_sky, sky_to_plane
from starloom.operators.cones import aggregate_by_position
from starloom.operators.near import SEPARATION, as_partners, near_join
from starloom.plans.steps import Sql, add_columns, first_row_per_group, aggregate_by

# Signal-to-noise thresholds for selecting a detection and for flagging it as high_sn.
MIN_SNR = 10
HIGH_SNR = 100

MATCH_ARCSEC = 2

# Sentinel value for the pointing and residual RMS of a frame with no solution.
UNSOLVED = -1

CENTROID = ("xwin_image", "ywin_image")
SNR = f"if({is_finite('flux_auto')} AND {is_positive('fluxerr_auto')}, try_divide(flux_auto, fluxerr_auto), NULL)"
SOLUTION_FIELDS = """status string, n_reference bigint, n_matched bigint, crval1 double, crval2 double,
                     astrrms1 double, astrrms2 double, shift_u double, shift_v double"""
SOLUTION_COLUMNS = tuple(field.split()[0] for field in SOLUTION_FIELDS.split(","))
RESIDUAL_SUMMARY = {
    "n_matched": "count(*)",
    "shift_u": "avg(du)",
    "shift_v": "avg(dv)",
    "astrrms1": f"stddev_pop(du) / {ARCSEC_PER_DEGREE}",
    "astrrms2": f"stddev_pop(dv) / {ARCSEC_PER_DEGREE}",
}


def filter_detections_by_snr(detections: DataFrame) -> DataFrame:
    """Add snr and high_sn, and keep the detections that meet the calibration threshold `MIN_SNR`."""
    return add_columns(detections, snr=SNR, high_sn=f"snr >= {HIGH_SNR}").filter(
        f"snr >= {MIN_SNR}"
    )


def project_detections(
    detections: DataFrame,
    frames: DataFrame,
    key: str,
    pixel_coords: tuple[Sql, Sql] = CENTROID,
) -> DataFrame:
    """Join detections to usable frames and add (u, v) and (ra, dec), dropping rows with no sky position."""
    u, v = pixel_to_plane(*pixel_coords)
    projected = plane_to_sky(
        detections.join(filter_usable_frames(frames), key), u, v
    ).filter("ra IS NOT NULL")
    return add_columns(
        projected, u=f"{u} * {ARCSEC_PER_DEGREE}", v=f"{v} * {ARCSEC_PER_DEGREE}"
    )


def with_star_plane(df: DataFrame, ra: Sql, dec: Sql) -> DataFrame:
    """Add the star's plane coordinates (star_u, star_v), using each row's WCS."""
    projected = sky_to_plane(df, ra, dec, "east", "north")
    scaled = add_columns(
        projected,
        star_u=f"east * {ARCSEC_PER_DEGREE}",
        star_v=f"north * {ARCSEC_PER_DEGREE}",
    )
    return scaled.drop("east", "north")


def match_stars(
    detections: DataFrame,
    stars: DataFrame,
    key: str,
    keep_unmatched: bool = False,
    arcsec: float = MATCH_ARCSEC,
) -> DataFrame:
    """Match each projected detection to the nearest reference star of its frame within `arcsec`.

    Adds the star's source_id, position (near_ra, near_dec) and photometry, the separation, and the
    residual (du, dv). The join is keyed on sky position rather than frame, so each star is shuffled once
    regardless of how many frames contain it, and a very large frame is distributed across all tasks.
    Stars with identical positions are deduplicated first, since only the smallest source_id can match.
    Duplicate detections produce a single row.
    """
    photometry_aggs = {
        name: f"min_by({name}, source_id)"
        for name in ("phot_g_mean_flux", "phot_g_mean_mag")
    }
    unique_stars = as_partners(
        aggregate_by_position(stars, source_id="min(source_id)", **photometry_aggs)
    )
    is_reference = f"{great_circle_distance('center_ra', 'center_dec', 'near_ra', 'near_dec')} < search_radius"
    candidates = near_join(
        detections,
        unique_stars,
        arcsec,
        is_reference,
        "left" if keep_unmatched else "inner",
    )
    nearest = first_row_per_group(
        add_columns(candidates, separation=SEPARATION),
        ["home_cube", key, "detection_id"],
        "separation, source_id",
    )
    return add_columns(
        with_star_plane(nearest, "near_ra", "near_dec"),
        du="star_u - u",
        dv="star_v - v",
    )


def solve_pointing(
    frames: DataFrame,
    detections: DataFrame,
    stars: DataFrame,
    reference_counts: DataFrame,
    key: str,
) -> DataFrame:
    """Return every validated frame with `SOLUTION_COLUMNS` computed from its SNR-filtered, projected detections.

    The pointing is shifted by the mean residual of the frame's matches, and the RMS is measured about that mean.
    `reference_counts` holds the number of reference stars (n_points) for each frame that has any.
    """
    residuals = aggregate_by(
        match_stars(detections, stars, key), [key], **RESIDUAL_SUMMARY
    )
    solved = with_sky_position(
        frames.join(reference_counts, key, "left").join(residuals, key, "left"),
        "shift_u",
        "shift_v",
    )
    return solved.selectExpr(
        *(name for name in frames.columns if name not in SOLUTION_COLUMNS),
        """coalesce(fault, CASE WHEN n_points IS NULL THEN 'no_reference'
                                WHEN n_matched IS NULL THEN 'no_match' ELSE 'ok' END) AS status""",
        "coalesce(n_points, 0) AS n_reference",
        "coalesce(n_matched, 0) AS n_matched",
        f"coalesce(ra, {UNSOLVED}) AS crval1",
        f"coalesce(dec, {UNSOLVED}) AS crval2",
        f"coalesce(astrrms1, {UNSOLVED}) AS astrrms1",
        f"coalesce(astrrms2, {UNSOLVED}) AS astrrms2",
        "shift_u",
        "shift_v",
    )


def with_sky_position(df: DataFrame, u: Sql, v: Sql) -> DataFrame:
    """Add (ra, dec) computed from plane coordinates in arcseconds."""
    return plane_to_sky(
        df, f"({u}) / {ARCSEC_PER_DEGREE}", f"({v}) / {ARCSEC_PER_DEGREE}"
    )
