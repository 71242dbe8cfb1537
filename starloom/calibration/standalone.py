"""Solve each frame's WCS, cubic distortion and zero point using only its own detections.

Pattern matching corrects the header, then matching and weighted least squares alternate while the match count grows.
Matching uses spatial joins and fitting uses aggregated sums, so no task has to hold an entire frame in memory.
"""

import math
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.calibration.astrometry import MIN_LINEAR_PAIRS
from starloom.calibration.corrections import (
    apply_pointing_shift,
    rotate_and_scale_matrix,
    undistorted,
    with_model_applied,
    with_plane_distortion,
)
from starloom.calibration.distortion import (
    NORMALIZED_DETECTOR_COORDS,
    N_AFFINE,
    N_NONLINEAR,
    TERMS,
    build_normal_equations,
)
from starloom.calibration.files import FRAME_COLUMNS, meets_min_snr
from starloom.calibration.frames import get_frame_discs, filter_usable_frames
from starloom.calibration.joint import reject_outlier_matches
from starloom.calibration.matching import (
    CENTROID,
    RESIDUAL_SUMMARY,
    project_detections,
    match_stars,
    with_star_plane,
)
from starloom.calibration.observations import BEST_MATCH_ORDER, EXPOSURE_KEY
from starloom.calibration.patterns import TRANSFORM_COLUMNS, MIN_POINTS, find_transforms
from starloom.calibration.photometry import compute_zeropoints_from_pairs
from starloom.calibration.settings import DEFAULTS, MatchSettings
from starloom.catalog.layout import SkyLayout
from starloom.functions.numbers import double, is_finite, finite_or_null
from starloom.functions.sphere import ARCSEC_PER_DEGREE
from starloom.functions.wcs import DETERMINANT, WCS_COLUMNS, pixel_to_plane
from starloom.operators.least_squares import as_lists, as_matrices, solve_systems
from starloom.plans.lineage import delete_materialised, stash
from starloom.plans.steps import Sql, add_columns, first_row_per_group, aggregate_by

# A pattern of fewer than ten stars corrects a header only if its per-frame false alarm rate is below MAX_FALSE_ALARMS.
MIN_PATTERN_POINTS = 5
MAX_FALSE_ALARMS = 0.001

MIN_CUBIC_PAIRS = 20
# Minimum match count -> number of fitted terms, for the shift, affine and full cubic models.
TERMS_BY_PAIRS = {1: 1, MIN_LINEAR_PAIRS: N_AFFINE, MIN_CUBIC_PAIRS: len(TERMS)}

# False matches only show up as outliers after an initial fit, so every frame is fitted at least twice.
MIN_FITS = 2

# Atmospheric and catalogue error, added in quadrature to the centroid error. It caps the weight of bright stars.
ERROR_FLOOR_ARCSEC = 0.1

CENTROID_VARIANCE = finite_or_null(
    "(errawin_image * errawin_image + errbwin_image * errbwin_image) / 2"
)
PIXEL_AREA = f"abs({DETERMINANT}) * {ARCSEC_PER_DEGREE**2}"
NO_DISTORTION = f"array_repeat(0D, {N_NONLINEAR})"
POINTING_COLUMNS = (EXPOSURE_KEY, "is_tan", "crval1", "crval2")
SCATTER_COLUMNS = ("n_matched", "astrrms1", "astrrms2")
STANDALONE_SOLUTION_COLUMNS = (
    *WCS_COLUMNS,
    "astrrms1",
    "astrrms2",
    "shift_u",
    "shift_v",
    "pv1",
    "pv2",
    "zeropoint",
)


def solve_alone(
    frames: DataFrame,
    detections: DataFrame,
    layout: SkyLayout,
    settings: MatchSettings = DEFAULTS,
) -> DataFrame:
    """Return path, status, n_reference, n_detections, n_matched and `STANDALONE_SOLUTION_COLUMNS` per validated file.

    The status is the file's fault, no_reference, no_match or ok; the solution columns are null unless it is ok.
    The match count, scatter (in degrees) and median zero point are computed with the returned WCS, including
    distortion. The shift is the offset in arcseconds from the input pointing to the solved one. The distortion
    is zero for frames with fewer than twenty matches.
    """
    # The image size is optional in the header, since it is only used to scale the fit terms.
    size_exprs = (f"greatest({name}, 1) AS {name}" for name in ("naxis1", "naxis2"))
    keyed_frames = stash(
        frames.selectExpr(
            *FRAME_COLUMNS,
            *size_exprs,
            f"monotonically_increasing_id() AS {EXPOSURE_KEY}",
        )
    )
    usable_frames = filter_usable_frames(keyed_frames)
    filtered_detections = detections.filter(
        f"{meets_min_snr(settings.min_snr)} AND {is_finite(*CENTROID)}"
    ).join(usable_frames, "path")
    variance_expr = f"coalesce({CENTROID_VARIANCE} * {PIXEL_AREA}, 0) + pow({ERROR_FLOOR_ARCSEC}D, 2) AS variance"
    fit_detections = stash(
        filtered_detections.selectExpr(
            EXPOSURE_KEY, "detection_id", *CENTROID, "flux_auto", variance_expr
        )
    )
    search_result = layout.search(get_frame_discs(keyed_frames, EXPOSURE_KEY))

    reference_stars = with_star_plane(
        search_result.members().join(
            usable_frames.select(*POINTING_COLUMNS), EXPOSURE_KEY
        ),
        "ra",
        "dec",
    )
    transforms = find_transforms(
        project_detections(fit_detections, usable_frames, EXPOSURE_KEY),
        reference_stars,
        settings,
        MIN_PATTERN_POINTS,
    )
    transforms = transforms.join(usable_frames, EXPOSURE_KEY).filter(
        f"n_matched >= {MIN_POINTS} OR {_expected_false_alarms(settings)} < {MAX_FALSE_ALARMS}D"
    )
    frames_with_transforms = (
        usable_frames.join(
            transforms.select(EXPOSURE_KEY, *TRANSFORM_COLUMNS), EXPOSURE_KEY, "left"
        )
        .fillna({"scale": 1})
        .fillna(0, TRANSFORM_COLUMNS)
    )
    corrected_frames = apply_pointing_shift(
        rotate_and_scale_matrix(frames_with_transforms, "radians(angle)", "scale")
    ).select(*usable_frames.columns)
    solved_frames, pairs = _refine(
        corrected_frames,
        fit_detections,
        stash(search_result.nearby()),
        settings.match_arcsec,
    )

    pointings = solved_frames.selectExpr(
        EXPOSURE_KEY, "crval1 AS ra", "crval2 AS dec"
    ).join(usable_frames.select(*POINTING_COLUMNS), EXPOSURE_KEY)
    zeropoints = compute_zeropoints_from_pairs(
        first_row_per_group(pairs, [EXPOSURE_KEY, "source_id"], BEST_MATCH_ORDER)
    )
    per_frame_results = (
        search_result.counts(EXPOSURE_KEY),
        aggregate_by(fit_detections, [EXPOSURE_KEY], n_detections="count(*)"),
        with_plane_distortion(solved_frames).select(
            EXPOSURE_KEY, *WCS_COLUMNS, *SCATTER_COLUMNS, "pv1", "pv2"
        ),
        with_star_plane(pointings, "ra", "dec").selectExpr(
            EXPOSURE_KEY, "star_u AS shift_u", "star_v AS shift_v"
        ),
        zeropoints.selectExpr(EXPOSURE_KEY, "median_zeropoint AS zeropoint"),
    )
    report = reduce(
        lambda acc, df: acc.join(df, EXPOSURE_KEY, "left"),
        per_frame_results,
        keyed_frames.select(EXPOSURE_KEY, "path", "fault"),
    )
    return report.selectExpr(
        "path",
        """coalesce(fault, CASE WHEN n_points IS NULL THEN 'no_reference'
                                WHEN n_matched IS NULL THEN 'no_match' ELSE 'ok' END) AS status""",
        "coalesce(n_points, 0) AS n_reference",
        *(f"coalesce({name}, 0) AS {name}" for name in ("n_detections", "n_matched")),
        *STANDALONE_SOLUTION_COLUMNS,
    )


def _expected_false_alarms(settings: MatchSettings) -> Sql:
    """Build SQL for the expected number of transforms that reach n_matched in a random star field.

    Only transforms that are distinguishable at the match radius are counted separately.
    """
    match_radius = double(settings.match_arcsec / ARCSEC_PER_DEGREE)
    n_shifts = double(1 + (settings.max_shift_arcsec / settings.match_arcsec) ** 2)
    spans = (2 * math.radians(settings.max_angle), 2 * math.log(settings.max_scale))
    n_rotation_scales = " * ".join(
        f"(1 + {double(span)} * radius / {match_radius})" for span in spans
    )
    expected_matches = (
        f"n_detections * n_reference * pow({match_radius} / search_radius, 2)"
    )
    return f"{n_shifts} * {n_rotation_scales} * pow({expected_matches}, n_matched) / factorial(int(n_matched))"


def _refine(
    frames: DataFrame, detections: DataFrame, stars: DataFrame, match_arcsec: float
) -> tuple[DataFrame, DataFrame]:
    """Refit until convergence; return the matched frames, with final WCS and `SCATTER_COLUMNS`, and their pairs.

    A frame is refitted if its match count reaches a new maximum or is too low for its distortion model.
    The count is bounded, and the second case removes the distortion, so every frame converges.
    """
    state = stash(
        add_columns(frames, sip_a=NO_DISTORTION, sip_b=NO_DISTORTION, record="0L")
    )
    is_overfitted = (
        f"n_matched < {MIN_CUBIC_PAIRS} AND exists(sip_a || sip_b, term -> term != 0)"
    )
    converged_frames, final_pairs = [], []
    for n_fits in count():
        pairs = stash(_match_pairs(state, detections, stars, match_arcsec))
        scored_frames = stash(
            state.join(
                aggregate_by(
                    pairs,
                    [EXPOSURE_KEY],
                    **{name: RESIDUAL_SUMMARY[name] for name in SCATTER_COLUMNS},
                ),
                EXPOSURE_KEY,
            )
        )
        delete_materialised(state)
        if n_fits >= MIN_FITS:
            needs_refit = f"n_matched > record OR {is_overfitted}"
            converged_frames.append(scored_frames.filter(f"NOT ({needs_refit})"))
            final_pairs.append(
                pairs.join(converged_frames[-1], EXPOSURE_KEY, "left_semi")
            )
            scored_frames = scored_frames.filter(needs_refit)
            if scored_frames.isEmpty():
                return reduce(DataFrame.unionByName, converged_frames), reduce(
                    DataFrame.union, final_pairs
                )
        state = stash(_refit_frames(scored_frames, pairs).select(*state.columns))
        if n_fits < MIN_FITS:
            delete_materialised(scored_frames, pairs)


def _match_pairs(
    frames: DataFrame, detections: DataFrame, stars: DataFrame, match_arcsec: float
) -> DataFrame:
    """Return matched pairs and their residuals both with (du, dv) and without (gap_u, gap_v) the distortion terms."""
    matched = match_stars(
        project_detections(detections, frames, EXPOSURE_KEY, undistorted(*CENTROID)),
        stars,
        EXPOSURE_KEY,
        arcsec=match_arcsec,
    )
    linear_coords = dict(zip("uv", pixel_to_plane(*CENTROID)))
    linear_residuals = {
        f"gap_{axis}": f"star_{axis} - {linear_coords[axis]} * {ARCSEC_PER_DEGREE}"
        for axis in "uv"
    }
    return add_columns(
        matched, **NORMALIZED_DETECTOR_COORDS, **linear_residuals
    ).select(
        *(
            EXPOSURE_KEY,
            "detection_id",
            "source_id",
            "separation",
            "du",
            "dv",
            *linear_residuals,
            *NORMALIZED_DETECTOR_COORDS,
            "variance",
        ),
        *("flux_auto", "phot_g_mean_flux", "phot_g_mean_mag"),
    )


def _refit_frames(frames: DataFrame, pairs: DataFrame) -> DataFrame:
    inliers = reject_outlier_matches(pairs, "hypot(du, dv)")
    normal_equations = build_normal_equations(
        inliers, "gap_u", "gap_v", [EXPOSURE_KEY], weight="1 / variance"
    )
    model = F.arrow_udf(_fit_highest_order_models, "array<double>")(
        "gram", "moments", "n_matched"
    )
    fitted_frames = (
        frames.join(normal_equations, EXPOSURE_KEY)
        .select(*frames.columns, model.alias("model"))
        .drop("sip_a", "sip_b")
    )
    return with_model_applied(
        fitted_frames.withColumn("record", F.greatest("record", "n_matched"))
    )


def _fit_highest_order_models(
    grams: pa.Array, moments: pa.Array, n_matched: pa.Array
) -> pa.Array:
    """Fit the highest-order solvable model that each frame's match count allows. Unfitted terms are zero."""
    grams = as_matrices(grams, len(TERMS))
    moments = as_matrices(moments, len(TERMS))
    models = np.zeros(moments.shape)
    for min_pairs, n_terms in TERMS_BY_PAIRS.items():
        coefficients = solve_systems(
            grams[:, :n_terms, :n_terms], moments[:, :, :n_terms]
        )
        is_valid = (n_matched.to_numpy() >= min_pairs) & np.isfinite(coefficients).all(
            axis=(1, 2)
        )
        models[is_valid, :, :n_terms] = coefficients[is_valid]
    return as_lists(models)
