"""Star pattern matching for headers with errors in rotation and scale as well as position.

A transform rotates, scales and shifts the detections' plane coordinates. The identity is evaluated first.
Unless its match count is already close to the maximum, all detections vote for candidate transforms. Each
transform is scored against all detections and refitted to its matches until the match count stops improving.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from starloom.calibration.corrections import (
    apply_pointing_shift,
    rotate_and_scale_matrix,
)
from starloom.calibration.matching import SOLUTION_COLUMNS, with_star_plane
from starloom.calibration.observations import EXPOSURE_KEY, Observations
from starloom.calibration.proposals import PANEL_KEYS, compute_panel_votes
from starloom.calibration.settings import DEFAULTS, MatchSettings
from starloom.functions.numbers import double
from starloom.functions.wcs import IS_TAN, MATRIX_COLUMNS
from starloom.operators.near import plane_join
from starloom.plans.lineage import checkpoint, delete_materialised, stash
from starloom.plans.steps import (
    add_columns,
    first_row_per_group,
    aggregate_by,
    top_n_per_group,
)

MIN_POINTS = 10

# Skip the search once this fraction of detections match: the score is then at least this fraction of the optimum.
SUFFICIENT_MATCH_FRACTION = 0.8

# Transforms are binned by displacement at this resolution, and only the bins with the most votes are evaluated.
VOTE_BIN_ARCSEC = 6
N_TOP_CANDIDATES = 3

# A refit is skipped if it moves every detection by less than this distance.
CONVERGENCE_ARCSEC = 1

TRANSFORM_COLUMNS = ("angle", "scale", "shift_u", "shift_v")
IDENTITY_TRANSFORM = "struct(0D AS angle, 1D AS scale, 0D AS shift_u, 0D AS shift_v)"
ROTATION_COEFFICIENTS = {
    "along": "scale * cos(radians(angle))",
    "across": "scale * sin(radians(angle))",
}
FIT_AGGREGATES = {
    **{f"mean_{name}": f"avg({name})" for name in ("u", "v", "star_u", "star_v")},
    "spread": "var_pop(u) + var_pop(v)",
    "parallel": "covar_pop(u, star_u) + covar_pop(v, star_v)",
    "crossed": "covar_pop(u, star_v) - covar_pop(v, star_u)",
}


def match_patterns(observations: Observations) -> DataFrame:
    """Return the best transform found and its match count for each exposure with enough detections and stars."""
    return find_transforms(observations.selected, observations.references)


def find_transforms(
    detections: DataFrame,
    stars: DataFrame,
    settings: MatchSettings = DEFAULTS,
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Find each exposure's best transform from detection (u, v) to star (star_u, star_v) plane coordinates."""
    detections = checkpoint(
        detections.select(EXPOSURE_KEY, "detection_id", "u", "v").distinct()
    )
    stars = checkpoint(stars.select(EXPOSURE_KEY, "star_u", "star_v"))
    exposure_stats = aggregate_by(
        detections.unionByName(stars.select(EXPOSURE_KEY), allowMissingColumns=True),
        [EXPOSURE_KEY],
        n_detections="count(detection_id)",
        n_reference="count_if(detection_id IS NULL)",
        extent="sqrt(max(u * u + v * v))",
    ).filter(f"least(n_detections, n_reference) >= {min_points}")

    # One state row per exposure: the `best` transform so far, its n_matched, and the next to evaluate (`untried`).
    state = stash(
        add_columns(
            exposure_stats,
            n_matched="0L",
            best=IDENTITY_TRANSFORM,
            untried=IDENTITY_TRANSFORM,
        )
    )
    state = _update_best_transforms(
        state, _get_pending_transforms(state), detections, stars, settings
    )
    pending = state.filter(f"n_matched < {SUFFICIENT_MATCH_FRACTION} * n_detections")
    if not pending.isEmpty():
        candidates = _select_top_candidates(pending, detections, stars, settings)
        state = _update_best_transforms(
            state,
            _get_pending_transforms(state).union(candidates),
            detections,
            stars,
            settings,
        )
    while not _get_pending_transforms(state).isEmpty():
        state = _update_best_transforms(
            state, _get_pending_transforms(state), detections, stars, settings
        )
    delete_materialised(detections, stars)
    return state.select(
        EXPOSURE_KEY, "n_detections", "n_reference", "best.*", "n_matched"
    )


def repair_headers(observations: Observations) -> Observations:
    """Return a copy in which each transform with at least `MIN_POINTS` matches is applied to its exposure's header."""
    transforms = match_patterns(observations).filter(f"n_matched >= {MIN_POINTS}")
    return replace(
        observations,
        exposures=checkpoint(apply_transforms(observations.exposures, transforms)),
    )


def solve_mispointed(observations: Observations) -> DataFrame:
    """Repair the headers, then return each exposure's pointing solution and the corresponding CD matrix.

    The shift is the total offset from the original pointing to the solved one. The reference pixel is unchanged.
    """
    solved = checkpoint(
        repair_headers(observations).solved_frames.select(
            EXPOSURE_KEY, *SOLUTION_COLUMNS, *MATRIX_COLUMNS
        )
    )
    original_pointings = observations.frames.select(
        EXPOSURE_KEY, "is_tan", "crval1", "crval2"
    )
    solved_pointings = solved.filter("status = 'ok'").selectExpr(
        EXPOSURE_KEY, "crval1 AS ra", "crval2 AS dec"
    )
    shifts = with_star_plane(
        original_pointings.join(solved_pointings, EXPOSURE_KEY), "ra", "dec"
    ).selectExpr(EXPOSURE_KEY, "star_u AS shift_u", "star_v AS shift_v")
    return (
        solved.drop("shift_u", "shift_v")
        .join(shifts, EXPOSURE_KEY, "left")
        .select(*solved.columns)
    )


def apply_transforms(exposures: DataFrame, transforms: DataFrame) -> DataFrame:
    """Apply each transform to its exposure's WCS so positional matching works. Other exposures are unchanged."""
    joined = add_columns(
        exposures.join(
            transforms.select(EXPOSURE_KEY, *TRANSFORM_COLUMNS), EXPOSURE_KEY
        ),
        is_tan=IS_TAN,
    )
    corrected = apply_pointing_shift(
        rotate_and_scale_matrix(joined, "radians(angle)", "scale")
    )
    return exposures.join(transforms, EXPOSURE_KEY, "left_anti").unionByName(
        corrected.select(*exposures.columns)
    )


def _select_top_candidates(
    pending: DataFrame, detections: DataFrame, stars: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return the top `N_TOP_CANDIDATES` transforms by vote count for each pending exposure."""
    votes = compute_panel_votes(pending, detections, stars, settings)
    panel_fits = _with_refit(
        aggregate_by(votes, PANEL_KEYS, n_votes="sum(n_votes)", **FIT_AGGREGATES),
        settings,
    )
    displacements = (
        "extent * radians(angle)",
        "extent * (scale - 1)",
        "shift_u",
        "shift_v",
    )
    bin_key = f"array({', '.join(f'bigint(rint({displacement} / {VOTE_BIN_ARCSEC}))' for displacement in displacements)})"
    transforms = add_columns(
        panel_fits.select(EXPOSURE_KEY, "n_votes", "refit.*").join(
            pending.select(EXPOSURE_KEY, "extent"), EXPOSURE_KEY
        ),
        pool=bin_key,
    )
    best_in_bin = f"max(struct(n_votes, {', '.join(TRANSFORM_COLUMNS)}))"
    bins = aggregate_by(
        transforms, [EXPOSURE_KEY, "pool"], total="sum(n_votes)", leader=best_in_bin
    )
    top_bins = top_n_per_group(
        bins, [EXPOSURE_KEY], "total DESC, pool", N_TOP_CANDIDATES, "place"
    )
    return stash(top_bins.select(EXPOSURE_KEY, "leader.*").drop("n_votes"))


def _get_pending_transforms(state: DataFrame) -> DataFrame:
    return state.filter("untried IS NOT NULL").select(EXPOSURE_KEY, "untried.*")


def _update_best_transforms(
    state: DataFrame,
    transforms: DataFrame,
    detections: DataFrame,
    stars: DataFrame,
    settings: MatchSettings,
) -> DataFrame:
    """Score the transforms, update `best` where the match count improves, and queue eligible refits as `untried`."""
    best_candidates = first_row_per_group(
        _evaluate_transforms(transforms, detections, stars, settings),
        [EXPOSURE_KEY],
        "n_found DESC, hypot(shift_u, shift_v)",
    )
    displacement = """hypot(refit.shift_u - shift_u, refit.shift_v - shift_v)
                  + extent * hypot(refit.scale - scale, radians(refit.angle - angle))"""
    should_evaluate_refit = f"n_found > greatest(n_matched, {MIN_POINTS} / 2) AND {displacement} > {CONVERGENCE_ARCSEC}"
    updated_state = state.join(best_candidates, EXPOSURE_KEY, "left").selectExpr(
        *(EXPOSURE_KEY, "n_detections", "n_reference", "extent"),
        "greatest(n_matched, n_found) AS n_matched",
        f"if(n_found > n_matched, struct({', '.join(TRANSFORM_COLUMNS)}), best) AS best",
        f"if({should_evaluate_refit}, refit, NULL) AS untried",
    )
    materialised_state = stash(updated_state)
    delete_materialised(state)
    return materialised_state


def _evaluate_transforms(
    transforms: DataFrame,
    detections: DataFrame,
    stars: DataFrame,
    settings: MatchSettings,
) -> DataFrame:
    """Return the match count (n_found) and least-squares `refit` for each transform with at least one match."""
    transformed = detections.join(
        add_columns(transforms, **ROTATION_COEFFICIENTS), EXPOSURE_KEY
    ).selectExpr(
        *(EXPOSURE_KEY, *TRANSFORM_COLUMNS, "detection_id", "u AS own_u", "v AS own_v"),
        "along * u - across * v + shift_u AS u",
        "across * u + along * v + shift_v AS v",
    )
    radius = settings.match_arcsec
    pairs = plane_join(
        transformed,
        stars.join(transforms, EXPOSURE_KEY, "left_semi"),
        EXPOSURE_KEY,
        radius,
        side=16 * radius,
    )
    nearest = aggregate_by(
        pairs,
        [EXPOSURE_KEY, "square_u", "square_v", *TRANSFORM_COLUMNS, "detection_id"],
        **{axis: f"any_value(own_{axis})" for axis in "uv"},
        **{f"star_{axis}": f"min_by(star_{axis}, du * du + dv * dv)" for axis in "uv"},
    )
    fits = _with_refit(
        aggregate_by(
            nearest,
            [EXPOSURE_KEY, *TRANSFORM_COLUMNS],
            n_found="count(*)",
            **FIT_AGGREGATES,
        ),
        settings,
    )
    return fits.select(EXPOSURE_KEY, *TRANSFORM_COLUMNS, "n_found", "refit")


def _with_refit(fit_stats: DataFrame, settings: MatchSettings) -> DataFrame:
    """Add `refit`, the least-squares transform computed from `FIT_AGGREGATES` and clamped to the configured limits."""
    max_angle = double(settings.max_angle)
    return add_columns(
        fit_stats,
        _angle=f"greatest(-{max_angle}, least(degrees(atan2(crossed, parallel)), {max_angle}))",
        _stretch="coalesce(try_divide(hypot(parallel, crossed), spread), 1)",
        _scale=f"greatest({double(1 / settings.max_scale)}, least(_stretch, {double(settings.max_scale)}))",
        _u="mean_star_u - _scale * (cos(radians(_angle)) * mean_u - sin(radians(_angle)) * mean_v)",
        _v="mean_star_v - _scale * (sin(radians(_angle)) * mean_u + cos(radians(_angle)) * mean_v)",
        _excess=f"greatest(hypot(_u, _v) / {double(settings.max_shift_arcsec - 1e-9)}, 1)",
        refit="struct(_angle AS angle, _scale AS scale, _u / _excess AS shift_u, _v / _excess AS shift_v)",
    )
