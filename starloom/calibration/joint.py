"""Joint astrometry: fit all exposures, instrument distortions and object positions simultaneously.

Each detection is corrected by a per-exposure affine transform plus per-instrument quadratic and cubic
terms. The fit minimises the squared distances between corrected detections and their objects, plus a
penalty for displacing catalogue stars. Uncatalogued objects are unconstrained and act as tie points
between exposures. Exposures share objects only within a field group, and groups are coupled only
through the instrument terms.

The fit uses alternating least squares over corrections and object positions. Each step is solved exactly from
aggregates per exposure, instrument or object, so no task holds an entire group. Detections are partitioned
once by sky patch and never reshuffled. An iteration shuffles only a model and an outlier threshold per
exposure, the list of rejected matches, and the normal equations of exposures that span multiple patches.
"""

import logging
from collections.abc import Mapping
from itertools import count

from pyspark.sql import DataFrame

from starloom.calibration.astrometry import MIN_LINEAR_PAIRS
from starloom.calibration.corrections import with_model_applied
from starloom.calibration.distortion import (
    NORMALIZED_DETECTOR_COORDS,
    INSTRUMENT_KEYS,
    TERMS,
    evaluate_model,
    build_normal_equations,
    solve_models,
)
from starloom.calibration.frames import group_fields
from starloom.calibration.matching import (
    MATCH_ARCSEC,
    with_sky_position,
    with_star_plane,
)
from starloom.calibration.observations import (
    EXPOSURE_KEY,
    Observations,
    flag_best_matches,
)
from starloom.calibration.patches import (
    PATCH_SPARK_CONF,
    Patches,
    sky_area_id,
    join_in_patch,
)
from starloom.functions.numbers import double
from starloom.functions.sphere import (
    ARCSEC_PER_DEGREE,
    AXES,
    mean_position,
    unit_vector,
)
from starloom.functions.wcs import DETERMINANT, MATRIX_COLUMNS
from starloom.operators.friends import friends_of_friends
from starloom.plans.joins import join_group_summary
from starloom.plans.lineage import (
    checkpoint,
    checkpoint_in_place,
    delete_materialised,
    stash,
)
from starloom.plans.session import settings
from starloom.plans.steps import Sql, add_columns, replace_columns, aggregate_by

log = logging.getLogger(__name__)

# Weight of a catalogue position relative to a single detection.
CATALOG_WEIGHT = 10

# A group has converged when the RMS step of its objects in one iteration is below this value.
CONVERGENCE_ARCSEC = 0.005
# Overshoot each position update slightly, since coupling between overlapping exposures slows convergence.
OVERRELAXATION = 1.15
# A match is an outlier if its residual exceeds both this multiple of its exposure's mean residual
# and MIN_OUTLIER_ARCSEC.
OUTLIER_MEAN_FACTOR = 4.5
MIN_OUTLIER_ARCSEC = 0.02

OBJECT = ["catalogued", "object_id"]
DISPLACEMENT_COLUMNS = [f"move_{axis}" for axis in AXES]

# The x and y axes in which an instrument's distortion is constant across exposures, as (east, north) components.
# These are either the tangent-plane axes, as in `fit_distortion`, or axes that rotate with the detector.
Axes = Mapping[str, tuple[Sql, Sql]]
_ROW_EAST, _ROW_NORTH = (
    f"({entry} / hypot(cd1_1, cd2_1))" for entry in ("cd1_1", "cd2_1")
)
PLANE_AXES: Axes = {"x": ("1", "0"), "y": ("0", "1")}
DETECTOR_AXES: Axes = {
    "x": (_ROW_EAST, _ROW_NORTH),
    "y": (
        f"(-sign({DETERMINANT}) * {_ROW_NORTH})",
        f"(sign({DETERMINANT}) * {_ROW_EAST})",
    ),
}


def solve_joint_astrometry(
    observations: Observations, axes: Axes = PLANE_AXES
) -> DataFrame:
    """Return one row per usable exposure with its field group, jointly solved WCS and residual scatter.

    The WCS consists of the pointing, CD matrix and distortion terms from `with_model_applied`. In arcseconds,
    rms_before is the scatter of all matches about the catalogue after a shift-only correction, rms_catalog that of
    the inliers after the joint fit (rms_u and rms_v per axis), and rms_internal the scatter among detections of the
    same object. Exposures left with fewer than six catalogue stars have status too_few_stars and no solution.

    Iterates until every group converges, which is guaranteed because each iteration decreases the objective.
    """
    groups = stash(
        group_fields(observations.exposures).select(EXPOSURE_KEY, "group_id")
    )
    associations, solvable_frames = _associate_detections(observations)
    frames = observations.frames.join(groups, EXPOSURE_KEY)
    patches = Patches.of(associations, OBJECT)
    with settings(frames.sparkSession, PATCH_SPARK_CONF):
        start = checkpoint_in_place(
            _build_tie_points(patches, solvable_frames.join(groups, EXPOSURE_KEY), axes)
        )
        corrected, models = _iterate_until_converged(patches, start)
        corrected = join_in_patch(
            corrected,
            patches.deal(frames.select(EXPOSURE_KEY, *MATRIX_COLUMNS)),
            [EXPOSURE_KEY],
        )
        return _summarise_solutions(frames, start, corrected, models, axes)


def reject_outlier_matches(pairs: DataFrame, residual: Sql) -> DataFrame:
    """Drop pairs whose `residual` exceeds the outlier threshold, which is computed independently per exposure."""
    return join_group_summary(
        pairs, _compute_outlier_thresholds(pairs, residual), [EXPOSURE_KEY]
    ).filter(f"{residual} <= largest_miss")


def _compute_outlier_thresholds(pairs: DataFrame, residual: Sql) -> DataFrame:
    return aggregate_by(
        pairs,
        [EXPOSURE_KEY],
        largest_miss=f"greatest({OUTLIER_MEAN_FACTOR}D * avg({residual}), {MIN_OUTLIER_ARCSEC}D)",
    )


def _iterate_until_converged(
    patches: Patches, start: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Iterate until all groups converge. Return the corrected inliers joined to their objects, and the models."""
    residual = f"hypot(off_x - {_project_onto_axis('x', 'move')}, off_y - {_project_onto_axis('y', 'move')})"
    active_points = start
    tie_points = add_columns(start, **dict.fromkeys(DISPLACEMENT_COLUMNS, "0D"))
    previous_materialised = ()
    for iteration in count():
        models = solve_models(_build_exposure_equations(tie_points))
        patch_models = checkpoint_in_place(patches.deal(models))
        objects = _fit_objects(
            _apply_corrections(tie_points, patch_models),
            OVERRELAXATION if iteration else 1,
        )
        displacements = checkpoint_in_place(
            objects.select(
                "patch", *OBJECT, *DISPLACEMENT_COLUMNS, "object_group", "step_squared"
            )
        )
        steps = aggregate_by(
            displacements, ["object_group"], step="sqrt(avg(step_squared))"
        )
        n_unconverged = steps.filter(
            f"step >= {CONVERGENCE_ARCSEC}D AND NOT isnan(step)"
        ).count()
        log.info(
            "After pass %d, %d groups are still moving.", iteration + 1, n_unconverged
        )
        if n_unconverged == 0:
            return (
                join_in_patch(
                    _apply_corrections(active_points, patch_models), objects, OBJECT
                ),
                models,
            )
        corrected = join_in_patch(
            _apply_corrections(active_points, patch_models), displacements, OBJECT
        )
        with_thresholds = join_in_patch(
            corrected,
            patches.deal(_compute_outlier_thresholds(corrected, residual)),
            [EXPOSURE_KEY],
        )
        inliers = with_thresholds.filter(f"{residual} <= largest_miss")
        rejected_ids = stash(
            join_in_patch(
                start.select("patch", "tie_id"), inliers, ["tie_id"], "left_anti"
            )
        )
        delete_materialised(models, patch_models, *previous_materialised)
        active_points = join_in_patch(start, rejected_ids, ["tie_id"], "left_anti")
        tie_points = join_in_patch(
            active_points,
            displacements.select("patch", *OBJECT, *DISPLACEMENT_COLUMNS),
            OBJECT,
        )
        previous_materialised = (displacements, rejected_ids)


def _build_exposure_equations(tie_points: DataFrame) -> DataFrame:
    """Build per-exposure normal equations with object positions fixed. Single-patch exposures need no shuffle."""
    targets = [f"d{axis} + {_project_onto_axis(axis, 'move')}" for axis in "xy"]
    single_patch_equations = build_normal_equations(
        tie_points.filter("in_one_patch"),
        *targets,
        ["patch", EXPOSURE_KEY, *INSTRUMENT_KEYS],
    ).drop("patch")
    return single_patch_equations.union(
        build_normal_equations(tie_points.filter("NOT in_one_patch"), *targets)
    )


def _associate_detections(observations: Observations) -> tuple[DataFrame, DataFrame]:
    """Return detections with their object, its sky area and their residual (du, dv), and frames with enough stars."""
    matched = add_columns(
        observations.matched,
        **NORMALIZED_DETECTOR_COORDS,
        area=sky_area_id("near_ra", "near_dec"),
    )
    # Ranking shuffles every detection, so reduce the row size first. Only unmatched detections need (u, v).
    ranked = flag_best_matches(
        replace_columns(
            matched, **{axis: f"if(source_id IS NULL, {axis}, NULL)" for axis in "uv"}
        )
    )
    detections = checkpoint(
        ranked.select(
            EXPOSURE_KEY, "p", "q", "u", "v", "du", "dv", "source_id", "is_best", "area"
        )
    )
    shifts = aggregate_by(
        detections.filter("is_best"),
        [EXPOSURE_KEY],
        n_stars="count(*)",
        shift_u="avg(du)",
        shift_v="avg(dv)",
    )
    frames = stash(
        shifts.filter(f"n_stars >= {MIN_LINEAR_PAIRS}").join(
            observations.frames, EXPOSURE_KEY
        )
    )
    catalog_matches = detections.filter("is_best").selectExpr(
        EXPOSURE_KEY,
        "p",
        "q",
        "true AS catalogued",
        "source_id AS object_id",
        "du",
        "dv",
        "area",
    )
    return (
        catalog_matches.union(
            stash(
                _build_unmatched_tie_points(
                    detections.filter("source_id IS NULL"), frames
                )
            )
        ),
        frames,
    )


def _build_tie_points(patches: Patches, frames: DataFrame, axes: Axes) -> DataFrame:
    """Build tie points for the given frames, with residuals as (dx, dy) and the frame's in_one_patch flag.

    Each row also holds its frame's axes as 3D vectors. Object displacements are 3D vectors too,
    because frames that share an object can have any orientation, for example near a pole.
    """
    columns = [
        "patch",
        "monotonically_increasing_id() AS tie_id",
        EXPOSURE_KEY,
        "group_id",
        *INSTRUMENT_KEYS,
        *OBJECT,
        "p",
        "q",
    ]
    plane_axes = list(
        zip(AXES, unit_vector("crval1 + 90", "0"), unit_vector("crval1", "crval2 + 90"))
    )
    for name, (east, north) in axes.items():
        columns.append(f"du * {east} + dv * {north} AS d{name}")
        columns += [
            f"{east} * {u} + {north} * {v} AS {name}_{axis}"
            for axis, u, v in plane_axes
        ]
    single_patch_flags = aggregate_by(
        patches.visits, [EXPOSURE_KEY], in_one_patch="count(*) = 1"
    )
    headers = frames.select(
        EXPOSURE_KEY, "group_id", *INSTRUMENT_KEYS, "crval1", "crval2", *MATRIX_COLUMNS
    ).join(single_patch_flags, EXPOSURE_KEY)
    # With one side already partitioned by patch, Spark keeps that partitioning instead of choosing its own.
    with_headers = join_in_patch(
        patches.sightings, checkpoint_in_place(patches.deal(headers)), [EXPOSURE_KEY]
    )
    return with_headers.selectExpr(*columns, "in_one_patch")


def _build_unmatched_tie_points(detections: DataFrame, frames: DataFrame) -> DataFrame:
    """Cluster unmatched detections into objects, each initialised at the mean of its shifted positions."""
    shifted = with_sky_position(
        detections.join(frames, EXPOSURE_KEY), "u + shift_u", "v + shift_v"
    )
    points = shifted.select(
        EXPOSURE_KEY, "p", "q", "u", "v", "is_tan", "crval1", "crval2", "ra", "dec"
    )
    members = friends_of_friends(points, MATCH_ARCSEC / ARCSEC_PER_DEGREE)
    ra, dec = mean_position()
    objects = aggregate_by(
        members,
        ["component"],
        n="count(*)",
        n_exposures=f"count(DISTINCT {EXPOSURE_KEY})",
        mean_ra=ra,
        mean_dec=dec,
    )
    # Exclude blends (objects with multiple detections in one exposure), as the fit would pull those detections together.
    associations = join_group_summary(
        members, objects.filter("n > 1 AND n = n_exposures"), ["component"]
    )
    return with_star_plane(associations, "mean_ra", "mean_dec").selectExpr(
        *(
            EXPOSURE_KEY,
            "p",
            "q",
            "false AS catalogued",
            "component AS object_id",
            "star_u - u AS du",
            "star_v - v AS dv",
        ),
        f"{sky_area_id('mean_ra', 'mean_dec')} AS area",
    )


def _apply_corrections(tie_points: DataFrame, models: DataFrame) -> DataFrame:
    """Add the exposure's model and (off_x, off_y), the corrected offset from the object's initial position."""
    offsets = {
        f"off_{axis}": f"{evaluate_model(n)} - d{axis}" for n, axis in enumerate("xy")
    }
    return add_columns(join_in_patch(tie_points, models, [EXPOSURE_KEY]), **offsets)


def _fit_objects(corrected: DataFrame, relaxation: float) -> DataFrame:
    """With corrections fixed, compute each object's mean offset and updated displacement from its initial position."""
    means = {
        f"mean_{axis}": f"avg(off_x * x_{axis} + off_y * y_{axis})" for axis in AXES
    }
    previous_displacements = {
        f"earlier_{axis}": f"any_value(move_{axis})" for axis in AXES
    }
    totals = {"object_group": "min(group_id)", "n_sightings": "count(*)"}
    return add_columns(
        aggregate_by(
            corrected, ["patch", *OBJECT], **totals, **means, **previous_displacements
        ),
        _share=f"n_sightings / (n_sightings + if(catalogued, {CATALOG_WEIGHT}, 0))",
        **{
            f"_step_{axis}": f"{double(relaxation)} * (_share * mean_{axis} - earlier_{axis})"
            for axis in AXES
        },
        **{f"move_{axis}": f"earlier_{axis} + _step_{axis}" for axis in AXES},
        step_squared=" + ".join(f"pow(_step_{axis}, 2)" for axis in AXES),
    ).drop(*previous_displacements)


def _project_onto_axis(frame_axis: str, vector_prefix: str) -> Sql:
    """Return SQL that projects the vector in the `vector_prefix` columns onto the frame's x or y axis."""
    return (
        "("
        + " + ".join(f"{frame_axis}_{axis} * {vector_prefix}_{axis}" for axis in AXES)
        + ")"
    )


def _summarise_solutions(
    frames: DataFrame,
    start: DataFrame,
    corrected: DataFrame,
    models: DataFrame,
    axes: Axes,
) -> DataFrame:
    """Return each exposure's solution, residual scatter and field group."""
    initial_rms = aggregate_by(
        start.filter("catalogued"),
        [EXPOSURE_KEY],
        rms_before="sqrt(var_pop(dx) + var_pop(dy))",
    )
    squared_deviation = " + ".join(
        f"pow(off_{axis} - {_project_onto_axis(axis, 'mean')}, 2)" for axis in "xy"
    )
    offsets = {
        f"off_{axis}": f"off_x * {x} + off_y * {y}"
        for axis, x, y in zip("uv", *axes.values())
    }
    fit_stats = aggregate_by(
        add_columns(corrected, **offsets),
        [EXPOSURE_KEY],
        n_stars="count_if(catalogued)",
        n_shared="count_if(n_sightings > 1)",
        rms_catalog="sqrt(avg(if(catalogued, off_x * off_x + off_y * off_y, NULL)))",
        **{
            f"rms_{axis}": f"stddev_pop(if(catalogued, off_{axis}, NULL))"
            for axis in "uv"
        },
        rms_internal=f"sqrt(avg(({squared_deviation}) * try_divide(n_sightings, n_sightings - 1)))",
    )
    valid_solutions = fit_stats.filter(f"n_stars >= {MIN_LINEAR_PAIRS}").join(
        models, EXPOSURE_KEY
    )
    solved = frames.join(
        valid_solutions.join(initial_rms, EXPOSURE_KEY), EXPOSURE_KEY, "left"
    )
    model_slices = (
        f"slice(model, 1, {len(TERMS)}), slice(model, {len(TERMS) + 1}, {len(TERMS)})"
    )
    plane_model = " || ".join(
        f"zip_with({model_slices}, (a, b) -> a * {x} + b * {y})"
        for x, y in zip(*axes.values())
    )
    return with_model_applied(
        checkpoint(replace_columns(solved, model=plane_model))
    ).selectExpr(
        EXPOSURE_KEY,
        "group_id",
        "if(n_stars IS NULL, 'too_few_stars', 'ok') AS status",
        *(
            "coalesce(n_stars, 0) AS n_stars",
            "coalesce(n_shared, 0) AS n_shared",
            "crval1",
            "crval2",
        ),
        *(
            "shift_u",
            "shift_v",
            *MATRIX_COLUMNS,
            "sip_a",
            "sip_b",
            "rms_before",
            "rms_catalog",
            "rms_internal",
        ),
        *("rms_u", "rms_v"),
    )
