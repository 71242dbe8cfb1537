"""Full astrometric solution for frames read from files: pattern matching, linear fit and distortion."""

from pyspark.sql import DataFrame

from starloom.calibration.astrometry import MIN_LINEAR_PAIRS
from starloom.calibration.corrections import with_model_applied
from starloom.calibration.distortion import (
    NORMALIZED_DETECTOR_COORDS,
    INSTRUMENT_KEYS,
    fit_models,
    evaluate_model,
)
from starloom.calibration.joint import reject_outlier_matches
from starloom.calibration.observations import EXPOSURE_KEY, Observations
from starloom.calibration.patterns import repair_headers
from starloom.catalog.layout import SkyLayout
from starloom.functions.wcs import MATRIX_COLUMNS
from starloom.plans.lineage import checkpoint, stash
from starloom.plans.steps import add_columns, aggregate_by

HEADER_COLUMNS = (
    "naxis1",
    "naxis2",
    "ctype1",
    "ctype2",
    "crval1",
    "crval2",
    "crpix1",
    "crpix2",
    *MATRIX_COLUMNS,
    "band",
)
WCS_SOLUTION_COLUMNS = (
    "is_tan",
    "crval1",
    "crval2",
    "crpix1",
    "crpix2",
    *MATRIX_COLUMNS,
    "sip_a",
    "sip_b",
    "rms_u",
    "rms_v",
)


def solve_wcs(frames: DataFrame, detections: DataFrame, layout: SkyLayout) -> DataFrame:
    """Solve each file's WCS from the detections with its path, returning status, n_stars and `WCS_SOLUTION_COLUMNS`.

    `frames` must have path, fault and `HEADER_COLUMNS`. Header errors within the search range of `match_patterns`
    are tolerated. Frames with the same band and size are treated as one instrument and share a cubic distortion.
    RMS residuals are in arcseconds. Invalid files report their fault as the status, and files with fewer than
    six matched stars report too_few_stars. In both cases the solution is null.
    """
    files = stash(
        add_columns(
            frames.select("path", "fault", *HEADER_COLUMNS),
            exposure_id="monotonically_increasing_id()",
        )
    )
    exposures = add_columns(
        files.filter("fault IS NULL"),
        qrunid="naxis1 || 'x' || naxis2",
        exptime="0D",
        observed_at="timestamp(NULL)",
    )
    keyed_detections = add_columns(
        detections.join(files.select("path", EXPOSURE_KEY), "path"),
        extracted_at="timestamp(NULL)",
    )
    observations = repair_headers(
        Observations(exposures, stash(keyed_detections), layout)
    )
    pairs = stash(
        add_columns(observations.best_pairs, **NORMALIZED_DETECTOR_COORDS).select(
            EXPOSURE_KEY, *INSTRUMENT_KEYS, "p", "q", "du", "dv"
        )
    )
    inliers = stash(
        reject_outlier_matches(
            _with_fit_residuals(pairs), "hypot(left_u, left_v)"
        ).select(*pairs.columns)
    )
    fits = aggregate_by(
        _with_fit_residuals(inliers),
        [EXPOSURE_KEY],
        n_stars="count(*)",
        model="any_value(model)",
        **{f"rms_{axis}": f"sqrt(avg(left_{axis} * left_{axis}))" for axis in "uv"},
    )
    solved_frames = checkpoint(
        observations.frames.join(
            fits.filter(f"n_stars >= {MIN_LINEAR_PAIRS}"), EXPOSURE_KEY
        )
    )
    return (
        files.select("path", "fault", EXPOSURE_KEY)
        .join(with_model_applied(solved_frames.drop("fault")), EXPOSURE_KEY, "left")
        .selectExpr(
            "path",
            "coalesce(fault, if(n_stars IS NULL, 'too_few_stars', 'ok')) AS status",
            "coalesce(n_stars, 0) AS n_stars",
            *WCS_SOLUTION_COLUMNS,
        )
    )


def _with_fit_residuals(pairs: DataFrame) -> DataFrame:
    pairs_with_model = pairs.join(fit_models(pairs, "du", "dv"), EXPOSURE_KEY)
    return add_columns(
        pairs_with_model,
        left_u=f"du - {evaluate_model(0)}",
        left_v=f"dv - {evaluate_model(1)}",
    )
