"""Astrometric solvers beyond the mean shift: clipped shift, wide-range pointing recovery and linear WCS fit."""

from pyspark.sql import DataFrame

from starloom.calibration.observations import EXPOSURE_KEY, Observations
from starloom.functions.sphere import ARCSEC_PER_DEGREE, POINTING_ERROR
from starloom.functions.wcs import MATRIX_COLUMNS
from starloom.operators.clipping import clipped_mean
from starloom.operators.near import plane_join
from starloom.plans.steps import add_columns, aggregate_by

MAX_SHIFT_ARCSEC = round(POINTING_ERROR * ARCSEC_PER_DEGREE)
MIN_RELIABLE_VOTES = 5

MIN_LINEAR_PAIRS = 6
# Pixel positions are collinear if the ratio of minor-axis to major-axis variance is below this value.
COLLINEARITY_TOLERANCE = "1e-12"


def compute_clipped_shift(observations: Observations) -> DataFrame:
    """Compute each exposure's mean shift after clipping outlier matches."""
    clipped = clipped_mean(
        observations.pairs.selectExpr(EXPOSURE_KEY, "du AS u", "dv AS v"), EXPOSURE_KEY
    )
    return clipped.withColumnsRenamed(
        {"n_rows": "n_matched", "mean_u": "shift_u", "mean_v": "shift_v"}
    )


def recover_pointing(observations: Observations) -> DataFrame:
    """Recover pointing errors of up to an arcminute by finding the offset with the most votes.

    Each detection-to-star offset votes for the surrounding points of a one-arcsecond grid. Votes are aggregated
    before the shuffle, and the grid size is independent of exposure size. Coincident detections or stars are
    grouped first and weighted by their count, so two such groups join as one pair rather than a cross product.
    """
    detections = aggregate_by(
        observations.selected,
        [EXPOSURE_KEY, "u", "v"],
        n_detections="count(DISTINCT struct(detection_id))",
    )
    stars = aggregate_by(
        observations.references, [EXPOSURE_KEY, "star_u", "star_v"], n_stars="count(*)"
    )
    offsets = plane_join(
        detections, stars, EXPOSURE_KEY, MAX_SHIFT_ARCSEC, side=4 * MAX_SHIFT_ARCSEC
    )
    corners = add_columns(
        offsets, weight="n_detections * n_stars", corner="explode(array(0, 1, 2, 3))"
    )
    votes = add_columns(
        corners, i="floor(du) + (corner & 1)", j="floor(dv) + (corner >> 1)"
    )
    vote_counts = aggregate_by(
        votes.filter("i - 1 < du AND j - 1 < dv"),
        [EXPOSURE_KEY, "i", "j"],
        n_own="sum(if(corner = 0, weight, 0))",
        n_votes="sum(weight)",
        mean_u="sum(weight * du) / sum(weight)",
        mean_v="sum(weight * dv) / sum(weight)",
    )
    # Bit-packed sort key: most votes, then nearest to zero, then smallest i and j. Both i and j fit in 7 bits each.
    sort_key = "shiftleft(-n_votes, 28) + shiftleft(i * i + j * j, 14) + shiftleft(i + 64, 7) + j + 64"
    return aggregate_by(
        vote_counts,
        [EXPOSURE_KEY],
        n_offsets="sum(n_own)",
        n_votes="max(n_votes)",
        shift_u=f"min_by(mean_u, {sort_key})",
        shift_v=f"min_by(mean_v, {sort_key})",
        trusted=f"max(n_votes) >= {MIN_RELIABLE_VOTES}",
    )


def fit_linear_wcs(observations: Observations) -> DataFrame:
    """Refit each exposure's CD matrix and offset by least squares, using the covariances of its best pairs.

    Fits the residuals and adds the result to the existing matrix. This is equivalent to fitting the star
    coordinates directly, but avoids catastrophic cancellation between large, nearly equal sums.
    """
    moments = aggregate_by(
        add_columns(
            observations.best_pairs, dx="xwin_image - crpix1", dy="ywin_image - crpix2"
        ),
        [EXPOSURE_KEY, *MATRIX_COLUMNS],
        n_pairs="count(*)",
        **{f"mean_{axis}": f"avg(d{axis})" for axis in "xyuv"},
        **{
            a + b: f"covar_pop(d{a}, d{b})"
            for a, b in ("xx", "xy", "yy", "xu", "yu", "uu", "xv", "yv", "vv")
        },
    )
    solvable = moments.filter(
        f"n_pairs >= {MIN_LINEAR_PAIRS} AND xx * yy - xy * xy > {COLLINEARITY_TOLERANCE} * pow(xx + yy, 2)"
    )
    slopes = {}
    for axis in "uv":
        slopes[f"{axis}_per_x"] = f"(yy * x{axis} - xy * y{axis}) / (xx * yy - xy * xy)"
        slopes[f"{axis}_per_y"] = f"(xx * y{axis} - xy * x{axis}) / (xx * yy - xy * xy)"
    return add_columns(solvable, **slopes).selectExpr(
        EXPOSURE_KEY,
        "n_pairs",
        *(
            f"{name} + {slope} / {ARCSEC_PER_DEGREE} AS {name}"
            for name, slope in zip(MATRIX_COLUMNS, slopes)
        ),
        *(
            f"mean_{a} - {a}_per_x * mean_x - {a}_per_y * mean_y AS shift_{a}"
            for a in "uv"
        ),
        *(
            f"sqrt(greatest({a}{a} - {a}_per_x * x{a} - {a}_per_y * y{a}, 0)) AS rms_{a}"
            for a in "uv"
        ),
    )
