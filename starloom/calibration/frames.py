"""Frame validation, sky coverage and field grouping for exposures."""

from pyspark.sql import DataFrame

from starloom.functions.numbers import positive_or_null
from starloom.functions.wcs import IS_TAN, VALID_WCS, WCS_COLUMNS, with_sky_disc
from starloom.operators.cones import CONE_COLUMNS, get_footprint_cells
from starloom.operators.friends import friends_of_friends
from starloom.plans.joins import join_group_summary
from starloom.plans.steps import add_columns, aggregate_by

FIELD_GROUP_DEGREES = 1.0

FRAME_COLUMNS = (
    "exposure_id",
    "naxis1",
    "naxis2",
    *WCS_COLUMNS,
    "band",
    "qrunid",
    "exptime",
    "observed_at",
)
VALID_FRAME = f"{VALID_WCS} AND naxis1 > 0 AND naxis2 > 0"
TOTAL_EXPTIME = f"coalesce(sum({positive_or_null('exptime')}), 0)"


def validate_frames(exposures: DataFrame) -> DataFrame:
    """Return every exposure with its sky disc and a `fault`: bad_wcs if it cannot be mapped to the sky, else null."""
    frames = with_sky_disc(
        add_columns(exposures, is_tan=IS_TAN, sound=VALID_FRAME).select(
            *FRAME_COLUMNS, "sound"
        )
    )
    return add_columns(
        frames, fault="if(sound AND radius IS NOT NULL, NULL, 'bad_wcs')"
    ).drop("sound")


def filter_usable_frames(frames: DataFrame) -> DataFrame:
    """Keep validated frames that have no fault and a non-null search radius."""
    return frames.filter("fault IS NULL AND radius IS NOT NULL")


def get_frame_discs(frames: DataFrame, key: str) -> DataFrame:
    """Return each usable frame's disc for the reference star cone search."""
    return filter_usable_frames(frames).select(key, *CONE_COLUMNS)


def group_fields(
    exposures: DataFrame, degrees: float = FIELD_GROUP_DEGREES
) -> DataFrame:
    """Cluster usable exposures by centre (friends-of-friends) into groups that can be calibrated independently."""
    centres = filter_usable_frames(validate_frames(exposures)).selectExpr(
        "exposure_id", "center_ra AS ra", "center_dec AS dec"
    )
    members = friends_of_friends(centres, degrees)
    groups = aggregate_by(
        members, ["component"], group_id="min(exposure_id)", group_size="count(*)"
    )
    return join_group_summary(members, groups, ["component"]).select(
        "exposure_id", "group_id", "group_size"
    )


def compute_coverage_depth(exposures: DataFrame) -> DataFrame:
    """Compute the exposure count, band count, total exposure time and latest observation at each sky cell's centre."""
    return aggregate_by(
        get_footprint_cells(filter_usable_frames(validate_frames(exposures))),
        ["hid"],
        n_exposures="count(*)",
        n_bands="count(DISTINCT band)",
        total_exptime=TOTAL_EXPTIME,
        last_observed_at="max(observed_at)",
    )
