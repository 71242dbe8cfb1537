"""Build the calibrated catalogue and its derived products: objects, light curves, proper motions and transients."""

from pyspark.sql import DataFrame

from starloom.calibration.matching import MATCH_ARCSEC, with_sky_position
from starloom.calibration.observations import EXPOSURE_KEY, Observations
from starloom.calibration.photometry import PAIR_ZEROPOINT
from starloom.functions.photometry import instrumental_mag, mag_error
from starloom.functions.sphere import ARCSEC_PER_DEGREE, MAS_PER_DEGREE, mean_position
from starloom.functions.wcs import sky_to_plane
from starloom.operators.cones import footprint_join, aggregate_by_position
from starloom.operators.friends import friends_of_friends
from starloom.operators.medians import with_median_proxy
from starloom.operators.near import as_partners, near_join
from starloom.plans.joins import join_group_summary
from starloom.plans.lineage import checkpoint
from starloom.plans.steps import add_columns, aggregate_by

CATALOG_COLUMNS = (
    "detection_id",
    EXPOSURE_KEY,
    "source_id",
    "band",
    "observed_at",
    "ra",
    "dec",
    "mag",
    "mag_error",
)

ZEROPOINT_ACCURACY = 0.03
MIN_EPOCHS = 3
VARIABLE_CHI2 = 10
MICROSECONDS_PER_YEAR = 31_557_600_000_000


def calibrate_detections(observations: Observations) -> DataFrame:
    """Return the selected detections of solved exposures with corrected positions and calibrated magnitudes.

    The output contains `CATALOG_COLUMNS`, high_sn and the matched star's catalogue position (near_ra, near_dec).
    """
    detections = checkpoint(
        observations.identified.selectExpr(
            *(
                "detection_id",
                EXPOSURE_KEY,
                "u",
                "v",
                "du",
                "dv",
                "flux_auto",
                "fluxerr_auto",
                "high_sn",
                "near_ra",
                "near_dec",
            ),
            "if(is_best, source_id, NULL) AS source_id",
            f"if(is_best, {PAIR_ZEROPOINT}, NULL) AS z",
        )
    )
    corrections = aggregate_by(
        with_median_proxy(
            detections.filter("near_ra IS NOT NULL"), [EXPOSURE_KEY], "z", "middling"
        ),
        [EXPOSURE_KEY],
        shift_u="avg(du)",
        shift_v="avg(dv)",
        zeropoint="median(middling)",
    )
    frames = observations.frames.select(
        EXPOSURE_KEY, "is_tan", "crval1", "crval2", "band", "observed_at"
    )
    corrected = with_sky_position(
        join_group_summary(
            detections, corrections.join(frames, EXPOSURE_KEY), [EXPOSURE_KEY]
        ),
        "u + shift_u",
        "v + shift_v",
    )
    calibrated = add_columns(
        corrected,
        mag=f"zeropoint + {instrumental_mag('flux_auto')}",
        mag_error=mag_error("flux_auto", "fluxerr_auto"),
    )
    return calibrated.select(*CATALOG_COLUMNS, "high_sn", "near_ra", "near_dec")


def detect_variable_stars(catalog: DataFrame) -> DataFrame:
    """Compute light curve statistics per star and band, and flag variable stars by reduced chi-squared."""
    measurements = add_columns(
        catalog.dropna(subset=["source_id", "band", "mag"]),
        weight=f"1 / (pow(mag_error, 2) + pow({ZEROPOINT_ACCURACY}D, 2))",
    )
    light_curve_stats = aggregate_by(
        measurements,
        ["source_id", "band"],
        n_epochs="count(*)",
        mean_mag="sum(weight * mag) / sum(weight)",
        amplitude="max(mag) - min(mag)",
        chi2="greatest(sum(weight * mag * mag) - pow(sum(weight * mag), 2) / sum(weight), 0)",
    ).filter(f"n_epochs >= {MIN_EPOCHS}")
    flagged = add_columns(
        light_curve_stats,
        reduced_chi2="chi2 / (n_epochs - 1)",
        is_variable=f"reduced_chi2 > {VARIABLE_CHI2}",
    )
    return flagged.drop("chi2")


def fit_proper_motions(catalog: DataFrame) -> DataFrame:
    """Fit each star's proper motion, in milliarcseconds per year, from corrected positions spanning at least a year."""
    measurements = catalog.dropna(subset=["source_id", "observed_at"]).selectExpr(
        *("source_id", "ra", "dec", "unix_micros(observed_at) AS microseconds"),
        *("true AS is_tan", "near_ra AS crval1", "near_dec AS crval2"),
    )
    years = f"microseconds / {MICROSECONDS_PER_YEAR}"
    return aggregate_by(
        sky_to_plane(measurements, "ra", "dec"),
        ["source_id"],
        n_epochs="count(*)",
        span_years=f"(max(microseconds) - min(microseconds)) / {MICROSECONDS_PER_YEAR}",
        pm_east=f"regr_slope(u * {MAS_PER_DEGREE}, {years})",
        pm_north=f"regr_slope(v * {MAS_PER_DEGREE}, {years})",
    ).filter(f"n_epochs >= {MIN_EPOCHS} AND span_years >= 1")


def merge_detections(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cluster detections into objects using friends-of-friends with a linking length of `MATCH_ARCSEC`.

    Returns the objects and the detection-to-object mapping.
    """
    detections = catalog.select("detection_id", EXPOSURE_KEY, "source_id", "ra", "dec")
    members = friends_of_friends(detections, MATCH_ARCSEC / ARCSEC_PER_DEGREE)
    ra, dec = mean_position()
    objects = checkpoint(
        aggregate_by(
            members,
            ["component"],
            object_id="min(detection_id)",
            n_detections="count(*)",
            n_exposures=f"count(DISTINCT {EXPOSURE_KEY})",
            ra=ra,
            dec=dec,
            source_id="min(source_id)",
        )
    )
    detection_to_object = join_group_summary(
        members, objects.select("component", "object_id"), ["component"]
    )
    return objects.drop("component"), detection_to_object.select(
        "detection_id", "object_id"
    )


def find_transient_candidates(observations: Observations) -> DataFrame:
    """Find high-SNR detections that match neither a catalogue star nor a detection in another exposure.

    Only positions covered by at least one other solved exposure are returned.
    """
    catalog = checkpoint(
        calibrate_detections(observations).select(
            "detection_id", EXPOSURE_KEY, "ra", "dec", "mag", "high_sn"
        )
    )
    stars = as_partners(aggregate_by_position(observations.stars))
    other_detections = catalog.selectExpr(
        "ra AS near_ra", "dec AS near_dec", f"{EXPOSURE_KEY} AS other_id"
    )
    uncatalogued = near_join(
        catalog.filter("high_sn"), stars, MATCH_ARCSEC, how="left_anti"
    ).drop("home_cube")
    unconfirmed = near_join(
        uncatalogued,
        other_detections,
        MATCH_ARCSEC,
        f"other_id != {EXPOSURE_KEY}",
        "left_anti",
    )
    solved_frames = observations.frames.join(
        catalog.select(EXPOSURE_KEY).distinct(), EXPOSURE_KEY
    ).withColumnRenamed(EXPOSURE_KEY, "other_id")
    non_detections = footprint_join(solved_frames, unconfirmed).filter(
        f"other_id != {EXPOSURE_KEY}"
    )
    return aggregate_by(
        non_detections,
        ["detection_id", EXPOSURE_KEY, "ra", "dec", "mag"],
        n_missed="count(*)",
    )
