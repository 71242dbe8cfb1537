"""Calibration queries over the exposures, detections and stars in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starloom.calibration import (
    astrometry,
    distortion,
    frames,
    joint,
    patterns,
    photometry,
    products,
    quality,
)
from starloom.calibration.files import get_recorded_solutions
from starloom.calibration.matching import filter_detections_by_snr
from starloom.calibration.observations import (
    EXPOSURE_KEY,
    Observations,
    flag_best_matches,
)
from starloom.catalog.layout import find_stars_on_frames
from starloom.sources.tables import read_table, read_tables


def footprint_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue stars within each exposure's footprint, with their pixel coordinates."""
    exposures, stars = read_tables(spark, data_dir, "exposures", "stars")
    return find_stars_on_frames(
        frames.filter_usable_frames(frames.validate_frames(exposures)), stars
    ).select(EXPOSURE_KEY, "source_id", "x", "y")


def field_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of neighbouring exposures that can be calibrated independently."""
    return frames.group_fields(read_table(spark, data_dir, "exposures"))


def coverage_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exposure count and total exposure time for each sky cell."""
    return frames.compute_coverage_depth(read_table(spark, data_dir, "exposures"))


def read_solution_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each exposure's pointing and scatter from the solution files."""
    return get_recorded_solutions(
        *read_tables(spark, data_dir, "exposures", "head_files")
    )


def detection_sky_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sky coordinates of every detection."""
    positions = quality.compute_sky_positions(
        *read_tables(spark, data_dir, "exposures", "detections")
    )
    return positions.select("detection_id", EXPOSURE_KEY, "ra", "dec")


def select_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return detections that meet the SNR threshold for calibration, flagging those with high SNR."""
    filtered_detections = filter_detections_by_snr(
        read_table(spark, data_dir, "detections")
    )
    return filtered_detections.select(
        "detection_id", EXPOSURE_KEY, "snr", "high_sn"
    ).distinct()


def crossmatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each detection that meets the SNR threshold to its nearest reference star within two arcseconds."""
    pairs = flag_best_matches(Observations.read(spark, data_dir).pairs)
    return pairs.select(
        "detection_id", EXPOSURE_KEY, "source_id", "separation", "high_sn", "is_best"
    )


def calibrate_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exposure's pointing correction and residual scatter, or its failure reason."""
    return Observations.read(spark, data_dir).solutions


def clipped_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pointing corrections, clipping outliers to avoid bias from false matches."""
    return astrometry.compute_clipped_shift(Observations.read(spark, data_dir))


def recover_pointing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the pointing of exposures that are offset by up to an arcminute."""
    return astrometry.recover_pointing(Observations.read(spark, data_dir))


def match_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rotation, scale and shift that align the most detections with stars in each exposure."""
    return patterns.match_patterns(Observations.read(spark, data_dir))


def calibrate_mispointed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exposure's pointing, total shift and matrix after correcting its header by pattern matching."""
    return patterns.solve_mispointed(Observations.read(spark, data_dir))


def fit_linear_wcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each exposure's scale, rotation, shear and offset from its matched stars."""
    return astrometry.fit_linear_wcs(Observations.read(spark, data_dir))


def fit_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a cubic optical distortion model for each instrument."""
    return distortion.fit_distortion(Observations.read(spark, data_dir))


def residual_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the post-calibration position residuals across each instrument's detector."""
    return distortion.build_residual_map(Observations.read(spark, data_dir))


def joint_astrometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exposure's pointing, matrix, distortion and scatter from a joint fit of all overlapping exposures."""
    return joint.solve_joint_astrometry(Observations.read(spark, data_dir))


def photometric_zeropoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the magnitude zero point of each exposure."""
    return photometry.compute_zeropoints(Observations.read(spark, data_dir))


def fit_extinction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the atmospheric extinction and the zero point at zero airmass for each band."""
    return photometry.fit_extinction(Observations.read(spark, data_dir))


def relative_photometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the factors that normalise overlapping exposures in each band to a common flux scale."""
    return photometry.solve_relative_photometry(Observations.read(spark, data_dir))


def variable_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each star's light curve per band and flag variable stars."""
    return products.detect_variable_stars(
        products.calibrate_detections(Observations.read(spark, data_dir))
    )


def proper_motions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the proper motion of each star."""
    return products.fit_proper_motions(
        products.calibrate_detections(Observations.read(spark, data_dir))
    )


def transient_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bright sources detected only once, with no counterpart in overlapping exposures or the catalogue."""
    return products.find_transient_candidates(Observations.read(spark, data_dir))


def detection_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of catalogue stars that were detected, by band and magnitude."""
    return quality.compute_completeness(Observations.read(spark, data_dir))


def nightly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise calibration success and accuracy per night and band."""
    return quality.summarise_nightly_quality(Observations.read(spark, data_dir))


def approx_separation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the match separation per band."""
    return quality.estimate_separation_quantiles(Observations.read(spark, data_dir))
