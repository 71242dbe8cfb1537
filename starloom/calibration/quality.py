"""Reports on calibration quality, detection completeness and sky coverage."""

from pyspark.sql import DataFrame

from starloom.calibration.frames import validate_frames, filter_usable_frames
from starloom.calibration.matching import project_detections
from starloom.calibration.observations import EXPOSURE_KEY, Observations
from starloom.functions.healpix import with_cell
from starloom.functions.photometry import BAND_OR_UNKNOWN, within_mag_limits
from starloom.functions.sphere import ARCSEC_PER_DEGREE
from starloom.functions.wcs import ON_FRAME, sky_to_pixel
from starloom.operators.cones import footprint_join, aggregate_by_position
from starloom.operators.medians import with_median_proxy
from starloom.plans.lineage import checkpoint
from starloom.plans.steps import add_columns, aggregate_by

STATUSES = ("ok", "no_match", "no_reference", "bad_wcs")

# The UTC date twelve hours before the observation, independent of the session time zone.
NIGHT = "date_from_unix_date(int(floor((unix_seconds(observed_at) - 43200) / 86400)))"

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# HyperLogLog sketches of 2**14 registers have a standard error under one percent.
SKETCH_BITS = 14


def compute_sky_positions(exposures: DataFrame, detections: DataFrame) -> DataFrame:
    """Return deduplicated detections with their sky coordinates and exposure columns, without filtering by SNR."""
    pixels = detections.select(
        "detection_id", EXPOSURE_KEY, "xwin_image", "ywin_image"
    ).distinct()
    return project_detections(pixels, validate_frames(exposures), EXPOSURE_KEY)


def summarise_nightly_quality(observations: Observations) -> DataFrame:
    """Return exposure counts by status, the match count, median RMS and maximum shift per night and band."""
    exposure_metrics = observations.of_exposures(
        "observed_at IS NOT NULL"
    ).solved_frames.selectExpr(
        f"{NIGHT} AS night",
        f"{BAND_OR_UNKNOWN} AS band",
        "status",
        "n_matched",
        f"if(status = 'ok', hypot(astrrms1, astrrms2) * {ARCSEC_PER_DEGREE}, NULL) AS rms",
        "hypot(shift_u, shift_v) AS shift",
    )
    return aggregate_by(
        with_median_proxy(
            checkpoint(exposure_metrics), ["night", "band"], "rms", "middling"
        ),
        ["night", "band"],
        **{f"n_{status}": f"count_if(status = '{status}')" for status in STATUSES},
        n_matched="sum(n_matched)",
        median_rms="median(middling)",
        max_shift="max(shift)",
    )


def compute_completeness(observations: Observations) -> DataFrame:
    """Return the fraction of stars on solved exposures that were detected, per band and integer magnitude bin.

    Expected and detected stars are pre-aggregated by exposure and magnitude to avoid a row-level
    join between the two large datasets.
    """
    mag_bin = (
        f"if({within_mag_limits('phot_g_mean_mag')}, int(floor(phot_g_mean_mag)), NULL)"
    )
    star_positions = aggregate_by_position(
        add_columns(observations.stars, mag_bin=mag_bin), "mag_bin"
    )
    expected = footprint_join(
        filter_usable_frames(observations.frames), star_positions
    ).selectExpr(
        EXPOSURE_KEY,
        f"{BAND_OR_UNKNOWN} AS band",
        "mag_bin",
        "n_points AS n_expected",
        "0 AS n_found",
    )
    # A matched star outside the frame gets a null bin, but still marks its exposure as solved.
    detected = sky_to_pixel(observations.best_pairs, "near_ra", "near_dec").selectExpr(
        EXPOSURE_KEY, BAND_OR_UNKNOWN, f"if({ON_FRAME}, {mag_bin}, NULL)", "0", "1"
    )
    aggregations = {"n_expected": "sum(n_expected)", "n_found": "sum(n_found)"}
    bin_counts = aggregate_by(
        expected.union(detected), [EXPOSURE_KEY, "band", "mag_bin"], **aggregations
    )
    solved = add_columns(
        bin_counts, n_pairs=f"sum(n_found) OVER (PARTITION BY {EXPOSURE_KEY})"
    ).filter("n_pairs > 0")
    totals = aggregate_by(
        solved.filter("mag_bin IS NOT NULL"), ["band", "mag_bin"], **aggregations
    )
    return add_columns(totals, completeness="n_found / n_expected")


def estimate_separation_quantiles(observations: Observations) -> DataFrame:
    """Return approximate quantiles of the match separation, grouped by band and high-SNR flag."""
    pairs = observations.pairs.selectExpr(
        f"{BAND_OR_UNKNOWN} AS band", "high_sn", "separation"
    )
    quantiles = (
        f"percentile_approx(separation, array(0.5D, 0.9D, 0.99D), {QUANTILE_ACCURACY})"
    )
    return aggregate_by(
        pairs, ["band", "high_sn"], n_pairs="count(*)", quantiles=quantiles
    ).selectExpr(
        "band",
        "high_sn",
        "n_pairs",
        "quantiles[0] AS p50",
        "quantiles[1] AS p90",
        "quantiles[2] AS p99",
    )


def build_coverage_sketches(exposures: DataFrame, detections: DataFrame) -> DataFrame:
    """Return the detection count and a mergeable HyperLogLog sketch of occupied cells per band and observing run."""
    cells = with_cell(compute_sky_positions(exposures, detections)).selectExpr(
        f"{BAND_OR_UNKNOWN} AS band", "qrunid", "hid"
    )
    return aggregate_by(
        cells,
        ["band", "qrunid"],
        n_detections="count(*)",
        cells=f"hll_sketch_agg(hid, {SKETCH_BITS})",
    )


def estimate_sky_coverage(sketches: DataFrame) -> DataFrame:
    """Merge any set of coverage sketches to estimate the number of cells with detections, per band and overall."""
    aggregations = {
        "n_detections": "coalesce(sum(n_detections), 0)",
        "n_cells": "hll_sketch_estimate(hll_union_agg(cells))",
    }
    band_coverage = aggregate_by(sketches, ["band"], **aggregations).selectExpr(
        "'band' AS scope", "*"
    )
    return band_coverage.union(
        aggregate_by(sketches, [], **aggregations).selectExpr("'total'", "'all'", "*")
    )
