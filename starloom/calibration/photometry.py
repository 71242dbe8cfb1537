"""Photometric calibration: zero points, atmospheric extinction and relative flux scales of overlapping exposures."""

from pyspark.sql import DataFrame

from starloom.calibration.observations import EXPOSURE_KEY, Observations
from starloom.functions.numbers import is_finite, is_positive
from starloom.functions.photometry import instrumental_mag
from starloom.operators.components import with_component
from starloom.operators.medians import with_median_proxy
from starloom.operators.offsets import solve_offsets
from starloom.plans.joins import join_group_summary
from starloom.plans.lineage import checkpoint
from starloom.plans.steps import add_columns, aggregate_by

MIN_EXTINCTION_STARS = 5
MIN_EXTINCTION_EXPOSURES = 3

# Zero point estimate from a single matched pair, or null if the star has no measured magnitude.
PAIR_ZEROPOINT = f"""if({is_positive("phot_g_mean_flux")} AND {is_finite("phot_g_mean_mag")},
                        phot_g_mean_mag - {instrumental_mag("flux_auto")}, NULL)"""


def compute_zeropoints(observations: Observations) -> DataFrame:
    """Compute each exposure's mean zero point, standard error and exact median from its best matches."""
    return compute_zeropoints_from_pairs(observations.best_pairs)


def compute_zeropoints_from_pairs(best_pairs: DataFrame) -> DataFrame:
    """Compute zero point statistics per exposure. Expects one matched pair per star and exposure."""
    pair_zeropoints = checkpoint(
        best_pairs.selectExpr(EXPOSURE_KEY, f"{PAIR_ZEROPOINT} AS z").filter(
            "z IS NOT NULL"
        )
    )
    return aggregate_by(
        with_median_proxy(pair_zeropoints, [EXPOSURE_KEY], "z", "middling"),
        [EXPOSURE_KEY],
        n_stars="count(*)",
        zeropoint="avg(z)",
        zeropoint_error="stddev_samp(z) / sqrt(count(*))",
        median_zeropoint="median(middling)",
    )


def fit_extinction(observations: Observations) -> DataFrame:
    """Regress the one-second zero point on airmass for each band, using exposures taken in photometric conditions."""
    photometric = observations.of_exposures(
        f"photflag AND band IS NOT NULL AND {is_finite('airmass')} AND {is_positive('exptime')}"
    )
    zeropoints = (
        compute_zeropoints(photometric)
        .filter(f"n_stars >= {MIN_EXTINCTION_STARS}")
        .join(photometric.exposures, EXPOSURE_KEY)
    )
    band_fits = aggregate_by(
        add_columns(zeropoints, y=f"median_zeropoint + {instrumental_mag('exptime')}"),
        ["band"],
        n_exposures="count(*)",
        zeropoint="regr_intercept(y, airmass)",
        extinction="-regr_slope(y, airmass)",
        rms="sqrt(greatest(var_pop(y) - regr_slope(y, airmass) * covar_pop(y, airmass), 0))",
        varied="min(airmass) < max(airmass)",
    )
    return band_fits.filter(
        f"n_exposures >= {MIN_EXTINCTION_EXPOSURES} AND varied"
    ).drop("varied")


def solve_relative_photometry(observations: Observations) -> DataFrame:
    """Compute each exposure's flux scale relative to the lowest-ID exposure connected to it through shared stars."""
    star_keys = ["band", "source_id"]
    pairs = observations.best_pairs.filter("band IS NOT NULL")
    measurements = checkpoint(
        pairs.selectExpr(
            EXPOSURE_KEY, *star_keys, f"{instrumental_mag('flux_auto')} AS value"
        )
    )
    # Linking a star's exposures to the one with the lowest ID gives the same connected components as linking all pairs.
    hubs = aggregate_by(
        measurements, star_keys, hub=f"min({EXPOSURE_KEY})", n_seen="count(*)"
    ).filter("n_seen > 1")
    shared_measurements = join_group_summary(measurements, hubs, star_keys)
    edges = (
        shared_measurements.filter(f"{EXPOSURE_KEY} != hub")
        .selectExpr("hub AS a", f"{EXPOSURE_KEY} AS b")
        .distinct()
    )
    members = with_component(
        aggregate_by(measurements, [EXPOSURE_KEY, "band"], n_stars="count(*)"),
        EXPOSURE_KEY,
        edges,
    )
    exposure_groups = checkpoint(
        join_group_summary(
            members,
            aggregate_by(members, ["component"], group_id=f"min({EXPOSURE_KEY})"),
            ["component"],
        )
    )
    solver_input = shared_measurements.join(
        exposure_groups.select(EXPOSURE_KEY, "group_id"), EXPOSURE_KEY
    ).withColumnsRenamed({EXPOSURE_KEY: "frame", "source_id": "star"})
    return exposure_groups.join(
        solve_offsets(solver_input).withColumnRenamed("frame", EXPOSURE_KEY),
        EXPOSURE_KEY,
        "left",
    ).selectExpr(
        EXPOSURE_KEY,
        "band",
        "group_id",
        "n_stars",
        "pow(10, -0.4D * coalesce(offset, 0)) AS flux_scale",
    )
