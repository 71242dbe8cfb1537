"""Star catalogue transforms: calibration format, density maps, crowding and audits of partition bounds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.functions.healpix import LAYOUT_ORDER, ancestor_cell, with_cell
from starloom.functions.numbers import finite_or_null, positive_or_null
from starloom.functions.photometry import mag_error
from starloom.functions.sphere import ARCSEC_PER_DEGREE, MAS_PER_DEGREE
from starloom.operators.cones import aggregate_by_position
from starloom.operators.friends import friends_of_friends
from starloom.operators.near import SEPARATION, near_join
from starloom.operators.ranges import range_join
from starloom.plans.joins import join_group_summary, hint_sort_merge
from starloom.plans.lineage import checkpoint
from starloom.plans.steps import add_columns, aggregate_by, top_n_per_group

# Sentinel for a magnitude or magnitude error, which calibration programs read as "not measured".
UNMEASURED_MAG = 99

# Sentinel pid that the audit reports for stars outside every range.
UNASSIGNED_PID = -1

POSITION_KEYS = ["ra", "dec"]


def to_calibration_format(
    stars: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Select `passthrough_columns` and the seven calibration columns: position, errors, magnitude and epoch."""
    is_unmeasured = "coalesce(phot_g_mean_flux, 0) <= 0"
    mag_error_expr = mag_error("phot_g_mean_flux", "phot_g_mean_flux_error")
    return stars.selectExpr(
        *passthrough_columns,
        "ra AS x_world",
        "dec AS y_world",
        f"float(ra_error / {MAS_PER_DEGREE}) AS erra_world",
        f"float(dec_error / {MAS_PER_DEGREE}) AS errb_world",
        f"float(if({is_unmeasured}, {UNMEASURED_MAG}, phot_g_mean_mag)) AS mag",
        f"float(if({is_unmeasured}, {UNMEASURED_MAG}, {mag_error_expr})) AS magerr",
        "ref_epoch AS obsdate",
    )


def build_density_map(
    stars: DataFrame, orders: Sequence[int] = (4, 7, LAYOUT_ORDER)
) -> DataFrame:
    """Aggregate star count, total flux and brightest magnitude per cell, rolling up from the finest order."""
    finest_cells = aggregate_by(
        with_cell(stars, order=max(orders)),
        ["hid"],
        n_stars="count(*)",
        flux=f"sum({positive_or_null('phot_g_mean_flux')})",
        mag=f"min({finite_or_null('phot_g_mean_mag')})",
    )
    cells_by_order = add_columns(
        finest_cells, cell_order=f"explode(array({', '.join(map(str, orders))}))"
    )
    return aggregate_by(
        add_columns(
            cells_by_order, cell=ancestor_cell("hid", max(orders), "cell_order")
        ),
        ["cell_order", "cell"],
        n_stars="sum(n_stars)",
        total_flux="sum(flux)",
        brightest_mag="min(mag)",
    )


def audit_ranges(stars: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the star count, cell count and min/max cell ID per range. Stars outside every range get pid -1."""
    cell_counts = aggregate_by(with_cell(stars), ["hid"], n_stars="count(*)")
    cells_with_pid = range_join(cell_counts, ranges, "left").selectExpr(
        f"coalesce(pid, {UNASSIGNED_PID}) AS pid", "hid", "n_stars"
    )
    all_pids = ranges.select("pid").union(
        stars.sparkSession.sql(f"SELECT {UNASSIGNED_PID}L")
    )
    return aggregate_by(
        cells_with_pid.unionByName(all_pids, allowMissingColumns=True),
        ["pid"],
        n_stars="coalesce(sum(n_stars), 0)",
        n_cells="count(hid)",
        min_hid="min(hid)",
        max_hid="max(hid)",
    )


def summarise_neighbours(stars: DataFrame, radius_arcsec: float = 10) -> DataFrame:
    """Return each star's neighbour count, nearest neighbour and total neighbour flux within `radius_arcsec`.

    Stars are aggregated by position before the join, so duplicate positions generate no extra pairs.
    """
    star_fluxes = stars.selectExpr(
        "source_id",
        "ra",
        "dec",
        f"coalesce({positive_or_null('phot_g_mean_flux')}, 0) AS flux",
    )
    positions = checkpoint(
        aggregate_by_position(
            star_fluxes, first_id="min(source_id)", flux_here="sum(flux)"
        )
    )
    neighbour_positions = positions.toDF(
        "near_ra", "near_dec", "n_there", "other_id", "flux_there"
    )
    pairs = near_join(
        positions.select("ra", "dec", "first_id"),
        neighbour_positions,
        radius_arcsec,
        "first_id != other_id",
    )
    neighbour_stats = aggregate_by(
        add_columns(pairs, separation=SEPARATION),
        POSITION_KEYS,
        n_around="sum(n_there)",
        flux_around="sum(flux_there)",
        nearest="min(struct(separation, other_id))",
    )
    second_ranked = top_n_per_group(
        star_fluxes, POSITION_KEYS, "source_id", 2, "place"
    ).filter("place = 2")
    second_ids = second_ranked.selectExpr(*POSITION_KEYS, "source_id AS second_id")
    return join_group_summary(
        hint_sort_merge(star_fluxes),
        positions.join(neighbour_stats, POSITION_KEYS, "left").join(
            second_ids, POSITION_KEYS, "left"
        ),
        POSITION_KEYS,
    ).selectExpr(
        "source_id",
        "n_points - 1 + coalesce(n_around, 0) AS n_neighbours",
        "CASE WHEN n_points = 1 THEN nearest.other_id WHEN source_id = first_id THEN second_id ELSE first_id END"
        " AS nearest_id",
        "if(n_points = 1, nearest.separation, 0) AS separation",
        "flux_here - flux + coalesce(flux_around, 0) AS neighbour_flux",
    )


def group_close_stars(stars: DataFrame, linking_length_arcsec: float = 2) -> DataFrame:
    """Group stars that are too close to resolve, and flag the brightest in each group as the primary."""
    points = stars.selectExpr(
        "source_id",
        "ra",
        "dec",
        f"coalesce({finite_or_null('phot_g_mean_mag')}, double('inf')) AS mag",
    )
    members = friends_of_friends(points, linking_length_arcsec / ARCSEC_PER_DEGREE)
    groups = aggregate_by(
        members,
        ["component"],
        group_id="min(source_id)",
        group_size="count(*)",
        brightest="min(struct(mag, source_id))",
    )
    return join_group_summary(
        members, groups.filter("group_size > 1"), ["component"]
    ).selectExpr(
        "source_id",
        "group_id",
        "group_size",
        "source_id = brightest.source_id AS is_primary",
    )
