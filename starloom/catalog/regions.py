"""Queries on sky regions, the discs used to look up reference stars."""

from pyspark.sql import DataFrame

from starloom.catalog.layout import Catalog, SkyLayout, get_candidate_stars
from starloom.functions.healpix import compute_disc_cover, with_cell
from starloom.functions.numbers import is_finite, is_positive
from starloom.functions.photometry import within_mag_limits
from starloom.functions.sphere import pad_radius
from starloom.operators.cones import (
    CONE_COLUMNS,
    count_points_in_cones,
    cone_join,
    build_cover_with_join_hint,
)
from starloom.operators.nearest import nearest_join
from starloom.operators.ranges import range_join
from starloom.plans.joins import hint_sort_merge
from starloom.plans.lineage import checkpoint
from starloom.plans.steps import (
    add_columns,
    add_column_suffix,
    aggregate_by,
    top_n_per_group,
)
from starloom.sources.tables import REFERENCE_COLUMNS

VALID_REGION = f"coalesce({is_finite('center_ra', 'radius')} AND abs(center_dec) <= 90 AND radius >= 0, false)"


def build_search_discs(regions: DataFrame) -> DataFrame:
    """Return the distinct valid regions as path and `CONE_COLUMNS`, with the radius padded for pointing error."""
    discs = add_columns(
        regions.filter(VALID_REGION), search_radius=pad_radius("radius")
    )
    return discs.select("path", *CONE_COLUMNS).distinct()


def search_layout(regions: DataFrame, layout: SkyLayout) -> DataFrame:
    """Return the stars in each region, reading only the layout partitions that the regions intersect."""
    return layout.search(build_search_discs(regions)).members()


def match_counts(regions: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the status, star count and count of stars with a measured flux for each region, valid or not."""
    discs = build_search_discs(regions)
    counts = count_points_in_cones(
        discs,
        get_candidate_stars(discs, catalog),
        "path",
        n_measured=is_positive("phot_g_mean_flux"),
    )
    region_validity = regions.selectExpr("path", f"{VALID_REGION} AS valid").distinct()
    return region_validity.join(counts, "path", "left").selectExpr(
        "path",
        "CASE WHEN NOT valid THEN 'invalid' WHEN n_points IS NULL THEN 'no_reference' ELSE 'ok' END AS status",
        "coalesce(n_points, 0) AS n_stars",
        "coalesce(n_measured, 0) AS n_measured",
    )


def collect_stars_per_disc(discs: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per disc, with its stars collected into an array sorted by source_id.

    This is an export format for per-image processing, and each row must fit in memory. Nothing else in
    the package depends on it: calibration and the catalogue writers use the flat (disc, star) pairs.
    """
    sorted_stars_expr = (
        f"sort_array(collect_list(struct(source_id, {', '.join(REFERENCE_COLUMNS)})))"
    )
    return aggregate_by(
        cone_join(discs, get_candidate_stars(discs, catalog)),
        ["path"],
        n_stars="count(*)",
        stars=sorted_stars_expr,
    )


def brightest_stars(regions: DataFrame, catalog: Catalog, limit: int = 20) -> DataFrame:
    """Return the brightest stars with usable photometry in each region, for use as matching anchors."""
    discs = build_search_discs(regions)
    has_usable_photometry = (
        f"{is_positive('phot_g_mean_flux')} AND {within_mag_limits('phot_g_mean_mag')}"
    )
    candidates = get_candidate_stars(discs, catalog).filter(has_usable_photometry)
    region_stars = cone_join(discs, candidates).selectExpr(
        "path", "source_id", "phot_g_mean_mag AS mag"
    )
    ranked = top_n_per_group(
        region_stars, ["path"], "mag, source_id", limit, "star_rank"
    )
    return ranked.select("path", "star_rank", "source_id", "mag")


def find_nearest_stars(regions: DataFrame, stars: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` stars nearest to each region's centre, with no distance limit."""
    nearest = nearest_join(
        build_search_discs(regions), stars, "source_id", k, "star_rank"
    )
    return nearest.select("path", "star_rank", "source_id", "distance")


def map_regions_to_partitions(regions: DataFrame, ranges: DataFrame) -> DataFrame:
    """Map each region to the catalogue partitions it needs to read, one row per pair."""
    return (
        range_join(compute_disc_cover(build_search_discs(regions)), ranges)
        .select("path", "pid", *CONE_COLUMNS)
        .distinct()
    )


def count_regions_per_partition(regions: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return each required partition with its region count and the total number of required partitions."""
    region_partitions = range_join(
        compute_disc_cover(build_search_discs(regions)), ranges
    )
    region_counts = checkpoint(
        aggregate_by(
            region_partitions,
            ["pid", "first_hid", "last_hid"],
            n_regions="count(DISTINCT path)",
        )
    )
    return add_columns(region_counts, n_needed=f"{region_counts.count()}L")


def find_overlapping_regions(regions: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each pair of overlapping regions with the distance between their centres and their shared star count."""
    discs = build_search_discs(regions)
    shared_counts = _count_shared_stars(discs, get_candidate_stars(discs, catalog))
    pairs = _find_overlapping_pairs(discs).join(
        shared_counts, ["path_a", "path_b"], "left"
    )
    return pairs.selectExpr(
        "path_a", "path_b", "distance", "coalesce(n_shared, 0) AS n_shared"
    )


def _find_overlapping_pairs(discs: DataFrame) -> DataFrame:
    """Return each pair of overlapping discs once.

    The smaller disc's centre lies within twice the larger disc's radius, so it is enough to search
    from the larger disc.
    """
    larger_discs = discs.selectExpr(
        "path",
        "center_ra",
        "center_dec",
        "search_radius AS radius",
        "2 * search_radius AS search_radius",
    )
    smaller_discs = discs.toDF("other_path", "ra", "dec", "other_radius")
    pairs = cone_join(larger_discs, smaller_discs).filter(
        "(other_radius < radius OR other_radius = radius AND other_path < path) AND distance < radius + other_radius"
    )
    return pairs.selectExpr(
        "least(path, other_path) AS path_a",
        "greatest(path, other_path) AS path_b",
        "distance",
    )


def _count_shared_stars(discs: DataFrame, stars: DataFrame) -> DataFrame:
    """Count the stars shared by each pair of regions using bitmap intersection.

    Neighbouring stars are packed into 64-bit words, and each region has one bitmask per word.
    """
    covered_stars = with_cell(stars.select("ra", "dec")).join(
        build_cover_with_join_hint(discs), "hid", "left_semi"
    )
    sorted_stars = covered_stars.repartitionByRange("hid", "dec").sortWithinPartitions(
        "hid"
    )
    # Checkpoint because the IDs are non-deterministic and could change if a task is recomputed.
    indexed_stars = checkpoint(
        add_columns(sorted_stars, star_no="monotonically_increasing_id()")
    )
    region_stars = add_columns(cone_join(discs, indexed_stars), word="star_no >> 6")
    masks = aggregate_by(
        region_stars, ["word", "path"], mask="bit_or(shiftleft(1L, int(star_no & 63)))"
    )
    mask_pairs = add_column_suffix(masks, "_a", ["word"]).join(
        hint_sort_merge(add_column_suffix(masks, "_b", ["word"])), "word"
    )
    overlapping_masks = mask_pairs.filter("mask_a & mask_b != 0 AND path_a < path_b")
    return aggregate_by(
        overlapping_masks,
        ["path_a", "path_b"],
        n_shared="sum(bit_count(mask_a & mask_b))",
    )
