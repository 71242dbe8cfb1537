"""Catalogue and region queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starloom.catalog import regions, stars
from starloom.catalog.layout import MAX_RANGES, build_scratch_layout
from starloom.functions.healpix import compute_disc_cover, with_cell
from starloom.functions.photometry import within_mag_limits
from starloom.operators.ranges import compute_range_boundaries
from starloom.plans.steps import add_columns
from starloom.sources.tables import read_table, read_tables, table_path


def cone_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue stars in each sky region, using a stored layout for partition pruning."""
    layout = build_scratch_layout(spark, table_path(data_dir, "stars"))
    matches = regions.search_layout(read_table(spark, data_dir, "sky_regions"), layout)
    return matches.select("path", "source_id", "ra", "dec", "distance")


def cone_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reference stars in each region, including empty and invalid regions."""
    return regions.match_counts(*read_tables(spark, data_dir, "sky_regions", "stars"))


def collect_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each region's reference stars into one nested row."""
    sky_regions, catalog = read_tables(spark, data_dir, "sky_regions", "stars")
    return regions.collect_stars_per_disc(
        regions.build_search_discs(sky_regions), catalog
    )


def region_cell_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sky cells that may overlap each region."""
    return compute_disc_cover(
        regions.build_search_discs(read_table(spark, data_dir, "sky_regions"))
    ).select("path", "hid")


def region_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each region to the catalogue partitions that must be read for it."""
    return regions.map_regions_to_partitions(
        *read_tables(spark, data_dir, "sky_regions", "sky_ranges")
    )


def needed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue partitions that the regions require, with usage counts."""
    return regions.count_regions_per_partition(
        *read_tables(spark, data_dir, "sky_regions", "sky_ranges")
    )


def brightest_region_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty brightest usable stars in each region."""
    return regions.brightest_stars(
        *read_tables(spark, data_dir, "sky_regions", "stars")
    )


def nearest_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five stars nearest to each region's centre."""
    return regions.find_nearest_stars(
        *read_tables(spark, data_dir, "sky_regions", "stars")
    )


def region_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of overlapping regions, with the number of stars that they share."""
    return regions.find_overlapping_regions(
        *read_tables(spark, data_dir, "sky_regions", "stars")
    )


def reference_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all stars to the calibration format and flag those within the magnitude limits."""
    reference_stars = stars.to_calibration_format(
        read_table(spark, data_dir, "stars"), ["source_id"]
    )
    return add_columns(reference_stars, selected=within_mag_limits("mag"))


def sky_density_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate star counts and flux per sky cell at three resolutions."""
    return stars.build_density_map(read_table(spark, data_dir, "stars"))


def audit_sky_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well the stored partition bounds fit the current catalogue."""
    return stars.audit_ranges(*read_tables(spark, data_dir, "stars", "sky_ranges"))


def star_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the neighbours within ten arcseconds of each star."""
    return stars.summarise_neighbours(read_table(spark, data_dir, "stars"))


def close_star_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalogue entries that are too close to resolve, flagging one primary per group."""
    return stars.group_close_stars(read_table(spark, data_dir, "stars"))


def approx_range_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cell boundaries that split the catalogue into 1,024 balanced ranges."""
    return compute_range_boundaries(
        with_cell(read_table(spark, data_dir, "stars")), MAX_RANGES
    )
