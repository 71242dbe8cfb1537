"""Queries that list, parse and load the input files in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.paths import CATALOG_SUFFIX, IMAGE_SUFFIX, with_named_region
from starloom.functions.wcs import with_sky_disc
from starloom.sources.files import get_image_listing, read_files
from starloom.sources.fits_headers import (
    HEADER_COLUMNS,
    parse_header_cards,
    filter_valid_images,
    with_header,
)
from starloom.sources.tables import REFERENCE_COLUMNS, read_table, table_path
from starloom.sources.text import parse_star_lists

REGION_COLUMNS = ("center_ra", "center_dec", "radius", "search_radius")


def image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the FITS image files in a data directory."""
    return read_files(spark, table_path(data_dir, "image_files"), IMAGE_SUFFIX)


def list_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the FITS images with their names, stems and sizes."""
    return get_image_listing(image_files(spark, data_dir))


def fits_header_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all primary header cards of each image."""
    return parse_header_cards(image_files(spark, data_dir))


def fits_header_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of typed header values, including size and WCS, per image that has a header."""
    return (
        with_header(image_files(spark, data_dir))
        .filter("data_offset IS NOT NULL")
        .select("path", *HEADER_COLUMNS)
    )


def image_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the circular sky region covered by each valid image."""
    regions = with_sky_disc(filter_valid_images(image_files(spark, data_dir)))
    return regions.filter("radius IS NOT NULL").select(
        "path", *REGION_COLUMNS, "crval1", "crval2"
    )


def parse_region_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the image stem and sky region from each catalogue filename, skipping invalid names."""
    regions = with_named_region(
        read_files(spark, table_path(data_dir, "catalog_files"), CATALOG_SUFFIX)
    )
    return regions.filter("stem IS NOT NULL").select("path", "stem", *REGION_COLUMNS)


def read_star_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid lines of all CSV star lists into one DataFrame with the reference columns."""
    lines = parse_star_lists(read_table(spark, data_dir, "csv_files"))
    return lines.filter("good").select("path", "line_no", *REFERENCE_COLUMNS)
