"""Build FITS-LDAC reference catalogs for external calibration tools from sky regions or CSV star lists."""

from pyspark.sql import DataFrame, SparkSession

from starloom.catalog.layout import Catalog, open_catalog, get_candidate_stars
from starloom.catalog.regions import build_search_discs
from starloom.catalog.stars import to_calibration_format
from starloom.functions.paths import (
    CATALOG_SUFFIX,
    IMAGE_SUFFIX,
    base_name,
    with_named_region,
)
from starloom.operators.cones import CONE_COLUMNS, cone_join
from starloom.plans.joins import broadcast_if_small
from starloom.plans.lineage import checkpoint
from starloom.plans.steps import add_columns, aggregate_by
from starloom.sinks.ldac import REFERENCE_TABLE, to_spark_schema, write_catalogs
from starloom.sinks.tables import overwrite_table
from starloom.sources.files import read_files, read_text_files
from starloom.sources.fits_headers import CARD_BYTES
from starloom.sources.ldac import read_objects
from starloom.sources.tables import SCHEMAS, read_parquet
from starloom.sources.text import parse_star_lists

# Paths in different directories may share a base name, so append a hash of the full path to avoid collisions.
FILE_NAME_EXPR = (
    f"concat(right(url_encode({base_name()}), 120), '-', md5(path), '{CATALOG_SUFFIX}')"
)


def write_region_catalogs(
    spark: SparkSession,
    regions_path: str,
    stars_path: str,
    catalog_folder: str,
    bounds_path: str | None = None,
) -> DataFrame:
    """Publish one reference catalog per region that has stars, and return each region's path and file name.

    If `bounds_path` is set, `stars_path` is treated as a partitioned layout and read with partition pruning.
    """
    regions_df = read_parquet(spark, regions_path, SCHEMAS["sky_regions"])
    return _publish_cone_catalogs(
        build_search_discs(regions_df),
        open_catalog(spark, stars_path, bounds_path),
        catalog_folder,
    )


def pair_catalogs_with_references(
    spark: SparkSession,
    catalog_folder: str,
    stars_path: str,
    reference_folder: str,
    bounds_path: str | None = None,
) -> DataFrame:
    """Publish a reference catalog for each extracted catalog whose region has stars.

    Returns the per-image inputs for an external calibration tool: the extracted file's path, image name and
    content, along with the name and star count of its reference file.
    """
    files_df = with_named_region(
        read_files(spark, catalog_folder, CATALOG_SUFFIX)
    ).filter("stem IS NOT NULL")
    catalog = open_catalog(spark, stars_path, bounds_path)
    index_df = _publish_cone_catalogs(
        checkpoint(files_df.select("path", *CONE_COLUMNS)), catalog, reference_folder
    )
    return files_df.join(broadcast_if_small(index_df), "path").selectExpr(
        "path",
        f"stem || '{IMAGE_SUFFIX}' AS image",
        "name AS reference_file",
        "n_rows AS n_reference",
        "content",
    )


def convert_star_lists(
    spark: SparkSession, csv_folder: str, catalog_folder: str, bad_lines_path: str
) -> DataFrame:
    """Publish one reference catalog per CSV star list, save the invalid lines, and return the paths and file names."""
    lines_df = checkpoint(parse_star_lists(read_text_files(spark, csv_folder)))
    overwrite_table(
        lines_df.filter("NOT good").select("path", "line_no", "line"), bad_lines_path
    )
    return _publish_catalogs(
        to_calibration_format(lines_df.filter("good"), ["path", "line_no"]),
        "line_no",
        catalog_folder,
    )


def read_reference_catalogs(index_df: DataFrame, catalog_folder: str) -> DataFrame:
    """Read published reference catalogs, using `index_df` to map each file name back to its source path."""
    objects_df = read_objects(
        read_files(index_df.sparkSession, catalog_folder, CATALOG_SUFFIX),
        to_spark_schema(REFERENCE_TABLE),
    )
    nan_to_null_exprs = (
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in objects_df.columns[2:]
    )
    cleaned_df = objects_df.selectExpr(
        f"{base_name()} AS name", "row_no", *nan_to_null_exprs
    )
    return cleaned_df.join(broadcast_if_small(index_df), "name").select(
        *objects_df.columns
    )


def _publish_cone_catalogs(
    cones_df: DataFrame, catalog: Catalog, catalog_folder: str
) -> DataFrame:
    matches_df = cone_join(cones_df, get_candidate_stars(cones_df, catalog))
    return _publish_catalogs(
        checkpoint(to_calibration_format(matches_df, ["path", "source_id"])),
        "source_id",
        catalog_folder,
    )


def _publish_catalogs(
    objects_df: DataFrame, sort_column: str, catalog_folder: str
) -> DataFrame:
    index_df = checkpoint(
        add_columns(
            aggregate_by(objects_df, ["path"], n_rows="count(*)"), name=FILE_NAME_EXPR
        )
    )
    files_df = add_columns(index_df, image_header=f"binary(rpad('END', {CARD_BYTES}))")
    write_catalogs(files_df, objects_df, sort_column, REFERENCE_TABLE, catalog_folder)
    return index_df
