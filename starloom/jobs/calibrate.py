"""Jobs that calibrate folders of images or extracted catalogues against a stored reference star layout."""

from pyspark.sql import DataFrame, SparkSession

from starloom.calibration.files import solve_catalogs, solve_images
from starloom.catalog.layout import SkyLayout
from starloom.functions.paths import IMAGE_SUFFIX
from starloom.sinks.tables import overwrite_table
from starloom.sources.files import read_files


def calibrate_images(
    spark: SparkSession,
    image_folder: str,
    layout_path: str,
    bounds_path: str,
    output_path: str,
    center: str = "crval",
) -> DataFrame:
    """Solve the pointing of each FITS image in a folder and write one result row per file.

    Corrupt files report their error in `status` and do not fail the job. Only the layout partitions required
    by the images are read, and those partitions are logged.
    """
    files = read_files(spark, image_folder, IMAGE_SUFFIX)
    solutions = solve_images(files, SkyLayout(spark, layout_path, bounds_path), center)
    return overwrite_table(solutions.drop("modified_at"), output_path)


def calibrate_catalogs(
    spark: SparkSession,
    catalog_folder: str,
    layout_path: str,
    bounds_path: str,
    output_path: str,
) -> DataFrame:
    """Solve image pointings using only their extracted catalogues and write one result row per file.

    Invalid names and corrupt files are reported in `status` and do not fail the job. Only the layout
    partitions required by the regions are read, and those partitions are logged.
    """
    solutions = solve_catalogs(
        read_files(spark, catalog_folder), SkyLayout(spark, layout_path, bounds_path)
    )
    return overwrite_table(solutions, output_path)
