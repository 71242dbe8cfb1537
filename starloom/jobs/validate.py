"""Validate input files before calibration, and record the invalid ones in a quarantine table."""

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.paths import IMAGE_SUFFIX
from starloom.plans.lineage import checkpoint
from starloom.sinks.tables import overwrite_table
from starloom.sources.files import read_files
from starloom.sources.fits_headers import checked_images
from starloom.sources.ldac import checked_catalogs


def validate_images(
    spark: SparkSession, image_folder: str, quarantine_path: str
) -> DataFrame:
    """Return each FITS image's validation status, and quarantine rejected paths with a reason."""
    return _quarantine_and_report(
        checked_images(read_files(spark, image_folder, IMAGE_SUFFIX)), quarantine_path
    )


def validate_catalogs(
    spark: SparkSession, catalog_folder: str, quarantine_path: str
) -> DataFrame:
    """Return each catalog file's validation status and row count, and quarantine rejected paths with a reason."""
    return _quarantine_and_report(
        checked_catalogs(read_files(spark, catalog_folder)), quarantine_path, "n_rows"
    )


def _quarantine_and_report(
    validated_df: DataFrame, quarantine_path: str, *extra_columns: str
) -> DataFrame:
    status_df = checkpoint(
        validated_df.selectExpr(
            "path", "coalesce(fault, 'ok') AS status", *extra_columns
        )
    )
    overwrite_table(
        status_df.filter("status != 'ok'").selectExpr("path", "status AS reason"),
        quarantine_path,
    )
    return status_df
