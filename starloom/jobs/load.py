"""Jobs that load folders of detection lists into one table, skipping unreadable files and malformed lines."""

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.paths import CATALOG_SUFFIX
from starloom.sinks.tables import overwrite_table
from starloom.sources.files import read_files, read_text_files
from starloom.sources.ldac import read_catalog_metadata, read_objects
from starloom.sources.text import (
    ASCII_COLUMNS,
    count_lines_by_validity,
    parse_detection_lists,
)


def load_ldac_detections(
    spark: SparkSession, catalog_folder: str, unreadable_path: str
) -> DataFrame:
    """Load the rows of all FITS-LDAC catalogues in a folder and write the list of unreadable files to `unreadable_path`."""
    files = read_files(spark, catalog_folder, CATALOG_SUFFIX)
    overwrite_table(
        read_catalog_metadata(files).filter("n_rows IS NULL").select("path"),
        unreadable_path,
    )
    return read_objects(files)


def load_ascii_detections(
    spark: SparkSession, list_folder: str, report_path: str
) -> DataFrame:
    """Load valid lines from a folder of text detection lists and write per-file malformed line counts to `report_path`."""
    files = read_text_files(spark, list_folder)
    lines = parse_detection_lists(files)
    overwrite_table(count_lines_by_validity(files, lines), report_path)
    return lines.filter("good").select("path", "line_no", *ASCII_COLUMNS)
