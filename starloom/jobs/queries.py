"""Run the batch jobs on a data directory, writing each job's output to a new path in the shared scratch directory."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from starloom.calibration.observations import Observations
from starloom.calibration.quality import estimate_sky_coverage
from starloom.catalog.layout import build_layout, build_scratch_layout
from starloom.catalog.revisions import revise_layout
from starloom.jobs import (
    astrometry,
    calibrate,
    extract,
    load,
    publish,
    reference_catalogs,
    register,
    validate,
)
from starloom.jobs.resume import BatchedCalibration, calibrate_in_batches
from starloom.plans.lineage import new_scratch_path
from starloom.sinks.tables import publish_table
from starloom.sources.tables import read_table, table_path


def build_sky_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star catalog in balanced range partitions by sky cell, and read it back with its partition bounds."""
    output_dir = new_scratch_path(spark, "layout")
    table_name = f"sky_layout_{uuid.uuid4().hex[:12]}"
    layout = build_layout(
        spark,
        table_path(data_dir, "stars"),
        f"{output_dir}/stars",
        f"{output_dir}/bounds",
        table_name=table_name,
    )
    return layout.stars_with_bounds()


def partition_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new layout and return its partition bounds, ordered by pid."""
    output_dir = new_scratch_path(spark, "layout")
    layout = build_layout(
        spark,
        table_path(data_dir, "stars"),
        f"{output_dir}/stars",
        f"{output_dir}/bounds",
    )
    return layout.bounds().orderBy("pid")


def upsert_sky_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a layout, upsert the catalog updates into it, and read it back with its partition bounds."""
    output_dir = new_scratch_path(spark, "layout")
    layout = build_layout(
        spark,
        table_path(data_dir, "stars"),
        f"{output_dir}/stars",
        f"{output_dir}/bounds",
    )
    updates_path = table_path(data_dir, "star_updates")
    revise_layout(
        spark,
        updates_path,
        layout.table_path,
        layout.bounds_path,
        f"{output_dir}/rejected",
    )
    return layout.stars_with_bounds()


def extract_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one source catalog per valid image, and return a summary of the written files."""
    catalog_dir = new_scratch_path(spark, "catalogs")
    extract.extract_catalogs(spark, table_path(data_dir, "image_files"), catalog_dir)
    return extract.read_catalog_summaries(spark, catalog_dir)


def extract_full_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full catalog for every valid image, and read its sources back."""
    catalog_dir = new_scratch_path(spark, "catalogs")
    extract.extract_full_catalogs(
        spark, table_path(data_dir, "image_files"), catalog_dir
    )
    return extract.read_catalog_rows(spark, catalog_dir).drop("flags_weight")


def calibrate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run validation, source detection and calibration on every FITS image."""
    layout = build_scratch_layout(spark, table_path(data_dir, "stars"))
    image_dir = table_path(data_dir, "image_files")
    output_dir = new_scratch_path(spark, "solutions")
    return calibrate.calibrate_images(
        spark, image_dir, layout.table_path, layout.bounds_path, output_dir
    )


def calibrate_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate images from their extracted catalogs."""
    layout = build_scratch_layout(spark, table_path(data_dir, "stars"))
    catalog_dir = table_path(data_dir, "catalog_files")
    output_dir = new_scratch_path(spark, "solutions")
    return calibrate.calibrate_catalogs(
        spark, catalog_dir, layout.table_path, layout.bounds_path, output_dir
    )


def extract_then_calibrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract catalogs from the images, then calibrate using only the written catalog files."""
    layout = build_scratch_layout(spark, table_path(data_dir, "stars"))
    catalog_dir = new_scratch_path(spark, "catalogs")
    output_dir = new_scratch_path(spark, "solutions")
    skipped_df = extract.extract_catalogs(
        spark, table_path(data_dir, "image_files"), catalog_dir
    )
    solutions_df = calibrate.calibrate_catalogs(
        spark, catalog_dir, layout.table_path, layout.bounds_path, output_dir
    )
    return extract.get_solutions_per_image(
        solutions_df, skipped_df.filter(f"reason = '{extract.NO_REGION}'")
    )


def solve_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve each extracted catalog independently, and read its WCS, distortion and zero point back from its header."""
    layout = build_scratch_layout(spark, table_path(data_dir, "stars"))
    output_dir = new_scratch_path(spark, "solved")
    paths = (
        layout.table_path,
        layout.bounds_path,
        f"{output_dir}/solutions",
        f"{output_dir}/heads",
    )
    return astrometry.solve_catalogs(
        spark, table_path(data_dir, "catalog_files"), *paths
    )


def solve_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the full catalog of each FITS image, and use it to solve the WCS, distortion and zero point."""
    layout = build_scratch_layout(spark, table_path(data_dir, "stars"))
    output_dir = new_scratch_path(spark, "solved")
    paths = (
        layout.table_path,
        layout.bounds_path,
        f"{output_dir}/solutions",
        f"{output_dir}/heads",
        f"{output_dir}/catalogs",
    )
    return astrometry.solve_images(spark, table_path(data_dir, "image_files"), *paths)


def apply_joint_solution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the joint solution as header files, and use them to compute sky coordinates for the detections."""
    output_dir = new_scratch_path(spark, "joint")
    astrometry.export_joint_solution(spark, data_dir, f"{output_dir}/heads")
    return astrometry.place_detections(
        spark, data_dir, f"{output_dir}/heads", f"{output_dir}/positions"
    )


def solve_image_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve the full WCS of every FITS image using pattern matching, a linear fit and a shared distortion model."""
    layout = build_scratch_layout(spark, table_path(data_dir, "stars"))
    output_dir = new_scratch_path(spark, "headers")
    paths = (
        layout.table_path,
        layout.bounds_path,
        f"{output_dir}/solutions",
        f"{output_dir}/heads",
    )
    return astrometry.solve_image_headers(
        spark, table_path(data_dir, "image_files"), *paths
    )


def solve_catalog_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve the full WCS of every image from its extracted catalog."""
    layout = build_scratch_layout(spark, table_path(data_dir, "stars"))
    output_dir = new_scratch_path(spark, "headers")
    paths = (
        layout.table_path,
        layout.bounds_path,
        f"{output_dir}/solutions",
        f"{output_dir}/heads",
    )
    return astrometry.solve_catalog_headers(
        spark, table_path(data_dir, "catalog_files"), *paths
    )


def validate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the images and quarantine the invalid ones."""
    return validate.validate_images(
        spark,
        table_path(data_dir, "image_files"),
        new_scratch_path(spark, "quarantine"),
    )


def validate_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the extracted catalogs and quarantine the invalid ones."""
    return validate.validate_catalogs(
        spark,
        table_path(data_dir, "catalog_files"),
        new_scratch_path(spark, "quarantine"),
    )


def read_ldac_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all FITS-LDAC catalogs into a single DataFrame of detections."""
    return load.load_ldac_detections(
        spark,
        table_path(data_dir, "catalog_files"),
        new_scratch_path(spark, "unreadable"),
    )


def read_ascii_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all ASCII detection lists into a single DataFrame."""
    return load.load_ascii_detections(
        spark,
        table_path(data_dir, "ascii_files"),
        new_scratch_path(spark, "line-report"),
    )


def write_reference_ldac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one reference catalog per region, and read the files back."""
    catalog_dir = new_scratch_path(spark, "reference-catalogs")
    regions_path = table_path(data_dir, "sky_regions")
    stars_path = table_path(data_dir, "stars")
    index_df = reference_catalogs.write_region_catalogs(
        spark, regions_path, stars_path, catalog_dir
    )
    return reference_catalogs.read_reference_catalogs(index_df, catalog_dir)


def pair_catalogs_with_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each extracted catalog with a newly written reference catalog for its region."""
    catalog_dir = table_path(data_dir, "catalog_files")
    stars_path = table_path(data_dir, "stars")
    return reference_catalogs.pair_catalogs_with_references(
        spark, catalog_dir, stars_path, new_scratch_path(spark, "reference-catalogs")
    )


def convert_reference_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the CSV star lists to reference catalogs, and read the files back."""
    catalog_dir = new_scratch_path(spark, "reference-catalogs")
    bad_lines_path = new_scratch_path(spark, "bad-lines")
    index_df = reference_catalogs.convert_star_lists(
        spark, table_path(data_dir, "csv_files"), catalog_dir, bad_lines_path
    )
    return reference_catalogs.read_reference_catalogs(index_df, catalog_dir)


def resume_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure between writing a batch and marking it finished, then resume from the persisted state."""
    output_dir = new_scratch_path(spark, "batches")
    interrupted_job = BatchedCalibration(Observations.read(spark, data_dir), output_dir)
    interrupted_job.store(0)
    interrupted_job.mark_finished(0)
    interrupted_job.store(1)
    return calibrate_in_batches(spark, data_dir, output_dir)


def write_solution_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a solution file for each calibrated exposure, and read the files back."""
    return register.export_solutions(spark, data_dir, new_scratch_path(spark, "heads"))


def apply_solutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the exposure register and merge the solution files into it."""
    output_dir = new_scratch_path(spark, "register")
    publish_table(read_table(spark, data_dir, "exposures"), f"{output_dir}/exposures")
    merged_df = register.apply_solutions(
        spark,
        f"{output_dir}/exposures",
        table_path(data_dir, "head_files"),
        f"{output_dir}/unused",
    )
    return merged_df.select(
        "exposure_id", "path", "crval1", "crval2", *register.SOLVED_FIELDS
    )


def calibrated_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all detections with corrected positions, calibrated magnitudes and matched star IDs."""
    return publish.publish_catalog(
        spark, data_dir, new_scratch_path(spark, "catalog")
    ).drop("sky_area")


def merge_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge detections across all exposures into objects, and publish them."""
    output_dir = new_scratch_path(spark, "objects")
    return publish.publish_objects(
        spark, data_dir, f"{output_dir}/objects", f"{output_dir}/links"
    )


def coadd_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one background-subtracted coadd per band."""
    return publish.publish_coadd(
        spark, table_path(data_dir, "image_files"), new_scratch_path(spark, "coadd")
    )


def approx_sky_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish coverage sketches, and use them to estimate the number of distinct sky cells with detections."""
    return estimate_sky_coverage(
        publish.publish_coverage(spark, data_dir, new_scratch_path(spark, "coverage"))
    )
