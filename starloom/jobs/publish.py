"""Jobs that publish tables for downstream use: calibrated detections, objects, coadded maps and coverage sketches."""

from pyspark.sql import DataFrame, SparkSession

from starloom.calibration.observations import Observations
from starloom.calibration.products import (
    CATALOG_COLUMNS,
    calibrate_detections,
    merge_detections,
)
from starloom.calibration.quality import build_coverage_sketches
from starloom.functions.healpix import with_cell
from starloom.functions.paths import IMAGE_SUFFIX
from starloom.imaging.coadd import coadd
from starloom.imaging.strips import split_into_strips
from starloom.sinks.tables import overwrite_table
from starloom.sources.files import read_files
from starloom.sources.fits_headers import filter_valid_images
from starloom.sources.tables import read_tables


def publish_catalog(
    spark: SparkSession, data_dir: str, output_path: str, area_order: int = 1
) -> DataFrame:
    """Write the calibrated detections, partitioned by sky_area (the HEALPix cell at `area_order`)."""
    catalog = calibrate_detections(Observations.read(spark, data_dir)).select(
        *CATALOG_COLUMNS
    )
    # Rebalance to handle skew: sparse areas get a single file and dense areas are split across write tasks.
    rebalanced_catalog = with_cell(catalog, name="sky_area", order=area_order).hint(
        "rebalance", "sky_area"
    )
    return overwrite_table(rebalanced_catalog, output_path, "sky_area")


def publish_objects(
    spark: SparkSession, data_dir: str, objects_path: str, links_path: str
) -> DataFrame:
    """Merge calibrated detections into objects, then write the objects and the detection-to-object links."""
    objects, links = merge_detections(
        calibrate_detections(Observations.read(spark, data_dir))
    )
    overwrite_table(links, links_path)
    return overwrite_table(objects, objects_path)


def publish_coadd(
    spark: SparkSession, image_folder: str, output_path: str
) -> DataFrame:
    """Coadd the valid images in a folder and write the map, partitioned by band."""
    strips = split_into_strips(
        filter_valid_images(read_files(spark, image_folder, IMAGE_SUFFIX))
    )
    # An empty-string partition value is read back as null. Restoring it is safe because band is never null in the map.
    return overwrite_table(coadd(strips), output_path, "band").fillna({"band": ""})


def publish_coverage(spark: SparkSession, data_dir: str, output_path: str) -> DataFrame:
    """Write a mergeable sketch of the sky cells containing detections for each band and observing run."""
    return overwrite_table(
        build_coverage_sketches(
            *read_tables(spark, data_dir, "exposures", "detections")
        ),
        output_path,
    )
