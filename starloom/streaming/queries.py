"""Queries that replay a data directory's tables through the streaming jobs, restarting after each input batch."""

from pyspark.sql import DataFrame, SparkSession

from starloom.catalog.layout import SkyLayout, build_scratch_layout
from starloom.plans.lineage import new_scratch_path
from starloom.sources.tables import read_table, table_path
from starloom.streaming.monitoring import DetectionRates, ExtractionDelays, FieldVisits
from starloom.streaming.solving import ConeCounts, ExposureShifts, ImageCalibration


def stream_image_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each image as it arrives and return the solutions."""
    return ImageCalibration(
        spark, *_new_stream_paths(spark), _build_star_layout(spark, data_dir)
    ).replay(data_dir)


def stream_cone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stars in each requested region, processing each request once as it arrives."""
    return ConeCounts(
        spark, *_new_stream_paths(spark), _build_star_layout(spark, data_dir)
    ).replay(data_dir)


def stream_exposure_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each exposure's pointing solution, updating it as detections arrive."""
    exposures = read_table(spark, data_dir, "exposures")
    return ExposureShifts(
        spark, *_new_stream_paths(spark), exposures, _build_star_layout(spark, data_dir)
    ).replay(data_dir)


def stream_detection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections per hour of extraction."""
    return DetectionRates(spark, *_new_stream_paths(spark)).replay(data_dir)


def stream_field_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise incoming exposures into visits per field."""
    return FieldVisits(spark, *_new_stream_paths(spark)).replay(data_dir)


def stream_extraction_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exposures, flagging those with no detections extracted within an hour."""
    return ExtractionDelays(spark, *_new_stream_paths(spark)).replay(data_dir)


def _build_star_layout(spark: SparkSession, data_dir: str) -> SkyLayout:
    return build_scratch_layout(spark, table_path(data_dir, "stars"))


def _new_stream_paths(spark: SparkSession) -> tuple[str, str]:
    scratch_dir = new_scratch_path(spark, "stream")
    return f"{scratch_dir}/inbox", f"{scratch_dir}/output"
