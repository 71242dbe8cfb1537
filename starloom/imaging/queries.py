"""Pixel-level and source-level queries over the images in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starloom.imaging import (
    background,
    centroids,
    cleaning,
    deblending,
    extraction,
    photometry,
    pixels,
    segmentation,
)
from starloom.imaging.strips import split_into_strips
from starloom.sources.fits_headers import filter_valid_images
from starloom.sources.queries import image_files
from starloom.sources.tables import read_table


def image_pixel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-image pixel statistics for quality control."""
    return pixels.compute_pixel_stats(_read_strips(spark, data_dir))


def mesh_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sky level and noise for each mesh of each image."""
    return background.estimate_mesh_background(_read_strips(spark, data_dir))


def clipped_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a background map, clipping outliers to avoid bias from bright sources."""
    return background.estimate_clipped_background(_read_strips(spark, data_dir))


def smooth_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the detection filter to every pixel."""
    return pixels.smooth_pixels(_read_strips(spark, data_dir))


def threshold_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pixels above the local detection threshold."""
    return pixels.threshold_pixels(_read_strips(spark, data_dir))


def label_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label above-threshold pixels with the source they belong to."""
    return segmentation.label_pixels(_read_strips(spark, data_dir))


def detect_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the sources in each image and return their positions and fluxes."""
    sources = segmentation.detect_sources(_read_strips(spark, data_dir))
    return sources.select(
        "path", "source_no", "n_pixels", "x", "y", "flux", "flux_error", "peak"
    )


def source_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's second moments, semi-axes, and saturation and truncation flags."""
    sources = segmentation.detect_sources(_read_strips(spark, data_dir))
    return sources.select(
        "path", "source_no", "x2", "y2", "xy", "semi_major", "semi_minor", "flags"
    )


def deblend_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split blended sources into their individual objects."""
    return deblending.deblend(_read_strips(spark, data_dir))


def clean_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge spurious detections in a brighter neighbour's wings into that neighbour and return the remaining sources."""
    return cleaning.clean_sources(_read_strips(spark, data_dir))


def windowed_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine source positions using a Gaussian window."""
    return centroids.compute_windowed_centroids(_read_strips(spark, data_dir))


def centroid_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error ellipse of each windowed centroid."""
    return centroids.compute_centroid_errors(_read_strips(spark, data_dir))


def aperture_photometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each source's flux in a circular aperture five pixels in diameter."""
    return photometry.aperture_photometry(_read_strips(spark, data_dir))


def kron_photometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each source's total flux in an adaptive elliptical (Kron) aperture."""
    return photometry.kron_photometry(_read_strips(spark, data_dir))


def extract_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each image's full catalogue: deblended, cleaned sources with windowed centroids and Kron fluxes."""
    return extraction.extract_sources(filter_valid_images(image_files(spark, data_dir)))


def forced_photometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the flux at each catalogue star's position in each image."""
    images = filter_valid_images(image_files(spark, data_dir))
    return photometry.forced_photometry(
        images, split_into_strips(images), read_table(spark, data_dir, "stars")
    )


def _read_strips(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_into_strips(filter_valid_images(image_files(spark, data_dir)))
