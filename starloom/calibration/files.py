"""Calibrate frames read from FITS images or from the catalogues extracted from them."""

from pyspark.sql import DataFrame

from starloom.calibration.frames import get_frame_discs, filter_usable_frames
from starloom.calibration.matching import (
    CENTROID,
    MIN_SNR,
    SOLUTION_COLUMNS,
    UNSOLVED,
    project_detections,
    solve_pointing,
)
from starloom.catalog.layout import SkyLayout
from starloom.functions.numbers import double, is_finite, is_positive
from starloom.functions.paths import IMAGE_SUFFIX, SOLUTION_SUFFIX, base_name, stem
from starloom.functions.wcs import WCS_COLUMNS, with_sky_disc
from starloom.imaging.segmentation import measure_sources, segment_strips
from starloom.imaging.strips import split_into_strips
from starloom.operators.cones import CONE_COLUMNS
from starloom.plans.joins import broadcast_if_small
from starloom.plans.lineage import checkpoint
from starloom.plans.steps import Sql, add_columns
from starloom.sources.fits_headers import checked_images
from starloom.sources.ldac import read_catalogs_and_objects
from starloom.sources.text import SOLUTION_CARDS, parse_solutions

FRAME_COLUMNS = ("path", "fault", "radius", *CONE_COLUMNS, *WCS_COLUMNS)


def meets_min_snr(min_snr: float = MIN_SNR) -> Sql:
    """Return a SQL predicate for catalogue rows whose flux is at least `min_snr` times its error."""
    return f"{is_finite('flux_auto')} AND {is_positive('fluxerr_auto')} AND flux_auto >= {double(min_snr)} * fluxerr_auto"


def solve_images(
    files: DataFrame, layout: SkyLayout, center: str = "crval"
) -> DataFrame:
    """Validate, detect and calibrate, returning image, modified_at and `SOLUTION_COLUMNS` per file, valid or not.

    The reference star search is centred on the header's "crval" or the image's "midpoint". Files are read once.
    """
    if center not in ("crval", "midpoint"):
        raise ValueError(f"The center must be 'crval' or 'midpoint', not {center!r}.")
    segmented = segment_strips(split_into_strips(checked_images(files)))
    frames = with_sky_disc(segmented.filter("first_y = 1"))
    if center == "crval":
        frames = add_columns(
            frames.drop("center_ra", "center_dec"),
            center_ra="crval1",
            center_dec="crval2",
        )
    frames = frames.selectExpr(*FRAME_COLUMNS, f"{base_name()} AS image", "modified_at")
    return _solve(frames, extract_image_detections(segmented), layout).select(
        "image", "modified_at", *SOLUTION_COLUMNS
    )


def extract_image_detections(segmented: DataFrame) -> DataFrame:
    """Measure the sources in segmented images and map them to the detection schema used by calibration."""
    return measure_sources(segmented).selectExpr(
        *("path", "source_no AS detection_id", "x AS xwin_image", "y AS ywin_image"),
        *("flux AS flux_auto", "flux_error AS fluxerr_auto"),
    )


def solve_catalogs(files: DataFrame, layout: SkyLayout) -> DataFrame:
    """Calibrate from extracted catalogues, returning path, image and `SOLUTION_COLUMNS` per file, valid or not."""
    catalogs, objects = read_catalogs_and_objects(
        files, (*CENTROID, "flux_auto", "fluxerr_auto"), meets_min_snr()
    )
    frames = catalogs.selectExpr(*FRAME_COLUMNS, f"stem || '{IMAGE_SUFFIX}' AS image")
    detections = objects.withColumnRenamed("row_no", "detection_id")
    return _solve(frames, detections, layout).select("path", "image", *SOLUTION_COLUMNS)


def parse_solution_files(head_files: DataFrame) -> DataFrame:
    """Parse solution files and add the base name of the corresponding `image`."""
    solutions = add_columns(
        parse_solutions(head_files),
        image=f"{stem(SOLUTION_SUFFIX)} || '{IMAGE_SUFFIX}'",
    )
    return solutions.filter("image IS NOT NULL").withColumnRenamed("path", "head_path")


def get_recorded_solutions(exposures: DataFrame, head_files: DataFrame) -> DataFrame:
    """Join each exposure to its solution file's values, with a status of ok, incomplete or no_file."""
    images = exposures.selectExpr("exposure_id", f"{base_name()} AS image")
    return images.join(parse_solution_files(head_files), "image", "left").selectExpr(
        "exposure_id",
        "image",
        "CASE WHEN complete THEN 'ok' WHEN NOT complete THEN 'incomplete' ELSE 'no_file' END AS status",
        *(f"coalesce({name}, {UNSOLVED}) AS {name}" for name in SOLUTION_CARDS),
    )


def _solve(frames: DataFrame, detections: DataFrame, layout: SkyLayout) -> DataFrame:
    frames = checkpoint(frames)
    search_result = layout.search(get_frame_discs(frames, "path"))
    projected = project_detections(
        detections.filter(meets_min_snr()),
        broadcast_if_small(filter_usable_frames(frames)),
        "path",
    )
    return solve_pointing(
        frames, projected, search_result.nearby(), search_result.counts("path"), "path"
    )
