"""Astrometry jobs that produce a full solution header per frame from images, catalogues or the exposures table."""

from pyspark.sql import DataFrame, SparkSession

from starloom.calibration.corrections import undistorted
from starloom.calibration.files import extract_image_detections, meets_min_snr
from starloom.calibration.full import solve_wcs
from starloom.calibration.joint import solve_joint_astrometry
from starloom.calibration.matching import CENTROID, UNSOLVED
from starloom.calibration.observations import EXPOSURE_KEY, Observations
from starloom.calibration.quality import compute_sky_positions
from starloom.calibration.settings import MatchSettings
from starloom.calibration.standalone import solve_alone
from starloom.catalog.layout import SkyLayout
from starloom.functions.paths import (
    CATALOG_SUFFIX,
    IMAGE_SUFFIX,
    SOLUTION_SUFFIX,
    stem,
    with_named_region,
)
from starloom.functions.wcs import (
    MATRIX_COLUMNS,
    SIP_CARDS,
    TPV_CARDS,
    WCS_COLUMNS,
    pixel_to_sky,
)
from starloom.imaging.segmentation import segment_strips
from starloom.imaging.settings import ExtractionSettings
from starloom.imaging.strips import split_into_strips
from starloom.jobs.extract import extract_full_catalogs, get_solutions_per_image
from starloom.plans.joins import hint_sort_merge
from starloom.plans.lineage import stash
from starloom.plans.steps import add_columns
from starloom.sinks.heads import write_sip_heads, write_tpv_heads
from starloom.sinks.tables import overwrite_table
from starloom.sources.files import read_files, read_text_files
from starloom.sources.fits_headers import checked_images
from starloom.sources.ldac import (
    read_catalogs_and_objects,
    checked_catalogs,
    read_objects,
)
from starloom.sources.tables import read_tables
from starloom.sources.text import SOLUTION_CARDS, parse_wcs_heads

COUNT_COLUMNS = ("n_reference", "n_detections", "n_matched")
FITTED_COLUMNS = (
    *CENTROID,
    "flux_auto",
    "fluxerr_auto",
    "errawin_image",
    "errbwin_image",
)


def solve_catalogs(
    spark: SparkSession,
    catalog_folder: str,
    layout_path: str,
    bounds_path: str,
    output_path: str,
    head_folder: str,
    matching: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Fit the WCS, cubic distortion and zero point of each catalogue independently, even if its header is wrong.

    A .head file with the same stem is written for each solved catalogue, and the result values are read back from
    it. One row per file is written to `output_path` and returned. Invalid names and corrupt files are reported in
    `status` and do not fail the job. Only the layout partitions required by the regions are read.
    """
    layout = SkyLayout(spark, layout_path, bounds_path)
    return overwrite_table(
        _solve_folder(catalog_folder, layout, head_folder, matching), output_path
    )


def solve_images(
    spark: SparkSession,
    image_folder: str,
    layout_path: str,
    bounds_path: str,
    output_path: str,
    head_folder: str,
    catalog_folder: str,
    extraction: ExtractionSettings = ExtractionSettings(),
    matching: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Extract and write full catalogues from FITS images, then solve them and write the solution headers.

    One row per .fits file is written to `output_path` and returned. Corrupt files report their error in `status`.
    """
    skipped_images = extract_full_catalogs(
        spark, image_folder, catalog_folder, extraction
    )
    solutions = _solve_folder(
        catalog_folder,
        SkyLayout(spark, layout_path, bounds_path),
        head_folder,
        matching,
    )
    return overwrite_table(
        get_solutions_per_image(solutions, skipped_images), output_path
    )


def export_joint_solution(spark: SparkSession, data_dir: str, head_folder: str) -> None:
    """Fit all exposures jointly and write each solved exposure's full WCS to <exposure_id>.head."""
    observations = Observations.read(spark, data_dir)
    fixed_wcs_params = observations.frames.select(
        EXPOSURE_KEY, "is_tan", "crpix1", "crpix2"
    )
    write_sip_heads(
        add_columns(
            stash(solve_joint_astrometry(observations)).join(
                fixed_wcs_params, EXPOSURE_KEY
            ),
            stem=EXPOSURE_KEY,
        ),
        head_folder,
    )


def place_detections(
    spark: SparkSession, data_dir: str, head_folder: str, output_path: str
) -> DataFrame:
    """Compute distortion-corrected sky positions for detections from the headers written by `export_joint_solution`.

    No reference stars are read and no fit is run. Each detection whose exposure has a header appears once, however
    faint. Positions beyond the projection's horizon are null. Overwrites the table at `output_path`.
    """
    headers = parse_wcs_heads(
        read_text_files(spark, head_folder, SOLUTION_SUFFIX), SIP_CARDS
    )
    frames = headers.selectExpr(
        f"try_cast({stem(SOLUTION_SUFFIX)} AS bigint) AS {EXPOSURE_KEY}",
        *WCS_COLUMNS,
        *SIP_CARDS,
    )
    detections = compute_sky_positions(
        *read_tables(spark, data_dir, "exposures", "detections")
    )
    detections_with_wcs = detections.select(
        "detection_id", EXPOSURE_KEY, *CENTROID
    ).join(stash(frames), EXPOSURE_KEY)
    sky_positions = pixel_to_sky(detections_with_wcs, *undistorted(*CENTROID))
    return overwrite_table(
        sky_positions.select("detection_id", EXPOSURE_KEY, "ra", "dec"), output_path
    )


def solve_image_headers(
    spark: SparkSession,
    image_folder: str,
    layout_path: str,
    bounds_path: str,
    output_path: str,
    head_folder: str,
) -> DataFrame:
    """Solve the WCS of FITS images using a shared distortion model per instrument, and write <stem>.head for each.

    Use this for frames with too few stars to fit their own distortion. One row per file, including corrupt files,
    is written to `output_path` and returned.
    """
    segmented_strips = segment_strips(
        split_into_strips(checked_images(read_files(spark, image_folder, IMAGE_SUFFIX)))
    )
    layout = SkyLayout(spark, layout_path, bounds_path)
    solutions = solve_wcs(
        segmented_strips.filter("first_y = 1"),
        extract_image_detections(segmented_strips),
        layout,
    )
    return _publish_solutions(solutions, IMAGE_SUFFIX, output_path, head_folder)


def solve_catalog_headers(
    spark: SparkSession,
    catalog_folder: str,
    layout_path: str,
    bounds_path: str,
    output_path: str,
    head_folder: str,
) -> DataFrame:
    """Like `solve_image_headers`, but using only extracted catalogues. Each header is named after its catalogue."""
    files = read_files(spark, catalog_folder, CATALOG_SUFFIX)
    detections = read_objects(files).withColumnRenamed("row_no", "detection_id")
    solutions = solve_wcs(
        checked_catalogs(files), detections, SkyLayout(spark, layout_path, bounds_path)
    )
    return _publish_solutions(solutions, CATALOG_SUFFIX, output_path, head_folder)


def _solve_folder(
    catalog_folder: str, layout: SkyLayout, head_folder: str, matching: MatchSettings
) -> DataFrame:
    files = read_files(layout.spark, catalog_folder)
    catalogs, objects = read_catalogs_and_objects(
        files, FITTED_COLUMNS, meets_min_snr(matching.min_snr)
    )
    solutions = solve_alone(
        catalogs, objects.withColumnRenamed("row_no", "detection_id"), layout, matching
    )
    solutions_with_stem = stash(add_columns(solutions, stem=stem(CATALOG_SUFFIX)))
    write_tpv_heads(solutions_with_stem, head_folder)
    headers = parse_wcs_heads(
        read_text_files(layout.spark, head_folder, SOLUTION_SUFFIX), TPV_CARDS
    )
    headers_with_stem = hint_sort_merge(
        add_columns(headers, stem=stem(SOLUTION_SUFFIX)).drop("path")
    )
    results = solutions_with_stem.select(
        "path", "stem", "status", *COUNT_COLUMNS, "shift_u", "shift_v"
    ).join(headers_with_stem, "stem", "left")
    return with_named_region(
        results.drop("stem").fillna(UNSOLVED, list(SOLUTION_CARDS))
    ).selectExpr(
        *(
            "path",
            f"stem || '{IMAGE_SUFFIX}' AS image",
            "status",
            *COUNT_COLUMNS,
            "crval1",
            "crval2",
            *MATRIX_COLUMNS,
        ),
        *("astrrms1", "astrrms2", "shift_u", "shift_v", *TPV_CARDS, "zeropoint"),
    )


def _publish_solutions(
    solutions: DataFrame, suffix: str, output_path: str, head_folder: str
) -> DataFrame:
    saved_solutions = overwrite_table(solutions, output_path)
    write_sip_heads(add_columns(saved_solutions, stem=stem(suffix)), head_folder)
    return saved_solutions
