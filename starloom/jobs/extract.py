"""Jobs that extract one FITS-LDAC source catalogue per image from a folder of FITS images."""

from pyspark.sql import DataFrame, SparkSession

from starloom.calibration.matching import UNSOLVED
from starloom.functions.paths import (
    CATALOG_SUFFIX,
    IMAGE_SUFFIX,
    base_name,
    image_stem,
    format_region_name,
    stem,
    with_named_region,
)
from starloom.functions.wcs import with_sky_disc
from starloom.imaging.extraction import extract_sources
from starloom.imaging.segmentation import measure_sources, segment_strips
from starloom.imaging.settings import DEFAULT_SETTINGS, ExtractionSettings
from starloom.imaging.strips import split_into_strips
from starloom.plans.lineage import checkpoint
from starloom.plans.steps import add_columns, aggregate_by
from starloom.sinks.ldac import EXTRACTED_TABLE, write_catalogs
from starloom.sinks.tables import overwrite_table
from starloom.sources.files import read_files
from starloom.sources.fits_headers import checked_images
from starloom.sources.ldac import read_objects
from starloom.sources.text import SOLUTION_CARDS

SKIPPED_TABLE = "_reports/skipped"
# Skip reason for a valid image whose midpoint or corner lies beyond the horizon of its projection.
NO_REGION = "no_region"

# Catalogue columns as expressions over source measurements. The centroid error ellipse is the source ellipse / SNR.
CATALOG_COLUMN_MAP = {
    "x_image": "x",
    "y_image": "y",
    "xwin_image": "x",
    "ywin_image": "y",
    "flux_auto": "flux",
    "fluxerr_auto": "flux_error",
    "errawin_image": "semi_major * flux_error / flux",
    "errbwin_image": "semi_minor * flux_error / flux",
    "errthetawin_image": "degrees(atan2(2 * xy, x2 - y2)) / 2",
    "flags_weight": "0",
}


def extract_catalogs(
    spark: SparkSession, image_folder: str, catalog_folder: str
) -> DataFrame:
    """Detect the sources in each valid image and write them to stem#ra#dec#radius.ldac.

    The file name encodes the image's sky region and the file embeds its header, so calibration no longer
    needs the images. Catalogues from earlier runs are replaced. Skipped files and their reasons are
    written to the `_reports/skipped` table alongside the catalogues, and that table is returned.
    """
    segmented_strips = segment_strips(
        split_into_strips(_read_images(spark, image_folder))
    )
    return _publish_catalogs(
        segmented_strips.filter("first_y = 1"),
        add_columns(measure_sources(segmented_strips), **CATALOG_COLUMN_MAP),
        catalog_folder,
    )


def extract_full_catalogs(
    spark: SparkSession,
    image_folder: str,
    catalog_folder: str,
    extraction: ExtractionSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Like `extract_catalogs`, but with deblending, cleaning, windowed centroids, centroid errors and Kron fluxes."""
    images = _read_images(spark, image_folder)
    sources = extract_sources(
        images.filter("fault IS NULL").drop("image_header"), extraction
    )
    return _publish_catalogs(
        checkpoint(images.drop("content")), checkpoint(sources), catalog_folder
    )


def read_catalog_rows(spark: SparkSession, catalog_folder: str) -> DataFrame:
    """Read all sources from a catalogue folder, keyed by image stem and row_no."""
    objects = read_objects(read_files(spark, catalog_folder, CATALOG_SUFFIX))
    return objects.selectExpr(f"{image_stem()} AS stem", *objects.columns[1:])


def read_catalog_summaries(spark: SparkSession, catalog_folder: str) -> DataFrame:
    """Return the sky region, source count, total flux and mean source position of each catalogue in a folder."""
    files = read_files(spark, catalog_folder, CATALOG_SUFFIX)
    summaries = aggregate_by(
        read_objects(files).unionByName(files.select("path"), allowMissingColumns=True),
        ["path"],
        n_sources="count(row_no)",
        total_flux="sum(flux_auto)",
        mean_x="avg(xwin_image)",
        mean_y="avg(ywin_image)",
    )
    return with_named_region(summaries).select(
        "stem", "center_ra", "center_dec", "radius", *summaries.columns[1:]
    )


def get_solutions_per_image(
    solutions: DataFrame, skipped_images: DataFrame
) -> DataFrame:
    """Return catalogue solutions keyed by image name, plus an unsolved row for each skipped image."""
    image_solutions = solutions.selectExpr(
        f"{image_stem()} || '{IMAGE_SUFFIX}' AS image", "* EXCEPT (path, image)"
    )
    unsolved_images = skipped_images.selectExpr(
        f"{base_name()} AS image",
        f"if(reason = '{NO_REGION}', 'no_reference', reason) AS status",
        *(f"0L AS {name}" for name in image_solutions.columns if name.startswith("n_")),
        *(f"{UNSOLVED}D AS {name}" for name in SOLUTION_CARDS),
    )
    return image_solutions.unionByName(unsolved_images, allowMissingColumns=True)


def _read_images(spark: SparkSession, image_folder: str) -> DataFrame:
    images = checked_images(read_files(spark, image_folder, IMAGE_SUFFIX))
    return add_columns(images, image_header="substring(content, 1, int(data_offset))")


def _publish_catalogs(
    images: DataFrame, sources: DataFrame, catalog_folder: str
) -> DataFrame:
    frames = add_columns(
        with_sky_disc(images),
        name=format_region_name(
            stem(IMAGE_SUFFIX), "center_ra", "center_dec", "radius"
        ),
        reason=f"coalesce(fault, if(radius IS NULL, '{NO_REGION}', NULL))",
    )
    version_path = write_catalogs(
        frames.filter("reason IS NULL"),
        sources,
        "source_no",
        EXTRACTED_TABLE,
        catalog_folder,
    )
    return overwrite_table(
        frames.filter("reason IS NOT NULL").select("path", "reason"),
        f"{version_path}/{SKIPPED_TABLE}",
    )
