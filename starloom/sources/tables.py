"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.plans.session import settings, get_parallelism

# Reference star columns required for calibration, in the order they appear in CSV star lists.
REFERENCE_COLUMNS = (
    "ra",
    "dec",
    "ra_error",
    "dec_error",
    "ref_epoch",
    "phot_g_mean_flux",
    "phot_g_mean_flux_error",
    "phot_g_mean_mag",
)

# Source extraction output for each detection: nine measurements and two flag bitmasks.
MEASURE_COLUMNS = (
    "x_image",
    "y_image",
    "xwin_image",
    "ywin_image",
    "flux_auto",
    "fluxerr_auto",
    "errawin_image",
    "errbwin_image",
    "errthetawin_image",
)
FLAG_COLUMNS = ("flags", "flags_weight")

REFERENCE_FIELDS = ", ".join(f"{name} double" for name in REFERENCE_COLUMNS)
EXTRACTOR_FIELDS = ", ".join(
    [f"{name} double" for name in MEASURE_COLUMNS]
    + [f"{name} int" for name in FLAG_COLUMNS]
)
BINARY_FILE_SCHEMA = "path string, modified_at timestamp, content binary"
TEXT_FILE_SCHEMA = "path string, modified_at timestamp, content string"

SCHEMAS = {
    "stars": f"source_id bigint, {REFERENCE_FIELDS}",
    "star_updates": f"update_id bigint, source_id bigint, change_kind string, {REFERENCE_FIELDS}, issued_at timestamp",
    "sky_ranges": "pid bigint, first_hid bigint, last_hid bigint",
    "sky_regions": "path string, center_ra double, center_dec double, radius double, requested_at timestamp",
    "exposures": """
        exposure_id bigint, path string, field_id bigint, naxis1 int, naxis2 int, ctype1 string, ctype2 string,
        crval1 double, crval2 double, crpix1 double, crpix2 double,
        cd1_1 double, cd1_2 double, cd2_1 double, cd2_2 double,
        band string, qrunid string, exptime double, airmass double, photflag boolean, observed_at timestamp,
        remarks string""",
    "detections": f"""
        detection_id bigint, exposure_id bigint, {EXTRACTOR_FIELDS}, extracted_at timestamp, is_artifact int""",
    "source_profiles": "profile_id bigint, iso_areas array<int>, peak_ratio double, seeing double, is_star int",
    "image_files": BINARY_FILE_SCHEMA,
    "catalog_files": BINARY_FILE_SCHEMA,
    "csv_files": TEXT_FILE_SCHEMA,
    "ascii_files": TEXT_FILE_SCHEMA,
    "head_files": TEXT_FILE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a Parquet table with an explicit schema."""
    # Cap partition discovery parallelism; Spark would otherwise start one listing task per partition directory.
    discovery_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_parallelism(spark)
        )
    }
    with settings(spark, discovery_conf):
        return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in `SCHEMAS` from a data directory."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from a data directory."""
    return [read_table(spark, data_dir, name) for name in names]
