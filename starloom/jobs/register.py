"""Read and update the exposure register, and import and export solutions as header text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.calibration.files import parse_solution_files
from starloom.calibration.observations import Observations
from starloom.functions.paths import SOLUTION_SUFFIX, base_name, stem
from starloom.plans.lineage import checkpoint
from starloom.plans.steps import add_columns
from starloom.sinks.heads import write_heads
from starloom.sinks.tables import publish_table, overwrite_table
from starloom.sources.files import read_text_files
from starloom.sources.storage import get_current_version_path
from starloom.sources.text import SOLUTION_CARDS, parse_solutions

# Columns that a merge adds to the register's schema if they are missing.
SOLVED_FIELDS = {"astrrms1": "double", "astrrms2": "double", "solved_at": "timestamp"}


def read_register(spark: SparkSession, register_folder: str) -> DataFrame:
    """Read the current version of the exposure register."""
    return spark.read.parquet(get_current_version_path(spark, register_folder))


def apply_solutions(
    spark: SparkSession, register_folder: str, head_folder: str, unused_path: str
) -> DataFrame:
    """Merge the pointings from solution files into the exposure register, and return the updated register.

    All other columns and exposures are left unchanged. Files that are incomplete, are out of range or have no
    matching exposure are reported at `unused_path`.
    """
    register_df = read_register(spark, register_folder)
    missing_columns = {
        name: f"CAST(NULL AS {data_type})"
        for name, data_type in SOLVED_FIELDS.items()
        if name not in register_df.columns
    }
    register_df = add_columns(register_df, **missing_columns)
    images_df = register_df.selectExpr(
        f"{base_name()} AS image", "true AS known"
    ).distinct()
    solutions_df = parse_solution_files(
        read_text_files(spark, head_folder, SOLUTION_SUFFIX)
    ).join(images_df, "image", "left")
    reason_expr = """CASE WHEN known IS NULL THEN 'no_exposure' WHEN NOT complete THEN 'incomplete'
                     WHEN abs(crval2) > 90 THEN 'out_of_range' END"""
    validated_df = checkpoint(
        add_columns(solutions_df, reason=reason_expr, solved_at="modified_at")
    )
    overwrite_table(
        validated_df.filter("reason IS NOT NULL").selectExpr(
            "head_path AS path", "reason"
        ),
        unused_path,
    )

    update_columns = [*SOLUTION_CARDS, "solved_at"]
    accepted_df = validated_df.filter("reason IS NULL").select(
        F.struct("image", *update_columns).alias("solution")
    )
    merged_df = register_df.join(
        accepted_df, F.expr(f"{base_name()} = solution.image"), "left"
    )
    updates = {name: F.coalesce(f"solution.{name}", name) for name in update_columns}
    publish_table(merged_df.withColumns(updates).drop("solution"), register_folder)
    return read_register(spark, register_folder)


def export_solutions(spark: SparkSession, data_dir: str, head_folder: str) -> DataFrame:
    """Calibrate the exposures in `data_dir` and publish a solution file for each successful calibration.

    Returns the parsed contents of the published files.
    """
    write_heads(Observations.read(spark, data_dir).solutions, head_folder)
    return parse_solutions(
        read_text_files(spark, head_folder, SOLUTION_SUFFIX)
    ).selectExpr(
        f"bigint({stem(SOLUTION_SUFFIX)}) AS exposure_id",
        f"{base_name()} AS file_name",
        *SOLUTION_CARDS,
    )
