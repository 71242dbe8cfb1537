"""Read whole files into DataFrames with path, modified_at and content columns."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from starloom.functions.paths import (
    CATALOG_SUFFIX,
    IMAGE_SUFFIX,
    SOLUTION_SUFFIX,
    base_name,
    has_suffix,
    stem,
)
from starloom.plans.lineage import checkpoint
from starloom.plans.session import get_parallelism
from starloom.sources.storage import (
    get_current_version_path,
    read_name_mapping,
    resolve_filesystem,
)
from starloom.sources.tables import BINARY_FILE_SCHEMA, read_parquet

PACKED_SUFFIX = ".parquet"

# Files with these prefixes are skipped as metadata unless they have a data file suffix.
HIDDEN_PREFIXES = ("_", ".")
DATA_SUFFIXES = (IMAGE_SUFFIX, CATALOG_SUFFIX, SOLUTION_SUFFIX, ".csv", ".txt")

# Maximum input size per task, estimated cost of opening a file, and target size of each Arrow batch.
TASK_BYTES = 128 << 20
FILE_OPEN_COST_BYTES = 64 << 10
BATCH_BYTES = 2 << 20

LISTING_SCHEMA = "path string, modified_at timestamp, stored_name string, task int"


def list_files(spark: SparkSession, location: str, suffix: str = "") -> DataFrame:
    """List the files (path, modified_at, stored_name) at a qualified location, in partitions balanced by file size.

    The folder is listed once. Files are spread across all cores, and the task count grows with the total size.
    """
    list_batches = partial(_list_file_batches, location, suffix, get_parallelism(spark))
    listing = checkpoint(
        spark.range(1, numPartitions=1).mapInArrow(list_batches, LISTING_SCHEMA)
    )
    n_tasks = listing.selectExpr("coalesce(max(task), 0) + 1").first()[0]
    return listing.repartitionById(n_tasks, "task").drop("task")


def read_files(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Read the files in `folder` whose names end in `suffix`, with their bytes in the `content` column.

    The folder contains individual files or, if its path ends in .parquet, a single Parquet table with
    the same columns as the result. Packing files into a table avoids millions of small reads.
    """
    if folder.rstrip("/").endswith(PACKED_SUFFIX):
        files = read_parquet(spark, folder, BINARY_FILE_SCHEMA)
        return files.filter(has_suffix(suffix)) if suffix else files
    location = get_current_version_path(spark, folder)
    return list_files(spark, location, suffix).mapInArrow(
        partial(_read_file_batches, location), BINARY_FILE_SCHEMA
    )


def read_text_files(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Like `read_files`, but decode `content` as UTF-8 text."""
    return read_files(spark, folder, suffix).selectExpr(
        "path", "modified_at", "string(content) AS content"
    )


def get_image_listing(files: DataFrame) -> DataFrame:
    """Return the path, name, stem, size and modification time of each FITS image, without validating its content."""
    return files.filter(has_suffix(IMAGE_SUFFIX)).selectExpr(
        "path",
        f"{base_name()} AS name",
        f"{stem(IMAGE_SUFFIX)} AS stem",
        "bigint(length(content)) AS n_bytes",
        "modified_at",
    )


def _list_file_batches(
    location: str, suffix: str, min_tasks: int, _: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def is_input_file(file: fs.FileInfo) -> bool:
        name = file.base_name
        is_data = name.endswith(DATA_SUFFIXES) or not name.startswith(HIDDEN_PREFIXES)
        return file.is_file and name.endswith(suffix) and is_data

    filesystem, folder = resolve_filesystem(location)
    files = list(
        filter(is_input_file, filesystem.get_file_info(fs.FileSelector(folder)))
    )
    if not files:
        return
    name_mapping = read_name_mapping(filesystem, folder)
    costs = np.array(
        [min(file.size + FILE_OPEN_COST_BYTES, TASK_BYTES) for file in files]
    )
    task_bins = (np.cumsum(costs) - costs) // min(TASK_BYTES, costs.sum() / min_tasks)
    yield pa.record_batch(
        {
            "path": [
                f"{location}/{name_mapping.get(file.base_name, file.base_name)}"
                for file in files
            ],
            "modified_at": pa.array(
                [file.mtime for file in files], pa.timestamp("us", "UTC")
            ),
            "stored_name": [file.base_name for file in files],
            "task": np.unique(task_bins, return_inverse=True)[1].astype(np.int32),
        }
    )


def _read_file_batches(
    location: str, listings: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = resolve_filesystem(location)
    for listing in listings:
        contents, buffered_bytes = [], 0
        for n_read, name in enumerate(listing["stored_name"].to_pylist(), 1):
            with filesystem.open_input_stream(
                f"{folder}/{name}", compression=None
            ) as stream:
                contents.append(stream.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= BATCH_BYTES or n_read == len(listing):
                files = listing[n_read - len(contents) : n_read].drop_columns(
                    "stored_name"
                )
                yield files.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0
