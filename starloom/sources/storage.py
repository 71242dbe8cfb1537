"""Direct filesystem access to Spark paths, for individual files that Spark has no writer for."""

import json
import re
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

# A published directory stores each run's files in a subdirectory. This file points to the current one.
POINTER_FILE = "_CURRENT"

# Filenames rejected by the filesystem are shortened. This subdirectory holds JSON maps from short to full names.
NAMES_FOLDER = "_names"

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with the scheme and authority Spark would use, so that it resolves identically in every task."""
    context = spark.sparkContext
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(context._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def resolve_filesystem(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to an Arrow filesystem and the path within it."""
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", qualified_path, re.DOTALL
    ).groups("")
    return fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, fs_path = resolve_filesystem(qualify_path(spark, path))
    return filesystem.get_file_info(fs_path).type != fs.FileType.NotFound


def get_current_version_path(spark: SparkSession, directory: str) -> str:
    """Return the path of the latest published version, or of the directory itself if it has no pointer file."""
    qualified_path = qualify_path(spark, directory)
    filesystem, pointer_path = resolve_filesystem(f"{qualified_path}/{POINTER_FILE}")
    if not filesystem.get_file_info(pointer_path).is_file:
        return qualified_path
    with filesystem.open_input_stream(pointer_path) as stream:
        return f"{qualified_path}/{stream.read().decode().strip()}"


def read_name_mapping(filesystem: fs.FileSystem, directory: str) -> dict[str, str]:
    """Read a directory's mapping from shortened filenames to full filenames."""
    name_mapping = {}
    for mapping_file in filesystem.get_file_info(
        fs.FileSelector(f"{directory}/{NAMES_FOLDER}", allow_not_found=True)
    ):
        with filesystem.open_input_stream(mapping_file.path) as stream:
            name_mapping.update(json.loads(stream.read()))
    return name_mapping
