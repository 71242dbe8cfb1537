"""Versioned folders of named files, written by tasks and published atomically.

Each run writes a new version (an edition) to its own subfolder, then updates the `_CURRENT` pointer
file. Readers see either the old version or the new one, never a mixture or a partial file. A run deletes
only its own output: its staging files, and its whole version if it fails. Earlier versions are
left to the storage retention policy.
"""

import errno
import hashlib
import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import PurePosixPath

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from starloom.plans.session import BATCH_SETTINGS, settings
from starloom.sources.storage import (
    NAMES_FOLDER,
    POINTER_FILE,
    resolve_filesystem,
    qualify_path,
)

# Subfolder for in-progress files. Each run creates its own and deletes it at the end.
STAGING_FOLDER = "_drafts"

Renderer = Callable[[Iterator[dict]], Iterable[bytes]]


def concatenate(parts: Iterator[dict]) -> Iterable[bytes]:
    """Render a file by streaming the `content` of each part in order."""
    return (part["content"] for part in parts)


@contextmanager
def new_edition(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new subfolder to write to, and commit it as the current version if the block succeeds."""
    root = qualify_path(spark, folder)
    edition = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    filesystem, path = resolve_filesystem(root)
    filesystem.create_dir(f"{path}/{edition}/{STAGING_FOLDER}")
    try:
        yield f"{root}/{edition}"
    except Exception:
        # Tasks being cancelled may still have files open. Don't let a cleanup failure mask the job's error.
        with suppress(OSError):
            filesystem.delete_dir(f"{path}/{edition}")
        raise
    filesystem.move(
        _write_temp_file(filesystem, f"{path}/{edition}", [f"{edition}\n".encode()]),
        f"{path}/{POINTER_FILE}",
    )
    filesystem.delete_dir(f"{path}/{edition}/{STAGING_FOLDER}")


def publish_files(parts: DataFrame, folder: str, render: Renderer = concatenate) -> str:
    """Publish one file per `name` as a new version of `folder`, and return the version's path.

    `render` converts each name's rows, ordered by `part_no`, to bytes. Input and output are streamed, so
    no file has to fit in memory. A name that is too long for the filesystem is replaced by its hash, and
    `read_files` restores the original.
    """
    with new_edition(parts.sparkSession, folder) as edition, settings(
        parts.sparkSession, BATCH_SETTINGS
    ):
        sorted_parts = parts.repartition("name").sortWithinPartitions("name", "part_no")
        sorted_parts.mapInArrow(
            partial(_write_files, edition, render), "name string"
        ).collect()
    return edition


def _write_files(
    edition: str, render: Renderer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = resolve_filesystem(edition)
    rows = (row for batch in batches for row in batch.to_pylist())
    name_mapping = {}
    for name, parts in groupby(rows, itemgetter("name")):
        if "/" in name:
            raise ValueError(f"A file name must not hold a slash: {name!r}")
        temp_path = _write_temp_file(filesystem, folder, render(parts))
        try:
            filesystem.move(temp_path, f"{folder}/{name}")
        except OSError as error:
            if error.errno != errno.ENAMETOOLONG:
                raise
            hashed_name = (
                hashlib.sha256(name.encode()).hexdigest() + PurePosixPath(name).suffix
            )
            filesystem.move(temp_path, f"{folder}/{hashed_name}")
            name_mapping[hashed_name] = name
    if name_mapping:
        filesystem.create_dir(f"{folder}/{NAMES_FOLDER}")
        write_file(
            edition,
            f"{NAMES_FOLDER}/{TaskContext.get().partitionId()}.json",
            [json.dumps(name_mapping).encode()],
        )
    return iter(())


def write_file(edition: str, name: str, chunks: Iterable[bytes]) -> None:
    """Write one file to an uncommitted version, overwriting any copy from an earlier task attempt."""
    filesystem, folder = resolve_filesystem(edition)
    filesystem.move(_write_temp_file(filesystem, folder, chunks), f"{folder}/{name}")


def _write_temp_file(
    filesystem: fs.FileSystem, edition: str, chunks: Iterable[bytes]
) -> str:
    """Write a staging file for the caller to rename, so failed or retried tasks never expose a partial file."""
    temp_path = f"{edition}/{STAGING_FOLDER}/{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
    return temp_path
