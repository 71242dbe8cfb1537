"""A Parquet table partitioned by batch id, for jobs that may replay a batch after a restart."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from starloom.plans.steps import add_columns, first_row_per_group
from starloom.sources.storage import exists, resolve_filesystem, qualify_path
from starloom.sources.tables import read_parquet

BATCHES_PER_SNAPSHOT = 16
SNAPSHOTS_FOLDER = "_snapshots"


@dataclass(frozen=True)
class BatchTable:
    """A table with idempotent writes: each batch overwrites its own partition, so replays create no duplicates.

    With a `key`, a write is an upsert: a row supersedes rows with the same key from earlier batches.
    Merge-on-read keeps the cost of a write independent of the table size.
    The merged rows are snapshotted periodically, which limits the number of batches a reader has to merge.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch to its partition, first taking a snapshot if one is due."""
        if self.key and batch_id - self._snapshot_for(batch_id) >= BATCHES_PER_SNAPSHOT:
            self.read(before=batch_id).write.parquet(
                f"{self.path}/{SNAPSHOTS_FOLDER}/{batch_id}", mode="overwrite"
            )
        df.write.parquet(f"{self.path}/batch_id={batch_id}", mode="overwrite")

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to batch ids below `before` and to the keys in `matching`."""
        schema = f"{self.schema}, batch_id bigint"
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = read_parquet(self.spark, self.path, schema)
        if snapshot_id := self._snapshot_for(before):
            snapshot = read_parquet(
                self.spark, f"{self.path}/{SNAPSHOTS_FOLDER}/{snapshot_id}", self.schema
            )
            df = df.filter(f"batch_id >= {snapshot_id}").unionByName(
                add_columns(snapshot, batch_id="-1L")
            )
        if before is not None:
            df = df.filter(f"batch_id < {before}")
        if matching is not None:
            df = df.join(
                matching,
                [name for name in self.key if name in matching.columns],
                "left_semi",
            )
        return (
            first_row_per_group(df, self.key, "batch_id DESC") if self.key else df
        ).drop("batch_id")

    def _snapshot_for(self, before: int | None) -> int:
        """Return the first batch id not included in the latest complete snapshot as of `before`, or 0 if none exists."""
        filesystem, folder = resolve_filesystem(
            qualify_path(self.spark, f"{self.path}/{SNAPSHOTS_FOLDER}")
        )
        entries = filesystem.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        )
        for snapshot_id in sorted(
            (int(entry.base_name) for entry in entries), reverse=True
        ):
            if (before is None or snapshot_id <= before) and filesystem.get_file_info(
                f"{folder}/{snapshot_id}/_SUCCESS"
            ).is_file:
                return snapshot_id
        return 0
