"""Materialise intermediate results so that they survive executor loss.

All data is written to the shared directory configured in `spark.checkpoint.dir`.
"""

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.session import BATCH_SETTINGS, SKEW_SETTINGS, settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Upstream shuffle files are no longer needed once a table is written.
STAGING_SETTINGS = {
    **SKEW_SETTINGS,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Storage path of each DataFrame materialised by this module. Only these paths are ever deleted.
_materialised_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory. Only local sessions may fall back to a temporary one."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialise a DataFrame for reuse and truncate its lineage."""
    get_checkpoint_dir(frame.sparkSession)
    with settings(frame.sparkSession, SKEW_SETTINGS | BATCH_SETTINGS):
        materialised = frame.checkpoint()
    _materialised_paths[materialised] = (
        materialised._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    return materialised


def checkpoint_in_place(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and preserve its partitioning, so a join on its keys shuffles only the other side.

    Adaptive execution is disabled because it hides the output partitioning. Run potentially skewed joins earlier.
    """
    with settings(frame.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return checkpoint(frame)


def stash(frame: DataFrame) -> DataFrame:
    """Truncate lineage by staging a DataFrame as Parquet, and clean up its upstream shuffle files.

    Slower to write than a checkpoint, but smaller, and gives the planner accurate size statistics. Long
    loops need this because a checkpoint inherits its size estimate, which every further join multiplies.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "stash")
    with settings(spark, STAGING_SETTINGS | BATCH_SETTINGS):
        frame.write.parquet(path)
    materialised = spark.read.schema(frame.schema).parquet(path)
    _materialised_paths[materialised] = path
    return materialised


def delete_materialised(*frames: DataFrame) -> None:
    """Delete the files of `checkpoint` and `stash` results that are no longer needed. Other DataFrames are ignored."""
    for frame in frames:
        if (folder := _materialised_paths.pop(frame, None)) is not None:
            sc = frame.sparkSession.sparkContext
            path = sc._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
