"""Spark session settings that this package's query plans rely on."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Jobs generate several hundred classes and reuse them in every batch, but Spark caches only 100 by default.
STARTUP_SETTINGS = {"spark.sql.codegen.cache.maxEntries": "2000"}

# Tables can be heavily skewed towards one exposure or sky cell. By default Spark does not split
# a skewed join partition if doing so would add a shuffle downstream.
SKEW_SETTINGS = {
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Cap the Arrow batch size, since a row may hold a whole file. The default is 64 MB, and every Python worker
# retains the memory used by its largest batch, even when idle.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a session builder with this package's default settings."""
    return SparkSession.builder.appName(app_name).config(
        map=STARTUP_SETTINGS | SKEW_SETTINGS | BATCH_SETTINGS
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to use all cores.

    On a cluster this is at least the shuffle partition count, since executors may still be starting.
    """
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        return sc.defaultParallelism
    return max(
        sc.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def estimate_task_count(
    spark: SparkSession, total_size: int, size_per_task: int
) -> int:
    """Return a task count that uses all cores and splits `total_size` into chunks of at most about `size_per_task`."""
    return max(get_parallelism(spark), -(-total_size // size_per_task))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
