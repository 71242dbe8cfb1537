"""Partition measurements once by their object's sky patch, for reuse across the iterations of a fit.

All measurements of an object share a patch, so per-object aggregations need no shuffle. An exposure overlaps few
patches, so its partial aggregates and any values joined back need only a few rows rather than one per measurement.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starloom.calibration.observations import EXPOSURE_KEY
from starloom.functions.cubes import cube_id, pack
from starloom.functions.sphere import chord_length, unit_vector
from starloom.plans.joins import broadcast_if_small, join_group_summary
from starloom.plans.lineage import stash
from starloom.plans.session import estimate_task_count
from starloom.plans.steps import Sql, add_columns, aggregate_by

PATCH_DEGREES = 2.0
# A patch with more rows than this is recursively halved along each axis, down to a single area.
# Only an area that still exceeds the limit is salted by object key across several patches.
PATCH_SIGHTINGS = 50_000
N_HALVINGS = 4
TASK_SIGHTINGS = 500_000

# Allows a join on patch plus other keys to reuse an existing partitioning by patch alone.
PATCH_SPARK_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def sky_area_id(ra: Sql, dec: Sql) -> Sql:
    """Return a SQL expression for the ID of the sky area containing (ra, dec)."""
    return cube_id(unit_vector(ra, dec), chord_length(PATCH_DEGREES) / 2**N_HALVINGS)


@dataclass(frozen=True)
class Patches:
    """Measurements partitioned by `patch` (`sightings`) and their distinct patch-exposure pairs (`visits`)."""

    sightings: DataFrame
    visits: DataFrame
    n_tasks: int

    @classmethod
    def of(cls, measurements: DataFrame, object_keys: Sequence[str]) -> "Patches":
        """Partition materialised measurements by patch. Each row must include its object's `area`."""
        n_measurements = measurements.count()
        with_skew_info = measurements.join(
            broadcast_if_small(stash(_find_skewed_areas(measurements))), "area", "left"
        )
        block = f"coalesce(block, {_block_id(N_HALVINGS)})"
        salt = f"pmod(xxhash64({', '.join(object_keys)}), coalesce(n_patches, 1))"
        with_patch = add_columns(
            with_skew_info, patch=f"xxhash64({block}, {salt})"
        ).drop("area", "block", "n_patches")
        n_tasks = estimate_task_count(
            measurements.sparkSession, n_measurements, TASK_SIGHTINGS
        )
        return cls(
            with_patch.repartition(n_tasks, "patch"),
            stash(with_patch.select("patch", EXPOSURE_KEY).distinct()),
            n_tasks,
        )

    def deal(self, exposures: DataFrame) -> DataFrame:
        """Replicate each exposure row to its patches, co-partitioned with the measurements."""
        return join_group_summary(self.visits, exposures, [EXPOSURE_KEY]).repartition(
            self.n_tasks, "patch"
        )


def join_in_patch(
    df: DataFrame, side: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join within each patch. With `PATCH_SPARK_CONF`, inputs partitioned by patch need no shuffle or sort."""
    return df.join(side.hint("shuffle_hash"), ["patch", *join_keys], how)


def _block_id(level: int) -> Sql:
    """Return a SQL expression for the first area ID in the cube, 2**level areas wide, containing `area`."""
    return f"(area & ~{pack([f'{2**level - 1}L'] * 3)})"


def _find_skewed_areas(measurements: DataFrame) -> DataFrame:
    """Return `block` and the salt bucket count n_patches for each area in an oversized top-level block.

    `block` is the largest enclosing block within the row limit, or the area itself if there is none.
    """
    top_level_block = _block_id(N_HALVINGS)
    skewed_blocks = aggregate_by(
        add_columns(measurements, widest=top_level_block), ["widest"], n="count(*)"
    ).filter(f"n > {PATCH_SIGHTINGS}")
    # Safe to broadcast: the whole sky has only about 15,000 top-level blocks.
    skewed_rows = add_columns(measurements, widest=top_level_block).join(
        skewed_blocks.hint("broadcast"), "widest", "left_semi"
    )
    levels = range(N_HALVINGS - 1, 0, -1)
    level_counts = {
        f"n_{level}": f"sum(n) OVER (PARTITION BY widest, {_block_id(level)})"
        for level in levels
    }
    when_clauses = " ".join(
        f"WHEN n_{level} <= {PATCH_SIGHTINGS} THEN {_block_id(level)}"
        for level in levels
    )
    return add_columns(
        aggregate_by(skewed_rows, ["widest", "area"], n="count(*)"), **level_counts
    ).selectExpr(
        "area",
        f"CASE {when_clauses} ELSE area END AS block",
        f"ceil(n / {PATCH_SIGHTINGS}) AS n_patches",
    )
