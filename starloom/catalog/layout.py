"""Catalogue storage layout: stars partitioned into balanced HEALPix cell ranges, plus a table of partition bounds."""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.healpix import LAST_LAYOUT_CELL, compute_disc_cover, with_cell
from starloom.operators.cones import (
    CONE_COLUMNS,
    count_points_in_cover,
    cover_join,
    footprint_join,
    with_bounding_disc,
)
from starloom.operators.ranges import compute_range_boundaries, range_join
from starloom.plans.joins import broadcast_if_small
from starloom.plans.lineage import checkpoint, new_scratch_path
from starloom.plans.steps import aggregate_by
from starloom.sources.tables import SCHEMAS, read_parquet

log = logging.getLogger(__name__)

MAX_RANGES = 1024
MIN_STARS_PER_RANGE = 500
BOUNDS_FILES = 16

# Single-job layouts use larger partitions so that file overhead does not outweigh the savings from pruning.
SCRATCH_STARS_PER_RANGE = 20_000
SCRATCH_MIN_RANGES = 8

LAYOUT_SCHEMA = f"{SCHEMAS['stars']}, hid bigint, pid int"
BOUNDS_SCHEMA = "pid int, first bigint, last bigint"


@dataclass(frozen=True)
class LayoutSearchResult:
    """The partitions that overlap a set of search discs, the stars stored in them, and the discs' cell cover."""

    pids: list[int]
    stored: DataFrame
    cover: DataFrame

    def nearby(self) -> DataFrame:
        """Return the stars in cells that overlap any disc, without duplicating them per disc."""
        return self.stored.join(self.cover, "hid", "left_semi")

    def members(self) -> DataFrame:
        """Return one row per (disc, star) pair where the star lies inside the disc."""
        return cover_join(self.cover, self.stored)

    def counts(self, key: str) -> DataFrame:
        """Return the star count (n_points) per disc `key`, omitting empty discs."""
        return count_points_in_cover(self.cover, self.stored, key)


@dataclass(frozen=True)
class SkyLayout:
    """A star table partitioned by pid, with a bounds table that gives each pid's first and last cell."""

    spark: SparkSession
    table_path: str
    bounds_path: str

    def stars(self, pids: list[int] | None = None) -> DataFrame:
        """Read the stars with their hid and pid, pruning to the partitions in `pids` if given."""
        stars = read_parquet(self.spark, self.table_path, LAYOUT_SCHEMA)
        if pids is None:
            return stars
        return stars.filter(
            f"pid IN ({', '.join(map(str, pids))})" if pids else "false"
        )

    def bounds(self) -> DataFrame:
        """Read the partition bounds: pid, first_hid and last_hid."""
        return read_parquet(self.spark, self.bounds_path, BOUNDS_SCHEMA).toDF(
            "pid", "first_hid", "last_hid"
        )

    def stars_with_bounds(self) -> DataFrame:
        """Join each stored star to the bounds of its partition."""
        stars = self.stars()
        return stars.join(self.bounds(), "pid").select(
            *stars.columns, "first_hid", "last_hid"
        )

    def search(self, discs: DataFrame) -> LayoutSearchResult:
        """Find the stars in `discs`, reading and reporting only the overlapping partitions.

        Collects one cell count per partition to the driver. The counts also determine whether the cell
        cover is small enough to broadcast, which avoids shuffling the stars.
        """
        cover = checkpoint(
            compute_disc_cover(discs).select(
                *discs.columns, "hid", "cell_ra", "cell_dec"
            )
        )
        cell_counts_by_pid = dict(
            range_join(cover, self.bounds(), "left").groupBy("pid").count().collect()
        )
        pids = sorted(pid for pid in cell_counts_by_pid if pid is not None)
        log.info("Reading %d partitions of %s: %s", len(pids), self.table_path, pids)
        return LayoutSearchResult(
            pids,
            self.stars(pids),
            broadcast_if_small(cover, sum(cell_counts_by_pid.values())),
        )

    def refresh_bounds(self) -> None:
        """Recompute the partition bounds from the stored stars and overwrite the bounds table."""
        bounds = aggregate_by(self.stars(), ["pid"], first="min(hid)", last="max(hid)")
        bounds.coalesce(BOUNDS_FILES).sortWithinPartitions("pid").write.parquet(
            self.bounds_path, mode="overwrite"
        )


Catalog = DataFrame | SkyLayout
"""A star catalogue: either a plain table or a stored layout that supports partition pruning."""


def open_catalog(
    spark: SparkSession, stars_path: str, bounds_path: str | None = None
) -> Catalog:
    """Open the catalogue as a stored layout if `bounds_path` is given, otherwise as a plain table."""
    if bounds_path is None:
        return read_parquet(spark, stars_path, SCHEMAS["stars"])
    return SkyLayout(spark, stars_path, bounds_path)


def get_candidate_stars(discs: DataFrame, catalog: Catalog) -> DataFrame:
    """Return a superset of the stars in the discs: a whole plain table, or a layout's overlapping partitions."""
    return (
        catalog.search(discs).stored.drop("hid", "pid")
        if isinstance(catalog, SkyLayout)
        else catalog
    )


def find_stars_on_frames(frames: DataFrame, catalog: Catalog) -> DataFrame:
    """Join each frame to the stars in its footprint, adding pixel (x, y). Layouts are pruned to overlapping partitions."""
    return footprint_join(
        frames,
        get_candidate_stars(with_bounding_disc(frames).select(*CONE_COLUMNS), catalog),
    )


def build_layout(
    spark: SparkSession,
    stars_path: str,
    table_path: str,
    bounds_path: str,
    n_ranges: int | None = None,
    table_name: str | None = None,
) -> SkyLayout:
    """Write a star catalogue partitioned into balanced sky cell ranges, so that searches can prune most partitions.

    `n_ranges` defaults to 1,024, or fewer if the ranges would hold under 500 stars each. If `table_name`
    is given, the table is also registered in the session catalog. A star's pid depends only on its
    cell and the range boundaries, never on which task processed it.
    """
    stars = with_cell(read_parquet(spark, stars_path, SCHEMAS["stars"]))
    if n_ranges is None:
        n_ranges = _range_count(stars, MIN_STARS_PER_RANGE)
    if n_ranges < 1:
        raise ValueError(f"A layout needs at least one range, not {n_ranges}.")
    boundaries = sorted(
        {row.hid for row in compute_range_boundaries(stars, n_ranges).collect()}
    )
    range_starts = dict(enumerate([0, *(boundary + 1 for boundary in boundaries)]))
    writer = (
        repartition_for_write(with_pid(stars, range_starts))
        .write.mode("overwrite")
        .partitionBy("pid")
        .format("parquet")
    )
    if table_name is None:
        writer.save(table_path, partitionOverwriteMode="static")
    else:
        writer.saveAsTable(table_name, path=table_path, partitionOverwriteMode="static")
    layout = SkyLayout(spark, table_path, bounds_path)
    layout.refresh_bounds()
    return layout


def build_scratch_layout(spark: SparkSession, stars_path: str) -> SkyLayout:
    """Build a layout in the shared scratch directory, for callers that have no stored layout yet."""
    scratch_dir = new_scratch_path(spark, "layout")
    n_ranges = _range_count(
        read_parquet(spark, stars_path, SCHEMAS["stars"]), SCRATCH_STARS_PER_RANGE
    )
    return build_layout(
        spark,
        stars_path,
        f"{scratch_dir}/stars",
        f"{scratch_dir}/bounds",
        max(n_ranges, SCRATCH_MIN_RANGES),
    )


def with_pid(stars: DataFrame, range_starts: dict[int, int]) -> DataFrame:
    """Add each star's pid. `range_starts` maps each pid to its first cell; ranges are extended to cover any gaps."""
    pids = sorted(range_starts) or [0]
    edges = [0, *(range_starts[pid] for pid in pids[1:]), LAST_LAYOUT_CELL + 1]
    values_sql = ", ".join(
        f"({pid}, {start}L, {stop - 1}L)"
        for pid, start, stop in zip(pids, edges, edges[1:])
    )
    ranges = stars.sparkSession.sql(
        f"SELECT * FROM VALUES {values_sql} AS ranges(pid, first_hid, last_hid)"
    )
    return range_join(stars, ranges, n_ranges=len(pids)).drop("first_hid", "last_hid")


def repartition_for_write(stars: DataFrame) -> DataFrame:
    """Rebalance by pid to split skewed partitions across write tasks, and sort each output file by cell."""
    return stars.hint("rebalance", "pid").sortWithinPartitions("pid", "hid")


def _range_count(stars: DataFrame, stars_per_range: int) -> int:
    return max(1, min(MAX_RANGES, math.ceil(stars.count() / stars_per_range)))
