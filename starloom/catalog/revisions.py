"""Merge catalogue revisions into a stored sky layout."""

import logging

from pyspark.sql import DataFrame, SparkSession

from starloom.catalog.layout import SkyLayout, repartition_for_write, with_pid
from starloom.functions.healpix import with_cell
from starloom.plans.lineage import checkpoint, delete_materialised
from starloom.plans.steps import add_columns, first_row_per_group
from starloom.sinks.tables import overwrite_table
from starloom.sources.tables import REFERENCE_COLUMNS, SCHEMAS, read_parquet

log = logging.getLogger(__name__)

REJECTION_REASON = """
    CASE WHEN change_kind = 'delete' THEN NULL
         WHEN change_kind IS DISTINCT FROM 'upsert' THEN 'unknown_kind'
         WHEN (ra >= 0 AND ra < 360 AND abs(dec) <= 90) IS NOT TRUE THEN 'bad_position'
    END"""


def revise_layout(
    spark: SparkSession,
    updates_path: str,
    table_path: str,
    bounds_path: str,
    rejected_path: str,
    table_name: str | None = None,
) -> list[int]:
    """Merge upserts and deletes into a stored layout and refresh its bounds.

    The latest valid update for each star is applied; invalid updates are written to `rejected_path`
    with a rejection reason. Only changed partitions are rewritten, and their pids are returned. The job
    is idempotent: a rerun either rewrites nothing or completes an interrupted run. Pass `table_name`
    if the layout is registered as a table, so that the session catalog picks up the new files.
    """
    layout = SkyLayout(spark, table_path, bounds_path)
    updates = add_columns(
        read_parquet(spark, updates_path, SCHEMAS["star_updates"]),
        reason=REJECTION_REASON,
    )
    overwrite_table(updates.filter("reason IS NOT NULL").distinct(), rejected_path)
    latest_updates = checkpoint(
        first_row_per_group(
            updates.filter("reason IS NULL"),
            ["source_id"],
            "issued_at DESC, update_id DESC",
        )
    )

    first_hid_by_pid = dict(layout.bounds().select("pid", "first_hid").collect())
    upserts = latest_updates.filter("change_kind = 'upsert'").select(
        "source_id", *REFERENCE_COLUMNS
    )
    new_rows = with_pid(with_cell(upserts), first_hid_by_pid)
    stored_rows = layout.stars()
    superseded_rows = stored_rows.join(latest_updates, "source_id", "left_semi")
    pids = _collect_partition_ids(
        new_rows.unionByName(superseded_rows)
        .groupBy(*stored_rows.columns)
        .count()
        .filter("count = 1")
    )
    if pids:
        unchanged_rows = stored_rows.filter(stored_rows["pid"].isin(pids)).join(
            latest_updates, "source_id", "left_anti"
        )
        _rewrite_partitions(
            unchanged_rows.unionByName(new_rows.filter(new_rows["pid"].isin(pids))),
            pids,
            table_path,
        )
    layout.refresh_bounds()
    if table_name is not None:
        spark.catalog.refreshTable(table_name)
    log.info("Rewrote %d partitions of %s: %s", len(pids), table_path, pids)
    return pids


def _rewrite_partitions(stars: DataFrame, pids: list[int], table_path: str) -> None:
    """Overwrite the partitions in `pids` with `stars`, leaving all other partitions unchanged."""
    output_rows = checkpoint(repartition_for_write(stars))
    non_empty_pids = set(_collect_partition_ids(output_rows))
    if unexpected_pids := non_empty_pids - set(pids):
        raise ValueError(
            f"Writing would replace the partitions {sorted(unexpected_pids)}, whose stars were not read."
        )
    output_rows.write.option("partitionOverwriteMode", "dynamic").parquet(
        table_path, mode="overwrite", partitionBy="pid"
    )
    # Dynamic partition overwrite skips partitions with no rows left, so clear them explicitly.
    for pid in set(pids) - non_empty_pids:
        output_rows.drop("pid").limit(0).write.parquet(
            f"{table_path}/pid={pid}", mode="overwrite"
        )
    delete_materialised(output_rows)


def _collect_partition_ids(stars: DataFrame) -> list[int]:
    return sorted(row.pid for row in stars.select("pid").distinct().collect())
