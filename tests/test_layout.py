"""Test the partitioned sky layout, its incremental updates, and the cell covers used for partition pruning."""

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from starloom.catalog import queries, revisions
from starloom.catalog.layout import build_layout
from starloom.catalog.plain_sql import REGION_MEMBERS, STARS_IN_REGIONS
from starloom.catalog.regions import search_layout
from starloom.catalog.revisions import revise_layout
from starloom.jobs.queries import build_sky_layout, partition_bounds, upsert_sky_layout
from starloom.sources.tables import REFERENCE_COLUMNS, SCHEMAS, read_table, table_path
from tests.support import sky
from tests.support.compare import (
    assert_same_rows,
    columns,
    group_rows,
    collect_rows,
    run_duckdb_query,
    read_table_rows,
    drop_fields,
)
from tests.support.odd_sky import START_TIME, make_star, write_table


def assert_valid_layout(layout_rows, stars):
    cells = sky.radec_to_cell(*columns(stars, "ra", "dec").T)
    expected = [
        {name: row[name] for name in ("source_id", *REFERENCE_COLUMNS)} | dict(hid=hid)
        for row, hid in zip(stars, cells)
    ]
    assert_same_rows(
        drop_fields(layout_rows, "pid", "first_hid", "last_hid"),
        expected,
        "source_id",
        tolerance=0,
    )
    previous_max_hid = -1
    for _, rows in sorted(group_rows(layout_rows, "pid").items()):
        hids = [row["hid"] for row in rows]
        assert {(row["first_hid"], row["last_hid"]) for row in rows} == {
            (min(hids), max(hids))
        }
        assert min(hids) > previous_max_hid
        previous_max_hid = max(hids)


@pytest.mark.runs(query=build_sky_layout)
def test_layout_is_complete_ordered_and_balanced(result, data_dir):
    layout_rows = result
    stars = read_table_rows(data_dir, "stars")
    assert_valid_layout(layout_rows, stars)
    n_ranges = min(1024, math.ceil(len(stars) / 500))
    partition_sizes = Counter(row["pid"] for row in layout_rows)
    assert set(partition_sizes) <= set(range(n_ranges))
    assert max(partition_sizes.values()) <= 1.2 * len(stars) / n_ranges + max(
        Counter(row["hid"] for row in layout_rows).values()
    )


@pytest.mark.runs(query=partition_bounds)
def test_bounds_are_sorted_tight_and_cover_all_stars(result, data_dir):
    pids, first_hids, last_hids = columns(result, "pid", "first_hid", "last_hid").T
    cells = sky.radec_to_cell(
        *columns(read_table_rows(data_dir, "stars"), "ra", "dec").T
    )
    assert (
        (np.diff(pids) > 0).all()
        and (first_hids[1:] > last_hids[:-1]).all()
        and np.isin([first_hids, last_hids], cells).all()
    )
    assert (first_hids[last_hids.searchsorted(cells)] <= cells).all()


@pytest.mark.runs(query=upsert_sky_layout)
def test_merges_upserts_and_deletes(result, data_dir):
    stars_by_id = {row["source_id"]: row for row in read_table_rows(data_dir, "stars")}
    for update in sorted(
        read_table_rows(data_dir, "star_updates"),
        key=lambda row: (row["issued_at"], row["update_id"]),
    ):
        ra, dec = columns([update], "ra", "dec")[0]
        if update["change_kind"] == "delete":
            stars_by_id.pop(update["source_id"], None)
        elif update["change_kind"] == "upsert" and 0 <= ra < 360 and abs(dec) <= 90:
            stars_by_id[update["source_id"]] = update
    assert_valid_layout(result, list(stars_by_id.values()))


def test_updates_rewrite_only_changed_partitions(spark, tmp_path):
    stars = [
        make_star(source_id, ra, 50.0)
        for source_id, ra in enumerate((320, 230, 140, 50))
    ]
    moved_star = stars[3] | dict(source_id=0)
    updates = [
        moved_star | dict(update_id=1, change_kind="upsert", issued_at=START_TIME),
        dict(update_id=2, source_id=1, change_kind="drop"),
    ]
    layout_path, bounds_path, rejected_path = (
        str(tmp_path / name) for name in ("table", "bounds", "rejected")
    )
    layout = build_layout(
        spark,
        write_table(tmp_path, "stars", stars),
        layout_path,
        bounds_path,
        n_ranges=4,
        table_name="four_stars",
    )
    unchanged_files = {
        file for pid in (1, 2) for file in Path(layout_path).glob(f"pid={pid}/*")
    }
    assert spark.table("four_stars").count() == 4

    updates_path = write_table(tmp_path, "star_updates", updates)
    assert revise_layout(
        spark, updates_path, layout_path, bounds_path, rejected_path, "four_stars"
    ) == [0, 3]
    assert (
        revise_layout(spark, updates_path, layout_path, bounds_path, rejected_path)
        == []
    )
    assert unchanged_files and all(file.exists() for file in unchanged_files)
    assert_valid_layout(
        collect_rows(layout.stars_with_bounds()), [moved_star, *stars[1:]]
    )
    assert sorted(row.pid for row in layout.bounds().collect()) == [1, 2, 3]
    assert sorted(row.pid for row in spark.table("four_stars").collect()) == [
        1,
        2,
        3,
        3,
    ]
    assert [
        (row.update_id, row.reason)
        for row in spark.read.parquet(rejected_path).collect()
    ] == [(2, "unknown_kind")]


def make_upsert(update_id, row):
    return row | dict(update_id=update_id, change_kind="upsert", issued_at=START_TIME)


def test_noop_updates_do_not_drop_rows(spark, tmp_path):
    stars = [
        make_star(source_id, ra, 50.0)
        for source_id, ra in enumerate((321, 320, 231, 230, 141, 140, 51, 50))
    ]
    paths = [str(tmp_path / name) for name in ("table", "bounds", "rejected")]
    layout = build_layout(
        spark, write_table(tmp_path, "stars", stars), *paths[:2], n_ranges=4
    )
    pid_by_source = dict(layout.stars().select("source_id", "pid").collect())
    updated_star = stars[4] | dict(phot_g_mean_mag=3.0)
    upserts = [make_upsert(1, stars[0]), make_upsert(2, updated_star)]
    delete = dict(update_id=3, source_id=7, change_kind="delete", issued_at=START_TIME)
    for updates, changed_id, n_remaining in (
        (upserts, 4, 8),
        ([*upserts, delete], 7, 7),
    ):
        unchanged_files = [
            file
            for file in Path(paths[0]).glob("pid=*/*")
            if file.parent.name != f"pid={pid_by_source[changed_id]}"
        ]
        assert revise_layout(
            spark, write_table(tmp_path, "star_updates", updates), *paths
        ) == [pid_by_source[changed_id]]
        assert unchanged_files and all(file.exists() for file in unchanged_files)
        assert_valid_layout(
            collect_rows(layout.stars_with_bounds()),
            [*stars[:4], updated_star, *stars[5:n_remaining]],
        )


def test_rerun_completes_partially_failed_update(spark, tmp_path, monkeypatch):
    stars = [
        make_star(source_id, ra, 50.0)
        for source_id, ra in enumerate((321, 320, 231, 230, 141, 140, 51, 50))
    ]
    paths = [str(tmp_path / name) for name in ("table", "bounds", "rejected")]
    layout = build_layout(
        spark, write_table(tmp_path, "stars", stars), *paths[:2], n_ranges=4
    )
    moved_star = stars[7] | dict(source_id=0)
    original_rewrite = revisions._rewrite_partitions
    updates_path = write_table(tmp_path, "star_updates", [make_upsert(1, moved_star)])

    def rewrite_last_partition_then_fail(df, pids, path):
        original_rewrite(df.filter(f"pid = {pids[-1]}"), pids[-1:], path)
        raise OSError("made-up stop between two partitions")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            revisions, "_rewrite_partitions", rewrite_last_partition_then_fail
        )
        revise_layout(spark, updates_path, *paths)
    assert len(revise_layout(spark, updates_path, *paths)) == 1
    assert_valid_layout(
        collect_rows(layout.stars_with_bounds()), [moved_star, *stars[1:]]
    )


def test_search_prunes_partitions(spark, sample_dir, tmp_path):
    layout = build_layout(
        spark,
        table_path(sample_dir, "stars"),
        f"{tmp_path}/table",
        f"{tmp_path}/bounds",
        n_ranges=24,
    )
    path, expected = min(
        group_rows(run_duckdb_query(sample_dir, STARS_IN_REGIONS), "path").items(),
        key=lambda item: len(item[1]),
    )
    matching_pids = {
        row.pid
        for row in layout.stars().collect()
        if row.source_id == expected[0]["source_id"]
    }
    # Corrupt a distant partition so that the search fails unless it is pruned.
    for file in Path(layout.table_path).glob(
        f"pid={(min(matching_pids) + 12) % 24}/*.parquet"
    ):
        file.write_bytes(b"not parquet")
    actual_df = search_layout(
        read_table(spark, sample_dir, "sky_regions").filter(f"path = '{path}'"), layout
    )
    assert_same_rows(actual_df.select(*expected[0]), expected, "path source_id")
    assert (
        search_layout(spark.createDataFrame([], SCHEMAS["sky_regions"]), layout).count()
        == 0
    )


@pytest.mark.runs(query=queries.region_cell_cover)
def test_cell_covers_are_complete_with_few_false_positives(result, data_dir):
    covers = group_rows(result, "path")
    cones = run_duckdb_query(data_dir, f"{REGION_MEMBERS} SELECT * FROM discs")
    assert covers.keys() == {cone["path"] for cone in cones}
    for cone in cones:
        cells = [row["hid"] for row in covers[cone["path"]]]
        # The centre of an overlapping cell lies within the maximum cell radius (0.0598 degrees) of the cone.
        required_cells, allowed_cells = (
            set(
                sky.find_cells_within_radius(
                    cone["center_ra"], cone["center_dec"], cone["search_radius"] + pad
                )
            )
            for pad in (0.05981, 0.06)
        )
        assert len(cells) == len(set(cells))
        assert required_cells <= set(cells) <= allowed_cells


def test_selected_partitions_match_cell_covers(spark, data_dir):
    ranges_by_pid = {row["pid"]: row for row in read_table_rows(data_dir, "sky_ranges")}
    cones_by_path = {
        row["path"]: row
        for row in run_duckdb_query(
            data_dir, f"{REGION_MEMBERS} SELECT * EXCLUDE (requested_at) FROM discs"
        )
    }
    expected_pairs = []
    for path, rows in group_rows(
        collect_rows(queries.region_cell_cover(spark, data_dir)), "path"
    ).items():
        cells = np.sort([row["hid"] for row in rows])
        for pid, bounds in ranges_by_pid.items():
            if cells.searchsorted(bounds["first_hid"]) < cells.searchsorted(
                bounds["last_hid"], "right"
            ):
                expected_pairs.append(dict(path=path, pid=pid) | cones_by_path[path])
    assert_same_rows(
        queries.region_partitions(spark, data_dir), expected_pairs, "path pid"
    )
    region_counts = Counter(row["pid"] for row in expected_pairs)
    expected = [
        ranges_by_pid[pid] | dict(n_regions=n, n_needed=len(region_counts))
        for pid, n in region_counts.items()
    ]
    assert_same_rows(queries.needed_partitions(spark, data_dir), expected, "pid")


@pytest.mark.runs(query=queries.approx_range_cuts)
def test_range_boundaries_approximate_quantiles(result, data_dir):
    cells = np.sort(
        sky.radec_to_cell(*columns(read_table_rows(data_dir, "stars"), "ra", "dec").T)
    )
    boundary_numbers, boundaries = np.array(
        sorted((row["cut_no"], row["hid"]) for row in result)
    ).T
    target_ranks = boundary_numbers * len(cells) / 1024
    rank_tolerance = 1 + len(cells) / 10000
    assert boundary_numbers.tolist() == list(range(1, 1024))
    assert np.isin(boundaries, cells).all() and (np.diff(boundaries) >= 0).all()
    assert (cells.searchsorted(boundaries) <= target_ranks + rank_tolerance).all()
    assert (
        cells.searchsorted(boundaries, "right") >= target_ranks - rank_tolerance
    ).all()
