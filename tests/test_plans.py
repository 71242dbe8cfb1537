"""Tests for physical plans: column and partition pruning, broadcast joins and skew handling."""

import re
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from starloom.calibration import queries as calibration
from starloom.calibration.frames import filter_usable_frames
from starloom.calibration.observations import Observations
from starloom.catalog import queries as catalog
from starloom.catalog import regions
from starloom.catalog.layout import build_scratch_layout, find_stars_on_frames
from starloom.imaging import queries as imaging
from starloom.operators.cones import cone_join
from starloom.plans import joins
from starloom.plans.lineage import (
    checkpoint,
    delete_materialised,
    get_checkpoint_dir,
    stash,
)
from starloom.plans.session import settings
from starloom.plans.steps import aggregate_by
from starloom.sources import queries as sources
from starloom.sources.ldac import (
    read_catalogs_and_objects,
    checked_catalogs,
    read_objects,
)
from starloom.sources.tables import SCHEMAS, read_table, table_path
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.odd_sky import make_frame_header

# Make Spark plan a few megabytes of data as it would cluster-scale tables.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
    "spark.sql.shuffle.partitions": "32",
}


def get_executed_plan(df, run=False):
    if run:
        df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        catalog.cone_match_counts,
        catalog.region_partitions,
        catalog.needed_partitions,
        catalog.audit_sky_ranges,
        catalog.star_neighbours,
        sources.image_regions,
        calibration.calibrate_exposures,
        calibration.recover_pointing,
        calibration.detection_completeness,
    ],
    ids=lambda query: query.__name__,
)
def test_plans_use_equi_joins_and_no_python_udfs(spark, sample_dir, query):
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop",
        get_executed_plan(query(spark, sample_dir)),
    )


def test_scans_prune_unused_columns(spark, sample_dir):
    plan = get_executed_plan(calibration.calibrate_exposures(spark, sample_dir))
    assert not re.search("remarks|phot_g_mean_flux|errawin_image|extracted_at", plan)
    assert "content" not in get_executed_plan(
        sources.parse_region_names(spark, sample_dir)
    )


def test_cell_cover_is_broadcast_only_if_row_count_is_known_and_small(
    spark, sample_dir, monkeypatch
):
    plan = get_executed_plan(catalog.cone_search(spark, sample_dir))
    assert "BroadcastHashJoin" in plan and re.search(r"PartitionFilters: \[pid", plan)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    assert "Broadcast" not in get_executed_plan(catalog.cone_search(spark, sample_dir))
    assert "Broadcast" not in get_executed_plan(
        calibration.footprint_stars(spark, sample_dir)
    )


def test_small_region_search_prunes_partitions_and_avoids_shuffling_stars(
    spark, sample_dir
):
    layout = build_scratch_layout(spark, table_path(sample_dir, "stars"))
    star = layout.stars().first()
    single_region = spark.sql(
        f"SELECT 'a' AS path, {star.ra}D AS center_ra, {star.dec}D AS center_dec, 0.01D AS radius"
    )
    for search in (regions.match_counts, regions.brightest_stars):
        unpruned = search(single_region, read_table(spark, sample_dir, "stars"))
        pruned = search(single_region, layout)
        assert sorted(unpruned.collect()) == sorted(pruned.collect()) != []
        assert re.search(
            r"PartitionFilters: \[[^]]*pid#\d+ = \d", get_executed_plan(pruned)
        )
        assert "BroadcastHashJoin [hid" in get_executed_plan(
            unpruned
        ) and "SortMergeJoin [hid" not in get_executed_plan(unpruned)
    observations = Observations.read(spark, sample_dir).of_exposures("crval1 < 40")
    pruned = replace(observations, catalog=layout).solutions
    assert re.search(r"PartitionFilters: \[[^]]*pid", get_executed_plan(pruned))
    assert_same_rows(pruned, collect_rows(observations.solutions), "exposure_id")


def test_footprint_search_prunes_partitions(spark, sample_dir):
    observations = Observations.read(spark, sample_dir).of_exposures("crval1 < 40")
    frames = filter_usable_frames(observations.frames)
    layout = build_scratch_layout(spark, table_path(sample_dir, "stars"))
    unpruned, pruned = (
        find_stars_on_frames(frames, stars)["exposure_id", "source_id", "x"]
        for stars in (observations.stars, layout)
    )
    assert re.search(r"PartitionFilters: \[[^]]*pid", get_executed_plan(pruned))
    assert sorted(unpruned.collect()) == sorted(pruned.collect()) != []


def test_catalog_files_are_read_once_for_headers_and_objects(spark, sample_dir):
    files = read_table(spark, sample_dir, "catalog_files")
    columns = ("flux_auto", "flags")
    catalogs, objects = read_catalogs_and_objects(files, columns, "flags = 0")
    assert not catalogs.inputFiles() + objects.inputFiles()
    assert_same_rows(catalogs, collect_rows(checked_catalogs(files)), "path")
    expected = read_objects(files).where("flags = 0").select("path", "row_no", *columns)
    assert_same_rows(objects, collect_rows(expected), "path row_no")


def test_large_archive_pixels_are_not_shuffled(spark, sample_dir):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2KB"}):
        assert "Exchange" not in get_executed_plan(
            imaging.threshold_pixels(spark, sample_dir)
        )


def test_delete_materialised_removes_only_intermediates(spark, sample_dir):
    dirs_before = set(list_checkpoint_folders(spark))
    input_df = read_table(spark, sample_dir, "sky_ranges")
    materialised = checkpoint(input_df), stash(input_df)
    assert len(set(list_checkpoint_folders(spark)) - dirs_before) == 2
    delete_materialised(input_df, *materialised)
    assert set(list_checkpoint_folders(spark)) <= dirs_before and input_df.count() > 0


def list_checkpoint_folders(spark):
    return Path(get_checkpoint_dir(spark).removeprefix("file:")).iterdir()


def test_group_summary_join_splits_skewed_key(spark):
    df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "rand(1) AS value"
    )
    with settings(spark, LARGE_INPUT_SETTINGS):
        joined = joins.join_group_summary(
            df, aggregate_by(df, ["key"], n="count(*)"), ["key"]
        )
        totals = aggregate_by(joined, [], n="sum(n)", total="sum(value)")
        assert "skew=true" in get_executed_plan(totals, run=True)
        assert totals.first().n == 100_000**2 + 200_000


def test_cone_join_splits_skewed_cell(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    points = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 10 + rand(1) / 1e3, 360 * rand(2)) AS ra", "5D AS dec"
    )
    cones = spark.createDataFrame(
        [(10.0, 5.0, 0.1)], ["center_ra", "center_dec", "search_radius"]
    )
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert "skew=true" in get_executed_plan(
            cone_join(cones, points).groupBy("hid").count(), run=True
        )


def test_detection_join_splits_skewed_exposure(spark):
    exposures = spark.createDataFrame(
        [make_frame_header(10, 5) | dict(exposure_id=n) for n in range(200)],
        SCHEMAS["exposures"],
    )
    detections = spark.range(0, 150_000, numPartitions=8).selectExpr(
        *(
            "id AS detection_id",
            "if(id % 3 = 0, 0, id % 200) AS exposure_id",
            "timestamp(NULL) AS extracted_at",
        ),
        *(
            "rand(1) AS xwin_image",
            "rand(2) AS ywin_image",
            "100D AS flux_auto",
            "1D AS fluxerr_auto",
        ),
    )
    with settings(spark, LARGE_INPUT_SETTINGS):
        selected = Observations(
            exposures, detections, spark.createDataFrame([], SCHEMAS["stars"])
        ).selected
        assert "skew=true" in get_executed_plan(
            selected.groupBy("exposure_id").avg("ra"), run=True
        )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
