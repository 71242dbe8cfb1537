"""Test shuffling, partitioning and materialization across iterations of the joint fit."""

import re

import pytest

from starloom.calibration import distortion, joint, patches
from starloom.calibration.observations import Observations
from starloom.plans.lineage import stash
from tests.test_tile_plans import get_shuffled_columns


def test_iterations_do_not_reshuffle_or_rematerialize_detections(
    spark, sample_dir, monkeypatch
):
    original_fit_objects = joint._fit_objects
    plans = []
    materialized_counts = []

    def spy_fit_objects(*args):
        objects_df = original_fit_objects(*args)
        plans.append(objects_df._jdf.queryExecution().executedPlan().toString())
        return objects_df

    def spy_stash(df):
        materialized_df = stash(df)
        if plans:
            materialized_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(joint, "_fit_objects", spy_fit_objects)
    monkeypatch.setattr(joint, "stash", spy_stash)
    total_stars = sum(
        row.n_stars
        for row in joint.solve_joint_astrometry(
            Observations.read(spark, sample_dir)
        ).collect()
    )
    assert len(plans) > 1 and not re.search("Exchange .*object_id", "".join(plans))
    assert max(materialized_counts) < total_stars / 10


def test_skewed_area_is_partitioned_without_splitting_objects(spark, monkeypatch):
    monkeypatch.setattr(patches, "PATCH_SIGHTINGS", 500)
    monkeypatch.setattr(patches, "TASK_SIGHTINGS", 250)
    detections_df = spark.range(10_000).selectExpr(
        "id % 5 AS exposure_id", "id DIV 5 AS object_id", "7L AS area"
    )
    patch_layout = patches.Patches.of(detections_df, ["object_id"])
    patch_sizes = [
        row["count"]
        for row in patch_layout.sightings.groupBy("patch").count().collect()
    ]
    assert (
        sum(patch_sizes) == 10_000
        and max(patch_sizes) < 1000
        and patch_layout.n_tasks >= 40
    )
    assert (
        patch_layout.sightings.select("patch", "object_id").distinct().count() == 2000
    )
    assert patch_layout.deal(spark.range(5).toDF("exposure_id")).count() == 5 * len(
        patch_sizes
    )


def test_small_exposures_in_crowded_field_span_few_patches(spark, monkeypatch):
    monkeypatch.setattr(patches, "PATCH_SIGHTINGS", 500)
    ra = "40 + exposure_id % 20 / 10 + id % 7 / 700"
    dec = "10 + exposure_id DIV 20 / 10 + id % 11 / 1100"
    detections_df = spark.range(20_000).selectExpr(
        "id DIV 50 AS exposure_id",
        "id AS object_id",
        f"{patches.sky_area_id(ra, dec)} AS area",
    )
    patch_layout = patches.Patches.of(detections_df, ["object_id"])
    patch_sizes = [
        row["count"]
        for row in patch_layout.sightings.groupBy("patch").count().collect()
    ]
    assert sum(patch_sizes) == 20_000 and max(patch_sizes) < 1000
    assert patch_layout.visits.count() < 1.5 * 400


def test_equations_are_shuffled_only_for_multi_patch_exposures(
    spark, capsys, monkeypatch
):
    shuffled_columns = set()

    def spy_stash(df):
        shuffled_columns.update(get_shuffled_columns(df, capsys))
        return stash(df)

    monkeypatch.setattr(distortion, "stash", spy_stash)
    matches_df = spark.range(400).selectExpr(
        *(
            "id % 4 AS exposure_id",
            "'g' AS band",
            "'run' AS qrunid",
            "sin(id) AS p",
            "cos(id * id) AS q",
        ),
        *(
            "exposure_id > 0 AS in_one_patch",
            "if(in_one_patch, exposure_id, id % 3) AS patch",
        ),
        *("exposure_id + p * p AS dx", "2 * q AS dy"),
        *(
            f"0D AS {vector}_{axis}"
            for vector in ("x", "y", "move")
            for axis in joint.AXES
        ),
    )
    equations_df = joint._build_exposure_equations(
        joint.checkpoint_in_place(matches_df.repartition(4, "patch"))
    )
    assert (
        equations_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    models = sorted(distortion.solve_models(equations_df).collect())
    assert [row.exposure_id for row in models] == [
        0,
        1,
        2,
        3,
    ] and "affine" not in shuffled_columns
    for exposure_id, model in models:
        assert model == pytest.approx(
            [exposure_id, 0, 0, 1, *[0] * 6, 0, 0, 2, *[0] * 7], abs=1e-9
        )
