"""Tests for streaming jobs, covering restarts, replayed batches and late-arriving data."""

from datetime import timedelta
from pathlib import Path

import pytest

from starloom.catalog.layout import SkyLayout, build_scratch_layout
from starloom.catalog.plain_sql import STAR_COUNTS_PER_REGION
from starloom.sources.tables import SCHEMAS, read_table, table_path
from starloom.streaming import plain_sql
from starloom.streaming.monitoring import DetectionRates, ExtractionDelays, FieldVisits
from starloom.streaming.solving import ConeCounts, ExposureShifts, ImageCalibration
from tests.support.compare import assert_same_rows, run_duckdb_query
from tests.support.odd_sky import START_TIME
from tests.support.solving import solve_all_images


def load_static_input(spark, data_dir, name):
    return (
        build_scratch_layout(spark, table_path(data_dir, name))
        if name == "stars"
        else read_table(spark, data_dir, name)
    )


def test_images_are_calibrated_incrementally(spark, data_dir, tmp_path):
    job = ImageCalibration(
        spark,
        f"{tmp_path}/in",
        f"{tmp_path}/out",
        load_static_input(spark, data_dir, "stars"),
    )
    expected = solve_all_images(data_dir)
    assert_same_rows(job.replay(data_dir), expected, "image")
    invalid = [
        row
        for row in expected
        if row["status"] not in ("ok", "no_match", "no_reference")
    ]
    assert_same_rows(
        job.rejected.read(),
        [dict(image=row["image"], reason=row["status"]) for row in invalid],
        "image",
    )


@pytest.mark.parametrize(
    ("kind", "fixed", "sql", "key"),
    [
        (DetectionRates, (), plain_sql.DETECTIONS_PER_HOUR, "window_start"),
        (ExtractionDelays, (), plain_sql.PROMPT_DETECTIONS_PER_EXPOSURE, "exposure_id"),
        (ConeCounts, ("stars",), plain_sql.CONE_COUNTS_PER_REQUEST, "path"),
        (
            ExposureShifts,
            ("exposures", "stars"),
            plain_sql.SHIFT_PER_EXPOSURE,
            "exposure_id",
        ),
    ],
    ids=["rates", "delays", "cones", "shifts"],
)
def test_crash_between_write_and_commit_creates_no_duplicates(
    spark, odd_dir, tmp_path, kind, fixed, sql, key
):
    class CrashingJob(kind):
        def handle(self, batch, batch_id):
            super().handle(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("made-up crash")

    for name in kind.inputs:
        read_table(spark, odd_dir, name).repartition(3).write.parquet(
            f"{tmp_path}/in/{name}"
        )
    job_args = (
        spark,
        f"{tmp_path}/in",
        f"{tmp_path}/out",
        *(load_static_input(spark, odd_dir, name) for name in fixed),
    )
    with pytest.raises(Exception, match="made-up crash"):
        CrashingJob(*job_args).catch_up(files_per_batch=1)
    restarted_job = kind(*job_args)
    restarted_job.catch_up(files_per_batch=1)
    assert_same_rows(restarted_job.result(), run_duckdb_query(odd_dir, sql), key)


@pytest.fixture
def searches(monkeypatch):
    """Record the exposure IDs passed to each `SkyLayout.search` call."""
    calls, original_search = [], SkyLayout.search

    def search_spy(layout, cones):
        calls.append({row.exposure_id for row in cones.collect()})
        return original_search(layout, cones)

    monkeypatch.setattr(SkyLayout, "search", search_spy)
    return calls


def test_star_search_is_reused_only_by_batches_covering_most_exposures(
    spark, odd_dir, tmp_path, searches
):
    expected = run_duckdb_query(odd_dir, plain_sql.SHIFT_PER_EXPOSURE)
    solved_ids = sorted(row["exposure_id"] for row in expected)
    detections = read_table(spark, odd_dir, "detections")
    exposures = load_static_input(spark, odd_dir, "exposures").join(
        detections, "exposure_id", "left_semi"
    )
    job = ExposureShifts(
        spark,
        f"{tmp_path}/in",
        f"{tmp_path}/out",
        exposures,
        load_static_input(spark, odd_dir, "stars"),
    )

    detections.filter(f"exposure_id = {solved_ids[0]}").write.parquet(
        f"{tmp_path}/in/detections"
    )
    job.catch_up()
    assert searches == [{solved_ids[0]}]

    assert_same_rows(job.replay(odd_dir, n_deliveries=2), expected, "exposure_id")
    assert len(searches) == 2 and searches[1] >= set(solved_ids)


def test_empty_exposures_yield_no_shifts_and_leak_no_state_stores(
    spark, odd_dir, tmp_path
):
    local_dir = Path(
        spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark._jsc.getConf())
    )
    stores_before = set(local_dir.glob("StateStoreId*"))
    exposures = spark.createDataFrame([], SCHEMAS["exposures"])
    job = ExposureShifts(
        spark,
        f"{tmp_path}/in",
        f"{tmp_path}/out",
        exposures,
        load_static_input(spark, odd_dir, "stars"),
    )
    assert job.replay(odd_dir, n_deliveries=1).collect() == []
    assert set(local_dir.glob("StateStoreId*")) <= stores_before


def test_invalid_requests_are_quarantined_exactly_once(spark, odd_dir, tmp_path):
    job = ConeCounts(
        spark,
        f"{tmp_path}/in",
        f"{tmp_path}/out",
        load_static_input(spark, odd_dir, "stars"),
    )
    job.replay(odd_dir, n_deliveries=2)
    invalid = run_duckdb_query(
        odd_dir, f"SELECT path FROM ({STAR_COUNTS_PER_REGION}) WHERE status = 'invalid'"
    )
    assert_same_rows(job.rejected.read().select("path"), invalid, "path")


def test_late_exposure_merges_two_visits(spark, tmp_path):
    job = FieldVisits(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    for minutes, expected_counts in (((0, 60), [1, 1]), ((30,), [3])):
        rows = [
            dict(field_id=1, observed_at=START_TIME + timedelta(minutes=minute))
            for minute in minutes
        ]
        spark.createDataFrame(rows, SCHEMAS["exposures"]).write.parquet(
            f"{tmp_path}/in/exposures", mode="append"
        )
        job.catch_up()
        assert [row.n_exposures for row in job.result().collect()] == expected_counts
