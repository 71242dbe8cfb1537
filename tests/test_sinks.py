"""Tests for sinks, covering task failures, job failures and files that span multiple tasks."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from starloom.plans.session import settings, get_parallelism
from starloom.sinks.batches import BatchTable
from starloom.sinks.folders import publish_files
from starloom.sinks.ldac import LdacColumn, write_catalogs
from starloom.sources.files import read_text_files
from tests.support import fits
from tests.support.solving import base_name


def make_parts_df(spark, text):
    return spark.range(6).selectExpr(
        "concat(id % 2, '.txt') AS name",
        "id AS part_no",
        f"binary('{text}' || id) AS content",
    )


def read_folder_contents(spark, folder):
    return {
        base_name(row.path): row.content
        for row in read_text_files(spark, str(folder)).collect()
    }


def make_flaky_renderer(failing_attempts):
    def render(rows):
        for row in rows:
            yield row["content"]
            if TaskContext.get().attemptNumber() in failing_attempts:
                raise OSError("made-up failure in the middle of a file")

    return render


def test_failed_task_leaves_no_partial_file(spark, tmp_path):
    publish_files(make_parts_df(spark, "a"), str(tmp_path), make_flaky_renderer({0}))
    assert read_folder_contents(spark, tmp_path) == {
        "0.txt": "a0a2a4",
        "1.txt": "a1a3a5",
    }
    assert sorted(file.name for file in tmp_path.rglob("*") if file.is_file()) == [
        "0.txt",
        "1.txt",
        "_CURRENT",
    ]


def test_failed_job_preserves_previous_output(spark, tmp_path):
    publish_files(make_parts_df(spark, "a"), str(tmp_path))
    with pytest.raises(Exception, match="made-up failure"):
        publish_files(
            make_parts_df(spark, "b"), str(tmp_path), make_flaky_renderer(range(9))
        )
    assert read_folder_contents(spark, tmp_path) == {
        "0.txt": "a0a2a4",
        "1.txt": "a1a3a5",
    }
    assert sorted(file.name for file in tmp_path.rglob("*") if file.is_file()) == [
        "0.txt",
        "1.txt",
        "_CURRENT",
    ]


def test_file_names_over_filesystem_limit_round_trip(spark, tmp_path):
    parts = make_parts_df(spark, "a").selectExpr(
        "repeat('é', 200) || name AS name", "part_no", "content"
    )
    publish_files(parts, str(tmp_path))
    assert read_folder_contents(spark, tmp_path) == {
        "é" * 200 + "0.txt": "a0a2a4",
        "é" * 200 + "1.txt": "a1a3a5",
    }


def test_raw_files_are_partitioned_by_size(spark, tmp_path, monkeypatch):
    for minute in range(40):
        (tmp_path / f"2021-03-04T05:{minute:02}.txt").write_text("x" * 1000)

    assert len(read_folder_contents(spark, tmp_path)) == 40
    assert read_text_files(spark, str(tmp_path)).rdd.getNumPartitions() == min(
        40, get_parallelism(spark)
    )
    monkeypatch.setattr("starloom.sources.files.TASK_BYTES", 1000)
    assert (
        read_text_files(spark, str(tmp_path)).rdd.glom().map(len).collect() == [1] * 40
    )


def test_catalog_encoded_by_multiple_tasks_preserves_row_order(spark, tmp_path):
    objects = spark.range(50_000).selectExpr(
        "'big' AS path", "-id AS place", "double(id) AS value"
    )
    files = spark.sql(
        "SELECT 'big' AS path, 'big.ldac' AS name, binary(rpad('END', 80)) AS image_header"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_catalogs(
            files,
            objects,
            "place",
            [LdacColumn("VALUE", "1D", "", "F8.1")],
            str(tmp_path),
        )
    (file,) = Path(tmp_path).glob("*/big.ldac")
    _, written_rows = fits.read_tables(file.read_bytes())["LDAC_OBJECTS"]
    assert [row["VALUE"] for row in written_rows] == list(range(49_999, -1, -1))


def test_batch_table_upserts_and_overwrites_replayed_batches(spark, tmp_path):
    table = BatchTable(spark, f"{tmp_path}/table", "key int, value string", ["key"])
    assert table.read().count() == 0
    for batch_id, rows in (
        (0, "(1, 'a'), (2, 'a')"),
        (1, "(2, 'lost'), (4, 'lost')"),
        (1, "(2, 'b'), (3, 'b')"),
    ):
        table.write(
            spark.sql(f"SELECT * FROM VALUES {rows} AS rows(key, value)"), batch_id
        )
    assert dict(table.read().collect()) == {1: "a", 2: "b", 3: "b"}
    assert dict(table.read(before=1).collect()) == {1: "a", 2: "a"}


def test_batch_table_reads_from_latest_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("starloom.sinks.batches.BATCHES_PER_SNAPSHOT", 2)
    table = BatchTable(spark, str(tmp_path), "key int, value int", ["key"])
    for batch_id in (0, 1, 2, 2, 3, 4):
        table.write(
            spark.sql(f"SELECT {batch_id % 3} AS key, {batch_id} AS value"), batch_id
        )
    # Corrupt a batch already covered by the snapshots, so any attempt to read it fails.
    for file in tmp_path.glob("batch_id=1/*.parquet"):
        file.write_bytes(b"not parquet")
    assert dict(table.read().collect()) == {0: 3, 1: 4, 2: 2}
    assert dict(table.read(before=3).collect()) == {0: 0, 1: 1, 2: 2}
