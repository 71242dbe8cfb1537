"""Test that file contents are passed to Python workers in Arrow batches of a few megabytes."""

from unittest.mock import Mock

import pyarrow as pa
import pytest

from starloom.jobs import astrometry
from starloom.plans.lineage import checkpoint, stash
from starloom.plans.session import settings
from starloom.sources.tables import table_path


@pytest.mark.parametrize("store", [checkpoint, stash])
def test_wide_rows_use_small_batches_regardless_of_session_config(spark, store):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    files_df = spark.range(400, numPartitions=1).selectExpr(
        "binary(repeat(string(id % 10), 100000)) AS content"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "64MB"}):
        batch_sizes = [
            row.n_bytes
            for row in store(
                files_df.mapInArrow(get_batch_sizes, "n_bytes long")
            ).collect()
        ]
    assert sum(batch_sizes) >= 40_000_000 and max(batch_sizes) < 3_000_000


def test_catalogs_are_parsed_once_before_solving(
    spark, sample_dir, tmp_path, monkeypatch
):
    mock_solve = Mock(side_effect=InterruptedError)
    monkeypatch.setattr(astrometry, "solve_alone", mock_solve)
    paths = (str(tmp_path / name) for name in ("stars", "bounds", "solutions", "heads"))
    with pytest.raises(InterruptedError):
        astrometry.solve_catalogs(
            spark, table_path(sample_dir, "catalog_files"), *paths
        )
    for df in mock_solve.call_args.args[:2]:
        assert not df.inputFiles() and not df.isEmpty()
