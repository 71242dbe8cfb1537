"""Tests for the command-line interface."""

import pytest

from starloom.cli import JOBS, main
from starloom.sources.tables import table_path


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__.replace("_", "-") in help_text for job in JOBS)


def test_runs_job_with_arguments_and_options(spark, odd_dir, tmp_path):
    main(
        [
            "build-layout",
            table_path(odd_dir, "stars"),
            f"{tmp_path}/stars",
            f"{tmp_path}/bounds",
            "--n-ranges",
            "3",
        ]
    )
    bounds_df = spark.read.parquet(f"{tmp_path}/bounds")
    assert bounds_df.columns == ["pid", "first", "last"] and bounds_df.count() == 3
