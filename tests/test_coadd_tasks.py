"""Tests for how image coaddition is partitioned across Spark tasks."""

from pyspark.sql import functions as F

from starloom.imaging import coadd
from starloom.imaging.strips import split_into_strips
from starloom.sources.fits_headers import filter_valid_images
from starloom.sources.tables import read_table


def test_partition_size_is_bounded_and_counts_are_independent_of_strip_size(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(coadd, "TASK_PIXELS", 10_000)
    images_df = filter_valid_images(read_table(spark, sample_dir, "image_files"))
    default_df, thin_strips_df = (
        coadd.coadd(strips_df)
        for strips_df in (
            split_into_strips(images_df),
            split_into_strips(images_df, strip_pixels=1),
        )
    )
    partition_sizes = [
        row["count"]
        for row in default_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) > 50_000 and max(partition_sizes) <= 10_000
    compare_cols = ("band", "cell", "n_pixels", "n_images")
    assert sorted(thin_strips_df.select(*compare_cols).collect()) == sorted(
        default_df.select(*compare_cols).collect()
    )
