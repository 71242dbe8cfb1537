"""Tests that photometry joins shuffle the apertures rather than the checkpointed image tiles."""

import re

from starloom.imaging import queries as imaging


def get_shuffled_columns(df, capsys):
    df.explain("formatted")
    return set(
        re.findall(
            r"(\w+)#",
            "".join(re.findall(r"Exchange\nInput.*", capsys.readouterr().out)),
        )
    )


def test_kron_photometry_does_not_shuffle_tiles(spark, sample_dir, capsys):
    shuffled_columns = get_shuffled_columns(
        imaging.kron_photometry(spark, sample_dir), capsys
    )
    assert "radius" in shuffled_columns and "signals" not in shuffled_columns


def test_neighbour_masking_does_not_shuffle_tiles(spark, sample_dir, capsys):
    shuffled_columns = get_shuffled_columns(
        imaging.extract_sources(spark, sample_dir), capsys
    )
    assert "pixel_x" in shuffled_columns and shuffled_columns.isdisjoint(
        {"signals", "owners"}
    )
