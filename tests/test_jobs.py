"""Test the results, output files and rerun behaviour of the file-based jobs."""

import logging
from pathlib import Path

import numpy as np
import pytest

from starloom.calibration.observations import Observations
from starloom.calibration.plain_sql import POINTING_PER_EXPOSURE
from starloom.catalog.layout import build_scratch_layout
from starloom.jobs import (
    calibrate,
    extract,
    publish,
    queries,
    reference_catalogs,
    register,
)
from starloom.jobs.resume import BatchedCalibration, calibrate_in_batches
from starloom.sinks.tables import publish_table
from starloom.sources.tables import read_table, table_path
from tests.support import fits, odd_sky, sky
from tests.support.compare import (
    assert_same_rows,
    group_rows,
    collect_rows,
    run_duckdb_query,
    read_table_rows,
    drop_fields,
)
from tests.support.extraction import images_of
from tests.support.solving import (
    base_name,
    solve_all_images,
    parse_region_name,
    solve_catalog,
    solve_image,
    star_positions,
)


def get_published_files(output_dir):
    """Return the sorted files in the currently published version of an output directory."""
    version_dir = Path(output_dir) / (Path(output_dir) / "_CURRENT").read_text().strip()
    return sorted(file for file in version_dir.iterdir() if file.is_file())


@pytest.mark.runs(query=queries.extract_catalogs)
def test_extract_catalogs(result, data_dir):
    expected = []
    for image in images_of(data_dir):
        aggregates = [None] * 3
        if image.sources:
            aggregates = sum(source.flux for source in image.sources), *np.mean(
                [source.centroid for source in image.sources], 0
            )
        values = (
            base_name(image.path)[:-5],
            *image.wcs.disc(),
            len(image.sources),
            *aggregates,
        )
        expected.append(
            dict(
                zip(
                    "stem center_ra center_dec radius n_sources total_flux mean_x mean_y".split(),
                    values,
                )
            )
        )
    assert_same_rows(result, expected, "stem")


@pytest.mark.runs(query=queries.calibrate_images)
def test_calibrate_images(result, data_dir):
    assert_same_rows(
        result, drop_fields(solve_all_images(data_dir), "modified_at"), "image"
    )


@pytest.mark.runs(query=queries.calibrate_catalogs)
def test_calibrate_catalogs(result, data_dir):
    expected = [
        solve_catalog(data_dir, file)
        for file in read_table_rows(data_dir, "catalog_files")
    ]
    assert_same_rows(result, expected, "path")


@pytest.mark.runs(query=queries.extract_then_calibrate)
def test_extract_then_calibrate(result, data_dir):
    expected = [
        dict(image=base_name(image.path)) | solve_image(data_dir, image, "midpoint")
        for image in images_of(data_dir)
    ]
    assert_same_rows(result, expected, "image")


def test_image_exceeding_projection_bounds_is_not_dropped(spark, tmp_path):
    content = odd_sky.image(
        odd_sky.make_frame_header(10, 20, (8, 8), arcsec=50_000, projection="SIN"),
        np.zeros((8, 8)),
    )
    odd_sky.write_table(
        tmp_path, "image_files", [dict(path="all/sky.fits", content=content)]
    )
    odd_sky.write_table(tmp_path, "stars", [odd_sky.make_star(1, 10, 20)])
    (row,) = queries.extract_then_calibrate(spark, str(tmp_path)).collect()
    assert tuple(row) == ("sky.fits", "no_reference", 0, 0, -1, -1, -1, -1, None, None)


def test_calibrating_fits_directory_logs_required_partitions(
    spark, odd_dir, tmp_path, caplog
):
    for row in read_table_rows(odd_dir, "image_files"):
        (tmp_path / base_name(row["path"])).write_bytes(row["content"])
    layout = build_scratch_layout(spark, table_path(odd_dir, "stars"))
    with caplog.at_level(logging.INFO, "starloom"):
        solutions_df = calibrate.calibrate_images(
            spark,
            str(tmp_path),
            layout.table_path,
            layout.bounds_path,
            f"{tmp_path}-out",
            "midpoint",
        )
    assert_same_rows(
        solutions_df,
        drop_fields(solve_all_images(odd_dir, "midpoint"), "modified_at"),
        "image",
    )
    ((n_partitions, _, pids),) = (
        record.args for record in caplog.records if record.name.startswith("starloom")
    )
    assert pids == sorted(pids) and n_partitions == len(pids) > 0


def test_extraction_overwrites_existing_catalogs_and_reports_skipped_files(
    spark, odd_dir, tmp_path
):
    catalogs_dir = str(tmp_path / "my catalogs")
    images_dir = tmp_path / "images"
    extract.extract_catalogs(spark, table_path(odd_dir, "image_files"), catalogs_dir)
    assert len(get_published_files(catalogs_dir)) == len(images_of(odd_dir))

    images_dir.mkdir()
    content = read_table_rows(odd_dir, "image_files")[0]["content"]
    for name, data in {
        "only.fits": content,
        "empty.fits": b"",
        "x" * 240 + ".fits": content,
    }.items():
        (images_dir / name).write_bytes(data)
    skipped_df = extract.extract_catalogs(spark, str(images_dir), catalogs_dir)
    assert sorted(row.reason for row in skipped_df.collect()) == ["no_header"]
    assert sorted(
        row.stem
        for row in extract.read_catalog_summaries(spark, catalogs_dir).collect()
    ) == ["only", "x" * 240]
    file, duplicate_file = get_published_files(catalogs_dir)
    assert file.read_bytes() == duplicate_file.read_bytes()
    header, rows = fits.read_catalog(file.read_bytes())
    assert fits.read_primary_cards(header) == fits.read_primary_cards(content)
    assert [row["XWIN_IMAGE"] for row in rows] == pytest.approx(
        [source.centroid[0] for source in images_of(odd_dir)[0].sources]
    )


def test_reference_catalogs_are_standard_fits(spark, odd_dir, tmp_path):
    catalogs_dir = str(tmp_path / "catalogs")
    rejected_path = str(tmp_path / "bad")
    reference_catalogs.convert_star_lists(
        spark, table_path(odd_dir, "csv_files"), catalogs_dir, rejected_path
    )
    assert sorted(
        row.line_no for row in spark.read.parquet(rejected_path).collect()
    ) == [3, 4, 5, 7, 8, 9, 10, 11]
    assert len(get_published_files(catalogs_dir)) == 2
    for file in get_published_files(catalogs_dir):
        tables = fits.read_tables(file.read_bytes())
        header, rows = tables["LDAC_OBJECTS"]
        assert file.stat().st_size % 2880 == 0
        assert list(tables) == ["LDAC_IMHEAD", "LDAC_OBJECTS"] and len(rows) == 3
        assert (
            list(rows[0])
            == "X_WORLD Y_WORLD ERRA_WORLD ERRB_WORLD MAG MAGERR OBSDATE".split()
        )
        assert [
            header[f"TFORM{n}"] for n in range(1, 8)
        ] == "1D 1D 1E 1E 1E 1E 1D".split()
        assert [
            header[f"TUNIT{n}"] for n in range(1, 8)
        ] == "deg deg deg deg mag mag yr".split()
        assert all(header[f"TDISP{n}"] for n in range(1, 8))


def test_extracted_catalogs_are_paired_with_their_references(spark, data_dir, tmp_path):
    catalogs_path = table_path(data_dir, "catalog_files")
    stars_path = table_path(data_dir, "stars")
    pairs = collect_rows(
        reference_catalogs.pair_catalogs_with_references(
            spark, catalogs_path, stars_path, str(tmp_path)
        )
    )
    stars_by_file = {
        file.name: fits.read_tables(file.read_bytes())["LDAC_OBJECTS"][1]
        for file in get_published_files(tmp_path)
    }
    _, ra, dec = star_positions(data_dir)
    expected = []
    for file in read_table_rows(data_dir, "catalog_files"):
        if region := parse_region_name(file["path"]):
            matched_ra = ra[
                sky.angular_distance(*region[1:3], ra, dec) < region[3] + 1 / 60
            ].tolist()
            row = dict(
                path=file["path"],
                image=f"{region[0]}.fits",
                reference_file=matched_ra,
                n_reference=len(matched_ra),
            )
            expected += [row | dict(content=file["content"])] if matched_ra else []
    actual = [
        row
        | dict(
            reference_file=[
                star["X_WORLD"] for star in stars_by_file[row["reference_file"]]
            ]
        )
        for row in pairs
    ]
    assert_same_rows(actual, expected, "path", tolerance=0)


def test_solution_files_round_trip(spark, data_dir, tmp_path):
    expected = [
        dict(exposure_id=row["exposure_id"], file_name=f"{row['exposure_id']}.head")
        | {name: row[name] for name in ("crval1", "crval2", "astrrms1", "astrrms2")}
        for row in run_duckdb_query(data_dir, POINTING_PER_EXPOSURE)
        if row["status"] == "ok"
    ]
    assert_same_rows(
        register.export_solutions(spark, data_dir, str(tmp_path)),
        expected,
        "exposure_id",
    )
    for file in get_published_files(tmp_path):
        lines = file.read_text().splitlines()
        assert len(lines) == 5 and lines[-1] == "END" and max(map(len, lines)) <= 80


def test_merging_solutions_is_idempotent(spark, odd_dir, tmp_path):
    register_dir = str(tmp_path / "register")
    rejected_path = str(tmp_path / "unused")
    exposures_df = read_table(spark, odd_dir, "exposures")
    publish_table(exposures_df, register_dir)
    first_run, second_run = (
        collect_rows(
            register.apply_solutions(
                spark, register_dir, table_path(odd_dir, "head_files"), rejected_path
            )
        )
        for _ in range(2)
    )
    assert_same_rows(second_run, first_run, "exposure_id", tolerance=0)
    solution_columns = ("crval1", "crval2", *register.SOLVED_FIELDS)
    assert_same_rows(
        drop_fields(first_run, *solution_columns),
        drop_fields(collect_rows(exposures_df), *solution_columns),
        "exposure_id",
        tolerance=0,
    )
    reasons = {
        base_name(row.path): row.reason
        for row in spark.read.parquet(rejected_path).collect()
    }
    assert reasons == {
        "e2.head": "incomplete",
        "e3.head": "out_of_range",
        "e4.head": "incomplete",
        "e100.head": "no_exposure",
        "stray.head": "no_exposure",
    }


def test_restart_skips_completed_batches(spark, odd_dir, tmp_path):
    def get_batch_files(batch_id):
        return set(tmp_path.glob(f"results/batch_id={batch_id}/*.parquet"))

    job = BatchedCalibration(Observations.read(spark, odd_dir), str(tmp_path))
    job.store(0)
    job.mark_finished(0)
    job.store(1)
    committed_files = get_batch_files(0)
    uncommitted_files = get_batch_files(1)
    assert job.pending() == [1, 2]

    calibrate_in_batches(spark, odd_dir, str(tmp_path))
    assert get_batch_files(0) == committed_files and get_batch_files(1).isdisjoint(
        uncommitted_files
    )
    all_files = get_batch_files("*")
    assert_same_rows(
        calibrate_in_batches(spark, odd_dir, str(tmp_path)),
        run_duckdb_query(odd_dir, POINTING_PER_EXPOSURE),
        "exposure_id",
    )
    assert get_batch_files("*") == all_files
    with pytest.raises(ValueError, match="3 batches"):
        calibrate_in_batches(spark, odd_dir, str(tmp_path), n_batches=5)


def test_every_detection_is_linked_to_its_object(spark, odd_dir, tmp_path):
    objects_df = publish.publish_objects(
        spark, odd_dir, f"{tmp_path}/objects", f"{tmp_path}/links"
    )
    links_by_object = group_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/links")), "object_id"
    )
    expected = [
        dict(object_id=min(row["detection_id"] for row in rows), n_detections=len(rows))
        for rows in links_by_object.values()
    ]
    assert_same_rows(
        objects_df.select("object_id", "n_detections"), expected, "object_id"
    )
    assert [row["object_id"] for row in expected] == list(links_by_object)
