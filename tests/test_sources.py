"""Tests for file listing, parsing and validation against a card-by-card reference FITS reader."""

import pytest

from starloom.jobs import load, validate
from starloom.sources import queries
from starloom.sources.files import read_files
from starloom.sources.tables import table_path
from tests.support import fits
from tests.support.compare import assert_same_rows, collect_rows, read_table_rows
from tests.support.extraction import images_of
from tests.support.solving import base_name, catalog_status, parse_region_name


@pytest.fixture
def images(data_dir):
    return [
        row
        for row in read_table_rows(data_dir, "image_files")
        if row["path"].endswith(".fits")
    ]


@pytest.fixture
def catalogs(data_dir):
    return read_table_rows(data_dir, "catalog_files")


def test_list_images(spark, data_dir, images):
    expected = [
        dict(
            path=row["path"],
            name=name,
            stem=name[:-5],
            n_bytes=len(row["content"]),
            modified_at=row["modified_at"],
        )
        for row in images
        for name in [base_name(row["path"])]
    ]
    assert_same_rows(queries.list_images(spark, data_dir), expected, "path")


def test_header_cards(spark, data_dir, images):
    expected = [
        dict(path=row["path"], card_no=card_no, keyword=keyword, value=value)
        for row in images
        for card_no, (keyword, value) in enumerate(
            fits.read_primary_cards(row["content"]) or [], 1
        )
    ]
    assert_same_rows(
        queries.fits_header_cards(spark, data_dir), expected, "path card_no"
    )


def test_typed_headers(spark, data_dir, images):
    headers = {row["path"]: fits.read_primary_cards(row["content"]) for row in images}
    expected = [
        dict(path=path) | fits.parse_typed_header(cards)
        for path, cards in headers.items()
        if cards
    ]
    assert_same_rows(
        queries.fits_header_table(spark, data_dir), expected, "path", tolerance=0
    )


def test_image_regions(spark, data_dir):
    expected = [
        dict(
            path=image.path,
            center_ra=ra,
            center_dec=dec,
            radius=radius,
            search_radius=radius + 1 / 60,
        )
        | {name: image.header[name] for name in ("crval1", "crval2")}
        for image in images_of(data_dir)
        for ra, dec, radius in [image.wcs.disc()]
    ]
    assert_same_rows(queries.image_regions(spark, data_dir), expected, "path")


def test_region_names(spark, data_dir, catalogs):
    regions = {row["path"]: parse_region_name(row["path"]) for row in catalogs}
    columns = ("path", "stem", *queries.REGION_COLUMNS)
    expected = [
        dict(zip(columns, (path, *region, region[3] + 1 / 60)))
        for path, region in regions.items()
        if region
    ]
    assert_same_rows(
        queries.parse_region_names(spark, data_dir), expected, "path", tolerance=0
    )


def test_images_are_validated_and_quarantined(spark, data_dir, images, tmp_path):
    expected = [
        dict(path=row["path"], status=fits.image_status(row["content"]))
        for row in images
    ]
    assert_same_rows(
        validate.validate_images(
            spark, table_path(data_dir, "image_files"), str(tmp_path)
        ),
        expected,
        "path",
    )
    rejected = [
        dict(path=row["path"], reason=row["status"])
        for row in expected
        if row["status"] != "ok"
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path)), rejected, "path")


def test_catalogs_are_validated_and_quarantined(spark, data_dir, catalogs, tmp_path):
    expected = [
        dict(
            path=row["path"],
            status=catalog_status(row),
            n_rows=catalog and len(catalog[1]),
        )
        for row in catalogs
        for catalog in [fits.read_catalog(row["content"])]
    ]
    validation_results = validate.validate_catalogs(
        spark, table_path(data_dir, "catalog_files"), str(tmp_path)
    )
    assert_same_rows(validation_results, expected, "path")
    assert spark.read.parquet(str(tmp_path)).count() == sum(
        row["status"] != "ok" for row in expected
    )


def test_ldac_rows_are_loaded_and_unreadable_files_reported(
    spark, data_dir, catalogs, tmp_path
):
    catalogs_by_path = {
        row["path"]: fits.read_catalog(row["content"])
        for row in catalogs
        if row["path"].endswith(".ldac")
    }
    expected = [
        dict(path=path, row_no=row_no)
        | {name.lower(): row[name] for name in fits.EXTRACTOR_NAMES}
        for path, catalog in catalogs_by_path.items()
        for row_no, row in enumerate(catalog[1] if catalog else [], 1)
    ]
    detections = load.load_ldac_detections(
        spark, table_path(data_dir, "catalog_files"), str(tmp_path)
    )
    assert_same_rows(detections, expected, "path row_no", tolerance=0)
    unreadable = [
        dict(path=path) for path, catalog in catalogs_by_path.items() if not catalog
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path)), unreadable, "path")


def test_malformed_lines_are_counted_per_file(spark, odd_dir, tmp_path):
    load.load_ascii_detections(spark, table_path(odd_dir, "ascii_files"), str(tmp_path))
    report = {
        base_name(row.path): (row.n_good, row.n_bad)
        for row in spark.read.parquet(str(tmp_path)).collect()
    }
    assert report == {
        "mixed.txt": (4, 5),
        "stars.txt": (1, 2),
        "comments.txt": (0, 0),
        "empty.txt": (0, 0),
    }


def test_raw_files_and_packed_table_return_same_rows(spark, odd_dir, tmp_path):
    for row in read_table_rows(odd_dir, "image_files"):
        (tmp_path / base_name(row["path"])).write_bytes(row["content"])
    raw_files, packed_files = (
        sorted(
            (base_name(row["path"]), row["content"])
            for row in collect_rows(read_files(spark, folder, ".fits"))
        )
        for folder in (str(tmp_path), table_path(odd_dir, "image_files"))
    )
    assert raw_files == packed_files
    assert {"empty.fits", "_seam 100%.fits"} <= dict(raw_files).keys()
