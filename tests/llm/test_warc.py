import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest

from starloom.llm.plain_sql import RECORD_PER_PAGE
from starloom.llm.queries import archived_pages
from starloom.llm.tables import SCHEMAS
from starloom.llm.warc import read_warc, with_original, write_warc
from starloom.llm.warc_format import WarcReader, encode_record
from tests.llm import corpus
from tests.support.compare import assert_same_rows, collect_rows

VALID_RECORD = encode_record({"WARC-Type": "resource"}, b"hello")
UNCOMPRESSED_RECORD = gzip.decompress(VALID_RECORD)

# Synthetic corrupt records, each paired with its expected status.
CORRUPT_RECORDS = [
    (
        "bad_block_digest",
        gzip.compress(UNCOMPRESSED_RECORD.replace(b"hello", b"jello")),
    ),
    (
        "bad_payload_digest",
        encode_record({"WARC-Payload-Digest": "sha1:AAAA"}, b"hello"),
    ),
    ("unknown_digest", encode_record({"WARC-Payload-Digest": "crc:1"}, b"hello")),
    (
        "bad_length",
        gzip.compress(UNCOMPRESSED_RECORD.replace(b"Length: 5", b"Length: 4")),
    ),
    (
        "bad_length",
        gzip.compress(UNCOMPRESSED_RECORD.replace(b"Length: 5", b"Length: 6")),
    ),
    (
        "bad_length",
        gzip.compress(UNCOMPRESSED_RECORD.replace(b"Length: 5", b"Length: five")),
    ),
    (
        "too_large",
        gzip.compress(UNCOMPRESSED_RECORD.replace(b"Length: 5", b"Length: 5000000000")),
    ),
    ("bad_header", gzip.compress(b"not a record")),
    ("bad_gzip", VALID_RECORD[:-8] + bytes(8)),
    ("bad_gzip", b"junk between members"),
]


def read_record_statuses(data):
    records = list(WarcReader(io.BytesIO(data)))
    assert sum(record.length for record in records) == len(data)
    return [record.status for record in records]


@pytest.mark.parametrize("chunk_bytes", [1, 7, 65536])
def test_reader_reports_corrupt_records_and_continues(monkeypatch, chunk_bytes):
    monkeypatch.setattr("starloom.llm.warc_format.CHUNK_BYTES", chunk_bytes)
    for status, member in CORRUPT_RECORDS:
        assert read_record_statuses(VALID_RECORD + member + VALID_RECORD) == [
            "ok",
            status,
            "ok",
        ]
    assert read_record_statuses(VALID_RECORD + VALID_RECORD[:-3]) == ["ok", "truncated"]
    assert read_record_statuses(b"") == []


def test_reads_records_from_third_party_writers():
    block = random.Random(0).randbytes(300_000)
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nNote: folded\r\n line\r\nContent-Length: %d\r\n"
        % len(block)
    )
    header += b"WARC-Block-Digest: sha1:" + base64.b32encode(
        hashlib.sha1(block).digest()
    )
    (record,) = WarcReader(
        io.BytesIO(gzip.compress(header + b"\r\n\r\n" + block + b"\r\n\r\n"))
    )
    assert (record.status, record.payload, record.headers["note"]) == (
        "ok",
        block,
        "folded line",
    )


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        archived_pages(spark, sample_dir),
        corpus.run_duckdb_query(sample_dir, RECORD_PER_PAGE),
        "page_id",
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    # Synthetic page whose content mimics a WARC record boundary.
    adversarial_html = f"\r\n\r\n{UNCOMPRESSED_RECORD.decode()}" + corpus.generate_text(
        0, 500_000
    )
    pages = [
        (1, "http://a.example/x y\r\nContent-Length: 0", adversarial_html, None),
        (1, "http://a.example/again", adversarial_html, None),
        (2, None, adversarial_html, 1),
        (None, "http://a.example/", adversarial_html, None),
        *[(3, "", "é" * 50, None), (4, "u", "é" * 50, 3), (4, "u", "é" * 50, 3)],
        *[
            (5, "u", "x" * 99, None),
            (6, "u", "x" * 99, None),
            (7, "u", None, None),
            (8, "u", "", None),
        ],
    ]
    pages_df = spark.createDataFrame([page[:3] for page in pages], SCHEMAS["pages"])
    write_warc(corpus.with_extra_columns(pages_df, "digest", "payload"), str(tmp_path))
    records = collect_rows(
        with_original(read_warc(spark, str(tmp_path)), "page_id", "payload")
    )
    assert {row["status"] for row in records} == {"ok"}
    assert "http://a.example/x%20y%0D%0AContent-Length:%200" in {
        row["url"] for row in records
    }
    actual = [
        (
            row["page_id"],
            (row["original"] or row)["payload"],
            (row["original"] or {}).get("page_id"),
        )
        for row in records
    ]
    expected = [
        (page_id, (html or "").encode(), original_id)
        for page_id, _, html, original_id in pages
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    for row in records:
        data = Path(row["archive"].removeprefix("file:")).read_bytes()
        assert gzip.decompress(data[row["offset"] :][: row["length"]]).startswith(
            b"WARC/1.1\r\nWARC-Type: re"
        )

    write_warc(pages_df.limit(0), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).collect() == []
