"""Write web pages to WARC archives with payload deduplication, and read archives into DataFrames."""

import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.batches import SLICE_BYTES, repartition_if_small, slice_batches
from starloom.llm.warc_format import (
    BLANK_LINE,
    MAX_BLOCK_BYTES,
    WarcReader,
    encode_record,
)
from starloom.plans.joins import broadcast_if_small, join_group_summary
from starloom.plans.lineage import checkpoint, delete_materialised
from starloom.plans.session import SKEW_SETTINGS, settings
from starloom.plans.steps import (
    add_columns,
    first_row_per_group,
    add_columns_with_barrier,
    aggregate_by,
)
from starloom.sinks.folders import new_edition, write_file
from starloom.sources.files import list_files
from starloom.sources.storage import get_current_version_path, resolve_filesystem

ARCHIVE_SUFFIX = ".warc.gz"
MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "status": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    compression_level: int = 4,
) -> str:
    """Write one WARC record per row of `pages` (page_id, url, html) and return the published subdirectory.

    Each task streams one archive. Payloads of at least `min_revisit_bytes` are deduplicated: the page with the
    smallest page_id becomes a response record and its duplicates become revisit records that refer to it. Rows
    that tie for the smallest ID or have a null ID are always responses. A null html becomes an empty payload, a
    null url is omitted, and spaces and control characters in a url are percent-encoded. Other columns are
    ignored, payloads are never truncated, and empty input produces a directory with no archives.
    """
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    hashed_pages = add_columns_with_barrier(payloads, digest="sha2(payload, 256)")
    dedup_candidates = hashed_pages.where(f"length(payload) >= {min_revisit_bytes}")
    id_ranges = aggregate_by(
        dedup_candidates, ["digest"], original="min(page_id)", latest="max(page_id)"
    )
    duplicate_digests = checkpoint(id_ranges.where("original < latest").drop("latest"))
    records = repartition_if_small(hashed_pages).join(
        broadcast_if_small(duplicate_digests), "digest", "left"
    )
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    with new_edition(pages.sparkSession, output_dir) as edition, settings(
        pages.sparkSession, SKEW_SETTINGS
    ):
        records.mapInArrow(
            partial(_write_archive, edition, date, compression_level), "name string"
        ).collect()
    delete_materialised(duplicate_digests)
    return edition


def read_warc(
    spark: SparkSession, input_dir: str, max_block_bytes: int = MAX_BLOCK_BYTES
) -> DataFrame:
    """Read the .warc.gz files in a directory, one row per record. Each archive is streamed by one task.

    The columns are `archive`, the record's compressed `offset` and `length`, `status`, `headers` and `payload`,
    plus record_type, record_id, refers_to_id, url and page_id extracted from the headers. Corrupt records never
    fail the job: they get the status bad_gzip, truncated, bad_header, bad_length, bad_block_digest,
    bad_payload_digest, unknown_digest or too_large (block exceeds `max_block_bytes`), and reading continues with
    the next record. Valid records have the status `ok`. An empty file or directory produces no rows.
    """
    location = get_current_version_path(spark, input_dir)
    archives = list_files(spark, location, ARCHIVE_SUFFIX)
    return add_columns(
        archives.mapInArrow(
            partial(_read_archives, location, max_block_bytes),
            from_arrow_schema(RECORD_SCHEMA),
        ),
        record_type="headers['warc-type']",
        record_id="headers['warc-record-id']",
        refers_to_id="headers['warc-refers-to']",
        url="headers['warc-target-uri']",
        page_id="try_cast(headers['page-id'] AS bigint)",
    )


def with_original(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with the given columns of the response each revisit refers to (null for other records)."""
    responses = records.where("record_type = 'response'").selectExpr(
        "record_id AS refers_to_id", f"struct({', '.join(columns)}) AS original"
    )
    base_df = records.drop("original")
    originals = first_row_per_group(responses, ["refers_to_id"], "original")
    revisits = join_group_summary(
        base_df.where("refers_to_id IS NOT NULL"), originals, ["refers_to_id"], "left"
    )
    return base_df.where("refers_to_id IS NULL").unionByName(
        revisits, allowMissingColumns=True
    )


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _encode_page(page: dict, date: str, level: int) -> bytes:
    page_id = page["page_id"]
    url = page["url"]
    payload = page["payload"]
    digest = page["digest"]
    is_revisit = page["original"] is not None and page_id not in (
        None,
        page["original"],
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(url if page_id is None else page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(page["original"], digest) if is_revisit else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    return encode_record(
        headers, http_headers + BLANK_LINE + (b"" if is_revisit else payload), level
    )


def _write_archive(
    edition: str, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    members = (
        _encode_page(page, date, level)
        for batch in slice_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    if (first := next(members, None)) is not None:
        write_file(
            edition,
            f"pages-{TaskContext.get().partitionId():06}{ARCHIVE_SUFFIX}",
            chain([first], members),
        )
    return iter(())


def _read_archives(
    location: str, max_block_bytes: int, listings: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = resolve_filesystem(location)
    rows, buffered_bytes = [], 0
    for file in chain.from_iterable(listing.to_pylist() for listing in listings):
        with filesystem.open_input_file(f"{base_path}/{file['stored_name']}") as stream:
            for record in WarcReader(stream, max_block_bytes):
                rows.append(vars(record) | {"archive": file["path"]})
                buffered_bytes += record.length + len(record.payload or b"")
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
