"""Encode and parse WARC 1.1 records (ISO 28500), each stored as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import chain
from typing import BinaryIO

GZIP_WINDOW = 31
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

CHUNK_BYTES = 64 << 10
MAX_HEADER_BYTES = 16 << 20
MAX_BLOCK_BYTES = 1 << 30
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(Exception):
    """Raised when a record fails parsing or validation. The message becomes the record's status."""


@dataclass
class WarcRecord:
    """A record read from one gzip member, with its file position, validation status and any readable content."""

    offset: int
    length: int = 0
    status: str = "ok"
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None


def labelled_digest(data: bytes) -> str:
    """Return the SHA-256 digest in the `algorithm:value` format used by WARC headers."""
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def encode_record(headers: Mapping[str, object], block: bytes, level: int = 6) -> bytes:
    """Encode a record as a gzip member, adding the content length and block digest and omitting None-valued headers."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in all_headers.items()
                if value is not None
            ),
        ]
    )
    compressor = zlib.compressobj(level, wbits=GZIP_WINDOW)
    return (
        compressor.compress(
            b"".join([header_text.encode(), BLANK_LINE, block, BLANK_LINE])
        )
        + compressor.flush()
    )


class WarcReader:
    """Streaming reader that iterates over an archive with one record in memory at a time."""

    def __init__(self, stream: BinaryIO, max_block_bytes: int = MAX_BLOCK_BYTES):
        self.stream = stream
        self.max_block_bytes = max_block_bytes
        self.unread = b""

    def __iter__(self) -> Iterator[WarcRecord]:
        while self._refill():
            record = WarcRecord(self._offset())
            chunks = self._inflate_member()
            try:
                try:
                    self._read_record(record, chunks)
                except CorruptRecordError as record_error:
                    record.status = str(record_error)
                for _ in chunks:
                    pass
            except (zlib.error, EOFError) as error:
                record.status = (
                    "truncated" if isinstance(error, EOFError) else "bad_gzip"
                )
                self._skip_to_member(record.offset + 1)
            record.length = self._offset() - record.offset
            yield record

    def _offset(self) -> int:
        return self.stream.tell() - len(self.unread)

    def _refill(self) -> bool:
        self.unread = self.unread or self.stream.read(CHUNK_BYTES)
        return bool(self.unread)

    def _inflate_member(self) -> Iterator[bytes]:
        """Decompress the next gzip member in bounded chunks. zlib verifies the CRC at the end of the member."""
        decompressor = zlib.decompressobj(GZIP_WINDOW)
        while not decompressor.eof:
            has_input = self._refill()
            chunk = decompressor.decompress(self.unread, CHUNK_BYTES)
            if not (has_input or chunk or decompressor.eof):
                raise EOFError
            self.unread = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            yield chunk

    def _skip_to_member(self, start: int) -> None:
        """Recover from corruption by scanning from `start` to the next gzip magic number."""
        self.stream.seek(start)
        buffer = b""
        while GZIP_MAGIC not in buffer and (chunk := self.stream.read(CHUNK_BYTES)):
            buffer = buffer[1 - len(GZIP_MAGIC) :] + chunk
        self.unread = (
            buffer[buffer.index(GZIP_MAGIC) :] if GZIP_MAGIC in buffer else b""
        )

    def _read_record(self, record: WarcRecord, chunks: Iterator[bytes]) -> None:
        record.headers, remainder = _read_headers(chunks)
        length_header = record.headers.get("content-length", "")
        if not (
            length_header.isascii()
            and length_header.isdigit()
            and len(length_header) < 20
        ):
            raise CorruptRecordError("bad_length")
        if (length := int(length_header)) > self.max_block_bytes:
            raise CorruptRecordError("too_large")
        body = bytearray()
        for chunk in chain([remainder], chunks):
            body += chunk
            if len(body) > length + len(BLANK_LINE):
                break
        if body[length:] != BLANK_LINE:
            raise CorruptRecordError("bad_length")
        block = bytes(memoryview(body)[:length])
        is_http = record.headers.get("content-type", "").startswith("application/http")
        record.payload = block.partition(BLANK_LINE)[2] if is_http else block
        _verify_digest(
            record.headers.get("warc-block-digest"), block, "bad_block_digest"
        )
        # Skip revisits, whose payload digest describes the original record's payload.
        if record.headers.get("warc-type") != "revisit":
            _verify_digest(
                record.headers.get("warc-payload-digest"),
                record.payload,
                "bad_payload_digest",
            )


def _read_headers(chunks: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """Return the parsed headers, keyed by lowercase name, and any bytes read past them."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        if (
            BLANK_LINE in buffer[-len(chunk) - len(BLANK_LINE) :]
            or len(buffer) > MAX_HEADER_BYTES
        ):
            break
    header_bytes, terminator, remainder = buffer.partition(BLANK_LINE)
    version, *lines = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields = [line.partition(":") for line in lines]
    if not (
        terminator
        and version.startswith("WARC/")
        and all(colon for _, colon, _ in fields)
    ):
        raise CorruptRecordError("bad_header")
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, remainder


def _verify_digest(expected_digest: str | None, data: bytes, error_status: str) -> None:
    """Verify `data` against a hexadecimal or Base32 digest, if one is given."""
    if expected_digest is not None:
        label, _, value = expected_digest.lower().partition(":")
        if (algorithm := label.replace("-", "")) not in DIGEST_ALGORITHMS:
            raise CorruptRecordError("unknown_digest")
        digest = hashlib.new(algorithm, data).digest()
        if value != digest.hex() and value.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise CorruptRecordError(error_status)
