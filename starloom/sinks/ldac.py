"""Distributed writer for FITS-LDAC catalogues."""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starloom.plans.steps import add_columns
from starloom.sinks.folders import publish_files
from starloom.sources.fits_headers import CARD_BYTES
from starloom.sources.ldac import (
    HEADER_TABLE,
    NUMBER_TYPES,
    OBJECTS_TABLE,
    get_padding_size,
)


class LdacColumn(NamedTuple):
    """An LDAC_OBJECTS column, populated from the DataFrame column of the same name in lower case."""

    name: str
    form: str
    unit: str
    display: str


# Reference catalogue schema expected by calibration programs: name, data format, unit and display format.
REFERENCE_TABLE = (
    LdacColumn("X_WORLD", "1D", "deg", "E15"),
    LdacColumn("Y_WORLD", "1D", "deg", "E15"),
    LdacColumn("ERRA_WORLD", "1E", "deg", "E12"),
    LdacColumn("ERRB_WORLD", "1E", "deg", "E12"),
    LdacColumn("MAG", "1E", "mag", "F8.4"),
    LdacColumn("MAGERR", "1E", "mag", "F8.4"),
    LdacColumn("OBSDATE", "1D", "yr", "F13.8"),
)

# Extracted source catalogue schema: name, data format, unit and display format.
EXTRACTED_TABLE = (
    LdacColumn("X_IMAGE", "1D", "pixel", "F11.4"),
    LdacColumn("Y_IMAGE", "1D", "pixel", "F11.4"),
    LdacColumn("XWIN_IMAGE", "1D", "pixel", "F11.4"),
    LdacColumn("YWIN_IMAGE", "1D", "pixel", "F11.4"),
    LdacColumn("FLUX_AUTO", "1D", "count", "G12.7"),
    LdacColumn("FLUXERR_AUTO", "1D", "count", "G12.7"),
    LdacColumn("ERRAWIN_IMAGE", "1D", "pixel", "F9.5"),
    LdacColumn("ERRBWIN_IMAGE", "1D", "pixel", "F9.5"),
    LdacColumn("ERRTHETAWIN_IMAGE", "1D", "deg", "F6.2"),
    LdacColumn("FLAGS", "1I", "", "I3"),
    LdacColumn("FLAGS_WEIGHT", "1I", "", "I1"),
)

SPARK_TYPES = {"1I": "int", "1J": "int", "1E": "float", "1D": "double"}


def to_spark_schema(columns: Sequence[LdacColumn]) -> str:
    """Return the Spark DDL schema for reading the given LDAC columns."""
    return ", ".join(
        f"{column.name.lower()} {SPARK_TYPES[column.form]}" for column in columns
    )


def write_catalogs(
    files: DataFrame,
    rows: DataFrame,
    order_by: str,
    columns: Sequence[LdacColumn],
    folder: str,
) -> str:
    """Publish one catalogue per row of `files` (path, name, image_header), containing the `rows` with that path.

    Rows are range-partitioned and sorted by `order_by`, so a catalogue of any size is encoded in parallel.
    Only copying the encoded blocks into the file runs in a single task. Sampling the range boundaries scans
    `rows` a second time. Nulls are stored as NaN.
    """
    blocks = (
        rows.selectExpr(
            "path",
            f"bigint({order_by}) AS part_no",
            *(column.name.lower() for column in columns),
        )
        .repartitionByRange("path", "part_no")
        .sortWithinPartitions("path", "part_no")
        .mapInArrow(
            partial(_encode_row_blocks, columns),
            "path string, part_no bigint, n_rows bigint, content binary",
        )
    )
    named_blocks = blocks.join(files.select("path", "name"), "path").drop("path")
    # The image header has a null part_no, which sorts first.
    parts = named_blocks.unionByName(
        files.selectExpr("name", "image_header AS content"), allowMissingColumns=True
    )
    parts_with_counts = add_columns(
        parts, n_file_rows="coalesce(sum(n_rows) OVER (PARTITION BY name), 0)"
    )
    return publish_files(parts_with_counts, folder, partial(_render_catalog, columns))


def _build_row_dtype(columns: Sequence[LdacColumn]) -> np.dtype:
    return np.dtype(
        [(column.name.lower(), NUMBER_TYPES[column.form[-1]]) for column in columns]
    )


def _encode_row_blocks(
    columns: Sequence[LdacColumn], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode consecutive rows with the same path as a block of big-endian binary table data."""
    for batch in batches:
        records = np.empty(batch.num_rows, _build_row_dtype(columns))
        for name in records.dtype.names:
            records[name] = batch[name].to_numpy(zero_copy_only=False)
        runs = pc.run_end_encode(batch["path"], run_end_type=pa.int64())
        offsets = np.append(0, runs.run_ends)
        yield pa.record_batch(
            {
                "path": runs.values,
                "part_no": batch["part_no"].take(offsets[:-1]),
                "n_rows": np.diff(offsets),
                "content": [
                    records[start:stop].tobytes()
                    for start, stop in zip(offsets, offsets[1:])
                ],
            }
        )


def _render_catalog(
    columns: Sequence[LdacColumn], parts: Iterator[dict]
) -> Iterator[bytes]:
    """Yield the bytes of a catalogue's three HDUs: the primary header, image header table and objects table."""
    header_part = next(parts)
    cards = header_part["content"]
    n_rows = header_part["n_file_rows"]
    yield _encode_header(SIMPLE=True, BITPIX=8, NAXIS=0, EXTEND=True)

    header_field = dict(
        TTYPE="Field Header Card",
        TFORM=f"{len(cards)}A",
        TDIM=f"({CARD_BYTES}, {len(cards) // CARD_BYTES})",
    )
    yield _encode_table_header(HEADER_TABLE, len(cards), 1, [header_field])
    yield cards + bytes(get_padding_size(len(cards)))

    row_bytes = _build_row_dtype(columns).itemsize
    object_fields = [
        dict(zip(("TTYPE", "TFORM", "TUNIT", "TDISP"), column)) for column in columns
    ]
    yield _encode_table_header(OBJECTS_TABLE, row_bytes, n_rows, object_fields)
    yield from (block["content"] for block in parts)
    yield bytes(get_padding_size(row_bytes * n_rows))


def _encode_table_header(
    name: str, row_bytes: int, n_rows: int, fields: Sequence[dict[str, str]]
) -> bytes:
    shape_cards = dict(
        BITPIX=8,
        NAXIS=2,
        NAXIS1=row_bytes,
        NAXIS2=n_rows,
        PCOUNT=0,
        GCOUNT=1,
        TFIELDS=len(fields),
    )
    field_cards = {
        f"{key}{number}": value
        for number, field in enumerate(fields, 1)
        for key, value in field.items()
    }
    return _encode_header(
        XTENSION="BINTABLE", **shape_cards, **field_cards, EXTNAME=name
    )


def _encode_header(**values: bool | int | str) -> bytes:
    """Encode a fixed-format FITS header: strings start in column 11, and other values end in column 30."""

    def format_value(value: bool | int | str) -> str:
        return (
            f"'{value:<8}'"
            if isinstance(value, str)
            else f"{'T' if value is True else value:>20}"
        )

    cards = [
        *(f"{keyword:<8}= {format_value(value)}" for keyword, value in values.items()),
        "END",
    ]
    text = "".join(card.ljust(CARD_BYTES) for card in cards)
    return (text + " " * get_padding_size(len(text))).encode("ascii")
