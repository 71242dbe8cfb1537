"""Read FITS-LDAC catalogues: the image header from the LDAC_IMHEAD binary table, and rows from LDAC_OBJECTS."""

import math
import re
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.functions.paths import with_named_region
from starloom.plans.lineage import checkpoint
from starloom.plans.steps import Sql, add_columns
from starloom.sources.fits_headers import BLOCK_BYTES, CARD_BYTES, with_header
from starloom.sources.tables import EXTRACTOR_FIELDS, FLAG_COLUMNS, MEASURE_COLUMNS

HEADER_TABLE = "LDAC_IMHEAD"
OBJECTS_TABLE = "LDAC_OBJECTS"
ROWS_PER_BATCH = 20_000
FILE_FIELDS = "path string, n_rows bigint, image_header binary"

# FITS TFORM type codes: NumPy dtypes for the numeric types, and element sizes in bits for all types.
NUMBER_TYPES = {"B": "u1", "I": ">i2", "J": ">i4", "K": ">i8", "E": ">f4", "D": ">f8"}
ELEMENT_BITS = dict(
    L=8, X=1, B=8, I=16, J=32, K=64, A=8, E=32, D=64, C=64, M=128, P=64, Q=128
)


class Catalog(NamedTuple):
    """A parsed catalogue file: the raw image header and a view of the object rows."""

    image_header: bytes
    objects: np.ndarray


def read_objects(files: DataFrame, fields: str = EXTRACTOR_FIELDS) -> DataFrame:
    """Return one row per catalogue object: path, 1-based row_no, and `fields`, looked up by upper-case name.

    Files that are truncated or missing a requested column produce no rows.
    """
    object_schema = to_arrow_schema(StructType.fromDDL(fields))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _iter_object_batches(
                batch["path"],
                _parse_catalogs(batch, object_schema.names),
                object_schema,
            )

    return files.select("path", "content").mapInArrow(
        decode_batches, f"path string, row_no int, {fields}"
    )


def read_catalog_metadata(files: DataFrame) -> DataFrame:
    """Return path, n_rows and image_header for each catalogue file. The last two are null for unreadable files."""

    def extract_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _build_file_batch(batch["path"], _parse_catalogs(batch))

    return files.select("path", "content").mapInArrow(extract_metadata, FILE_FIELDS)


def checked_catalogs(files: DataFrame) -> DataFrame:
    """Return each catalogue's filename region, image WCS, n_rows and `fault` (the first validation error, or null)."""
    return _with_validation_error(read_catalog_metadata(files))


def read_catalogs_and_objects(
    files: DataFrame, columns: Sequence[str], predicate: Sql = "true"
) -> tuple[DataFrame, DataFrame]:
    """Return the results of `checked_catalogs` and `read_objects` from a single scan of the files.

    The intermediate checkpoint keeps only the given `columns` of the objects that match `predicate`.
    """
    fields = StructType(
        [
            field
            for field in StructType.fromDDL(EXTRACTOR_FIELDS)
            if field.name in columns
        ]
    )
    combined_schema = StructType(
        [*StructType.fromDDL(f"{FILE_FIELDS}, row_no int"), *fields]
    )
    object_schema = to_arrow_schema(fields)
    output_schema = to_arrow_schema(combined_schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            catalogs = _parse_catalogs(batch)
            for rows in chain(
                [_build_file_batch(batch["path"], catalogs)],
                _iter_object_batches(batch["path"], catalogs, object_schema),
            ):
                null_columns = {
                    field.name: pa.nulls(len(rows), field.type)
                    for field in output_schema
                }
                yield pa.record_batch(
                    null_columns | dict(zip(rows.schema.names, rows.columns))
                )

    parsed = checkpoint(
        files.select("path", "content")
        .mapInArrow(decode_batches, combined_schema)
        .where(f"row_no IS NULL OR ({predicate})")
    )
    metadata = parsed.where("row_no IS NULL").drop("row_no", *columns)
    return _with_validation_error(metadata), parsed.where("row_no IS NOT NULL").select(
        "path", "row_no", *columns
    )


def get_padding_size(size: int) -> int:
    """Return the number of bytes needed to pad `size` bytes to a FITS block boundary."""
    return -size % BLOCK_BYTES


def _with_validation_error(metadata: DataFrame) -> DataFrame:
    return add_columns(
        with_header(with_named_region(metadata), "image_header").drop("image_header"),
        fault="""CASE WHEN stem IS NULL THEN 'bad_name' WHEN n_rows IS NULL THEN 'bad_file'
                      WHEN wcs_fault IS NOT NULL THEN 'bad_wcs' END""",
    )


def _parse_catalogs(
    files: pa.RecordBatch, columns: Sequence[str] = MEASURE_COLUMNS + FLAG_COLUMNS
) -> list[Catalog | None]:
    return [_parse_catalog(content.as_py(), columns) for content in files["content"]]


def _build_file_batch(
    paths: pa.Array, catalogs: Sequence[Catalog | None]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "path": paths,
            "n_rows": pa.array(
                [catalog and len(catalog.objects) for catalog in catalogs], pa.int64()
            ),
            "image_header": pa.array(
                [catalog and catalog.image_header for catalog in catalogs], pa.binary()
            ),
        }
    )


def _iter_object_batches(
    paths: pa.Array, catalogs: Sequence[Catalog | None], object_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    tables = {
        index: catalog.objects for index, catalog in enumerate(catalogs) if catalog
    }
    if not tables:
        return
    sizes = [len(table) for table in tables.values()]
    file_index = np.repeat(list(tables), sizes)
    row_no = np.concatenate([np.arange(1, size + 1, dtype=np.int32) for size in sizes])
    columns = [
        row_no,
        *(_build_arrow_column(list(tables.values()), field) for field in object_schema),
    ]
    for start in range(0, len(row_no), ROWS_PER_BATCH):
        batch_slice = slice(start, start + ROWS_PER_BATCH)
        arrays = [
            paths.take(file_index[batch_slice]),
            *(column[batch_slice] for column in columns),
        ]
        yield pa.record_batch(arrays, ["path", "row_no", *object_schema.names])


def _build_arrow_column(tables: Sequence[np.ndarray], field: pa.Field) -> pa.Array:
    values = np.concatenate([table[field.name] for table in tables], dtype=np.float64)
    null_mask = ~np.isfinite(values) if pa.types.is_integer(field.type) else None
    return pa.array(values, mask=null_mask).cast(field.type, safe=False)


def _parse_catalog(content: bytes, columns: Sequence[str]) -> Catalog | None:
    """Parse both LDAC tables. Return None if either table or any of `columns` is missing, truncated or malformed."""
    tables = {}
    try:
        for cards, data in _iter_hdus(content):
            if cards.get("XTENSION") == "BINTABLE":
                tables.setdefault(cards.get("EXTNAME"), (cards, data))
            if HEADER_TABLE in tables and OBJECTS_TABLE in tables:
                return Catalog(
                    tables[HEADER_TABLE][1],
                    _read_table_rows(*tables[OBJECTS_TABLE], columns),
                )
    except (KeyError, ValueError, OverflowError):
        return None
    return None


def _iter_hdus(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header values and data of each complete header/data unit (HDU) in a FITS file."""
    if not content.startswith(b"SIMPLE  "):
        return
    offset, cards = 0, {}
    while offset + CARD_BYTES <= len(content):
        card = content[offset : offset + CARD_BYTES].decode("latin-1")
        offset += CARD_BYTES
        if card.startswith("END     "):
            offset += get_padding_size(offset)
            size = _get_data_size(cards)
            data = content[offset : offset + size]
            if len(data) != size:
                return
            yield cards, data
            offset = offset + size + get_padding_size(size)
            cards = {}
        elif card[8:10] == "= ":
            text = card[10:].lstrip()
            cards[card[:8].rstrip()] = (
                text.split("'")[1] if text.startswith("'") else text.split("/")[0]
            ).strip()


def _get_data_size(cards: dict[str, str]) -> int:
    axes = [int(cards[f"NAXIS{axis + 1}"]) for axis in range(int(cards["NAXIS"]))]
    if not axes:
        return 0
    n_elements = int(cards.get("GCOUNT", 1)) * (
        int(cards.get("PCOUNT", 0)) + math.prod(axes)
    )
    return abs(int(cards["BITPIX"])) // 8 * n_elements


def _read_table_rows(
    cards: dict[str, str], data: bytes, columns: Sequence[str]
) -> np.ndarray:
    """Return a structured array view of the requested numeric columns of a binary table."""
    column_specs, offset = {}, 0
    for field_no in range(1, int(cards["TFIELDS"]) + 1):
        repeat, type_code = re.match(
            r"([0-9]*)(.?)", cards[f"TFORM{field_no}"]
        ).groups()
        n_elements = int(repeat or 1)
        if n_elements == 1 and type_code in NUMBER_TYPES:
            column_specs.setdefault(
                cards.get(f"TTYPE{field_no}"), (NUMBER_TYPES[type_code], offset)
            )
        offset += math.ceil(n_elements * ELEMENT_BITS[type_code] / 8)
    formats, offsets = zip(*(column_specs[name.upper()] for name in columns))
    row_dtype = np.dtype(
        {
            "names": columns,
            "formats": formats,
            "offsets": offsets,
            "itemsize": int(cards["NAXIS1"]),
        }
    )
    return np.frombuffer(data, row_dtype, int(cards["NAXIS2"]))
