"""Split images into strips, the unit in which pixels are shuffled and passed to NumPy.

A strip consists of consecutive full mesh rows plus a one-pixel halo row above and below. This is enough
for background estimation, the detection filter and thresholding, so a large image can be processed by
multiple tasks without any of them decoding the whole image. A small image is a single strip.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from starloom.imaging.settings import DEFAULT_SETTINGS
from starloom.plans.session import get_parallelism
from starloom.plans.steps import add_columns
from starloom.sources.fits_headers import PIXEL_TYPES

MESH_SIZE = DEFAULT_SETTINGS.mesh_size
STRIP_PIXELS = 1 << 20
RESULT_BATCH_BYTES = 1 << 21

STRIP_COLUMNS = ("path", "first_y", "strip")


@dataclass(frozen=True)
class Strip:
    """Decoded pixels with a one-pixel halo. Missing pixels and positions outside the image are NaN."""

    framed: np.ndarray
    header: Mapping[str, float]

    @property
    def first_y(self) -> int:
        """The 1-based image row at which the strip starts, excluding the halo."""
        return self.header["first_y"]

    @property
    def values(self) -> np.ndarray:
        """The strip's pixels without the halo, indexed by row and column."""
        return self.framed[1:-1, 1:-1]

    def meshes(self) -> Iterator[tuple[int, int, tuple[slice, slice]]]:
        """Yield (mesh_x, mesh_y, slices into `values`) for each mesh."""
        n_rows, n_columns = self.values.shape
        mesh_size = self.header["mesh_size"]
        for row in range(0, n_rows, mesh_size):
            for column in range(0, n_columns, mesh_size):
                window = np.s_[row : row + mesh_size, column : column + mesh_size]
                yield column // mesh_size, (self.first_y - 1 + row) // mesh_size, window


Kernel = Callable[[Strip], Mapping[str, ArrayLike]]


def split_into_strips(
    images: DataFrame, strip_pixels: int = STRIP_PIXELS, mesh_size: int = MESH_SIZE
) -> DataFrame:
    """Split checked images into one row per `strip` of about `strip_pixels` pixels, distributed across tasks.

    An invalid image produces one row with a null strip. Pixels are shuffled only if the input has no more
    partitions than there are cores; larger inputs are processed in the tasks that read them.
    """
    strips = split_into_strips_no_shuffle(images, strip_pixels, mesh_size)
    has_enough_partitions = images.select(
        "path"
    ).rdd.getNumPartitions() > get_parallelism(images.sparkSession)
    return strips if has_enough_partitions else strips.repartition("path", "first_y")


def split_into_strips_no_shuffle(
    images: DataFrame, strip_pixels: int = STRIP_PIXELS, mesh_size: int = MESH_SIZE
) -> DataFrame:
    """Like `split_into_strips`, but without a shuffle, for callers that repartition by their own key."""
    sized_images = add_columns(
        images,
        strip_rows=f"if(fault IS NULL, int(greatest({strip_pixels // mesh_size} DIV naxis1, 1)) * {mesh_size}, 1)",
    )
    strips = add_columns(
        add_columns(
            sized_images,
            first_y="explode(sequence(1, if(fault IS NULL, naxis2, 1), strip_rows))",
        ),
        _last_y="least(first_y + strip_rows - 1, naxis2)",
        _row_bytes="abs(bigint(bitpix)) DIV 8 * naxis1",
        _mesh_size=str(mesh_size),
        _skipped="greatest(first_y - 2, 0)",
        strip="""if(fault IS NULL, struct(
            naxis1, naxis2, bitpix, bscale, bzero, first_y, _last_y AS last_y, _mesh_size AS mesh_size,
            substring(content, int(data_offset + _skipped * _row_bytes + 1),
                      int((least(_last_y + 1, naxis2) - _skipped) * _row_bytes)) AS data), NULL)""",
    )
    return strips.drop("content", "strip_rows")


def map_strips(
    kernel: Kernel, schema_ddl: str, header_columns: Sequence[str] = ()
) -> Column:
    """Apply `kernel` to each strip and return an array column of structs matching `schema_ddl`.

    `kernel` returns a mapping of field names to arrays. The strip's header contains the image dimensions
    and the values of `header_columns`.
    """
    strip = F.col("strip")
    for name in header_columns:
        strip = strip.withField(name, F.col(name))
    return map_structs(lambda header: kernel(_decode_strip(header)), schema_ddl, strip)


def map_structs(
    kernel: Callable[[dict], Mapping[str, ArrayLike]],
    schema_ddl: str,
    struct_column: Column,
) -> Column:
    """Like `map_strips`, for any struct column. `kernel` receives plain dicts, and a null produces an empty array."""
    row_type = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(row_type))

    def apply_kernel(value: pa.StructScalar) -> pa.Array:
        columns = kernel(value.as_py()) if value.is_valid else {}
        arrays = [
            pa.array(columns.get(field.name, []), field.type) for field in arrow_fields
        ]
        rows = pa.StructArray.from_arrays(arrays, fields=arrow_fields)
        return pa.ListArray.from_arrays([0, len(rows)], rows)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from _coalesce_batches(map(apply_kernel, batch))

    return F.arrow_udf(process_batches, ArrayType(row_type))(struct_column)


def flat_map_strips(
    strips: DataFrame,
    kernel: Kernel,
    schema_ddl: str,
    header_columns: Sequence[str] = (),
) -> DataFrame:
    """Apply `kernel` to each strip and explode the results into rows, keeping the image columns."""
    return strips.select(
        "*", F.inline(map_strips(kernel, schema_ddl, header_columns))
    ).drop("strip")


def read_raw_pixels(strip: Mapping) -> np.ndarray:
    """Return a strip's unscaled pixels, including halo rows, in the file's data type."""
    return np.frombuffer(strip["data"], PIXEL_TYPES[strip["bitpix"]]).reshape(
        -1, strip["naxis1"]
    )


def scale_pixels(raw_pixels: np.ndarray, header: Mapping) -> np.ndarray:
    """Apply the header's BSCALE and BZERO to raw pixels, replacing non-finite values with NaN."""
    with np.errstate(invalid="ignore", over="ignore"):
        values = header["bzero"] + header["bscale"] * raw_pixels.astype(np.float64)
    values[~np.isfinite(values)] = np.nan
    return values


def _coalesce_batches(results: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Concatenate small per-strip results into batches of a few megabytes."""
    buffer, buffered_bytes = [], 0
    for result in results:
        buffer.append(result)
        buffered_bytes += result.get_total_buffer_size()
        if buffered_bytes >= RESULT_BATCH_BYTES:
            yield pa.concat_arrays(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_arrays(buffer)


def _decode_strip(header: dict) -> Strip:
    values = scale_pixels(read_raw_pixels(header), header)
    del header["data"]
    padded = np.full(
        (header["last_y"] - header["first_y"] + 3, header["naxis1"] + 2), np.nan
    )
    row_offset = int(header["first_y"] == 1)
    padded[row_offset : row_offset + len(values), 1:-1] = values
    return Strip(padded, header)
