"""Image tiles partitioned by tile key, for measurements that read them repeatedly.

Tiles are shuffled in the file's pixel format with lossless compression and decoded after the shuffle,
because a decoded tile takes eight bytes per pixel.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from starloom.imaging.background import estimate_sky_level
from starloom.imaging.strips import map_structs, scale_pixels, read_raw_pixels
from starloom.sources.fits_headers import PIXEL_TYPES

TILE_KEY = ["path", "mesh_x", "mesh_y"]
TILE_POSITION_COLUMNS = ("mesh_x", "mesh_y", "tile_x", "tile_y", "tile_width")
PACKED_FIELDS = (
    f"{', '.join(f'{name} int' for name in TILE_POSITION_COLUMNS)}, packed binary"
)
DECODED_TILES_TYPE = pa.list_(
    pa.struct([("sigma", pa.float64()), ("signals", pa.list_(pa.float64()))])
)


def build_partitioned_tiles(strips: DataFrame, n_partitions: int) -> DataFrame:
    """Return the same rows as `build_signal_tiles`, hash-partitioned by `TILE_KEY` into `n_partitions`."""
    scaling_columns = ("bitpix", "bscale", "bzero")
    explode_tiles_expr = F.inline(
        map_structs(_pack_tiles, PACKED_FIELDS, F.col("strip"))
    )
    packed_tiles = strips.select(
        "path", *(f"strip.{name}" for name in scaling_columns), explode_tiles_expr
    ).repartition(n_partitions, *TILE_KEY)
    # Use an aggregate UDF so Spark preserves the partitioning. After a scalar UDF it would shuffle the tiles again.
    unpack_udf = F.arrow_udf(_unpack_tiles, from_arrow_type(DECODED_TILES_TYPE))
    decoded_tiles = packed_tiles.groupBy("path", *TILE_POSITION_COLUMNS).agg(
        unpack_udf(F.struct(*scaling_columns, "packed")).alias("decoded")
    )
    return decoded_tiles.select("path", *TILE_POSITION_COLUMNS, F.inline("decoded"))


def _pack_tiles(strip: dict) -> dict[str, tuple]:
    """Compress each mesh of a strip and return the columns defined by `PACKED_FIELDS`."""
    mesh_size = strip["mesh_size"]
    first_y = strip["first_y"]
    raw_pixels = read_raw_pixels(strip)[int(first_y > 1) :][
        : strip["last_y"] - first_y + 1
    ]
    tiles = []
    for row in range(0, len(raw_pixels), mesh_size):
        for column in range(0, strip["naxis1"], mesh_size):
            mesh = np.ascontiguousarray(
                raw_pixels[row : row + mesh_size, column : column + mesh_size]
            )
            # Split into byte planes to improve compression, since neighbouring pixels have similar high bytes.
            compressed = zlib.compress(
                mesh.view(np.uint8).reshape(mesh.size, -1).T.tobytes(), 1
            )
            tiles.append(
                (
                    column // mesh_size,
                    (first_y - 1 + row) // mesh_size,
                    column + 1,
                    first_y + row,
                    len(mesh[0]),
                    compressed,
                )
            )
    return dict(zip((*TILE_POSITION_COLUMNS, "packed"), zip(*tiles)))


def _unpack_tiles(tiles: pa.Array) -> pa.Scalar:
    """Decode tiles into their sigma and background-subtracted signals, skipping tiles with no valid pixels."""
    rows = []
    for tile in tiles.to_pylist():
        pixel_type = np.dtype(PIXEL_TYPES[tile["bitpix"]])
        byte_planes = np.frombuffer(zlib.decompress(tile["packed"]), np.uint8).reshape(
            pixel_type.itemsize, -1
        )
        values = scale_pixels(np.frombuffer(byte_planes.T.tobytes(), pixel_type), tile)
        if sky_estimate := estimate_sky_level(values):
            background, sigma = sky_estimate
            rows.append({"sigma": sigma, "signals": values - background})
    return pa.scalar(rows, DECODED_TILES_TYPE)
