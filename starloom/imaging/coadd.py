"""Coadd overlapping images into a single, deeper sky map."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.functions.arrays import pixels_to_cells
from starloom.functions.photometry import BAND_OR_UNKNOWN
from starloom.functions.wcs import WCS_COLUMNS
from starloom.imaging.background import compute_background_maps
from starloom.imaging.strips import Strip, flat_map_strips
from starloom.plans.session import estimate_task_count
from starloom.plans.steps import add_columns, aggregate_by

MAP_ORDER = 16

# Cells are shuffled in 16x16 tiles. Cell IDs within a tile differ only in this many low-order bits.
TILE_BITS = 8
# Target number of pixels per task, which also bounds the number of cells a task holds.
TASK_PIXELS = 2_000_000

SUM_AGGREGATES = {
    name: f"sum({name})" for name in ("n_pixels", "weight", "weighted_signal")
}
TILE_FIELDS = """square bigint, cells array<bigint>, n_pixels array<bigint>,
                   weight array<double>, weighted_signal array<double>"""
CELL_KEYS = ["band", "square", "cell"]


def coadd(strips: DataFrame, order: int = MAP_ORDER) -> DataFrame:
    """Compute the inverse-variance weighted mean of background-subtracted pixels per band and sky cell.

    Pixels are pre-aggregated per cell within each strip, then repartitioned by sky tile for the final aggregation.
    The partition count scales with the pixel count, so task memory is independent of input size and partitioning.
    """
    flagged_strips = add_columns(strips, whole="first_y = 1 AND strip.last_y = naxis2")
    n_pixels, n_partial_strips = flagged_strips.selectExpr(
        "coalesce(sum(bigint(naxis1) * (strip.last_y - first_y + 1)), 0)",
        "count_if(NOT whole)",
    ).first()
    tiles = flat_map_strips(
        flagged_strips, partial(_sum_per_cell, order), TILE_FIELDS, WCS_COLUMNS
    ).selectExpr(
        f"{BAND_OR_UNKNOWN} AS band",
        "square",
        "if(whole, NULL, struct(path)) AS tall_image",
        "cells",
        *SUM_AGGREGATES,
    )
    repartitioned = tiles.repartition(
        estimate_task_count(strips.sparkSession, n_pixels, TASK_PIXELS),
        "band",
        "square",
    )
    sums = repartitioned.selectExpr(
        "*", "posexplode(cells) AS (place, cell)"
    ).selectExpr(
        *CELL_KEYS,
        "tall_image",
        "1L AS n_images",
        *(f"{name}[place] AS {name}" for name in SUM_AGGREGATES),
    )
    if n_partial_strips:
        # Several strips of the same image may overlap one cell; count that image only once.
        sums = aggregate_by(
            sums,
            [*CELL_KEYS, "tall_image"],
            n_images="if(tall_image IS NULL, count(*), 1)",
            **SUM_AGGREGATES,
        )
    return aggregate_by(
        sums,
        CELL_KEYS,
        n_pixels="sum(n_pixels)",
        n_images="sum(n_images)",
        signal="sum(weighted_signal) / sum(weight)",
        signal_error="1 / sqrt(sum(weight))",
    ).drop("square")


def _sum_per_cell(order: int, strip: Strip) -> dict[str, np.ndarray | pa.Array]:
    background, sigma = compute_background_maps(strip)
    rows, columns = valid_idx = np.nonzero((sigma > 0) & ~np.isnan(strip.values))
    cells, cell_idx = np.unique(
        pixels_to_cells(strip.header, columns + 1, rows + strip.first_y, order),
        return_inverse=True,
    )
    weight = 1 / sigma[valid_idx] ** 2
    sums = {
        "cells": cells,
        "n_pixels": np.bincount(cell_idx),
        "weight": np.bincount(cell_idx, weight),
        "weighted_signal": np.bincount(
            cell_idx, weight * (strip.values - background)[valid_idx]
        ),
    }
    on_sky = cells >= 0
    tile_ids, starts = np.unique(cells[on_sky] >> TILE_BITS, return_index=True)
    offsets = np.append(starts, on_sky.sum()).astype(np.int32)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[on_sky])
        for name, values in sums.items()
    }
    return {"square": tile_ids, **list_columns}
