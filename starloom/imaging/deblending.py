"""Multi-threshold deblending of overlapping sources (Bertin & Arnouts 1996, A&AS 117, 393)."""

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import double
from starloom.imaging.segmentation import (
    MAX_COLLECTED_PIXELS,
    sources_with_pixels,
    split_single_fragment_sources,
    find_adjacent_pairs,
)
from starloom.imaging.settings import DEFAULT_SETTINGS, ExtractionSettings
from starloom.operators.components import union_sets, with_component
from starloom.operators.near import plane_join
from starloom.plans.joins import join_group_summary, hint_sort_merge
from starloom.plans.lineage import stash
from starloom.plans.steps import (
    add_columns,
    first_row_per_group,
    add_columns_with_barrier,
    aggregate_by,
)

# Initial radius in pixels of the nearest-peak search for large sources. It doubles on each iteration.
INITIAL_SEARCH_RADIUS = 16

PART_KEYS = ["path", "source_no", "peak_x", "peak_y"]


def deblend(strips: DataFrame, max_gathered: int = MAX_COLLECTED_PIXELS) -> DataFrame:
    """Return one row per part of each blended source: its peak, and the count and flux of the pixels nearest to it.

    A branch is a connected component of pixels above a threshold level. The parts are the leaves: significant
    branches that contain no significant branch at a higher level. Sources with up to `max_gathered` pixels are
    deblended in one task; larger ones use distributed joins.
    """
    pixels = (
        assign_pixels(strips, max_gathered)
        .filter("peak_x > 0")
        .selectExpr(*PART_KEYS, "inline(pixels)")
    )
    return aggregate_by(pixels, PART_KEYS, n_pixels="count(*)", flux="sum(signal)")


def assign_pixels(
    strips: DataFrame,
    max_gathered: int = MAX_COLLECTED_PIXELS,
    settings: ExtractionSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Assign each source's pixels to its deblended parts, returning `pixels` arrays keyed by `PART_KEYS`.

    An unblended source has a single part with peak (0, 0). Each part has one array, or one per mesh
    if its source has more than `max_gathered` pixels.
    """
    small_sources, large_source_pixels = sources_with_pixels(
        strips, max_gathered, settings.min_pixels
    )
    assigned = _assign_locally(small_sources, settings)
    if large_source_pixels is None:
        return assigned
    pixels = large_source_pixels.select(
        "path", "source_no", "source_id", "pixel_id", "pixel.*"
    )
    nearest_peaks = _assign_distributed(
        pixels, _find_leaves_distributed(pixels, settings)
    )
    keyed_pixels = add_columns(
        large_source_pixels.select("path", "source_no", "pixel"),
        x="pixel.x",
        y="pixel.y",
    )
    parts = add_columns(
        keyed_pixels.join(
            nearest_peaks, ["path", "source_no", "x", "y"], "left"
        ).fillna(0, ["peak_x", "peak_y"]),
        mesh=f"array(x DIV {settings.mesh_size}, y DIV {settings.mesh_size})",
    )
    return assigned.union(
        aggregate_by(parts, [*PART_KEYS, "mesh"], pixels="collect_list(pixel)").drop(
            "mesh"
        )
    )


def assign_unranked(
    segmented: DataFrame, max_gathered: int, settings: ExtractionSettings
) -> DataFrame:
    """Assign pixels like `assign_pixels`, but only guarantee that source_no is unique within its image.

    Only sources that are large or touch a strip boundary are shuffled. The rest are deblended within their partition.
    """
    single_fragment_sources, remaining_strips = split_single_fragment_sources(
        segmented, max_gathered
    )
    return _assign_locally(single_fragment_sources, settings).union(
        assign_pixels(remaining_strips, max_gathered, settings)
    )


def _assign_locally(sources: DataFrame, settings: ExtractionSettings) -> DataFrame:
    """Assign pixels like `assign_pixels`, for sources whose pixels are already collected into one array."""

    @F.arrow_udf("array<struct<peak_x: int, peak_y: int, members: array<int>>>")
    def find_parts(x: pa.Array, y: pa.Array, excess: pa.Array) -> pa.Array:
        offsets = np.append(0, np.cumsum(x.value_lengths().to_numpy()))
        x, y, excess = (
            list_array.flatten().to_numpy() for list_array in (x, y, excess)
        )
        return _assign_to_nearest_peak(
            offsets, x, y, _find_leaf_peaks(offsets, x, y, excess, settings)
        )

    parts = sources.select(
        "*", F.inline_outer(find_parts("pixels.x", "pixels.y", "pixels.excess"))
    )
    pixels_expr = "if(members IS NULL, pixels, transform(members, member -> pixels[member])) AS pixels"
    return parts.fillna(0, ["peak_x", "peak_y"]).selectExpr(*PART_KEYS, pixels_expr)


def _find_leaves_distributed(
    pixels: DataFrame, settings: ExtractionSettings
) -> DataFrame:
    """Find all leaf peaks (source_id, x, y), using a single graph with a node for each pixel and level it exceeds."""
    source_stats = aggregate_by(
        pixels,
        ["source_id"],
        lowest="min(excess)",
        highest="max(excess)",
        total="sum(excess)",
    )
    pixel_levels = add_columns(
        add_columns(
            join_group_summary(pixels, source_stats, ["source_id"]),
            step=f"explode(sequence(1, {settings.n_levels - 1}))",
        ),
        height=f"excess - lowest * pow(highest / lowest, step / {settings.n_levels})",
        node=f"pixel_id * {settings.n_levels} + step",
    )
    join_keys = ["source_id", "step", "x", "y"]
    nodes = stash(
        pixel_levels.filter("height > 0").select(
            *join_keys, "node", "excess", "height", "total"
        )
    )
    preceding_neighbours_expr = "array(struct(x - 1, y + 0), struct(x - 1, y - 1), struct(x + 0, y - 1), struct(x + 1, y - 1))"
    neighbours = nodes.selectExpr(
        "source_id",
        "step",
        f"inline({preceding_neighbours_expr}) AS (x, y)",
        "node AS b",
    )
    labelled_nodes = with_component(
        nodes,
        "node",
        nodes.selectExpr(*join_keys, "node AS a").join(
            hint_sort_merge(neighbours), join_keys
        ),
    )
    min_flux_expr = f"{double(settings.min_contrast)} * any_value(total)"
    branches = aggregate_by(
        labelled_nodes,
        ["source_id", "step", "component"],
        significant=f"count(*) >= {settings.min_pixels} AND sum(height) > {min_flux_expr}",
        peak="min(struct(-excess AS depth, y, x, node))",
    )
    significant_branches = stash(branches.filter("significant"))
    # A branch's ancestors are the branches that contain its peak pixel at lower levels.
    ancestor_nodes = significant_branches.selectExpr(
        "explode(sequence(peak.node - step, peak.node - 1)) AS node"
    )
    ancestor_components = labelled_nodes.join(
        hint_sort_merge(ancestor_nodes), "node", "left_semi"
    )
    return significant_branches.join(
        ancestor_components, "component", "left_anti"
    ).select("source_id", "peak.x", "peak.y")


def _assign_distributed(pixels: DataFrame, leaves: DataFrame) -> DataFrame:
    """Assign pixels to peaks like `_assign_locally`, using a grid search whose radius grows for unmatched pixels."""
    peaks = stash(leaves.toDF("source_id", "star_u", "star_v"))
    blends = peaks.groupBy("source_id").count().filter("count > 1")
    pending = join_group_summary(
        add_columns(pixels, u="double(x)", v="double(y)"),
        blends,
        ["source_id"],
        "left_semi",
    )
    assigned = []
    for radius in (INITIAL_SEARCH_RADIUS * 2**iteration for iteration in count()):
        candidates = plane_join(pending, peaks, "source_id", radius, side=2 * radius)
        matched = stash(
            first_row_per_group(
                candidates, ["pixel_id"], "pow(du, 2) + pow(dv, 2), star_v, star_u"
            )
        )
        assigned.append(
            add_columns(matched, peak_x="int(star_u)", peak_y="int(star_v)").select(
                *PART_KEYS, "x", "y"
            )
        )
        pending = stash(pending.join(matched, "pixel_id", "left_anti"))
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned)


def _find_leaf_peaks(
    offsets: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    excess: np.ndarray,
    settings: ExtractionSettings,
) -> np.ndarray:
    """Return the pixel indices of all leaf peaks. Consecutive `offsets` delimit the pixels of each source.

    The threshold is lowered for all sources in the batch together, so branches only ever merge. Pixels are
    sorted by descending brightness, so the union-find root of a branch is its peak.
    """
    source_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((x, y, -excess, source_idx))
    x, y, excess = x[order], y[order], excess[order]
    max_excess = excess[offsets[:-1]]
    min_excess = excess[offsets[1:] - 1]
    min_flux = settings.min_contrast * np.bincount(source_idx, excess)[source_idx]

    # Offset each source along y so that pixels from different sources are never adjacent.
    left, right = find_adjacent_pairs(x, y + source_idx * (int(y.max()) + 2))
    fainter_idx = np.maximum(left, right)
    roots = np.arange(len(x))
    above_threshold, is_leaf_peak = np.zeros((2, len(x)), bool)
    for step in range(settings.n_levels - 1, 0, -1):
        height = (
            excess
            - (min_excess * (max_excess / min_excess) ** (step / settings.n_levels))[
                source_idx
            ]
        )
        is_new_edge = ((height > 0) & ~above_threshold)[fainter_idx]
        above_threshold = height > 0
        roots = union_sets(roots, left[is_new_edge], right[is_new_edge])
        branches = roots[above_threshold]
        is_significant = np.bincount(branches, minlength=len(x)) >= settings.min_pixels
        is_significant &= (
            np.bincount(branches, height[above_threshold], len(x)) > min_flux
        )
        is_significant[roots[is_leaf_peak]] = False
        is_leaf_peak |= is_significant
    return order[is_leaf_peak]


def _assign_to_nearest_peak(
    offsets: np.ndarray, x: np.ndarray, y: np.ndarray, peaks: np.ndarray
) -> pa.Array:
    """For each multi-peak source, return every peak with the source-relative indices of the pixels nearest to it.

    Distance ties are broken by the lowest peak y, then x.
    """
    source_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    peaks = peaks[np.bincount(source_idx[peaks])[source_idx[peaks]] > 1]
    peaks = peaks[np.lexsort((x[peaks], y[peaks], source_idx[peaks]))]
    peak_offsets = np.searchsorted(source_idx[peaks], np.arange(len(offsets))).astype(
        np.int32
    )
    n_peaks = np.diff(peak_offsets)[source_idx]
    nearest_peak = np.zeros(len(x), np.int64)
    min_distance_sq = np.full(len(x), np.inf)
    members = pending = np.flatnonzero(n_peaks)
    for rank in range(n_peaks.max()):
        pending = pending[n_peaks[pending] > rank]
        candidate_peak = peak_offsets[source_idx[pending]] + rank
        distance_sq = sum(
            (axis[pending] - axis[peaks[candidate_peak]]).astype(np.float64) ** 2
            for axis in (x, y)
        )
        is_closer = distance_sq < min_distance_sq[pending]
        nearest_peak[pending[is_closer]], min_distance_sq[pending[is_closer]] = (
            candidate_peak[is_closer],
            distance_sq[is_closer],
        )
    members = members[np.argsort(nearest_peak[members], kind="stable")]
    member_offsets = np.searchsorted(
        nearest_peak[members], np.arange(len(peaks) + 1)
    ).astype(np.int32)
    member_lists = pa.ListArray.from_arrays(
        member_offsets, (members - offsets[source_idx[members]]).astype(np.int32)
    )
    parts = pa.StructArray.from_arrays(
        [x[peaks], y[peaks], member_lists], ["peak_x", "peak_y", "members"]
    )
    return pa.ListArray.from_arrays(peak_offsets, parts)
