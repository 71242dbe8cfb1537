"""Least-squares offsets that align the measurements of stars shared by overlapping frames.

Each star's unknown true value is the mean of its corrected observations. Eliminating it leaves
a graph Laplacian system in the offsets. That system is solved by conjugate gradients with
a diagonal preconditioner, which only requires sums per star and per frame.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.plans.joins import join_group_summary, split_by_group_size
from starloom.plans.lineage import checkpoint, delete_materialised, stash
from starloom.plans.steps import aggregate_by

# Maximum number of observations in a group that is solved in a single task.
MAX_LOCAL_ROWS = 2_000_000

# Convergence threshold for the preconditioned residual norm, in the same unit as the values.
TOLERANCE = 1e-11

STAR_KEYS = ["group_id", "star"]


def solve_offsets(
    observations: DataFrame, max_local_rows: int = MAX_LOCAL_ROWS
) -> DataFrame:
    """Return the (frame, offset) rows that minimise the scatter of value + offset about each star's mean.

    `observations` has the columns group_id, frame, star and value. Each group must be connected, and the
    frame whose id equals the group_id is fixed at offset 0. Small groups are solved in one task each,
    and larger ones with distributed joins and aggregations.
    """
    rows = checkpoint(observations.select("group_id", "frame", "star", "value"))
    small_groups, large_groups = split_by_group_size(rows, "group_id", max_local_rows)
    offsets = small_groups.groupBy("group_id").applyInArrow(
        _solve_group, "frame bigint, offset double"
    )
    return (
        offsets
        if large_groups is None
        else offsets.union(_solve_distributed(stash(large_groups)))
    )


def _solve_group(rows: pa.Table) -> pa.Table:
    frame_ids, frame_idx, n_per_frame = np.unique(
        rows["frame"].to_numpy(), return_inverse=True, return_counts=True
    )
    _, star_idx, n_per_star = np.unique(
        rows["star"].to_numpy(), return_inverse=True, return_counts=True
    )
    free_mask = frame_ids != rows["group_id"][0].as_py()

    def sum_frame_residuals(values: np.ndarray) -> np.ndarray:
        return free_mask * np.bincount(
            frame_idx, values - (np.bincount(star_idx, values) / n_per_star)[star_idx]
        )

    offset = np.zeros(len(frame_ids))
    residual = -sum_frame_residuals(rows["value"].to_numpy())
    direction = np.zeros(len(frame_ids))
    prev_norm_sq = 1.0
    while (norm_sq := np.sum(residual**2 / n_per_frame)) > TOLERANCE**2:
        direction = residual / n_per_frame + norm_sq / prev_norm_sq * direction
        matvec = sum_frame_residuals(direction[frame_idx])
        step_size = norm_sq / np.sum(direction * matvec)
        offset = offset + step_size * direction
        residual = residual - step_size * matvec
        prev_norm_sq = norm_sq
    return pa.table({"frame": frame_ids, "offset": offset})


def _solve_distributed(rows: DataFrame) -> DataFrame:
    edges = rows.drop("value")
    initial_state = _compute_frame_residuals(rows).selectExpr(
        "frame", "n", "0D AS offset", "-imbalance AS residual", "0D AS heading"
    )
    state = materialised = stash(initial_state)
    prev_norm_sq = 1.0
    while (norm_sq := _collect_sum(state, "residual * residual / n")) > TOLERANCE**2:
        state = state.withColumn(
            "heading",
            state["residual"] / state["n"] + norm_sq / prev_norm_sq * state["heading"],
        )
        matvec = _compute_frame_residuals(
            edges.join(state.selectExpr("frame", "heading AS value"), "frame")
        )
        state = stash(state.join(matvec.drop("n"), "frame"))
        delete_materialised(materialised)
        materialised = state
        step_size = norm_sq / _collect_sum(state, "heading * imbalance")
        updates = {
            "offset": state["offset"] + step_size * state["heading"],
            "residual": state["residual"] - step_size * state["imbalance"],
        }
        state = state.withColumns(updates).drop("imbalance")
        prev_norm_sq = norm_sq
    return state.select("frame", "offset")


def _compute_frame_residuals(rows: DataFrame) -> DataFrame:
    """Return each frame's observation count (n) and sum of deviations from the per-star means (imbalance)."""
    with_means = join_group_summary(
        rows, aggregate_by(rows, STAR_KEYS, mean="avg(value)"), STAR_KEYS
    )
    return aggregate_by(
        with_means,
        ["frame"],
        n="count(*)",
        imbalance="sum(if(frame = group_id, 0, value - mean))",
    )


def _collect_sum(state: DataFrame, expr: str) -> float:
    return aggregate_by(state, [], total=f"sum({expr})").first().total
