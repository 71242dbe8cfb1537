"""Per-group means of two-dimensional values, sigma-clipped until no outliers remain."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.plans.joins import split_by_group_size
from starloom.plans.lineage import checkpoint, delete_materialised, stash
from starloom.plans.steps import aggregate_by

CLIP_RMS_FACTOR = 3

# Maximum group size to clip within a single task.
MAX_LOCAL_ROWS = 200_000

RESULT_FIELDS = "n_rows bigint, n_kept bigint, n_rounds int, mean_u double, mean_v double, rms double"


def clipped_mean(
    df: DataFrame, key: str, max_local_rows: int = MAX_LOCAL_ROWS
) -> DataFrame:
    """Compute the sigma-clipped mean of (u, v) per `key`, returning the columns in `RESULT_FIELDS`.

    Each iteration drops values more than three times the RMS from the mean; n_rounds counts the
    iterations that dropped at least one. Small groups run all iterations within a single task. Larger
    groups stay distributed and need one Spark job per iteration.
    """
    small_groups, large_groups = split_by_group_size(
        checkpoint(df.select(key, "u", "v")), key, max_local_rows
    )
    results = _clip_local(small_groups, key)
    return (
        results
        if large_groups is None
        else results.unionByName(_clip_distributed(large_groups, key))
    )


def _clip_local(df: DataFrame, key: str) -> DataFrame:
    groups = aggregate_by(df, [key], members="collect_list(struct(u, v))")
    return groups.select(
        key, F.arrow_udf(_clip_batch, RESULT_FIELDS)("members").alias("fit")
    ).select(key, "fit.*")


def _clip_distributed(df: DataFrame, key: str) -> DataFrame:
    round_stats, previous_count = [], None
    remaining = stash(df)
    while (current_count := remaining.count()) != previous_count:
        aggregations = dict(
            n_kept="count(*)",
            mean_u="avg(u)",
            mean_v="avg(v)",
            rms="sqrt(var_pop(u) + var_pop(v))",
        )
        round_stats.append(stash(aggregate_by(remaining, [key], **aggregations)))
        inliers = remaining.join(round_stats[-1], key).filter(
            f"rms = 0 OR hypot(u - mean_u, v - mean_v) <= {CLIP_RMS_FACTOR} * rms"
        )
        previous_df = remaining
        remaining = stash(inliers.select(key, "u", "v"))
        previous_count = current_count
        delete_materialised(previous_df)
    return aggregate_by(
        reduce(DataFrame.union, round_stats),
        [key],
        n_rows="max(n_kept)",
        n_kept="min(n_kept)",
        n_rounds="int(count(DISTINCT n_kept) - 1)",
        **{name: f"min_by({name}, n_kept)" for name in ("mean_u", "mean_v", "rms")},
    )


def _clip_batch(members: pa.Array) -> pa.Array:
    """Sigma-clip all groups in an Arrow batch using vectorised operations."""
    group_ids = np.repeat(np.arange(len(members)), members.value_lengths())
    u, v = (members.flatten().field(name).to_numpy() for name in "uv")
    n_rows = np.bincount(group_ids)
    n_rounds = np.zeros(len(members), np.int32)
    while True:
        n_kept = np.bincount(group_ids)
        mean_u = np.bincount(group_ids, u) / n_kept
        mean_v = np.bincount(group_ids, v) / n_kept
        distance = np.hypot(u - mean_u[group_ids], v - mean_v[group_ids])
        rms = np.sqrt(np.bincount(group_ids, distance**2) / n_kept)
        is_outlier = distance > CLIP_RMS_FACTOR * rms[group_ids]
        if not is_outlier.any():
            results = dict(
                n_rows=n_rows,
                n_kept=n_kept,
                n_rounds=n_rounds,
                mean_u=mean_u,
                mean_v=mean_v,
                rms=rms,
            )
            return pa.record_batch(results).to_struct_array()
        n_rounds[np.unique(group_ids[is_outlier])] += 1
        group_ids = group_ids[~is_outlier]
        u = u[~is_outlier]
        v = v[~is_outlier]
