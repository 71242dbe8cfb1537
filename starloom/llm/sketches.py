"""Mergeable quantile sketches stored as tables of bucket counts (DDSketch: Masson, Rim & Lee 2019).

Values are counted in buckets with geometrically growing bounds, so quantile estimates have at most 1% relative error.
Sketches are merged by summing counts. The result is independent of merge order, so task retries
cannot change a threshold, and sketches can be persisted and merged incrementally as the corpus grows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.plans.steps import Sql, add_columns, aggregate_by

RELATIVE_ERROR = 0.01
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)

# Sorts below the bucket of any positive double; its representative value underflows to zero.
ZERO_BUCKET = -100_000


def build_sketches(df: DataFrame, keys: Sequence[str], value: Sql) -> DataFrame:
    """Build a sketch (keys, bucket, n_values) of a finite, non-negative `value` for each key, ignoring nulls."""
    bucket_expr = f"if({value} > 0, int(ceil(ln({value}) / {math.log(BUCKET_GROWTH_FACTOR)}d)), {ZERO_BUCKET})"
    return aggregate_by(
        add_columns(df.filter(f"{value} IS NOT NULL"), bucket=bucket_expr),
        [*keys, "bucket"],
        n_values="count(*)",
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge all sketches with the same values of `keys`."""
    return aggregate_by(sketches, [*keys, "bucket"], n_values="sum(n_values)")


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **quantiles: float
) -> DataFrame:
    """Return `n_values` and the estimated quantiles for each key.

    `quantiles` maps output column names to probabilities. Each estimate is the smallest value whose cumulative
    fraction reaches that probability.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    cumulative = add_columns(
        merge_sketches(sketches, keys),
        n_so_far=f"sum(n_values) OVER ({partition_clause} ORDER BY bucket)",
        n_all=f"sum(n_values) OVER ({partition_clause})",
        middle=f"2 * pow({BUCKET_GROWTH_FACTOR}d, bucket) / {BUCKET_GROWTH_FACTOR + 1}d",
    )
    quantile_exprs = {
        name: f"min(middle) FILTER (WHERE n_so_far >= {q} * n_all)"
        for name, q in quantiles.items()
    }
    return aggregate_by(cumulative, keys, n_values="sum(n_values)", **quantile_exprs)
