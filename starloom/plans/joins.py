"""Join helpers for inputs that are larger or more skewed than the planner estimates.

Spark's size estimates ignore `explode`, so a small table that was expanded a thousandfold would be
broadcast as if it were still small. Such inputs are shuffled unless their rows have been counted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.plans.lineage import checkpoint
from starloom.plans.steps import add_columns

MAX_BROADCAST_ROWS = 500_000


def hint_sort_merge(side: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill to disk and lets adaptive execution split skewed partitions."""
    return side.hint("merge")


def broadcast_if_small(side: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Hint a broadcast join if `side` is small, else sort-merge. Assumes narrow rows; counts them if `n_rows` is None."""
    is_small = (side.count() if n_rows is None else n_rows) <= MAX_BROADCAST_ROWS
    return side.hint("broadcast") if is_small else hint_sort_merge(side)


def join_group_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a per-key summary without sending all rows of a skewed key to one task.

    The summary is already partitioned by its keys. Spark would reuse that partitioning and run the join in
    the summary's stage, where adaptive execution cannot split a partition. Adding a hash of the keys to the
    join keys forces a separate shuffle of the summary. Its actual size is then known, so it is broadcast
    if small, and otherwise the skewed partitions of `df` are split.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    joined = add_columns(df, key_hash=key_hash).join(
        add_columns(summary, key_hash=key_hash), [*keys, "key_hash"], how
    )
    return joined.drop("key_hash")


def split_by_group_size(
    df: DataFrame, key: str, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of groups with at most `max_rows` rows, and those of larger groups (None if there are none)."""
    large_keys = df.groupBy(key).count().filter(f"count > {max_rows}").select(key)
    n_large = large_keys.count()
    if n_large == 0:
        return df, None
    large_keys = broadcast_if_small(checkpoint(large_keys), n_large)
    return df.join(large_keys, key, "left_anti"), df.join(large_keys, key, "left_semi")
