"""Scalable row numbering within arbitrarily large groups."""

from pyspark.sql import DataFrame

from starloom.plans.joins import broadcast_if_small
from starloom.plans.lineage import checkpoint
from starloom.plans.steps import add_columns, aggregate_by

ROWS_PER_BUCKET = 4096
MIN_BUCKET_BITS = 10


def with_rank(
    df: DataFrame, group_col: str, hash_col: str, max_group_size: int
) -> DataFrame:
    """Add a zero-based `rank` within each `group_col` group, ordered by the 64-bit `hash_col`. Neither may be null.

    Groups are bucketed by the leading bits of `hash_col`, with enough buckets for `max_group_size` rows. Rows are
    numbered within each bucket and offset by the cumulative size of the preceding buckets, so no single task has
    to process a whole group. The ranks do not depend on the number of buckets.
    """
    bucket_bits = max(MIN_BUCKET_BITS, (max_group_size // ROWS_PER_BUCKET).bit_length())
    bucketed_df = add_columns(df, bucket=f"shiftright({hash_col}, {64 - bucket_bits})")
    bucket_sizes_df = aggregate_by(
        bucketed_df, [group_col, "bucket"], n_rows="count(*)"
    )
    offset_expr = (
        f"sum(n_rows) OVER (PARTITION BY {group_col} ORDER BY bucket) - n_rows"
    )
    bucket_offsets_df = checkpoint(
        add_columns(bucket_sizes_df, n_before=offset_expr).drop("n_rows")
    )
    return add_columns(
        bucketed_df.join(broadcast_if_small(bucket_offsets_df), [group_col, "bucket"]),
        rank=f"n_before + row_number() OVER (PARTITION BY {group_col}, bucket ORDER BY {hash_col}) - 1",
    ).drop("bucket", "n_before")
