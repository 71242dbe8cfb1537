"""Split a corpus into shards of bounded size by extendible hashing (Fagin, Nievergelt, Pippenger & Strong 1979).

A bucket holds the documents whose hash starts with its prefix. Only buckets over the byte limit are split, on
the next bit, which minimises the shard count and leaves all other shards unchanged as the corpus grows.
The implementation uses only native Spark expressions.
"""

from functools import reduce

from pyspark.sql import DataFrame

from starloom.llm.ranks import with_rank
from starloom.plans.joins import broadcast_if_small, join_group_summary
from starloom.plans.lineage import checkpoint, delete_materialised, stash
from starloom.plans.steps import Sql, add_columns, aggregate_by
from starloom.sinks.tables import overwrite_table

SHARD_BYTES = 256 << 20
HASH_BITS = 62

# Each pass examines this many more bits than uniformly distributed data would need, so one pass is usually enough.
EXTRA_PREFIX_BITS = 2

HASH_EXPR = f"shiftrightunsigned(xxhash64(doc_id, text), {64 - HASH_BITS})"
TEXT_BYTES_EXPR = "bigint(coalesce(octet_length(text), 0))"
RESULT_COLUMNS = ("n_bytes", "shard", "depth", "prefix", "oversized")


def _hash_prefix(depth: Sql) -> Sql:
    return f"shiftright(hash, {HASH_BITS} - {depth})"


def compute_buckets(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return the `depth` in bits, `prefix`, `bucket_bytes` and `bucket_rows` of each non-empty bucket.

    Each pass aggregates the remaining oversized buckets by a prefix several bits longer, then rolls up the byte
    counts to decide all those splits at once. A bucket whose rows share one hash cannot be split and may exceed
    the limit.
    """
    if max_bytes < 1:
        raise ValueError(f"A shard must hold at least one byte, not {max_bytes}.")
    rows = stash(
        docs.selectExpr(f"{HASH_EXPR} AS hash", f"{TEXT_BYTES_EXPR} AS n_bytes")
    )
    min_depth = 0
    largest_bytes = rows.selectExpr("coalesce(sum(n_bytes), 0)").first()[0]
    bucket_dfs = []
    while True:
        max_depth = min(
            HASH_BITS,
            min_depth + (largest_bytes // max_bytes).bit_length() + EXTRA_PREFIX_BITS,
        )
        nodes = checkpoint(
            add_columns(
                _aggregate_by_prefix(rows, min_depth, max_depth),
                splits=f"bucket_bytes > {max_bytes} AND low < high",
            )
        )
        parents = nodes.filter("splits").selectExpr(
            "depth + 1 AS depth", "prefix AS parent", "true AS was_split"
        )
        with_parents = join_group_summary(
            add_columns(nodes, parent="shiftright(prefix, 1)"),
            parents,
            ["depth", "parent"],
            "left",
        )
        bucket_dfs.append(
            with_parents.filter("NOT splits AND (was_split OR depth = 0)")
        )
        oversized = nodes.filter(f"splits AND depth = {max_depth}")
        n_oversized, largest_bytes = oversized.selectExpr(
            "count(*)", "max(bucket_bytes)"
        ).first()
        if n_oversized == 0:
            delete_materialised(rows)
            return reduce(DataFrame.union, bucket_dfs).select(
                "depth", "prefix", "bucket_bytes", "bucket_rows"
            )
        pending_prefixes = broadcast_if_small(oversized.select("prefix"), n_oversized)
        remaining = stash(
            add_columns(rows, prefix=_hash_prefix(max_depth))
            .join(pending_prefixes, "prefix", "left_semi")
            .drop("prefix")
        )
        delete_materialised(rows)
        rows, min_depth = remaining, max_depth


def build_bucket_directory(buckets: DataFrame, global_depth: int) -> DataFrame:
    """Map each directory `slot` of `global_depth` bits to its buckets, with one row per slot and bucket.

    A shallow bucket spans several slots. Buckets deeper than `global_depth` share a slot, so two large documents
    with a long common hash prefix cannot force the directory to double repeatedly.
    """
    depth_diff = f"({global_depth} - depth)"
    slots_expr = f"""if({depth_diff} >= 0, sequence(shiftleft(prefix, {depth_diff}), shiftleft(prefix + 1, {depth_diff}) - 1),
                                 array(shiftright(prefix, -{depth_diff})))"""
    return buckets.selectExpr("*", f"explode({slots_expr}) AS slot")


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Assign each document (doc_id, text) to a `shard` holding at most `max_bytes` of UTF-8 text.

    Returns every input row with `n_bytes`, `shard`, its bucket's `depth` and `prefix`, and `oversized`, replacing
    columns of the same name. A shard name is "s" followed by its prefix in binary. A single text over the limit
    is never split: it gets its own shard and is marked oversized. Duplicate rows share a bucket and, if they exceed
    the limit, fill numbered overflow pages such as "s0110-1". Null or empty text counts as zero bytes, a null id
    is hashed like any other, and empty input produces an empty result.
    """
    buckets = checkpoint(compute_buckets(docs, max_bytes))
    overflow_condition = f"bucket_bytes > {max_bytes} AND bucket_rows > 1"
    n_buckets, max_duplicates = buckets.selectExpr(
        "count(*)", f"max(bucket_rows) FILTER (WHERE {overflow_condition})"
    ).first()
    global_depth = n_buckets.bit_length()
    directory = broadcast_if_small(
        build_bucket_directory(buckets, global_depth), n_buckets + 2**global_depth
    )
    rows = docs.drop(*RESULT_COLUMNS).selectExpr(
        "struct(*) AS row", f"{HASH_EXPR} AS hash", f"{TEXT_BYTES_EXPR} AS n_bytes"
    )
    bucketed = (
        add_columns(rows, slot=_hash_prefix(global_depth))
        .join(directory, "slot")
        .filter(f"prefix = {_hash_prefix('depth')}")
    )
    paged = add_columns(bucketed.filter(f"NOT ({overflow_condition})"), page="0L")
    if max_duplicates:
        # Duplicates differ only by row position, which is non-deterministic, so checkpoint it before ranking by it.
        duplicates = checkpoint(
            add_columns(
                bucketed.filter(overflow_condition),
                draw="xxhash64(monotonically_increasing_id())",
            )
        )
        ranked = with_rank(duplicates, "hash", "draw", max_duplicates)
        page_expr = f"rank DIV greatest(1, {max_bytes} DIV n_bytes)"
        paged = paged.union(add_columns(ranked, page=page_expr).select(paged.columns))
    sharded = add_columns(
        paged,
        shard="'s' || substring(bin(shiftleft(1L, depth) + prefix), 2) || if(page > 0, '-' || page, '')",
        oversized=f"n_bytes > {max_bytes}",
    )
    return sharded.select("row.*", *RESULT_COLUMNS)


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write the result of `assign_shards` with one Parquet file per shard, and return the written table."""
    return overwrite_table(
        assign_shards(docs, max_bytes).repartition("shard"), path, partition_by="shard"
    )


def _aggregate_by_prefix(rows: DataFrame, min_depth: int, max_depth: int) -> DataFrame:
    """Compute the byte count, row count and hash range for every prefix of `min_depth` to `max_depth` bits."""
    leaf_stats = aggregate_by(
        add_columns(rows, leaf=_hash_prefix(max_depth)),
        ["leaf"],
        n_bytes="sum(n_bytes)",
        n_rows="count(*)",
        low="min(hash)",
        high="max(hash)",
    )
    levels = leaf_stats.selectExpr(
        "*", f"explode(sequence({min_depth}, {max_depth})) AS depth"
    )
    return aggregate_by(
        add_columns(levels, prefix=f"shiftright(leaf, {max_depth} - depth)"),
        ["depth", "prefix"],
        bucket_bytes="sum(n_bytes)",
        bucket_rows="sum(n_rows)",
        low="min(low)",
        high="max(high)",
    )
