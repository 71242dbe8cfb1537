from starloom.llm.sharding import HASH_EXPR, HASH_BITS, assign_shards, write_shards
from starloom.llm.tables import read_corpus
from tests.llm import corpus
from tests.support.compare import group_rows, collect_rows


def compute_expected_buckets(rows, max_bytes, prefix=""):
    """Map each hash to its bucket prefix, given (hash bit string, size in bytes) rows."""
    if (
        sum(size for _, size in rows) <= max_bytes
        or len({bits for bits, _ in rows}) == 1
    ):
        return {bits: prefix for bits, _ in rows}
    low, high = (
        [row for row in rows if row[0].startswith(prefix + bit)] for bit in "01"
    )
    return compute_expected_buckets(
        low, max_bytes, prefix + "0"
    ) | compute_expected_buckets(high, max_bytes, prefix + "1")


def assert_extendible_hashing(sharded_df, max_bytes):
    rows = collect_rows(
        sharded_df.selectExpr("*", f"lpad(bin({HASH_EXPR}), {HASH_BITS}, '0') AS bits")
    )
    expected = compute_expected_buckets(
        [(row["bits"], len((row["text"] or "").encode())) for row in rows], max_bytes
    )
    assert all(
        row["shard"].partition("-")[0] == "s" + expected[row["bits"]] for row in rows
    )
    for shard in group_rows(rows, "shard").values():
        assert sum(row["n_bytes"] for row in shard) <= max_bytes or [
            row["oversized"] for row in shard
        ] == [True]
    return rows


def test_sample_is_stored_in_one_file_per_shard(spark, sample_dir, tmp_path):
    docs = read_corpus(spark, sample_dir, "documents")
    stored_df = write_shards(docs, str(tmp_path), 150_000)
    rows = assert_extendible_hashing(stored_df, 150_000)
    assert len({row["depth"] for row in rows}) > 1
    assert len(list(tmp_path.glob("shard=*/*.parquet"))) == len(
        group_rows(rows, "shard")
    )
    assert sorted(stored_df.select(docs.columns).collect()) == sorted(docs.collect())


def test_edge_case_rows_and_bucket_overflow_from_duplicates(spark):
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        *((None, corpus.generate_text(n, n)) for n in range(150)),
    ]
    rows += (
        [(9, "é" * 150)] * 100
        + [(10, "x" * 5000)] * 2
        + [(11, "y" * 1000), (12, "z" * 1001)]
    )
    sharded_df = assign_shards(
        corpus.with_extra_columns(
            corpus.make_documents_df(spark, rows), "Shard", "slot", "page"
        ),
        1000,
    )
    actual = assert_extendible_hashing(sharded_df, 1000)
    corpus.assert_extra_columns_preserved(actual)
    assert (
        len(actual) == len(rows)
        and len({row["shard"] for row in actual if row["doc_id"] == 9}) == 34
    )
    assert not any(
        name in sharded_df._jdf.queryExecution().toString()
        for name in ("Python", "Arrow", "Pandas")
    )


def test_empty_table(spark, tmp_path):
    assert (
        write_shards(corpus.make_documents_df(spark, []), str(tmp_path)).collect() == []
    )
