import random

import numpy as np
import pytest

from starloom.llm.queries import simhash_groups
from starloom.llm.simhash import group_near_duplicates
from starloom.llm.vantage import find_close_pairs
from tests.llm import corpus
from tests.support.compare import assert_same_rows, collect_rows, read_table_rows


def find_pairs_within_distance(fingerprints, max_distance):
    fingerprints = np.unique(np.array(fingerprints, np.uint64).view(np.int64))
    a, b = np.nonzero(
        np.triu(
            np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
            <= max_distance,
            1,
        )
    )
    return sorted(zip(fingerprints[a].tolist(), fingerprints[b].tolist()))


def test_sample_groups_match_brute_force(spark, sample_dir):
    hashes = {
        row["doc_id"]: corpus.simhash(row["text"])
        for row in read_table_rows(sample_dir, "documents")
    }
    edges = [
        (a, b)
        for a in hashes
        for b in hashes
        if a < b and (hashes[a] ^ hashes[b]).bit_count() <= 3
    ]
    labels = corpus.label_connected_components(hashes, edges)
    expected = [
        dict(doc_id=doc_id, fingerprint=f"{value:016x}", component_id=labels[doc_id])
        for doc_id, value in hashes.items()
    ]
    assert_same_rows(simhash_groups(spark, sample_dir), expected, "doc_id")


@pytest.mark.parametrize("distance, shard_rows", [(3, 700), (6, 2000), (0, 5000)])
def test_pairs_are_found_across_shard_boundaries(spark, distance, shard_rows):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(600)]
    for _ in range(1200):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(1, 8)))
        )
    # Add a dense cluster of fingerprints that differ only within the lower half of the hash.
    fingerprints += [fingerprints[0] ^ rng.getrandbits(10) for _ in range(700)]
    df = spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in fingerprints], "fingerprint long"
    )
    actual = find_close_pairs(df, distance, shard_rows).toArrow()
    assert sorted(
        zip(actual["a"].to_pylist(), actual["b"].to_pylist())
    ) == find_pairs_within_distance(fingerprints, distance)


def test_edge_case_rows(spark):
    long_text = corpus.generate_text(1, 60_000)
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (20, long_text),
        (21, long_text.upper() + " end"),
    ]
    rows += [(3, "one"), (None, "ONE"), (None, "x")]
    docs = corpus.with_extra_columns(
        corpus.make_documents_df(spark, rows), "FINGERPRINT", "group_key"
    )
    grouped_rows = collect_rows(group_near_duplicates(docs))
    corpus.assert_extra_columns_preserved(grouped_rows)
    components = [0, 0, 0, 3, 4, 5, 6, 20, 20, 3, 3, None]
    expected = [
        (doc_id, corpus.simhash(text), label)
        for (doc_id, text), label in zip(rows, components)
    ]
    actual = [
        (row["doc_id"], row["fingerprint"] % 2**64, row["component_id"])
        for row in grouped_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
