import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from starloom.llm.mixing import (
    mix_sources,
    weights_to_quotas,
    build_schedule,
    schedule_segment,
    compute_tempered_weights,
)
from starloom.llm.queries import source_mixture
from tests.llm import corpus
from tests.support.compare import collect_rows, read_table_rows


def assert_quota_error_below_one_block(sequence, quotas):
    total = sum(quotas.values())
    slots = np.arange(1, len(sequence) + 1)
    for source, quota in quotas.items():
        assert (
            abs(
                np.cumsum([name == source for name in sequence]) * total - slots * quota
            )
            < total
        ).all()


def get_ordered_rows(rows):
    ordered_rows = sorted(
        (row for row in rows if row["position"] is not None),
        key=lambda row: row["position"],
    )
    assert [row["position"] for row in ordered_rows] == list(range(len(ordered_rows)))
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in ordered_rows)
    return ordered_rows


@pytest.mark.parametrize("seed", range(40))
def test_every_schedule_prefix_is_within_one_block_of_quota(seed):
    rng = random.Random(seed)
    quotas = [1, *(rng.choice([0, 1, 1, 2, 7, 30, 200]) for _ in range(seed))]
    period = schedule_segment(quotas, [0] * len(quotas), sum(quotas))
    assert_quota_error_below_one_block(
        [source for source, _ in period] * 2, dict(enumerate(quotas))
    )


@pytest.mark.parametrize("stretch_slots", [1, 7, 400])
def test_distributed_schedule_matches_sequential_schedule(spark, stretch_slots):
    rng = random.Random(stretch_slots)
    quotas = [rng.choice([1, 1, 2, 7, 30, 200]) for _ in range(25)]
    schedule = build_schedule(spark, quotas, 1500, stretch_slots)
    assert schedule._jdf.queryExecution().optimizedPlan().nodeName() == "MapInArrow"
    actual = sorted(
        (row["slot"], (row["source_no"], row["block"]))
        for row in collect_rows(schedule)
    )
    assert actual == list(enumerate(schedule_segment(quotas, [0] * len(quotas), 1500)))


def test_weights_reduce_to_integer_quotas():
    assert weights_to_quotas([0.5, 0.3, 0.2]) == [5, 3, 2]
    assert Fraction(*weights_to_quotas([2**0.5, 3**0.5])) == Fraction(
        str(2**0.5)
    ) / Fraction(str(3**0.5))


def test_tiny_sources_keep_their_share_of_a_large_mixture(spark):
    weights = {"one": 1, "three": 3, "large": 200_003, "medium": 99_993}
    source_expr = "CASE WHEN id < 1 THEN 'one' WHEN id < 4 THEN 'three' WHEN id < 200007 THEN 'large' ELSE 'medium' END"
    docs = spark.range(300_000).selectExpr(
        "id AS doc_id", "'text' AS text", f"{source_expr} AS source"
    )
    mixed = (
        mix_sources(docs, weights)
        .filter("position IS NOT NULL")
        .toArrow()
        .sort_by("position")
        .to_pydict()
    )
    assert Counter(mixed["source"]) == weights and mixed["position"] == list(
        range(300_000)
    )
    assert_quota_error_below_one_block(mixed["source"], weights)


@pytest.mark.parametrize("least", [1e-7, 1e-40])
def test_releases_and_deadlines_use_exact_weights(spark, least):
    weights = {"a": 2**0.5, "b": 3**0.5, "c": least}
    total = sum(Fraction(str(weight)) for weight in weights.values())
    actual = collect_rows(
        mix_sources(
            corpus.make_documents_df(
                spark, [(n, "", "en", "abc"[n % 3]) for n in range(90)]
            ),
            weights,
        )
    )
    assert get_ordered_rows(actual)
    for row in actual:
        share = Fraction(str(weights[row["source"]])) / total
        assert row["target_weight"] == float(share)
        assert row["release"] == min(math.floor(row["block"] / share), 2**63 - 1)
        assert row["deadline"] == min(math.ceil((row["block"] + 1) / share), 2**63 - 1)


def test_sample_is_mixed_without_duplicates(spark, sample_dir):
    rows = collect_rows(source_mixture(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(
        row["doc_id"] for row in read_table_rows(sample_dir, "documents")
    )
    sources = [row["source"] for row in get_ordered_rows(rows)]
    assert_quota_error_below_one_block(
        sources,
        {row["source"]: round(row["target_weight"] * len(sources)) for row in rows},
    )


def test_blocks_epochs_and_edge_case_rows(spark):
    rows = [(n, "text", "en", "hot") for n in range(900)] + [
        (None, text, None, None) for text in corpus.EDGE_CASE_TEXTS * 3
    ]
    rows += [(7, "x" * 100_000, "en", "copies")] * 50 + [
        (1, "a", "en", "unweighted"),
        (2, "b", "en", "tiny"),
    ]
    weights = {"hot": 0.5, None: 0.2, "copies": 0.3, "absent": 9, "tiny": 1}
    docs = corpus.with_extra_columns(
        corpus.make_documents_df(spark, rows), "Position", "quota", "draw"
    )
    actual = collect_rows(mix_sources(docs, weights, block_docs=4, epochs=2))
    corpus.assert_extra_columns_preserved(actual)
    sources = [row["source"] for row in get_ordered_rows(actual)]
    assert len(actual) == 2 * len(rows) and sources == [
        source for source in sources[::4] for _ in range(4)
    ]
    assert_quota_error_below_one_block(sources[::4], {"hot": 5, None: 2, "copies": 3})
    assert Counter(sources)[None] == 40


def test_only_large_sources_are_downweighted(spark):
    docs = corpus.make_documents_df(
        spark, [(n, "", "en", "abcd"[min(n, 3)]) for n in range(400)]
    )
    assert compute_tempered_weights(docs) == {"a": 1, "b": 1, "c": 1, "d": 199}
    with pytest.raises(ValueError):
        mix_sources(docs, {"a": -1})


def test_dropped_columns_are_pruned_before_shuffle(spark):
    docs = corpus.make_documents_df(spark, [(1, "one"), (2, "two")]).selectExpr(
        "*", "binary(text) AS bulk"
    )
    plan_node = (
        mix_sources(docs, {"web": 1}).drop("bulk")._jdf.queryExecution().optimizedPlan()
    )
    while plan_node.nodeName() != "Window":
        plan_node = plan_node.children().head()
    assert "binary" not in plan_node.schema().catalogString()
