import random
import re

import numpy as np
import pytest

from starloom.llm import substrings
from starloom.llm.batches import lengths_to_offsets
from starloom.llm.fm_index import END, FmIndex
from starloom.llm.plain_sql import WORDS_AFTER_DEDUP
from starloom.llm.queries import repeated_passages
from starloom.llm.substrings import remove_duplicate_spans, find_duplicate_spans
from tests.llm import corpus
from tests.support.compare import assert_same_rows, collect_rows


@pytest.mark.parametrize("seed", range(30))
def test_matching_statistics_match_brute_force(seed):
    rng = random.Random(seed)
    alphabet = range(1, rng.choice([2, 3, 4, 40]))
    indexed = [
        (bytes(rng.choices(alphabet, k=rng.randrange(1, 30))), rng.randrange(6))
        for _ in range(1 + seed)
    ]
    symbols = sorted(set(b"".join(text for text, _ in indexed)))
    patterns = indexed + [
        (bytes(rng.choices(symbols, k=rng.randrange(30))), rng.randrange(8))
        for _ in range(20)
    ]

    def flatten(texts):
        return np.frombuffer(b"".join(texts), np.uint8).astype(np.uint32)

    index = FmIndex(
        flatten(t + bytes([END]) for t, _ in indexed),
        flatten(bytes([rank]) * (len(t) + 1) for t, rank in indexed),
    )
    texts, ranks = zip(*patterns)
    match_lengths = index.matching_statistics(
        flatten(texts),
        lengths_to_offsets([len(text) for text in texts]),
        np.array(ranks),
    )
    assert match_lengths.tolist() == [
        sum(
            any(text[start:end] in doc for doc, doc_rank in indexed if doc_rank < rank)
            for end in range(start + 1, len(text) + 1)
        )
        for text, rank in patterns
        for start in range(len(text))
    ]


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = corpus.run_duckdb_query(sample_dir, WORDS_AFTER_DEDUP)
    assert_same_rows(repeated_passages(spark, sample_dir), expected, "doc_id")


@pytest.mark.parametrize("width", [13, 3])
def test_deduplicates_edge_cases_and_frequent_passages_across_shards(spark, width):
    passage = corpus.generate_text("passage", 40)
    long_text = corpus.generate_text("long", 50_000, 10**6)
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        *(
            (
                100 + n,
                f"{corpus.generate_text(n, n % 17)} {passage}\n{corpus.generate_text(-n, n % 5)}",
            )
            for n in range(60)
        ),
        *((200 + n, corpus.generate_text(n, 300, n_distinct=2)) for n in range(20)),
        *((300 + n, "\t\n".join(passage.split()[n:26])) for n in range(10, 16)),
        *((400 + n, "la " * 10 * n) for n in range(4)),
        *((410 + n, "tick tock " * (40_000 + n)) for n in range(2)),
        (-(2**63), long_text),
        (2**63 - 1, f" start {long_text[-500:]}"),
        *[
            (-5, passage[:150]),
            (-5, passage[:150]),
            (500, passage),
            (500, corpus.generate_text(7, 50)),
            (None, passage),
        ],
    ]
    docs_df = corpus.with_extra_columns(
        corpus.make_documents_df(spark, rows), "n_words", "Removed_Spans"
    )
    result_rows = collect_rows(remove_duplicate_spans(docs_df, width, shard_words=3000))
    corpus.assert_extra_columns_preserved(result_rows)
    expected = [
        (
            doc_id,
            retained_words,
            len(corpus.split_words(text)),
            len(corpus.split_words(text)) - len(retained_words),
        )
        for (doc_id, text), retained_words in zip(
            rows, corpus.deduplicate_word_windows(rows, width)
        )
    ]
    actual = [
        (
            row["doc_id"],
            corpus.split_words(row["text"]),
            row["n_words"],
            row["n_removed"],
        )
        for row in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    for row in result_rows:
        assert (
            sum(span["end"] - span["first"] for span in row["removed_spans"])
            == row["n_removed"]
        )
        assert row["n_removed"] or (row["doc_id"], row["text"]) in rows


@pytest.fixture
def steps(monkeypatch):
    """Record the query plan, columns and row count of each intermediate table."""
    recorded_steps = []
    original_stash = substrings.stash

    def stash_spy(df):
        materialized_df = original_stash(df)
        recorded_steps.append((get_query_plan(df), df.columns, materialized_df.count()))
        return materialized_df

    monkeypatch.setattr(substrings, "stash", stash_spy)
    return recorded_steps


def get_query_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def test_text_is_never_shuffled_and_words_are_shuffled_once(spark, steps):
    deduplicated_df = remove_duplicate_spans(
        corpus.make_documents_df(
            spark, [(n, corpus.generate_text(n % 3, 40)) for n in range(9)]
        )
    )
    plans = "".join([*(plan for plan, _, _ in steps), get_query_plan(deduplicated_df)])
    shuffles = re.findall(r"\) \w*Exchange\nInput .*", plans)
    assert not [columns for columns in shuffles if re.search(r"\b(text|row)#", columns)]
    assert (
        len([columns for columns in shuffles if re.search(r"\bwords#", columns)]) == 1
    )
    assert {row.doc_id: row.n_removed for row in deduplicated_df.collect()} == {
        n: 40 * (n >= 3) for n in range(9)
    }


def test_duplicate_rows_of_earliest_document_are_searched_once(spark, steps):
    passage = corpus.generate_text("passage", 13)
    empty_rows = [(None, None), (3, None), (4, "")]
    rows = [(1, passage)] * 50 + [(2, passage)] * 2 + [(None, passage), *empty_rows]
    actual = find_duplicate_spans(corpus.make_documents_df(spark, rows)).collect()
    assert [(row.doc_id, row.spans) for row in actual] == [(2, [(0, 13)])]
    assert [
        n_rows for _, columns, n_rows in steps if "for_later_holders" in columns
    ] == [1]


def test_empty_table(spark):
    assert remove_duplicate_spans(corpus.make_documents_df(spark, [])).collect() == []
