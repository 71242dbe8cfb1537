from collections import Counter

import numpy as np
import pytest

from starloom.llm import sketches
from starloom.llm.quality import evaluate_quality, compute_text_metrics
from starloom.llm.queries import quality_verdicts
from tests.llm import corpus
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    read_table_rows,
    drop_fields,
)


def counts(text):
    tokens = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return dict(
        n_words=len(tokens),
        word_chars=sum(map(len, tokens)),
        n_symbols=sum(character in "#*$%&|<>" for character in text or ""),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=len(repeated_positions),
        base_failed=len(tokens) < 10
        or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def test_sample_metrics_are_exact_and_high_quality_documents_are_kept(
    spark, sample_dir
):
    actual = collect_rows(quality_verdicts(spark, sample_dir))
    expected = [
        dict(doc_id=row["doc_id"]) | counts(row["text"])
        for row in read_table_rows(sample_dir, "documents")
    ]
    assert_same_rows(drop_fields(actual, "kept", "failed_signals"), expected, "doc_id")
    assert not any(row["kept"] and row["base_failed"] for row in actual)
    high_quality_ids = {
        row["doc_id"]
        for row in read_table_rows(sample_dir, "labels")
        if row["quality"] == 1
    }
    assert (
        np.mean(
            [
                row["kept"]
                for row in actual
                if row["doc_id"] in high_quality_ids and not row["base_failed"]
            ]
        )
        > 0.97
    )
    low_quality_ids = {
        row["doc_id"]
        for row in read_table_rows(sample_dir, "labels")
        if row["quality"] == 0
    }
    assert (
        np.mean([row["kept"] for row in actual if row["doc_id"] in low_quality_ids])
        < 0.03
    )


def test_outlier_thresholds_are_computed_per_group(spark):
    def generate_text_with_symbols(seed):
        return corpus.generate_text(seed, 100).replace("w1", "#1")

    rows = [(n, corpus.generate_text(n, 100), "en", "news") for n in range(60)] + [
        (60, generate_text_with_symbols(0), "en", "news")
    ]
    rows += [(100 + n, generate_text_with_symbols(n), None, "code") for n in range(60)]
    rows += [
        (200, generate_text_with_symbols(1), "en", "rare"),
        (201, generate_text_with_symbols(2), None, None),
    ]
    rows += [(202, corpus.generate_text(3, 99, 10**30), "en", None)]
    actual = collect_rows(evaluate_quality(corpus.make_documents_df(spark, rows)))
    failed_signals = {
        row["doc_id"]: row["failed_signals"] for row in actual if not row["kept"]
    }
    assert failed_signals == {60: ["symbols"], 200: ["symbols"], 202: ["word_length"]}


def test_frequent_outliers_do_not_widen_thresholds(spark):
    # Synthetic low-quality text: pipe-separated words, and words that are far too short or too long.
    pipe_texts = [corpus.generate_text(n, 100).replace(" ", " | ") for n in range(33)]
    short_word_texts = [
        " ".join(chr(0x4E00 + n + i) for i in range(100)) for n in range(33)
    ]
    long_word_texts = [corpus.generate_text(n, 100, 10**30) for n in range(17)]
    outliers = {f"{percent}%": pipe_texts[:percent] for percent in (15, 25, 33)}
    outliers |= {
        "copies": pipe_texts[:1] * 500,
        "short": short_word_texts,
        "both ends": short_word_texts[:16] + long_word_texts,
    }
    rows = [
        (0, text, "en", source) for source, texts in outliers.items() for text in texts
    ]
    rows += [
        (1, corpus.generate_text(n, 100), "en", source)
        for source in outliers
        for n in range(100 - len(set(outliers[source])))
    ]
    actual = collect_rows(evaluate_quality(corpus.make_documents_df(spark, rows)))
    assert len(actual) == len(rows)
    assert {
        row["source"] for row in actual if row["kept"] != (row["doc_id"] == 1)
    } == set()


def test_consecutive_repeats_and_letterless_words_are_counted_per_document(spark):
    texts = [*corpus.EDGE_CASE_TEXTS, "la la la", "la 12 12 -- é 3a", "3a", "7"]
    actual = collect_rows(
        compute_text_metrics(corpus.make_documents_df(spark, list(enumerate(texts))))
    )
    assert len(actual) == len(texts)
    for row in actual:
        tokens = corpus.split_words(texts[row["doc_id"]])
        assert row["n_stutters"] == sum(a == b for a, b in zip(tokens, tokens[1:]))
        assert row["n_letterless"] == sum(
            word.isascii() and not any(map(str.isalpha, word)) for word in tokens
        )


def test_repeated_words_fail_and_numeric_text_passes_only_in_numeric_groups(spark):
    # Synthetic low-quality text: every word repeated, and numbers only.
    repeated_text = " ".join(
        f"{word} {word}" for word in corpus.split_words(corpus.generate_text(0, 8))
    )
    numeric_texts = [corpus.generate_text(n, 100).replace("w", "0") for n in range(60)]
    rows = [
        *((n, corpus.generate_text(n, 100)) for n in range(60)),
        (60, repeated_text),
        (61, numeric_texts[0]),
    ]
    rows += [(100 + n, text, "en", "tables") for n, text in enumerate(numeric_texts)]
    actual = collect_rows(evaluate_quality(corpus.make_documents_df(spark, rows)))
    failed_signals = {
        row["doc_id"]: row["failed_signals"] for row in actual if not row["kept"]
    }
    assert failed_signals == {60: ["stutter"], 61: ["letterless_words"]}


def test_low_variance_group_gets_a_tighter_threshold(spark):
    # Generate text in which each of the first `n_repeated` words appears twice in a row.
    def generate_text_with_repeats(seed, n_repeated):
        tokens = corpus.split_words(corpus.generate_text(seed, 200))
        return " ".join(
            f"{word} {word}" if i < n_repeated else word
            for i, word in enumerate(tokens)
        )

    rows = [
        *((n, generate_text_with_repeats(n, n % 5)) for n in range(60)),
        (60, generate_text_with_repeats(60, 60)),
    ]
    rows += [
        (100 + n, generate_text_with_repeats(n, 20 + n), "en", "songs")
        for n in range(60)
    ]
    actual = collect_rows(evaluate_quality(corpus.make_documents_df(spark, rows)))
    assert {
        row["doc_id"]: row["failed_signals"] for row in actual if not row["kept"]
    } == {60: ["stutter"]}


def test_edge_case_rows(spark):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        corpus.generate_text(0, 400_000, 25),
        "x" * 3_000_000,
        "a b c d e f a b c d e <|>",
        "la " * 6,
    ]
    rows = [(n, text, None, None) for n, text in enumerate(texts)] * 2
    docs = corpus.with_extra_columns(
        corpus.make_documents_df(spark, rows), "N_WORDS", "kept", "seen", "value"
    )
    actual = collect_rows(evaluate_quality(docs))
    corpus.assert_extra_columns_preserved(actual)
    expected = list(map(counts, texts))
    assert len(actual) == len(rows)
    assert all(
        row.items() >= expected[row["doc_id"]].items()
        and row["kept"] != row["base_failed"]
        for row in actual
    )


def test_merged_sketch_quantiles_are_within_one_percent(spark):
    value_expr = "if(id < 500, 0, pow(id, 2) / 1e5) AS value"
    df = spark.range(10_000).selectExpr("id % 7 AS part", "1 AS whole", value_expr)
    partial_sketches = sketches.build_sketches(df, ["whole", "part"], "value")
    actual = sketches.estimate_quantiles(
        partial_sketches, ["whole"], zero=0.05, middle=0.5, top=1
    ).first()
    assert (actual.n_values, actual.zero) == (10_000, 0)
    assert (actual.middle, actual.top) == pytest.approx(
        (4999**2 / 1e5, 9999**2 / 1e5), rel=0.01
    )
