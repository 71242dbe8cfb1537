"""Word segmentation of concatenated names such as "bestpokerrooms", using Viterbi decoding with a unigram model."""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.batches import repartition_if_small, slice_batches
from starloom.plans.joins import hint_sort_merge
from starloom.plans.lineage import delete_materialised, stash
from starloom.plans.steps import Sql, aggregate_by

MAX_WORD_LETTERS = 24
NAME_BATCH_BYTES = 8 << 10

# Minimum unigram probability for words that must be recognised.
KNOWN_WORD_PROBABILITY = 1e-4

# An unknown word gets the probability of a word seen once, divided by ten for each letter after the first.
# Smaller corpora are treated as this size; otherwise unknown words would score higher than known ones.
MIN_CORPUS_WORDS = 1_000_000


def extract_letter_runs(text: Sql) -> Sql:
    """Build a SQL expression that extracts the lowercased runs of letters from `text`."""
    return rf"regexp_extract_all(lower({text}), r'\p{{L}}+', 0)"


def count_words(texts: DataFrame) -> DataFrame:
    """Build a unigram model from the `text` column, returning each `word` with its `count`."""
    words = repartition_if_small(texts).selectExpr(
        f"explode({extract_letter_runs('text')}) AS word"
    )
    return words.groupBy("word").count()


def segment_name(
    name: str, log_probs: Mapping[str, float], singleton_log_prob: float
) -> list[str]:
    """Return the most likely segmentation of `name`, merging adjacent out-of-vocabulary segments."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        candidates = []
        for start in range(max(0, end - MAX_WORD_LETTERS), end):
            unknown_log_prob = singleton_log_prob - (end - start - 1) * math.log(10)
            candidates.append(
                (
                    best[start][0] + log_probs.get(name[start:end], unknown_log_prob),
                    end - start,
                )
            )
        best.append(max(candidates))
    boundaries, end, next_is_unknown = [], len(name), False
    while end:
        is_unknown = name[end - best[end][1] : end] not in log_probs
        if not (is_unknown and next_is_unknown):
            boundaries.append(end)
        end, next_is_unknown = end - best[end][1], is_unknown
    boundaries = [0, *reversed(boundaries)]
    return [name[start:end] for start, end in zip(boundaries, boundaries[1:])]


def segment_names(
    names: DataFrame, word_counts: DataFrame, known_words: Sequence[str] = ()
) -> DataFrame:
    """Segment each distinct `name` into `words`.

    The model grows with the corpus, so it is joined on each name's substrings instead of being broadcast.
    """
    counts = stash(word_counts.select("word", "count"))
    total = max(
        MIN_CORPUS_WORDS, counts.selectExpr("coalesce(sum(count), 0)").first()[0]
    )
    min_counts = [math.ceil(KNOWN_WORD_PROBABILITY * total)] * len(known_words)
    known_counts = pa.table(
        {
            "word": pa.array(known_words, pa.string()),
            "count": pa.array(min_counts, pa.int64()),
        }
    )
    model = counts.unionByName(names.sparkSession.createDataFrame(known_counts))
    substrings = (
        names.select("name")
        .distinct()
        .mapInArrow(_generate_substrings, "name string, word string")
    )
    candidate_words = aggregate_by(
        substrings.join(hint_sort_merge(model), "word", "left"),
        ["name"],
        contained="collect_list(struct(count, word)) FILTER (WHERE count > 0)",
    )
    segmented = stash(
        candidate_words.mapInArrow(
            partial(_segment_batches, total), "name string, words array<string>"
        )
    )
    delete_materialised(counts)
    return segmented


def _generate_substrings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "name", NAME_BATCH_BYTES):
        substrings = [
            list(
                {
                    name[start : start + size]
                    for start in range(len(name))
                    for size in range(1, MAX_WORD_LETTERS + 1)
                }
            )
            for name in batch["name"].to_pylist()
        ]
        words = pa.array(substrings, pa.list_(pa.string()))
        yield pa.record_batch(
            {
                "name": batch["name"].take(words.value_parent_indices()),
                "word": words.flatten(),
            }
        )


def _segment_batches(
    total: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def segment_row(name: str, contained: list[dict]) -> list[str]:
        # A known word may appear twice; sort ascending so the larger count overwrites the smaller.
        sorted_counts = sorted((entry["count"], entry["word"]) for entry in contained)
        return segment_name(
            name,
            {word: math.log(count / total) for count, word in sorted_counts},
            -math.log(total),
        )

    for batch in slice_batches(batches, "name", NAME_BATCH_BYTES):
        words = pa.array(
            [segment_row(**row) for row in batch.to_pylist()], pa.list_(pa.string())
        )
        yield pa.record_batch({"name": batch["name"], "words": words})
