"""Exact substring deduplication across documents (based on Lee et al. 2022), using an FM-index per shard.

Searching every shard for every document would be quadratic in corpus size, so shards are partitioned by content.
Each window of words has an *anchor*, the smallest hash of its short n-grams (a minimizer: Roberts et al.
2004). Adjacent windows with the same anchor form a *fragment*. Identical windows have the same anchor and are
routed to the same shard, so each shard searches only the fragments of a document that belong to it.
A fragment with a unique anchor cannot match anything and is not sent to a shard. Hashes are used only for routing:
matching compares the words themselves.

Text dominates the size of any shuffle that includes it. Documents are therefore shuffled once and later joins reuse
that partitioning, and fragments are deduplicated so that only one copy of their text is sent to the shard.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starloom.llm.batches import (
    with_kernel_columns,
    binary_array,
    lengths_to_offsets,
    repartition_if_small,
    concat_ranges,
    slice_batches,
)
from starloom.llm.fm_index import END, FmIndex
from starloom.llm.words import TokenizedBatch
from starloom.plans.joins import hint_sort_merge
from starloom.plans.lineage import (
    STAGING_SETTINGS,
    checkpoint_in_place,
    delete_materialised,
    stash,
)
from starloom.plans.session import settings, get_parallelism
from starloom.plans.steps import add_columns, aggregate_by

MIN_WORDS = 13
ANCHOR_WORDS = 5
SHARD_WORDS = 500_000

# The text hash distinguishes rows that have the same doc_id but different text.
DOCUMENT_KEY = ["doc_id", "variant"]
VARIANT_EXPR = "hash(text) AS variant"
SPANS_TYPE = "array<struct<first: int, end: int>>"

# Fragments are deduplicated and joined to their matches on these two independent hashes rather than on their text.
FRAGMENT_KEY = ["route", "tag"]
FRAGMENT_HASH_EXPR = "xxhash64(words)"


def remove_duplicate_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove spans of at least `min_words` words from documents (doc_id, text) if they occur under a smaller doc_id.

    Spans are matched against the original input, so the earliest document with a passage keeps it. Returns every
    input row with the remaining `text`, the original `n_words`, `n_removed`, and `removed_spans` as zero-based,
    end-exclusive word offsets, replacing columns of the same name. Words are removed with their trailing
    whitespace; all other text is preserved.

    Null text stays null, and null or blank text has zero words. Repetition within one doc_id is not removed, so
    duplicate rows get the same result. Rows with a null doc_id are excluded from matching. Texts are never
    truncated, and empty input produces an empty result.
    """
    _validate_min_words(min_words)
    partitioned_docs = _partition_by_document(docs.drop("removed_spans"))
    spans = find_duplicate_spans(docs, min_words, shard_words, partitioned_docs)
    rows = partitioned_docs.toDF("row", *DOCUMENT_KEY)
    with_spans = rows.join(hint_sort_merge(spans), DOCUMENT_KEY, "left").selectExpr(
        "row.*", "spans AS removed_spans"
    )
    fields = (
        f"text string, n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}"
    )
    return with_kernel_columns(
        with_spans, _remove_spans, fields, inputs=("binary(text)", "removed_spans")
    )


def find_duplicate_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    shard_words: int = SHARD_WORDS,
    partitioned_docs: DataFrame | None = None,
) -> DataFrame:
    """Return the doc_id, variant and possibly overlapping word `spans` of each document that repeats earlier text.

    If the rows are already materialised and partitioned by document, pass `partitioned_docs` to avoid a shuffle.
    """
    _validate_min_words(min_words)
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", VARIANT_EXPR, "binary(text) AS text"
    )
    fragments_per_shard = max(1, shard_words // (2 * min_words))
    anchors = repartition_if_small(texts).mapInArrow(
        partial(_extract_anchors, min_words),
        "doc_id bigint, variant int, first int, n_windows int, anchor bigint",
    )
    shared_anchors = stash(
        _find_shared_anchors(anchors, crowd=max(2, fragments_per_shard // 16))
    )
    rows = (
        _partition_by_document(docs.select("doc_id", "text"))
        if partitioned_docs is None
        else partitioned_docs
    )
    partitioned_texts = rows.selectExpr(
        "id AS doc_id", "variant", "binary(row.text) AS text"
    ).dropDuplicates(DOCUMENT_KEY)
    extracted = partitioned_texts.join(
        hint_sort_merge(_find_candidate_positions(anchors, shared_anchors)),
        DOCUMENT_KEY,
    ).mapInArrow(
        partial(_extract_fragments, min_words),
        "doc_id bigint, variant int, first int, n_words int, route bigint, words binary",
    )
    fragments = stash(add_columns(extracted, tag=FRAGMENT_HASH_EXPR).drop("words"))
    delete_materialised(shared_anchors)
    matches = stash(
        _find_matches(fragments, partitioned_texts, min_words, fragments_per_shard)
    )
    if partitioned_docs is None:
        delete_materialised(rows)
    matched = fragments.join(hint_sort_merge(matches), FRAGMENT_KEY).filter(
        "(doc_id > first_holder) = for_later_holders"
    )
    spans = stash(
        aggregate_by(
            matched,
            DOCUMENT_KEY,
            spans="collect_set(struct(first + start AS first, first + stop AS end))",
        )
    )
    delete_materialised(fragments, matches)
    return spans


def _validate_min_words(min_words: int) -> None:
    if not 0 < min_words < 2**15:
        raise ValueError(f"A repeat needs between 1 and 32,767 words, not {min_words}.")


def _partition_by_document(docs: DataFrame) -> DataFrame:
    """Checkpoint each `row`, partitioned and sorted by `id` and `variant`, so joins on those keys do not reshuffle it."""
    with settings(docs.sparkSession, STAGING_SETTINGS):
        # A checkpoint loses the partitioning of a column that is simply aliased to its own name.
        rows = docs.selectExpr("struct(*) AS row", "bigint(doc_id) AS id", VARIANT_EXPR)
        return checkpoint_in_place(
            rows.repartition("id", "variant").sortWithinPartitions("id", "variant")
        )


def _find_shared_anchors(anchors: DataFrame, crowd: int) -> DataFrame:
    """Return anchors that occur more than once, flagging hot keys (over `crowd` occurrences) as `crowded`."""
    return (
        anchors.groupBy("anchor")
        .count()
        .filter("count > 1")
        .selectExpr("anchor", f"count > {crowd} AS crowded")
    )


def _find_candidate_positions(
    anchors: DataFrame, shared_anchors: DataFrame
) -> DataFrame:
    """For each document, collect the positions of fragments with a shared anchor into `places`."""
    candidates = anchors.join(hint_sort_merge(shared_anchors), "anchor")
    return aggregate_by(
        candidates,
        DOCUMENT_KEY,
        places="collect_set(struct(first, n_windows, anchor, crowded))",
    )


def _deduplicate_fragments(fragments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct fragment with its smallest and largest doc_id and the text of its first occurrence."""
    deduplicated = aggregate_by(
        fragments,
        FRAGMENT_KEY,
        copy="min(struct(doc_id, variant, first, n_words))",
        last="max(doc_id)",
    )
    first_occurrences = deduplicated.select("copy.*", "route", "last")
    positions = aggregate_by(
        first_occurrences,
        DOCUMENT_KEY,
        places="collect_list(struct(first, n_words, route, last))",
    )
    schema = "first_holder bigint, last_holder bigint, route bigint, words binary"
    return texts.join(hint_sort_merge(positions), DOCUMENT_KEY).mapInArrow(
        _extract_first_occurrences, schema
    )


def _find_matches(
    fragments: DataFrame, texts: DataFrame, min_words: int, fragments_per_shard: int
) -> DataFrame:
    """Search for each distinct fragment in its shard, so that even a heavily duplicated passage is indexed once."""
    distinct_fragments = _deduplicate_fragments(fragments, texts)
    n_shards = max(
        get_parallelism(fragments.sparkSession),
        -(-fragments.count() // fragments_per_shard),
    )
    sharded = add_columns(
        distinct_fragments, shard=f"pmod(xxhash64(route), {n_shards})"
    )
    n_tasks = max(get_parallelism(fragments.sparkSession), n_shards // 8)

    def search(shard: pa.Table) -> pa.Table:
        return _search_shard(min_words, shard.combine_chunks())

    schema = "route bigint, tag bigint, first_holder bigint, for_later_holders boolean, start int, stop int"
    return (
        add_columns(sharded.repartition(n_tasks, "shard"), tag=FRAGMENT_HASH_EXPR)
        .groupBy("shard")
        .applyInArrow(search, schema)
    )


def _extract_anchors(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    anchor_words = min(ANCHOR_WORDS, min_words)
    for batch in slice_batches(batches, "text"):
        words = TokenizedBatch(batch["text"])
        minimizers = words.window_hashes(anchor_words)
        for _ in range(min_words - anchor_words):
            minimizers = np.minimum(minimizers[:-1], minimizers[1:])
        windows = words.windows(min_words)
        anchors = minimizers[windows].view(np.int64)
        text_indices = words.text_of[windows]
        run_starts = np.flatnonzero(
            np.diff(anchors, prepend=0) | np.diff(text_indices, prepend=-1)
        )
        # Repetitive text can produce an unbounded run of one anchor. Split such runs at the normal maximum length.
        offsets_in_run = concat_ranges(
            np.zeros_like(run_starts), np.diff(run_starts, append=len(windows))
        )
        fragment_starts = np.flatnonzero(
            offsets_in_run % (min_words - anchor_words + 1) == 0
        )
        yield _append_columns(
            batch.select(DOCUMENT_KEY).take(text_indices[fragment_starts]),
            first=(
                windows[fragment_starts] - words.first[text_indices[fragment_starts]]
            ).astype(np.int32),
            n_windows=np.diff(fragment_starts, append=len(windows)).astype(np.int32),
            anchor=anchors[fragment_starts],
        )


def _extract_fragments(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract fragments, splitting those with a hot anchor into single windows, each routed by its own hash."""
    for batch in slice_batches(batches, "text"):
        words = TokenizedBatch(batch["text"])
        text_indices = pc.list_parent_indices(batch["places"]).to_numpy()
        local_starts, n_windows, anchors, is_hot = (
            field.to_numpy(zero_copy_only=False)
            for field in batch["places"].flatten().flatten()
        )
        n_fragments = np.where(is_hot, n_windows, 1)
        candidate_indices = np.repeat(np.arange(len(local_starts)), n_fragments)
        local_starts = concat_ranges(local_starts, n_fragments)
        starts = words.first[text_indices[candidate_indices]] + local_starts
        routing_keys = anchors[candidate_indices]
        if is_hot.any():
            routing_keys = np.where(
                is_hot[candidate_indices],
                words.window_hashes(min_words)[starts].view(np.int64),
                routing_keys,
            )
        ends = (
            starts + np.where(is_hot, 1, n_windows)[candidate_indices] + min_words - 1
        )
        yield _append_columns(
            batch.select(DOCUMENT_KEY).take(text_indices[candidate_indices]),
            first=local_starts.astype(np.int32),
            n_words=(ends - starts).astype(np.int32),
            route=routing_keys,
            words=pa.array(words.phrases(starts, ends), pa.binary()),
        )


def _extract_first_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        words = TokenizedBatch(batch["text"])
        text_indices = pc.list_parent_indices(batch["places"]).to_numpy()
        local_starts, n_words, routing_keys, last_doc_ids = (
            field.to_numpy() for field in batch["places"].flatten().flatten()
        )
        starts = words.first[text_indices] + local_starts
        phrases = pa.array(words.phrases(starts, starts + n_words), pa.binary())
        columns = [
            batch["doc_id"].take(text_indices),
            last_doc_ids,
            routing_keys,
            phrases,
        ]
        yield pa.record_batch(
            columns, names=["first_holder", "last_holder", "route", "words"]
        )


def _search_shard(min_words: int, shard: pa.Table) -> pa.Table:
    """Index a shard's fragments, query the index with each, and return maximal matches of at least `min_words` words.

    A fragment is queried for its first document and again for its last; the second result applies to every
    document containing it except the first.
    """
    words = TokenizedBatch(shard["words"].chunk(0))
    symbols = words.ids.astype(np.uint32) + END + 1
    first_doc_ids = shard["first_holder"].to_numpy()
    last_doc_ids = shard["last_holder"].to_numpy()
    doc_ids, doc_ranks = np.unique(first_doc_ids, return_inverse=True)
    index = FmIndex(
        np.insert(symbols, words.first[1:], END),
        np.repeat(doc_ranks.astype(np.uint32), words.counts + 1),
    )

    duplicated_rows = np.flatnonzero(last_doc_ids > first_doc_ids)
    query_rows = np.concatenate([np.arange(len(shard)), duplicated_rows])
    query_ranks = np.searchsorted(
        doc_ids, np.concatenate([first_doc_ids, last_doc_ids[duplicated_rows]])
    )
    query_lengths = words.counts[query_rows]
    offsets = lengths_to_offsets(query_lengths)
    match_lengths = index.matching_statistics(
        symbols[concat_ranges(words.first[query_rows], query_lengths)],
        offsets,
        query_ranks,
    )

    # Skip redundant matches that are a suffix of the previous match.
    match_positions = np.flatnonzero(
        (match_lengths >= min_words) & (np.diff(match_lengths, prepend=0) >= 0)
    )
    query_indices = np.searchsorted(offsets, match_positions, side="right") - 1
    starts = (match_positions - offsets[query_indices]).astype(np.int32)
    return _append_columns(
        shard.select([*FRAGMENT_KEY, "first_holder"]).take(query_rows[query_indices]),
        for_later_holders=query_indices >= len(shard),
        start=starts,
        stop=starts + match_lengths[match_positions],
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> list[pa.Array | np.ndarray]:
    words = TokenizedBatch(texts)
    base_offsets = words.first[pc.list_parent_indices(spans).to_numpy()]
    is_removed = words.covered(
        *(base_offsets + field.to_numpy() for field in spans.flatten().flatten())
    )
    removed_indices = np.flatnonzero(is_removed)
    run_starts = np.flatnonzero(
        np.diff(removed_indices + words.text_of[removed_indices], prepend=-2) > 1
    )
    span_starts = removed_indices[run_starts]
    span_lengths = np.diff(run_starts, append=len(removed_indices))
    text_indices = words.text_of[span_starts]
    span_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))

    text_ends = words.text_offsets[1:] - 1
    next_word_starts = np.append(words.starts, len(words.data))[
        span_starts + span_lengths
    ]
    n_bytes = (
        np.minimum(next_word_starts, text_ends[text_indices])
        - words.starts[span_starts]
    )
    data = np.delete(
        words.data,
        np.concatenate([concat_ranges(words.starts[span_starts], n_bytes), text_ends]),
    )
    offsets = (
        words.text_offsets
        - np.arange(len(texts) + 1)
        - lengths_to_offsets(n_bytes)[span_offsets]
    )
    remaining = pc.if_else(
        texts.is_valid(),
        binary_array(data, offsets).cast(pa.binary()).view(pa.string()),
        None,
    )

    local_starts = span_starts - words.first[text_indices]
    bounds = pa.StructArray.from_arrays(
        [local_starts.astype(np.int32), (local_starts + span_lengths).astype(np.int32)],
        ["first", "end"],
    )
    return [
        remaining,
        words.counts,
        words.per_text(is_removed),
        pa.ListArray.from_arrays(span_offsets, bounds),
    ]


def _append_columns(
    rows: pa.RecordBatch | pa.Table, **columns
) -> pa.RecordBatch | pa.Table:
    return type(rows).from_arrays(
        [*rows.columns, *columns.values()], names=[*rows.schema.names, *columns]
    )
