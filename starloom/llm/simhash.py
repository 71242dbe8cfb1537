"""Near-duplicate document detection with SimHash (Charikar 2002; Manku, Jain & Das Sarma 2007)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from starloom.llm.batches import (
    with_kernel_columns,
    repartition_if_small,
    concat_ranges,
)
from starloom.llm.vantage import SHARD_ROWS, find_spanning_edges
from starloom.llm.words import TokenizedBatch
from starloom.operators.components import with_component
from starloom.plans.joins import join_group_summary
from starloom.plans.lineage import checkpoint, delete_materialised, stash
from starloom.plans.steps import aggregate_by

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Replace `text` with a 64-bit SimHash `fingerprint`.

    A bit is set if it is set in the XXH64 of more than half the text's shingles, including duplicates. ASCII letters
    are lowercased first. A text shorter than `shingle_words` is one shingle; null or blank text has fingerprint zero.
    """
    return with_kernel_columns(
        repartition_if_small(docs),
        partial(_compute_fingerprints, shingle_words),
        "fingerprint bigint",
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Group documents (doc_id, text) into connected components, linking fingerprints within `max_distance` bits.

    Returns every input row, including duplicates, without `text` and with three columns that replace any of
    the same name: `fingerprint`; `group_key`, the group's smallest fingerprint; and `component_id`, its smallest
    doc_id, which is null only if no member has an id. Null and blank texts form one group. Texts are never
    truncated, and empty input produces an empty result.
    """
    fingerprinted = with_fingerprint(
        docs.drop("group_key", "component_id"), shingle_words
    )
    rows = stash(fingerprinted.selectExpr("struct(*) AS row", "fingerprint"))
    fingerprints = checkpoint(
        aggregate_by(rows, ["fingerprint"], first_id="min(row.doc_id)")
    )
    components = checkpoint(
        with_component(
            fingerprints,
            "fingerprint",
            find_spanning_edges(fingerprints, max_distance, shard_rows),
        )
    )
    delete_materialised(fingerprints)
    groups = aggregate_by(
        components,
        ["component"],
        group_key="min(fingerprint)",
        component_id="min(first_id)",
    )
    with_groups = join_group_summary(
        rows, join_group_summary(components, groups, ["component"]), ["fingerprint"]
    )
    return with_groups.select("row.*", "group_key", "component_id")


def _compute_fingerprints(width: int, texts: pa.Array) -> list[np.ndarray]:
    words = TokenizedBatch(pc.ascii_lower(texts.cast(pa.binary()).view(pa.string())))
    n_shingles = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = concat_ranges(words.first[:-1], n_shingles)
    text_indices = np.repeat(np.arange(len(texts)), n_shingles)
    shingles = words.phrases(
        starts, np.minimum(starts + width, words.first[text_indices + 1])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingles)
    )
    # Deriving bit counts from per-text byte histograms takes eight passes over the hashes instead of 64.
    bit_counts = [
        np.bincount(256 * text_indices + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return [np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()]
