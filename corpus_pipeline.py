"""Pipeline that turns raw documents into token ids for a filtered, deduplicated and source-balanced training corpus.

Each stage consumes the full output of the previous one. All but the last return the columns of `documents` and drop
any others. Null or blank texts, null ids, languages and sources, duplicate rows and empty tables are handled as
documented by each stage's operator. No stage fails on them, and no stage truncates long texts.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import pieces
from starloom.llm.mixing import mix_sources, compute_tempered_weights
from starloom.llm.quality import evaluate_quality
from starloom.llm.simhash import group_near_duplicates
from starloom.llm.substrings import remove_duplicate_spans
from starloom.llm.tables import DOCUMENT_COLUMNS, read_corpus
from starloom.plans.joins import broadcast_if_small
from starloom.plans.lineage import checkpoint, delete_materialised, stash
from starloom.plans.steps import add_columns, first_row_per_group

# Join keys for matching filter results back to their rows, even when ids are null or duplicated.
HASH_COLUMNS = ["id_hash", "row_hash"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and blank ones. Duplicate rows get the same result."""
    hashed_docs = _with_hashes(docs)
    rejected_keys = checkpoint(
        evaluate_quality(hashed_docs)
        .filter("NOT kept")
        .select(*HASH_COLUMNS)
        .distinct()
    )
    return hashed_docs.join(
        broadcast_if_small(rejected_keys), HASH_COLUMNS, "left_anti"
    ).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest doc_id (nulls last) in each SimHash group, collapsing exact duplicates."""
    hashed_docs = _with_hashes(docs)
    members = group_near_duplicates(hashed_docs.select("doc_id", "text", *HASH_COLUMNS))
    row_counts = members.groupBy("group_key", "doc_id", *HASH_COLUMNS).count()
    canonical_keys = checkpoint(
        first_row_per_group(
            row_counts, ["group_key"], "doc_id NULLS LAST, row_hash"
        ).select(*HASH_COLUMNS, "count")
    )
    canonical_docs = hashed_docs.join(broadcast_if_small(canonical_keys), HASH_COLUMNS)
    return (
        canonical_docs.filter("count = 1")
        .union(canonical_docs.filter("count > 1").distinct())
        .select(*DOCUMENT_COLUMNS)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that occur in earlier documents and update n_chars. Drop documents that lose all their words."""
    cleaned = remove_duplicate_spans(docs.select(*DOCUMENT_COLUMNS)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return cleaned.selectExpr(
        "doc_id",
        "text",
        "lang",
        "source",
        "if(n_removed > 0, length(text), n_chars) AS n_chars",
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents with large sources downweighted, in mixture order. Null counts as a separate source."""
    input_docs = docs.select(*DOCUMENT_COLUMNS)
    mixed = mix_sources(input_docs, compute_tempered_weights(input_docs))
    return (
        mixed.filter("position IS NOT NULL")
        .orderBy("position")
        .select(*DOCUMENT_COLUMNS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece token ids. Null text yields null ids."""
    return pieces.encode(docs.select(*DOCUMENT_COLUMNS))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each output as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = stash(stage(spark, docs, sf_dir))
        delete_materialised(previous)
    return docs


def _with_hashes(docs: DataFrame) -> DataFrame:
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in DOCUMENT_COLUMNS)
    return add_columns(
        docs.select(*DOCUMENT_COLUMNS),
        id_hash="xxhash64(doc_id)",
        row_hash=f"xxhash64({hash_inputs})",
    )
