"""Queries that apply the corpus operators to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import pieces
from starloom.llm.embeddings import group_near_duplicate_vectors
from starloom.llm.mixing import mix_sources, compute_tempered_weights
from starloom.llm.quality import evaluate_quality
from starloom.llm.sharding import write_shards
from starloom.llm.simhash import group_near_duplicates
from starloom.llm.substrings import remove_duplicate_spans
from starloom.llm.tables import read_corpus
from starloom.llm.url_words import count_words
from starloom.llm.urls import filter_urls
from starloom.llm.warc import read_warc, with_original, write_warc
from starloom.llm.words import normalise_whitespace
from starloom.plans.lineage import new_scratch_path, stash
from starloom.plans.steps import add_columns

SHARD_BYTES = 8 << 20

URL_RULES = """
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block') AS rules(host, path, verdict)"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest doc_id in its near-duplicate group."""
    groups_df = group_near_duplicates(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.9, its group, and a representative flag."""
    return group_near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mixture that downsamples large sources, or null if it is not selected."""
    docs_df = read_corpus(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return add_columns(
        mix_sources(docs_df, compute_tempered_weights(docs_df)).drop("text"),
        selected="position IS NOT NULL",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC, returning payload sizes, digests and each revisit's original page."""
    archive_dir = new_scratch_path(spark, "archives")
    write_warc(read_corpus(spark, data_dir, "pages"), archive_dir)
    warc_df = add_columns(
        read_warc(spark, archive_dir),
        n_bytes="bigint(length(payload))",
        digest="sha2(payload, 256)",
    )
    records_df = stash(
        warc_df.select(
            "page_id",
            "record_type",
            "record_id",
            "refers_to_id",
            "status",
            "n_bytes",
            "digest",
        )
    )
    return with_original(records_df, "page_id", "n_bytes", "digest").selectExpr(
        "page_id",
        "if(record_type = 'revisit', original.n_bytes, n_bytes) AS payload_bytes",
        "if(record_type = 'revisit', original.digest, digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
        "status",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 13+ words found in an earlier document; return word counts and the remaining text's digest."""
    deduplicated_df = remove_duplicate_spans(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest_expr = f"sha2({normalise_whitespace('text')}, 256) AS kept_sha256"
    return deduplicated_df.selectExpr("doc_id", "n_words", "n_removed", digest_expr)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to the original text."""
    return pieces.encode(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule or by its URL's words, segmented using word counts from the pages."""
    pages_df = read_corpus(spark, data_dir, "pages")
    word_counts = count_words(
        pages_df.selectExpr("regexp_replace(html, '<[^<>]*>', ' ') AS text")
    )
    return filter_urls(
        pages_df.select("page_id", "url"), spark.sql(URL_RULES), word_counts
    ).drop("url")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base rule and its language and source's thresholds."""
    evaluated_df = evaluate_quality(
        read_corpus(spark, data_dir, "documents").drop("n_chars")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_signals"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards of at most 8 MiB of text and return each document's shard assignment."""
    sharded_df = write_shards(
        read_corpus(spark, data_dir, "documents"),
        new_scratch_path(spark, "shards"),
        SHARD_BYTES,
    )
    return sharded_df.select(
        "doc_id", "shard", "n_bytes", "depth", "prefix", "oversized"
    )
