"""Small synthetic corpora and reference implementations for verifying operator results."""

import random
import re

import duckdb
import xxhash

from starloom.llm.tables import SCHEMAS
from starloom.sources.tables import table_path

# Synthetic tokenisation edge cases: null, empty and blank text, control characters and non-ASCII whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two\x0bwords",
    "İ ẞ é\u00a0x \u2003 😀\x00y\x1c z\x85",
]
EDGE_CASE_TEXTS += ["\n a\n a\n\n a \r\n a"]

# Names that collide with the operators' internal columns (one differs only by case), plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "Count",
    "hash",
    "rank",
    "bucket",
    "node",
    "spans",
    "variant",
    "c0",
    "odd. name",
)


def generate_text(seed, n_words, n_distinct=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(n_distinct)}" for _ in range(n_words))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark, rows):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    full_rows = [
        (*(row + ("en", "web"))[:4], row[1] and len(row[1]) or 0) for row in rows
    ]
    return spark.createDataFrame(full_rows, SCHEMAS["documents"]).coalesce(3)


def with_extra_columns(df, *names):
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *names))
    )


def assert_extra_columns_preserved(rows):
    assert rows and all(
        row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS
    )


def run_duckdb_query(data_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def simhash(text):
    tokens = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def deduplicate_word_windows(rows, window_size=13):
    """Return the words of each (doc_id, text) after removing windows that also occur under a smaller doc_id."""

    def get_windows(tokens):
        return [
            tuple(tokens[i : i + window_size])
            for i in range(len(tokens) - window_size + 1)
        ]

    min_doc_ids, results = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids.update(dict.fromkeys(get_windows(split_words(text)), doc_id))
    for doc_id, text in rows:
        tokens = split_words(text)
        duplicate_starts = [
            i
            for i, window in enumerate(get_windows(tokens))
            if doc_id is not None and min_doc_ids[window] < doc_id
        ]
        duplicate_positions = {
            i + offset for i in duplicate_starts for offset in range(window_size)
        }
        results.append(
            [word for i, word in enumerate(tokens) if i not in duplicate_positions]
        )
    return results
