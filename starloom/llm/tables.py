"""The corpus tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.tables import read_parquet, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from `data_dir` using its schema in `SCHEMAS`."""
    return read_parquet(spark, table_path(data_dir, table_name), SCHEMAS[table_name])
