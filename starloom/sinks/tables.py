"""Writers for Parquet result tables."""

from pyspark.sql import DataFrame

from starloom.sinks.folders import new_edition
from starloom.sources.tables import read_parquet


def overwrite_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at `path` with `df`, and return a DataFrame that reads the written table."""
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=partition_by
    )
    return read_parquet(df.sparkSession, path, df.schema).select(*df.columns)


def publish_table(df: DataFrame, folder: str) -> None:
    """Publish `df` as a new table version. Readers, including `df` itself, see the old version until the commit."""
    with new_edition(df.sparkSession, folder) as edition:
        df.write.parquet(edition, mode="append")
