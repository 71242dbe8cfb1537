"""Helpers for building DataFrames from named SQL expressions.

This package uses long formulas. As SQL strings they stay close to mathematical notation and reach
the JVM in one call, whereas the equivalent tree of `Column` objects takes hundreds.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.plans.session import get_parallelism

Sql = str
"""A Spark SQL expression, in the simplest case a column name."""


def add_columns(frame: DataFrame, **columns: Sql) -> DataFrame:
    """Add new columns, each of which may reference earlier ones.

    Columns whose names start with an underscore are intermediate and are dropped from the result.
    """
    extended = frame.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in columns.items())
    )
    intermediate = [name for name in columns if name.startswith("_")]
    return extended.drop(*intermediate) if intermediate else extended


def replace_columns(frame: DataFrame, **columns: Sql) -> DataFrame:
    """Replace columns in a single projection, so every expression uses the original values."""
    return frame.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def add_columns_with_barrier(frame: DataFrame, **columns: Sql) -> DataFrame:
    """Like `add_columns`, but evaluate expensive columns only once. They may reference intermediates, not each other.

    Predicate pushdown inlines a projection's expressions into the filter, which duplicates work and
    can exceed code generation limits. Catalyst never does this through a generator, so one serves as a barrier.
    """
    intermediate = {name: sql for name, sql in columns.items() if name.startswith("_")}
    output_exprs = ", ".join(
        f"{sql} AS {name}" for name, sql in columns.items() if name not in intermediate
    )
    if not intermediate:
        return frame.selectExpr("*", f"inline(array(struct({output_exprs})))")
    extended = frame.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in intermediate.items())
    )
    return extended.selectExpr(
        f"* EXCEPT ({', '.join(intermediate)})",
        f"inline(array(struct({output_exprs})))",
    )


def aggregate_by(frame: DataFrame, keys: Sequence[str], **aggregates: Sql) -> DataFrame:
    """Group by `keys` and compute the named aggregates."""
    return frame.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def top_n_per_group(
    frame: DataFrame, keys: Sequence[str], order_by: Sql, limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies this window group limit before the shuffle, so a skewed group is never shuffled in full.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return add_columns(frame, **{rank_col: row_number}).filter(f"{rank_col} <= {limit}")


def first_row_per_group(
    frame: DataFrame, keys: Sequence[str], order_by: Sql
) -> DataFrame:
    """Return the first row of each group according to `order_by`."""
    return top_n_per_group(frame, keys, order_by, 1, "place").drop("place")


def repartition_across_cores(frame: DataFrame) -> DataFrame:
    """Repartition across all cores before a compute-intensive step on a small input.

    By default Spark sizes tasks by input bytes and would run such a step on a single core.
    """
    return frame.repartition(get_parallelism(frame.sparkSession))


def add_column_suffix(
    frame: DataFrame, suffix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Append `suffix` to every column name not in `exclude`, to disambiguate the sides of a self-join."""
    return frame.toDF(
        *(name if name in exclude else name + suffix for name in frame.columns)
    )
