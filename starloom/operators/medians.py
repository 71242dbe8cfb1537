"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.functions.numbers import double
from starloom.plans.joins import join_group_summary
from starloom.plans.steps import add_columns, aggregate_by

SKETCH_ACCURACY = 10_000


def with_median_proxy(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    proxy_col: str,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Add a low-cardinality `proxy_col` with exactly the same per-group median as `value_col`.

    Spark's `median` keeps one counter per distinct value in a group. A quantile sketch gives lower and upper
    bounds on each group's median. Clamping to those bounds preserves the median while leaving only about
    6 / `accuracy` of the values distinct. Keys must not be null. `df` is read twice.
    """
    margin = 3 / accuracy
    quantiles = f"array({double(0.5 - margin)}, {double(0.5 + margin)})"
    median_bounds = aggregate_by(
        df, keys, bracket=f"percentile_approx({value_col}, {quantiles}, {accuracy})"
    )
    clamped = f"if({value_col} IS NULL, NULL, greatest(bracket[0], least({value_col}, bracket[1])))"
    return add_columns(
        join_group_summary(df, median_bounds, keys), **{proxy_col: clamped}
    ).drop("bracket")
