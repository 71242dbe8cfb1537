"""Range joins against disjoint cell ranges, and computation of the range boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.healpix import LAST_LAYOUT_CELL
from starloom.functions.numbers import double
from starloom.plans.joins import broadcast_if_small
from starloom.plans.session import get_parallelism
from starloom.plans.steps import add_columns, aggregate_by

BUCKET_BITS = 10
N_BUCKETS = (LAST_LAYOUT_CELL + 1) >> BUCKET_BITS

# The rank error of a boundary is at most the row count divided by this value.
QUANTILE_ACCURACY = 20_000


def range_join(
    cells: DataFrame, ranges: DataFrame, how: str = "inner", n_ranges: int | None = None
) -> DataFrame:
    """Join each row to the range [first_hid, last_hid] that contains its hid.

    A range condition alone forces a nested loop join. Exploding each range into the buckets it
    spans allows an equi-join, and adds at most one row per bucket because ranges are disjoint.
    The ranges are counted unless `n_ranges` is given, and are broadcast if small enough.
    """
    first_bucket = f"least(greatest(first_hid, 0), {LAST_LAYOUT_CELL}) >> {BUCKET_BITS}"
    last_bucket = f"least(greatest(last_hid, 0), {LAST_LAYOUT_CELL}) >> {BUCKET_BITS}"
    bucketed_ranges = add_columns(
        ranges, bucket=f"explode(sequence({first_bucket}, {last_bucket}))"
    )
    max_rows = N_BUCKETS + (ranges.count() if n_ranges is None else n_ranges)
    join_condition = F.expr(
        f"hid >> {BUCKET_BITS} = bucket AND hid >= first_hid AND hid <= last_hid"
    )
    return cells.join(
        broadcast_if_small(bucketed_ranges, max_rows), join_condition, how
    ).drop("bucket")


def compute_range_boundaries(cells: DataFrame, n_ranges: int) -> DataFrame:
    """Return approximate quantiles (cut_no, hid) that split the rows into `n_ranges` ranges of similar size."""
    fractions = ", ".join(double(i / n_ranges) for i in range(1, n_ranges + 1))
    accuracy = max(QUANTILE_ACCURACY, 4 * n_ranges)
    # The final merge handles one sketch per task, so scale the task count with the cluster rather than the table.
    n_tasks = 4 * get_parallelism(cells.sparkSession)
    quantiles = aggregate_by(
        cells.coalesce(n_tasks),
        [],
        hids=f"percentile_approx(hid, array({fractions}), {accuracy})",
    )
    boundaries = quantiles.selectExpr("posexplode(hids) AS (position, hid)").selectExpr(
        "position + 1 AS cut_no", "hid"
    )
    return boundaries.filter(f"cut_no < {n_ranges}")
