"""Interleave sources at target weights using proportionate-fair scheduling (Baruah, Cohen, Plaxton & Varvel 1996).

Block j of a source with normalised weight w is released at slot floor(j / w) and is due before slot
ceil((j + 1) / w). Each slot is assigned to the released block with the earliest deadline. The weights sum to one,
so no deadline is missed, and after any t slots a source has more than w * t - 1 and fewer than w * t + 1 blocks
scheduled. The target weights therefore hold for every segment of the mixture as well as overall.

Weights are handled as exact fractions, so small ones never round to zero. The schedule is computed in parallel
segments until a source is exhausted, then joined to the corpus to assign each block its slot.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.ranks import with_rank
from starloom.plans.joins import broadcast_if_small
from starloom.plans.lineage import stash
from starloom.plans.steps import add_columns, repartition_across_cores

MAX_SOURCES = 1 << 18
MAX_BIGINT = (1 << 63) - 1

# Segment size scales with the number of sources to keep the overhead of computing boundary counts low.
SEGMENT_SLOTS = 1 << 16
SEGMENT_SLOTS_PER_SOURCE = 4

RESULT_COLUMNS = (
    "epoch",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "target_weight",
)

Weights = Mapping[str | None, float]


def count_docs_by_source(docs_df: DataFrame) -> dict[str | None, int]:
    """Return the document count for each source."""
    doc_counts = dict(docs_df.groupBy("source").count().take(MAX_SOURCES + 1))
    if len(doc_counts) > MAX_SOURCES:
        raise ValueError(
            f"More than {MAX_SOURCES} sources cannot each have a weight; group them first."
        )
    return doc_counts


def compute_tempered_weights(
    docs_df: DataFrame, exponent: float = 0.5
) -> dict[str | None, int]:
    """Compute weights that downsample large sources: k times the mean size gets k**exponent times the mean.

    Smaller sources are weighted by their document count, so they are exhausted together without repetition.
    """
    doc_counts = count_docs_by_source(docs_df)
    mean = sum(doc_counts.values()) / max(len(doc_counts), 1)
    return {
        source: min(count, round(mean * (count / mean) ** exponent))
        for source, count in doc_counts.items()
    }


def weights_to_quotas(weights: Sequence[float]) -> list[int]:
    """Return the smallest integers in the exact ratio of the weights. They may exceed 64 bits."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    shares = [weight / total for weight in exact_weights]
    period = math.lcm(*(share.denominator for share in shares))
    return [int(share * period) for share in shares]


def schedule_segment(
    quotas: Sequence[int], counts: Sequence[int], end: int
) -> list[tuple[int, int]]:
    """Return (source, block) for each slot before `end`, resuming from the `counts` of blocks already scheduled.

    Deadline ties are broken by lowest source index.
    """
    period = sum(quotas)
    start = sum(counts)
    ready_heap = []
    slots = []
    releases = defaultdict(list)
    for source, (quota, block) in enumerate(zip(quotas, counts)):
        if quota:
            releases[max(start, block * period // quota)].append((source, block))
    for slot in range(start, end):
        for source, block in releases.pop(slot, ()):
            heapq.heappush(
                ready_heap, (-(-(block + 1) * period // quotas[source]), source, block)
            )
        _, source, block = heapq.heappop(ready_heap)
        slots.append((source, block))
        releases[max(slot + 1, (block + 1) * period // quotas[source])].append(
            (source, block + 1)
        )
    return slots


def build_schedule(
    spark: SparkSession,
    quotas: Sequence[int],
    n_slots: int,
    segment_slots: int | None = None,
) -> DataFrame:
    """Build the first `n_slots` rows (source_no, block, slot) of the schedule for positive `quotas`.

    A first pass computes each segment's minimum backlogs, which determine the per-source block counts at segment
    boundaries. A second pass schedules the segments in parallel from those counts. The result matches a single
    sequential run regardless of `segment_slots`.
    """
    segment_size = segment_slots or max(
        SEGMENT_SLOTS, SEGMENT_SLOTS_PER_SOURCE * len(quotas)
    )

    def compute_backlogs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for end in batch["id"].to_pylist():
                yield pa.record_batch(
                    {
                        "end": [end],
                        "rooms": [
                            _compute_min_backlogs(quotas, end - segment_size, end)
                        ],
                    }
                )

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for counts in (row.as_py() for row in batch["counts"]):
                start = sum(counts)
                end = min(start + segment_size, n_slots)
                sources, blocks = (
                    np.array(schedule_segment(quotas, counts, end), np.int64)
                    .reshape(-1, 2)
                    .T
                )
                yield pa.record_batch(
                    {
                        "source_no": sources,
                        "block": blocks,
                        "slot": np.arange(start, end),
                    }
                )

    segment_backlogs = []
    if n_slots > segment_size:
        backlogs_df = spark.range(segment_size, n_slots, segment_size).mapInArrow(
            compute_backlogs, "end bigint, rooms array<bigint>"
        )
        backlog_table = backlogs_df.toArrow().sort_by("end")
        segment_backlogs = (
            (end.as_py(), row.as_py())
            for end, row in zip(backlog_table["end"], backlog_table["rooms"])
        )
    boundary_counts_df = spark.createDataFrame(
        pa.table({"counts": list(_compute_boundary_counts(quotas, segment_backlogs))})
    )
    return repartition_across_cores(boundary_counts_df).mapInArrow(
        assign_slots, "source_no bigint, block bigint, slot bigint"
    )


def mix_sources(
    docs_df: DataFrame,
    weights: Weights,
    block_docs: int = 1,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Assign documents (doc_id, text, source) to positions in a mixture with the target `weights`.

    Each source is shuffled by `seed`, repeated `epochs` times and split into full blocks of `block_docs` documents.
    The mixture ends at the first slot assigned to an exhausted source. Each input row is returned once per `epoch`,
    with its `block`, the block's `release`, `deadline` and `slot`, its zero-based `position`, and the source's
    `target_weight`; these overwrite columns of the same name. Slot and position are null for unselected documents
    and unweighted sources. A release or deadline that would overflow a bigint is clamped to the maximum value.

    Weights are normalised over the sources with at least one block; null is treated as a regular source. Null ids
    and null, empty or long texts get no special handling, duplicate rows each get their own position, and empty
    input returns an empty result.
    """
    if (
        block_docs < 1
        or epochs < 1
        or not all(0 <= weight < math.inf for weight in weights.values())
    ):
        raise ValueError(
            "Blocks and epochs must be positive, and weights finite and not negative."
        )
    doc_counts = count_docs_by_source(docs_df)
    block_counts = {
        name: count * epochs // block_docs
        for name, count in doc_counts.items()
        if weights.get(name)
    }
    sources = sorted(
        (name for name in block_counts if block_counts[name]),
        key=lambda name: (name is None, name),
    )
    quotas = weights_to_quotas([weights[name] for name in sources])
    period = sum(quotas)
    # Bound the schedule by the earliest deadline of a missing block and by the total number of blocks.
    exhaustion_deadlines = (
        -(-(block_counts[name] + 1) * period // quota)
        for name, quota in zip(sources, quotas)
    )
    n_slots = min(min(exhaustion_deadlines, default=0), sum(block_counts.values()))

    source_rows = [
        (name, source_no, doc_counts[name], quotas[source_no] / period)
        for source_no, name in enumerate(sources)
    ]
    source_schema = dict(
        source=pa.string(),
        source_no=pa.int64(),
        n_docs=pa.int64(),
        target_weight=pa.float64(),
    )
    source_table = pa.Table.from_struct_array(
        pa.array(source_rows, pa.struct(source_schema))
    )
    sources_df = broadcast_if_small(
        docs_df.sparkSession.createDataFrame(source_table), len(source_rows)
    )
    schedule_df = stash(build_schedule(docs_df.sparkSession, quotas, n_slots))
    missing_blocks_df = schedule_df.join(sources_df, "source_no").filter(
        f"block >= n_docs * {epochs} DIV {block_docs}"
    )
    end_slot = missing_blocks_df.selectExpr(f"coalesce(min(slot), {n_slots})").first()[
        0
    ]
    slots_df = broadcast_if_small(schedule_df.filter(f"slot < {end_slot}"), end_slot)
    # Keep columns top-level rather than in a struct so Spark can prune unused ones before the shuffle.
    input_df = docs_df.drop(*RESULT_COLUMNS)
    passthrough_cols = [f"c{i}" for i in range(len(input_df.columns))]
    keyed_df = input_df.selectExpr(
        "*", "struct(source)", f"xxhash64({seed}, doc_id, text)"
    ).toDF(*passthrough_cols, "key", "draw")
    ranked_df = with_rank(keyed_df, "key", "draw", max(doc_counts.values(), default=0))
    blocks_df = add_columns(
        ranked_df.join(
            sources_df, ranked_df["key.source"].eqNullSafe(sources_df["source"]), "left"
        ).selectExpr("*", f"explode(sequence(0, {epochs - 1})) AS epoch"),
        place="epoch * n_docs + rank",
        block=f"place DIV {block_docs}",
    )
    mixture_df = add_columns(
        blocks_df.join(slots_df, ["source_no", "block"], "left").withColumn(
            "bounds", _scheduling_window(quotas)
        ),
        release="bounds.release",
        deadline="bounds.deadline",
        position=f"slot * {block_docs} + place % {block_docs}",
    )
    return mixture_df.select(*passthrough_cols, *RESULT_COLUMNS).toDF(
        *input_df.columns, *RESULT_COLUMNS
    )


def _compute_min_backlogs(quotas: Sequence[int], start: int, end: int) -> np.ndarray:
    """For each source, return the minimum backlog in the segment since that source's latest release.

    The backlog is the number of released blocks still pending after a slot. It depends only on the release times,
    since every slot consumes one block.
    """
    period = sum(quotas)
    release_counts = np.zeros(end - start, np.int64)
    last_release_offsets = []
    for quota in quotas:
        blocks = range(-(-start * quota // period), -(-end * quota // period))
        offsets = [block * period // quota - start for block in blocks]
        release_counts[offsets] += 1
        last_release_offsets.append(offsets[-1] if offsets else 0)
    backlog = (
        sum(-(-start * quota // period) for quota in quotas)
        - start
        + np.cumsum(release_counts - 1)
    )
    return np.minimum.accumulate(backlog[::-1])[::-1][last_release_offsets]


def _compute_boundary_counts(
    quotas: Sequence[int], segment_backlogs: Iterable[tuple[int, Sequence[int]]]
) -> Iterator[np.ndarray]:
    """Yield the per-source counts of scheduled blocks at slot 0 and after each segment.

    `segment_backlogs` pairs each segment's end slot with its result from `_compute_min_backlogs`.

    At a boundary, each source has at most one block that is released but not yet due. These blocks have the lowest
    priority, so they are scheduled only when their number exceeds the minimum backlog, earliest deadline first.
    """
    period, counts = sum(quotas), [0] * len(quotas)
    yield np.array(counts, np.int64)
    for end, min_backlogs in segment_backlogs:
        pending_heap = []
        for min_backlog, source in sorted(zip(min_backlogs, range(len(quotas)))):
            block, remainder = divmod(end * quotas[source], period)
            counts[source] = max(counts[source], block)
            if remainder and counts[source] == block:
                heapq.heappush(
                    pending_heap, (-(-(block + 1) * period // quotas[source]), source)
                )
                if len(pending_heap) > min_backlog:
                    counts[heapq.heappop(pending_heap)[1]] += 1
        yield np.array(counts, np.int64)


def _scheduling_window(quotas: Sequence[int]) -> Column:
    """Return a (release, deadline) struct column computed from source_no and block.

    Uses Python integers in a UDF because the intermediate products can overflow SQL numeric types.
    """
    period = sum(quotas)
    quota_by_source = np.array(quotas or [1], object)

    @F.arrow_udf("release bigint, deadline bigint")
    def compute_bounds(sources: pa.Array, blocks: pa.Array) -> pa.Array:
        quota = quota_by_source[sources.fill_null(0).to_numpy()]
        block = blocks.fill_null(0).to_numpy().astype(object)
        is_unweighted = sources.is_null().to_numpy(zero_copy_only=False)
        exact_bounds = block * period // quota, -(-(block + 1) * period // quota)
        columns = [
            pa.array(np.minimum(slots, MAX_BIGINT).astype(np.int64), mask=is_unweighted)
            for slots in exact_bounds
        ]
        return pa.StructArray.from_arrays(columns, ["release", "deadline"])

    return compute_bounds("source_no", "block")
