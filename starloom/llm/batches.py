"""Apply Arrow kernels to a DataFrame in batches of a few megabytes."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starloom.plans.session import get_parallelism
from starloom.plans.steps import Sql, repartition_across_cores

SLICE_BYTES = 2 << 20

# Tables below this range are not worth a shuffle; tables above it have enough row groups to be read in parallel.
REPARTITION_BYTES_RANGE = range(1 << 20, 64 << 20)

Kernel = Callable[..., Sequence[pa.Array | np.ndarray]]


def with_kernel_columns(
    df: DataFrame,
    kernel: Kernel,
    fields_ddl: str,
    inputs: Sequence[Sql] = ("binary(text)",),
    drop: Sequence[str] = ("text",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the `fields_ddl` columns by applying `kernel` to `inputs`. Batches are sliced by the first input's size.

    Columns in `drop` are removed and those named like a new field are replaced. All others pass through.
    """
    added_schema = StructType.fromDDL(fields_ddl)
    passthrough_df = df.drop(*drop, *added_schema.names)
    positional_df = df.selectExpr(*inputs, "*").toDF(
        *(f"c{i}" for i in range(len(inputs) + len(df.columns)))
    )
    passthrough_aliases = [
        f"c{i}"
        for i, name in enumerate(df.columns, len(inputs))
        if name in passthrough_df.columns
    ]
    input_df = positional_df.select(
        *positional_df.columns[: len(inputs)], *passthrough_aliases
    )
    output_schema = StructType(
        input_df.schema.fields[len(inputs) :] + added_schema.fields
    )

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "c0", slice_bytes):
            columns = batch.columns
            yield pa.record_batch(
                [*columns[len(inputs) :], *kernel(*columns[: len(inputs)])],
                names=output_schema.names,
            )

    return input_df.mapInArrow(apply_kernel, output_schema).toDF(
        *passthrough_df.columns, *added_schema.names
    )


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries, limiting the strings or numeric lists in `column` to about `max_bytes` per slice."""
    for batch in batches:
        values = batch[column]
        if pa.types.is_list(values.type):
            row_bytes = pc.list_value_length(values).fill_null(0).to_numpy() * np.int64(
                values.type.value_type.byte_width
            )
        else:
            row_bytes = pc.binary_length(values).fill_null(0).to_numpy()
        starts = np.unique(
            (np.cumsum(row_bytes) - row_bytes) // max_bytes, return_index=True
        )[1]
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch[start:end]


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table with few files across all cores, so that it is not processed by a single task."""
    n_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    has_few_files = 0 < len(df.inputFiles()) < get_parallelism(df.sparkSession) / 2
    return (
        repartition_across_cores(df)
        if has_few_files and n_bytes in REPARTITION_BYTES_RANGE
        else df
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array of the values between consecutive offsets into `data`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_to_bytes(
    texts: pa.Array, suffix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Append `suffix` to each text, and return the concatenated bytes and their offsets. Nulls are treated as empty."""
    suffix_scalar = pa.scalar(suffix, pa.large_binary())
    separator = pa.scalar(b"", pa.large_binary())
    joined = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(b""), suffix_scalar, separator
    )
    offsets = np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1)
    return np.frombuffer(joined.buffers()[2], np.uint8, offsets[-1]), offsets
