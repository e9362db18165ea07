"""Helpers for running NumPy and Arrow code on size-bounded batches of a DataFrame."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sunfleet.session import ship_package

# Treat null text as empty and replace invalid UTF-8 bytes with the Unicode replacement character.
TEXT_EXPR = "make_valid_utf8(coalesce(text, ''))"

# Text processing uses tens of bytes of memory per character. A text that exceeds this limit gets its own slice.
SLICE_BYTES = 2**20
_SLICE_ROWS = 1024
_VALUES_PER_BLOCK = 4096
_MIN_BLOCKS = 16


def arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices, bounded by total text size and row count."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        max_stop = int(
            np.searchsorted(
                end_offsets,
                (end_offsets[start - 1] if start else 0) + slice_bytes,
                side="right",
            )
        )
        stop = min(max(max_stop, start + 1), start + _SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def apply_text_udf(
    df: DataFrame, func: Callable[..., dict], schema_ddl: str, *extra_exprs: str
) -> Column:
    """Apply `func` to slices of `text` and `extra_exprs` in an Arrow UDF, returning a `schema_ddl` struct column."""
    ship_package(df.sparkSession)
    schema = arrow_schema(schema_ddl)

    def compute_slices(texts: pa.Array, *extra_cols: pa.Array) -> pa.Array:
        results = [
            func(*(col[row_slice] for col in (texts, *extra_cols)))
            for row_slice in iter_text_slices(texts)
        ]
        return pa.concat_arrays(
            [pa.record_batch(result, schema).to_struct_array() for result in results]
        )

    return arrow_udf(compute_slices, StructType.fromDDL(schema_ddl))(
        expr(TEXT_EXPR), *map(expr, extra_exprs)
    )


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each slice of `df`, producing any number of rows that match `schema_ddl`.

    The input must have a non-null `text` column.
    """
    ship_package(df.sparkSession)
    schema = arrow_schema(schema_ddl)

    def compute_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], slice_bytes):
                yield pa.record_batch(func(batch[row_slice]), schema)

    return df.mapInArrow(compute_slices, schema_ddl)


def aggregate_array(
    df: DataFrame, accumulate: Callable[[pa.RecordBatch, np.ndarray], None], *shape: int
) -> np.ndarray:
    """Aggregate `df` into a fixed-shape array, calling `accumulate` to add each batch in place.

    Each task computes one partial sum. The partial sums are merged block by block on the executors, so the driver
    collects a single array regardless of the number of tasks.
    """
    ship_package(df.sparkSession)
    size = int(np.prod(shape))
    n_blocks = min(size, max(_MIN_BLOCKS, size // _VALUES_PER_BLOCK))

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape)
        for batch in batches:
            accumulate(batch, partial_sum)
        if partial_sum.any():
            blocks = [
                block.tobytes()
                for block in np.array_split(partial_sum.ravel(), n_blocks)
            ]
            yield pa.record_batch({"block": np.arange(n_blocks), "sums": blocks})

    def sum_block(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(sums.as_buffer())
            for batch in batches
            for sums in batch["sums"]
        )
        yield pa.record_batch({"block": [key[0].as_py()], "sums": [total.tobytes()]})

    schema_ddl = "block bigint, sums binary"
    blocks = sorted(
        df.mapInArrow(sum_partition, schema_ddl)
        .groupBy("block")
        .applyInArrow(sum_block, schema_ddl)
        .collect()
    )
    return np.concatenate(
        [np.frombuffer(block.sums) for block in blocks] or [np.zeros(size)]
    ).reshape(shape)


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive range, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    end_offsets = np.cumsum(lengths)
    return np.repeat(starts - end_offsets + lengths, lengths) + np.arange(
        end_offsets[-1] if len(end_offsets) else 0
    )


def to_list_array(
    values: pa.Array | np.ndarray, lengths: Iterable[int] | np.ndarray
) -> pa.ListArray:
    """Split a flat array into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def list_array_to_matrix(
    list_array: pa.Array | pa.ChunkedArray, n_cols: int
) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), n_cols)


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer and zero-based offsets of a string or binary array."""
    _, offsets, data = values.buffers()
    offset_dtype = (
        np.int64 if values.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offsets, offset_dtype)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ], offsets - np.int64(offsets[0])


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from a data buffer and offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_matrix(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each matrix row to bytes, for numeric types that Spark does not support."""
    return to_binary_array(
        matrix.tobytes(), np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    )


def unpack_matrix(packed_rows: pa.ChunkedArray, dtype: type, n_cols: int) -> np.ndarray:
    return (
        get_binary_buffers(packed_rows.combine_chunks())[0]
        .view(dtype)
        .reshape(len(packed_rows), n_cols)
    )
