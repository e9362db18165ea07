"""Pack hourly totals into one binary value per key and day.

Spark shuffles, sorts and joins a packed day as a single value, regardless of how many hours and measures it holds.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sunfleet.session import ship_package

HOURS_PER_DAY = 24

_MERGE_UFUNCS = {"n_rows": np.add, "sums": np.add, "is_known": np.logical_or}


def _hour_dtype(n_values: int) -> np.dtype:
    """Return the dtype of an hourly record: `hour`, `n_rows`, and per-value `sums` and non-null flags (`is_known`)."""
    return np.dtype(
        [
            ("sums", "<f8", (n_values,)),
            ("n_rows", "<i8"),
            ("is_known", "?", (n_values,)),
            ("hour", "u1"),
        ]
    )


def unpack_days(packed_days: pa.Array, n_values: int) -> tuple[np.ndarray, np.ndarray]:
    """Flatten packed days into parallel arrays of day indices and hourly records. Null days yield no records."""
    packed_days = packed_days.cast(pa.large_binary()).fill_null(b"")
    dtype = _hour_dtype(n_values)
    _, offsets, data = packed_days.buffers()
    offsets = np.frombuffer(offsets, np.int64)[packed_days.offset :][
        : len(packed_days) + 1
    ]
    records = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return (
        np.repeat(np.arange(len(packed_days)), np.diff(offsets) // dtype.itemsize),
        records,
    )


def factorize_keys(keys: pa.RecordBatch) -> np.ndarray:
    """Encode each row's key as an integer code, assigned in order of first appearance."""
    codes = np.zeros(len(keys), np.int64)
    for column in keys.columns:
        combined = (
            codes * len(keys) + column.dictionary_encode("encode").indices.to_numpy()
        )
        codes = np.int64(pa.array(combined).dictionary_encode().indices)
    return codes


def add_hours(timestamps: pa.Array, n_hours: np.ndarray) -> pa.Array:
    return pc.add(timestamps, pa.array(n_hours.astype("m8[h]").astype("m8[us]")))


def with_day_and_hour(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Add the `hour` of each `ts`, and `day_start`, which is `ts` minus that many whole hours."""
    hour = pc.hour(rows["ts"])
    return rows.append_column("hour", hour).append_column(
        "day_start", add_hours(rows["ts"], -hour.to_numpy())
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into batches of about `batch_size` rows, splitting only at key boundaries."""
    pending = []
    for chunk in (
        batch.slice(offset, batch_size)
        for batch in batches
        for offset in range(0, len(batch), batch_size)
    ):
        combined = pa.concat_batches([*pending, chunk])
        key_codes = factorize_keys(combined.select(keys))
        last_key_start = int(np.searchsorted(key_codes, key_codes[-1]))
        pending = [combined.slice(last_key_start)]
        if last_key_start:
            yield combined.slice(0, last_key_start)
    yield from pending


def _build_packed_batch(
    keys: pa.RecordBatch, row_indices: np.ndarray, records: np.ndarray
) -> pa.RecordBatch:
    """Aggregate records by key and hour, and pack them into one row per key in order of first appearance.

    `row_indices` maps each record to its row in `keys`.
    """
    day_codes = factorize_keys(keys)
    hour_codes = day_codes[row_indices] * HOURS_PER_DAY + records["hour"]
    order = np.argsort(hour_codes, kind="stable")
    group_starts = np.flatnonzero(np.diff(hour_codes[order], prepend=-1))
    totals = records.take(order[group_starts])
    with np.errstate(invalid="ignore", over="ignore"):
        for name, ufunc in _MERGE_UFUNCS.items():
            totals[name] = ufunc.reduceat(records[name][order], group_starts)
    distinct_keys = keys.take(np.unique(day_codes, return_index=True)[1])
    offsets = totals.itemsize * np.searchsorted(
        hour_codes[order[group_starts]],
        HOURS_PER_DAY * np.arange(len(distinct_keys) + 1),
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(totals.view(np.uint8))]
    packed_days = pa.Array.from_buffers(pa.large_binary(), len(distinct_keys), buffers)
    return distinct_keys.append_column("hours", packed_days.cast(pa.binary()))


def _pack_rows(
    keys: Sequence[str], n_values: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in map(with_day_and_hour, filter(len, batches)):
        records = np.empty(len(batch), _hour_dtype(n_values))
        records["hour"], records["n_rows"] = batch["hour"].to_numpy(), 1
        for index in range(n_values):
            values = batch[f"value_{index}"]
            records["sums"][:, index] = values.fill_null(0).to_numpy()
            records["is_known"][:, index] = values.is_valid().to_numpy(
                zero_copy_only=False
            )
        yield _build_packed_batch(batch.select(keys), np.arange(len(batch)), records)


def _merge_partial_days(
    n_values: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge sorted partial aggregates. Each batch's last day is buffered because it may continue in the next batch."""
    pending = []
    for batch in filter(len, batches):
        (partials,) = (
            pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()
        )
        merged = _build_packed_batch(
            partials.drop_columns("hours"), *unpack_days(partials["hours"], n_values)
        )
        pending = [merged.slice(len(merged) - 1)]
        yield merged.slice(0, len(merged) - 1)
    yield from pending


def totals_by_day(
    rows: DataFrame, keys: Sequence[str], value_exprs: Sequence[str], output_col: str
) -> DataFrame:
    """Return one row per key and `day_start`, with the hourly totals of `value_exprs` packed into `output_col`.

    `day_start` preserves the sub-hour offset, so no day has more than 24 entries. Rows are aggregated both before and
    after the shuffle, so a heavily duplicated hour does not overload one task. Rows with a null `ts` are dropped.
    """
    ship_package(rows.sparkSession)
    values_df = rows.where("ts IS NOT NULL").selectExpr(
        *keys,
        "ts",
        *(f"double({expr}) AS value_{index}" for index, expr in enumerate(value_exprs)),
    )
    schema = values_df.selectExpr(
        *keys, "ts AS day_start", "X'' AS hours"
    ).schema.toNullable()
    keys = [*keys, "day_start"]
    return (
        values_df.mapInArrow(partial(_pack_rows, keys, len(value_exprs)), schema)
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(partial(_merge_partial_days, len(value_exprs)), schema)
        .withColumnRenamed("hours", output_col)
    )
