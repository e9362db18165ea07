"""Tests for parsing many small workbooks and large sheets."""

import tracemalloc

import pyarrow as pa

from sunfleet.sources.workbooks import SheetLayout, _parse_workbook_batches
from sunfleet.sources.xlsx import iter_sheet_rows
from tests.builders import make_workbook


def unpack_to_batches(files: dict[str, bytes]) -> list[pa.RecordBatch]:
    batch = pa.record_batch(
        {"file_path": list(files), "file_bytes": list(files.values())}
    )
    return list(_parse_workbook_batches(SheetLayout(), iter([batch])))


def test_small_workbooks_are_combined_into_one_batch_without_losing_rows():
    files = {f"{i}.xlsx": make_workbook([["first"], ["second"]]) for i in range(30)}

    (batch,) = unpack_to_batches(files | {"empty.xlsx": b""})

    rows = [
        (row["file_path"], row["sheet_row"], row["reason"]) for row in batch.to_pylist()
    ]
    assert rows == [
        *((path, row_no, None) for path in files for row_no in (16, 17)),
        ("empty.xlsx", None, "empty"),
    ]


def test_large_sheet_is_fully_read_in_bounded_memory():
    n_rows = 40_000
    content = make_workbook([[f"row {i}"] for i in range(n_rows)], inline=True)

    tracemalloc.start()
    try:
        n_matching = sum(
            cells == {25: f"row {row_no - 16}"}
            for row_no, cells in iter_sheet_rows(content, 9)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert n_matching == n_rows
    assert peak_bytes < 2**20


def test_truncated_large_sheet_is_rejected_without_partial_rows():
    # Simulate corruption by truncating the sheet.
    content = make_workbook([[i] for i in range(5000)], cut_sheet=True)

    (batch,) = unpack_to_batches({"cut.xlsx": content})

    assert batch["reason"].to_pylist() == ["not_workbook"]
