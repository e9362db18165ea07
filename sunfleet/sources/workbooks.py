"""Reader for generation workbooks, which have one row per meter and hour and cover all energy sources."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from sunfleet.columns import SOLAR_SOURCE
from sunfleet.functions import sql_literal
from sunfleet.functions.text import parse_number
from sunfleet.functions.times import parse_sheet_timestamp
from sunfleet.session import ship_package, get_compute_partition_count
from sunfleet.sources.xlsx import MissingSheetError, iter_sheet_rows
from sunfleet.workspace import materialize

# Maps each output column name to its header in the sheet.
SHEET_COLUMNS = {
    "plant_id": "Sigla da Usina",
    "energy_source": "Fonte",
    "day_text": "Dia",
    "hour_text": "Hora",
    "generation_text": "Geração no Centro de Gravidade - MW médios (Gp,j) - MWh",
    "lat_text": "NumCoordNEmpreendimento",
    "lon_text": "NumCoordEEmpreendimento",
}

_ROWS_PER_BATCH = 10_000
_CELLS_ARROW_SCHEMA = pa.schema(
    [("file_path", pa.string()), ("reason", pa.string()), ("sheet_row", pa.int32())]
    + [(name, pa.string()) for name in SHEET_COLUMNS]
)


@dataclass(frozen=True)
class SheetLayout:
    """Location of the hourly table in a workbook. Both numbers are 1-based."""

    sheet_number: int = 9
    header_row: int = 15


def _iter_table_rows(content: bytes, layout: SheetLayout) -> Iterator[tuple]:
    """Yield the rows below the header as tuples matching `_CELLS_ARROW_SCHEMA`, without `file_path`."""
    positions = []
    for row_number, cell_values in iter_sheet_rows(content, layout.sheet_number):
        if row_number == layout.header_row:
            first_column_by_header = {
                header: column
                for column, header in sorted(cell_values.items(), reverse=True)
            }
            has_source = SHEET_COLUMNS["energy_source"] in first_column_by_header
            positions = (
                [
                    first_column_by_header.get(header)
                    for header in SHEET_COLUMNS.values()
                ]
                if has_source
                else []
            )
        elif positions:
            yield None, row_number, *map(cell_values.get, positions)
    if not positions:
        yield _make_error_row("no_source_column")


def _make_error_row(reason: str) -> tuple:
    return reason, None, *(None for _ in SHEET_COLUMNS)


def _to_record_batch(path: str, rows: Sequence[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        [[path] * len(rows), *zip(*rows, strict=True)], schema=_CELLS_ARROW_SCHEMA
    )


def _parse_workbook(
    path: str, content: bytes | None, layout: SheetLayout
) -> list[pa.RecordBatch]:
    """Return a workbook's rows, or a single error row. Rows are buffered until the whole sheet parses successfully."""
    if "/" in path or not path.endswith(".xlsx"):
        reason = "ignored_path"
    elif not content:
        reason = "unreadable" if content is None else "empty"
    else:
        try:
            return [
                _to_record_batch(path, rows)
                for rows in batched(_iter_table_rows(content, layout), _ROWS_PER_BATCH)
            ]
        except MissingSheetError:
            reason = "too_few_sheets"
        except MemoryError:
            raise
        except Exception:
            # Corrupt files can raise many different exceptions from the zip, compression and XML layers.
            reason = "not_workbook"
    return [_to_record_batch(path, [_make_error_row(reason)])]


def _parse_workbook_batches(
    layout: SheetLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse batches of workbooks, combining rows from small files to reduce per-batch overhead."""
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        for path, content in zip(batch["file_path"], batch["file_bytes"], strict=True):
            for parsed_batch in _parse_workbook(path.as_py(), content.as_py(), layout):
                buffer.append(parsed_batch)
                n_buffered_rows += len(parsed_batch)
                if n_buffered_rows >= _ROWS_PER_BATCH:
                    yield from pa.Table.from_batches(
                        buffer
                    ).combine_chunks().to_batches()
                    buffer, n_buffered_rows = [], 0
    yield from pa.Table.from_batches(
        buffer, _CELLS_ARROW_SCHEMA
    ).combine_chunks().to_batches()


def filter_solar_cells(
    cells: DataFrame, energy_source: str = SOLAR_SOURCE
) -> DataFrame:
    """Return rows that match `energy_source` exactly and have a non-null `plant_id`."""
    return cells.where(
        f"energy_source = {sql_literal(energy_source)} AND plant_id IS NOT NULL"
    )


def parse_cells(cells: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select `passthrough_columns`, `plant_id` and parsed `ts`, `generation`, `lat` and `lon` (null if unparsable)."""
    return cells.selectExpr(
        *passthrough_columns,
        "plant_id",
        f"{parse_sheet_timestamp('day_text', 'hour_text')} AS ts",
        *(
            f"{parse_number(f'{name}_text')} AS {name}"
            for name in ("generation", "lat", "lon")
        ),
    )


class Workbooks:
    """Parses workbooks into data rows and rejected files. Only top-level ``.xlsx`` files are read.

    Cells are extracted in Python, once per file; filtering and parsing use Spark expressions. Extraction costs far
    more than shuffling the compressed bytes, so the files are first repartitioned evenly across the cluster.
    """

    def __init__(self, files: DataFrame, layout: SheetLayout = SheetLayout()):
        ship_package(files.sparkSession)
        repartitioned = files.repartition(
            get_compute_partition_count(files.sparkSession)
        )
        self._cells = materialize(
            repartitioned.mapInArrow(
                partial(_parse_workbook_batches, layout),
                from_arrow_schema(_CELLS_ARROW_SCHEMA),
            )
        )

    def cells(self, energy_source: str = SOLAR_SOURCE) -> DataFrame:
        """Return the raw text rows for one energy source, keyed by `file_path` and `sheet_row`."""
        return (
            filter_solar_cells(self._cells, energy_source)
            .where("plant_id != ''")
            .drop("reason")
        )

    def rows(self, energy_source: str = SOLAR_SOURCE) -> DataFrame:
        """Return the rows for one energy source, parsed into typed columns."""
        return parse_cells(self.cells(energy_source), "file_path", "sheet_row")

    def rejected(self) -> DataFrame:
        """Return the `file_path` and `reason` for each rejected file."""
        return self._cells.where("reason IS NOT NULL").selectExpr("file_path", "reason")
