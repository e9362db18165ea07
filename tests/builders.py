"""Builders for small synthetic test inputs: tables, workbooks and station files."""

import csv
import io
import math
import random
import zipfile
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sunfleet.columns import MODEL_MEASURES, SOLAR_SOURCE
from sunfleet.sources.prepared_files import SHORT_HEADERS
from sunfleet.sources.station_files import MEASURE_HEADERS
from sunfleet.sources.tables import FILES_SCHEMA, SCHEMAS, replace_nan_with_null
from sunfleet.sources.workbooks import SHEET_COLUMNS

START = datetime(2023, 1, 1)
SHEET_HEADERS = list(SHEET_COLUMNS.values())
STATION_HEADERS = [
    "Data",
    "Hora UTC",
    *(MEASURE_HEADERS[name] for name in ("radiation", "temperature", "humidity")),
]


def hour(number: float) -> datetime:
    return START + timedelta(hours=number)


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table. `schema` is a DDL string or the name of a landing table. Missing fields are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    )


def make_df(spark, schema: str, rows: list[dict]):
    return replace_nan_with_null(
        spark.createDataFrame(
            make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
        )
    )


def make_df_from_tuples(spark, schema: str, rows: list[tuple]):
    column_names = StructType.fromDDL(schema).names
    return make_df(
        spark, schema, [dict(zip(column_names, row, strict=True)) for row in rows]
    )


def write_table(path: Path, schema: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def make_file_rows(contents: dict[str, bytes]) -> list[dict]:
    return [
        {"file_path": path, "modified_at": START, "file_bytes": content}
        for path, content in contents.items()
    ]


def make_files_df(spark, contents: dict[str, bytes]):
    return make_df(spark, FILES_SCHEMA, make_file_rows(contents)).drop("modified_at")


def write_files(directory: Path, contents: dict[str, bytes]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for path, content in contents.items():
        (directory / path).parent.mkdir(parents=True, exist_ok=True)
        (directory / path).write_bytes(content)
    return str(directory)


def numbered(rows: list[dict], column: str = "row_id") -> list[dict]:
    return [{**row, column: index} for index, row in enumerate(rows)]


def make_plant_hours(
    plant_id: str, n_rows: int, step_hours: int = 5, peak: float = 3.0
) -> list[dict]:
    """Generate a noisy time series for one plant, with some null weather values.

    Generation is proportional to radiation and is reduced at high temperatures and in February.
    """
    rng, rows = random.Random(plant_id), []
    for index in range(n_rows):
        ts = hour(index * step_hours)
        radiation = round(
            max(0.0, math.sin((ts.hour - 8) / 12 * math.pi)) * rng.uniform(1000, 3000)
        )
        temperature = round(rng.gauss(25, 5), 1)
        humidity = float(rng.randint(40, 90))
        generation = (
            peak
            * radiation
            / 3000
            * (1.25 - temperature / 100)
            * (0.7 if ts.month == 2 else 1)
        )
        rows.append(
            {
                "plant_id": plant_id,
                "ts": ts,
                "generation": round(generation * rng.uniform(0.95, 1.05), 3),
                "radiation": float(radiation),
                "temperature": None if rng.random() < 0.03 else temperature,
                "humidity": None if rng.random() < 0.03 else humidity,
            }
        )
    return rows


def make_prepared_file(rows: list[dict], titles: dict[str, str] | None = None) -> bytes:
    """Build a CSV file. `titles` maps fields to headers and defaults to the short generation and weather headers."""
    titles = titles or {name: SHORT_HEADERS[name] for name in MODEL_MEASURES}
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [["", *titles.values()], *([row["ts"], *map(row.get, titles)] for row in rows)]
    )
    return buffer.getvalue().encode()


def write_raw_inputs(directory: Path, rows: list[dict]) -> tuple[str, str]:
    """Write a generation workbook and one weather station file from the rows, and return their directories."""
    workbook = make_workbook(
        [sheet_row(row["plant_id"], row["ts"], row["generation"]) for row in rows]
    )
    lines = {
        row["ts"]: make_reading_line(
            row["ts"], row["radiation"], row["temperature"], row["humidity"]
        )
        for row in rows
    }
    stations_dir = write_files(
        directory / "stations", {"2023/s.csv": make_station_file("S", lines.values())}
    )
    return write_files(directory / "books", {"a.xlsx": workbook}), stations_dir


def _make_cell_xml(cell_ref: str, value, shared_strings: list[str] | None) -> str:
    if not isinstance(value, str):
        return f'<c r="{cell_ref}"><v>{value}</v></c>'
    if shared_strings is None:
        runs = "".join(
            f"<r><t>{escape(part)}</t></r>" for part in (value[:2], value[2:])
        )
        return f'<c r="{cell_ref}" t="inlineStr"><is>{runs}</is></c>'
    shared_strings.append(value)
    return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'


def make_workbook(
    rows: list[list],
    titles=SHEET_HEADERS,
    n_sheets=9,
    header_row=15,
    inline=False,
    cut_sheet=False,
) -> bytes:
    """Build an XLSX workbook whose table starts at column Y of the ninth sheet, which is stored as ``sheet1.xml``."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    columns = ["Y", "Z", *(f"A{letter}" for letter in "ABCDEFGHIJ")]
    shared_strings = None if inline else []
    rows_xml = "".join(
        f'<row r="{number}">'
        + "".join(
            _make_cell_xml(f"{column}{number}", value, shared_strings)
            for column, value in zip(columns, row)
            if value is not None
        )
        + "</row>"
        for number, row in [
            (2, ["Notes"]),
            *enumerate([titles, *rows], start=header_row),
        ]
    )

    def make_relationships_xml(*relationships: tuple[str, str, str]) -> str:
        elements = (
            f'<Relationship Id="{rel_id}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in relationships
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    sheet_paths = {
        number: f"worksheets/sheet{(number - 9) % n_sheets + 1}.xml"
        for number in range(1, n_sheets + 1)
    }
    sheets_xml = "".join(
        f'<sheet name="S{number}" sheetId="{number}" r:id="r{number}"/>'
        for number in sheet_paths
    )
    parts = {
        "_rels/.rels": make_relationships_xml(
            ("main", "officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": make_relationships_xml(
            *(
                (f"r{number}", "worksheet", target)
                for number, target in sheet_paths.items()
            ),
            *(
                []
                if inline
                else [("strings", "sharedStrings", "/xl/sharedStrings.xml")]
            ),
        ),
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{''.join(f'<si><t>{escape(s)}</t></si>' for s in shared_strings or [])}</sst>",
    }
    for number, target in sheet_paths.items():
        worksheet_xml = f"<worksheet {main_xmlns}><sheetData>{rows_xml if number == 9 else ''}</sheetData></worksheet>"
        parts[f"xl/{target}"] = worksheet_xml[:-20] if cut_sheet else worksheet_xml
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def sheet_row(
    plant_id, ts: datetime, generation=1.5, lat=-10, lon=-40, source=SOLAR_SOURCE
) -> list:
    return [plant_id, source, f"{ts:%d/%m/%Y}", ts.hour, generation, lat, lon]


def make_station_file(
    station_id,
    lines,
    lat="-10,0",
    lon="-40,0",
    titles=STATION_HEADERS,
    end=";\r\n",
    encoding="utf-8",
):
    metadata_lines = [
        "REGIÃO:;R",
        "UF:;Z",
        "ESTAÇÃO:;X",
        f"CÓDIGO:;{station_id}",
        f"LATITUDE:;{lat}",
        f"LONGITUDE:;{lon}",
    ]
    text = "".join(
        line + end
        for line in [
            *metadata_lines,
            "ALTITUDE:;1",
            "FUNDAÇÃO:;2000",
            ";".join(titles),
            *lines,
        ]
    )
    return text.encode(encoding)


def make_reading_line(ts: datetime, *values) -> str:
    return ";".join(
        [
            f"{ts:%Y/%m/%d}",
            f"{ts:%H%M} UTC",
            *(str(value).replace(".", ",") for value in values),
        ]
    )
