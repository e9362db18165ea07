"""Parse one sheet of an XLSX workbook into text cells, since Spark has no reader for the format."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from functools import lru_cache
from typing import IO
from xml.etree import ElementTree

_ESCAPED_CHARACTER_PATTERN = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_BYTES_PER_READ = 2**14
_MAX_COLUMNS = 2**14


class MissingSheetError(ValueError):
    """Raised when the requested sheet number exceeds the workbook's sheet count."""


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both relationship ID and the last segment of the type URI."""
    directory, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(directory, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(directory, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _parse_string_item(item: ElementTree.Element, namespace: str) -> str:
    """Decode a shared or inline string, stored as either plain text or rich text runs."""
    text = "".join(
        run.findtext(f"{namespace}t", "")
        for run in (item, *item.findall(f"{namespace}r"))
    )
    return (
        _ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


@lru_cache(_MAX_COLUMNS)
def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_row_cells(
    row: ElementTree.Element, shared_strings: list[str], namespace: str
) -> dict[int, str]:
    values, column, value_tag = {}, 0, f"{namespace}v"
    for cell in row.findall(f"{namespace}c"):
        address, cell_type = cell.get("r"), cell.get("t")
        column = (
            _parse_column_number(address.rstrip("0123456789"))
            if address
            else column + 1
        )
        if cell_type == "inlineStr":
            values[column] = "".join(
                _parse_string_item(item, namespace)
                for item in cell.findall(f"{namespace}is")
            )
        elif value := cell.findtext(value_tag):
            values[column] = (
                shared_strings[int(value)]
                if cell_type == "s"
                else str(value == "1") if cell_type == "b" else value
            )
    return values


def _iter_row_elements(
    sheet: IO[bytes], namespace: str
) -> Iterator[ElementTree.Element]:
    """Yield row elements, removing them from the XML tree as it is built. This avoids a parser event per cell."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)

    def pop_rows(completed: slice) -> Iterator[ElementTree.Element]:
        for sheet_data in (
            element
            for root in document
            for element in root.findall(f"{namespace}sheetData")
        ):
            rows = sheet_data[completed]
            del sheet_data[completed]
            yield from (row for row in rows if row.tag == f"{namespace}row")

    while chunk := sheet.read(_BYTES_PER_READ):
        parser.feed(chunk)
        # The last row may continue in the next chunk.
        yield from pop_rows(slice(-1))
    parser.close()
    yield from pop_rows(slice(None))


def iter_sheet_rows(
    content: bytes, sheet_number: int
) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield ``(row_number, {column_number: text})`` for each row. Sheet, row and column numbers are 1-based."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        main_part = _read_relationships(archive, "")["officeDocument"]
        parts = _read_relationships(archive, main_part)
        workbook = ElementTree.fromstring(archive.read(main_part))
        namespace = workbook.tag.removesuffix("workbook")
        sheets = workbook.findall(f"{namespace}sheets/{namespace}sheet")
        if len(sheets) < sheet_number:
            raise MissingSheetError(f"{len(sheets)} sheets")
        (rel_id,) = (
            value
            for key, value in sheets[sheet_number - 1].items()
            if key.endswith("}id")
        )
        strings_part = parts.get("sharedStrings", "xl/sharedStrings.xml")
        string_items = (
            ElementTree.fromstring(archive.read(strings_part))
            if strings_part in archive.namelist()
            else ()
        )
        shared_strings = [_parse_string_item(item, namespace) for item in string_items]

        row_number = 0
        for row in _iter_row_elements(archive.open(parts[rel_id]), namespace):
            row_number = int(row.get("r", row_number + 1))
            yield row_number, _parse_row_cells(row, shared_strings, namespace)
