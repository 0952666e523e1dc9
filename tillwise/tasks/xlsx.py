"""Stream cell values row by row from the first sheet of an .xlsx file."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import chain
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions raised by a corrupt archive, malformed XML or a broken relationship.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_EPOCH = datetime(1899, 12, 30)
_DAYS_TO_1904 = 1462
_MAX_COLUMNS = 16_384
_ESCAPE_PATTERN = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")

SheetRow = tuple[int, list[str | None], list[float | None]]


def read_first_sheet(content: bytes) -> tuple[int, list[str], Iterator[SheetRow]]:
    """Return the days to add to date serials, the headers in row 1, and the non-empty data rows.

    Each row is a tuple of (row number, text values, numeric values). Empty and error cells are
    None in both lists.
    """
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    workbook = ElementTree.fromstring(archive.read(workbook_path))
    rels = _read_relationships(archive, workbook_path)
    sheet = workbook.findall("{*}sheets/{*}sheet")[0]
    sheet_path = rels[
        {_strip_namespace(key): value for key, value in sheet.items()}["id"]
    ]
    shared_strings = []
    if "sharedStrings" in rels:
        shared_strings = [
            _extract_text(item)
            for item in _iter_elements(archive, rels["sharedStrings"], "si")
        ]
    uses_1904_dates = any(
        e.get("date1904") in ("1", "true") for e in workbook.findall("{*}workbookPr")
    )

    headers = []
    rows = _rows(archive, sheet_path, shared_strings)
    first_row = next(rows, None)
    if first_row and first_row[0] == 1:
        headers = [
            text or "" if n is None else f"{n:.15g}"
            for text, n in zip(first_row[1], first_row[2])
        ]
    elif first_row:
        rows = chain([first_row], rows)
    return _DAYS_TO_1904 * uses_1904_dates, headers, rows


def _rows(
    archive: zipfile.ZipFile, path: str, shared_strings: list[str]
) -> Iterator[SheetRow]:
    row_no = 0
    for row in _iter_elements(archive, path, "row"):
        row_no = int(row.get("r", row_no + 1))
        namespace, values, column = row.tag.removesuffix("row"), {}, -1
        for cell in row:
            column = _parse_column_index(cell.get("r")) if cell.get("r") else column + 1
            value = _parse_cell_value(cell, namespace, shared_strings)
            if value != "":
                values[column] = value
        if values:
            cells = [values.get(column) for column in range(max(values) + 1)]
            texts = [value if isinstance(value, str) else None for value in cells]
            yield row_no, texts, [
                value if isinstance(value, float) else None for value in cells
            ]


def _parse_cell_value(
    cell: Element, namespace: str, shared_strings: list[str]
) -> str | float | None:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext(f"{namespace}v")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, cell.findall(f"{namespace}is")))
    if not raw_value:
        return ""
    if cell_type == "n":
        return float(raw_value)
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "d":
        return (
            datetime.fromisoformat(raw_value).replace(tzinfo=None) - _EPOCH
        ) / timedelta(days=1)
    if cell_type == "b":
        return "TRUE" if raw_value == "1" else "FALSE"
    return None if cell_type == "e" else raw_value


def _extract_text(item: Element) -> str:
    # Rich text is stored in runs; phonetic hints (rPh) are not part of the value.
    runs = (child.iter() for child in item if _strip_namespace(child.tag) != "rPh")
    text = "".join(
        node.text or "" for node in chain(*runs) if _strip_namespace(node.tag) == "t"
    )
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_column_index(address: str) -> int:
    column_number = 0
    for letter in address.rstrip("0123456789"):
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    if not 0 < column_number <= _MAX_COLUMNS:
        raise ValueError(f"No such cell: {address}")
    return column_number - 1


def _read_relationships(archive: zipfile.ZipFile, part_path: str) -> dict[str, str]:
    """Return a part's relationship target paths, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part_path)
    rels = {}
    for rel in ElementTree.XML(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        rels[rel.attrib["Id"]] = rels[posixpath.basename(rel.attrib["Type"])] = target
    return rels


def _iter_elements(
    archive: zipfile.ZipFile, path: str, tag_name: str
) -> Iterator[Element]:
    tag_suffix = f"}}{tag_name}"
    with archive.open(path) as part:
        for _, element in ElementTree.iterparse(part):
            if element.tag.endswith(tag_suffix) or element.tag == tag_name:
                yield element
                element.clear()


def _strip_namespace(tag: str) -> str:
    return tag.rpartition("}")[2]
