"""Build small .xlsx workbooks for tests."""

import io
import zipfile
from xml.sax.saxutils import escape

HEADERS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "Customer ID",
    "Country",
]
SALE_ROW = [1001, "A1", "Blue mug", 6, 45296 + 8.5 / 24, 2.5, 13085, "France"]
SALE_RECORD = (
    "1001",
    "A1",
    "Blue mug",
    6,
    "2024-01-05 08:30:00",
    2.5,
    "13085.0",
    "France",
)

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def make_sale_row(**changes):
    """Return ``SALE_ROW`` with the given cell overrides. Use ``CustomerID`` for 'Customer ID'."""
    return [
        changes.get(header.replace(" ", ""), cell)
        for header, cell in zip(HEADERS, SALE_ROW)
    ]


def make_workbook(rows, inline=False, from_1904=False):
    """Return the bytes of a workbook whose first sheet, stored as sheet2.xml, contains ``rows``.

    Each cell is None, a number, a string, or a (cell type, inner XML) tuple.
    """
    shared_strings = []

    def build_cell_xml(value, address):
        if value is None:
            return ""
        cell_type, inner_xml = (
            value if isinstance(value, tuple) else ("n", f"<v>{value}</v>")
        )
        if isinstance(value, str) and inline:
            cell_type = "inlineStr"
            inner_xml = f"<is><t>{escape(value)}</t></is>"
        elif isinstance(value, str):
            cell_type = "s"
            inner_xml = f"<v>{len(shared_strings)}</v>"
            shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return f'<c r="{address}" t="{cell_type}">{inner_xml}</c>'

    def build_sheet_xml(sheet_rows):
        body = ""
        for row_number, row in enumerate(sheet_rows, 1):
            cells = (
                build_cell_xml(value, f"{_to_column_letters(index)}{row_number}")
                for index, value in enumerate(row)
            )
            body += f'<row r="{row_number}">{"".join(cells)}</row>'
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": _build_relationships_xml(
            book=("officeDocument", "xl/workbook.xml")
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            lines=("worksheet", "/xl/worksheets/sheet2.xml"),
            notes=("worksheet", "worksheets/sheet1.xml"),
            texts=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": f"""<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}">
            <workbookPr date1904="{int(from_1904)}"/>
            <sheets><sheet name="Lines" r:id="lines"/><sheet name="Notes" r:id="notes"/></sheets>
            </workbook>""",
        "xl/worksheets/sheet1.xml": build_sheet_xml(
            [HEADERS, make_sale_row(Description="on the second tab")]
        ),
        "xl/worksheets/sheet2.xml": build_sheet_xml(rows),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _to_column_letters(index):
    return (_to_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _build_relationships_xml(**targets):
    entries = "".join(
        f'<Relationship Id="{rel_id}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in targets.items()
    )
    return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{entries}</Relationships>'
