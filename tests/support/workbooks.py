"""Helpers for building minimal .xlsx files from raw XML."""

import io
import zipfile
from collections.abc import Callable, Mapping, Sequence
from xml.sax.saxutils import escape, quoteattr

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


class RawCell(str):
    """Raw cell XML: everything between the cell reference attribute and the closing tag."""


ERROR_CELL = RawCell('t="e"><v>#N/A</v>')


def make_inline_string_cell(*runs: str) -> RawCell:
    """Build an inline string cell with one rich text run per argument."""
    runs_xml = "".join(
        f'<r><t xml:space="preserve">{escape(run)}</t></r>' for run in runs
    )
    return RawCell(f't="inlineStr"><is>{runs_xml}</is>')


def build_workbook(
    sheets: Mapping[str, Sequence[Sequence]], from_1904: bool = False
) -> bytes:
    """Build a workbook from `sheets`, storing text as shared strings and omitting None cells."""
    shared_strings: list[str] = []

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if isinstance(value, str):
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value)}</t></si>'
            )
            return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        cells = (
            render_cell(f"{_column_letters(i)}{row_number}", value)
            for i, value in enumerate(values)
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    parts, sheet_entries = {}, []
    rels = [
        f'<Relationship Id="text" Type="{_DOCUMENT_RELS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
    ]
    for index, (name, rows) in enumerate(sheets.items()):
        target = f"worksheets/sheet{len(sheets) - index}.xml"
        body = "".join(
            render_row(row_number, values)
            for row_number, values in enumerate(rows, start=1)
        )
        content = f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'
        parts[f"xl/{target}"] = content
        sheet_entries.append(
            f'<sheet name={quoteattr(name)} sheetId="{index + 1}" r:id="s{index}"/>'
        )
        rels.append(
            f'<Relationship Id="s{index}" Type="{_DOCUMENT_RELS_NS}/worksheet" Target="{target}"/>'
        )
    parts |= {
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
        "xl/_rels/workbook.xml.rels": (
            f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(rels)}</Relationships>'
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}">'
            f'<workbookPr date1904="{int(from_1904)}"/>'
            f'<sheets>{"".join(sheet_entries)}</sheets></workbook>'
        ),
    }

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def repack_workbook(
    workbook: bytes,
    compression: int = zipfile.ZIP_DEFLATED,
    edit: Callable[[bytes], bytes] = bytes,
) -> bytes:
    """Apply `edit` to every part of the workbook and recompress it."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(workbook)) as src, zipfile.ZipFile(
        buffer, "w", compression
    ) as dst:
        for name in src.namelist():
            dst.writestr(name, edit(src.read(name)))
    return buffer.getvalue()


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )
