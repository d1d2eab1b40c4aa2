"""Unzip .xlsx workbooks and extract their cells, which Spark cannot do natively.

This module runs on executors and emits each cell's type and raw string value. Type casting is done
by Spark in `tillhouse.sources.workbooks`.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import islice
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa

LOADED = "loaded"
MISSING = "missing"
UNREADABLE = "unreadable"

# Cell type codes. All except TEXT and BLANK come from the XLSX format.
TEXT = "t"
NUMBER = "n"
BOOLEAN = "b"
ISO_TIME = "d"
BLANK = "-"

Cell = tuple[str, str | None]

_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_MAX_INT = 2**31 - 1
_RECORDS_PER_BATCH = 10_000


def decode_files(
    batches: Iterable[pa.RecordBatch],
    wanted: Mapping[str, Sequence[str]],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Yield batches with a status record per file and requested sheet and a record per data row."""
    for batch in batches:
        buffer = []
        for file_info in batch.to_pylist():
            buffer += _decode_workbook(
                file_info.pop("file_bytes"), file_info, wanted, schema
            )
            if sum(map(len, buffer)) >= _RECORDS_PER_BATCH:
                table = pa.Table.from_batches(buffer).combine_chunks()
                yield from table.to_batches(_RECORDS_PER_BATCH)
                buffer = []
        if buffer:
            yield pa.concat_batches(buffer)


def _decode_workbook(
    content: bytes,
    file_info: dict,
    wanted: Mapping[str, Sequence[str]],
    schema: pa.Schema,
) -> list[pa.RecordBatch]:
    """Decode one workbook into record batches. A parse error discards any rows already read."""

    def to_batches(records: Iterator[dict]) -> list[pa.RecordBatch]:
        chunks = iter(
            lambda: [
                file_info | record for record in islice(records, _RECORDS_PER_BATCH)
            ],
            [],
        )
        return [pa.RecordBatch.from_pylist(chunk, schema) for chunk in chunks]

    try:
        with zipfile.ZipFile(io.BytesIO(content)) as workbook:
            return to_batches(_iter_records(workbook, wanted))
    except MemoryError:
        raise
    except Exception as error:
        error_record = dict(
            status=UNREADABLE, row_count=0, reason=f"{type(error).__name__}: {error}"
        )
        return to_batches(dict(error_record, sheet=name) for name in wanted)


def _iter_records(
    workbook: zipfile.ZipFile, wanted: Mapping[str, Sequence[str]]
) -> Iterator[dict]:
    workbook_xml = ElementTree.fromstring(workbook.read("xl/workbook.xml"))
    part_paths, shared_strings = {}, []
    for rel in ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels")):
        part_path = posixpath.normpath(
            posixpath.join("/xl", rel.attrib["Target"])
        ).lstrip("/")
        part_paths[rel.attrib["Id"]] = part_path
        if rel.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _text(item) for item in _iter_elements(workbook, part_path, "si")
            ]
    sheet_paths = {
        sheet.get("name"): part_paths[rel_id]
        for sheet in workbook_xml.iterfind("{*}sheets/{*}sheet")
        for attribute, rel_id in sheet.items()
        if attribute.endswith("}id")
    }
    uses_1904_epoch = any(
        item.get("date1904") in ("1", "true")
        for item in workbook_xml.iterfind("{*}workbookPr")
    )

    for name, columns in wanted.items():
        row_count, col_nums = 0, [None] * len(columns)
        for row_num, cells in (
            _rows(workbook, sheet_paths[name], shared_strings)
            if name in sheet_paths
            else ()
        ):
            if row_num == 1:
                headers = {
                    value: col_num for col_num, (_, value) in reversed(cells.items())
                }
                col_nums = [headers.get(column) for column in columns]
            elif cells:
                row_count += 1
                cell_types, values = zip(
                    *(cells.get(col_num, (BLANK, None)) for col_num in col_nums)
                )
                yield dict(
                    sheet=name,
                    sheet_row=row_num,
                    kinds=cell_types,
                    values=values,
                    from_1904=uses_1904_epoch,
                )
        yield dict(
            sheet=name,
            status=LOADED if name in sheet_paths else MISSING,
            row_count=row_count,
        )


def _rows(
    workbook: zipfile.ZipFile, part_path: str, shared_strings: Sequence[str]
) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield each row's number and its non-blank cells, keyed by column number.

    A row or cell without an explicit reference takes the position after the previous one.
    """
    row_num = 0
    for row in _iter_elements(workbook, part_path, "row"):
        row_num = int(row.get("r", row_num + 1))
        if not 1 <= row_num <= _MAX_INT:
            raise ValueError(f"{row_num} is not a row number")
        cells, col_num = {}, 0
        for cell in row:
            col_num = _column_number(cell.get("r", "")) or col_num + 1
            cell_type, value = _content(cell, shared_strings)
            if value is not None:
                cells[col_num] = (cell_type, value)
        yield row_num, cells


def _content(cell: Element, shared_strings: Sequence[str]) -> Cell:
    cell_type = cell.get("t", NUMBER)
    for child in cell:
        if child.tag.endswith("}is"):
            return TEXT, _text(child)
        if child.tag.endswith("}v") and child.text:
            if cell_type == "s":
                return TEXT, shared_strings[int(child.text)]
            return (TEXT if cell_type == "str" else cell_type), child.text
    return BLANK, None


def _text(element: Element) -> str:
    """Extract plain text or concatenated rich text runs, excluding phonetic hints."""
    fragments = (
        node.text or ""
        for child in element
        if not child.tag.endswith("}rPh")
        for node in child.iter()
        if node.tag.endswith("}t")
    )
    return _ESCAPED_CHARACTER.sub(
        lambda match: chr(int(match[1], 16)), "".join(fragments)
    )


def _column_number(cell_ref: str) -> int:
    col_num = 0
    for letter in cell_ref.rstrip("0123456789"):
        col_num = col_num * 26 + ord(letter) - ord("A") + 1
    return col_num


def _iter_elements(
    workbook: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[Element]:
    """Stream the elements matching `tag` to avoid loading a large sheet's XML into memory."""
    suffix = "}" + tag
    with workbook.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()
