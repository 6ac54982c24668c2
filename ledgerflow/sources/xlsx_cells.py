"""Cell text of every sheet of an .xlsx workbook, streamed from its XML parts.

``single_sheets`` takes a workbook apart into its sheets, so that each can be decoded by
itself. Rows are yielded as they are parsed, and parsed elements are cleared, so memory
stays near the size of the shared-string table. Text cells (shared or inline) keep their leading
zeros, numbers read as their value, formulas give their stored result. A leading zero that exists only
in a cell's display format is not in the data and does not appear.
"""

from __future__ import annotations

import io
import posixpath
import shutil
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree as ET

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Parts that every sheet of a workbook needs.
_STRINGS = "xl/sharedStrings.xml"
_COMMON_PARTS = ["xl/workbook.xml", "xl/_rels/workbook.xml.rels", _STRINGS]


def _column_index(ref: str) -> int:
    """0-based column of a cell reference such as 'C12'."""
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - ord("A") + 1)
    return n - 1


def _text_of(element: ET.Element) -> str:
    """Concatenated text runs of a string item, phonetic runs left out."""
    phonetic = {id(t) for run in element.iter(f"{_MAIN}rPh") for t in run.iter(f"{_MAIN}t")}
    return "".join(t.text for t in element.iter(f"{_MAIN}t") if t.text and id(t) not in phonetic)


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if _STRINGS not in book.namelist():
        return []
    strings = []
    with book.open(_STRINGS) as stream:
        for _, element in ET.iterparse(stream):
            if element.tag == f"{_MAIN}si":
                strings.append(_text_of(element))
                element.clear()
    return strings


def _sheet_parts(book: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {}
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        target = rel.get("Target", "")
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        targets[rel.get("Id")] = path
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    return [(s.get("name"), targets[s.get(f"{_DOC_REL}id")]) for s in workbook.iter(f"{_MAIN}sheet")]


def _cell_text(cell: ET.Element, shared: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        inline = cell.find(f"{_MAIN}is")
        return _text_of(inline) if inline is not None else None
    value = cell.find(f"{_MAIN}v")
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    if kind == "b":
        return "TRUE" if value.text.strip() == "1" else "FALSE"
    return value.text


def _rows_of(book: zipfile.ZipFile, part: str, shared: list[str]) -> Iterator[tuple[int, list[tuple[str, str | None]]]]:
    """Row number and positional ``(type, text)`` cells of every row with a stored cell."""
    with book.open(part) as stream:
        next_row = 1
        for _, element in ET.iterparse(stream):
            if element.tag != f"{_MAIN}row":
                continue
            number = int(element.get("r", next_row))
            next_row = number + 1
            cells: list[tuple[str, str | None]] = []
            position = 0
            for cell in element.iter(f"{_MAIN}c"):
                ref = cell.get("r")
                position = _column_index(ref) if ref else position
                while len(cells) < position:
                    cells.append(("n", None))
                cells.append((cell.get("t", "n"), _cell_text(cell, shared)))
                position += 1
            element.clear()
            if any(text is not None for _, text in cells):
                yield number, cells


def uses_1904_dates(content: bytes) -> bool:
    """Whether the workbook counts its date serials from 1904 instead of 1900."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        settings = ET.fromstring(book.read("xl/workbook.xml")).find(f"{_MAIN}workbookPr")
    return settings is not None and settings.get("date1904", "0") in ("1", "true")


def _value_text(kind: str, text: str | None) -> str | None:
    """A cell's value as text: whole numbers without fraction or exponent, errors as None."""
    if not text or kind == "e":
        return None
    if kind == "b":
        return text.lower()
    if kind != "n":
        return text
    value = float(text)
    return str(int(Decimal(text.strip()))) if value.is_integer() else repr(value)


def single_sheets(content: bytes) -> Iterator[tuple[int, bytes]]:
    """Yield ``(sheet_no, content)`` per sheet, the content with the cells of that sheet only.

    Each keeps the workbook's own list of sheets, settings and shared strings. Parts are
    copied in pieces, so a sheet is never held unpacked.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        sheets = [part for _, part in _sheet_parts(book)]
        if len(sheets) == 1:
            yield 0, content
            return
        common = [name for name in _COMMON_PARTS if name in book.namelist()]
        for sheet_no, sheet in enumerate(sheets):
            packed = io.BytesIO()
            with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as single:
                for name in [*common, sheet]:
                    with book.open(name) as source, single.open(name, "w", force_zip64=True) as target:
                        shutil.copyfileobj(source, target)
            yield sheet_no, packed.getvalue()


def value_rows(content: bytes, only: int | None = None) -> Iterator[tuple[int, str, int, list[str | None]]]:
    """Yield ``(sheet_no, sheet_name, row_no, values)``: headers as row 0, then the lines.

    The first row with a filled cell holds the headers; lines are numbered by their
    distance below it. A sheet without rows gives an empty header row. With ``only``, the
    other sheets are left out.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = _shared_strings(book)
        for sheet_no, (name, part) in enumerate(_sheet_parts(book)):
            if only not in (None, sheet_no):
                continue
            first = None
            for number, cells in _rows_of(book, part, shared):
                if any(text for _, text in cells):
                    first = number if first is None else first
                    yield sheet_no, name, number - first, [_value_text(*cell) for cell in cells]
            if first is None:
                yield sheet_no, name, 0, []
