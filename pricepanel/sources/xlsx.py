"""Decoding of ``.xlsx`` workbooks into cell rows, run inside Spark tasks.

Only the standard library, numpy and pandas are used, and the module is
pickled by value, so executors need nothing installed. A workbook is a zip of
XML parts; sheets are streamed through a parser in blocks, so memory stays bounded
by the shared-string table, not by the sheet size.

Cells come out as text, the way the cell table stores them: shared and inline
strings with ``_xHHHH_`` escapes undone (``_x000D_`` is a carriage return),
booleans as ``True``/``False``, numbers in date formats as
``YYYY-MM-DD HH:MM:SS`` and other numbers as written.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import zipfile
from collections.abc import Iterator
from typing import IO
from xml.etree import ElementTree as ET
from xml.parsers import expat

import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")
# Built-in number formats that show dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)

CELL_COLUMNS = ["file", "sheet", "row", "col", "value"]


def unescape(text: str) -> str:
    """Undo the ``_xHHHH_`` escapes of OOXML strings."""
    return _ESCAPE.sub(lambda m: chr(int(m.group(1), 16)), text)


def column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(si: ET.Element) -> str:
    return "".join(t.text or "" for t in si.iter(f"{_NS}t"))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out = []
    with z.open("xl/sharedStrings.xml") as f:
        for _, el in ET.iterparse(f):
            if el.tag == f"{_NS}si":
                out.append(unescape(_text_of(el)))
                el.clear()
    return out


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = set()
    for nf in root.iter(f"{_NS}numFmt"):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", nf.get("formatCode", "")).lower()
        if re.search(r"[ymd]", code):
            custom.add(int(nf.get("numFmtId")))
    xfs = root.find(f"{_NS}cellXfs")
    styles = set()
    for i, xf in enumerate(xfs if xfs is not None else []):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or fid in custom:
            styles.add(i)
    return styles


def _sheets(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """``(name, part path)`` of every worksheet, in workbook order."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    out = []
    for s in wb.iter(f"{_NS}sheet"):
        t = target[s.get(f"{_REL}id")].lstrip("/")
        out.append((s.get("name"), t if t.startswith("xl/") else f"xl/{t}"))
    return out


def _serial_to_text(v: str) -> str:
    t = _EXCEL_EPOCH + dt.timedelta(days=float(v))
    t = t.replace(microsecond=0) if t.microsecond < 500_000 else (t + dt.timedelta(seconds=1)).replace(microsecond=0)
    return t.strftime("%Y-%m-%d %H:%M:%S")


def _sheet_cells(part: IO[bytes]) -> Iterator[tuple[int, int, str, int, str | None, str | None]]:
    """Every cell of a worksheet: row, column, type, style, and the text of its value and of its inline string."""
    row, col, columns = 0, 0, {}
    kind, style, value, inline, inside = "n", 0, None, None, ""
    found: list[tuple] = []
    row_tag, cell_tag, value_tag, inline_tag, text_tag = (f"{_NS[1:]}{name}" for name in ("row", "c", "v", "is", "t"))

    def start(tag: str, attributes: dict[str, str]) -> None:
        nonlocal row, col, kind, style, value, inline, inside
        if tag == cell_tag:
            letters = attributes.get("r", "").rstrip("0123456789")
            if letters:
                col = columns.get(letters) or columns.setdefault(letters, column_number(letters))
            else:
                col += 1
            kind, style, value, inline, inside = attributes.get("t", "n"), int(attributes.get("s", "0")), None, None, ""
        elif tag == value_tag:
            inside = "value"
        elif tag == inline_tag:
            inline = ""
        elif tag == text_tag and inline is not None:
            inside = "inline"
        elif tag == row_tag:
            row, col = int(attributes.get("r", row + 1)), 0

    def text(data: str) -> None:
        nonlocal value, inline
        if inside == "value":
            value = data if value is None else value + data
        elif inside == "inline":
            inline += data

    def end(tag: str) -> None:
        nonlocal inside
        inside = ""
        if tag == cell_tag:
            found.append((row, col, kind, style, value, inline))

    parser = expat.ParserCreate(namespace_separator="}")
    parser.buffer_text = True
    parser.StartElementHandler, parser.CharacterDataHandler, parser.EndElementHandler = start, text, end
    while block := part.read(1 << 16):
        parser.Parse(block)
        yield from found
        found.clear()
    parser.Parse(b"", True)


def workbook_cells(content: bytes, file: str) -> Iterator[tuple[str, str, int, int, str]]:
    """Every non-empty cell of a workbook as ``(file, sheet, row, col, text)``."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        dates = _date_styles(z)
        for name, part in _sheets(z):
            with z.open(part) as f:
                for row, col, kind, style, raw, inline in _sheet_cells(f):
                    if kind == "s":
                        text = strings[int(raw)] if raw is not None else None
                    elif kind == "inlineStr":
                        text = unescape(inline) if inline is not None else None
                    elif kind == "b":
                        text = None if raw is None else ("True" if raw == "1" else "False")
                    elif kind in ("str", "e"):
                        text = unescape(raw) if raw is not None else None
                    elif raw is not None and style in dates:
                        text = _serial_to_text(raw)
                    else:
                        text = raw
                    if text:
                        yield file, name, row, col, text


def decode_batches(root: str):
    """``mapInPandas`` function turning ``binaryFile`` rows into cell rows.

    ``file`` is the path relative to ``root``.
    """
    prefix = root.rstrip("/") + "/"

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rel = path.split(prefix, 1)[1] if prefix in path else path
                rows = list(workbook_cells(bytes(content), rel))
                if rows:
                    out = pd.DataFrame(rows, columns=CELL_COLUMNS)
                    yield out.astype({"row": "int32", "col": "int32"})

    return decode
