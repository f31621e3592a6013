"""Workbooks (.xlsx): every worksheet as ordered rows of cell texts.

A workbook is a ZIP archive of XML parts. The parts are parsed as a stream on
the executors, row by row, so a long worksheet is never held as a whole; only a
workbook's table of repeated texts is.
"""

from __future__ import annotations

import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Context
from functools import lru_cache
from itertools import islice
from typing import BinaryIO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.files import arrow_batches, kept_files

WORKBOOK_CELLS = "path string, sheet string, row_no long, cells array<string>, error string"
_ARROW = pa.schema([("path", pa.string()), ("sheet", pa.string()), ("row_no", pa.int64()),
                    ("cells", pa.list_(pa.string())), ("error", pa.string())])

# The size of a worksheet is limited by the file format.
MAX_ROWS, MAX_COLUMNS = 1048576, 16384
# Rows kept while the rest of a workbook is looked through for damage.
HELD_ROWS = 20000
# A character that XML can't hold, as the format writes it.
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")
_SHOWN_DIGITS = Context(prec=15)


def _name(node: ElementTree.Element) -> str:
    return node.tag.rsplit("}", 1)[-1]


def _related(book: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Kind and path of every part that ``part`` refers to, by the reference's id."""
    folder, name = posixpath.split(part)
    listed = ElementTree.fromstring(book.read(posixpath.join(folder, "_rels", f"{name}.rels")))
    return {r.get("Id"): (r.get("Type").rsplit("/", 1)[-1],
                          posixpath.normpath(posixpath.join("/", folder, r.get("Target"))).lstrip("/"))
            for r in listed}


def _plain_text(node: ElementTree.Element) -> str:
    """The text of a string item; formatted runs are joined, phonetic hints left out."""
    runs = (t for part in node if _name(part) in ("t", "r") for t in ([part] if _name(part) == "t" else part))
    text = "".join(t.text or "" for t in runs if _name(t) == "t")
    if "_x" not in text:
        return text
    text = _ESCAPED.sub(lambda m: chr(int(m[1], 16)), text)
    # characters beyond 16 bits are escaped in two halves
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _children(part: BinaryIO, parent: str, child: str) -> Iterator[ElementTree.Element]:
    """Each ``child`` of the part's ``parent`` element once it is complete; it is let go afterwards."""
    holder = None
    for event, node in ElementTree.iterparse(part, events=("start", "end")):
        if event == "start":
            if holder is None and _name(node) == parent:
                holder = node
        elif holder is not None and _name(node) == child:
            yield node
            holder.clear()


def number_text(raw: str) -> str:
    """A stored number as a cell without a format shows it: up to 15 digits, no exponent."""
    if raw.isascii() and raw.isdigit() and len(raw) < 16 and (raw[0] != "0" or raw == "0"):
        return raw
    value = _SHOWN_DIGITS.create_decimal(raw)
    return f"{value.normalize():f}" if value else "0"


@lru_cache(maxsize=MAX_COLUMNS)
def _column(letters: str) -> int:
    """0 for A, 26 for AA."""
    at = 0
    for letter in letters:
        at = 26 * at + ord(letter) - 64
    if not 0 < at <= MAX_COLUMNS:
        raise ValueError(f"no column {letters}")
    return at - 1


def _cell_text(cell: ElementTree.Element, texts: list[str]) -> str | None:
    """What a cell holds, None for one that only has a format."""
    kind = cell.get("t", "n")
    found = {_name(part): part for part in cell}
    if kind == "inlineStr":
        return _plain_text(found["is"]) if "is" in found else None
    if "v" not in found:
        return None
    raw = found["v"].text or ""
    if kind == "s":
        return texts[int(raw)]
    if kind == "n":
        return number_text(raw.strip()) if raw.strip() else None
    if kind == "b":
        return "TRUE" if raw.strip() == "1" else "FALSE"
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), raw)


def _worksheet_rows(part: BinaryIO, texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Number and texts of each row from the first to the last that holds a text."""
    row_no = done = 0
    for row in _children(part, "sheetData", "row"):
        row_no, cells, at = int(row.get("r", row_no + 1)), [], -1
        if not done < row_no <= MAX_ROWS:
            raise ValueError(f"row {row_no} is out of place")
        for cell in row:
            at = _column(cell.get("r").rstrip("0123456789")) if cell.get("r") else at + 1
            if (text := _cell_text(cell, texts)) is not None:
                if at < len(cells):
                    raise ValueError(f"a cell of row {row_no} is out of place")
                cells += [""] * (at - len(cells)) + [text]
        if cells:
            yield from ((gap, []) for gap in range(done + 1, row_no))
            yield row_no, cells
            done = row_no


def workbook_rows(source: BinaryIO) -> Iterator[tuple[str, int, list[str]]]:
    """Worksheet name, row number and cell texts of every row of a workbook, in order."""
    with zipfile.ZipFile(source) as book:
        main = dict(_related(book, "").values())["officeDocument"]
        parts = _related(book, main)
        texts = []
        if shared := dict(parts.values()).get("sharedStrings"):
            with book.open(shared) as part:
                texts = [_plain_text(item) for item in _children(part, "sst", "si")]
        for sheet in ElementTree.fromstring(book.read(main)).iter():
            if _name(sheet) != "sheet":
                continue
            kind, path = parts[next(value for key, value in sheet.items() if key.endswith("}id"))]
            if kind == "worksheet":
                with book.open(path) as part:
                    for row_no, cells in _worksheet_rows(part, texts):
                        yield sheet.get("name"), row_no, cells


def _decoded(path: str, content: pa.Buffer | None) -> Iterator[tuple]:
    """A workbook's rows, or one that says it can't be read.

    Damage anywhere makes the whole file unreadable, so no row leaves before all
    are read. A long workbook is read once more for the rows that weren't held.
    """
    try:
        rows = workbook_rows(pa.BufferReader(content))
        held = list(islice(rows, HELD_ROWS))
        for _ in rows:
            pass
    except Exception:  # a file can be damaged in any way, and must not stop the others
        yield path, None, None, None, "unreadable"
        return
    yield from ((path, *row, None) for row in held)
    if len(held) == HELD_ROWS:
        yield from ((path, *row, None) for row in islice(workbook_rows(pa.BufferReader(content)), HELD_ROWS, None))


def read_workbook_cells(files: DataFrame) -> DataFrame:
    """Decode every worksheet of the listed ``.xlsx`` files into ordered rows of cell texts.

    ``files`` has path and content. Returns path, sheet, row_no, cells and error:
    one row per worksheet row from 1 to the last that holds a text. ``cells`` runs
    from column A to the row's last text, with '' for gaps. Numbers come without a
    format, so dates stay serial numbers, which ``standardize_values`` understands.
    A file that can't be read gives one row with ``error`` 'unreadable'. Lock files,
    system files and other file types are left out.
    """

    def run(batches):
        for batch in batches:
            rows = (row for path, content in zip(batch.column("path"), batch.column("content"))
                    for row in _decoded(path.as_py(), content.as_buffer()))
            yield from arrow_batches(rows, _ARROW)

    return (kept_files(files).where(F.lower("path").endswith(".xlsx")).select("path", "content")
            .mapInArrow(run, WORKBOOK_CELLS))
