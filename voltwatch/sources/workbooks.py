"""Spreadsheet workbooks decoded into a cell table, one row per sheet row.

Workbook files are listed with Spark's ``binaryFile`` source and decoded on
the executors with ``mapInPandas``: each task opens its own files, so many
workbooks decode in parallel and none passes through the driver. Office Open
XML workbooks (zip containers) are read with the standard library; legacy
binary workbooks need the optional ``xlrd`` package. The format is taken from
the file's first bytes, not its name.

Output rows: (workbook, sheet_idx, sheet_name, row_idx, cells), cells as text
left to right with null for an empty cell, every row of a sheet present
(blank rows as all-null cells) and all rows of a sheet as wide as its widest.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwatch.sources.tables import SHEET_ROWS_SCHEMA

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "p": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_REF = re.compile(r"([A-Z]+)([0-9]+)")
ZIP_MAGIC = b"PK\x03\x04"
OLE_MAGIC = b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1"


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _number_text(v: str) -> str:
    """Whole numbers without a trailing '.0', as a sheet reader shows them."""
    try:
        f = float(v)
    except ValueError:
        return v
    if f.is_integer() and abs(f) < 1e15 and ("." in v or "E" in v or "e" in v):
        return str(int(f))
    return v


def decode_xlsx(data: bytes) -> Iterator[tuple[int, str, int, list[str | None]]]:
    """(sheet_idx, sheet_name, row_idx, cells) of every row of an Office Open XML workbook."""
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        names = set(zf.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in root.findall("m:si", _NS)]
        rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
        book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
        sheets = book.find("m:sheets", _NS)
        for sheet_idx, sheet in enumerate(sheets.findall("m:sheet", _NS)):
            target = targets[sheet.get(f"{{{_NS['r']}}}id")].lstrip("/")
            path = target if target.startswith("xl/") else f"xl/{target}"
            root = ElementTree.fromstring(zf.read(path))
            rows: dict[int, dict[int, str | None]] = {}
            width = 0
            for row in root.iter(f"{{{_NS['m']}}}row"):
                r = int(row.get("r")) - 1
                cells: dict[int, str | None] = {}
                for pos, c in enumerate(row.findall("m:c", _NS)):
                    ref = c.get("r")
                    col = _column_index(_REF.match(ref).group(1)) if ref else pos
                    kind = c.get("t")
                    v = c.find("m:v", _NS)
                    if kind == "s" and v is not None:
                        value = shared[int(v.text)]
                    elif kind == "inlineStr":
                        isn = c.find("m:is", _NS)
                        value = _text_of(isn) if isn is not None else None
                    elif v is not None and v.text is not None:
                        value = v.text if kind in ("str", "b", "e") else _number_text(v.text)
                    else:
                        value = None
                    if value == "":
                        value = None
                    cells[col] = value
                    width = max(width, col + 1)
                rows[r] = cells
            last = max(rows) if rows else -1
            for r in range(last + 1):
                cells = rows.get(r, {})
                yield sheet_idx, sheet.get("name"), r, [cells.get(i) for i in range(width)]


def decode_xls(data: bytes) -> Iterator[tuple[int, str, int, list[str | None]]]:
    """Rows of a legacy binary workbook; needs the optional ``xlrd`` package."""
    try:
        import xlrd
    except ImportError as exc:
        raise RuntimeError("reading legacy .xls workbooks needs the xlrd package") from exc
    book = xlrd.open_workbook(file_contents=data)
    for sheet_idx in range(book.nsheets):
        sh = book.sheet_by_index(sheet_idx)
        for r in range(sh.nrows):
            cells = []
            for c in range(sh.ncols):
                cell = sh.cell(r, c)
                if cell.ctype in (xlrd.XL_CELL_EMPTY, xlrd.XL_CELL_BLANK):
                    cells.append(None)
                elif cell.ctype == xlrd.XL_CELL_NUMBER:
                    cells.append(_number_text(repr(cell.value)))
                else:
                    cells.append(str(cell.value) if str(cell.value) != "" else None)
            yield sheet_idx, sh.name, r, cells


def decode_workbook(data: bytes) -> Iterator[tuple[int, str, int, list[str | None]]]:
    if data[:4] == ZIP_MAGIC:
        return decode_xlsx(data)
    if data[:8] == OLE_MAGIC:
        return decode_xls(data)
    raise ValueError("not a spreadsheet workbook")


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            name = path.rsplit("/", 1)[-1]
            out = [
                (name, sheet_idx, sheet_name, row_idx, cells)
                for sheet_idx, sheet_name, row_idx, cells in decode_workbook(bytes(content))
            ]
            if out:
                yield pd.DataFrame(out, columns=SHEET_ROWS_SCHEMA.names)


def read_workbooks(spark: SparkSession, folder: str, glob: str = "*.{xls,xlsx,XLS,XLSX}") -> DataFrame:
    """Cell table of every workbook in ``folder`` matching ``glob``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "content")
    files = files.repartition(F.col("path"))
    return files.mapInPandas(_decode_batches, SHEET_ROWS_SCHEMA)
