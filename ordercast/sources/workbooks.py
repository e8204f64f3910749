"""Spreadsheet (.xlsx) ingestion: first sheet of each workbook, first row as header.

Workbooks are read with Spark's ``binaryFile`` source, as a table or as a stream of
arriving files, from any store that Spark reads.  They are parsed on executors with the
standard ``zipfile`` and XML modules, so the work spreads over the cluster by file, and a
sheet is passed on in parts while it is read.  Every cell is returned as text, exactly as
the sheet stores it (shared strings, inline strings and numbers alike), under a declared
schema; typing happens downstream.
"""

from __future__ import annotations

import io
import os
import zipfile
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ordercast.session import ship_package
from ordercast.sources.tables import ORDER_LINE_COLUMNS

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_MAIN = f"{{{_NS['m']}}}"
_CELL, _VALUE, _INLINE, _TEXT = (f"{_MAIN}{name}" for name in ("c", "v", "is", "t"))
#: Lines that a task passes on at a time.
PART_ROWS = 10_000
_FILES = "path string, modificationTime timestamp, length long, content binary"
_NAMES = {"pathGlobFilter": "*.[xX][lL][sS][xX]", "recursiveFileLookup": "true"}


@lru_cache(1 << 14)
def _col_index(letters: str) -> int:
    idx = 0
    for ch in letters:
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _text(node: ElementTree.Element) -> str:
    """The text of a string item, without its phonetic readings."""
    if len(node) == 1 and node[0].tag == _TEXT:
        return node[0].text or ""
    return "".join(t.text or "" for t in [*node.findall("m:t", _NS), *node.findall("m:r/m:t", _NS)])


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    with book.open("xl/sharedStrings.xml") as f:
        return [_text(node) for _, node in ElementTree.iterparse(f) if node.tag == f"{_MAIN}si"]


def _cells(row: ElementTree.Element, shared: list[str]) -> list[str | None]:
    cells: dict[int, str | None] = {}
    for place, c in enumerate(c for c in row if c.tag == _CELL):
        kind, ref, parts = c.get("t"), c.get("r"), {part.tag: part for part in c}
        if kind == "inlineStr":
            text = _text(parts[_INLINE]) if _INLINE in parts else ""
        else:
            text = parts[_VALUE].text if _VALUE in parts else None
            if kind == "s" and text is not None:
                text = shared[int(text)]
        cells[_col_index(ref.rstrip("0123456789")) if ref else place] = text
    return [cells.get(i) for i in range(max(cells, default=-1) + 1)]


def first_sheet_rows(content: bytes) -> Iterator[list[str | None]]:
    """Rows of the workbook's first sheet as lists of cell text (None for empty cells)."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        sheet = ElementTree.fromstring(book.read("xl/workbook.xml")).find("m:sheets/m:sheet", _NS)
        rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("rel:Relationship", _NS)
                      if r.get("Id") == sheet.get(f"{{{_NS['r']}}}id")).lstrip("/")
        shared = _shared_strings(book)
        with book.open(target if target.startswith("xl/") else f"xl/{target}") as f:
            rows_of = None
            for event, node in ElementTree.iterparse(f, ("start", "end")):
                if event == "start" and node.tag == f"{_MAIN}sheetData":
                    rows_of = node
                elif event == "end" and node.tag == f"{_MAIN}row":
                    yield _cells(node, shared)
                    rows_of.clear()


def _parse(batches: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[pd.DataFrame]:
    for files in batches:
        for path, loaded_at, content in zip(files["path"], files["loaded_at"], files["content"]):
            name, rows = os.path.basename(path), first_sheet_rows(bytes(content))
            header = [(h or "").strip() for h in next(rows, [])]
            if not header:
                continue
            missing = [c for c in columns if c not in header]
            if missing:
                raise ValueError(f"{name}: missing required columns: {missing}")
            places = [header.index(c) for c in columns]
            while part := list(islice(rows, PART_ROWS)):
                yield pd.DataFrame([[r[i] if i < len(r) else None for i in places] for r in part],
                                   columns=columns).assign(batch_file=name, loaded_at=loaded_at)


def _lines(files: DataFrame, columns) -> DataFrame:
    """The lines of a table or stream of workbook files."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, "batch_file"]]
                          + [T.StructField("loaded_at", T.TimestampNTZType())])
    ship_package(files.sparkSession)
    return files.selectExpr("path", "cast(modificationTime as timestamp_ntz) as loaded_at", "content").mapInPandas(
        lambda batches: _parse(batches, list(columns)), schema)


def ingest_workbooks(spark: SparkSession, paths: str | list[str], columns=ORDER_LINE_COLUMNS) -> DataFrame:
    """Order-line rows from every ``.xlsx`` file in ``paths`` or under them (all cells as text)."""
    return _lines(spark.read.format("binaryFile").options(**_NAMES).load(paths), columns).drop("loaded_at")


def workbook_stream(spark: SparkSession, folder: str, columns=ORDER_LINE_COLUMNS) -> DataFrame:
    """Order-line rows of workbooks as they arrive in ``folder``; ``loaded_at`` is a file's own time."""
    return _lines(spark.readStream.format("binaryFile").schema(_FILES).options(**_NAMES).load(folder), columns)
