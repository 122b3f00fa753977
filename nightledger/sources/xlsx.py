"""Workbook sheets (XLSX) read as a Spark job: one task parses whole workbooks.

A workbook is a zip of XML parts and cannot be split, so the job scales with
the number of workbooks. Rows are taken from the sheet one after the other and
handed on in batches; besides them a task holds only the packed workbook and its
table of shared strings, however many rows there are. Only what the daily feeds need is understood: a
sheet found by name, shared and inline strings, skipped cells, numbers and
date serials (day 0 is 1899-12-30, or 1904-01-01 for 1904-based workbooks).
"""

from __future__ import annotations

import datetime as dt
import posixpath
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from typing import IO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
CELL_REF = re.compile(r"([A-Z]+)(\d+)")
ROWS_AT_ONCE = 10_000


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{NS['m']}}}t"))


def _elements(part: IO[bytes], name: str) -> Iterator[ElementTree.Element]:
    """The elements of one name in document order, each forgotten once the next is asked for."""
    parents, wanted = [], f"{{{NS['m']}}}{name}"
    for event, el in ElementTree.iterparse(part, ("start", "end")):
        if event == "start":
            parents.append(el)
            continue
        parents.pop()
        if el.tag == wanted:
            yield el
            parents[-1].clear()


def _cells(row: ElementTree.Element, shared: list[str]) -> list[str | None]:
    """A row's cell texts by position; skipped cells are None."""
    cells: dict[int, str | None] = {}
    for i, c in enumerate(row.iter(f"{{{NS['m']}}}c")):
        ref = CELL_REF.match(c.get("r") or "")
        col = _column_index(ref.group(1)) if ref else i
        kind = c.get("t")
        v = c.find("m:v", NS)
        if kind == "s":
            cells[col] = shared[int(v.text)] if v is not None else None
        elif kind == "inlineStr":
            cells[col] = _text(c)
        else:
            cells[col] = v.text if v is not None else None
    return [cells.get(i) for i in range(max(cells, default=-1) + 1)]


def sheet_rows(workbook: IO[bytes], sheet: str) -> tuple[Iterator[list[str | None]], bool]:
    """Rows of one named sheet as lists of cell text (numbers as written), read as they are asked for, and whether dates are 1904-based."""
    z = zipfile.ZipFile(workbook)
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    pr = book.find("m:workbookPr", NS)
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    rel_id = None
    for s in book.iter(f"{{{NS['m']}}}sheet"):
        if s.get("name") == sheet:
            rel_id = s.get(f"{{{NS['r']}}}id")
    if rel_id is None:
        raise ValueError(f"workbook has no sheet named {sheet!r}")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(f"{{{NS['p']}}}Relationship") if r.get("Id") == rel_id)
    part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        with z.open("xl/sharedStrings.xml") as strings:
            shared = [_text(si) for si in _elements(strings, "si")]
    return (_cells(row, shared) for row in _elements(z.open(part), "row")), date1904


def _as_date(text: str | None, date1904: bool) -> dt.date | None:
    if text is None or text == "":
        return None
    try:
        serial = float(text)
    except ValueError:
        return dt.date.fromisoformat(text[:10])
    base = dt.date(1904, 1, 1) if date1904 else dt.date(1899, 12, 30)
    return base + dt.timedelta(days=int(serial))


def _as_text(text: str | None) -> str | None:
    if text is not None and re.fullmatch(r"-?\d+\.0", text):
        return text[:-2]
    return text


def read_sheet(spark: SparkSession, paths: str | list[str], sheet: str, columns: list[tuple[str, str]]) -> DataFrame:
    """Rows of the named sheet of every workbook, bound by position after one header row.

    ``columns`` lists (name, kind) with kind ``"string"`` or ``"date"``. The
    result adds ``file_name``.
    """
    arrow_types = {"string": pa.string(), "date": pa.date32()}
    schema = pa.schema([(n, arrow_types[k]) for n, k in columns] + [("file_name", pa.string())])

    def bound(row: list[str | None], date1904: bool) -> list:
        values = row[:len(columns)] + [None] * (len(columns) - len(row))
        return [_as_date(v, date1904) if kind == "date" else _as_text(v) for v, (_, kind) in zip(values, columns)]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                file_name = path.as_py().rsplit("/", 1)[-1]
                rows, date1904 = sheet_rows(pa.BufferReader(content.as_buffer()), sheet)
                filled = (row for row in islice(rows, 1, None) if any(v not in (None, "") for v in row))
                while found := [[*bound(row, date1904), file_name] for row in islice(filled, ROWS_AT_ONCE)]:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), schema.types)], schema=schema)

    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    spark_schema = ", ".join(f"{n} {k}" for n, k in columns) + ", file_name string"
    return files.mapInArrow(parse, spark_schema)


def listing(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a folder: path, size and modification time (contents are not read)."""
    return (spark.read.format("binaryFile").load(folder)
            .select("path", F.col("length").alias("size_bytes"),
                    F.col("modificationTime").cast("timestamp_ntz").alias("modified_ts")))
