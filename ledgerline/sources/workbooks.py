"""Spreadsheet workbooks (.xlsx) as rows, decoded on the executors.

Workbooks are rows of a files table (name, modification time, bytes), or
files in a folder read with Spark's ``binaryFile`` source.  A workbook is
first taken apart into one workbook per sheet, so that each sheet is a task of its
own.  It is walked with a streaming XML parser that forgets what it has passed,
emitting one text row per non-blank sheet row, a bounded number at a time.  Only
cell values are decoded: shared and inline strings, numbers as written, and
absent cells as NULL.  A sheet cannot be split.  Header cells are mapped to canonical column names per sheet, so
sheets and files may use different header layouts.
"""

from __future__ import annotations

import io
import re
import shutil
import sys
import zipfile
from collections.abc import Iterator
from itertools import batched
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.ingest import HEADER_ALIASES
from ledgerline.schema import RAW_COLUMNS

# This module's functions run in executor Python workers, which need not have
# this package installed: ship their code with each task instead of a
# reference to the module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
#: Rows that a task holds decoded.
BATCH_ROWS = 10_000

# One decoded sheet row: where it came from, then the canonical columns as text.
SHEET_ROW_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("sheet", T.StringType(), False),
        T.StructField("row_no", T.LongType(), False),
    ]
    + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
)


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    """Concatenated text of <t> elements below ``node`` (plain or rich text)."""
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    strings = []
    for _, node in ElementTree.iterparse(book.open("xl/sharedStrings.xml")):
        if node.tag == f"{_MAIN}si":
            strings.append(_text_of(node))
            node.clear()
    return strings


def _sheets(book: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, member path) in workbook order, of the sheets whose content is there."""
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG}Relationship")}
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    out = []
    for sheet in workbook.iter(f"{_MAIN}sheet"):
        target = targets[sheet.get(f"{_REL}id")]
        path = target.lstrip("/") if target.startswith("/") else "xl/" + target
        out.append((sheet.get("name"), path))
    return [(name, path) for name, path in out if path in book.namelist()]


def split_workbook(content: bytes) -> Iterator[bytes]:
    """For each sheet, the workbook with the content of that sheet only."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        sheets = [path for _, path in _sheets(book)]
        if len(sheets) < 2:
            yield content
            return
        about = [name for name in ("xl/workbook.xml", "xl/_rels/workbook.xml.rels", "xl/sharedStrings.xml") if name in book.namelist()]
        for path in sheets:
            out = io.BytesIO()
            with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as part:
                for name in [*about, path]:
                    with book.open(name) as source, part.open(name, "w", force_zip64=True) as target:
                        shutil.copyfileobj(source, target)
            yield out.getvalue()


def _cell_value(cell, shared: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find(f"{_MAIN}is")
        return None if node is None else _text_of(node)
    value = cell.find(f"{_MAIN}v")
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    return value.text


def _sheet_rows(stream, shared: list[str]) -> Iterator[tuple[int, dict[int, str]]]:
    """(row number, {column index: value}) for each row element; a row without a number follows the one before."""
    row_no, sheet = 0, None
    for event, node in ElementTree.iterparse(stream, ("start", "end")):
        if event == "start":
            sheet = node if sheet is None and node.tag == f"{_MAIN}sheetData" else sheet
            continue
        if node.tag != f"{_MAIN}row":
            continue
        cells: dict[int, str] = {}
        position = 0
        for cell in node.iter(f"{_MAIN}c"):
            ref = cell.get("r")
            if ref:
                position = _column_index(_CELL_REF.match(ref).group(1))
            value = _cell_value(cell, shared)
            if value is not None:
                cells[position] = value
            position += 1
        row_no = int(node.get("r") or row_no + 1)
        sheet.clear()
        yield row_no, cells


def decode_workbook(name: str, content: bytes, aliases: dict[str, str] | None = None) -> Iterator[tuple]:
    """Rows of every sheet of one workbook as (file, sheet, row_no, *canonical text columns).

    The first row of each sheet is its header.  Blank rows give nothing.
    """
    aliases = HEADER_ALIASES if aliases is None else aliases
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = _shared_strings(book)
        for sheet_name, member in _sheets(book):
            slots: dict[int, str] | None = None
            for row_no, cells in _sheet_rows(book.open(member), shared):
                if slots is None:
                    slots = {}
                    for idx, header in cells.items():
                        target = aliases.get(header.strip(), header.strip() if header.strip() in RAW_COLUMNS else None)
                        if target is not None:
                            slots[idx] = target
                    continue
                if not cells:
                    continue
                values: dict[str, str] = {}
                for idx, target in slots.items():
                    if idx in cells and target not in values:
                        values[target] = cells[idx]
                yield (name, sheet_name, row_no, *[values.get(c) for c in RAW_COLUMNS])


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            for number, part in enumerate(split_workbook(batch.column("content")[i].as_py())):
                yield pa.RecordBatch.from_arrays([batch.column("file_name").slice(i, 1), pa.array([number]), pa.array([part], pa.binary())], names=["file_name", "number", "content"])


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.name for f in SHEET_ROW_SCHEMA.fields]
    for batch in batches:
        for i in range(len(batch)):
            for rows in batched(decode_workbook(batch.column("file_name")[i].as_py(), batch.column("content")[i].as_py()), BATCH_ROWS):
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(col, type=pa.int64() if i == 2 else pa.string()) for i, col in enumerate(columns)],
                    names=names,
                )


def read_workbook_folder(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Workbook files of a folder as (file_name, modified_at, content) rows."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
    return files.load(folder).select(
        F.col("path").alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        "content",
    )


def workbook_rows(files: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every non-blank data row of every sheet of every workbook, as canonical text columns.

    Files, then sheets, are hash-distributed over tasks so that many decode in
    parallel: ``partitions`` tasks when given, otherwise as many as adaptive
    execution derives from the bytes shuffled (large ones stay apart, small
    ones share a task).
    """
    spread = lambda df, *keys: df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
    sheets = spread(files.select("file_name", "content"), "file_name").mapInArrow(_split_batches, "file_name string, number bigint, content binary")
    return spread(sheets, "file_name", "number").select("file_name", "content").mapInArrow(_decode_batches, SHEET_ROW_SCHEMA)
