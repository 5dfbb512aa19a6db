"""Reading one named worksheet from every ``.xlsx`` workbook in a folder.

Spark lists and reads the files (``binaryFile``), so the workbooks are spread over
executors, one file per row. Each task opens its workbooks with ``zipfile`` and streams the
worksheet XML with ``iterparse``, so memory stays bounded by one row and the shared-string
table. Cells are returned as the text written in them: shared strings, inline strings
(including rich-text runs) and the stored value of number, boolean or formula cells. Cells
missing from a row are NULL.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

#: Rows handed back to Spark at a time, so one large worksheet never becomes one huge batch.
ROWS_PER_CHUNK = 50_000

_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


def column_index(letters: str) -> int:
    """Zero-based column index of a column name such as ``A`` or ``AB``."""
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _text_of(element: ET.Element) -> str:
    """Concatenated text of the ``t`` elements of a string item, skipping phonetic runs."""
    parts = []
    for child in element:
        if child.tag == _q("t"):
            parts.append(child.text or "")
        elif child.tag == _q("r"):
            parts.extend(t.text or "" for t in child.iter(_q("t")))
    return "".join(parts)


def _shared_strings(book: zipfile.ZipFile, path: str | None) -> list[str]:
    if not path or path not in book.namelist():
        return []
    strings = []
    with book.open(path) as handle:
        for _, element in ET.iterparse(handle):
            if element.tag == _q("si"):
                strings.append(_text_of(element))
                element.clear()
    return strings


def _sheet_paths(book: zipfile.ZipFile) -> tuple[dict[str, str], str | None]:
    """Worksheet name to part path, and the shared-strings part path."""
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {}
    shared = None
    for rel in rels.iter(f"{{{PACKAGE_REL_NS}}}Relationship"):
        target = rel.get("Target", "")
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        targets[rel.get("Id")] = path
        if rel.get("Type", "").endswith("/sharedStrings"):
            shared = path
    sheets = {}
    for sheet in workbook.iter(_q("sheet")):
        sheets[sheet.get("name")] = targets.get(sheet.get(f"{{{REL_NS}}}id"))
    return sheets, shared


def _cell_text(cell: ET.Element, shared: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        inline = cell.find(_q("is"))
        return None if inline is None else _text_of(inline)
    value = cell.find(_q("v"))
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    return value.text


def read_sheet_rows(content: bytes, sheet: str) -> Iterator[tuple[int, dict[int, str]]]:
    """(row number, {column index: text}) for each row of one worksheet of a workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        sheets, shared_path = _sheet_paths(book)
        part = sheets.get(sheet)
        if part is None or part not in book.namelist():
            return
        shared = _shared_strings(book, shared_path)
        with book.open(part) as handle:
            row_no = 0
            for _, element in ET.iterparse(handle):
                if element.tag != _q("row"):
                    continue
                row_no = int(element.get("r", row_no + 1))
                cells = {}
                col = -1
                for cell in element.iter(_q("c")):
                    ref = _CELL_REF.match(cell.get("r", ""))
                    col = column_index(ref.group(1)) if ref else col + 1
                    text = _cell_text(cell, shared)
                    if text is not None:
                        cells[col] = text
                yield row_no, cells
                element.clear()


def workbook_rows(content: bytes, sheet: str, columns: Sequence[str]) -> Iterator[tuple[int, list[str | None]]]:
    """Data rows below the header of ``sheet``: the values under the header names ``columns``.

    Rows where every requested column is empty are skipped.
    """
    header: dict[str, int] | None = None
    for row_no, cells in read_sheet_rows(content, sheet):
        if header is None:
            if row_no != 1:
                return
            header = {text: col for col, text in cells.items()}
            continue
        values = [cells.get(header[c]) if c in header else None for c in columns]
        if any(v is not None for v in values):
            yield row_no, values


def scan_workbooks(
    spark: SparkSession,
    folder: str,
    sheet: str,
    columns: Sequence[str],
    pattern: str = "*.xlsx",
) -> DataFrame:
    """One row per non-blank data row of ``sheet`` in every workbook of ``folder``.

    Returns ``workbook`` (the file name), ``row_no`` and the requested ``columns`` as text,
    empty cells as NULL. Workbooks without that worksheet contribute nothing.
    """
    out_schema = T.StructType(
        [T.StructField("workbook", T.StringType()), T.StructField("row_no", T.IntegerType())]
        + [T.StructField(c, T.StringType()) for c in columns]
    )
    wanted = list(columns)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                name = posixpath.basename(str(path))
                chunk: list[list] = []
                for row_no, values in workbook_rows(bytes(content), sheet, wanted):
                    chunk.append([name, row_no, *values])
                    if len(chunk) >= ROWS_PER_CHUNK:
                        yield pd.DataFrame(chunk, columns=out_schema.fieldNames())
                        chunk = []
                if chunk:
                    yield pd.DataFrame(chunk, columns=out_schema.fieldNames())

    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return files.select("path", "content").mapInPandas(parse, out_schema)


def ingest_manufacturer_workbooks(spark: SparkSession, folder: str, sheet: str = "Fabricantes") -> DataFrame:
    """The manufacturer worksheet of every workbook in ``folder`` as text rows."""
    return scan_workbooks(spark, folder, sheet, ["sku", "manufacturer", "note"])
