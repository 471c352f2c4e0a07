"""Scanning a folder of .xlsx workbooks into rows.

Files are read as binary rows and parsed in tasks (``mapInPandas``) with the
standard library's zip and XML modules, so many workbooks spread over the
cluster.  The first sheet's first row is the header; cells come out as text
in a long table that callers pivot or cast.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import xml.etree.ElementTree as ET
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
CELL_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("row", T.IntegerType()),
                            T.StructField("column", T.StringType()), T.StructField("value", T.StringType())])


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


class Number(str):
    """The text of a number cell; dates are such cells too."""


def first_sheet(archive: zipfile.ZipFile) -> str:
    """The part that holds the sheet which the workbook lists first."""
    names = archive.namelist()
    if "xl/workbook.xml" in names and "xl/_rels/workbook.xml.rels" in names:
        sheet = ET.fromstring(archive.read("xl/workbook.xml")).find("m:sheets/m:sheet", _NS)
        parts = {r.get("Id"): r.get("Target") for r in ET.fromstring(archive.read("xl/_rels/workbook.xml.rels"))}
        target = parts[sheet.get("{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id")]
        return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    return sorted(n for n in names if re.match(r"xl/worksheets/sheet\d+\.xml$", n))[0]


def parse_first_sheet(content: bytes) -> list[list[str | None]]:
    """Rows of the first worksheet as text, shared strings resolved; number cells are of type ``Number``."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        sheet = ET.fromstring(z.read(first_sheet(z)))
    rows = []
    for r in sheet.iter(f"{{{_NS['m']}}}row"):
        cells = {}
        for c in r.findall("m:c", _NS):
            v = c.find("m:v", _NS)
            inline = c.find("m:is", _NS)
            kind = c.get("t")
            if kind == "s" and v is not None:
                text = shared[int(v.text)]
            elif kind == "inlineStr" and inline is not None:
                text = "".join(t.text or "" for t in inline.iter(f"{{{_NS['m']}}}t"))
            else:
                text = v.text if v is not None else None
                text = Number(text) if text is not None and kind in (None, "n") else text
            cells[_col_index(c.get("r"))] = text
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, row, column, value)`` for every data cell of every ``.xlsx`` under ``folder``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option(
        "recursiveFileLookup", "true").load(folder).select("path", "content")

    def parse(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = parse_first_sheet(bytes(content))
                if not rows:
                    continue
                header = [h if h is not None else f"column_{i}" for i, h in enumerate(rows[0])]
                for n, row in enumerate(rows[1:], start=1):
                    for i, name in enumerate(header):
                        out.append((path, n, name, row[i] if i < len(row) else None))
            yield pd.DataFrame(out, columns=[f.name for f in CELL_SCHEMA.fields])

    return files.mapInPandas(parse, CELL_SCHEMA)


def named_rows(content: bytes, columns: list[str], date_column: str) -> list[tuple[int, list[str | None]]]:
    """Row numbers and the values of ``columns`` (null if absent) below the header; date cells become ISO text.

    Header text is trimmed, in lower case and with ``_`` for spaces; of equal names the first counts.
    """
    rows = parse_first_sheet(content)
    header = [(h or "").strip().lower().replace(" ", "_") for h in rows[0]] if rows else []
    places = [header.index(c) if c in header else -1 for c in columns]
    out = []
    for number, row in enumerate(rows[1:], start=2):
        values = [row[i] if 0 <= i < len(row) else None for i in places]
        day = columns.index(date_column)
        if isinstance(values[day], Number):  # days since the end of 1899
            values[day] = (dt.date(1899, 12, 30) + dt.timedelta(days=int(float(values[day])))).isoformat()
        out.append((number, values))
    return out


def workbook_rows(files: DataFrame, columns: list[str], date_column: str) -> DataFrame:
    """All rows of the workbooks in ``files`` (``file_name``, ``delivered_at``, ``content``), with ``columns`` as text.

    A file that cannot be read gives one row with ``unreadable`` true and no values.  Files are parsed in parallel.
    """
    schema = T.StructType([files.schema["file_name"], files.schema["delivered_at"], T.StructField("row", T.IntegerType()),
                           T.StructField("unreadable", T.BooleanType()), *(T.StructField(c, T.StringType()) for c in columns)])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for name, delivered, content in pdf.itertuples(index=False):
                try:
                    found = [(name, delivered, number, False, *values) for number, values in named_rows(bytes(content), columns, date_column)]
                except (zipfile.BadZipFile, zlib.error, ET.ParseError, KeyError, IndexError, ValueError, AttributeError, OverflowError, EOFError):
                    found = [(name, delivered, None, True, *[None] * len(columns))]
                yield pd.DataFrame(found, columns=schema.names).astype({"row": "Int32"})

    return files.select("file_name", "delivered_at", "content").mapInPandas(parse, schema)
