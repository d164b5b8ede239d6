"""Reading spreadsheet workbooks (.xlsx) into the census cell table.

Each workbook is one file of the folder; Spark reads the files as binary
and parses each in its own task (a workbook cannot be split).  The output
has one row per spreadsheet row, empty rows included:
``workbook, sheet, sheet_pos, row_num (0-based), c1..c<width>`` as text,
NULL when a cell is empty.  Sheets are listed in workbook order, with the
names the workbook gives them (so a sheet named "6" need not be the sixth).
"""

from __future__ import annotations

import io
import re
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    """Concatenated text of a string item (plain or rich-text runs)."""
    return "".join(t.text or "" for t in node.iter(f"{MAIN}t"))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.iter(f"{MAIN}si")]


def _sheets(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.iter(f"{PKG_REL}Relationship")}
    out = []
    for s in wb.iter(f"{MAIN}sheet"):
        t = target[s.get(f"{REL}id")]
        path = t.lstrip("/") if t.startswith("/") else "xl/" + t
        out.append((s.get("name"), path))
    return out


def parse_workbook(name: str, content: bytes, width: int) -> list[tuple]:
    """Rows of every sheet of one workbook: (workbook, sheet, pos, row, c1..)."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    strings = _shared_strings(zf)
    rows = []
    for pos, (sheet, part) in enumerate(_sheets(zf)):
        root = ElementTree.fromstring(zf.read(part))
        cells: dict[int, dict[int, str]] = {}
        last = -1
        for row in root.iter(f"{MAIN}row"):
            r_attr = row.get("r")
            r = int(r_attr) - 1 if r_attr else last + 1
            last = r
            for col_pos, c in enumerate(row.iter(f"{MAIN}c")):
                ref = _CELL_REF.match(c.get("r") or "")
                col = _column_index(ref.group(1)) if ref else col_pos
                kind = c.get("t")
                if kind == "inlineStr":
                    node = c.find(f"{MAIN}is")
                    value = _text(node) if node is not None else None
                else:
                    v = c.find(f"{MAIN}v")
                    value = v.text if v is not None else None
                    if kind == "s" and value is not None:
                        value = strings[int(value)]
                    elif kind == "b" and value is not None:
                        value = "TRUE" if value == "1" else "FALSE"
                if value is not None and value != "":
                    cells.setdefault(r, {})[col] = value
        for r in range(last + 1):
            got = cells.get(r, {})
            rows.append((name, sheet, pos, r, *[got.get(i) for i in range(width)]))
    return rows


def read_workbooks(spark: SparkSession, path: str, width: int = 8,
                   glob: str = "*.xlsx") -> DataFrame:
    """The cell table of every workbook directly in ``path``."""
    cols = ", ".join(f"c{i} string" for i in range(1, width + 1))
    schema = f"workbook string, sheet string, sheet_pos int, row_num int, {cols}"
    names = ["workbook", "sheet", "sheet_pos", "row_num"] + [f"c{i}" for i in range(1, width + 1)]

    def run(batches):
        for pdf in batches:
            out = []
            for file_name, content in zip(pdf["name"], pdf["content"]):
                out.extend(parse_workbook(file_name, bytes(content), width))
            yield pd.DataFrame(out, columns=names).astype(
                {"sheet_pos": "int32", "row_num": "int32"}) if out else pd.DataFrame(
                {n: pd.Series([], dtype="int32" if n in ("sheet_pos", "row_num") else object)
                 for n in names})

    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
             .select(F.regexp_extract("path", r"([^/]+)$", 1).alias("name"), "content"))
    return files.mapInPandas(run, schema)
