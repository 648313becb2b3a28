"""Readers for raw file landings: API pages, threat reports and asset workbooks.

Each reader turns a folder of files into the table shape the loads read:
records for API pages, and ``(file, sheet, row_no, cells)`` for reports and
workbooks, with every row at its position so first-wins de-duplication and
header detection can rely on it.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opslake.plans.directory import user_entries
from opslake.functions.directory import has_class
from opslake.sources.landing import read_landing

SHEET_ROWS = "file string, sheet string, row_no int, cells array<string>"


def read_api_pages(spark: SparkSession, path: str, envelope: str, record_schema: str) -> DataFrame:
    """Landed API pages (one JSON document per file) to one row per record.

    ``envelope`` names the array holding the records (``value``, ``requests`` or
    ``result``); pages that carry an ``error`` are rejected. Records are
    decoded with ``record_schema``; nothing is inferred.
    """
    schema = f"`{envelope}` array<struct<{record_schema}>>, error string"
    pages = spark.read.schema(schema).option("multiLine", "true").json(path)
    return (pages.where(F.col("error").isNull())
            .select(F.explode(F.col(f"`{envelope}`")).alias("_r"))
            .select("_r.*"))


def read_directory_entries(spark: SparkSession, path: str, object_class: str) -> DataFrame:
    """Landed directory entries of one class: user, group, organizationalUnit or computer.

    Users exclude computers, whose classes also hold ``user``.
    """
    entries = read_landing(spark, path, "directory_entries")
    if object_class.lower() == "user":
        return user_entries(entries)
    return entries.where(has_class(object_class))


_REPORT_SCHEMA = (
    "`_ss:Name` string, Table struct<Row: array<struct<`_ss:Index`: long, "
    "Cell: array<struct<`_ss:Index`: long, Data: struct<_VALUE: string>>>>>>"
)


def _dense_cells(cells: Column) -> Column:
    """Cells at their positions: ``ss:Index`` moves a cell, later cells follow it."""
    start = F.struct(F.lit(0).cast("long").alias("pos"),
                     F.array().cast("array<struct<pos:long,v:string>>").alias("out"))

    def step(acc, cell):
        pos = F.coalesce(cell["_ss:Index"], acc["pos"] + 1)
        entry = F.struct(pos.alias("pos"), cell["Data"]["_VALUE"].alias("v"))
        return F.struct(pos.alias("pos"), F.concat(acc["out"], F.array(entry)).alias("out"))

    placed = F.aggregate(F.coalesce(cells, F.array()), start, step)["out"]
    by_pos = F.map_from_entries(placed)
    width = F.coalesce(F.array_max(F.transform(placed, lambda e: e["pos"])), F.lit(0).cast("long"))
    return F.when(width > 0, F.transform(F.sequence(F.lit(1).cast("long"), width),
                                         lambda p: F.coalesce(F.element_at(by_pos, p), F.lit(""))))\
        .otherwise(F.array().cast("array<string>"))


def read_report_rows(spark: SparkSession, path: str) -> DataFrame:
    """A folder of SpreadsheetML reports to ``(file, sheet, row_no, cells)``.

    Cells honour ``ss:Index``; empty rows keep their position with no cells.
    Sheets are ``Summary`` and ``Details``; a report with neither name has its
    first two sheets read as those.
    """
    sheets = (spark.read.format("xml").option("rowTag", "Worksheet").schema(_REPORT_SCHEMA)
              .load(path)
              .select(F.col("_metadata.file_name").alias("file"),
                      F.col("`_ss:Name`").alias("sheet"),
                      F.monotonically_increasing_id().alias("_order"),
                      F.col("Table.Row").alias("_rows")))
    # Sheet order and naming are read in one pass per file (a window, no join
    # back), so the scan order they rely on is taken once.
    per_file = Window.partitionBy("file")
    joined = sheets.select(
        "file", "sheet", "_rows",
        F.max(F.col("sheet").isin("Summary", "Details").cast("int")).over(per_file).alias("_named"),
        F.row_number().over(per_file.orderBy("_order")).alias("_pos"))
    sheet = (F.when(F.col("_named") > 0, F.col("sheet"))
             .when(F.col("_pos") == 1, F.lit("Summary"))
             .when(F.col("_pos") == 2, F.lit("Details")))
    rows = joined.select("file", sheet.alias("sheet"), F.posexplode_outer("_rows").alias("_i", "_row"))
    # A row without an index follows the one before it: its distance to the last
    # indexed row counts on from that row's place.
    index = F.col("_row")["_ss:Index"]
    so_far = Window.partitionBy("file", "sheet").orderBy("_i")
    shift = F.last(index - 1 - F.col("_i"), ignorenulls=True).over(so_far)
    rows = rows.withColumn("_shift", F.coalesce(shift, F.lit(0)))
    return (rows.where(F.col("sheet").isin("Summary", "Details") & F.col("_row").isNotNull())
            .select("file", "sheet", (F.col("_i") + F.col("_shift")).cast("int").alias("row_no"),
                    _dense_cells(F.col("_row")["Cell"]).alias("cells")))


_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Built-in number formats that display dates.
_DATE_FORMATS = set(range(14, 23)) | {45, 46, 47}


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")) for f in root.iterfind("m:numFmts/m:numFmt", _NS)
              if re.search(r"[dmy]", re.sub(r'"[^"]*"|\[[^\]]*\]', "", f.get("formatCode", "")),
                           re.I)}
    styles = root.find("m:cellXfs", _NS)
    out = set()
    for i, xf in enumerate(styles.iterfind("m:xf", _NS) if styles is not None else []):
        fmt = int(xf.get("numFmtId", "0"))
        if fmt in _DATE_FORMATS or fmt in custom:
            out.add(i)
    return out


def _display(value: str, is_date: bool) -> str:
    if is_date:
        try:
            stamp = pd.Timestamp("1899-12-30") + pd.to_timedelta(float(value), unit="D")
            return stamp.round("s").strftime("%Y-%m-%d %H:%M:%S")
        except (ValueError, OverflowError):
            return value
    if re.fullmatch(r"-?\d+\.0+", value):
        return value.split(".")[0]
    return value


def workbook_rows(name: str, content: bytes) -> Iterator[tuple[str, str, int, list[str]]]:
    """Every row of one ``.xlsx`` workbook as (file, sheet, row_no, cells as displayed)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iterfind("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        dates = _date_styles(z)
        book = ET.fromstring(z.read("xl/workbook.xml"))
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.iterfind("p:Relationship", _NS)}
        for sheet in book.iterfind("m:sheets/m:sheet", _NS):
            target = targets[sheet.get(f"{{{_NS['r']}}}id")].lstrip("/")
            target = target if target.startswith("xl/") else f"xl/{target}"
            root = ET.fromstring(z.read(target))
            for i, row in enumerate(root.iterfind("m:sheetData/m:row", _NS)):
                row_no = int(row.get("r", i + 1)) - 1
                values: dict[int, str] = {}
                for pos, c in enumerate(row.iterfind("m:c", _NS)):
                    col = _column_index(c.get("r")) if c.get("r") else pos
                    kind = c.get("t")
                    v = c.find("m:v", _NS)
                    if kind == "s" and v is not None:
                        text = shared[int(v.text)]
                    elif kind == "inlineStr":
                        text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
                    elif kind == "b" and v is not None:
                        text = "True" if v.text == "1" else "False"
                    elif v is not None and v.text is not None:
                        text = _display(v.text, int(c.get("s", "0")) in dates and kind != "str")
                    else:
                        text = ""
                    values[col] = text
                width = max(values) + 1 if values else 0
                yield name, sheet.get("name"), row_no, [values.get(k, "") for k in range(width)]


def read_workbook_rows(spark: SparkSession, path: str) -> DataFrame:
    """A folder of ``.xlsx`` workbooks to ``(file, sheet, row_no, cells)``.

    Files are read as binary content and unpacked on the executors, one workbook
    per task input, with Arrow batches in and out; the first row of a sheet is
    its header. Numbers show as text (whole numbers without ``.0``), and
    date-formatted cells as ``yyyy-MM-dd HH:mm:ss``.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
             .select(F.col("path"), F.col("content")))

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [r for p, c in zip(batch["path"], batch["content"])
                   for r in workbook_rows(p.rsplit("/", 1)[-1], bytes(c))]
            yield pd.DataFrame(out, columns=["file", "sheet", "row_no", "cells"])

    return files.mapInPandas(unpack, SHEET_ROWS)
