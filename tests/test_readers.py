"""Raw file readers: workbooks, SpreadsheetML reports and API pages, on made-up files."""

from __future__ import annotations

import json
import os
import tempfile
import zipfile

from opslake.plans import assets, threats
from opslake.sources.files import (read_api_pages, read_directory_entries, read_report_rows,
                                   read_workbook_rows)

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def write_xlsx(path, sheets):
    """A minimal workbook; ``sheets`` maps names to rows of (ref, value, kind, style)."""
    strings, sheet_xml = [], {}
    for name, rows in sheets.items():
        out = []
        for r, cells in enumerate(rows, start=1):
            cs = []
            for ref, value, kind, style in cells:
                s = f' s="{style}"' if style else ""
                if kind == "s":
                    strings.append(value)
                    cs.append(f'<c r="{ref}{r}" t="s"{s}><v>{len(strings) - 1}</v></c>')
                else:
                    cs.append(f'<c r="{ref}{r}"{s}><v>{value}</v></c>')
            out.append(f'<row r="{r}">{"".join(cs)}</row>')
        sheet_xml[name] = f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(out)}</sheetData></worksheet>'
    with zipfile.ZipFile(path, "w") as z:
        entries = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>'
                          for i, n in enumerate(sheet_xml, start=1))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{entries}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml" Type="x"/>'
                       for i in range(1, len(sheet_xml) + 1))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        for i, xml in enumerate(sheet_xml.values(), start=1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", xml)
        sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><cellXfs count="2">'
                                     '<xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')


def test_workbook_rows_feed_the_laptop_load(spark):
    folder = tempfile.mkdtemp(prefix="opslake-xlsx-")
    # Made-up asset workbook for the test.
    write_xlsx(os.path.join(folder, "assets_test.xlsx"), {
        "Notebooks (Delivered)": [
            [("A", " Asset Tag ", "s", 0), ("B", "S/N", "s", 0), ("C", "User", "s", 0),
             ("D", "Production Year", "s", 0), ("E", "Given Date", "s", 0)],
            [("A", "LT-1", "s", 0), ("B", "SN1", "s", 0), ("C", "Ann Example", "s", 0),
             ("D", "2021.0", "n", 0), ("E", "44259", "n", 1)],
            [("B", "SN2", "s", 0), ("D", "nan", "s", 0)],
        ],
        "Others": [[("A", "Asset Tag", "s", 0), ("C", "Type", "s", 0)],
                   [("A", "AS-1", "s", 0), ("C", "Printer", "s", 0)]],
    })
    rows = read_workbook_rows(spark, folder)
    got = {(r["sheet"], r["row_no"]): r["cells"] for r in rows.collect()}
    assert got[("Notebooks (Delivered)", 1)] == ["LT-1", "SN1", "Ann Example", "2021",
                                                 "2021-03-04 00:00:00"]
    assert got[("Notebooks (Delivered)", 2)] == ["", "SN2", "", "nan"]
    assert got[("Others", 0)] == ["Asset Tag", "", "Type"]
    laptops = {r["serial_number"]: r for r in assets.load_laptops(rows).collect()}
    assert laptops["SN1"]["asset_tag"] == "LT-1" and laptops["SN1"]["production_year"] == 2021
    assert str(laptops["SN1"]["delivery_date"]) == "2021-03-04"
    assert laptops["SN2"]["asset_tag"] is None and laptops["SN2"]["status"] == "On Hand"
    other = assets.load_other_assets(rows).collect()
    assert [(r["asset_id"], r["asset_type"]) for r in other] == [("AS-1", "Printer")]


REPORT = """<?xml version="1.0"?>
<Workbook xmlns="urn:schemas-microsoft-com:office:spreadsheet"
 xmlns:ss="urn:schemas-microsoft-com:office:spreadsheet">
 <Worksheet ss:Name="Sheet A"><Table>
  <Row><Cell><Data ss:Type="String">Summary of users with the most threats</Data></Cell></Row>
  <Row/>
  <Row><Cell><Data ss:Type="String">Account</Data></Cell><Cell><Data ss:Type="String">Dangerous objects</Data></Cell><Cell><Data ss:Type="String">Threats</Data></Cell></Row>
  <Row><Cell><Data ss:Type="String">CORP\\Ann</Data></Cell><Cell ss:Index="3"><Data ss:Type="Number">4</Data></Cell></Row>
 </Table></Worksheet>
 <Worksheet ss:Name="Sheet B"><Table>
  <Row><Cell><Data ss:Type="String">Device</Data></Cell><Cell><Data ss:Type="String">Detected at</Data></Cell></Row>
  <Row><Cell><Data ss:Type="String">LT-9</Data></Cell><Cell><Data ss:Type="String">9/11/2025 5:55:28</Data></Cell></Row>
 </Table></Worksheet>
</Workbook>
"""


def test_report_rows_honour_cell_index_and_sheet_fallback(spark):
    folder = tempfile.mkdtemp(prefix="opslake-xml-")
    # Made-up threat report for the test.
    with open(os.path.join(folder, "threats_test.xml"), "w") as f:
        f.write(REPORT)
    rows = read_report_rows(spark, folder)
    got = {(r["sheet"], r["row_no"]): r["cells"] for r in rows.collect()}
    assert got[("Summary", 1)] == []
    assert got[("Summary", 3)] == ["CORP\\Ann", "", "4"]
    assert got[("Details", 1)] == ["LT-9", "9/11/2025 5:55:28"]
    summary = threats.threat_summary_table(rows).collect()
    assert [(r["account"], r["username"], r["dangerous_objects"], r["threats_detected"])
            for r in summary] == [("CORP\\Ann", "ann", 0, 4)]
    events = threats.normalize_threat_events(rows).collect()
    assert [(r["account"], str(r["detected_at"])) for r in events] == [("LT-9", "2025-11-09 05:55:28")]


def test_api_pages_reject_error_pages(spark):
    folder = tempfile.mkdtemp(prefix="opslake-api-")
    # Made-up API pages for the test.
    with open(os.path.join(folder, "p1.json"), "w") as f:
        json.dump({"value": [{"roleid": "R1", "name": "Admin"}, {"roleid": "R2", "name": "User"}]}, f)
    with open(os.path.join(folder, "p2.json"), "w") as f:
        json.dump({"error": "throttled", "value": [{"roleid": "R3", "name": "x"}]}, f)
    records = read_api_pages(spark, folder, "value", "roleid string, name string")
    assert sorted(r["roleid"] for r in records.collect()) == ["R1", "R2"]


def test_directory_entries_by_class(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    users = read_directory_entries(spark, path, "user")
    computers = read_directory_entries(spark, path, "computer")
    assert users.count() > 0 and computers.count() > 0
    assert users.join(computers, "dn", "inner").count() == 0
