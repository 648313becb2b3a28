"""Asset workbooks to the laptop and other-asset tables, and the asset views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.functions.cells import clean_cell, sheet_date, sheet_year, strip_text

LAPTOP_COLUMNS = [
    "asset_tag", "computer_name", "serial_number", "brand", "model", "assigned_to",
    "department", "site", "status", "lifecycle_stage", "purchase_date", "production_year",
    "delivery_date", "warranty_expiry", "notes",
]
OTHER_COLUMNS = ["file", "sheet", "row_no", "asset_id", "asset_type", "manufacturer", "model",
                 "serial_no", "location"]

# Laptop sheets in consolidation order.
DELIVERED = "Notebooks (Delivered)"
STOCK_SHEETS = ["Notebooks (Stock)", "Notebooks (Stock) (2)"]
MAINTENANCE = "Notebooks (Ext. Maintenance)"
DONATION = "Old Notebooks (Donation)"
LAPTOP_SHEETS = [DELIVERED, *STOCK_SHEETS, MAINTENANCE, DONATION]
OTHER_SHEETS = ["Others (Stock)", "Server Room", "Others"]
SERVER_ROOM = "Server Room"

# Header aliases per field and sheet, in priority order (compared trimmed and
# lower-cased).
DELIVERED_FIELDS = {
    "asset_id": ["Asset ID", "Asset Tag"],
    "computer_name": ["Computer Name"],
    "brand": ["Brand", "Manufacturer"],
    "model": ["Model"],
    "serial_number": ["Serial Number", "S/N"],
    "assigned_to": ["Associated to", "Assigned To", "User", "Employee"],
    "department": ["Department", "Dept"],
    "site": ["Location", "Site", "Country"],
    "status": ["Status"],
    "purchase_date": ["Purchase Date"],
    "production_year": ["Production Year"],
    "delivery_date": ["Given Date", "Delivery Date"],
    "warranty_expiry": ["Warranty Expiry", "Warranty"],
    "notes": ["Notes", "Remarks"],
}
STOCK_FIELDS = {
    "computer_name": ["Computer Name"],
    "serial_number": ["Serial Number", "S/N"],
    "brand": ["Brand", "Manufacturer"],
    "model": ["Model"],
    "site": ["Location", "Site"],
    "status": ["Status"],
    "notes": ["Condition", "Notes", "Remarks"],
}
MAINTENANCE_FIELDS = {
    "computer_name": ["Computer Name"],
    "tag_serial": ["Serial Number"],
    "serial_number": ["Serial Number", "S/N"],
    "brand": ["Brand"],
    "model": ["Model"],
    "site": ["Location"],
    "notes": ["State", "Notes"],
}
DONATION_FIELDS = {
    "serial_number": ["Serial Number", "S/N"],
    "brand": ["Brand"],
    "model": ["Model"],
    "notes": ["Notes", "Status"],
}
OTHER_FIELDS = {
    "asset_id": ["Asset ID", "Asset Tag"],
    "type": ["Type"],
    "manufacturer": ["Manufacturer", "Brand"],
    "model": ["Model"],
    "serial_no": ["Serial No", "Serial Number", "S/N"],
    "location": ["Location", "Site"],
}


def _position_column(aliases: list[str]) -> str:
    return "_p_" + "_".join("".join(ch if ch.isalnum() else "_" for ch in a.strip().lower())
                            for a in aliases)


def workbook_rows(rows: DataFrame, sheets: list[str], specs: list[dict[str, list[str]]]
                  ) -> DataFrame:
    """Data rows of the named sheets of ``.xlsx`` files, with cleaned cells and, per field,
    the cell positions to try.

    Row 0 of a sheet is its header. For every alias list of ``specs`` the header
    side (one row per sheet) lists the matching positions, first alias first;
    the data rows then only look those cells up. The header side is small, so
    the join is planned as a broadcast, and a hot sheet never lands in one task.
    """
    xlsx = rows.where(F.lower("file").endswith(".xlsx") & F.col("sheet").isin(sheets))
    header = F.transform("cells", lambda h: F.lower(strip_text(h)))
    alias_lists = {_position_column(a): a for spec in specs for a in spec.values()}

    def positions(aliases: list[str]) -> Column:
        idx = F.sequence(F.lit(0), F.greatest(F.size("_header") - 1, F.lit(0)))
        def matches(alias: str):
            name = F.lit(alias.strip().lower())
            return lambda i: F.get(F.col("_header"), i) == name

        found = [F.filter(idx, matches(a)) for a in aliases]
        return F.concat(*found) if len(found) > 1 else found[0]

    headers = (xlsx.where(F.col("row_no") == 0).select("file", "sheet", header.alias("_header"))
               .select("file", "sheet", *[positions(a).alias(n) for n, a in alias_lists.items()]))
    data = xlsx.where(F.col("row_no") > 0).withColumn(
        "_cells", F.transform("cells", clean_cell))
    return data.join(headers, ["file", "sheet"], "inner")


def field(aliases: list[str]) -> Column:
    """The first usable cell under the first matching header, trying aliases in order."""
    picked = F.transform(F.col(_position_column(aliases)), lambda i: F.get(F.col("_cells"), i))
    return F.get(F.filter(picked, lambda x: x.isNotNull()), 0)


def _null(kind: str = "string") -> Column:
    return F.lit(None).cast(kind)


def _laptop(frame: DataFrame, **cols: Column) -> DataFrame:
    defaults = {c: _null() for c in LAPTOP_COLUMNS}
    defaults.update(purchase_date=_null("date"), production_year=_null("int"),
                    delivery_date=_null("date"), warranty_expiry=_null("date"))
    defaults.update(cols)
    sheet_order = F.array_position(F.array(*[F.lit(x) for x in LAPTOP_SHEETS]), F.col("sheet"))
    return frame.select(*[defaults[c].alias(c) for c in LAPTOP_COLUMNS],
                        "file", sheet_order.alias("_sheet_order"), "row_no")


def consolidate_laptops(rows: DataFrame) -> DataFrame:
    """All laptop sheets as one record set with their sheet order, before de-duplication.

    Delivered rows keep a missing tag; rows of the other sheets need one.
    """
    rows = workbook_rows(rows, LAPTOP_SHEETS,
                         [DELIVERED_FIELDS, STOCK_FIELDS, MAINTENANCE_FIELDS, DONATION_FIELDS])
    d = lambda name: field(DELIVERED_FIELDS[name])
    delivered = _laptop(
        rows.where(F.col("sheet") == DELIVERED),
        asset_tag=F.coalesce(d("asset_id"), d("computer_name")),
        computer_name=d("computer_name"), serial_number=d("serial_number"),
        brand=d("brand"), model=d("model"), assigned_to=d("assigned_to"),
        department=d("department"), site=d("site"),
        status=F.coalesce(d("status"), F.lit("On Hand")),
        lifecycle_stage=F.lit("Delivered"),
        purchase_date=sheet_date(d("purchase_date")),
        production_year=sheet_year(d("production_year")),
        delivery_date=sheet_date(d("delivery_date")),
        warranty_expiry=sheet_date(d("warranty_expiry")),
        notes=d("notes"),
    )
    s = lambda name: field(STOCK_FIELDS[name])
    tag = F.coalesce(s("computer_name"), s("serial_number"))
    raw_status = F.lower(F.coalesce(s("status"), F.lit("")))
    stock = _laptop(
        rows.where(F.col("sheet").isin(STOCK_SHEETS)),
        asset_tag=tag, computer_name=tag, serial_number=s("serial_number"),
        brand=s("brand"), model=s("model"), site=s("site"),
        status=(F.when(raw_status.contains("not"), "Stock Not Ready")
                .when(raw_status.contains("ready"), "Stock Ready").otherwise("Stock")),
        lifecycle_stage=F.lit("Stock"), notes=s("notes"),
    )
    m = lambda name: field(MAINTENANCE_FIELDS[name])
    mtag = F.coalesce(m("computer_name"), m("tag_serial"))
    maintenance = _laptop(
        rows.where(F.col("sheet") == MAINTENANCE),
        asset_tag=mtag, computer_name=mtag, serial_number=m("serial_number"),
        brand=m("brand"), model=m("model"), site=m("site"),
        status=F.lit("Under Maintenance"), lifecycle_stage=F.lit("Maintenance"),
        notes=m("notes"),
    )
    o = lambda name: field(DONATION_FIELDS[name])
    donation = _laptop(
        rows.where(F.col("sheet") == DONATION),
        asset_tag=o("serial_number"), serial_number=o("serial_number"),
        brand=o("brand"), model=o("model"),
        status=F.lit("Donated"), lifecycle_stage=F.lit("Donated"), notes=o("notes"),
    )
    tagged = [x.where(F.col("asset_tag").isNotNull()) for x in (stock, maintenance, donation)]
    out = delivered
    for part in tagged:
        out = out.unionByName(part)
    return out


def dedupe_laptops(laptops: DataFrame) -> DataFrame:
    """The first record per (tag, serial), NULL read as '', by file, sheet order, row.

    One aggregation with ``min_by``: partial aggregation on each task keeps a
    key shared by many rows (for example rows without tag and serial) cheap.
    """
    order = F.struct("file", "_sheet_order", "row_no")
    rec = F.struct(*LAPTOP_COLUMNS)
    return (laptops.groupBy(F.coalesce("asset_tag", F.lit("")).alias("_k1"),
                            F.coalesce("serial_number", F.lit("")).alias("_k2"))
            .agg(F.min_by(rec, order).alias("_r"))
            .select("_r.*"))


def load_laptops(rows: DataFrame) -> DataFrame:
    """The ``assets_laptops`` snapshot from the workbook rows."""
    return dedupe_laptops(consolidate_laptops(rows))


def load_other_assets(rows: DataFrame) -> DataFrame:
    """The ``assets_other`` snapshot: every data row of the non-laptop sheets, typed."""
    r = workbook_rows(rows, OTHER_SHEETS, [OTHER_FIELDS])
    f = lambda name: field(OTHER_FIELDS[name])
    default_type = F.when(F.col("sheet") == SERVER_ROOM, "Server").otherwise("Network/Other")
    return r.select(
        "file", "sheet", "row_no",
        f("asset_id").alias("asset_id"),
        F.coalesce(f("type"), default_type).alias("asset_type"),
        f("manufacturer").alias("manufacturer"),
        f("model").alias("model"),
        f("serial_no").alias("serial_no"),
        f("location").alias("location"),
    )


def laptops_summary(laptops: DataFrame, as_of: dt.date) -> DataFrame:
    """Laptops per department, site, status and brand with warranty expiry counts."""
    today = F.lit(as_of)
    w = F.col("warranty_expiry")
    return laptops.groupBy("department", "site", "status", "brand").agg(
        F.count(F.lit(1)).alias("device_count"),
        F.count_if(w < today).alias("expired_warranty"),
        F.count_if(w.between(today, F.date_add(today, 90))).alias("expiring_90d"))


DEFAULT_STOCK_STATUSES = ("In Stock", "Stock", "Stock Ready", "Stock Not Ready")


def laptops_unassigned(laptops: DataFrame, statuses=DEFAULT_STOCK_STATUSES) -> DataFrame:
    """In-stock laptops with no assignee."""
    return laptops.where((F.col("assigned_to").isNull() | (F.col("assigned_to") == ""))
                         & F.col("status").isin(list(statuses)))


def asset_directory_match(laptops: DataFrame, computers: DataFrame) -> DataFrame:
    """Laptops matched to directory computers by tag, with or without hyphens.

    The two spellings of each tag become equi-join keys (distinct per laptop),
    the matches are joined, and the laptops are left-joined back so a laptop
    with no match gives one row.
    """
    # A laptop is identified by its de-duplication key, unique in the laptop
    # table, so both branches of the plan name the same laptop even if one is
    # recomputed after a lost task.
    lap = laptops.withColumn("_lap", F.struct(F.coalesce("asset_tag", F.lit("")).alias("t"),
                                              F.coalesce("serial_number", F.lit("")).alias("s")))
    keys = lap.select("_lap", F.explode(F.array_distinct(F.array(
        F.lower("asset_tag"), F.lower(F.regexp_replace("asset_tag", "-", ""))))).alias("_key"))
    comp = computers.select(F.lower("computer_name").alias("_key"),
                            F.col("computer_name").alias("ad_computer_name"),
                            F.col("os").alias("ad_os"), F.col("os_version").alias("ad_os_version"),
                            F.col("enabled").alias("ad_enabled"),
                            F.col("last_logon").alias("ad_last_logon"), F.col("ou").alias("ad_ou"))
    matches = (keys.join(comp, "_key", "inner").dropDuplicates(["_lap", "ad_computer_name"])
               .drop("_key"))
    joined = lap.join(matches, "_lap", "left")
    status = (F.when(F.col("ad_computer_name").isNull(), "No AD record")
              .when(F.col("ad_enabled") == F.lit(False), "Disabled in AD").otherwise("Matched"))
    return joined.select("asset_tag", "serial_number", "brand", "model", "assigned_to",
                         F.col("department").alias("asset_dept"), F.col("site").alias("asset_site"),
                         "ad_computer_name", "ad_os", "ad_os_version", "ad_enabled",
                         "ad_last_logon", "ad_ou", status.alias("match_status"))


def asset_load_summary(laptops: DataFrame, other: DataFrame) -> DataFrame:
    """Laptops per lifecycle stage and other assets per type."""
    stages = laptops.groupBy(F.lit("lifecycle_stage").alias("kind"),
                             F.col("lifecycle_stage").alias("value")).agg(
        F.count(F.lit(1)).alias("asset_count"))
    types = other.groupBy(F.lit("asset_type").alias("kind"), F.col("asset_type").alias("value")).agg(
        F.count(F.lit(1)).alias("asset_count"))
    return stages.unionByName(types)


# Reference SQL (DuckDB) over the landed sheet rows, stating what the loads return.
def _sql_strip(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _sql_clean(c: str) -> str:
    s = _sql_strip(c)
    tokens = ", ".join(f"'{t}'" for t in ["", "nan", "none", "nat", "n/a", "-", "null"])
    return f"(CASE WHEN {s} IS NULL OR lower({s}) IN ({tokens}) THEN NULL ELSE {s} END)"


def _sql_field(aliases: list[str]) -> str:
    picks = []
    for alias in aliases:
        a = alias.strip().lower()
        picks.append(f"list_filter(list_transform(generate_series(1, len(hdr)), lambda i: "
                     f"CASE WHEN hdr[i] = '{a}' THEN {_sql_clean('cells[i]')} END), "
                     f"lambda v: v IS NOT NULL)[1]")
    return picks[0] if len(picks) == 1 else f"coalesce({', '.join(picks)})"


def _sql_date(c: str) -> str:
    s = _sql_strip(c)
    fmts = "['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%d/%m/%Y', '%d/%m/%Y %H:%M:%S']"
    return f"CASE WHEN regexp_matches({s}, '^[0-9]') THEN CAST(try_strptime({s}, {fmts}) AS DATE) END"


def _sql_year(c: str) -> str:
    y = f"substr({_sql_strip(c)}, 1, 4)"
    return (f"CASE WHEN regexp_full_match({y}, '[0-9]{{4}}') AND CAST({y} AS INTEGER) "
            f"BETWEEN 2000 AND 2030 THEN CAST({y} AS INTEGER) END")


def _sql_sheet_rows(sheets: list[str]) -> str:
    names = ", ".join("'" + s.replace("'", "''") + "'" for s in sheets)
    return f"""
  SELECT d.file, d.sheet, d.row_no, d.cells, h.hdr
  FROM (SELECT * FROM sheet_rows WHERE lower(file) LIKE '%.xlsx' AND sheet IN ({names})) d
  JOIN (SELECT file, sheet, list_transform(cells, lambda c: lower({_sql_strip('c')})) AS hdr
        FROM sheet_rows WHERE lower(file) LIKE '%.xlsx' AND sheet IN ({names}) AND row_no = 0) h
    ON h.file = d.file AND h.sheet = d.sheet
  WHERE d.row_no > 0"""


def _sql_laptop_select(spec: dict[str, str]) -> str:
    cols = []
    for c in LAPTOP_COLUMNS:
        kind = {"purchase_date": "DATE", "delivery_date": "DATE", "warranty_expiry": "DATE",
                "production_year": "INTEGER"}.get(c, "VARCHAR")
        cols.append(f"{spec.get(c, f'CAST(NULL AS {kind})')} AS {c}")
    order = "list_position([" + ", ".join("'" + s + "'" for s in LAPTOP_SHEETS) + "], sheet)"
    return "SELECT " + ", ".join(cols) + f", file, {order} AS sheet_order, row_no"


def _laptops_sql() -> str:
    d = lambda n: _sql_field(DELIVERED_FIELDS[n])
    s = lambda n: _sql_field(STOCK_FIELDS[n])
    m = lambda n: _sql_field(MAINTENANCE_FIELDS[n])
    o = lambda n: _sql_field(DONATION_FIELDS[n])
    stock_status = f"lower(coalesce({s('status')}, ''))"
    delivered = _sql_laptop_select({
        "asset_tag": f"coalesce({d('asset_id')}, {d('computer_name')})",
        "computer_name": d("computer_name"), "serial_number": d("serial_number"),
        "brand": d("brand"), "model": d("model"), "assigned_to": d("assigned_to"),
        "department": d("department"), "site": d("site"),
        "status": f"coalesce({d('status')}, 'On Hand')", "lifecycle_stage": "'Delivered'",
        "purchase_date": _sql_date(d("purchase_date")),
        "production_year": _sql_year(d("production_year")),
        "delivery_date": _sql_date(d("delivery_date")),
        "warranty_expiry": _sql_date(d("warranty_expiry")), "notes": d("notes"),
    }) + f" FROM ({_sql_sheet_rows([DELIVERED])})"
    tag = f"coalesce({s('computer_name')}, {s('serial_number')})"
    stock = _sql_laptop_select({
        "asset_tag": tag, "computer_name": tag, "serial_number": s("serial_number"),
        "brand": s("brand"), "model": s("model"), "site": s("site"),
        "status": (f"CASE WHEN contains({stock_status}, 'not') THEN 'Stock Not Ready' "
                   f"WHEN contains({stock_status}, 'ready') THEN 'Stock Ready' ELSE 'Stock' END"),
        "lifecycle_stage": "'Stock'", "notes": s("notes"),
    }) + f" FROM ({_sql_sheet_rows(STOCK_SHEETS)})"
    mtag = f"coalesce({m('computer_name')}, {m('tag_serial')})"
    maintenance = _sql_laptop_select({
        "asset_tag": mtag, "computer_name": mtag, "serial_number": m("serial_number"),
        "brand": m("brand"), "model": m("model"), "site": m("site"),
        "status": "'Under Maintenance'", "lifecycle_stage": "'Maintenance'", "notes": m("notes"),
    }) + f" FROM ({_sql_sheet_rows([MAINTENANCE])})"
    donation = _sql_laptop_select({
        "asset_tag": o("serial_number"), "serial_number": o("serial_number"),
        "brand": o("brand"), "model": o("model"), "status": "'Donated'",
        "lifecycle_stage": "'Donated'", "notes": o("notes"),
    }) + f" FROM ({_sql_sheet_rows([DONATION])})"
    cols = ", ".join(LAPTOP_COLUMNS)
    return f"""
WITH all_rows AS (
  {delivered}
  UNION ALL SELECT * FROM ({stock}) WHERE asset_tag IS NOT NULL
  UNION ALL SELECT * FROM ({maintenance}) WHERE asset_tag IS NOT NULL
  UNION ALL SELECT * FROM ({donation}) WHERE asset_tag IS NOT NULL),
picked AS (SELECT arg_min({{{', '.join(f"'{c}': {c}" for c in LAPTOP_COLUMNS)}}},
                          (file, sheet_order, row_no)) AS r
           FROM all_rows GROUP BY coalesce(asset_tag, ''), coalesce(serial_number, ''))
SELECT {', '.join('r.' + c for c in LAPTOP_COLUMNS)} FROM picked
"""


def _other_sql() -> str:
    f = lambda n: _sql_field(OTHER_FIELDS[n])
    return f"""
SELECT file, sheet, row_no, {f('asset_id')} AS asset_id,
       coalesce({f('type')}, CASE WHEN sheet = 'Server Room' THEN 'Server' ELSE 'Network/Other' END)
         AS asset_type,
       {f('manufacturer')} AS manufacturer, {f('model')} AS model, {f('serial_no')} AS serial_no,
       {f('location')} AS location
FROM ({_sql_sheet_rows(OTHER_SHEETS)})
"""


LOAD_LAPTOPS_SQL = _laptops_sql()
LOAD_OTHER_ASSETS_SQL = _other_sql()

LAPTOPS_SUMMARY_SQL = f"""
SELECT department, site, status, brand, count(*) AS device_count,
       count(*) FILTER (WHERE warranty_expiry < DATE '2025-12-01') AS expired_warranty,
       count(*) FILTER (WHERE warranty_expiry BETWEEN DATE '2025-12-01'
                        AND DATE '2025-12-01' + INTERVAL 90 DAY) AS expiring_90d
FROM ({LOAD_LAPTOPS_SQL}) GROUP BY department, site, status, brand
"""

LAPTOPS_UNASSIGNED_SQL = f"""
SELECT asset_tag, computer_name, serial_number, brand, model, assigned_to, department, site,
       status, lifecycle_stage
FROM ({LOAD_LAPTOPS_SQL})
WHERE (assigned_to IS NULL OR assigned_to = '')
  AND status IN ('In Stock', 'Stock', 'Stock Ready', 'Stock Not Ready')
"""

ASSET_LOAD_SUMMARY_SQL = f"""
WITH c AS (SELECT 'lifecycle_stage' AS kind, lifecycle_stage AS value, count(*) AS asset_count
           FROM ({LOAD_LAPTOPS_SQL}) GROUP BY 2
           UNION ALL
           SELECT 'asset_type', asset_type, count(*) FROM ({LOAD_OTHER_ASSETS_SQL}) GROUP BY 2)
SELECT kind, value, asset_count,
       CAST(row_number() OVER (PARTITION BY kind ORDER BY asset_count DESC, value ASC) AS INTEGER)
         AS rank
FROM c
"""

ASSET_KPIS_SQL = f"""
WITH l AS ({LOAD_LAPTOPS_SQL})
SELECT count(*) FILTER (WHERE lower(status) = 'on hand') AS laptops_delivered,
       count(*) FILTER (WHERE lower(status) = 'stock ready') AS laptops_in_stock_ready,
       count(*) FILTER (WHERE lower(lifecycle_stage) IN ('external maintenance', 'maintenance'))
         AS laptops_under_maintenance,
       count(*) FILTER (WHERE lower(lifecycle_stage) = 'scrapped') AS laptops_scrapped,
       count(*) FILTER (WHERE lower(lifecycle_stage) = 'donated') AS laptops_donated,
       count(*) FILTER (WHERE production_year <= 2020) AS devices_critical_age,
       count(*) FILTER (WHERE production_year BETWEEN 2021 AND 2022) AS devices_aging,
       count(*) FILTER (WHERE production_year BETWEEN 2023 AND 2024) AS devices_active,
       count(*) FILTER (WHERE lower(site) = 'egypt') AS egypt_laptops,
       count(*) FILTER (WHERE lower(site) = 'ksa') AS ksa_laptops,
       CASE WHEN count(*) FILTER (WHERE lower(status) = 'on hand') = 0 THEN 0.0
            ELSE 100.0 * count(*) FILTER (WHERE production_year <= 2020)
                 / count(*) FILTER (WHERE lower(status) = 'on hand') END AS asset_refresh_urgency_pct
FROM l
"""


def _match_sql() -> str:
    from opslake.plans.directory import LOAD_DIRECTORY_COMPUTERS_SQL

    return f"""
WITH l AS ({LOAD_LAPTOPS_SQL}), c AS ({LOAD_DIRECTORY_COMPUTERS_SQL})
SELECT l.asset_tag, l.serial_number, l.brand, l.model, l.assigned_to, l.department AS asset_dept,
       l.site AS asset_site, c.computer_name AS ad_computer_name, c.os AS ad_os,
       c.os_version AS ad_os_version, c.enabled AS ad_enabled, c.last_logon AS ad_last_logon,
       c.ou AS ad_ou,
       CASE WHEN c.computer_name IS NULL THEN 'No AD record'
            WHEN c.enabled = false THEN 'Disabled in AD' ELSE 'Matched' END AS match_status
FROM l LEFT JOIN c ON lower(c.computer_name) = lower(l.asset_tag)
                   OR lower(c.computer_name) = lower(replace(l.asset_tag, '-', ''))
"""


ASSET_DIRECTORY_MATCH_SQL = _match_sql()
