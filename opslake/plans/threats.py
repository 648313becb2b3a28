"""Threat reports (Summary and Details sheets) to per-account totals and detection events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.functions.cells import report_timestamp, strip_text, whole_number
from opslake.operators.merge import strip_order, upsert_latest

# First-cell texts that mark a header row.
HEADER_WORDS = ["account", "device", "host", "computer", "virtual administration server"]
# Words of title rows, which are never taken as the header by the fallback rule.
TITLE_WORDS = ["kaspersky", "report", "period"]

# Header candidates per field, in priority order; a field's column is the
# leftmost lower-cased header containing its first matching candidate.
SUMMARY_FIELDS = {
    "account": ["account", "device", "host"],
    "dangerous": ["dangerous"],
    "devices_infected": ["devices infected"],
    "groups": ["groups"],
    "threats": ["threats"],
    "first": ["first"],
    "last": ["last"],
}
DETAIL_FIELDS = {
    "account": ["account"],
    "group": ["group"],
    "device": ["device", "host", "computer"],
    "detected_at": ["detected at", "detect"],
    "detected_object": ["detected object", "object name"],
    "file_path": ["path"],
    "object_type": ["object type", "type"],
    "action": ["action"],
    "application": ["application"],
    "ip_address": ["ip address"],
}

SUMMARY_COLUMNS = ["account", "username", "dangerous_objects", "devices_infected",
                   "groups_infected", "threats_detected", "first_blocked_at", "last_blocked_at"]
EVENT_COLUMNS = ["file", "sheet", "row_no", "account", "username", "group_name", "device_name",
                 "detected_at", "detected_object", "action_detail", "file_path", "object_type",
                 "application", "ip_address"]


def report_rows(rows: DataFrame, sheet: str) -> DataFrame:
    """Non-empty rows of one sheet of the ``.xml`` reports, cells trimmed (empty -> NULL)."""
    trimmed = F.transform("cells", lambda c: F.nullif(strip_text(c), F.lit("")))
    return (rows.where(F.lower("file").endswith(".xml") & (F.col("sheet") == sheet))
            .select("file", "sheet", "row_no", trimmed.alias("cells"))
            .where(F.exists("cells", lambda c: c.isNotNull())))


def detect_header(rows: DataFrame) -> DataFrame:
    """The header row of each (file, sheet) and its lower-cased header texts.

    First choice: a row whose first cell is a header word, or with a cell equal
    to ``device`` or ``account``. Else the first row with three or more values
    whose first cell holds no title word. Else the first row. One aggregation
    per sheet, with partial aggregation on every task.
    """
    lowered = F.transform("cells", lambda c: F.lower(F.coalesce(c, F.lit(""))))
    first = F.get(lowered, 0)
    marked = F.exists(lowered, lambda c: c.isin("device", "account"))
    by_word = F.coalesce(first.isin(HEADER_WORDS), F.lit(False)) | marked
    non_empty = F.size(F.filter("cells", lambda c: c.isNotNull()))
    titled = F.lit(False)
    for w in TITLE_WORDS:
        titled = titled | F.coalesce(first, F.lit("")).contains(w)
    fallback = (non_empty >= 3) & ~titled
    rec = F.struct("row_no", lowered.alias("headers"))
    priority = F.when(by_word, 0).when(fallback, 1).otherwise(2)
    picked = rows.groupBy("file", "sheet").agg(
        F.min_by(rec, F.struct(priority.alias("p"), F.col("row_no").alias("r"))).alias("_h"))
    return picked.select("file", "sheet", F.col("_h.row_no").alias("header_row"),
                         F.col("_h.headers").alias("headers"))


def column_index(candidates: list[str]) -> Column:
    """1-based position of the leftmost header holding the first matching candidate; 0 if none."""
    pos = F.lit(0)
    for cand in reversed(candidates):
        p = F.array_position(F.transform("headers", lambda h: h.contains(cand)), True)
        pos = F.when(p > 0, p).otherwise(pos)
    return pos.cast("int")


def _cell(index: Column) -> Column:
    return F.when(index > 0, F.get("cells", index - 1))


def _with_headers(rows: DataFrame) -> DataFrame:
    headers = detect_header(rows)
    return rows.join(headers, ["file", "sheet"], "inner").where(
        F.col("row_no") > F.col("header_row"))


def username(account: Column) -> Column:
    """The lower-cased text after the first backslash, else all of it."""
    after = F.when(account.contains("\\"), F.split(account, r"\\", 2).getItem(1)).otherwise(account)
    return F.lower(after)


def normalize_threat_summary(rows: DataFrame) -> DataFrame:
    """Per-account records of the Summary sheets, with their file and row for ordering."""
    r = _with_headers(report_rows(rows, "Summary"))
    idx = {k: column_index(v) for k, v in SUMMARY_FIELDS.items()}
    acct_i = F.when(idx["account"] > 0, idx["account"]).otherwise(1)
    dang_i = F.when(idx["dangerous"] > 0, idx["dangerous"]).otherwise(2)
    count = lambda i: F.coalesce(whole_number(_cell(i)), F.lit(0))
    account = _cell(acct_i)
    return r.select(
        "file", "row_no",
        account.alias("account"),
        username(account).alias("username"),
        count(dang_i).alias("dangerous_objects"),
        F.when(idx["devices_infected"] > 0, count(idx["devices_infected"])).otherwise(1)
        .alias("devices_infected"),
        count(idx["groups"]).alias("groups_infected"),
        count(idx["threats"]).alias("threats_detected"),
        report_timestamp(_cell(idx["first"])).alias("first_blocked_at"),
        report_timestamp(_cell(idx["last"])).alias("last_blocked_at"),
    ).where(F.col("account").isNotNull())


def load_threat_summary(rows: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Merge Summary records into ``kaspersky_threat_summary``: the last file by name wins,
    and within a file the last row."""
    records = normalize_threat_summary(rows)
    return upsert_latest(target, records, ["account"], ["file", "row_no"],
                         order_only=["file", "row_no"])


def threat_summary_table(rows: DataFrame) -> DataFrame:
    """The ``kaspersky_threat_summary`` table from the landed report rows."""
    return strip_order(load_threat_summary(rows)).select(*SUMMARY_COLUMNS)


def normalize_threat_events(rows: DataFrame) -> DataFrame:
    """One detection event per data row of the Details sheets.

    Without an account column the device is the account; rows with no account
    are dropped.
    """
    r = _with_headers(report_rows(rows, "Details"))
    idx = {k: column_index(v) for k, v in DETAIL_FIELDS.items()}
    device = _cell(idx["device"])
    account = F.when(idx["account"] > 0, _cell(idx["account"])).otherwise(device)
    return r.select(
        "file", "sheet", "row_no",
        account.alias("account"),
        username(account).alias("username"),
        _cell(idx["group"]).alias("group_name"),
        device.alias("device_name"),
        report_timestamp(_cell(idx["detected_at"])).alias("detected_at"),
        _cell(idx["detected_object"]).alias("detected_object"),
        _cell(idx["action"]).alias("action_detail"),
        _cell(idx["file_path"]).alias("file_path"),
        _cell(idx["object_type"]).alias("object_type"),
        _cell(idx["application"]).alias("application"),
        _cell(idx["ip_address"]).alias("ip_address"),
    ).where(F.col("account").isNotNull())


# Reference SQL (DuckDB) over the landed sheet rows, stating what the loads return.
def _sql_report(sheet: str, fields: dict[str, list[str]]) -> str:
    strip = "regexp_replace(c, '^\\s+|\\s+$', '', 'g')"
    words = ", ".join(f"'{w}'" for w in HEADER_WORDS)
    titled = " OR ".join(f"contains(coalesce(lc[1], ''), '{w}')" for w in TITLE_WORDS)
    idx = []
    for name, cands in fields.items():
        expr = "0"
        for cand in reversed(cands):
            p = f"coalesce(list_position(list_transform(hdr, lambda h: contains(h, '{cand}')), true), 0)"
            expr = f"CASE WHEN {p} > 0 THEN {p} ELSE {expr} END"
        idx.append(f"{expr} AS i_{name}")
    return f"""
WITH r AS (SELECT file, sheet, row_no, list_transform(cells, lambda c: nullif({strip}, '')) AS cells
           FROM sheet_rows WHERE lower(file) LIKE '%.xml' AND sheet = '{sheet}'),
r2 AS (SELECT *, list_transform(cells, lambda c: lower(coalesce(c, ''))) AS lc FROM r
       WHERE len(list_filter(cells, lambda c: c IS NOT NULL)) > 0),
marked AS (SELECT *, CASE WHEN coalesce(lc[1] IN ({words}), false) OR list_contains(lc, 'device')
                               OR list_contains(lc, 'account') THEN 0
                          WHEN len(list_filter(cells, lambda c: c IS NOT NULL)) >= 3
                               AND NOT ({titled}) THEN 1 ELSE 2 END AS pri FROM r2),
h AS (SELECT file, sheet, arg_min({{'row_no': row_no, 'hdr': lc}}, (pri, row_no)) AS h
      FROM marked GROUP BY file, sheet),
hi AS (SELECT file, sheet, h.row_no AS header_row, {', '.join(idx)}
       FROM (SELECT file, sheet, h.row_no, h.hdr AS hdr, h FROM h))
SELECT r2.file, r2.sheet, r2.row_no, r2.cells, hi.* EXCLUDE (file, sheet, header_row)
FROM r2 JOIN hi ON hi.file = r2.file AND hi.sheet = r2.sheet WHERE r2.row_no > hi.header_row
"""


def _sql_cell(i: str) -> str:
    return f"(CASE WHEN {i} > 0 THEN cells[{i}] END)"


def _sql_count(i: str) -> str:
    c = _sql_cell(i)
    return f"coalesce(CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END, 0)"


def _sql_ts(x: str) -> str:
    fmts = "['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S', '%d/%m/%Y %H:%M:%S']"
    return f"CASE WHEN regexp_matches({x}, '^[0-9]') THEN timezone('UTC', try_strptime({x}, {fmts})) END"


def _sql_user(a: str) -> str:
    return f"lower(CASE WHEN contains({a}, '\\') THEN substr({a}, strpos({a}, '\\') + 1) ELSE {a} END)"


LOAD_THREAT_SUMMARY_SQL = f"""
WITH rec AS (
  SELECT file, row_no, acct AS account, {_sql_user('acct')} AS username,
         {_sql_count('CASE WHEN i_dangerous > 0 THEN i_dangerous ELSE 2 END')} AS dangerous_objects,
         CASE WHEN i_devices_infected > 0 THEN {_sql_count('i_devices_infected')} ELSE 1 END
           AS devices_infected,
         {_sql_count('i_groups')} AS groups_infected, {_sql_count('i_threats')} AS threats_detected,
         {_sql_ts(_sql_cell('i_first'))} AS first_blocked_at,
         {_sql_ts(_sql_cell('i_last'))} AS last_blocked_at
  FROM (SELECT *, {_sql_cell('CASE WHEN i_account > 0 THEN i_account ELSE 1 END')} AS acct
        FROM ({_sql_report('Summary', SUMMARY_FIELDS)}))
  WHERE acct IS NOT NULL)
SELECT r.account, r.username, r.dangerous_objects, r.devices_infected, r.groups_infected,
       r.threats_detected, r.first_blocked_at, r.last_blocked_at
FROM (SELECT arg_max_null(rec, (file, row_no)) AS r FROM rec GROUP BY account)
"""

LOAD_THREAT_EVENTS_SQL = f"""
SELECT file, sheet, row_no, account, {_sql_user('account')} AS username, group_name, device_name,
       {_sql_ts('detected_raw')} AS detected_at, detected_object, action_detail, file_path,
       object_type, application, ip_address
FROM (SELECT file, sheet, row_no,
             CASE WHEN i_account > 0 THEN {_sql_cell('i_account')} ELSE {_sql_cell('i_device')} END
               AS account,
             {_sql_cell('i_group')} AS group_name, {_sql_cell('i_device')} AS device_name,
             {_sql_cell('i_detected_at')} AS detected_raw,
             {_sql_cell('i_detected_object')} AS detected_object,
             {_sql_cell('i_action')} AS action_detail, {_sql_cell('i_file_path')} AS file_path,
             {_sql_cell('i_object_type')} AS object_type,
             {_sql_cell('i_application')} AS application, {_sql_cell('i_ip_address')} AS ip_address
      FROM ({_sql_report('Details', DETAIL_FIELDS)}))
WHERE account IS NOT NULL
"""
