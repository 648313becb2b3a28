"""Report-page datasets as long rows (chart, dim1, dim2, value)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.functions.clock import instant, utc_date, utc_day_text, utc_month_text
from opslake.functions.directory import parent_dn

NONE_LABEL = "(none)"


def _label(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(NONE_LABEL))


def _chart(df: DataFrame, chart: str, dim1: Column, dim2: Column | None = None,
           value: Column | None = None) -> DataFrame:
    d2 = F.lit(None).cast("string") if dim2 is None else dim2
    v = F.count(F.lit(1)) if value is None else value
    return (df.groupBy(dim1.alias("dim1"), d2.alias("dim2")).agg(v.alias("value"))
            .select(F.lit(chart).alias("chart"), "dim1", "dim2", "value"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def kpi_rows(frames: list[DataFrame], names: list[str], chart: str = "kpi") -> DataFrame:
    """The named measures of one-row KPI frames as long rows, in the order of ``names``."""
    parts = []
    for frame in frames:
        present = [n for n in names if n in frame.columns]
        if present:
            parts.append(frame.select(*[F.col(n).cast("double").alias(n) for n in present])
                         .unpivot([], present, "dim1", "value"))
    rows = _union(parts)
    return rows.select(F.lit(chart).alias("chart"), "dim1", F.lit(None).cast("string").alias("dim2"),
                       "value")


EXECUTIVE_KPIS = ["active_employees", "open_tickets", "unprotected_devices", "active_alerts",
                  "license_utilization_pct", "laptops_delivered", "ad_entra_gap"]


def report_executive(kpis: list[DataFrame], laptops: DataFrame, master: DataFrame) -> DataFrame:
    """Headline KPIs, monthly deliveries, headcount per department and assets per stage."""
    parts = [
        kpi_rows(kpis, EXECUTIVE_KPIS),
        _chart(laptops.where(F.col("delivery_date").isNotNull()), "deliveries_by_month",
               utc_month_text(F.col("delivery_date"))),
        _chart(master.where(F.col("ad_enabled")), "headcount_by_department",
               _label(F.col("department"))),
        _chart(laptops, "assets_by_stage", F.col("lifecycle_stage")),
    ]
    return _union([p.withColumn("value", F.col("value").cast("double")) for p in parts])


def report_assets(laptops: DataFrame, other: DataFrame, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """Brand mix, age bands, department by site, server-room count and top models, plus the
    deliveries table, newest first."""
    year = F.col("production_year")
    band = (F.when(year <= 2020, "critical").when(year.between(2021, 2022), "aging")
            .when(year.between(2023, 2024), "active").otherwise("other"))
    server = other.where(F.col("sheet") == "Server Room").agg(F.count(F.lit(1)).alias("value"))
    server = server.select(F.lit("server_room").alias("chart"), F.lit("Server Room").alias("dim1"),
                           F.lit(None).cast("string").alias("dim2"), "value")
    models = (laptops.where(F.col("model").isNotNull()).groupBy("model")
              .agg(F.count(F.lit(1)).alias("value"))
              .orderBy(F.col("value").desc(), F.col("model").asc()).limit(k))
    from opslake.operators.ranking import small_rank

    top = small_rank(models, [F.col("value").desc(), F.col("model").asc()], "_rank").select(
        F.lit("top_models").alias("chart"), F.col("model").alias("dim1"),
        F.col("_rank").cast("string").alias("dim2"), "value")
    long = _union([
        _chart(laptops, "brand_mix", _label(F.col("brand"))),
        _chart(laptops, "age_band", band),
        _chart(laptops, "department_by_site", _label(F.col("department")), _label(F.col("site"))),
        server,
        top,
    ])
    deliveries = (laptops.where(F.col("delivery_date").isNotNull())
                  .select("asset_tag", "brand", "model", "assigned_to", "department", "site",
                          "delivery_date")
                  .orderBy(F.col("delivery_date").desc(), F.col("asset_tag").asc_nulls_last()))
    return long, deliveries


def report_identity(users: DataFrame, ous: DataFrame) -> DataFrame:
    """Accounts per OU path, department and status (enabled or not, service or employee)."""
    paths = ous.select(F.col("distinguished_name").alias("_parent"), "path")
    u = users.withColumn("_parent", parent_dn(F.col("distinguished_name"))).join(
        paths, "_parent", "left")
    status = F.when(F.col("enabled"), "Enabled").otherwise("Disabled")
    kind = F.when(F.col("is_service_account"), "Service").otherwise("Employee")
    return _union([
        _chart(u, "accounts_by_ou", _label(F.col("path"))),
        _chart(u, "accounts_by_department", _label(F.col("department"))),
        _chart(u, "accounts_by_status", status, kind),
    ])


def report_licenses(summary: DataFrame, by_department: DataFrame) -> DataFrame:
    """Utilisation, consumed and available units per product, and users per department."""
    sku = lambda chart, col: summary.select(F.lit(chart).alias("chart"), F.col("sku_id").alias("dim1"),
                                            F.col("friendly_name").alias("dim2"),
                                            F.col(col).cast("double").alias("value"))
    dept = by_department.select(F.lit("department_by_license").alias("chart"),
                                F.col("department").alias("dim1"),
                                F.col("friendly_name").alias("dim2"),
                                F.col("user_count").cast("double").alias("value"))
    return _union([sku("sku_utilization", "utilization_pct"), sku("sku_consumed", "consumed_units"),
                   sku("sku_available", "available_units"), dept])


def report_helpdesk(tickets: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Closed this month, tickets per category, technician-by-status matrix and daily trend."""
    month = as_of.astimezone(dt.timezone.utc)
    closed_day = F.col("closed_time")
    closed = tickets.agg(F.count_if(
        F.coalesce(F.lower("status") == "closed", F.lit(False))
        & (F.year(utc_date(closed_day)) == month.year)
        & (F.month(utc_date(closed_day)) == month.month)).alias("value"))
    closed = closed.select(F.lit("closed_this_month").alias("chart"), F.lit("all").alias("dim1"),
                           F.lit(None).cast("string").alias("dim2"), "value")
    recent = tickets.where(F.col("created_time") >= instant(as_of - dt.timedelta(days=30)))
    return _union([
        closed,
        _chart(tickets, "by_category", _label(F.col("category"))),
        _chart(tickets, "technician_matrix", _label(F.col("technician")), _label(F.col("status"))),
        _chart(recent, "trend", utc_day_text(F.col("created_time"))),
    ])


def report_infrastructure(problems: DataFrame, hosts: DataFrame, devices: DataFrame,
                          events: DataFrame) -> DataFrame:
    """Active alerts per severity, hosts per availability, devices per status, detections per day."""
    parts = [
        _chart(problems.where(F.col("status") == "PROBLEM"), "alerts_by_severity",
               _label(F.col("severity"))),
        _chart(hosts, "hosts_by_availability", _label(F.col("available"))),
        _chart(devices, "devices_by_status", _label(F.col("protection_status"))),
        _chart(events.where(F.col("detected_at").isNotNull()), "detections_by_day",
               utc_day_text(F.col("detected_at"))),
    ]
    return _union(parts).drop("dim2")


REVIEW_REASONS = ["No email", "No manager", "Flagged as service account"]


def report_governance(user_roles: DataFrame, roles: DataFrame, master: DataFrame,
                      reasons: DataFrame, excessive: DataFrame,
                      stale_accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Roles-per-user histogram, department by role, and accounts needing review.

    ``stale_accounts`` is the accounts counted as stale by the directory KPIs.
    The second result lists the accounts behind each review reason.
    """
    per_user = user_roles.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    histogram = _chart(per_user, "roles_per_user", F.col("_n").cast("string"))
    employee = (master.groupBy("canonical_email")
                .agg(F.min_by("department", "sam_account").alias("_dept")))
    names = roles.select("role_id", F.col("role_name").alias("_role"))
    links = (user_roles.withColumn("canonical_email", F.lower("user_upn"))
             .join(employee, "canonical_email", "left").join(names, "role_id", "left"))
    by_role = _chart(links, "department_by_role", _label(F.col("_dept")), F.col("_role"),
                     F.countDistinct("user_id"))
    reason_counts = reasons.agg(*[F.count_if(F.col("reason") == r).alias(r) for r in REVIEW_REASONS])
    reason_rows = reason_counts.unpivot([], REVIEW_REASONS, "dim1", "value")
    extra = _union([
        excessive.agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("Excessive roles").alias("dim1"), "value"),
        stale_accounts.agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("Stale").alias("dim1"), "value"),
    ])
    review = reason_rows.unionByName(extra).select(
        F.lit("review").alias("chart"), "dim1", F.lit(None).cast("string").alias("dim2"),
        F.col("value").cast("bigint").alias("value"))
    accounts = _union([
        reasons.select(F.col("reason").alias("review"), F.col("sam_account").alias("account"),
                       "display_name"),
        excessive.select(F.lit("Excessive roles").alias("review"), F.col("user_id").alias("account"),
                         F.col("full_name").alias("display_name")),
        stale_accounts.select(F.lit("Stale").alias("review"), F.col("sam_account").alias("account"),
                              "display_name"),
    ])
    return _union([histogram, by_role, review]), accounts


# Reference SQL (DuckDB) over the landed tables, stating what the report datasets return.
def _report_sql() -> dict[str, str]:
    from opslake.plans.assets import LOAD_LAPTOPS_SQL, LOAD_OTHER_ASSETS_SQL
    from opslake.plans.directory import LOAD_DIRECTORY_USERS_SQL, LOAD_ORG_UNITS_SQL
    from opslake.plans.licenses import LICENSE_BY_DEPARTMENT_SQL, LICENSE_SUMMARY_SQL
    from opslake.plans.monitoring import LOAD_HOSTS_SQL, LOAD_PROBLEMS_SQL
    from opslake.plans.threats import LOAD_THREAT_EVENTS_SQL
    from opslake.plans.tickets import LOAD_TICKETS_SQL

    none = "'(none)'"
    identity = f"""
WITH u AS ({LOAD_DIRECTORY_USERS_SQL}), o AS ({LOAD_ORG_UNITS_SQL}),
up AS (SELECT u.*, o.path FROM u LEFT JOIN o ON o.distinguished_name =
         CASE WHEN len(string_split(replace(u.distinguished_name, '\\,', chr(1)), ',')) > 1 THEN
           replace(array_to_string(string_split(replace(u.distinguished_name, '\\,', chr(1)), ',')[2:],
                                   ','), chr(1), '\\,') END)
SELECT 'accounts_by_ou' AS chart, coalesce(path, {none}) AS dim1, CAST(NULL AS VARCHAR) AS dim2,
       count(*) AS value FROM up GROUP BY 2
UNION ALL SELECT 'accounts_by_department', coalesce(department, {none}), NULL, count(*) FROM up GROUP BY 2
UNION ALL SELECT 'accounts_by_status', CASE WHEN enabled THEN 'Enabled' ELSE 'Disabled' END,
                 CASE WHEN is_service_account THEN 'Service' ELSE 'Employee' END, count(*)
          FROM up GROUP BY 2, 3
"""
    licenses = f"""
WITH s AS ({LICENSE_SUMMARY_SQL}), d AS ({LICENSE_BY_DEPARTMENT_SQL})
SELECT 'sku_utilization' AS chart, sku_id AS dim1, friendly_name AS dim2,
       CAST(utilization_pct AS DOUBLE) AS value FROM s
UNION ALL SELECT 'sku_consumed', sku_id, friendly_name, consumed_units FROM s
UNION ALL SELECT 'sku_available', sku_id, friendly_name, available_units FROM s
UNION ALL SELECT 'department_by_license', department, friendly_name, user_count FROM d
"""
    helpdesk = f"""
WITH t AS ({LOAD_TICKETS_SQL})
SELECT 'closed_this_month' AS chart, 'all' AS dim1, CAST(NULL AS VARCHAR) AS dim2,
       count(*) FILTER (WHERE lower(status) = 'closed'
                        AND year(timezone('UTC', closed_time)) = 2025
                        AND month(timezone('UTC', closed_time)) = 12) AS value FROM t
UNION ALL SELECT 'by_category', coalesce(category, {none}), NULL, count(*) FROM t GROUP BY 2
UNION ALL SELECT 'technician_matrix', coalesce(technician, {none}), coalesce(status, {none}), count(*)
          FROM t GROUP BY 2, 3
UNION ALL SELECT 'trend', strftime(CAST(timezone('UTC', created_time) AS DATE), '%Y-%m-%d'), NULL, count(*) FROM t
          WHERE created_time >= TIMESTAMPTZ '2025-11-01 00:00:00+00' GROUP BY 2
"""
    infrastructure = f"""
SELECT 'alerts_by_severity' AS chart, coalesce(severity, {none}) AS dim1, count(*) AS value
FROM ({LOAD_PROBLEMS_SQL}) WHERE status = 'PROBLEM' GROUP BY 2
UNION ALL SELECT 'hosts_by_availability', coalesce(available, {none}), count(*)
          FROM ({LOAD_HOSTS_SQL}) GROUP BY 2
UNION ALL SELECT 'devices_by_status', coalesce(protection_status, {none}), count(*)
          FROM endpoint_devices GROUP BY 2
UNION ALL SELECT 'detections_by_day', strftime(CAST(timezone('UTC', detected_at) AS DATE), '%Y-%m-%d'), count(*)
          FROM ({LOAD_THREAT_EVENTS_SQL}) WHERE detected_at IS NOT NULL GROUP BY 2
"""
    assets = f"""
WITH l AS ({LOAD_LAPTOPS_SQL}), o AS ({LOAD_OTHER_ASSETS_SQL}),
m AS (SELECT model, count(*) AS n FROM l WHERE model IS NOT NULL GROUP BY model)
SELECT 'brand_mix' AS chart, coalesce(brand, {none}) AS dim1, CAST(NULL AS VARCHAR) AS dim2,
       count(*) AS value FROM l GROUP BY 2
UNION ALL SELECT 'age_band', CASE WHEN production_year <= 2020 THEN 'critical'
                                  WHEN production_year BETWEEN 2021 AND 2022 THEN 'aging'
                                  WHEN production_year BETWEEN 2023 AND 2024 THEN 'active'
                                  ELSE 'other' END, NULL, count(*) FROM l GROUP BY 2
UNION ALL SELECT 'department_by_site', coalesce(department, {none}), coalesce(site, {none}), count(*)
          FROM l GROUP BY 2, 3
UNION ALL SELECT 'server_room', 'Server Room', NULL, count(*) FROM o WHERE sheet = 'Server Room'
UNION ALL SELECT 'top_models', model, CAST(r AS VARCHAR), n FROM (
  SELECT model, n, row_number() OVER (ORDER BY n DESC, model ASC) AS r FROM m) WHERE r <= 10
"""
    return {"identity": identity, "licenses": licenses, "helpdesk": helpdesk,
            "infrastructure": infrastructure, "assets": assets}


_REPORT_SQL = _report_sql()
REPORT_IDENTITY_SQL = _REPORT_SQL["identity"]
REPORT_LICENSES_SQL = _REPORT_SQL["licenses"]
REPORT_HELPDESK_SQL = _REPORT_SQL["helpdesk"]
REPORT_INFRASTRUCTURE_SQL = _REPORT_SQL["infrastructure"]
REPORT_ASSETS_SQL = _REPORT_SQL["assets"]


def _composite_report_sql() -> dict[str, str]:
    from opslake.plans.assets import ASSET_KPIS_SQL, LOAD_LAPTOPS_SQL
    from opslake.plans.crm import LOADED_USER_ROLES_SQL
    from opslake.plans.identity import EMPLOYEE_MASTER_SQL, SERVICE_ACCOUNT_REASONS_SQL
    from opslake.plans.directory import LOAD_DIRECTORY_USERS_SQL
    from opslake.plans.kpis import DIRECTORY_KPIS_SQL, ENDPOINT_KPIS_SQL, LICENSE_KPIS_SQL
    from opslake.plans.monitoring import MONITORING_KPIS_SQL
    from opslake.plans.tickets import TICKET_KPIS_SQL

    none = "'(none)'"
    executive = f"""
WITH l AS ({LOAD_LAPTOPS_SQL}), m AS ({EMPLOYEE_MASTER_SQL}), d AS ({DIRECTORY_KPIS_SQL})
SELECT 'kpi' AS chart, 'active_employees' AS dim1, CAST(NULL AS VARCHAR) AS dim2,
       CAST(active_employees AS DOUBLE) AS value FROM d
UNION ALL SELECT 'kpi', 'open_tickets', NULL, open_tickets FROM ({TICKET_KPIS_SQL})
UNION ALL SELECT 'kpi', 'unprotected_devices', NULL, unprotected_devices FROM ({ENDPOINT_KPIS_SQL})
UNION ALL SELECT 'kpi', 'active_alerts', NULL, active_alerts FROM ({MONITORING_KPIS_SQL})
UNION ALL SELECT 'kpi', 'license_utilization_pct', NULL, license_utilization_pct FROM ({LICENSE_KPIS_SQL})
UNION ALL SELECT 'kpi', 'laptops_delivered', NULL, laptops_delivered FROM ({ASSET_KPIS_SQL})
UNION ALL SELECT 'kpi', 'ad_entra_gap', NULL, ad_entra_gap FROM d
UNION ALL SELECT 'deliveries_by_month', strftime(delivery_date, '%Y-%m'), NULL, count(*) FROM l
          WHERE delivery_date IS NOT NULL GROUP BY 2
UNION ALL SELECT 'headcount_by_department', coalesce(department, {none}), NULL, count(*) FROM m
          WHERE ad_enabled GROUP BY 2
UNION ALL SELECT 'assets_by_stage', lifecycle_stage, NULL, count(*) FROM l GROUP BY 2
"""
    governance = f"""
WITH links AS ({LOADED_USER_ROLES_SQL}), u AS ({LOAD_DIRECTORY_USERS_SQL}),
r AS (SELECT lower(roleid) AS role_id, name AS role_name FROM crm_roles
      WHERE roleid IS NOT NULL AND name IS NOT NULL),
emp AS (SELECT canonical_email, arg_min_null(department, sam_account) AS department
        FROM ({EMPLOYEE_MASTER_SQL}) GROUP BY 1),
reasons AS ({SERVICE_ACCOUNT_REASONS_SQL}),
per_user AS (SELECT user_id, count(*) AS n FROM links GROUP BY user_id)
SELECT 'roles_per_user' AS chart, CAST(n AS VARCHAR) AS dim1, CAST(NULL AS VARCHAR) AS dim2,
       count(*) AS value FROM per_user GROUP BY n
UNION ALL
SELECT 'department_by_role', coalesce(e.department, {none}), r.role_name, count(DISTINCT l.user_id)
FROM links l LEFT JOIN emp e ON e.canonical_email = lower(l.user_upn)
LEFT JOIN r ON r.role_id = l.role_id GROUP BY 2, 3
UNION ALL SELECT 'review', 'No email', NULL, count(*) FILTER (WHERE reason = 'No email') FROM reasons
UNION ALL SELECT 'review', 'No manager', NULL, count(*) FILTER (WHERE reason = 'No manager') FROM reasons
UNION ALL SELECT 'review', 'Flagged as service account', NULL,
                 count(*) FILTER (WHERE reason = 'Flagged as service account') FROM reasons
UNION ALL SELECT 'review', 'Excessive roles', NULL, count(*) FROM (
  SELECT 1 FROM links GROUP BY user_id, user_name, full_name, business_unit HAVING count(*) > 5)
UNION ALL SELECT 'review', 'Stale', NULL, stale_accounts FROM ({DIRECTORY_KPIS_SQL})
"""
    return {"executive": executive, "governance": governance}


_COMPOSITE_SQL = _composite_report_sql()
REPORT_EXECUTIVE_SQL = _COMPOSITE_SQL["executive"]
REPORT_GOVERNANCE_SQL = _COMPOSITE_SQL["governance"]
