"""Dashboard measures (KPIs) and their traffic-light grades.

Measures follow dashboard conventions rather than SQL ones: text compares
ignoring case, a blank flag is false, blank dates count as old where stated,
and hour differences count clock-hour boundaries crossed. Every measure
function returns one row, or one row per group of the optional ``by`` columns.
Measures over two tables aggregate each table separately and combine the
one-row results with a union and a second aggregate, never a join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.functions.clock import hour_boundaries, instant, utc_date

DEFAULT_SITES = {"egypt_laptops": "Egypt", "ksa_laptops": "KSA"}


def _is(col: str, value: str) -> Column:
    return F.coalesce(F.lower(F.col(col)) == F.lit(value.lower()), F.lit(False))


def _count(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num * 100.0 / den)


def _aggregate(df: DataFrame, by: Sequence[str] | None, *measures: Column) -> DataFrame:
    return df.groupBy(*(by or [])).agg(*measures)


def _today(as_of: dt.datetime) -> dt.datetime:
    d = as_of.astimezone(dt.timezone.utc).date()
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def asset_kpis(laptops: DataFrame, by: Sequence[str] | None = None,
               sites: dict[str, str] | None = None) -> DataFrame:
    """Laptop measures: stages, age bands, sites and refresh urgency."""
    sites = sites or DEFAULT_SITES
    year = F.col("production_year")
    agg = _aggregate(
        laptops, by,
        _count(_is("status", "On Hand")).alias("laptops_delivered"),
        _count(_is("status", "Stock Ready")).alias("laptops_in_stock_ready"),
        _count(_is("lifecycle_stage", "External Maintenance") | _is("lifecycle_stage", "Maintenance"))
        .alias("laptops_under_maintenance"),
        _count(_is("lifecycle_stage", "Scrapped")).alias("laptops_scrapped"),
        _count(_is("lifecycle_stage", "Donated")).alias("laptops_donated"),
        _count(year <= 2020).alias("devices_critical_age"),
        _count(year.between(2021, 2022)).alias("devices_aging"),
        _count(year.between(2023, 2024)).alias("devices_active"),
        *[_count(_is("site", site)).alias(name) for name, site in sites.items()],
    )
    return agg.withColumn("asset_refresh_urgency_pct",
                          _ratio(F.col("devices_critical_age"), F.col("laptops_delivered")))


def endpoint_kpis(devices: DataFrame, as_of: dt.datetime,
                  by: Sequence[str] | None = None) -> DataFrame:
    """Antivirus measures over all devices, managed or not; blank dates count as old."""
    today = _today(as_of)
    old_bases = instant(today - dt.timedelta(days=3))
    old_scan = instant(today - dt.timedelta(days=7))
    agg = _aggregate(
        devices, by,
        _count(_is("protection_status", "Unprotected")).alias("unprotected_devices"),
        _count(_is("protection_status", "Critical")).alias("critical_protection"),
        _count(_is("protection_status", "Warning")).alias("warning_devices"),
        _count(_is("protection_status", "OK")).alias("protected_devices"),
        F.count(F.lit(1)).alias("_devices"),
        _count(F.col("av_bases_date").isNull() | (F.col("av_bases_date") < old_bases))
        .alias("outdated_av_bases"),
        _count(F.col("last_scan").isNull() | (F.col("last_scan") < old_scan)).alias("not_scanned_7d"),
        F.coalesce(F.sum("threats_detected"), F.lit(0)).cast("bigint").alias("total_threats"),
        F.coalesce(F.sum("vulnerabilities_count"), F.lit(0)).cast("bigint")
        .alias("total_vulnerabilities"),
        _count(~F.coalesce(F.col("real_time_protection"), F.lit(False))).alias("rtp_disabled"),
    )
    cols = [*(by or []), "unprotected_devices", "critical_protection", "warning_devices",
            "protected_devices"]
    return agg.select(*cols, _ratio(F.col("protected_devices"), F.col("_devices")).alias("coverage_pct"),
                      "outdated_av_bases", "not_scanned_7d", "total_threats",
                      "total_vulnerabilities", "rtp_disabled")


def _combine(parts: list[DataFrame], columns: list[str], by: Sequence[str] = ()) -> DataFrame:
    """One row, or one per group of ``by``, from partial aggregates that each fill some of ``columns``."""
    out = None
    for p in parts:
        full = p.select(*by, *[(F.col(c) if c in p.columns else F.lit(None)).alias(c) for c in columns])
        out = full if out is None else out.unionByName(full, allowMissingColumns=True)
    return out.groupBy(*by).agg(*[F.max(c).alias(c) for c in columns])


def by_group(kpis: DataFrame, group: str) -> DataFrame:
    """Grouped measures as rows: measure, group_value, value; zero and NULL values are left out."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                                 for c in kpis.columns if c != group])).alias("_m")
    return kpis.select(F.col(group).alias("group_value"), values).where(F.col("_m.value") != 0).select(
        "_m.measure", "group_value", "_m.value")


def monitoring_kpis(problems: DataFrame, hosts: DataFrame, as_of: dt.datetime,
                    by: Sequence[str] = ()) -> DataFrame:
    """Active alerts by level and acknowledgement, host availability and mean alert age.

    Both tables hold the columns of ``by``, such as ``host_group``.
    """
    active = _is("status", "PROBLEM")
    level = F.col("severity_level")
    p = problems.groupBy(*by).agg(
        _count(active).alias("active_alerts"),
        _count(active & (level == 5)).alias("disaster_alerts"),
        _count(active & (level == 4)).alias("high_alerts"),
        _count(active & ~F.coalesce(F.col("acknowledged"), F.lit(False))).alias("unacknowledged_alerts"),
        F.avg(F.when(active, hour_boundaries(F.col("clock"), instant(as_of))))
        .alias("avg_alert_age_hours"),
    )
    h = hosts.groupBy(*by).agg(
        _count(_is("available", "Available")).alias("hosts_available"),
        _count(_is("available", "Unavailable")).alias("hosts_unavailable"),
        F.count(F.lit(1)).alias("_hosts"),
    )
    cols = ["active_alerts", "disaster_alerts", "high_alerts", "unacknowledged_alerts",
            "hosts_available", "hosts_unavailable", "_hosts", "avg_alert_age_hours"]
    one = _combine([p, h], cols, by)
    return one.select(
        *by, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols[:6]],
        _ratio(F.col("hosts_available"), F.coalesce(F.col("_hosts"), F.lit(0)))
        .alias("host_availability_pct"),
        F.col("avg_alert_age_hours").cast("double"))


def _unit_kpis(skus: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return skus.groupBy(*by).agg(F.sum("enabled_units").cast("bigint").alias("total_licenses_purchased"),
                                 F.sum("consumed_units").cast("bigint").alias("total_licenses_consumed"),
                                 F.sum("available_units").cast("bigint").alias("available_licenses"))


def _unit_shares() -> tuple[Column, Column]:
    """Utilisation and waste, from the summed units."""
    purchased = F.col("total_licenses_purchased")
    return (_ratio(F.col("total_licenses_consumed"), purchased).alias("license_utilization_pct"),
            _ratio(F.col("available_licenses"), purchased).alias("license_waste_pct"))


def product_kpis(skus: DataFrame, by: Sequence[str]) -> DataFrame:
    """The unit measures of ``license_kpis`` per group of products."""
    return _unit_kpis(skus, by).select("*", *_unit_shares())


def unlicensed_kpis(master: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Employees with an active cloud account and no licence, per group of employees."""
    unlicensed = (F.col("license_count") == 0) & (F.col("entra_enabled") == F.lit(True))
    return master.groupBy(*by).agg(_count(unlicensed).alias("unlicensed_active_users"))


def license_kpis(skus: DataFrame, licenses: DataFrame, master: DataFrame) -> DataFrame:
    """Purchased, consumed and available units, utilisation, waste and user counts."""
    s, m = _unit_kpis(skus), unlicensed_kpis(master)
    multi = (licenses.where(F.col("sku_id").isNotNull()).groupBy("email")
             .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
             .agg(F.count(F.lit(1)).alias("users_multi_licensed")))
    cols = ["total_licenses_purchased", "total_licenses_consumed", "available_licenses",
            "unlicensed_active_users", "users_multi_licensed"]
    one = _combine([s, m, multi], cols).select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
    utilization, waste = _unit_shares()
    return one.select(
        "total_licenses_purchased", "total_licenses_consumed", "available_licenses", utilization,
        "unlicensed_active_users", "users_multi_licensed", waste)


def directory_kpis(users: DataFrame, sync: DataFrame, no_laptop: DataFrame,
                   as_of: dt.datetime, by: Sequence[str] = ()) -> DataFrame:
    """Active employees, service, disabled and stale accounts, password exceptions and gaps.

    All three tables hold the columns of ``by``, such as ``department``.
    """
    stale_before = instant(_today(as_of) - dt.timedelta(days=90))
    enabled = F.coalesce(F.col("enabled"), F.lit(False))
    service = F.coalesce(F.col("is_service_account"), F.lit(False))
    u = users.groupBy(*by).agg(
        _count(enabled & ~service).alias("active_employees"),
        _count(service).alias("service_accounts"),
        _count(~enabled).alias("disabled_accounts"),
        _count(enabled & ~service & (F.col("last_logon").isNull()
                                     | (F.col("last_logon") < stale_before))).alias("stale_accounts"),
        _count(F.coalesce(F.col("pwd_no_expire"), F.lit(False)) & ~service).alias("pwd_never_expires"),
    )
    g = sync.groupBy(*by).agg(_count(F.col("sync_status") != "Synced").alias("ad_entra_gap"))
    n = no_laptop.groupBy(*by).agg(F.count(F.lit(1)).alias("users_without_laptop"))
    cols = ["active_employees", "service_accounts", "disabled_accounts", "stale_accounts",
            "pwd_never_expires", "ad_entra_gap", "users_without_laptop"]
    return _combine([u, g, n], cols, by).select(
        *by, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def ticket_kpis(tickets: DataFrame, as_of: dt.datetime,
                by: Sequence[str] | None = None) -> DataFrame:
    """Open and overdue tickets, SLA compliance, resolution hours and tickets this month."""
    is_open = _is("status", "Open")
    created_day = utc_date(F.col("created_time"))
    month = as_of.astimezone(dt.timezone.utc)
    agg = _aggregate(
        tickets, by,
        _count(is_open).alias("open_tickets"),
        _count(is_open & (F.col("is_overdue") == F.lit(True))).alias("overdue_tickets"),
        _count(~F.coalesce(F.col("sla_violated"), F.lit(False))).alias("_met"),
        F.count(F.lit(1)).alias("_all"),
        F.avg(F.when(F.col("resolved_time").isNotNull(),
                     hour_boundaries(F.col("created_time"), F.col("resolved_time"))))
        .cast("double").alias("avg_resolution_hours"),
        _count((F.year(created_day) == month.year) & (F.month(created_day) == month.month))
        .alias("tickets_this_month"),
    )
    return agg.select(*(by or []), "open_tickets", "overdue_tickets",
                      _ratio(F.col("_met"), F.col("_all")).alias("sla_compliance_pct"),
                      "avg_resolution_hours", "tickets_this_month")


def governance_kpis(orphans: DataFrame, user_roles: DataFrame, max_roles: int = 5,
                    by: Sequence[str] = ()) -> DataFrame:
    """Orphan roles and users holding more than ``max_roles`` links, in total or per group."""
    o = orphans.groupBy(*by).agg(F.count(F.lit(1)).alias("orphan_roles"))
    x = (user_roles.groupBy("user_id", *by).agg(F.count(F.lit(1)).alias("_n"))
         .where(F.col("_n") > max_roles).groupBy(*by).agg(F.count(F.lit(1)).alias("users_excessive_roles")))
    cols = ["orphan_roles", "users_excessive_roles"]
    return _combine([o, x], cols, by).select(
        *by, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


# Traffic-light bands: (yellow low, yellow high, higher is better). Yellow
# includes both ends; green and red are strict. No yellow band means any
# value above zero is red.
KPI_BANDS = {
    "license_utilization_pct": (85.0, 95.0, False),
    "coverage_pct": (85.0, 95.0, True),
    "host_availability_pct": (90.0, 98.0, True),
    "sla_compliance_pct": (80.0, 90.0, True),
    "disaster_alerts": (None, None, False),
    "unprotected_devices": (1.0, 5.0, False),
    "ad_entra_gap": (1.0, 10.0, False),
    "stale_accounts": (1.0, 20.0, False),
    "asset_refresh_urgency_pct": (10.0, 25.0, False),
}


def grade(kpi: str, value: Column) -> Column:
    """Green, yellow or red for one KPI's value."""
    lo, hi, higher_better = KPI_BANDS[kpi]
    if lo is None:
        return F.when(value <= 0, "green").otherwise("red")
    yellow = value.between(lo, hi)
    good = value > hi if higher_better else value < lo
    return F.when(yellow, "yellow").when(good, "green").otherwise("red")


def kpi_status(kpis: list[DataFrame]) -> DataFrame:
    """Grade the nine headline KPIs found in the given one-row KPI frames."""
    longs = []
    for frame in kpis:
        present = [k for k in KPI_BANDS if k in frame.columns]
        if not present:
            continue
        longs.append(frame.select(*[F.col(k).cast("double").alias(k) for k in present])
                     .unpivot([], present, "kpi", "value"))
    rows = longs[0]
    for more in longs[1:]:
        rows = rows.unionByName(more)
    status = F.lit(None).cast("string")
    for k in KPI_BANDS:
        status = F.when(F.col("kpi") == k, grade(k, F.col("value"))).otherwise(status)
    return rows.select("kpi", "value", status.alias("status"))


# Reference SQL (DuckDB) over the landed tables, stating what the one-row measures return.
def _kpi_sql() -> dict[str, str]:
    from opslake.plans.assets import ASSET_KPIS_SQL
    from opslake.plans.directory import LOAD_DIRECTORY_USERS_SQL
    from opslake.plans.identity import (EMPLOYEE_MASTER_SQL, IDENTITY_SYNC_STATUS_SQL,
                                        USERS_NO_LAPTOP_SQL)
    from opslake.plans.licenses import LOAD_LICENSE_SKUS_SQL, LOAD_USER_LICENSES_SQL
    from opslake.plans.monitoring import MONITORING_KPIS_SQL
    from opslake.plans.tickets import TICKET_KPIS_SQL

    endpoint = """
SELECT count(*) FILTER (WHERE lower(protection_status) = 'unprotected') AS unprotected_devices,
       count(*) FILTER (WHERE lower(protection_status) = 'critical') AS critical_protection,
       count(*) FILTER (WHERE lower(protection_status) = 'warning') AS warning_devices,
       count(*) FILTER (WHERE lower(protection_status) = 'ok') AS protected_devices,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE 100.0 * count(*) FILTER (WHERE lower(protection_status) = 'ok') / count(*) END
         AS coverage_pct,
       count(*) FILTER (WHERE av_bases_date IS NULL
                        OR av_bases_date < TIMESTAMPTZ '2025-11-28 00:00:00+00') AS outdated_av_bases,
       count(*) FILTER (WHERE last_scan IS NULL
                        OR last_scan < TIMESTAMPTZ '2025-11-24 00:00:00+00') AS not_scanned_7d,
       CAST(coalesce(sum(threats_detected), 0) AS BIGINT) AS total_threats,
       CAST(coalesce(sum(vulnerabilities_count), 0) AS BIGINT) AS total_vulnerabilities,
       count(*) FILTER (WHERE real_time_protection IS NOT TRUE) AS rtp_disabled
FROM endpoint_devices
"""
    license_ = f"""
WITH s AS ({LOAD_LICENSE_SKUS_SQL}), l AS ({LOAD_USER_LICENSES_SQL}), m AS ({EMPLOYEE_MASTER_SQL}),
t AS (SELECT CAST(sum(enabled_units) AS BIGINT) AS p, CAST(sum(consumed_units) AS BIGINT) AS c,
             CAST(sum(available_units) AS BIGINT) AS a FROM s)
SELECT coalesce(p, 0) AS total_licenses_purchased, coalesce(c, 0) AS total_licenses_consumed,
       coalesce(a, 0) AS available_licenses,
       CASE WHEN coalesce(p, 0) = 0 THEN 0.0 ELSE 100.0 * c / p END AS license_utilization_pct,
       (SELECT count(*) FROM m WHERE license_count = 0 AND entra_enabled) AS unlicensed_active_users,
       (SELECT count(*) FROM (SELECT email FROM l WHERE sku_id IS NOT NULL GROUP BY email
                              HAVING count(*) >= 2)) AS users_multi_licensed,
       CASE WHEN coalesce(p, 0) = 0 THEN 0.0 ELSE 100.0 * a / p END AS license_waste_pct
FROM t
"""
    directory = f"""
WITH u AS ({LOAD_DIRECTORY_USERS_SQL})
SELECT count(*) FILTER (WHERE enabled AND NOT is_service_account) AS active_employees,
       count(*) FILTER (WHERE is_service_account) AS service_accounts,
       count(*) FILTER (WHERE NOT enabled) AS disabled_accounts,
       count(*) FILTER (WHERE enabled AND NOT is_service_account
                        AND (last_logon IS NULL
                             OR last_logon < TIMESTAMPTZ '2025-09-02 00:00:00+00')) AS stale_accounts,
       count(*) FILTER (WHERE pwd_no_expire AND NOT is_service_account) AS pwd_never_expires,
       (SELECT count(*) FROM ({IDENTITY_SYNC_STATUS_SQL}) WHERE sync_status <> 'Synced') AS ad_entra_gap,
       (SELECT count(*) FROM ({USERS_NO_LAPTOP_SQL})) AS users_without_laptop
FROM u
"""
    status = f"""
WITH k AS (
  SELECT 'license_utilization_pct' AS kpi, license_utilization_pct AS value FROM ({license_})
  UNION ALL SELECT 'coverage_pct', coverage_pct FROM ({endpoint})
  UNION ALL SELECT 'unprotected_devices', unprotected_devices FROM ({endpoint})
  UNION ALL SELECT 'host_availability_pct', host_availability_pct FROM ({MONITORING_KPIS_SQL})
  UNION ALL SELECT 'disaster_alerts', disaster_alerts FROM ({MONITORING_KPIS_SQL})
  UNION ALL SELECT 'sla_compliance_pct', sla_compliance_pct FROM ({TICKET_KPIS_SQL})
  UNION ALL SELECT 'ad_entra_gap', ad_entra_gap FROM ({directory})
  UNION ALL SELECT 'stale_accounts', stale_accounts FROM ({directory})
  UNION ALL SELECT 'asset_refresh_urgency_pct', asset_refresh_urgency_pct FROM ({ASSET_KPIS_SQL}))
SELECT kpi, CAST(value AS DOUBLE) AS value,
  CASE kpi
    WHEN 'license_utilization_pct' THEN CASE WHEN value < 85 THEN 'green' WHEN value <= 95 THEN 'yellow' ELSE 'red' END
    WHEN 'coverage_pct' THEN CASE WHEN value > 95 THEN 'green' WHEN value >= 85 THEN 'yellow' ELSE 'red' END
    WHEN 'host_availability_pct' THEN CASE WHEN value > 98 THEN 'green' WHEN value >= 90 THEN 'yellow' ELSE 'red' END
    WHEN 'sla_compliance_pct' THEN CASE WHEN value > 90 THEN 'green' WHEN value >= 80 THEN 'yellow' ELSE 'red' END
    WHEN 'disaster_alerts' THEN CASE WHEN value = 0 THEN 'green' ELSE 'red' END
    WHEN 'unprotected_devices' THEN CASE WHEN value = 0 THEN 'green' WHEN value <= 5 THEN 'yellow' ELSE 'red' END
    WHEN 'ad_entra_gap' THEN CASE WHEN value = 0 THEN 'green' WHEN value <= 10 THEN 'yellow' ELSE 'red' END
    WHEN 'stale_accounts' THEN CASE WHEN value = 0 THEN 'green' WHEN value <= 20 THEN 'yellow' ELSE 'red' END
    WHEN 'asset_refresh_urgency_pct' THEN CASE WHEN value < 10 THEN 'green' WHEN value <= 25 THEN 'yellow' ELSE 'red' END
  END AS status
FROM k
"""
    return {"endpoint": endpoint, "license": license_, "directory": directory, "status": status}


_KPI_SQL = _kpi_sql()
ENDPOINT_KPIS_SQL = _KPI_SQL["endpoint"]
LICENSE_KPIS_SQL = _KPI_SQL["license"]
DIRECTORY_KPIS_SQL = _KPI_SQL["directory"]
KPI_STATUS_SQL = _KPI_SQL["status"]
