"""Cross-source audit checks and the check runner."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.operators.ranking import global_rank, top_k


def _asc_nulls_last(*cols: str):
    return [F.col(c).asc_nulls_last() for c in cols]


def check_license_gap(master: DataFrame, licenses: DataFrame) -> DataFrame:
    """Enabled employees with no licence row that carries a product."""
    licensed = (licenses.where(F.col("sku_id").isNotNull())
                .select(F.lower("email").alias("canonical_email")).distinct())
    rows = (master.where(F.col("ad_enabled"))
            .join(licensed, "canonical_email", "left_anti")
            .select("sam_account", "display_name", F.col("canonical_email").alias("email"),
                    "department"))
    return global_rank(rows, _asc_nulls_last("department", "display_name", "sam_account"))


def check_identity_gap(gap: DataFrame) -> DataFrame:
    """Identity gaps ordered by gap type and name."""
    return global_rank(gap, _asc_nulls_last("gap_type", "display_name", "id"))


def check_no_laptop(no_laptop: DataFrame) -> DataFrame:
    """Employees without a laptop, ordered by department and name."""
    rows = no_laptop.select("sam_account", "canonical_email", "display_name", "department")
    return global_rank(rows, _asc_nulls_last("department", "display_name", "sam_account"))


def check_shadow_devices(hosts: DataFrame, computers: DataFrame) -> DataFrame:
    """Monitored hosts that no directory computer names, ignoring case."""
    names = computers.select(F.lower("computer_name").alias("_name")).distinct()
    return (hosts.withColumn("_name", F.lower("hostname"))
            .join(names, "_name", "left_anti")
            .select("host_id", "hostname", "ip_address", "status", "last_seen_at"))


def check_unknown_requesters(tickets: DataFrame, users: DataFrame, limit: int = 50) -> DataFrame:
    """The newest tickets whose requester email matches no directory account's email."""
    emails = users.where(F.col("email").isNotNull()).select(
        F.lower("email").alias("_mail")).distinct()
    rows = (tickets.where(F.col("requester_email").isNotNull())
            .withColumn("_mail", F.lower("requester_email"))
            .join(emails, "_mail", "left_anti")
            .select("ticket_id", "subject", "requester_email", "status", "created_time"))
    order = [F.col("created_time").desc_nulls_first(), F.col("ticket_id").asc()]
    return top_k(rows, order, limit)


def check_active_alerts(active: DataFrame) -> DataFrame:
    """Open High or Disaster problems, longest running first."""
    rows = active.where(F.col("severity").isin("High", "Disaster")).select(
        "problem_id", "host_name", "host_group", "ip_address", "problem_name", "severity",
        (F.col("age_seconds") / 60.0).alias("duration_minutes"), "acknowledged")
    order = [F.col("duration_minutes").desc(), F.col("problem_id").asc(),
             F.col("host_group").asc_nulls_first(), F.col("ip_address").asc_nulls_first()]
    return global_rank(rows, order)


def check_service_accounts(reasons: DataFrame) -> DataFrame:
    """Accounts to review, ordered by name."""
    rows = reasons.select("sam_account", "display_name", "reason")
    return global_rank(rows, _asc_nulls_last("display_name", "sam_account"))


CHECK_NAMES = ["license_gap", "identity_gap", "no_laptop", "shadow_devices",
               "unknown_requesters", "active_alerts", "service_accounts", "endpoint_gap"]


def run_checks(spark: SparkSession, checks: dict[str, Callable[[], DataFrame]], folder: str,
               check: str = "all") -> DataFrame:
    """Run one or all checks; a failing check reports -1 and never stops the others.

    Each check's findings are computed once, written below ``folder`` and counted from
    the files' footers. Returns the summary: check_name, finding_count, status.
    """
    names = list(checks) if check == "all" else [check]
    rows = []
    for name in names:
        try:
            findings = checks[name]()
            findings.write.parquet(f"{folder}/{name}")
            count = spark.read.schema(findings.schema).parquet(f"{folder}/{name}").count()
        except Exception:
            count = -1
        status = "error" if count < 0 else ("pass" if count == 0 else "warn")
        rows.append((name, int(count), status))
    return spark.createDataFrame(rows, "check_name string, finding_count bigint, status string")


def first_findings(spark: SparkSession, folder: str, check: str, limit: int = 20) -> DataFrame:
    """The first findings of a check that ``run_checks`` wrote below ``folder``, in rank order."""
    findings = spark.read.parquet(f"{folder}/{check}")
    return (findings.orderBy("rank") if "rank" in findings.columns else findings).limit(limit)


def default_checks(estate, as_of: dt.datetime) -> dict[str, Callable[[], DataFrame]]:
    """The eight audit checks over an estate's tables."""
    from opslake.plans import endpoints, identity, monitoring

    return {
        "license_gap": lambda: check_license_gap(estate.master, estate.licenses),
        "identity_gap": lambda: check_identity_gap(
            identity.identity_gap(estate.users, estate.licenses)),
        "no_laptop": lambda: check_no_laptop(identity.users_no_laptop(estate.master)),
        "shadow_devices": lambda: check_shadow_devices(estate.hosts, estate.computers),
        "unknown_requesters": lambda: check_unknown_requesters(estate.tickets, estate.users),
        "active_alerts": lambda: check_active_alerts(
            monitoring.active_problems(estate.problems, estate.hosts, as_of)),
        "service_accounts": lambda: check_service_accounts(
            identity.service_account_reasons(estate.users)),
        "endpoint_gap": lambda: endpoints.check_endpoint_gap(estate.computers, estate.devices,
                                                             as_of),
    }


# Reference SQL (DuckDB) over the landed tables, stating what the checks return.
def _check_sql() -> dict[str, str]:
    from opslake.plans.directory import LOAD_DIRECTORY_COMPUTERS_SQL, LOAD_DIRECTORY_USERS_SQL
    from opslake.plans.identity import (EMPLOYEE_MASTER_SQL, IDENTITY_GAP_SQL,
                                        SERVICE_ACCOUNT_REASONS_SQL, USERS_NO_LAPTOP_SQL)
    from opslake.plans.licenses import LOAD_USER_LICENSES_SQL
    from opslake.plans.monitoring import ACTIVE_PROBLEMS_SQL
    from opslake.plans.tickets import LOAD_TICKETS_SQL

    rank = "CAST(row_number() OVER (ORDER BY {}) AS INTEGER) AS rank"
    return {
        "license_gap": f"""
WITH lic AS ({LOAD_USER_LICENSES_SQL})
SELECT sam_account, display_name, canonical_email AS email, department,
       {rank.format('department ASC NULLS LAST, display_name ASC NULLS LAST, sam_account')}
FROM ({EMPLOYEE_MASTER_SQL}) m
WHERE ad_enabled AND NOT EXISTS (SELECT 1 FROM lic l WHERE l.sku_id IS NOT NULL
                                   AND lower(l.email) = m.canonical_email)
""",
        "identity_gap": f"""
SELECT *, {rank.format('gap_type ASC NULLS LAST, display_name ASC NULLS LAST, id')}
FROM ({IDENTITY_GAP_SQL})
""",
        "no_laptop": f"""
SELECT sam_account, canonical_email, display_name, department,
       {rank.format('department ASC NULLS LAST, display_name ASC NULLS LAST, sam_account')}
FROM ({USERS_NO_LAPTOP_SQL})
""",
        "unknown_requesters": f"""
WITH users AS ({LOAD_DIRECTORY_USERS_SQL})
SELECT ticket_id, subject, requester_email, status, created_time,
       {rank.format('created_time DESC NULLS FIRST, ticket_id ASC')}
FROM ({LOAD_TICKETS_SQL}) t
WHERE requester_email IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM users u WHERE u.email IS NOT NULL
                    AND lower(u.email) = lower(t.requester_email))
ORDER BY rank LIMIT 50
""",
        "active_alerts": f"""
SELECT problem_id, host_name, host_group, ip_address, problem_name, severity,
       age_seconds / 60.0 AS duration_minutes, acknowledged,
       {rank.format('age_seconds / 60.0 DESC, problem_id ASC, host_group ASC NULLS FIRST, '
                    'ip_address ASC NULLS FIRST')}
FROM ({ACTIVE_PROBLEMS_SQL}) WHERE severity IN ('High', 'Disaster')
""",
        "service_accounts": f"""
SELECT sam_account, display_name, reason,
       {rank.format('display_name ASC NULLS LAST, sam_account')}
FROM ({SERVICE_ACCOUNT_REASONS_SQL})
""",
        "endpoint_gap": f"""
WITH c AS ({LOAD_DIRECTORY_COMPUTERS_SQL}),
d AS (SELECT lower(device_name) AS n, max(av_bases_date) AS latest FROM endpoint_devices
      WHERE device_name IS NOT NULL GROUP BY 1),
j AS (SELECT c.computer_name, c.os, c.enabled, d.n, d.latest AS latest_bases
      FROM c LEFT JOIN d ON d.n = lower(c.computer_name))
SELECT computer_name, os, enabled,
       CASE WHEN n IS NULL THEN 'No antivirus' ELSE 'Outdated signatures' END AS gap, latest_bases
FROM j
WHERE n IS NULL OR latest_bases IS NULL
   OR latest_bases < TIMESTAMPTZ '2025-11-28 00:00:00+00'
""",
    }


CHECK_SQL = _check_sql()
CHECK_LICENSE_GAP_SQL = CHECK_SQL["license_gap"]
CHECK_IDENTITY_GAP_SQL = CHECK_SQL["identity_gap"]
CHECK_NO_LAPTOP_SQL = CHECK_SQL["no_laptop"]
CHECK_UNKNOWN_REQUESTERS_SQL = CHECK_SQL["unknown_requesters"]
CHECK_ACTIVE_ALERTS_SQL = CHECK_SQL["active_alerts"]
CHECK_SERVICE_ACCOUNTS_SQL = CHECK_SQL["service_accounts"]
CHECK_ENDPOINT_GAP_SQL = CHECK_SQL["endpoint_gap"]


def _summary_sql() -> str:
    from opslake.plans.directory import LOAD_DIRECTORY_COMPUTERS_SQL
    from opslake.plans.monitoring import LOAD_HOSTS_SQL

    shadow = f"""
SELECT h.host_id FROM ({LOAD_HOSTS_SQL}) h
WHERE NOT EXISTS (SELECT 1 FROM ({LOAD_DIRECTORY_COMPUTERS_SQL}) c
                  WHERE lower(c.computer_name) = lower(h.hostname))"""
    parts = {**{k: v for k, v in CHECK_SQL.items()}, "shadow_devices": shadow}
    counts = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS check_name, (SELECT count(*) FROM ({parts[name]})) AS finding_count"
        for name in CHECK_NAMES)
    return f"""
SELECT check_name, finding_count,
       CASE WHEN finding_count < 0 THEN 'error' WHEN finding_count = 0 THEN 'pass' ELSE 'warn' END
         AS status
FROM ({counts})
"""


CHECK_SUMMARY_SQL = _summary_sql()
