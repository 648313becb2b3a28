"""Load audits: row counts per table and per-source load summaries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REQUIRED_TABLES = [
    "ad_users", "ad_computers", "ad_groups", "ad_ous", "dynamics_roles", "dynamics_user_roles",
    "ms365_license_skus", "ms365_user_licenses", "sdp_tickets", "zabbix_problems",
    "zabbix_hosts", "kaspersky_devices", "assets_laptops", "assets_other",
]


class MissingTableError(KeyError):
    """A table the audit requires is not loaded."""


def table_row_counts(tables: Mapping[str, DataFrame],
                     required: Sequence[str] = REQUIRED_TABLES) -> DataFrame:
    """Row count per table, all counted in one job; a missing required table is an error."""
    missing = [t for t in required if t not in tables]
    if missing:
        raise MissingTableError(f"required tables not loaded: {', '.join(missing)}")
    parts = [tables[name].agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name in required]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_load_summary(users: DataFrame, computers: DataFrame, licenses: DataFrame) -> DataFrame:
    """One row: user, service and disabled counts, computers, licence rows and unlicensed users."""
    u = users.agg(F.count(F.lit(1)).alias("total_users"),
                  F.count_if(F.col("is_service_account")).alias("service_users"),
                  F.count_if(F.col("enabled") == F.lit(False)).alias("disabled_users"))
    c = computers.agg(F.count(F.lit(1)).alias("total_computers"),
                      F.count_if(F.col("enabled") == F.lit(True)).alias("enabled_computers"))
    lic = licenses.agg(F.count_if(F.col("sku_id").isNotNull()).alias("license_assignments"),
                       F.count_if(F.col("sku_id").isNull()).alias("unlicensed_users"))
    cols = ["total_users", "service_users", "disabled_users", "total_computers",
            "enabled_computers", "license_assignments", "unlicensed_users"]
    parts = [p.select(*[(F.col(x) if x in p.columns else F.lit(None)).cast("bigint").alias(x)
                        for x in cols]) for p in (u, c, lic)]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.agg(*[F.coalesce(F.max(x), F.lit(0)).cast("bigint").alias(x) for x in cols])


def asset_load_summary(laptops: DataFrame, other: DataFrame) -> DataFrame:
    """Laptops per lifecycle stage and other assets per type, ranked within each kind.

    The ranking window is per kind over the distinct stage or type values,
    which are few whatever the number of assets.
    """
    stages = laptops.groupBy(F.col("lifecycle_stage").alias("value")).agg(
        F.count(F.lit(1)).alias("asset_count")).withColumn("kind", F.lit("lifecycle_stage"))
    types = other.groupBy(F.col("asset_type").alias("value")).agg(
        F.count(F.lit(1)).alias("asset_count")).withColumn("kind", F.lit("asset_type"))
    rows = stages.unionByName(types)
    w = Window.partitionBy("kind").orderBy(F.col("asset_count").desc(), F.col("value").asc())
    return rows.select("kind", "value", "asset_count", F.row_number().over(w).cast("int").alias("rank"))


# Reference SQL (DuckDB) over the landed tables, stating what the audits return.
def _audit_sql() -> dict[str, str]:
    from opslake.plans.assets import LOAD_LAPTOPS_SQL, LOAD_OTHER_ASSETS_SQL
    from opslake.plans.crm import LOADED_USER_ROLES_SQL
    from opslake.plans.directory import (LOAD_DIRECTORY_COMPUTERS_SQL, LOAD_DIRECTORY_GROUPS_SQL,
                                         LOAD_DIRECTORY_USERS_SQL, LOAD_ORG_UNITS_SQL)
    from opslake.plans.licenses import LOAD_LICENSE_SKUS_SQL, LOAD_USER_LICENSES_SQL
    from opslake.plans.monitoring import LOAD_HOSTS_SQL, LOAD_PROBLEMS_SQL
    from opslake.plans.tickets import LOAD_TICKETS_SQL

    summary = f"""
WITH u AS ({LOAD_DIRECTORY_USERS_SQL}), c AS ({LOAD_DIRECTORY_COMPUTERS_SQL}),
l AS ({LOAD_USER_LICENSES_SQL})
SELECT (SELECT count(*) FROM u) AS total_users,
       (SELECT count(*) FROM u WHERE is_service_account) AS service_users,
       (SELECT count(*) FROM u WHERE NOT enabled) AS disabled_users,
       (SELECT count(*) FROM c) AS total_computers,
       (SELECT count(*) FROM c WHERE enabled) AS enabled_computers,
       (SELECT count(*) FROM l WHERE sku_id IS NOT NULL) AS license_assignments,
       (SELECT count(*) FROM l WHERE sku_id IS NULL) AS unlicensed_users
"""
    tables = {
        "ad_users": LOAD_DIRECTORY_USERS_SQL, "ad_computers": LOAD_DIRECTORY_COMPUTERS_SQL,
        "ad_groups": LOAD_DIRECTORY_GROUPS_SQL, "ad_ous": LOAD_ORG_UNITS_SQL,
        "dynamics_roles": "SELECT DISTINCT lower(roleid) FROM crm_roles "
                          "WHERE roleid IS NOT NULL AND name IS NOT NULL",
        "dynamics_user_roles": LOADED_USER_ROLES_SQL,
        "ms365_license_skus": LOAD_LICENSE_SKUS_SQL, "ms365_user_licenses": LOAD_USER_LICENSES_SQL,
        "sdp_tickets": LOAD_TICKETS_SQL, "zabbix_problems": LOAD_PROBLEMS_SQL,
        "zabbix_hosts": LOAD_HOSTS_SQL, "kaspersky_devices": "SELECT * FROM endpoint_devices",
        "assets_laptops": LOAD_LAPTOPS_SQL, "assets_other": LOAD_OTHER_ASSETS_SQL,
    }
    counts = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS row_count"
        for name, sql in tables.items())
    return {"summary": summary, "counts": counts}


_AUDIT_SQL = _audit_sql()
SOURCE_LOAD_SUMMARY_SQL = _AUDIT_SQL["summary"]
TABLE_ROW_COUNTS_SQL = _AUDIT_SQL["counts"]
