"""What each system knows: device coverage, leavers' access and records of API pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.functions.messages import is_json_object
from opslake.plans.assets import LOAD_LAPTOPS_SQL
from opslake.plans.crm import LOAD_CRM_USER_ROLES_SQL
from opslake.plans.directory import LOAD_DIRECTORY_COMPUTERS_SQL, LOAD_DIRECTORY_USERS_SQL
from opslake.plans.licenses import LOAD_USER_LICENSES_SQL
from opslake.plans.monitoring import LOAD_HOSTS_SQL

#: Fields that may hold a page's records, in order of choice, and those that may name a record.
ENVELOPES = ["value", "requests", "result"]
RECORD_IDS = ["id", "systemuserroleid", "roleid", "hostid"]


def device_coverage(laptops: DataFrame, computers: DataFrame, hosts: DataFrame, devices: DataFrame) -> DataFrame:
    """Per device, which sources know it. Names compare without case and hyphens."""
    sources = {"in_assets": (laptops, "asset_tag"), "in_directory": (computers, "computer_name"),
               "in_monitoring": (hosts, "hostname"), "in_antivirus": (devices, "device_name")}
    named = None
    for flag, (table, name) in sources.items():
        enabled = F.col("enabled") if flag == "in_directory" else F.lit(None).cast("boolean")
        rows = table.select(F.lower(F.replace(F.col(name), F.lit("-"), F.lit(""))).alias("device"),
                            *(F.lit(f == flag).alias(f) for f in sources), enabled.alias("directory_enabled"))
        named = rows if named is None else named.unionByName(rows)
    flags = list(sources)
    return (named.where(F.col("device") != "").groupBy("device")
            .agg(*(F.bool_or(f).alias(f) for f in (*flags, "directory_enabled")))
            .select("device", *flags, sum((F.col(f).cast("int") for f in flags), F.lit(0)).alias("source_count"),
                    "directory_enabled"))


def _name(column: str) -> Column:
    """A name to compare by: trimmed, in lower case, NULL if empty."""
    return F.nullif(F.lower(F.trim(column)), F.lit(""))


def leaver_access(users: DataFrame, licenses: DataFrame, user_roles: DataFrame, laptops: DataFrame) -> DataFrame:
    """Disabled accounts of people that still hold something, and how much of it."""
    gone = users.where(~F.col("enabled") & ~F.col("is_service_account")).select(
        "sam_account", "display_name", "department", _name("display_name").alias("_person"),
        F.array_compact(F.array_distinct(F.array(_name("upn"), _name("email")))).alias("_logins"),
        F.size(F.array_distinct(F.coalesce("member_of_dns", F.array().cast("array<string>")))).cast("bigint").alias("group_count"))
    logins = gone.select("sam_account", F.explode("_logins").alias("_login"))
    held = logins.join(licenses.select(_name("email").alias("_login"), "sku_id", "account_enabled"), "_login").groupBy(
        "sam_account").agg(F.bool_or("account_enabled").alias("cloud_enabled"), F.countDistinct("sku_id").alias("license_count"))
    roles = logins.join(user_roles.select(_name("user_upn").alias("_login"), "role_id"), "_login").groupBy(
        "sam_account").agg(F.countDistinct("role_id").alias("role_count"))
    kept = laptops.groupBy(_name("assigned_to").alias("_person")).agg(F.count("*").alias("laptop_count"))
    counts = ["license_count", "role_count", "group_count", "laptop_count"]
    return (gone.join(held, "sam_account", "left").join(roles, "sam_account", "left").join(kept, "_person", "left")
            .select("sam_account", "display_name", "department",
                    F.coalesce("cloud_enabled", F.lit(False)).alias("cloud_enabled"),
                    *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts))
            .where(F.col("cloud_enabled") | (F.greatest(*counts) > 0)))


def page_records(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Response pages as (records, rejected pages with a reason); each page_id counts once."""
    body = F.when(is_json_object(F.col("body")), F.try_parse_json("body"))
    read = pages.dropDuplicates(["page_id"]).select("page_id", "source", "resource", body.alias("_page"))
    found = F.coalesce(*(F.try_variant_get("_page", f"$.{e}", "array<variant>") for e in ENVELOPES))
    reason = (F.when(F.col("_page").isNull(), "not one JSON object")
              .when(F.try_variant_get("_page", "$.error", "variant").isNotNull(), "error")
              .when(found.isNull(), "no records array"))
    read = read.withColumn("reason", reason)
    record = F.col("_record")
    records = (read.where("reason IS NULL").select("page_id", "source", "resource", F.posexplode(found).alias("position", "_record"))
               .where(F.schema_of_variant(record).startswith("OBJECT"))
               .select("page_id", "position", "source", "resource",
                       F.coalesce(*(F.try_variant_get(record, f"$.{i}", "string") for i in RECORD_IDS)).alias("record_id"),
                       F.to_json(record).alias("record")))
    return records, read.where("reason IS NOT NULL").select("page_id", "reason")


# Reference SQL (DuckDB) over the landed tables, stating what the jobs return.
DEVICE_COVERAGE_SQL = f"""
WITH names AS (
    SELECT asset_tag AS name, 1 AS source, NULL AS enabled FROM ({LOAD_LAPTOPS_SQL})
    UNION ALL SELECT computer_name, 2, enabled FROM ({LOAD_DIRECTORY_COMPUTERS_SQL})
    UNION ALL SELECT hostname, 3, NULL FROM ({LOAD_HOSTS_SQL})
    UNION ALL SELECT device_name, 4, NULL FROM endpoint_devices)
SELECT lower(replace(name, '-', '')) AS device, bool_or(source = 1) AS in_assets, bool_or(source = 2) AS in_directory,
       bool_or(source = 3) AS in_monitoring, bool_or(source = 4) AS in_antivirus,
       CAST(count(DISTINCT source) AS INTEGER) AS source_count, bool_or(enabled) AS directory_enabled
FROM names WHERE replace(name, '-', '') <> '' GROUP BY 1
"""

LEAVER_ACCESS_SQL = f"""
WITH gone AS (SELECT * FROM ({LOAD_DIRECTORY_USERS_SQL}) WHERE NOT enabled AND NOT is_service_account),
licences AS (SELECT lower(trim(email)) AS login, * FROM ({LOAD_USER_LICENSES_SQL}) WHERE trim(email) <> ''),
links AS (SELECT lower(trim(user_upn)) AS login, role_id FROM ({LOAD_CRM_USER_ROLES_SQL}) WHERE trim(user_upn) <> ''),
laptops AS (SELECT lower(trim(assigned_to)) AS person FROM ({LOAD_LAPTOPS_SQL}) WHERE trim(assigned_to) <> ''),
counted AS (
    SELECT sam_account, display_name, department,
           coalesce((SELECT bool_or(l.account_enabled) FROM licences l
                     WHERE l.login = lower(trim(g.upn)) OR l.login = lower(trim(g.email))), false) AS cloud_enabled,
           (SELECT count(DISTINCT l.sku_id) FROM licences l
            WHERE l.login = lower(trim(g.upn)) OR l.login = lower(trim(g.email))) AS license_count,
           (SELECT count(DISTINCT r.role_id) FROM links r
            WHERE r.login = lower(trim(g.upn)) OR r.login = lower(trim(g.email))) AS role_count,
           coalesce(len(list_distinct(member_of_dns)), 0) AS group_count,
           (SELECT count(*) FROM laptops p WHERE p.person = lower(trim(g.display_name))) AS laptop_count
    FROM gone g)
SELECT * FROM counted WHERE cloud_enabled OR license_count + role_count + group_count + laptop_count > 0
"""
