"""Employee identity: directory accounts joined to cloud licence rows and laptops."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.functions.clock import instant

MASTER_COLUMNS = [
    "sam_account", "upn", "canonical_email", "display_name", "first_name", "last_name",
    "department", "job_title", "ad_ou", "ad_enabled", "locked_out", "is_service_account",
    "ad_last_logon", "pwd_last_set", "entra_upn", "entra_display_name", "entra_enabled",
    "license_count", "laptop_asset_tag",
]


def canonical_email(users: DataFrame) -> Column:
    """The identity key of an account: ``lower(coalesce(email, upn))``."""
    return F.lower(F.coalesce(users["email"], users["upn"]))


def _pick_order() -> Column:
    """Order of licence rows for the picked row: lowest (user_id, sku_id), NULL SKU last."""
    return F.struct(F.col("user_id").alias("u"), F.col("sku_id").isNull().alias("n"),
                    F.col("sku_id").alias("s"))


def licence_identity(licenses: DataFrame) -> DataFrame:
    """One row per lower-cased licence email: the picked row's identity and the count of
    distinct licensed products. One aggregation, partial on every task."""
    picked = F.struct(F.col("upn").alias("entra_upn"),
                      F.col("display_name").alias("entra_display_name"),
                      F.col("account_enabled").alias("entra_enabled"),
                      F.col("department").alias("_lic_department"),
                      F.col("job_title").alias("_lic_job_title"))
    return (licenses.groupBy(F.lower("email").alias("_match"))
            .agg(F.min_by(picked, _pick_order()).alias("_p"),
                 F.countDistinct("sku_id").alias("license_count"))
            .select("_match", "_p.*", "license_count"))


def first_word(name: Column) -> Column:
    """The lower-cased first space-separated word; NULL when empty."""
    w = F.lower(F.split_part(name, F.lit(" "), F.lit(1)))
    return F.when(w != "", w)


def laptop_by_name_word(laptops: DataFrame, words: DataFrame) -> DataFrame:
    """Lowest laptop tag per name word contained in the laptop's assignee text.

    A substring test between every name and every laptop would be a nested
    loop. Instead each assignee is cut into its substrings of the lengths the
    name words have (a short, bounded list), the lowest tag is kept per
    substring, and names equi-join on it.
    """
    lengths = sorted(r[0] for r in words.select(F.length("word")).distinct().collect()
                     if r[0] is not None)
    if not lengths:
        return laptops.sparkSession.createDataFrame([], "word string, laptop_asset_tag string")
    text = F.lower("assigned_to")
    size = F.length(text)

    def cuts(n: int) -> Column:
        starts = F.when(size >= n, F.sequence(F.lit(1), size - n + 1)).otherwise(
            F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.substring(text, i, n))

    pieces = F.array_distinct(F.flatten(F.array(*[cuts(n) for n in lengths])))
    return (laptops.where(F.col("assigned_to").isNotNull() & F.col("asset_tag").isNotNull())
            .select(F.explode(pieces).alias("word"), "asset_tag")
            .groupBy("word").agg(F.min("asset_tag").alias("laptop_asset_tag")))


def employee_master(users: DataFrame, licenses: DataFrame, laptops: DataFrame) -> DataFrame:
    """One row per non-service account with its cloud identity, licence count and laptop."""
    staff = users.where(~F.col("is_service_account")).withColumn(
        "canonical_email", canonical_email(users)).withColumn(
        "_word", first_word(F.col("display_name")))
    ident = licence_identity(licenses)
    words = staff.select(F.col("_word").alias("word")).where(F.col("word").isNotNull()).distinct()
    tags = laptop_by_name_word(laptops, words)
    joined = (staff.join(ident, staff["canonical_email"] == ident["_match"], "left")
              .join(tags, F.col("_word") == tags["word"], "left"))
    return joined.select(
        "sam_account", "upn", "canonical_email", "display_name", "first_name", "last_name",
        F.coalesce("department", "_lic_department").alias("department"),
        F.coalesce("title", "_lic_job_title").alias("job_title"),
        F.col("ou").alias("ad_ou"), F.col("enabled").alias("ad_enabled"), "locked_out",
        "is_service_account", F.col("last_logon").alias("ad_last_logon"), "pwd_last_set",
        "entra_upn", "entra_display_name", "entra_enabled",
        F.coalesce("license_count", F.lit(0)).cast("bigint").alias("license_count"),
        "laptop_asset_tag",
    )


SYNC_AD_ONLY = "AD-only — missing in Entra"
SYNC_AD_DISABLED = "Disabled in AD"
SYNC_CLOUD_DISABLED = "Disabled in Entra"
SYNC_OK = "Synced"


def identity_sync_status(users: DataFrame, licenses: DataFrame) -> DataFrame:
    """Per non-service account: synced, missing in the cloud, or disabled on a side."""
    staff = users.where(~F.col("is_service_account")).withColumn("_key", canonical_email(users))
    ident = licence_identity(licenses)
    j = staff.join(ident, staff["_key"] == ident["_match"], "left")
    status = (F.when(F.col("_match").isNull(), SYNC_AD_ONLY)
              .when(F.col("enabled") == F.lit(False), SYNC_AD_DISABLED)
              .when(F.col("entra_enabled") == F.lit(False), SYNC_CLOUD_DISABLED)
              .otherwise(SYNC_OK))
    return j.select("sam_account", F.col("display_name").alias("ad_display_name"),
                    F.col("email").alias("ad_email"), F.col("enabled").alias("ad_enabled"),
                    "ou", "department", "entra_upn", "entra_display_name", "entra_enabled",
                    status.alias("sync_status"))


GAP_AD_ONLY = "In AD, not in Entra"
GAP_CLOUD_ONLY = "In Entra, not in AD"


def identity_gap(users: DataFrame, licenses: DataFrame) -> DataFrame:
    """Enabled staff accounts absent from the cloud, and enabled cloud users absent from
    the directory. Both sides are anti joins on the lower-cased identity key."""
    keyed = users.withColumn("_key", canonical_email(users))
    cloud_keys = licenses.select(F.lower("email").alias("_key")).distinct()
    ad_only = (keyed.where(F.col("enabled") & ~F.col("is_service_account"))
               .join(cloud_keys, "_key", "left_anti")
               .select(F.lit(GAP_AD_ONLY).alias("gap_type"), F.col("sam_account").alias("id"),
                       "display_name", F.coalesce("email", "upn").alias("email"), "department"))
    per_user = (licenses.groupBy("user_id")
                .agg(F.min_by(F.struct("display_name", "email", "department", "account_enabled"),
                              F.struct(F.col("sku_id").isNull(), F.col("sku_id"))).alias("_p"))
                .select("user_id", "_p.*"))
    cloud_only = (per_user.where(F.col("account_enabled"))
                  .withColumn("_key", F.lower("email"))
                  .join(keyed.select("_key").where(F.col("_key").isNotNull()).distinct(),
                        "_key", "left_anti")
                  .select(F.lit(GAP_CLOUD_ONLY).alias("gap_type"), F.col("user_id").alias("id"),
                          "display_name", "email", "department"))
    return ad_only.unionByName(cloud_only)


def service_account_activity(users: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Service accounts graded by last logon: stale over 90 days, inactive over 30."""
    now = instant(as_of)
    logon = F.col("last_logon")
    status = (F.when(logon < now - F.expr("INTERVAL 90 DAYS"), "Stale (>90d)")
              .when(logon < now - F.expr("INTERVAL 30 DAYS"), "Inactive (>30d)")
              .otherwise("Active"))
    return users.where(F.col("is_service_account")).select(
        "sam_account", "display_name", "description", "ou", "enabled", "last_logon",
        "pwd_last_set", "pwd_no_expire", status.alias("activity_status"))


def service_account_reasons(users: DataFrame) -> DataFrame:
    """Accounts to review, with the first reason: no email, no manager, or service flag."""
    no_email = F.col("email").isNull() | (F.col("email") == "")
    no_manager = F.col("manager_dn").isNull() | (F.col("manager_dn") == "")
    reason = (F.when(no_email, "No email").when(no_manager, "No manager")
              .otherwise("Flagged as service account"))
    return users.where(F.col("is_service_account") | no_email | no_manager).select(
        "sam_account", "display_name", "upn", "department", "enabled", "last_logon",
        reason.alias("reason"))


def users_no_laptop(master: DataFrame, strict: bool = False) -> DataFrame:
    """Employees with no matched laptop whose cloud account is not disabled."""
    cloud_ok = (F.col("entra_enabled") == F.lit(True)) if strict else \
        ~F.col("entra_enabled").eqNullSafe(F.lit(False))
    return master.where(F.col("laptop_asset_tag").isNull() & cloud_ok).select(
        "sam_account", "canonical_email", "display_name", "department", "ad_ou",
        "entra_enabled", "license_count")


# Reference SQL (DuckDB) over the landed tables, stating what the views return.
def _identity_sql() -> dict[str, str]:
    from opslake.plans.assets import LOAD_LAPTOPS_SQL
    from opslake.plans.directory import LOAD_DIRECTORY_USERS_SQL
    from opslake.plans.licenses import LOAD_USER_LICENSES_SQL

    base = f"""
WITH users AS ({LOAD_DIRECTORY_USERS_SQL}), lic AS ({LOAD_USER_LICENSES_SQL}),
picked AS (
  SELECT lower(email) AS m,
         arg_min_null({{'upn': upn, 'dn': display_name, 'en': account_enabled,
                        'dep': department, 'jt': job_title}},
                      (user_id, sku_id IS NULL, sku_id)) AS p,
         count(DISTINCT sku_id) AS n
  FROM lic GROUP BY 1)"""
    master = f"""{base},
laptops AS ({LOAD_LAPTOPS_SQL}),
staff AS (SELECT *, lower(coalesce(email, upn)) AS ce,
                 nullif(lower(split_part(display_name, ' ', 1)), '') AS w
          FROM users WHERE NOT is_service_account),
tags AS (SELECT s.sam_account, min(l.asset_tag) AS t FROM staff s JOIN laptops l
           ON s.w IS NOT NULL AND contains(lower(l.assigned_to), s.w) GROUP BY s.sam_account)
SELECT s.sam_account, s.upn, s.ce AS canonical_email, s.display_name, s.first_name, s.last_name,
       coalesce(s.department, p.p.dep) AS department, coalesce(s.title, p.p.jt) AS job_title,
       s.ou AS ad_ou, s.enabled AS ad_enabled, s.locked_out, s.is_service_account,
       s.last_logon AS ad_last_logon, s.pwd_last_set, p.p.upn AS entra_upn,
       p.p.dn AS entra_display_name, p.p.en AS entra_enabled,
       coalesce(p.n, 0) AS license_count, t.t AS laptop_asset_tag
FROM staff s LEFT JOIN picked p ON p.m = s.ce LEFT JOIN tags t ON t.sam_account = s.sam_account
"""
    sync = f"""{base}
SELECT u.sam_account, u.display_name AS ad_display_name, u.email AS ad_email,
       u.enabled AS ad_enabled, u.ou, u.department, p.p.upn AS entra_upn,
       p.p.dn AS entra_display_name, p.p.en AS entra_enabled,
       CASE WHEN p.m IS NULL THEN 'AD-only — missing in Entra'
            WHEN u.enabled = false THEN 'Disabled in AD'
            WHEN p.p.en = false THEN 'Disabled in Entra' ELSE 'Synced' END AS sync_status
FROM users u LEFT JOIN picked p ON p.m = lower(coalesce(u.email, u.upn))
WHERE NOT u.is_service_account
"""
    gap = f"""
WITH users AS ({LOAD_DIRECTORY_USERS_SQL}), lic AS ({LOAD_USER_LICENSES_SQL}),
per_user AS (SELECT user_id, arg_min_null({{'dn': display_name, 'em': email, 'dep': department,
                                            'en': account_enabled}},
                                          (sku_id IS NULL, sku_id)) AS p
             FROM lic GROUP BY user_id)
SELECT 'In AD, not in Entra' AS gap_type, u.sam_account AS id, u.display_name,
       coalesce(u.email, u.upn) AS email, u.department
FROM users u
WHERE u.enabled AND NOT u.is_service_account
  AND NOT EXISTS (SELECT 1 FROM lic l WHERE lower(l.email) = lower(coalesce(u.email, u.upn)))
UNION ALL
SELECT 'In Entra, not in AD', user_id, p.dn, p.em, p.dep FROM per_user
WHERE p.en AND NOT EXISTS (SELECT 1 FROM users u WHERE lower(coalesce(u.email, u.upn)) = lower(p.em))
"""
    return {"master": master, "sync": sync, "gap": gap}


_IDENTITY_SQL = _identity_sql()
EMPLOYEE_MASTER_SQL = _IDENTITY_SQL["master"]
IDENTITY_SYNC_STATUS_SQL = _IDENTITY_SQL["sync"]
IDENTITY_GAP_SQL = _IDENTITY_SQL["gap"]

USERS_NO_LAPTOP_SQL = f"""
SELECT sam_account, canonical_email, display_name, department, ad_ou, entra_enabled, license_count
FROM ({EMPLOYEE_MASTER_SQL})
WHERE laptop_asset_tag IS NULL AND entra_enabled IS DISTINCT FROM false
"""


def _users_sql() -> str:
    from opslake.plans.directory import LOAD_DIRECTORY_USERS_SQL

    return LOAD_DIRECTORY_USERS_SQL


SERVICE_ACCOUNT_ACTIVITY_SQL = f"""
SELECT sam_account, display_name, description, ou, enabled, last_logon, pwd_last_set,
       pwd_no_expire,
       CASE WHEN last_logon < TIMESTAMPTZ '2025-09-02 00:00:00+00' THEN 'Stale (>90d)'
            WHEN last_logon < TIMESTAMPTZ '2025-11-01 00:00:00+00' THEN 'Inactive (>30d)'
            ELSE 'Active' END AS activity_status
FROM ({_users_sql()}) WHERE is_service_account
"""

SERVICE_ACCOUNT_REASONS_SQL = f"""
SELECT sam_account, display_name, upn, department, enabled, last_logon,
       CASE WHEN email IS NULL OR email = '' THEN 'No email'
            WHEN manager_dn IS NULL OR manager_dn = '' THEN 'No manager'
            ELSE 'Flagged as service account' END AS reason
FROM ({_users_sql()})
WHERE is_service_account OR email IS NULL OR email = '' OR manager_dn IS NULL OR manager_dn = ''
"""


def _slice_sql() -> str:
    from opslake.plans.tickets import LOAD_TICKETS_SQL

    return f"""
WITH d AS (SELECT canonical_email, arg_min_null(department, sam_account) AS department
           FROM ({EMPLOYEE_MASTER_SQL}) WHERE canonical_email IS NOT NULL GROUP BY 1)
SELECT d.department, count(*) AS ticket_count
FROM ({LOAD_TICKETS_SQL}) t LEFT JOIN d ON d.canonical_email = lower(t.requester_email)
GROUP BY d.department
"""


SLICE_BY_DIMENSION_SQL = _slice_sql()
