"""Cloud licence products and per-user licence rows, and the views over them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.operators.merge import landing_number, strip_order, upsert_latest, with_order

SKU_COLUMNS = [
    "sku_id", "sku_part_number", "friendly_name", "capability_status", "consumed_units",
    "enabled_units", "suspended_units", "warning_units", "available_units", "utilization_pct",
    "service_plans",
]
LICENSE_COLUMNS = [
    "user_id", "sku_id", "upn", "email", "display_name", "department", "job_title",
    "account_enabled", "friendly_name", "created_datetime", "disabled_plans",
]


def _lookup(names: Mapping[str, str] | None, key: Column) -> Column:
    if not names:
        return F.lit(None).cast("string")
    table = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(table, key)


def utilization_pct(consumed: Column, enabled: Column) -> Column:
    """100·consumed/enabled rounded half-up to 2 places; 0 when enabled is not positive."""
    pct = F.round(consumed.cast("decimal(20,0)") * F.lit(100) / enabled.cast("decimal(20,0)"), 2)
    return F.when(enabled <= 0, F.lit(0)).otherwise(pct).cast("decimal(9,2)")


def normalize_license_skus(raw: DataFrame, names: Mapping[str, str] | None = None) -> DataFrame:
    """Licence products with unit totals, utilisation and a friendly name.

    ``names`` maps part numbers to friendly names; without it the friendly name
    is the part number.
    """
    enabled = F.coalesce(F.col("prepaidunits.enabled"), F.lit(0))
    suspended = F.coalesce(F.col("prepaidunits.suspended"), F.lit(0))
    warning = F.coalesce(F.col("prepaidunits.warning"), F.lit(0))
    consumed = F.col("consumedunits")
    return raw.select(
        F.col("skuid").alias("sku_id"),
        F.col("skupartnumber").alias("sku_part_number"),
        F.coalesce(_lookup(names, F.col("skupartnumber")), F.col("skupartnumber"))
        .alias("friendly_name"),
        F.col("capabilitystatus").alias("capability_status"),
        consumed.alias("consumed_units"),
        enabled.alias("enabled_units"),
        suspended.alias("suspended_units"),
        warning.alias("warning_units"),
        (enabled - consumed).alias("available_units"),
        utilization_pct(consumed, enabled).alias("utilization_pct"),
        F.col("serviceplans").alias("service_plans"),
    )


def load_license_skus(raw: DataFrame, names: Mapping[str, str] | None = None,
                      target: DataFrame | None = None, landing: int = 0) -> DataFrame:
    """Merge products into ``ms365_license_skus``; the last landing replaces all columns.

    A landing holds each product once, so a first load needs no aggregation.
    """
    skus = normalize_license_skus(raw, names)
    if target is None:
        return with_order(skus, [landing_number(landing)])
    return upsert_latest(target, skus, ["sku_id"], [landing_number(landing)])


def skus_table(raw: DataFrame, names: Mapping[str, str] | None = None) -> DataFrame:
    """The ``ms365_license_skus`` table from one landing."""
    return strip_order(load_license_skus(raw, names)).select(*SKU_COLUMNS)


def _first_per_sku(licences: Column) -> Column:
    """Licences with a non-blank SKU, each SKU once (its first entry)."""
    usable = F.filter(licences, lambda x: x["skuid"].isNotNull() & (F.trim(x["skuid"]) != ""))
    return F.filter(usable, lambda x, i: ~F.exists(F.slice(usable, 1, i),
                                                   lambda y: y["skuid"] == x["skuid"]))


def explode_user_licenses(users: DataFrame, skus: DataFrame,
                          keep_unlicensed: bool = True) -> DataFrame:
    """One row per cloud user and distinct licensed product.

    Blank SKU ids are skipped. A user left with none gets one row with a NULL
    SKU and the friendly name ``No License`` (dropped when ``keep_unlicensed``
    is false). The friendly name comes from the product table, else the SKU id.
    The de-duplication runs inside each user's array, so no shuffle is needed;
    the product table is the tenant's catalogue, a bounded list, and is broadcast.
    """
    licences = _first_per_sku(F.coalesce(F.col("assignedlicenses"),
                                         F.array().cast(users.schema["assignedlicenses"].dataType)))
    explode = F.explode_outer if keep_unlicensed else F.explode
    rows = users.select(
        F.col("id").alias("user_id"),
        F.col("userprincipalname").alias("upn"),
        F.lower("userprincipalname").alias("email"),
        F.col("displayname").alias("display_name"),
        F.col("department"),
        F.col("jobtitle").alias("job_title"),
        F.coalesce(F.col("accountenabled"), F.lit(True)).alias("account_enabled"),
        F.col("createddatetime").try_cast("timestamp").alias("created_datetime"),
        explode(licences).alias("_lic"),
    )
    names = skus.select(F.col("sku_id").alias("_sku"), F.col("friendly_name").alias("_sku_name"))
    joined = rows.join(names, rows["_lic.skuid"] == names["_sku"], "left")
    sku = F.col("_lic.skuid")
    return joined.select(
        "user_id",
        sku.alias("sku_id"),
        "upn", "email", "display_name", "department", "job_title", "account_enabled",
        F.when(sku.isNull(), F.lit("No License"))
        .otherwise(F.coalesce(F.col("_sku_name"), sku)).alias("friendly_name"),
        "created_datetime",
        F.col("_lic.disabledplans").alias("disabled_plans"),
    )


def load_user_licenses(users: DataFrame, skus: DataFrame, keep_unlicensed: bool = True,
                       target: DataFrame | None = None, landing: int = 0) -> DataFrame:
    """Merge licence rows into ``ms365_user_licenses`` on (user, SKU), NULL-safe; the last landing wins."""
    rows = explode_user_licenses(users, skus, keep_unlicensed)
    if target is None:
        return with_order(rows, [landing_number(landing)])
    return upsert_latest(target, rows, ["user_id", "sku_id"], [landing_number(landing)])


def licenses_table(users: DataFrame, skus: DataFrame, keep_unlicensed: bool = True) -> DataFrame:
    """The ``ms365_user_licenses`` table from one landing."""
    return strip_order(load_user_licenses(users, skus, keep_unlicensed)).select(*LICENSE_COLUMNS)


def license_summary(skus: DataFrame, licenses: DataFrame) -> DataFrame:
    """Each product's totals with distinct assigned users and departments; unused show 0."""
    usage = (licenses.where(F.col("sku_id").isNotNull())
             .groupBy("sku_id")
             .agg(F.countDistinct("user_id").alias("assigned_users"),
                  F.countDistinct("department").alias("departments_using")))
    joined = skus.join(usage, "sku_id", "left")
    return joined.select(
        "sku_id", "friendly_name", "sku_part_number", "consumed_units", "enabled_units",
        "available_units", "utilization_pct", "suspended_units", "capability_status",
        F.coalesce("assigned_users", F.lit(0)).cast("bigint").alias("assigned_users"),
        F.coalesce("departments_using", F.lit(0)).cast("bigint").alias("departments_using"),
    )


def license_by_department(licenses: DataFrame, skus: DataFrame) -> DataFrame:
    """Distinct licensed users per non-empty department and product name."""
    rows = licenses.where(F.col("sku_id").isNotNull() & F.col("department").isNotNull()
                          & (F.col("department") != ""))
    names = skus.select("sku_id", F.col("friendly_name").alias("_name"))
    return (rows.select("sku_id", "department", "user_id").join(names, "sku_id", "inner")
            .groupBy("department", F.col("_name").alias("friendly_name"))
            .agg(F.countDistinct("user_id").alias("user_count")))


# Reference SQL (DuckDB) over the landed tables, stating what the loads and views return.
LOAD_LICENSE_SKUS_SQL = """
SELECT skuid AS sku_id, skupartnumber AS sku_part_number, skupartnumber AS friendly_name,
       capabilitystatus AS capability_status, consumedunits AS consumed_units,
       coalesce(prepaidunits.enabled, 0) AS enabled_units,
       coalesce(prepaidunits.suspended, 0) AS suspended_units,
       coalesce(prepaidunits.warning, 0) AS warning_units,
       coalesce(prepaidunits.enabled, 0) - consumedunits AS available_units,
       CAST(CASE WHEN coalesce(prepaidunits.enabled, 0) <= 0 THEN 0
                 ELSE ((20000 * CAST(consumedunits AS BIGINT) + prepaidunits.enabled)
                       // (2 * prepaidunits.enabled)) / 100.0 END AS DECIMAL(9, 2)) AS utilization_pct,
       serviceplans AS service_plans
FROM cloud_skus
"""

LOAD_USER_LICENSES_SQL = """
WITH exploded AS (
  SELECT id, unnest(assignedlicenses) AS l, generate_subscripts(assignedlicenses, 1) AS pos
  FROM cloud_users),
good AS (
  SELECT id, l.skuid AS skuid, arg_min(l.disabledplans, pos) AS disabled_plans
  FROM exploded WHERE l.skuid IS NOT NULL AND trim(l.skuid) <> '' GROUP BY id, l.skuid),
rows AS (SELECT u.*, g.skuid AS lic_sku, g.disabled_plans
         FROM cloud_users u LEFT JOIN good g ON g.id = u.id)
SELECT r.id AS user_id, r.lic_sku AS sku_id, r.userprincipalname AS upn,
       lower(r.userprincipalname) AS email, r.displayname AS display_name, r.department,
       r.jobtitle AS job_title, coalesce(r.accountenabled, true) AS account_enabled,
       CASE WHEN r.lic_sku IS NULL THEN 'No License' ELSE coalesce(s.skupartnumber, r.lic_sku) END
         AS friendly_name,
       CASE WHEN regexp_matches(r.createddatetime, '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN TRY_CAST(r.createddatetime AS TIMESTAMPTZ)
            ELSE timezone('UTC', TRY_CAST(r.createddatetime AS TIMESTAMP)) END AS created_datetime, r.disabled_plans
FROM rows r LEFT JOIN cloud_skus s ON s.skuid = r.lic_sku
"""

LICENSE_SUMMARY_SQL = f"""
WITH skus AS ({LOAD_LICENSE_SKUS_SQL}), lic AS ({LOAD_USER_LICENSES_SQL})
SELECT s.sku_id, s.friendly_name, s.sku_part_number, s.consumed_units, s.enabled_units,
       s.available_units, s.utilization_pct, s.suspended_units, s.capability_status,
       count(DISTINCT l.user_id) AS assigned_users, count(DISTINCT l.department) AS departments_using
FROM skus s LEFT JOIN lic l ON l.sku_id = s.sku_id
GROUP BY ALL
"""

LICENSE_BY_DEPARTMENT_SQL = f"""
WITH skus AS ({LOAD_LICENSE_SKUS_SQL}), lic AS ({LOAD_USER_LICENSES_SQL})
SELECT l.department, s.friendly_name, count(DISTINCT l.user_id) AS user_count
FROM lic l JOIN skus s ON s.sku_id = l.sku_id
WHERE l.sku_id IS NOT NULL AND l.department IS NOT NULL AND l.department <> ''
GROUP BY l.department, s.friendly_name
"""
