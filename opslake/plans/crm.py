"""CRM security roles and user-to-role links, and the views over them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.operators.merge import conform_table, landing_number, strip_order, upsert_columns, upsert_latest
from opslake.schemas import UPDATE_COLUMNS

ROLE_COLUMNS = [
    "role_id", "role_name", "business_unit_id", "business_unit", "parent_role_id",
    "is_customizable", "is_managed", "is_inherited", "component_state", "created_on",
    "modified_on", "raw_payload",
]
USER_ROLE_COLUMNS = [
    "user_id", "role_id", "user_name", "user_upn", "full_name", "role_name", "business_unit",
    "assigned_on",
]


def json_flag(text) -> F.Column:
    """A flag sent as JSON: an object's ``Value``, a bare boolean, else NULL."""
    v = F.try_parse_json(text)
    kind = F.schema_of_variant(v)
    return (F.when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
            .when(kind.startswith("OBJECT"), F.try_variant_get(v, "$.Value", "boolean")))


def normalize_roles(raw: DataFrame) -> DataFrame:
    """Role records with lower-cased ids and the customisable flag decoded."""
    return raw.select(
        F.lower("roleid").alias("role_id"),
        F.col("name").alias("role_name"),
        F.lower("businessunitid").alias("business_unit_id"),
        F.col("businessunit_label").alias("business_unit"),
        F.lower("parentroleid").alias("parent_role_id"),
        json_flag(F.col("iscustomizable")).alias("is_customizable"),
        F.col("ismanaged").alias("is_managed"),
        F.lit(False).alias("is_inherited"),
        F.col("componentstate").alias("component_state"),
        F.col("createdon").alias("created_on"),
        F.col("modifiedon").alias("modified_on"),
        F.to_json(F.struct(*[F.col(c) for c in raw.columns]),
                  {"ignoreNullFields": "false"}).alias("raw_payload"),
    )


def normalize_user_roles(raw: DataFrame) -> DataFrame:
    """Link records keyed by lower-cased (user, role) ids."""
    return raw.select(
        F.lower("systemuserid").alias("user_id"),
        F.lower("roleid").alias("role_id"),
        F.col("domainname").alias("user_name"),
        F.lower("domainname").alias("user_upn"),
        F.col("fullname").alias("full_name"),
        F.lit(None).cast("string").alias("role_name"),
        F.col("businessunit_label").alias("business_unit"),
        F.col("assignedon").alias("assigned_on"),
        F.col("systemuserroleid").alias("_link_id"),
    )


ROLE_SCHEMA = (
    "role_id string, role_name string, business_unit_id string, business_unit string, "
    "parent_role_id string, is_customizable boolean, is_managed boolean, is_inherited boolean, "
    "component_state int, created_on timestamp, modified_on timestamp, raw_payload string"
)


def load_crm_roles(raw: DataFrame, target: DataFrame | None = None,
                   landing: int = 0) -> tuple[DataFrame, DataFrame]:
    """Merge role records into ``dynamics_roles``; returns (table, rejects).

    Rows without a role id or name are rejected. On conflict the name, business
    unit id and payload are updated and the rest kept. A later landing wins, whatever
    its modified time.
    """
    rows, rejects = conform_table(normalize_roles(raw), ROLE_SCHEMA,
                                  required=["role_id", "role_name"])
    merged = upsert_columns(target, rows, ["role_id"], [landing_number(landing), "modified_on", "raw_payload"],
                            UPDATE_COLUMNS["dynamics_roles"])
    return merged, rejects


def load_crm_user_roles(raw: DataFrame, target: DataFrame | None = None, landing: int = 0) -> DataFrame:
    """Merge links into ``dynamics_user_roles``: one row per (user, role), the last landing wins."""
    links = normalize_user_roles(raw).where(F.col("user_id").isNotNull()
                                            & F.col("role_id").isNotNull())
    merged = upsert_latest(target, links, ["user_id", "role_id"],
                           [landing_number(landing), "assigned_on", "_link_id"], order_only=["_link_id"])
    return merged


def roles_table(raw: DataFrame) -> DataFrame:
    """The ``dynamics_roles`` table from one landing."""
    return strip_order(load_crm_roles(raw)[0]).select(*ROLE_COLUMNS)


def user_roles_table(raw: DataFrame) -> DataFrame:
    """The ``dynamics_user_roles`` table from one landing."""
    return strip_order(load_crm_user_roles(raw)).select(*USER_ROLE_COLUMNS)


def role_user_counts(roles: DataFrame, user_roles: DataFrame) -> DataFrame:
    """Distinct users per role name, business unit and inherited flag; empty roles count 0."""
    joined = roles.select("role_id", "role_name", "business_unit", "is_inherited").join(
        user_roles.select("role_id", "user_id"), "role_id", "left")
    return joined.groupBy("role_name", "business_unit", "is_inherited").agg(
        F.countDistinct("user_id").alias("user_count"))


def orphan_roles(roles: DataFrame, user_roles: DataFrame) -> DataFrame:
    """Roles no link points to."""
    return roles.join(user_roles.select("role_id"), "role_id", "left_anti").select(
        "role_id", "role_name", "business_unit", "created_on")


def users_excessive_roles(user_roles: DataFrame, max_roles: int = 5) -> DataFrame:
    """Groups of (user, names, business unit) holding more than ``max_roles`` links."""
    return (user_roles.groupBy("user_id", "user_name", "full_name", "business_unit")
            .agg(F.count(F.lit(1)).alias("role_count"))
            .where(F.col("role_count") > max_roles))


# Reference SQL (DuckDB) over the landed tables, stating what the views return.
LOADED_USER_ROLES_SQL = """
SELECT user_id, role_id,
       arg_max_null(user_name, ord) AS user_name, arg_max_null(user_upn, ord) AS user_upn,
       arg_max_null(full_name, ord) AS full_name, CAST(NULL AS VARCHAR) AS role_name,
       arg_max_null(business_unit, ord) AS business_unit, arg_max_null(assigned_on, ord) AS assigned_on
FROM (SELECT lower(systemuserid) AS user_id, lower(roleid) AS role_id, domainname AS user_name,
             lower(domainname) AS user_upn, fullname AS full_name,
             businessunit_label AS business_unit, assignedon AS assigned_on,
             (coalesce(epoch_us(assignedon), -9223372036854775807), systemuserroleid) AS ord
      FROM crm_user_roles WHERE systemuserid IS NOT NULL AND roleid IS NOT NULL)
GROUP BY user_id, role_id
"""

LOADED_ROLES_SQL = """
SELECT lower(roleid) AS role_id, name AS role_name, businessunit_label AS business_unit,
       false AS is_inherited, createdon AS created_on
FROM crm_roles WHERE roleid IS NOT NULL AND name IS NOT NULL
"""

ROLE_USER_COUNTS_SQL = f"""
WITH roles AS ({LOADED_ROLES_SQL}), links AS ({LOADED_USER_ROLES_SQL})
SELECT r.role_name, r.business_unit, r.is_inherited, count(DISTINCT l.user_id) AS user_count
FROM roles r LEFT JOIN links l ON l.role_id = r.role_id
GROUP BY r.role_name, r.business_unit, r.is_inherited
"""

ORPHAN_ROLES_SQL = f"""
WITH roles AS ({LOADED_ROLES_SQL}), links AS ({LOADED_USER_ROLES_SQL})
SELECT role_id, role_name, business_unit, created_on FROM roles r
WHERE NOT EXISTS (SELECT 1 FROM links l WHERE l.role_id = r.role_id)
"""

USERS_EXCESSIVE_ROLES_SQL = f"""
WITH links AS ({LOADED_USER_ROLES_SQL})
SELECT user_id, user_name, full_name, business_unit, count(*) AS role_count
FROM links GROUP BY user_id, user_name, full_name, business_unit HAVING count(*) > 5
"""

LOAD_CRM_USER_ROLES_SQL = LOADED_USER_ROLES_SQL

GOVERNANCE_KPIS_SQL = f"""
WITH links AS ({LOADED_USER_ROLES_SQL})
SELECT (SELECT count(*) FROM ({ORPHAN_ROLES_SQL})) AS orphan_roles,
       (SELECT count(*) FROM (SELECT user_id FROM links GROUP BY user_id HAVING count(*) > 5))
         AS users_excessive_roles
"""
