"""Directory landings to the user, computer, group and OU tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.functions import directory as D
from opslake.operators.merge import landing_number, strip_order, upsert_columns
from opslake.schemas import UPDATE_COLUMNS

# Account-control bits used by the jobs.
UAC_DISABLED = 0x2
UAC_LOCKOUT = 0x10
UAC_DONT_EXPIRE_PASSWD = 0x10000

# groupType values and their labels.
GROUP_TYPES = {
    -2147483646: "Global Security",
    -2147483644: "Domain Local Security",
    -2147483640: "Universal Security",
    2: "Global Distribution",
    4: "Domain Local Distribution",
    8: "Universal Distribution",
}


def user_entries(entries: DataFrame) -> DataFrame:
    """Entries whose classes hold ``user`` but not ``computer``."""
    return entries.where(D.has_class("user") & ~D.has_class("computer"))


def normalize_directory_users(entries: DataFrame) -> DataFrame:
    """One record per landed user entry, attributes decoded.

    ``email`` is the lower-cased mail, else the UPN. Disabled, locked and
    password-never-expires come from the account-control bits (unparsable means
    enabled, no flags). A service account sits in a ServiceAccounts OU, has
    ``svc`` in its login or ``service`` in its description.
    """
    a = D.attr
    users = user_entries(entries)
    mail = a("mail")
    upn = a("userPrincipalName")
    uac = D.account_control(a("userAccountControl"))
    sam = a("sAMAccountName")
    description = a("description")
    dn = F.col("dn")
    member_of = D.attr_values("memberOf")
    service = (dn.contains("OU=ServiceAccounts") | dn.contains("OU=Service Accounts")
               | F.coalesce(F.lower(sam).contains("svc"), F.lit(False))
               | F.coalesce(F.lower(description).contains("service"), F.lit(False)))
    manager = a("manager")
    return users.select(
        sam.alias("sam_account"),
        upn.alias("upn"),
        F.lower(F.when(mail.isNull() | (mail == ""), upn).otherwise(mail)).alias("email"),
        a("displayName").alias("display_name"),
        a("givenName").alias("first_name"),
        a("sn").alias("last_name"),
        a("department").alias("department"),
        a("title").alias("title"),
        a("company").alias("company"),
        a("physicalDeliveryOfficeName").alias("office"),
        a("telephoneNumber").alias("phone"),
        a("mobile").alias("mobile"),
        description.alias("description"),
        manager.alias("manager_dn"),
        D.first_rdn_value(manager, "CN").alias("manager_cn"),
        D.first_rdn_value(dn, "OU").alias("ou"),
        dn.alias("distinguished_name"),
        (~D.flag_set(uac, UAC_DISABLED)).alias("enabled"),
        D.flag_set(uac, UAC_LOCKOUT).alias("locked_out"),
        D.flag_set(uac, UAC_DONT_EXPIRE_PASSWD).alias("pwd_no_expire"),
        service.alias("is_service_account"),
        D.directory_time(a("whenCreated")).alias("created"),
        D.directory_time(a("whenChanged")).alias("modified"),
        D.directory_time(a("lastLogonTimestamp")).alias("last_logon"),
        D.directory_time(a("pwdLastSet")).alias("pwd_last_set"),
        D.decode_sid(a("objectSid")).alias("object_sid"),
        member_of.alias("member_of_dns"),
        F.transform(member_of, lambda g: D.first_rdn_value(g, "CN")).alias("member_of_names"),
    )


def normalize_directory_computers(entries: DataFrame) -> DataFrame:
    """One record per landed computer entry."""
    a = D.attr
    uac = D.account_control(a("userAccountControl"))
    return entries.where(D.has_class("computer")).select(
        a("cn").alias("computer_name"),
        a("dNSHostName").alias("dns_hostname"),
        a("operatingSystem").alias("os"),
        a("operatingSystemVersion").alias("os_version"),
        a("description").alias("description"),
        a("location").alias("location"),
        D.first_rdn_value(F.col("dn"), "OU").alias("ou"),
        F.col("dn").alias("distinguished_name"),
        (~D.flag_set(uac, UAC_DISABLED)).alias("enabled"),
        D.directory_time(a("whenCreated")).alias("created"),
        D.directory_time(a("whenChanged")).alias("modified"),
        D.directory_time(a("lastLogonTimestamp")).alias("last_logon"),
    )


def group_type_label(text) -> F.Column:
    """The label of a ``groupType`` value, else the number as text."""
    n = F.when(F.trim(text).rlike(r"^[+-]?[0-9]+$"), F.trim(text)).try_cast("bigint")
    labels = F.create_map(*[x for k, v in GROUP_TYPES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(labels, n), n.cast("string"), text)


def normalize_directory_groups(entries: DataFrame) -> DataFrame:
    """One record per landed group entry, with members and parent groups."""
    a = D.attr
    members = D.attr_values("member")
    parents = D.attr_values("memberOf")
    return entries.where(D.has_class("group")).select(
        a("cn").alias("group_name"),
        group_type_label(a("groupType")).alias("group_type"),
        a("description").alias("description"),
        F.size(members).alias("member_count"),
        D.first_rdn_value(F.col("dn"), "OU").alias("ou"),
        F.col("dn").alias("distinguished_name"),
        D.directory_time(a("whenCreated")).alias("created"),
        members.alias("member_dns"),
        F.transform(members, lambda m: D.first_rdn_value(m, "CN")).alias("member_names"),
        F.transform(parents, lambda g: D.first_rdn_value(g, "CN")).alias("parent_groups"),
    )


def normalize_org_units(entries: DataFrame) -> DataFrame:
    """One record per landed OU entry with depth, parent DN and a root-first path."""
    a = D.attr
    dn = F.col("dn")
    ous = D.ou_values(dn)
    return entries.where(D.has_class("organizationalUnit")).select(
        dn.alias("distinguished_name"),
        a("ou").alias("ou_name"),
        a("description").alias("description"),
        F.size(ous).alias("depth"),
        D.parent_dn(dn).alias("parent_dn"),
        F.array_join(F.transform(F.reverse(ous), D.unescape_dn_value), " > ").alias("path"),
        D.directory_time(a("whenCreated")).alias("created"),
    )


def _load(records: DataFrame, key: str, table: str, target: DataFrame | None, landing: int) -> DataFrame:
    # A later landing wins. Within one, the DN makes the pick among distinct
    # entries sharing a key deterministic.
    return upsert_columns(target, records.where(F.col(key).isNotNull()), [key],
                          [landing_number(landing), "distinguished_name"], UPDATE_COLUMNS[table])


def load_directory_users(entries: DataFrame, target: DataFrame | None = None,
                         landing: int = 0) -> DataFrame:
    """Merge landed user entries into ``ad_users``, one row per login."""
    return _load(normalize_directory_users(entries), "sam_account", "ad_users", target, landing)


def load_directory_computers(entries: DataFrame, target: DataFrame | None = None,
                             landing: int = 0) -> DataFrame:
    """Merge landed computer entries into ``ad_computers``, one row per computer name."""
    return _load(normalize_directory_computers(entries), "computer_name", "ad_computers", target, landing)


def load_directory_groups(entries: DataFrame, target: DataFrame | None = None,
                          landing: int = 0) -> DataFrame:
    """Merge landed group entries into ``ad_groups``, one row per group name."""
    return _load(normalize_directory_groups(entries), "group_name", "ad_groups", target, landing)


def load_org_units(entries: DataFrame, target: DataFrame | None = None,
                   landing: int = 0) -> DataFrame:
    """Merge landed OU entries into ``ad_ous``, one row per DN."""
    return _load(normalize_org_units(entries), "distinguished_name", "ad_ous", target, landing)


USER_COLUMNS = [
    "sam_account", "upn", "email", "display_name", "first_name", "last_name", "department",
    "title", "company", "office", "phone", "mobile", "description", "manager_dn", "manager_cn",
    "ou", "distinguished_name", "enabled", "locked_out", "pwd_no_expire", "is_service_account",
    "created", "modified", "last_logon", "pwd_last_set", "object_sid", "member_of_dns",
    "member_of_names",
]
COMPUTER_COLUMNS = [
    "computer_name", "dns_hostname", "os", "os_version", "description", "location", "ou",
    "distinguished_name", "enabled", "created", "modified", "last_logon",
]
GROUP_COLUMNS = [
    "group_name", "group_type", "description", "member_count", "ou", "distinguished_name",
    "created", "member_dns", "member_names", "parent_groups",
]
OU_COLUMNS = ["distinguished_name", "ou_name", "description", "depth", "parent_dn", "path",
              "created"]


def users_table(entries: DataFrame) -> DataFrame:
    """The ``ad_users`` table built from one landing."""
    return strip_order(load_directory_users(entries)).select(*USER_COLUMNS)


def computers_table(entries: DataFrame) -> DataFrame:
    """The ``ad_computers`` table built from one landing."""
    return strip_order(load_directory_computers(entries)).select(*COMPUTER_COLUMNS)


def groups_table(entries: DataFrame) -> DataFrame:
    """The ``ad_groups`` table built from one landing."""
    return strip_order(load_directory_groups(entries)).select(*GROUP_COLUMNS)


def ous_table(entries: DataFrame) -> DataFrame:
    """The ``ad_ous`` table built from one landing."""
    return strip_order(load_org_units(entries)).select(*OU_COLUMNS)


# Reference SQL (DuckDB) over the landed entries, stating what the loads return.
def _sql_parts(dn: str) -> str:
    return (f"list_transform(string_split(replace({dn}, '\\,', chr(1)), ','), "
            f"lambda p: trim(replace(p, chr(1), '\\,')))")


def _sql_rdn(dn: str, kind: str) -> str:
    return (f"list_transform(list_filter({_sql_parts(dn)}, lambda p: upper(substr(p, 1, 3)) = "
            f"'{kind}='), lambda p: substr(p, 4))")


def _sql_time(x: str) -> str:
    gen = f"regexp_extract({x}, '^\\s*([0-9]{{14}})(?:\\.[0-9]+)?Z?\\s*$', 1)"
    t = f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN TRY_CAST(trim({x}) AS BIGINT) END)"
    micros = f"(CASE WHEN {t} >= 0 THEN {t} // 10 ELSE -((-{t} + 9) // 10) END - 11644473600000000)"
    ticks = (f"CASE WHEN {t} NOT IN (0, 9223372036854775807) AND {micros} BETWEEN "
             f"-62135596800000000 AND 253402300799999999 THEN make_timestamptz({micros}) END")
    return (f"coalesce(CASE WHEN {gen} <> '' THEN timezone('UTC', try_strptime({gen}, "
            f"'%Y%m%d%H%M%S')) END, {ticks})")


def _sql_uac(x: str) -> str:
    return (f"coalesce(CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({x}) AS BIGINT) END, 0)")


def _sql_sid(x: str) -> str:
    h = f"lower(trim({x}))"
    cnt = f"CAST('0x' || substr({h}, 3, 2) AS INTEGER)"
    ok = (f"(regexp_full_match({h}, '([0-9a-f]{{2}})+') AND length({h}) >= 16 "
          f"AND length({h}) = 16 + 8 * {cnt})")
    sub = (f"list_transform(range({cnt}), lambda i: CAST(CAST('0x' || substr({h}, 23 + 8 * i, 2) "
           f"|| substr({h}, 21 + 8 * i, 2) || substr({h}, 19 + 8 * i, 2) || substr({h}, 17 + 8 * i, 2)"
           f" AS BIGINT) AS VARCHAR))")
    text = (f"'S-' || CAST(CAST('0x' || substr({h}, 1, 2) AS INTEGER) AS VARCHAR) || '-' || "
            f"CAST(CAST('0x' || substr({h}, 5, 12) AS BIGINT) AS VARCHAR) || '-' || "
            f"array_to_string({sub}, '-')")
    return f"CASE WHEN coalesce({ok}, false) THEN {text} END"


def _sql_has_class(name: str) -> str:
    return f"list_contains(list_transform(a['objectClass'], lambda c: lower(c)), '{name.lower()}')"


def _v(name: str) -> str:
    return f"a['{name}'][1]"


_SQL_DISTINCT_ENTRIES = "SELECT dn, any_value(attributes) AS a FROM directory_entries GROUP BY dn"

LOAD_DIRECTORY_USERS_SQL = f"""
WITH e AS ({_SQL_DISTINCT_ENTRIES}),
u AS (SELECT dn, a, {_sql_uac(_v('userAccountControl'))} AS uac,
             coalesce(a['memberOf'], CAST([] AS VARCHAR[])) AS mo
      FROM e WHERE {_sql_has_class('user')} AND NOT {_sql_has_class('computer')}
        AND {_v('sAMAccountName')} IS NOT NULL),
rows AS (
  SELECT {_v('sAMAccountName')} AS sam_account, {_v('userPrincipalName')} AS upn,
         lower(CASE WHEN {_v('mail')} IS NULL OR {_v('mail')} = '' THEN {_v('userPrincipalName')}
                    ELSE {_v('mail')} END) AS email,
         {_v('displayName')} AS display_name, {_v('givenName')} AS first_name,
         {_v('sn')} AS last_name, {_v('department')} AS department, {_v('title')} AS title,
         {_v('company')} AS company, {_v('physicalDeliveryOfficeName')} AS office,
         {_v('telephoneNumber')} AS phone, {_v('mobile')} AS mobile,
         {_v('description')} AS description, {_v('manager')} AS manager_dn,
         {_sql_rdn(_v('manager'), 'CN')}[1] AS manager_cn, {_sql_rdn('dn', 'OU')}[1] AS ou,
         dn AS distinguished_name, (uac & 2) = 0 AS enabled, (uac & 16) <> 0 AS locked_out,
         (uac & 65536) <> 0 AS pwd_no_expire,
         (contains(dn, 'OU=ServiceAccounts') OR contains(dn, 'OU=Service Accounts')
          OR coalesce(contains(lower({_v('sAMAccountName')}), 'svc'), false)
          OR coalesce(contains(lower({_v('description')}), 'service'), false)) AS is_service_account,
         {_sql_time(_v('whenCreated'))} AS created, {_sql_time(_v('whenChanged'))} AS modified,
         {_sql_time(_v('lastLogonTimestamp'))} AS last_logon,
         {_sql_time(_v('pwdLastSet'))} AS pwd_last_set, {_sql_sid(_v('objectSid'))} AS object_sid,
         mo AS member_of_dns, list_transform(mo, lambda g: {_sql_rdn('g', 'CN')}[1]) AS member_of_names
  FROM u)
SELECT r.* FROM (SELECT arg_min(rows, distinguished_name) AS r FROM rows GROUP BY sam_account)
"""

LOAD_DIRECTORY_COMPUTERS_SQL = f"""
WITH e AS ({_SQL_DISTINCT_ENTRIES}),
rows AS (
  SELECT {_v('cn')} AS computer_name, {_v('dNSHostName')} AS dns_hostname,
         {_v('operatingSystem')} AS os, {_v('operatingSystemVersion')} AS os_version,
         {_v('description')} AS description, {_v('location')} AS location,
         {_sql_rdn('dn', 'OU')}[1] AS ou, dn AS distinguished_name,
         ({_sql_uac(_v('userAccountControl'))} & 2) = 0 AS enabled,
         {_sql_time(_v('whenCreated'))} AS created, {_sql_time(_v('whenChanged'))} AS modified,
         {_sql_time(_v('lastLogonTimestamp'))} AS last_logon
  FROM e WHERE {_sql_has_class('computer')} AND {_v('cn')} IS NOT NULL)
SELECT r.* FROM (SELECT arg_min(rows, distinguished_name) AS r FROM rows GROUP BY computer_name)
"""

LOAD_DIRECTORY_GROUPS_SQL = f"""
WITH e AS ({_SQL_DISTINCT_ENTRIES}),
g AS (SELECT dn, a, coalesce(a['member'], CAST([] AS VARCHAR[])) AS m,
             coalesce(a['memberOf'], CAST([] AS VARCHAR[])) AS mo,
             CASE WHEN regexp_full_match(trim({_v('groupType')}), '[+-]?[0-9]+')
                  THEN TRY_CAST(trim({_v('groupType')}) AS BIGINT) END AS gt
      FROM e WHERE {_sql_has_class('group')} AND {_v('cn')} IS NOT NULL),
rows AS (
  SELECT {_v('cn')} AS group_name,
         coalesce(CASE gt WHEN -2147483646 THEN 'Global Security'
                          WHEN -2147483644 THEN 'Domain Local Security'
                          WHEN -2147483640 THEN 'Universal Security'
                          WHEN 2 THEN 'Global Distribution' WHEN 4 THEN 'Domain Local Distribution'
                          WHEN 8 THEN 'Universal Distribution' END,
                  CAST(gt AS VARCHAR), {_v('groupType')}) AS group_type,
         {_v('description')} AS description, CAST(len(m) AS INTEGER) AS member_count,
         {_sql_rdn('dn', 'OU')}[1] AS ou, dn AS distinguished_name,
         {_sql_time(_v('whenCreated'))} AS created, m AS member_dns,
         list_transform(m, lambda x: {_sql_rdn('x', 'CN')}[1]) AS member_names,
         list_transform(mo, lambda x: {_sql_rdn('x', 'CN')}[1]) AS parent_groups
  FROM g)
SELECT r.* FROM (SELECT arg_min(rows, distinguished_name) AS r FROM rows GROUP BY group_name)
"""

LOAD_ORG_UNITS_SQL = f"""
WITH e AS ({_SQL_DISTINCT_ENTRIES}),
o AS (SELECT dn, a, {_sql_rdn('dn', 'OU')} AS ous,
             list_transform(string_split(replace(dn, '\\,', chr(1)), ','),
                            lambda p: replace(p, chr(1), '\\,')) AS raw
      FROM e WHERE {_sql_has_class('organizationalUnit')})
SELECT dn AS distinguished_name, {_v('ou')} AS ou_name, {_v('description')} AS description,
       CAST(len(ous) AS INTEGER) AS depth,
       CASE WHEN len(raw) > 1 THEN array_to_string(raw[2:], ',') END AS parent_dn,
       array_to_string(list_transform(list_reverse(ous),
                       lambda v: regexp_replace(v, '\\\\(.)', '\\1', 'g')), ' > ') AS path,
       {_sql_time(_v('whenCreated'))} AS created
FROM o
"""
