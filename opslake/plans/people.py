"""Who is who: identities of one person across systems, and the holders of laptops."""

from __future__ import annotations

import unicodedata
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from opslake.functions.cells import strip_text
from opslake.operators.components import component_labels
from opslake.plans.assets import LOAD_LAPTOPS_SQL
from opslake.plans.crm import LOAD_CRM_USER_ROLES_SQL
from opslake.plans.directory import LOAD_DIRECTORY_USERS_SQL
from opslake.plans.tickets import LOAD_TICKETS_SQL
from opslake.sources.scratch import stored

#: Leading characters of a folded name that are looked up when searching for similar names.
LOOKED_UP = 14
#: Stands after the end of a shorter name; folded names never hold it.
PAD = "\0"


def person_identities(users: DataFrame, cloud_users: DataFrame, user_roles: DataFrame, tickets: DataFrame) -> DataFrame:
    """Records of the directory, cloud, CRM and helpdesk with the person they belong to.

    Records that share an address are one person, also through other records. Each
    record is linked to the smallest record of each of its addresses, so an address
    on very many records gives one link a record and no pairs.
    """
    sources = [("directory", users, "sam_account", ["upn", "email"]), ("cloud", cloud_users, "id", ["userprincipalname", "mail"]),
               ("crm", user_roles, "user_id", ["user_upn"]), ("helpdesk", tickets, None, ["requester_email"])]
    found = None
    for source, table, record_id, names in sources:
        address = F.explode(F.array(*(F.nullif(F.lower(strip_text(F.col(n))), F.lit("")) for n in names)))
        rows = table.select(F.lit(source).alias("source"), (F.col(record_id) if record_id else F.lit(None)).alias("record_id"),
                            address.alias("address"))
        found = rows if found is None else found.unionByName(rows)
    records = stored(found.withColumn("record_id", F.when(F.col("source") == "helpdesk", F.col("address"))
                                      .otherwise(F.col("record_id"))).where("record_id IS NOT NULL").distinct()
                     .withColumn("node", F.concat("source", F.lit(":"), "record_id")))
    first = records.where("address IS NOT NULL").groupBy("address").agg(F.min("node").alias("b"))
    links = records.join(first, "address").where("node != b").select(F.col("node").alias("a"), "b")
    labels = component_labels(links)
    people = stored(records.select("source", "record_id", "node").distinct().join(labels, "node", "left")
                    .select("source", "record_id", F.coalesce("label", "node").alias("person_id")))
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("person_records"))
    return people.join(sizes, "person_id").select("source", "record_id", "person_id", "person_records")


def folded_name(name: str | None) -> str | None:
    """A name without accents, case, punctuation and word order; None if nothing is left."""
    plain = "".join(c for c in unicodedata.normalize("NFD", name or "") if unicodedata.category(c)[0] != "M").lower()
    words = "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in plain).split()
    return " ".join(sorted(words)) or None


@F.pandas_udf(StringType())
def folded(names: pd.Series) -> pd.Series:
    """``folded_name`` of each name."""
    return names.map(folded_name)


def lookup_keys(name: Column, max_distance: int) -> Column:
    """Every way to delete ``max_distance`` characters from the start of a padded name.

    Two names within that distance share such a key: their starts, of equal length, have
    all but ``max_distance`` characters in common, in the same order. The number of keys doesn't
    depend on the length of the name.
    """
    length = max(LOOKED_UP, 2 * max_distance + 1)

    @F.pandas_udf(ArrayType(StringType()))
    def keys(names: pd.Series) -> pd.Series:
        starts = names.str[:length].str.ljust(length, PAD)
        return starts.map(lambda start: list({"".join(kept) for kept in combinations(start, length - max_distance)}))

    return keys(name)


def laptop_owners(laptops: DataFrame, users: DataFrame, max_distance: int = 2) -> DataFrame:
    """Each assigned laptop with the one directory account whose name is nearest to its holder's.

    Names are compared once per distinct spelling, so neither a pool name on many laptops
    nor namesakes multiply the search. Laptops without a candidate, or with several, keep
    a NULL account.
    """
    held = stored(laptops.where("assigned_to IS NOT NULL")
                  .select("asset_tag", "serial_number", "assigned_to", folded("assigned_to").alias("held_by")))
    accounts = stored(users.where("NOT is_service_account").select("sam_account", folded("display_name").alias("name"))
                      .where("name IS NOT NULL").groupBy("name")
                      .agg(F.count(F.lit(1)).alias("accounts"), F.min("sam_account").alias("sam_account")))
    wanted = held.where("held_by IS NOT NULL").select("held_by").distinct()
    keyed = lambda names, name: names.select(name, F.explode(lookup_keys(F.col(name), max_distance)).alias("key"))
    pairs = keyed(wanted, "held_by").join(keyed(accounts, "name"), "key").select("held_by", "name").distinct()
    near = (pairs.withColumn("distance", F.levenshtein("held_by", "name", max_distance)).where("distance >= 0")
            .join(accounts, "name").groupBy("held_by", "distance")
            .agg(F.sum("accounts").alias("candidate_count"), F.min("sam_account").alias("sam_account")))
    nearest = near.groupBy("held_by").agg(F.min(F.struct("distance", "candidate_count", "sam_account")).alias("best"))
    return held.join(nearest, "held_by", "left").select(
        "asset_tag", "serial_number", "assigned_to",
        F.when(F.col("best.candidate_count") == 1, F.col("best.sam_account")).alias("sam_account"),
        F.col("best.distance").alias("distance"), F.coalesce("best.candidate_count", F.lit(0)).alias("candidate_count"))


# Reference SQL (DuckDB) over the landed tables. The search for owners compares every pair of names.
PERSON_IDENTITIES_SQL = f"""
WITH RECURSIVE found AS (
  SELECT 'directory' AS source, sam_account AS record_id, unnest([upn, email]) AS address FROM ({LOAD_DIRECTORY_USERS_SQL})
  UNION ALL SELECT 'cloud', id, unnest([userprincipalname, mail]) FROM cloud_users
  UNION ALL SELECT 'crm', user_id, user_upn FROM ({LOAD_CRM_USER_ROLES_SQL})
  UNION ALL SELECT 'helpdesk', lower(trim(requester_email)), requester_email FROM ({LOAD_TICKETS_SQL})
            WHERE trim(requester_email) <> ''),
records AS (SELECT DISTINCT source, record_id, source || ':' || record_id AS node, nullif(lower(trim(address)), '') AS address
            FROM found),
reached AS (SELECT DISTINCT node, node AS other FROM records
            UNION SELECT r.node, b.node FROM reached r JOIN records a ON a.node = r.other JOIN records b USING (address)),
people AS (SELECT node, min(other) AS person_id, count(*) AS person_records FROM reached GROUP BY node)
SELECT DISTINCT source, record_id, person_id, person_records FROM records JOIN people USING (node)
"""
_FOLDED_SQL = "nullif(array_to_string(list_sort(regexp_extract_all(lower(strip_accents({})), '[\\p{{L}}\\p{{Nd}}]+')), ' '), '')"
LAPTOP_OWNERS_SQL = f"""
WITH held AS (SELECT asset_tag, serial_number, assigned_to, {_FOLDED_SQL.format('assigned_to')} AS name
              FROM ({LOAD_LAPTOPS_SQL}) WHERE assigned_to IS NOT NULL),
accounts AS (SELECT sam_account, {_FOLDED_SQL.format('display_name')} AS name FROM ({LOAD_DIRECTORY_USERS_SQL})
             WHERE NOT is_service_account),
near AS (SELECT h.name, levenshtein(h.name, a.name) AS distance, sam_account
         FROM (SELECT DISTINCT name FROM held) h JOIN accounts a ON levenshtein(h.name, a.name) <= 2),
best AS (SELECT name, distance, count(*) AS n, min(sam_account) AS sam_account FROM near GROUP BY name, distance
         QUALIFY row_number() OVER (PARTITION BY name ORDER BY distance) = 1)
SELECT asset_tag, serial_number, assigned_to, CASE WHEN n = 1 THEN sam_account END AS sam_account, distance,
       coalesce(n, 0) AS candidate_count
FROM held LEFT JOIN best USING (name)
"""
