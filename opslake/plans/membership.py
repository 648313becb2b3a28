"""Directory profiles and group membership: direct edges and the nested closure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.functions.directory import first_rdn_value
from opslake.session import checkpoint_dir


def user_profiles(users: DataFrame, logins: DataFrame) -> DataFrame:
    """Profile, manager, flags and sorted direct groups for a table of logins.

    ``logins`` has a ``login`` column in any case and padding; unknown logins
    give no row and a login asked twice gives one.
    """
    asked = (logins.select(F.lower(F.trim("login")).alias("login"))
             .where(F.col("login").isNotNull()).distinct())
    keyed = users.withColumn("_login", F.lower("sam_account"))
    return asked.join(keyed, asked["login"] == keyed["_login"], "inner").select(
        "login", "sam_account", "display_name", "email", "department", "title", "manager_cn",
        "enabled", "locked_out", "pwd_no_expire", "is_service_account", "last_logon",
        F.array_sort("member_of_names").alias("groups"))


def group_direct_members(groups: DataFrame) -> DataFrame:
    """Every distinct (group, member DN) edge with the member's kind and the group's size."""
    edges = (groups.select("group_name", F.col("distinguished_name").alias("group_dn"),
                           F.explode("member_dns").alias("member_dn"))
             .dropDuplicates(["group_dn", "member_dn"]))
    known = groups.select(F.col("distinguished_name").alias("member_dn"),
                          F.lit(True).alias("_is_group")).distinct()
    sizes = edges.groupBy("group_dn").agg(F.count(F.lit(1)).alias("direct_member_count"))
    return (edges.join(known, "member_dn", "left").join(sizes, "group_dn", "inner")
            .select("group_name", "group_dn", "member_dn",
                    first_rdn_value(F.col("member_dn"), "CN").alias("member_name"),
                    F.when(F.col("_is_group"), "group").otherwise("other").alias("member_kind"),
                    "direct_member_count"))


def group_transitive_members(spark: SparkSession, edges: DataFrame,
                             checkpoint_every: int = 3) -> DataFrame:
    """All (group, member) pairs reachable through nested groups, with the fewest hops.

    Only groups can lead further, so the search runs over the links between groups, and
    their members are joined once at its end. Each round joins the newest pairs to those
    links, keeps pairs not seen before (anti join), and stops when no pair is new, so
    cycles of any length terminate. New pairs are checkpointed to the session's shared
    checkpoint folder, which cuts the lineage and lets a lost executor's work be re-read
    rather than recomputed; the accumulated pairs are compacted every
    ``checkpoint_every`` rounds.
    """
    checkpoint_dir(spark)
    e = edges.select("group_dn", "member_dn").distinct().checkpoint(eager=True)
    nested = e.join(e.select(F.col("group_dn").alias("member_dn")).distinct(), "member_dn", "left_semi").select(
        "group_dn", "member_dn")
    seen = nested.withColumn("depth", F.lit(1)).checkpoint(eager=True)
    links = seen.select(F.col("group_dn").alias("_via"), F.col("member_dn").alias("_to"))
    frontier = seen
    rounds = 0
    while not frontier.isEmpty():
        rounds += 1
        step = (frontier.select("group_dn", F.col("member_dn").alias("_via"), "depth").join(links, "_via")
                .groupBy("group_dn", F.col("_to").alias("member_dn")).agg((F.min("depth") + 1).alias("depth")))
        frontier = step.join(seen.select("group_dn", "member_dn"), ["group_dn", "member_dn"],
                             "left_anti").checkpoint(eager=True)
        seen = seen.unionByName(frontier)
        if rounds % checkpoint_every == 0:
            seen = seen.checkpoint(eager=True)
    through = seen.select("group_dn", F.col("member_dn").alias("_via"), "depth").join(
        e.select(F.col("group_dn").alias("_via"), "member_dn"), "_via").select(
        "group_dn", "member_dn", (F.col("depth") + 1).alias("depth"))
    return e.withColumn("depth", F.lit(1)).unionByName(through).groupBy("group_dn", "member_dn").agg(
        F.min("depth").alias("depth"))


# Reference SQL (DuckDB) over the landed entries, stating what the membership views return.
def _membership_sql() -> dict[str, str]:
    from opslake.plans.directory import LOAD_DIRECTORY_GROUPS_SQL

    edges = f"""
SELECT DISTINCT group_name, distinguished_name AS group_dn, unnest(member_dns) AS member_dn
FROM ({LOAD_DIRECTORY_GROUPS_SQL})"""
    direct = f"""
WITH g AS ({LOAD_DIRECTORY_GROUPS_SQL}), e AS ({edges}),
n AS (SELECT group_dn, count(*) AS c FROM e GROUP BY group_dn)
SELECT e.group_name, e.group_dn, e.member_dn,
       list_transform(list_filter(list_transform(string_split(replace(e.member_dn, '\\,', chr(1)), ','),
                                                 lambda p: trim(replace(p, chr(1), '\\,'))),
                                  lambda p: upper(substr(p, 1, 3)) = 'CN='),
                      lambda p: substr(p, 4))[1] AS member_name,
       CASE WHEN EXISTS (SELECT 1 FROM g WHERE g.distinguished_name = e.member_dn)
            THEN 'group' ELSE 'other' END AS member_kind,
       n.c AS direct_member_count
FROM e JOIN n ON n.group_dn = e.group_dn
"""
    closure = f"""
WITH RECURSIVE e AS (SELECT DISTINCT group_dn, member_dn FROM ({edges})),
walk(group_dn, member_dn, depth) AS (
  SELECT group_dn, member_dn, 1 FROM e
  UNION
  SELECT w.group_dn, e.member_dn, w.depth + 1 FROM walk w JOIN e ON e.group_dn = w.member_dn
  WHERE w.depth < (SELECT count(DISTINCT group_dn) FROM e))
SELECT group_dn, member_dn, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY 1, 2
"""
    return {"direct": direct, "closure": closure}


_MEMBERSHIP_SQL = _membership_sql()
GROUP_DIRECT_MEMBERS_SQL = _MEMBERSHIP_SQL["direct"]
GROUP_TRANSITIVE_MEMBERS_SQL = _MEMBERSHIP_SQL["closure"]
