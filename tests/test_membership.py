"""Nested group closure equals a plain graph search, and profiles match logins once."""

from __future__ import annotations

import datetime as dt
from collections import deque

from opslake.plans.membership import group_transitive_members, user_profiles

# Made-up DNs: a cycle G1 -> G2 -> G3 -> G1, a self-loop G4, and plain members.
EDGES = [("G1", "G2"), ("G2", "G3"), ("G3", "G1"), ("G3", "u1"), ("G1", "u2"), ("G4", "G4"),
         ("G4", "u3"), ("G5", "G1")]


def brute_force(edges):
    out = {}
    adj = {}
    for a, b in edges:
        adj.setdefault(a, []).append(b)
    for g in adj:
        dist, queue = {}, deque([(g, 0)])
        while queue:
            node, d = queue.popleft()
            for nxt in adj.get(node, []):
                if nxt not in dist:
                    dist[nxt] = d + 1
                    queue.append((nxt, d + 1))
        for m, d in dist.items():
            out[(g, m)] = d
    return out


def test_closure_terminates_on_cycles_and_has_fewest_hops(spark):
    edges = spark.createDataFrame(EDGES, "group_dn string, member_dn string")
    got = {(r["group_dn"], r["member_dn"]): r["depth"]
           for r in group_transitive_members(spark, edges).collect()}
    assert got == brute_force(EDGES)
    assert got[("G1", "G1")] == 3 and got[("G4", "G4")] == 1


def test_user_profiles(spark):
    users = spark.createDataFrame(
        [("Ann", "Ann A", "ann@example.com", None, None, None, True, False, False, False,
          dt.datetime(2025, 1, 1), ["b", "a"])],
        "sam_account string, display_name string, email string, department string, title string,"
        " manager_cn string, enabled boolean, locked_out boolean, pwd_no_expire boolean,"
        " is_service_account boolean, last_logon timestamp, member_of_names array<string>")
    logins = spark.createDataFrame([(" ANN ",), ("ann",), ("nobody",)], "login string")
    rows = user_profiles(users, logins).collect()
    assert len(rows) == 1 and rows[0]["login"] == "ann" and rows[0]["groups"] == ["a", "b"]
