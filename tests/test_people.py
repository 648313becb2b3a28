"""Identities, laptop holders, follow-up triggers, field history and the shared copy, on rows made up for the test."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from opslake.plans import monitoring, people, sharing, topic_log


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("allowed", [0, 1, 2, 3])
def test_similar_names_share_a_lookup_key(spark, allowed):
    rng = random.Random(allowed)
    names = ["", "a", "ab"] + ["".join(rng.choices("ab ", k=rng.randrange(30))) for _ in range(40)]
    for name in names[:25]:
        typed = list(name)
        for _ in range(allowed):
            at = rng.randrange(len(typed) + 1)
            typed[at:at + rng.randrange(2)] = rng.choices("abc", k=rng.randrange(2))
        names.append("".join(typed))
    rows = spark.createDataFrame([(n,) for n in names], "name string").select("name", people.lookup_keys(F.col("name"), allowed))
    keys = {name: set(found) for name, found in rows.collect()}
    for a in keys:
        for b in keys:
            assert keys[a] & keys[b] or distance(a, b) > allowed


def test_unlike_names_share_no_lookup_key(spark):
    names = ["anne muller", "doe john", "li", "maria de santos silva"]
    rows = spark.createDataFrame([(n,) for n in names], "name string").select(people.lookup_keys(F.col("name"), 2).alias("keys")).collect()
    assert all(len(r["keys"]) > 1 for r in rows)
    assert len({k for r in rows for k in r["keys"]}) == sum(len(r["keys"]) for r in rows)


def test_owner_is_the_one_nearest_name(spark):
    laptops = spark.createDataFrame(
        [("1", "MÜLLER, Änne"), ("2", "anne muler"), ("3", "Jon Doe"), ("4", "?!"), ("5", None), ("6", "Zoe"), ("7", "x" * 5000)],
        "asset_tag string, assigned_to string").withColumn("serial_number", F.lit("s"))
    users = spark.createDataFrame([("am", "Anne Müller", False), ("d1", "John Doe", False), ("d2", "Joan Doe", False),
                                   ("svc", "Zoe", True), ("none", None, False), ("long", "x" * 4999, False)],
                                  "sam_account string, display_name string, is_service_account boolean")
    got = {r.asset_tag: (r.sam_account, r.distance, r.candidate_count) for r in people.laptop_owners(laptops, users).collect()}
    assert got == {"1": ("am", 0, 1), "2": ("am", 1, 1), "3": (None, 1, 2), "4": (None, None, 0), "6": (None, None, 0),
                   "7": ("long", 1, 1)}


def test_a_person_is_linked_through_other_records(spark):
    users = spark.createDataFrame([("a", "A@x ", None), ("b", "b@x", ""), ("b", "b@x", ""), ("c", None, None)],
                                  "sam_account string, upn string, email string")
    cloud = spark.createDataFrame([("1", "a@X", "old@x"), ("2", "z@x", " ")], "id string, userprincipalname string, mail string")
    roles = spark.createDataFrame([("r", "old@x"), ("r", "B@x")], "user_id string, user_upn string")
    tickets = spark.createDataFrame([("\tb@x",), (None,), ("",)], "requester_email string")
    rows = people.person_identities(users, cloud, roles, tickets).collect()
    assert sorted(map(tuple, rows)) == [
        ("cloud", "1", "cloud:1", 5), ("cloud", "2", "cloud:2", 1), ("crm", "r", "cloud:1", 5), ("directory", "a", "cloud:1", 5),
        ("directory", "b", "cloud:1", 5), ("directory", "c", "directory:c", 1), ("helpdesk", "b@x", "cloud:1", 5)]


def test_followers_across_slots(spark):
    at = lambda s: dt.datetime.fromtimestamp(s, dt.timezone.utc)
    starts = [("h", "a", 599), ("h", "a", 599), ("h", "a", 10), ("h", "a", 2000), ("h", "b", 1199), ("h", "b", 1150), ("h", "b", 599),
              ("g", "b", 600), (None, "a", 1), ("h", "c", None)]
    problems = spark.createDataFrame([(h, t, s if s is None else at(s)) for h, t, s in starts],
                                     "host_id string, trigger_id string, clock timestamp")
    assert sorted(map(tuple, monitoring.trigger_followers(problems).collect())) == [
        ("h", "a", "b", 4, 3, 0.75, (551 + 551 + 589) / 3)]
    assert {r.trigger_id: r.followed_count for r in monitoring.trigger_followers(problems, 5000).collect()} == {"a": 3, "b": 3}


def test_history_orders_late_messages_and_sets_bad_ones_aside(spark, tmp_path):
    day = lambda d: dt.datetime(2025, 10, d)
    good = lambda **fields: json.dumps({"sam_account": "a"} | fields)
    log = [(1, day(1), good(title="x", last_logon="1")), (2, day(3), good(title="y")), (3, day(2), good(title="x", n=1.5)),
           (4, day(3), good(title=None)), (4, day(3), good(title=None)), (5, day(4), "{"), (6, day(4), "{}")]
    messages = spark.createDataFrame([(s, "ad.users.raw", t, "a", v) for s, t, v in log],
                                     "seq bigint, topic string, sent_at timestamp, key string, value string")
    rows = topic_log.field_history(messages, f"{tmp_path}/bad").select("field", "value", "valid_from", "valid_to").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        ("sam_account", "a", day(1), None), ("title", "x", day(1), day(3)), ("title", None, day(3), None),
        ("n", None, day(1), day(2)), ("n", "1.5", day(2), day(3)), ("n", None, day(3), None)], key=str)
    bad = spark.read.parquet(f"{tmp_path}/bad").collect()
    assert {(r.seq, r.reason) for r in bad} == {(5, "malformed"), (6, "incomplete")}


def test_shared_copy_keeps_joins_and_hides_names(spark, tmp_path):
    tables = {"users": spark.createDataFrame([("Ann@x ", "ann", "IT"), (None, "bo", None)], "email string, sam_account string, department string"),
              "tickets": spark.createDataFrame([("ann@X", "my laptop", "Open")], "requester_email string, subject string, status string")}
    rows = [(r.table_name, json.loads(r.record)) for r in
            sharing.write_shared_copy(spark, tables, b"made-up secret", f"{tmp_path}/a").collect()]
    users, (ticket,) = [r for n, r in rows if n == "users"], [r for n, r in rows if n == "tickets"]
    assert set(ticket) == {"requester_email", "status"} and ticket["status"] == "Open"
    assert {u["email"] for u in users} == {ticket["requester_email"], None} and {u["department"] for u in users} == {"IT", None}
    assert not any(name in str(rows).lower() for name in ("ann", "made-up", "laptop"))
    again, other = (sharing.anonymized_tables(tables, s)["tickets"].head().requester_email for s in (b"made-up secret", b"b"))
    assert again == ticket["requester_email"] != other
    with pytest.raises(ValueError):
        sharing.anonymized_tables(tables, b"")
