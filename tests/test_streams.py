"""Streams and scheduled batches end in the same ticket table as one load, across restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from opslake.plans import tickets, topic_log
from opslake.schemas import raw_schema
from opslake.streaming.alerts import alert_table, notifications, stream_alerts
from opslake.streaming.ingest import CHECKPOINT, Route, rejected_records, route_batch
from opslake.streaming.tickets import stream_tickets
from opslake.streaming.topics import stream_topics

DDL = "seq bigint, fetched_at timestamp, page_no int, request string"


def snapshot(seq, ident, status, created=None, overdue=False):
    # Made-up helpdesk snapshots for the test.
    body = {"id": str(ident), "subject": f"subject {ident}", "status": status,
            "is_overdue": overdue, "requester": {"name": "Someone", "email_id": "a@example.com"}}
    if created is not None:
        body["created_time"] = {"value": str(created)}
    return (seq, None, 1, json.dumps(body))


ROWS = [
    snapshot(1, 10, {"name": "Open"}, created=1_700_000_000_000),
    snapshot(2, 11, "In Progress", created=1_700_000_100_000),
    (3, None, 1, '{"id": "12", "subject": '),  # truncated JSON, made up for the test
    snapshot(4, 10, {"name": "", "display_value": "On Hold"}, created=1_700_000_500_000),
    snapshot(5, 11, {"name": "Resolved"}, overdue=True),
    (6, None, 1, '{"id": "x13"}'),
    snapshot(7, 10, {"name": "Closed"}),
]


def table_rows(df):
    cols = ["ticket_id", "status", "created_time", "is_overdue", "sla_violated"]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_load_rules(spark):
    t = tickets.tickets_table(spark.createDataFrame(ROWS, DDL))
    got = {r["ticket_id"]: r for r in t.collect()}
    assert set(got) == {10, 11}
    assert got[10]["status"] == "Closed" and got[10]["created_time"] is not None
    assert got[11]["status"] == "Resolved" and got[11]["is_overdue"] is True
    assert got[11]["created_time"] is not None
    bad, counts = tickets.quarantine_ticket_messages(spark.createDataFrame(ROWS, DDL))
    assert sorted(r["seq"] for r in bad.collect()) == [3, 6]
    assert {r["kind"]: r["snapshots"] for r in counts.collect()} == {"good": 5, "bad": 2}


def test_stream_with_restart_equals_batch(spark):
    base = tempfile.mkdtemp(prefix="opslake-stream-")
    whole = tickets.tickets_table(spark.createDataFrame(ROWS, DDL))
    landing = f"{base}/landing"
    result = None
    for part in (ROWS[:3], ROWS[3:5], ROWS[5:]):
        spark.createDataFrame(part, DDL).write.mode("append").parquet(
            f"{landing}/ticket_snapshots.parquet")
        result = stream_tickets(spark, landing, f"{base}/warehouse", max_files_per_trigger=1)
    assert table_rows(result) == table_rows(whole)
    again = stream_tickets(spark, landing, f"{base}/warehouse")
    assert table_rows(again) == table_rows(whole)
    bad = rejected_records(spark, f"{base}/warehouse").collect()
    assert sorted((json.loads(r.record)["seq"], r.reject_reason) for r in bad) == [
        (3, "not one JSON object"), (6, "no numeric id")]


def test_batch_of_one_file_is_decoded_on_all_cores(spark, tmp_path):
    tasks = []
    load = lambda rows, _: tasks.append(rows.rdd.getNumPartitions()) or tickets.load_tickets(rows)
    spark.createDataFrame(ROWS, DDL).coalesce(1).write.parquet(f"{tmp_path}/one")
    batch = spark.read.parquet(f"{tmp_path}/one").selectExpr("'ticket_snapshots' AS landing", "struct(*) AS ticket_snapshots")
    route_batch(batch, [Route("sdp_tickets", "ticket_snapshots", load, tickets.rejected_snapshots)], f"{tmp_path}/warehouse")
    assert tasks == [spark.sparkContext.defaultParallelism]


def test_new_checkpoint_on_old_tables_keeps_loading(spark, tmp_path):
    warehouse = f"{tmp_path}/warehouse"
    for number, part in enumerate((ROWS[:5], ROWS[5:])):
        landing = f"{tmp_path}/landing{number}"
        spark.createDataFrame(part, DDL).write.parquet(f"{landing}/ticket_snapshots.parquet")
        stream_tickets(spark, landing, warehouse)
        os.rename(f"{warehouse}/{CHECKPOINT}", f"{tmp_path}/old{number}")
    result = stream_tickets(spark, landing, warehouse)
    assert table_rows(result) == table_rows(tickets.tickets_table(spark.createDataFrame(ROWS, DDL)))


def test_batches_replayed_in_any_order_equal_one_load(spark):
    whole = tickets.tickets_table(spark.createDataFrame(ROWS, DDL))
    late_first = [spark.createDataFrame(part, DDL) for part in (ROWS[4:], ROWS[:4], ROWS[4:])]
    result = tickets.apply_ticket_batches(spark, tempfile.mkdtemp(prefix="opslake-batches-") + "/t", late_first)
    assert table_rows(result) == table_rows(whole)


def topic_rows():
    """Made-up messages of two topics: changes, repeats, a late one, and every kind of bad value."""
    user = lambda seq, **fields: (seq, "ad.users.raw", None, "ann", json.dumps({"sam_account": "ann"} | fields))
    return [
        user(1, title="Clerk", upn="ann@old", created="2024-01-02T03:04:05+00:00"), user(2, title=None, upn="ann@new"),
        user(4, title="Manager", enabled=True), user(4, title="Manager", enabled=True),
        (3, "ad.users.raw", None, "bob", '{"sam_account": "bob"} retry'), (5, "ad.users.raw", None, "bob", None),
        (6, "ad.users.raw", None, "bob", '{"sam_account": null, "title": "x"}'),
        (7, "dynamics.roles.raw", None, "r1", '{"role_id": "r1"}'), (8, "dynamics.roles.raw", None, "r2", "[1]"),
    ]


TOPIC_DDL = "seq bigint, topic string, sent_at timestamp, key string, value string"


def test_topic_report_is_the_same_after_restarts_and_replays(spark, tmp_path):
    rows = topic_rows()
    landing, warehouse = f"{tmp_path}/landing", f"{tmp_path}/warehouse"
    for part in (rows[4:], rows[:4], rows[:2]):
        spark.createDataFrame(part, TOPIC_DDL).write.mode("append").parquet(f"{landing}/topic_messages.parquet")
        records = stream_topics(spark, landing, warehouse, max_files_per_trigger=1)
    for found in (records, stream_topics(spark, landing, warehouse)):
        assert sorted(map(tuple, topic_log.load_report(found).collect())) == [
            ("ad.users.raw", 6, 2, 1, 3, 1), ("dynamics.roles.raw", 2, 1, 1, 0, 0)]
        bad = topic_log.rejected_messages(found).collect()
        assert sorted((r.seq, r.reason) for r in bad) == [
            (3, "malformed"), (5, "malformed"), (6, "incomplete"), (7, "incomplete"), (8, "malformed")]
        ann = topic_log.current_records(found).collect()
        assert [(r.key, r.title, r.upn, r.enabled, r.created.year) for r in ann] == [("ann", "Manager", "ann@old", True, 2024)]


def test_each_disaster_notifies_once(spark, tmp_path):
    """Made-up pulls: a late pull that is earlier, a recovery, a lower severity and an unknown trigger."""
    at = lambda day: dt.datetime(2025, 11, day)
    pull = lambda event, day, severity="5", recovery="0": (
        event, "t1" if event == "1" else "?", f"problem {event}", severity, "1700000000", "0", recovery, "0", "0", [], [], at(day))
    drops = [[pull("1", 5), pull("1", 6), pull("2", 5, "4")], [pull("1", 4), pull("1", 7, recovery="9"), pull("3", 7)],
             [pull("1", 8), pull("2", 8), pull("3", 6, "3")]]
    landing, warehouse = f"{tmp_path}/landing", f"{tmp_path}/warehouse"
    spark.createDataFrame([("t1", "Disk full", "5", "0", [("h1", "Server", "srv")], [("Core",)])],
                          raw_schema("monitor_triggers")).write.parquet(f"{landing}/monitor_triggers.parquet")
    for drop in drops:
        spark.createDataFrame(drop, raw_schema("monitor_problems")).write.mode("append").parquet(
            f"{landing}/monitor_problems.parquet")
        stream_alerts(spark, landing, warehouse)
    stream_alerts(spark, landing, warehouse)
    assert sorted(r.problem_id for r in notifications(spark, warehouse).collect()) == [1, 2, 3]
    found = {r.problem_id: (r.host_name, r.problem_name, r.first_pulled_at) for r in alert_table(spark, warehouse).collect()}
    assert found == {1: ("Server", "Disk full", at(4)), 2: (None, "problem 2", at(8)), 3: (None, "problem 3", at(7))}


def test_pulls_without_a_time_alert_too(spark, tmp_path):
    """Made-up pulls, two of them without a pull time."""
    at = dt.datetime(2025, 11, 5)
    pull = lambda event, when: (event, "?", f"problem {event}", "5", "1700000000", "0", "0", "0", "0", [], [], when)
    spark.createDataFrame([], raw_schema("monitor_triggers")).write.parquet(f"{tmp_path}/monitor_triggers.parquet")
    spark.createDataFrame([pull("1", None), pull("2", None), pull("2", at), pull("2", at + dt.timedelta(1))],
                          raw_schema("monitor_problems")).write.parquet(f"{tmp_path}/monitor_problems.parquet")
    stream_alerts(spark, f"{tmp_path}", f"{tmp_path}/warehouse")
    for found in (alert_table(spark, f"{tmp_path}/warehouse"), notifications(spark, f"{tmp_path}/warehouse")):
        assert {(r.problem_id, r.problem_name, r.first_pulled_at) for r in found.collect()} == {
            (1, "problem 1", None), (2, "problem 2", at)}
