"""Coverage, leavers, outages and API pages on small rows made up for the test."""

import datetime as dt
import json

from opslake.plans import checks, coverage, monitoring
from opslake.plans.estate import Estate


def test_a_device_is_one_under_any_spelling(spark):
    laptops = spark.createDataFrame([("PC-1",), (None,), ("-",)], "asset_tag string")
    computers = spark.createDataFrame([("pc1", False), ("PC-1", True), ("b", False)], "computer_name string, enabled boolean")
    hosts = spark.createDataFrame([("b.example",)], "hostname string")
    devices = spark.createDataFrame([("P-C1",), ("B",)], "device_name string")
    rows = coverage.device_coverage(laptops, computers, hosts, devices).collect()
    assert {tuple(r) for r in rows} == {("pc1", True, True, False, True, 3, True), ("b", False, True, False, True, 2, False),
                                        ("b.example", False, False, True, False, 1, None)}


def test_leavers_with_something_left(spark):
    users = spark.createDataFrame(
        [("a", "Ann B", "x", "A@x", "a@x", False, False, ["g", "g"]), ("b", "Bo", None, None, "", False, False, None),
         ("c", "Cy", None, "c@x", None, True, False, ["g"])],
        "sam_account string, display_name string, department string, upn string, email string, enabled boolean, "
        "is_service_account boolean, member_of_dns array<string>")
    licenses = spark.createDataFrame([("a@x ", "s", True), ("a@x", None, False), ("", "s", True)],
                                     "email string, sku_id string, account_enabled boolean")
    roles = spark.createDataFrame([("a@X", "r"), ("a@x", "r")], "user_upn string, role_id string")
    laptops = spark.createDataFrame([(" ann b",), (None,)], "assigned_to string")
    rows = coverage.leaver_access(users, licenses, roles, laptops).collect()
    assert [tuple(r) for r in rows] == [("a", "Ann B", "x", True, 1, 1, 1, 1)]


def test_outages_join_across_days_and_where_they_touch(spark):
    at = lambda hour: dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)
    spans = [("h", 1, 30), ("h", 2, 3), ("h", 26, 27), ("h", 30, 31), ("h", 32, 33), ("g", 5, 5), (None, 1, 2), ("g", 9, 8)]
    problems = spark.createDataFrame([(h, "Disaster", "RESOLVED", at(a), at(b)) for h, a, b in spans],
                                     "host_id string, severity string, status string, clock timestamp, recovered_at timestamp")
    rows = monitoring.host_outages(problems).select("host_id", "duration_seconds", "problem_count").collect()
    assert sorted(map(tuple, rows)) == [("g", 0, 1), ("h", 3600, 1), ("h", 108000, 4)]


def test_pages_give_records_or_a_reason(spark):
    bodies = ['{"value": [{"id": null, "roleid": 7, "x": null}, 3, {"value": []}]}', '{"value": 1, "result": []}',
              '{"error": null, "value": [{}]}', '{"value": [', "<html>", '{"next": 1}', '{"value": []} more', "[]"]
    pages = [(i, "crm", "roles", b) for i, b in enumerate(bodies)]
    records, rejected = coverage.page_records(
        spark.createDataFrame(pages + pages[:1], "page_id bigint, source string, resource string, body string"))
    found = sorted((r.page_id, r.position, r.record_id, json.loads(r.record)) for r in records.collect())
    assert found == [(0, 0, "7", {"id": None, "roleid": 7, "x": None}), (0, 2, None, {"value": []})]
    assert {r.page_id: r.reason for r in rejected.collect()} == {
        2: "error", 5: "no records array", **dict.fromkeys((3, 4, 6, 7), "not one JSON object")}


def test_a_missing_source_fails_its_own_checks_only(spark, tmp_path):
    estate = Estate(spark, str(tmp_path)).materialized("problems", keep_going=True)
    summary = checks.run_checks(spark, {"alerts": lambda: estate.problems, "other": lambda: spark.range(2)},
                                f"{tmp_path}/findings")
    assert {tuple(r) for r in summary.collect()} == {("alerts", -1, "error"), ("other", 2, "warn")}
