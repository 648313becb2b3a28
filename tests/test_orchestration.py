"""Queries with open columns or side effects, checked by round trips and brute force."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from compare import diff, duck, spark_rows
from opslake.plans import crm, jobs, tickets
from opslake.plans.estate import Estate
from opslake.sources.batches import append_new_events


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_reloaded_reports_add_no_events(spark, small, tmp_path):
    table = str(tmp_path / "events")
    events = Estate(spark, small).threat_events
    some = events.where(F.col("file") == events.agg(F.min("file")).head()[0])
    append_new_events(some, table, ["file", "sheet", "row_no"], "file")
    for _ in range(2):
        stored = jobs.load_threat_events(spark, small, table)
        assert stored.columns == events.columns
        assert sorted(map(str, spark_rows(stored))) == sorted(map(str, spark_rows(events)))


def test_drain_topics_matches_the_batch_loads_and_a_second_run_is_a_no_op(spark, small, tmp_path):
    base = str(tmp_path)
    first = {r["target"]: r["row_count"] for r in jobs.drain_topics(spark, small, base).collect()}
    e = Estate(spark, small)
    want = {"ad_users": e.users, "ad_computers": e.computers, "ad_groups": e.groups,
            "ad_ous": e.ous, "dynamics_roles": e.roles, "dynamics_user_roles": e.user_roles,
            "zabbix_problems": e.problems, "zabbix_hosts": e.hosts}
    assert first == {k: v.count() for k, v in want.items()}
    again = {r["target"]: r["row_count"] for r in jobs.drain_topics(spark, small, base).collect()}
    assert again == first


def test_register_views_names_tables_and_views(spark, small):
    counts = {r["view_name"]: r["row_count"] for r in jobs.register_views(spark, small).collect()}
    assert counts["ad_users"] == Estate(spark, small).users.count()
    assert "vw_employee_master" in counts and "vw_ticket_alert_correlation" in counts
    assert spark.sql("SELECT count(*) FROM vw_license_summary").head()[0] == counts["vw_license_summary"]


def test_weekly_refresh_logs_every_step(spark, small, tmp_path):
    log = jobs.weekly_refresh(spark, small, warehouse=str(tmp_path)).collect()
    steps = {(r["step"], r["name"]): r["status"] for r in log}
    assert steps[("tables", "ad_users")] == "ok" and steps[("kpis", "kpi_status")] == "ok"
    assert all(status == "ok" for status in steps.values())


def test_shadow_devices_against_brute_force(spark, small):
    e = Estate(spark, small)
    names = {r["computer_name"].lower() for r in e.computers.collect() if r["computer_name"]}
    want = sorted(r["host_id"] for r in e.hosts.collect()
                  if r["hostname"] is None or r["hostname"].lower() not in names)
    got = sorted(r["host_id"] for r in jobs.check_shadow_devices(spark, small).collect())
    assert got == want


def test_role_load_matches_sql_and_keeps_the_source_record(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    roles = jobs.load_crm_roles(spark, path)
    sql = """
    SELECT lower(roleid) AS role_id, name AS role_name, lower(businessunitid) AS business_unit_id,
           businessunit_label AS business_unit, lower(parentroleid) AS parent_role_id,
           CASE WHEN json_valid(iscustomizable) THEN CASE json_type(iscustomizable::JSON)
                WHEN 'BOOLEAN' THEN CAST(iscustomizable AS BOOLEAN)
                WHEN 'OBJECT' THEN TRY_CAST(json_extract(iscustomizable, '$.Value') AS BOOLEAN) END
           END AS is_customizable,
           ismanaged AS is_managed, false AS is_inherited, componentstate AS component_state,
           createdon AS created_on, modifiedon AS modified_on
    FROM crm_roles WHERE roleid IS NOT NULL AND name IS NOT NULL"""
    problem = diff(roles.drop("raw_payload"), duck(path), sql)
    assert problem == "", problem
    payload = json.loads(roles.where(F.col("role_id").isNotNull()).head()["raw_payload"])
    assert {"roleid", "name", "iscustomizable"} <= set(payload)
    rejects = crm.load_crm_roles(Estate(spark, path).raw("crm_roles"))[1]
    assert rejects.where(F.col("reject_reason").isNull()).count() == 0


def test_ticket_quarantine_counts(spark, small):
    bad, counts = tickets.quarantine_ticket_messages(Estate(spark, small).raw("ticket_snapshots"))
    by_kind = {r["kind"]: r["snapshots"] for r in counts.collect()}
    assert by_kind.get("bad", 0) == bad.count()
