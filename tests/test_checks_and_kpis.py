"""Check isolation, KPI bands, global ranks and plan shapes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from opslake.operators.ranking import global_rank
from opslake.plans import checks, jobs, kpis


def test_failing_check_reports_minus_one_and_others_run(spark, tmp_path):
    def broken():
        raise RuntimeError("made-up failure")

    summary = checks.run_checks(spark, {
        "empty": lambda: spark.range(0).withColumn("rank", F.lit(1)),
        "broken": broken,
        "some": lambda: spark.range(30).withColumn("rank", 30 - F.col("id")).repartition(3),
    }, str(tmp_path))
    got = {r["check_name"]: (r["finding_count"], r["status"]) for r in summary.collect()}
    assert got == {"empty": (0, "pass"), "broken": (-1, "error"), "some": (30, "warn")}
    assert [r.id for r in checks.first_findings(spark, str(tmp_path), "some").collect()] == list(range(29, 9, -1))
    assert checks.first_findings(spark, str(tmp_path), "empty").count() == 0


@pytest.mark.parametrize("kpi,value,status", [
    ("license_utilization_pct", 84.99, "green"), ("license_utilization_pct", 85.0, "yellow"),
    ("license_utilization_pct", 95.0, "yellow"), ("license_utilization_pct", 95.01, "red"),
    ("coverage_pct", 95.01, "green"), ("coverage_pct", 85.0, "yellow"), ("coverage_pct", 84.9, "red"),
    ("disaster_alerts", 0, "green"), ("disaster_alerts", 1, "red"),
    ("unprotected_devices", 5, "yellow"), ("unprotected_devices", 6, "red"),
    ("stale_accounts", 0, "green"), ("stale_accounts", 20, "yellow"),
    ("asset_refresh_urgency_pct", 25.0, "yellow"), ("asset_refresh_urgency_pct", 9.99, "green"),
])
def test_kpi_bands(spark, kpi, value, status):
    frame = spark.createDataFrame([(float(value),)], f"{kpi} double")
    assert kpis.kpi_status([frame]).head()["status"] == status


def test_global_rank_numbers_across_partitions(spark):
    df = spark.range(1000).select((F.col("id") % 37).alias("g"), F.col("id"))
    ranked = global_rank(df, [F.col("g").desc(), F.col("id")], partitions=7)
    got = [(r["g"], r["id"], r["rank"]) for r in ranked.orderBy("rank").collect()]
    want = sorted(((g, i) for g, i in ((i % 37, i) for i in range(1000))), key=lambda t: (-t[0], t[1]))
    assert [(g, i) for g, i, _ in got] == want
    assert [r for _, _, r in got] == list(range(1, 1001))


PLAN_QUERIES = ["employee_master", "asset_directory_match", "check_license_gap",
                "ticket_alert_correlation", "slice_by_dimension", "load_tickets", "kpi_status"]


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_plans_have_no_cartesian_product_or_python(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"
