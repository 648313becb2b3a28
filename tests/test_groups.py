"""Grouped measures and relationship counts add up to what they break down."""

from __future__ import annotations

import os

import pytest

from opslake.operators.dimension import slice_by_dimension
from opslake.plans import jobs
from opslake.plans.estate import Estate
from opslake.plans.relationships import RELATIONSHIPS
from pyspark.sql import functions as F

SHARES = {"license_utilization_pct", "license_waste_pct", "host_availability_pct", "avg_alert_age_hours",
          "users_excessive_roles", "users_multi_licensed"}


@pytest.mark.parametrize("landing", ["sf0.001", "odd"])
def test_groups_sum_to_the_totals(spark, data_dir, landing):
    path = os.path.join(data_dir, landing)
    rows = jobs.kpis_by_group(spark, path).collect()
    assert len({(r.measure, r.group_value) for r in rows}) == len(rows) and all(r.value for r in rows)
    sums = {}
    for r in rows:
        sums[r.measure] = sums.get(r.measure, 0) + r.value
    totals = {}
    for job in (jobs.monitoring_kpis, jobs.license_kpis, jobs.directory_kpis, jobs.governance_kpis):
        totals |= job(spark, path).head().asDict()
    assert {k: v for k, v in totals.items() if v and k not in SHARES} == {k: v for k, v in sums.items() if k not in SHARES}


@pytest.mark.parametrize("landing", ["sf0.001", "odd"])
def test_relationships_match_plain_lookups(spark, data_dir, landing):
    path = os.path.join(data_dir, landing)
    found = {}
    for r in jobs.slice_relationships(spark, path).collect():
        found.setdefault(r.relationship, {})[r.group_value] = r.fact_count
    e = Estate(spark, path)
    for name, rule in RELATIONSHIPS.items():
        lookup, wanted = {}, {}
        for row in sorted(getattr(e, rule.dimension).select(rule.dimension_key, rule.tie, rule.group).collect(),
                          key=lambda row: row[1] or ""):
            if row[0] is not None:
                lookup.setdefault(row[0].lower(), row[2])
        for row in getattr(e, rule.fact).select(rule.fact_key).collect():
            group = lookup.get(row[0].lower()) if row[0] is not None else None
            wanted[group] = wanted.get(group, 0) + 1
        assert found.get(name, {}) == wanted, name


def test_filter_keeps_facts_whose_match_meets_it(spark):
    """Made-up staff: of the two rows for ann only the first counts, and it is not enabled."""
    staff = spark.createDataFrame([("ann", 1, "IT", False), ("ANN", 2, "HR", True), ("bob", 3, None, True)],
                                  "mail string, n int, team string, enabled boolean")
    facts = spark.createDataFrame([("Ann",), ("Bob",), ("bob",), ("eve",), (None,)], "who string")
    count = lambda **more: sorted(map(tuple, slice_by_dimension(
        facts, F.col("who"), staff, "mail", ["team"], ["n"], **more).collect()), key=str)
    assert count() == [("IT", 1), (None, 4)]
    assert count(where="enabled") == [(None, 2)]
    assert count(where=F.col("team") == "IT") == [("IT", 1)]
