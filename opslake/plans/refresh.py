"""The scheduled full refresh: load, rebuild, check, measure and log."""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.plans import catalog, checks, crm, identity, kpis

RUN_LOG_SCHEMA = ("run_id string, step string, name string, row_count bigint, status string, "
                  "seconds double")


def weekly_refresh(estate, warehouse: str, as_of: dt.datetime) -> DataFrame:
    """Write every table, rebuild the views from the written tables, run all checks and
    KPIs, and return the run log.

    All results of a run, its log included, lie in a folder of their own under
    ``warehouse``, so readers of an earlier run are not disturbed. A step that fails, such
    as the load of a missing source, is logged with status ``error`` and the run goes on.
    """
    spark = estate.spark
    run_id = uuid.uuid4().hex
    base = f"{warehouse.rstrip('/')}/run={run_id}"
    log: list[tuple] = []

    def step(kind: str, name: str, build: Callable[[], DataFrame]) -> DataFrame | None:
        started = time.time()
        try:
            df = build()
            df.write.parquet(f"{base}/{kind}/{name}")
            stored = spark.read.schema(df.schema).parquet(f"{base}/{kind}/{name}")
            log.append((run_id, kind, name, stored.count(), "ok", time.time() - started))
            return stored
        except Exception:
            log.append((run_id, kind, name, -1, "error", time.time() - started))
            return None

    stored = {}
    for prop, name in estate.PROPERTIES.items():
        table = step("tables", name, lambda prop=prop: getattr(estate.with_tables(stored), prop))
        if table is not None:
            stored[name] = table
    served = estate.with_tables(stored)
    for name, build in catalog.views(served, as_of).items():
        step("views", name, build)
    summary = checks.run_checks(spark, checks.default_checks(served, as_of), f"{base}/findings")
    step("checks", "check_summary", lambda: summary)
    measures: dict[str, Callable[[], DataFrame]] = {
        "asset_kpis": lambda: kpis.asset_kpis(served.laptops),
        "endpoint_kpis": lambda: kpis.endpoint_kpis(served.devices, as_of),
        "monitoring_kpis": lambda: kpis.monitoring_kpis(served.problems, served.hosts, as_of),
        "license_kpis": lambda: kpis.license_kpis(served.skus, served.licenses, served.master),
        "directory_kpis": lambda: kpis.directory_kpis(
            served.users, identity.identity_sync_status(served.users, served.licenses),
            identity.users_no_laptop(served.master), as_of),
        "ticket_kpis": lambda: kpis.ticket_kpis(served.tickets, as_of),
        "governance_kpis": lambda: kpis.governance_kpis(crm.orphan_roles(served.roles, served.user_roles),
                                                        served.user_roles),
    }
    measured = [step("kpis", name, build) for name, build in measures.items()]
    step("kpis", "kpi_status", lambda: kpis.kpi_status([df for df in measured if df is not None]))
    spark.createDataFrame(log, RUN_LOG_SCHEMA).withColumn("finished_at", F.current_timestamp()).write.parquet(
        f"{base}/log")
    return spark.read.parquet(f"{base}/log")
