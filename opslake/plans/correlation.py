"""Daily correlation of helpdesk tickets, monitoring alerts and endpoint risk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslake.functions.clock import instant, utc_date


def ticket_alert_correlation(tickets: DataFrame, problems: DataFrame, devices: DataFrame,
                             as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Per UTC day since ``as_of - days``: distinct tickets created and alerts raised, with
    the fleet-wide count of Critical devices on every row.

    Each side is filtered and aggregated by day before anything is combined,
    so the combination works on one row per day rather than on the raw rows;
    the fleet count rides along as one extra row spread by a window over the
    per-day rows, never a join of all devices with all days.
    """
    cutoff = instant(as_of - dt.timedelta(days=days))
    t = tickets.where(F.col("created_time") >= cutoff).select(
        utc_date(F.col("created_time")).alias("day"), F.col("ticket_id").alias("_t"),
        F.lit(None).cast("bigint").alias("_p"))
    p = problems.where(F.col("clock") >= cutoff).select(
        utc_date(F.col("clock")).alias("day"), F.lit(None).cast("bigint").alias("_t"),
        F.col("problem_id").alias("_p"))
    daily = t.unionByName(p).groupBy("day").agg(
        F.countDistinct("_t").alias("tickets_created"), F.countDistinct("_p").alias("zabbix_alerts"),
        F.lit(None).cast("bigint").alias("_critical"))
    critical = devices.where(F.col("protection_status") == "Critical").agg(
        F.lit(None).cast("date").alias("day"), F.lit(0).cast("bigint").alias("tickets_created"),
        F.lit(0).cast("bigint").alias("zabbix_alerts"),
        F.countDistinct("device_id").alias("_critical"))
    rows = daily.unionByName(critical)
    fleet = F.max("_critical").over(Window.partitionBy(F.lit(0)))
    return rows.select("day", F.col("tickets_created").cast("bigint"),
                       F.col("zabbix_alerts").cast("bigint"),
                       F.coalesce(fleet, F.lit(0)).cast("bigint").alias("kaspersky_critical")) \
        .where(F.col("day").isNotNull())


# Reference SQL (DuckDB) over the landed tables, stating what the correlation returns.
def _correlation_sql() -> str:
    from opslake.plans.monitoring import LOAD_PROBLEMS_SQL
    from opslake.plans.tickets import LOAD_TICKETS_SQL

    cutoff = "TIMESTAMPTZ '2025-11-01 00:00:00+00'"
    return f"""
WITH t AS (SELECT CAST(timezone('UTC', created_time) AS DATE) AS day, count(DISTINCT ticket_id) AS n
           FROM ({LOAD_TICKETS_SQL}) WHERE created_time >= {cutoff} GROUP BY 1),
p AS (SELECT CAST(timezone('UTC', clock) AS DATE) AS day, count(DISTINCT problem_id) AS n
      FROM ({LOAD_PROBLEMS_SQL}) WHERE clock >= {cutoff} GROUP BY 1),
k AS (SELECT count(DISTINCT device_id) AS n FROM endpoint_devices
      WHERE protection_status = 'Critical')
SELECT coalesce(t.day, p.day) AS day, coalesce(t.n, 0) AS tickets_created,
       coalesce(p.n, 0) AS zabbix_alerts, (SELECT n FROM k) AS kaspersky_critical
FROM t FULL OUTER JOIN p ON p.day = t.day
"""


TICKET_ALERT_CORRELATION_SQL = _correlation_sql()
