"""Endpoint-protection devices: the overview view and the directory coverage check."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.functions.clock import instant

DEVICE_COLUMNS = [
    "device_id", "device_name", "os_name", "os_version", "ip_address", "domain", "group_name",
    "av_version", "last_visible", "last_scan", "av_bases_date", "protection_status",
    "real_time_protection", "threats_detected", "threats_cured", "threats_quarantined",
    "encryption_status", "patch_status", "vulnerabilities_count", "is_managed",
]


def devices_table(raw: DataFrame) -> DataFrame:
    """The ``kaspersky_devices`` table: the console export as landed."""
    return raw.select(*DEVICE_COLUMNS)


def endpoint_overview(devices: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Managed devices per group and status with threats, vulnerabilities and gaps.

    Real-time protection that is not on (NULL included) counts as off; NULL scan
    or signature dates count as neither unscanned nor outdated.
    """
    now = instant(as_of)
    return (devices.where(F.col("is_managed"))
            .groupBy("group_name", "protection_status")
            .agg(F.count(F.lit(1)).alias("device_count"),
                 F.sum("threats_detected").cast("bigint").alias("total_threats"),
                 F.sum("vulnerabilities_count").cast("bigint").alias("total_vulnerabilities"),
                 F.count_if(~F.coalesce(F.col("real_time_protection"), F.lit(False)))
                 .alias("rt_protection_off"),
                 F.count_if(F.col("last_scan") < now - F.expr("INTERVAL 7 DAYS"))
                 .alias("not_scanned_7d"),
                 F.count_if(F.col("av_bases_date") < now - F.expr("INTERVAL 3 DAYS"))
                 .alias("outdated_bases")))


def check_endpoint_gap(computers: DataFrame, devices: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Directory computers with no antivirus device, or only devices with old signatures.

    Devices are reduced to one row per lower-cased name before the join, so a
    computer shown as several devices is judged by its newest signatures.
    """
    per_name = (devices.groupBy(F.lower("device_name").alias("_name"))
                .agg(F.max("av_bases_date").alias("latest_bases"), F.lit(True).alias("_seen")))
    joined = computers.withColumn("_name", F.lower("computer_name")).join(per_name, "_name", "left")
    cutoff = instant(as_of) - F.expr("INTERVAL 3 DAYS")
    gap = (F.when(F.col("_seen").isNull(), "No antivirus")
           .when(F.col("latest_bases").isNull() | (F.col("latest_bases") < cutoff),
                 "Outdated signatures"))
    return joined.select("computer_name", "os", "enabled", gap.alias("gap"),
                         "latest_bases").where(F.col("gap").isNotNull())


# Reference SQL (DuckDB) over the landed tables, stating what the view returns.
ENDPOINT_OVERVIEW_SQL = """
SELECT group_name, protection_status, count(*) AS device_count,
       CAST(sum(threats_detected) AS BIGINT) AS total_threats,
       CAST(sum(vulnerabilities_count) AS BIGINT) AS total_vulnerabilities,
       count(*) FILTER (WHERE real_time_protection IS NOT TRUE) AS rt_protection_off,
       count(*) FILTER (WHERE last_scan < TIMESTAMPTZ '2025-11-24 00:00:00+00')
         AS not_scanned_7d,
       count(*) FILTER (WHERE av_bases_date < TIMESTAMPTZ '2025-11-28 00:00:00+00')
         AS outdated_bases
FROM endpoint_devices WHERE is_managed
GROUP BY group_name, protection_status
"""
