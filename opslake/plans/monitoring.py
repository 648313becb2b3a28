"""Monitoring problems and hosts, and the views over them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslake.functions.clock import instant, seconds_between, utc_date
from opslake.operators.merge import (ORDER_COLUMNS, merge_ordered, strip_order, upsert_columns,
                                     upsert_latest, with_order)
from opslake.schemas import UPDATE_COLUMNS
from opslake.sources.scratch import stored

# Severity levels 0-5 and their labels; any other value is Unknown.
SEVERITY_LABELS = ["Not classified", "Information", "Warning", "Average", "High", "Disaster"]

PROBLEM_COLUMNS = [
    "problem_id", "trigger_id", "host_id", "host_name", "host_technical", "host_group",
    "severity", "severity_level", "problem_name", "status", "acknowledged", "suppressed",
    "clock", "recovered_at", "duration_seconds", "ack_count", "tags",
]
HOST_COLUMNS = [
    "host_id", "hostname", "display_name", "host_group", "status", "available", "ip_address",
    "dns", "os", "hardware", "location", "in_maintenance", "error", "groups", "templates",
]


def _epoch_seconds(text) -> F.Column:
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t).try_cast("bigint")


#: The seconds of the years 1 to 9999, which a timestamp can hold.
SECONDS = (-62_135_596_800, 253_402_300_799)


def _timestamp(seconds: F.Column) -> F.Column:
    """Epoch seconds as a timestamp; NULL outside the range."""
    return F.when(seconds.between(*SECONDS), F.timestamp_seconds(seconds))


def normalize_problems(problems: DataFrame) -> DataFrame:
    """Problem events decoded: status, recovery, duration, flags and severity level."""
    clock = _epoch_seconds(F.col("clock"))
    r_clock = _epoch_seconds(F.col("r_clock"))
    r_event = F.trim(F.col("r_eventid"))
    resolved = F.coalesce((r_event != "") & (r_event != "0"), F.lit(False))
    level = F.trim(F.col("severity"))
    level = F.when(level.rlike(r"^[0-5]$"), level).try_cast("int")
    labels = F.array(*[F.lit(x) for x in SEVERITY_LABELS])
    return problems.select(
        _epoch_seconds(F.col("eventid")).alias("problem_id"),
        F.col("objectid").alias("trigger_id"),
        F.coalesce(F.get(labels, level), F.lit("Unknown")).alias("severity"),
        level.alias("severity_level"),
        F.col("name").alias("_problem_name"),
        F.when(resolved, "RESOLVED").otherwise("PROBLEM").alias("status"),
        (F.col("acknowledged") == "1").alias("acknowledged"),
        (F.col("suppressed") == "1").alias("suppressed"),
        _timestamp(clock).alias("clock"),
        F.when(resolved, _timestamp(r_clock)).alias("recovered_at"),
        F.when(resolved, (r_clock - clock).cast("int")).alias("duration_seconds"),
        F.coalesce(F.size("acknowledges"), F.lit(0)).alias("ack_count"),
        F.col("tags"),
        F.col("pulled_at"),
    )


def latest_problems(problems: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """One record per event from its latest pull; identical repeats count once."""
    events = normalize_problems(problems).where(F.col("problem_id").isNotNull())
    return upsert_latest(target, events, ["problem_id"], ["pulled_at"], order_only=["pulled_at"])


def enrich_problems(events: DataFrame, triggers: DataFrame) -> DataFrame:
    """Events joined to their trigger: first host and group, and the trigger's description.

    The join runs after de-duplication, on one row per event; unknown triggers
    keep their events with NULL host fields.
    """
    t = triggers.select(
        F.col("triggerid").alias("trigger_id"),
        F.get("hosts", 0)["hostid"].alias("host_id"),
        F.get("hosts", 0)["name"].alias("host_name"),
        F.get("hosts", 0)["host"].alias("host_technical"),
        F.get("groups", 0)["name"].alias("host_group"),
        F.col("description").alias("_description"),
    )
    joined = events.join(t, "trigger_id", "left")
    return joined.withColumn(
        "problem_name", F.coalesce(F.nullif(F.col("_description"), F.lit("")),
                                   F.col("_problem_name")))


def load_problems(problems: DataFrame, triggers: DataFrame,
                  target: DataFrame | None = None) -> DataFrame:
    """Merge pulled problems into ``zabbix_problems``, one row per event."""
    enriched = enrich_problems(latest_problems(problems), triggers).select(
        *PROBLEM_COLUMNS, *ORDER_COLUMNS)
    if target is None:
        return enriched
    return merge_ordered(target, enriched, ["problem_id"], UPDATE_COLUMNS["zabbix_problems"])


def problems_table(problems: DataFrame, triggers: DataFrame) -> DataFrame:
    """The ``zabbix_problems`` table from one landing."""
    return strip_order(load_problems(problems, triggers)).select(*PROBLEM_COLUMNS)


def _empty_to_null(c) -> F.Column:
    return F.when(F.trim(c) != "", c)


def normalize_hosts(raw: DataFrame) -> DataFrame:
    """Monitored hosts with status and availability labels and their first interface."""
    names = lambda arr: F.array_join(F.transform(F.coalesce(arr, F.array()), lambda g: g["name"]),
                                     ", ")
    first_if = F.get("interfaces", 0)
    return raw.select(
        F.col("hostid").alias("host_id"),
        F.col("host").alias("hostname"),
        F.col("name").alias("display_name"),
        F.get("groups", 0)["name"].alias("host_group"),
        F.when(F.col("status") == "0", "Monitored").otherwise("Unmonitored").alias("status"),
        F.when(F.col("available") == "1", "Available")
        .when(F.col("available") == "2", "Unavailable").otherwise("Unknown").alias("available"),
        _empty_to_null(first_if["ip"]).alias("ip_address"),
        _empty_to_null(first_if["dns"]).alias("dns"),
        F.coalesce(_empty_to_null(F.col("inventory.os_full")),
                   _empty_to_null(F.col("inventory.os"))).alias("os"),
        _empty_to_null(F.col("inventory.hardware")).alias("hardware"),
        _empty_to_null(F.col("inventory.location")).alias("location"),
        (F.col("maintenance_status") == "1").alias("in_maintenance"),
        _empty_to_null(F.col("error")).alias("error"),
        names(F.col("groups")).alias("groups"),
        names(F.col("parenttemplates")).alias("templates"),
        F.current_timestamp().alias("last_seen_at"),
    )


def load_hosts(raw: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Merge hosts into ``zabbix_hosts``; a later load updates status, availability and
    last-seen time only. A landing holds each host once."""
    hosts = normalize_hosts(raw)
    if target is None:
        return with_order(hosts, ["last_seen_at"])
    return upsert_columns(target, hosts, ["host_id"], ["last_seen_at"],
                          UPDATE_COLUMNS["zabbix_hosts"])


def hosts_table(raw: DataFrame) -> DataFrame:
    """The ``zabbix_hosts`` table from one landing, with its load time."""
    return strip_order(load_hosts(raw)).select(*HOST_COLUMNS, "last_seen_at")


def extract_recent_problems(problems: DataFrame, as_of: dt.datetime, days: float = 7,
                            limit: int = 5000) -> DataFrame:
    """Distinct events with clock at or after ``as_of - days``, highest event id first,
    at most ``limit`` of them (an incremental pull window)."""
    cutoff = int((as_of - dt.timedelta(days=days)).timestamp())
    clock = _epoch_seconds(F.col("clock"))
    events = (problems.select(_epoch_seconds(F.col("eventid")).alias("problem_id"),
                              clock.alias("_clock"), "pulled_at")
              .where(F.col("problem_id").isNotNull() & (F.col("_clock") >= cutoff)))
    latest = events.groupBy("problem_id").agg(F.max_by("_clock", "pulled_at").alias("_clock"))
    top = latest.orderBy(F.col("problem_id").desc()).limit(limit)
    return top.select("problem_id", _timestamp(F.col("_clock")).alias("clock"))


def _joined_spans(spans: DataFrame, *group: str) -> DataFrame:
    """Spans of one group that overlap or touch, as one span each."""
    ordered = Window.partitionBy(*group).orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = spans.withColumn("_begins", F.when(F.col("started_at") <= before, 0).otherwise(1))
    return (begins.withColumn("_span", F.sum("_begins").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*group, "_span").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                                          F.sum("problem_count").alias("problem_count")))


def host_outages(problems: DataFrame) -> DataFrame:
    """Resolved Disaster problems per host, overlapping ones as one outage.

    Spans are joined within the day they start on first, so a host with very many
    problems is spread over tasks and sends few spans to the second pass.
    """
    spans = (problems.where("severity = 'Disaster' AND status = 'RESOLVED' AND host_id IS NOT NULL AND recovered_at >= clock")
             .groupBy("host_id", utc_date(F.col("clock")).alias("_day"), F.col("clock").alias("started_at"))
             .agg(F.max("recovered_at").alias("ended_at"), F.count("*").alias("problem_count")))
    return _joined_spans(_joined_spans(spans, "host_id", "_day").drop("_span"), "host_id").select(
        "host_id", "started_at", "ended_at",
        (F.unix_seconds("ended_at") - F.unix_seconds("started_at")).alias("duration_seconds"), "problem_count")


def trigger_followers(problems: DataFrame, window: int = 600) -> DataFrame:
    """Which triggers start within ``window`` seconds after another one on the same host, and how often.

    Starts are gathered per trigger and slot of ``window`` seconds. A slot holds each second
    once, so a flapping trigger can't make one grow, and what follows a start lies in its
    own slot or is the first start of the next one.
    """
    if window < 1:
        raise ValueError("the window is at least one second")
    at = F.unix_seconds("clock")
    seconds = (problems.where("host_id IS NOT NULL AND clock IS NOT NULL")
               .groupBy("host_id", "trigger_id", at.alias("at")).agg(F.count(F.lit(1)).alias("n")))
    slots = stored(seconds.groupBy("host_id", "trigger_id", F.floor(F.col("at") / window).alias("slot"))
                   .agg(F.sort_array(F.collect_list(F.struct("at", "n"))).alias("starts")))
    later = (slots.select("host_id", F.col("trigger_id").alias("next_trigger_id"), F.explode(F.array(
                 F.struct("slot", F.col("starts.at").alias("at")),
                 F.struct((F.col("slot") - 1).alias("slot"), F.slice("starts.at", 1, 1).alias("at")))).alias("s"))
             .groupBy("host_id", "next_trigger_id", F.col("s.slot").alias("slot"))
             .agg(F.flatten(F.collect_list("s.at")).alias("later")))
    followed = F.expr(f"""filter(transform(starts, s -> struct(s.n AS n,
        array_min(filter(later, t -> t > s.at AND t <= s.at + {int(window)})) - s.at AS delay)), f -> f.delay IS NOT NULL)""")
    cases = (slots.join(later, ["host_id", "slot"]).where("trigger_id != next_trigger_id")
             .select("host_id", "trigger_id", "next_trigger_id", F.inline(followed))
             .groupBy("host_id", "trigger_id", "next_trigger_id")
             .agg(F.sum("n").alias("followed_count"), F.sum(F.col("n") * F.col("delay")).alias("delays")))
    totals = slots.groupBy("host_id", "trigger_id").agg(
        F.sum(F.aggregate("starts", F.lit(0).cast("bigint"), lambda total, s: total + s.n)).alias("problem_count"))
    return cases.join(totals, ["host_id", "trigger_id"]).select(
        "host_id", "trigger_id", "next_trigger_id", "problem_count", "followed_count",
        (F.col("followed_count") / F.col("problem_count")).alias("followed_share"),
        (F.col("delays") / F.col("followed_count")).alias("mean_delay_seconds"))


def active_problem_counts(problems: DataFrame) -> DataFrame:
    """Open problems per severity, level and host group, split by acknowledgement."""
    return (problems.where(F.col("status") == "PROBLEM")
            .groupBy("severity", "severity_level", "host_group")
            .agg(F.count(F.lit(1)).alias("problem_count"),
                 F.count_if(F.col("acknowledged")).alias("acknowledged_count"),
                 F.count_if(~F.col("acknowledged")).alias("unacknowledged_count")))


def active_problems(problems: DataFrame, hosts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Open problems with the host table's group and address and their age at ``as_of``."""
    open_ = problems.where(F.col("status") == "PROBLEM").withColumn(
        "_host_key", F.coalesce("host_technical", "host_name"))
    h = hosts.select(F.col("hostname").alias("_host_key"),
                     F.col("host_group").alias("_h_group"),
                     F.col("ip_address").alias("_h_ip"))
    joined = open_.join(h, "_host_key", "left")
    age = seconds_between(F.col("clock"), instant(as_of))
    return joined.select(
        "problem_id", "host_name", F.col("_h_group").alias("host_group"),
        F.col("_h_ip").alias("ip_address"), "severity", "severity_level", "problem_name",
        "acknowledged", "suppressed", F.col("clock").alias("started_at"),
        F.round(age).cast("bigint").alias("age_seconds"),
        F.round(age / 3600.0, 1).alias("age_hours"),
    )


def problem_trend(problems: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Problems per UTC day and severity since ``as_of - days``, with mean duration in hours."""
    rows = problems.where(F.col("clock") >= instant(as_of - dt.timedelta(days=days)))
    return rows.groupBy(utc_date(F.col("clock")).alias("alert_date"), "severity").agg(
        F.count(F.lit(1)).alias("problem_count"),
        F.avg(F.col("duration_seconds") / 3600.0).alias("avg_duration_hours"))


# Reference SQL (DuckDB) over the landed tables, stating what the loads and views return.
LOAD_PROBLEMS_SQL = """
WITH p AS (SELECT CAST(trim(eventid) AS BIGINT) AS pid, * FROM monitor_problems
           WHERE regexp_full_match(trim(eventid), '[+-]?[0-9]+')),
latest AS (SELECT pid, arg_max(p, pulled_at) AS r FROM p GROUP BY pid),
decoded AS (
  SELECT pid, r, t,
         coalesce(trim(r.r_eventid), '') NOT IN ('', '0') AS resolved,
         TRY_CAST(trim(r.clock) AS BIGINT) AS c, TRY_CAST(trim(r.r_clock) AS BIGINT) AS rc
  FROM latest LEFT JOIN monitor_triggers t ON t.triggerid = r.objectid)
SELECT pid AS problem_id, r.objectid AS trigger_id, t.hosts[1].hostid AS host_id,
       t.hosts[1].name AS host_name, t.hosts[1].host AS host_technical,
       t.groups[1].name AS host_group,
       CASE trim(r.severity) WHEN '0' THEN 'Not classified' WHEN '1' THEN 'Information'
            WHEN '2' THEN 'Warning' WHEN '3' THEN 'Average' WHEN '4' THEN 'High'
            WHEN '5' THEN 'Disaster' ELSE 'Unknown' END AS severity,
       CASE WHEN trim(r.severity) IN ('0', '1', '2', '3', '4', '5')
            THEN CAST(trim(r.severity) AS INTEGER) END AS severity_level,
       coalesce(nullif(t.description, ''), r.name) AS problem_name,
       CASE WHEN resolved THEN 'RESOLVED' ELSE 'PROBLEM' END AS status,
       r.acknowledged = '1' AS acknowledged, r.suppressed = '1' AS suppressed,
       to_timestamp(c) AS clock,
       CASE WHEN resolved THEN to_timestamp(rc) END AS recovered_at,
       CASE WHEN resolved THEN CAST(rc - c AS INTEGER) END AS duration_seconds,
       CAST(len(r.acknowledges) AS INTEGER) AS ack_count, r.tags
FROM decoded
"""

LOAD_HOSTS_SQL = """
SELECT hostid AS host_id, host AS hostname, name AS display_name, groups[1].name AS host_group,
       CASE WHEN status = '0' THEN 'Monitored' ELSE 'Unmonitored' END AS status,
       CASE available WHEN '1' THEN 'Available' WHEN '2' THEN 'Unavailable' ELSE 'Unknown' END
         AS available,
       CASE WHEN trim(interfaces[1].ip) <> '' THEN interfaces[1].ip END AS ip_address,
       CASE WHEN trim(interfaces[1].dns) <> '' THEN interfaces[1].dns END AS dns,
       coalesce(CASE WHEN trim(inventory.os_full) <> '' THEN inventory.os_full END,
                CASE WHEN trim(inventory.os) <> '' THEN inventory.os END) AS os,
       CASE WHEN trim(inventory.hardware) <> '' THEN inventory.hardware END AS hardware,
       CASE WHEN trim(inventory.location) <> '' THEN inventory.location END AS location,
       maintenance_status = '1' AS in_maintenance,
       CASE WHEN trim(error) <> '' THEN error END AS error,
       array_to_string(list_transform(groups, lambda g: g.name), ', ') AS groups,
       array_to_string(list_transform(parenttemplates, lambda g: g.name), ', ') AS templates
FROM monitor_hosts
"""

EXTRACT_RECENT_PROBLEMS_SQL = """
WITH e AS (SELECT CAST(trim(eventid) AS BIGINT) AS problem_id,
                  arg_max(TRY_CAST(trim(clock) AS BIGINT), pulled_at) AS c
           FROM monitor_problems WHERE regexp_full_match(trim(eventid), '[+-]?[0-9]+')
             AND TRY_CAST(trim(clock) AS BIGINT) >= epoch(TIMESTAMPTZ '2025-12-01 00:00:00+00') - 7 * 86400
           GROUP BY 1)
SELECT problem_id, to_timestamp(c) AS clock,
       CAST(row_number() OVER (ORDER BY problem_id DESC) AS INTEGER) AS rank
FROM e ORDER BY problem_id DESC LIMIT 5000
"""

ACTIVE_PROBLEM_COUNTS_SQL = f"""
SELECT severity, severity_level, host_group, count(*) AS problem_count,
       count(*) FILTER (WHERE acknowledged) AS acknowledged_count,
       count(*) FILTER (WHERE NOT acknowledged) AS unacknowledged_count
FROM ({LOAD_PROBLEMS_SQL}) WHERE status = 'PROBLEM'
GROUP BY severity, severity_level, host_group
"""

ACTIVE_PROBLEMS_SQL = f"""
SELECT p.problem_id, p.host_name, h.host_group, h.ip_address, p.severity, p.severity_level,
       p.problem_name, p.acknowledged, p.suppressed, p.clock AS started_at,
       CAST(round(epoch(TIMESTAMPTZ '2025-12-01 00:00:00+00') - epoch(p.clock)) AS BIGINT) AS age_seconds,
       round((epoch(TIMESTAMPTZ '2025-12-01 00:00:00+00') - epoch(p.clock)) / 3600.0, 1) AS age_hours
FROM ({LOAD_PROBLEMS_SQL}) p
LEFT JOIN ({LOAD_HOSTS_SQL}) h ON h.hostname = coalesce(p.host_technical, p.host_name)
WHERE p.status = 'PROBLEM'
"""

PROBLEM_TREND_SQL = f"""
SELECT CAST(timezone('UTC', clock) AS DATE) AS alert_date, severity, count(*) AS problem_count,
       avg(duration_seconds / 3600.0) AS avg_duration_hours
FROM ({LOAD_PROBLEMS_SQL})
WHERE clock >= TIMESTAMPTZ '2025-11-01 00:00:00+00'
GROUP BY 1, 2
"""

MONITORING_KPIS_SQL = f"""
WITH p AS ({LOAD_PROBLEMS_SQL}), h AS ({LOAD_HOSTS_SQL}),
pk AS (SELECT count(*) FILTER (WHERE lower(status) = 'problem') AS active_alerts,
              count(*) FILTER (WHERE lower(status) = 'problem' AND severity_level = 5) AS disaster_alerts,
              count(*) FILTER (WHERE lower(status) = 'problem' AND severity_level = 4) AS high_alerts,
              count(*) FILTER (WHERE lower(status) = 'problem' AND acknowledged IS NOT TRUE)
                AS unacknowledged_alerts,
              avg(CASE WHEN lower(status) = 'problem' THEN
                  floor(epoch(TIMESTAMPTZ '2025-12-01 00:00:00+00') / 3600) - floor(epoch(clock) / 3600)
                  END) AS avg_alert_age_hours
       FROM p),
hk AS (SELECT count(*) FILTER (WHERE lower(available) = 'available') AS hosts_available,
              count(*) FILTER (WHERE lower(available) = 'unavailable') AS hosts_unavailable,
              count(*) AS n FROM h)
SELECT active_alerts, disaster_alerts, high_alerts, unacknowledged_alerts, hosts_available,
       hosts_unavailable,
       CASE WHEN n = 0 THEN 0.0 ELSE 100.0 * hosts_available / n END AS host_availability_pct,
       avg_alert_age_hours
FROM pk, hk
"""

HOST_OUTAGES_SQL = f"""
WITH p AS (SELECT host_id, clock, recovered_at FROM ({LOAD_PROBLEMS_SQL})
           WHERE severity = 'Disaster' AND status = 'RESOLVED' AND host_id IS NOT NULL AND recovered_at >= clock),
m AS (SELECT *, max(recovered_at) OVER (PARTITION BY host_id ORDER BY clock, recovered_at
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM p),
n AS (SELECT *, sum(CASE WHEN clock <= before THEN 0 ELSE 1 END) OVER (
          PARTITION BY host_id ORDER BY clock, recovered_at ROWS UNBOUNDED PRECEDING) AS outage FROM m)
SELECT host_id, min(clock) AS started_at, max(recovered_at) AS ended_at,
       CAST(epoch(max(recovered_at)) - epoch(min(clock)) AS BIGINT) AS duration_seconds, count(*) AS problem_count
FROM n GROUP BY host_id, outage
"""

# One row per Disaster problem that any pull showed open, as its earliest such pull had it.
DISASTER_ALERTS_SQL = """
WITH p AS (SELECT *, row_number() OVER (PARTITION BY eventid ORDER BY pulled_at) AS place
           FROM monitor_problems WHERE severity = '5' AND r_eventid IN ('', '0'))
SELECT CAST(p.eventid AS BIGINT) AS problem_id, t.hosts[1].name AS host_name, t.groups[1].name AS host_group,
       coalesce(nullif(t.description, ''), p.name) AS problem_name,
       CAST(to_timestamp(CAST(p.clock AS BIGINT)) AT TIME ZONE 'UTC' AS TIMESTAMP) AS started_at, p.pulled_at AS first_pulled_at
FROM p LEFT JOIN monitor_triggers t ON t.triggerid = p.objectid WHERE p.place = 1
"""

TRIGGER_FOLLOWERS_SQL = f"""
WITH p AS (SELECT host_id, trigger_id, epoch(clock) AS started, row_number() OVER () AS problem FROM ({LOAD_PROBLEMS_SQL})
           WHERE host_id IS NOT NULL AND clock IS NOT NULL),
followed AS (SELECT p.host_id, p.trigger_id, q.trigger_id AS next_trigger_id, problem, min(q.started) - p.started AS delay
             FROM p JOIN (SELECT DISTINCT host_id, trigger_id, started FROM p) q
               ON q.host_id = p.host_id AND q.trigger_id <> p.trigger_id AND q.started > p.started AND q.started <= p.started + 600
             GROUP BY p.host_id, p.trigger_id, q.trigger_id, problem, p.started)
SELECT host_id, trigger_id, next_trigger_id, any_value(total) AS problem_count, count(*) AS followed_count,
       count(*) / any_value(total) AS followed_share, avg(delay) AS mean_delay_seconds
FROM followed JOIN (SELECT host_id, trigger_id, count(*) AS total FROM p GROUP BY ALL) USING (host_id, trigger_id)
GROUP BY host_id, trigger_id, next_trigger_id
"""
