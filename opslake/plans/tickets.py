"""Helpdesk snapshots to the current ticket table, and the ticket views."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opslake.functions.messages import boxed_message, json_object
from opslake.functions.clock import instant, utc_date
from opslake.operators.merge import strip_order, upsert_columns
from opslake.schemas import UPDATE_COLUMNS
from opslake.sources.batches import append_batch, read_merged

# Fields sent as a {name, display_value, id} object or as plain text.
TEXT_FIELDS = ["status", "priority", "urgency", "impact", "category", "subcategory", "group",
               "technician", "requester", "site", "department", "mode"]
# Fields sent as {value: epoch milliseconds}; first_response_time is the first
# response due time.
TIME_FIELDS = {
    "created_time": "created_time",
    "due_by_time": "due_by_time",
    "resolved_time": "resolved_time",
    "closed_time": "closed_time",
    "first_response_time": "first_response_due_by_time",
}

TICKET_COLUMNS = [
    "ticket_id", "subject", "status", "priority", "urgency", "impact", "category",
    "subcategory", "group", "technician", "requester", "requester_email", "site",
    "department", "mode", "created_time", "due_by_time", "resolved_time", "closed_time",
    "first_response_time", "is_overdue", "is_first_response_overdue", "sla_violated",
    "source_raw",
]
CLOSED_STATUSES = ["Closed", "Resolved", "Cancelled"]


# The request fields read by the load, all declared as variants because the
# source sends several of them either as objects or as plain values.
SNAPSHOT_FIELDS = ["id", "subject", *TEXT_FIELDS, *TIME_FIELDS.values(), "is_overdue",
                   "is_first_response_overdue"]


def text_field(node: Column) -> Column:
    """An object's first non-empty name, display_value or id; a string itself; else NULL."""
    kind = F.schema_of_variant(node)
    part = lambda p: F.nullif(F.try_variant_get(node, f"$.{p}", "string"), F.lit(""))
    return (F.when(kind.startswith("OBJECT"), F.coalesce(part("name"), part("display_value"),
                                                          part("id")))
            .when(kind == "STRING", F.try_variant_get(node, "$", "string")))


#: The milliseconds of the years 1 to 9999, which a timestamp can hold.
MILLIS = (-62_135_596_800_000, 253_402_300_799_999)


def millis_field(node: Column) -> Column:
    """A ``{value: epoch ms}`` field as a UTC timestamp; NULL when absent, not a number or beyond year 9999."""
    millis = F.try_variant_get(node, "$.value", "bigint")
    return F.when(millis.between(*MILLIS), F.timestamp_millis(millis))


def judged_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots with their request as one object and a flag for those that cannot be used.

    A snapshot is bad when its request is not one JSON object or its ``id`` is
    missing or not all digits. The parsed request is produced through a
    one-element ``explode``: filters on it then stay above the parser instead of
    being pushed below it, which would parse every request again for each condition.
    """
    request = F.col("request")
    boxed = snapshots.select("*", F.explode(F.array(boxed_message(request))).alias("_boxed"))
    found = boxed.select(*snapshots.columns, F.explode(F.array(json_object(F.col("_boxed"), request))).alias("_object"))
    ident = F.try_variant_get("_object", "$.id", "string")
    good = ident.rlike(r"^[0-9]+$") & ident.try_cast("bigint").isNotNull()
    return found.withColumn("_good", F.coalesce(good, F.lit(False)))


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Judged snapshots with the fields of their request, decoded once."""
    fields = F.struct(*[F.try_variant_get("_object", f"$.{f}", "variant").alias(f)
                        for f in dict.fromkeys(SNAPSHOT_FIELDS)])
    return judged_snapshots(snapshots).select("*", F.explode(F.array(fields)).alias("_j"))


def rejected_snapshots(snapshots: DataFrame) -> DataFrame:
    """Bad snapshots with the reason why they can't be used."""
    return judged_snapshots(snapshots).where(~F.col("_good")).select(
        *snapshots.columns, F.when(F.col("_object").isNull(), "not one JSON object").otherwise(
            "no numeric id").alias("reject_reason"))


def quarantine_ticket_messages(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bad snapshots, one row per distinct seq, and a side table of good and bad counts."""
    parsed = judged_snapshots(snapshots)
    bad = parsed.where(~F.col("_good")).select("seq", "fetched_at", "request").dropDuplicates(["seq"])
    counts = parsed.groupBy(F.when(F.col("_good"), "good").otherwise("bad").alias("kind")).agg(
        F.countDistinct("seq").alias("snapshots"))
    return bad, counts


def normalize_tickets(parsed: DataFrame) -> DataFrame:
    """Flat ticket records of good snapshots, with their ``seq`` for ordering."""
    j = lambda f: F.col(f"_j.`{f}`")
    flag = lambda f: F.coalesce(F.try_variant_get(j(f), "$", "boolean"), F.lit(False))
    cols = [
        F.try_variant_get(j("id"), "$", "bigint").alias("ticket_id"),
        F.try_variant_get(j("subject"), "$", "string").alias("subject"),
    ]
    for name in TEXT_FIELDS:
        cols.append(text_field(j(name)).alias(name))
        if name == "requester":
            cols.append(F.try_variant_get(j("requester"), "$.email_id", "string")
                        .alias("requester_email"))
    for out, src in TIME_FIELDS.items():
        cols.append(millis_field(j(src)).alias(out))
    cols += [
        flag("is_overdue").alias("is_overdue"),
        flag("is_first_response_overdue").alias("is_first_response_overdue"),
        flag("is_overdue").alias("sla_violated"),
        F.col("request").alias("source_raw"),
        F.col("seq"),
    ]
    return parsed.where(F.col("_good")).select(*cols)


def merge_tickets(target: DataFrame | None, tickets: DataFrame) -> DataFrame:
    """Merge ticket records on ``ticket_id``: created time from the first snapshot by seq,
    every other column from the last, NULLs included."""
    return upsert_columns(target, tickets, ["ticket_id"], ["seq"], UPDATE_COLUMNS["sdp_tickets"], order_only=["seq"])


def load_tickets(snapshots: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Decode snapshots, set bad ones aside and merge the rest into ``sdp_tickets``."""
    tickets = normalize_tickets(parse_snapshots(snapshots))
    return merge_tickets(target, tickets)


def tickets_table(snapshots: DataFrame) -> DataFrame:
    """The ``sdp_tickets`` table from one landing."""
    return strip_order(load_tickets(snapshots)).select(*TICKET_COLUMNS)


def extract_recent_tickets(tickets: DataFrame, as_of: dt.datetime,
                           days: float | None = 30) -> DataFrame:
    """Tickets created strictly after ``as_of - days``, newest first, ranked."""
    rows = tickets.where(F.col("created_time").isNotNull())
    if days is not None:
        rows = rows.where(F.col("created_time") > instant(as_of - dt.timedelta(days=days)))
    return rows.select("ticket_id", "created_time", "status", "subject")


def ticket_daily_volume(tickets: DataFrame) -> DataFrame:
    """Tickets per created UTC day, status, priority and category."""
    return (tickets.where(F.col("created_time").isNotNull())
            .groupBy(utc_date(F.col("created_time")).alias("ticket_date"),
                     "status", "priority", "category")
            .agg(F.count(F.lit(1)).alias("ticket_count")))


def sla_by_technician(tickets: DataFrame) -> DataFrame:
    """SLA totals and mean fractional resolution hours per technician and group."""
    hours = (F.unix_micros("resolved_time") - F.unix_micros("created_time")) / F.lit(3.6e9)
    agg = (tickets.where(F.col("technician").isNotNull())
           .groupBy("technician", "group")
           .agg(F.count(F.lit(1)).alias("total_tickets"),
                F.count_if(F.col("sla_violated")).alias("sla_violated"),
                F.count_if(~F.col("sla_violated")).alias("sla_met"),
                F.avg(hours).alias("_hours")))
    return agg.select(
        "technician", "group", "total_tickets", "sla_violated", "sla_met",
        F.round(F.col("sla_met") * 100.0 / F.col("total_tickets"), 2).alias("sla_pct"),
        F.round("_hours", 2).alias("avg_resolution_hours"),
    )


def open_tickets(tickets: DataFrame) -> DataFrame:
    """Open and overdue counts per category, priority, group and technician."""
    rows = tickets.where(F.col("status").isNotNull() & ~F.col("status").isin(CLOSED_STATUSES))
    return rows.groupBy("category", "priority", "group", "technician").agg(
        F.count(F.lit(1)).alias("open_count"),
        F.count_if(F.col("is_overdue")).alias("overdue_count"))


def ticket_backlog(tickets: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Per group and UTC day: tickets created and ended, and those open and overdue at the day's end.

    A closed ticket ended when it was resolved or closed, whichever came first; without such
    a time, or with one before its creation, it is left out. Tickets become a few changes
    per group and day before the running totals, so a total sees one row a day.
    """
    closed = F.col("status").isin(CLOSED_STATUSES)
    end = F.when(closed, F.least("resolved_time", "closed_time"))
    taken = tickets.where(F.col("created_time").isNotNull() & F.col("status").isNotNull()
                          & (~closed | (end >= F.col("created_time")))).select(
        "group", utc_date(F.col("created_time")).alias("created"), utc_date(end).alias("ended"),
        utc_date(F.col("due_by_time")).alias("due"))
    late = F.when(F.col("due").isNotNull(), F.greatest("created", "due"))
    was_late = late.isNotNull() & (F.col("ended").isNull() | (F.col("ended") > late))
    names = ["created_count", "ended_count", "open_count", "overdue_count"]
    change = lambda day, *counts: F.struct(day.alias("day"), *[F.lit(c).alias(n) for c, n in zip(counts, names, strict=True)])
    changes = F.array(change(F.col("created"), 1, 0, 1, 0), change(F.col("ended"), 0, 1, -1, 0),
                      change(F.when(was_late, late), 0, 0, 0, 1), change(F.when(was_late, F.col("ended")), 0, 0, 0, -1))
    # What happened before the first day counts as one day of its own.
    before = first_day - dt.timedelta(days=1)
    daily = (taken.select("group", F.explode(changes).alias("c")).where(F.col("c.day") <= F.lit(last_day))
             .groupBy("group", F.greatest("c.day", F.lit(before)).alias("day")).agg(*[F.sum(f"c.{n}").alias(n) for n in names]))
    days = taken.select(F.col("group").alias("_group")).distinct().select(
        "_group", F.explode(F.sequence(F.lit(before), F.lit(last_day))).alias("_day"))
    every = days.join(daily, F.col("_group").eqNullSafe(F.col("group")) & (F.col("_day") == F.col("day")), "left")
    total = Window.partitionBy("_group").orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint")
    return every.select(F.col("_day").alias("day"), F.col("_group").alias("group"),
                        *[count(n).alias(n) for n in names[:2]],
                        *[F.sum(count(n)).over(total).alias(n) for n in names[2:]]).where(F.col("day") >= F.lit(first_day))


def apply_ticket_batches(spark: SparkSession, path: str, batches: Iterable[DataFrame]) -> DataFrame:
    """Add ticket snapshot batches to the ticket table stored at ``path`` and return it.

    Each batch is merged by itself and appended. Snapshots are ordered by seq when the
    table is read, so a batch that is applied again changes nothing.
    """
    for snapshots in batches:
        append_batch(load_tickets(snapshots), path)
    return strip_order(read_merged(spark, path, "sdp_tickets")).select(*TICKET_COLUMNS)


# Reference SQL (DuckDB) over the landed snapshots, stating what the load and views return.
GOOD_SNAPSHOT_SQL = """CASE WHEN json_valid(request) THEN json_type(request) = 'OBJECT' AND regexp_full_match(coalesce(json_extract_string(request, '$.id'), ''), '[0-9]+') ELSE false END"""

LOAD_TICKETS_SQL = """
WITH d AS (
SELECT CAST(json_extract_string(request, '$.id') AS BIGINT) AS ticket_id,
       json_extract_string(request, '$.subject') AS subject,
       CASE json_type(request, '$.status') WHEN 'OBJECT' THEN coalesce(nullif(json_extract_string(request, '$.status.name'), ''), nullif(json_extract_string(request, '$.status.display_value'), ''), nullif(json_extract_string(request, '$.status.id'), '')) WHEN 'VARCHAR' THEN json_extract_string(request, '$.status') END AS "status",
       CASE json_type(request, '$.priority') WHEN 'OBJECT' THEN coalesce(nullif(json_extract_string(request, '$.priority.name'), ''), nullif(json_extract_string(request, '$.priority.display_value'), ''), nullif(json_extract_string(request, '$.priority.id'), '')) WHEN 'VARCHAR' THEN json_extract_string(request, '$.priority') END AS "priority",
       CASE json_type(request, '$.urgency') WHEN 'OBJECT' THEN coalesce(nullif(json_extract_string(request, '$.urgency.name'), ''), nullif(json_extract_string(request, '$.urgency.display_value'), ''), nullif(json_extract_string(request, '$.urgency.id'), '')) WHEN 'VARCHAR' THEN json_extract_string(request, '$.urgency') END AS "urgency",
       CASE json_type(request, '$.impact') WHEN 'OBJECT' THEN coalesce(nullif(json_extract_string(request, '$.impact.name'), ''), nullif(json_extract_string(request, '$.impact.display_value'), ''), nullif(json_extract_string(request, '$.impact.id'), '')) WHEN 'VARCHAR' THEN json_extract_string(request, '$.impact') END AS "impact",
       CASE json_type(request, '$.category') WHEN 'OBJECT' THEN coalesce(nullif(json_extract_string(request, '$.category.name'), ''), nullif(json_extract_string(request, '$.category.display_value'), ''), nullif(json_extract_string(request, '$.category.id'), '')) WHEN 'VARCHAR' THEN json_extract_string(request, '$.category') END AS "category",
       CASE json_type(request, '$.subcategory') WHEN 'OBJECT' THEN coalesce(nullif(json_extract_string(request, '$.subcategory.name'), ''), nullif(json_extract_string(request, '$.subcategory.display_value'), ''), nullif(json_extract_string(request, '$.subcategory.id'), '')) WHEN 'VARCHAR' THEN json_extract_string(request, '$.subcategory') END AS "subcategory",
       CASE json_type(request, '$.group') WHEN 'OBJECT' THEN coalesce(nullif(json_extract_string(request, '$.group.name'), ''), nullif(json_extract_string(request, '$.group.display_value'), ''), nullif(json_extract_string(request, '$.group.id'), '')) WHEN 'VARCHAR' THEN json_extract_string(request, '$.group') END AS "group",
       CASE json_type(request, '$.technician') WHEN 'OBJECT' THEN coalesce(nullif(json_extract_string(request, '$.technician.name'), ''), nullif(json_extract_string(request, '$.technician.display_value'), ''), nullif(json_extract_string(request, '$.technician.id'), '')) WHEN 'VARCHAR' THEN json_extract_string(request, '$.technician') END AS "technician",
       CASE json_type(request, '$.requester') WHEN 'OBJECT' THEN coalesce(nullif(json_extract_string(request, '$.requester.name'), ''), nullif(json_extract_string(request, '$.requester.display_value'), ''), nullif(json_extract_string(request, '$.requester.id'), '')) WHEN 'VARCHAR' THEN json_extract_string(request, '$.requester') END AS "requester",
       json_extract_string(request, '$.requester.email_id') AS requester_email,
       CASE json_type(request, '$.site') WHEN 'OBJECT' THEN coalesce(nullif(json_extract_string(request, '$.site.name'), ''), nullif(json_extract_string(request, '$.site.display_value'), ''), nullif(json_extract_string(request, '$.site.id'), '')) WHEN 'VARCHAR' THEN json_extract_string(request, '$.site') END AS "site",
       CASE json_type(request, '$.department') WHEN 'OBJECT' THEN coalesce(nullif(json_extract_string(request, '$.department.name'), ''), nullif(json_extract_string(request, '$.department.display_value'), ''), nullif(json_extract_string(request, '$.department.id'), '')) WHEN 'VARCHAR' THEN json_extract_string(request, '$.department') END AS "department",
       CASE json_type(request, '$.mode') WHEN 'OBJECT' THEN coalesce(nullif(json_extract_string(request, '$.mode.name'), ''), nullif(json_extract_string(request, '$.mode.display_value'), ''), nullif(json_extract_string(request, '$.mode.id'), '')) WHEN 'VARCHAR' THEN json_extract_string(request, '$.mode') END AS "mode",
       make_timestamptz(TRY_CAST(json_extract_string(request, '$.created_time.value') AS BIGINT) * 1000) AS created_time,
       make_timestamptz(TRY_CAST(json_extract_string(request, '$.due_by_time.value') AS BIGINT) * 1000) AS due_by_time,
       make_timestamptz(TRY_CAST(json_extract_string(request, '$.resolved_time.value') AS BIGINT) * 1000) AS resolved_time,
       make_timestamptz(TRY_CAST(json_extract_string(request, '$.closed_time.value') AS BIGINT) * 1000) AS closed_time,
       make_timestamptz(TRY_CAST(json_extract_string(request, '$.first_response_due_by_time.value') AS BIGINT) * 1000) AS first_response_time,
       coalesce(TRY_CAST(json_extract(request, '$.is_overdue') AS BOOLEAN), false) AS is_overdue,
       coalesce(TRY_CAST(json_extract(request, '$.is_first_response_overdue') AS BOOLEAN), false) AS is_first_response_overdue,
       coalesce(TRY_CAST(json_extract(request, '$.is_overdue') AS BOOLEAN), false) AS sla_violated,
       request AS source_raw,
       seq
FROM (SELECT * FROM ticket_snapshots WHERE json_valid(request)) WHERE json_type(request) = 'OBJECT' AND regexp_full_match(coalesce(json_extract_string(request, '$.id'), ''), '[0-9]+')
)
SELECT ticket_id, arg_max_null("subject", seq) AS "subject", arg_max_null("status", seq) AS "status", arg_max_null("priority", seq) AS "priority", arg_max_null("urgency", seq) AS "urgency", arg_max_null("impact", seq) AS "impact", arg_max_null("category", seq) AS "category", arg_max_null("subcategory", seq) AS "subcategory", arg_max_null("group", seq) AS "group", arg_max_null("technician", seq) AS "technician", arg_max_null("requester", seq) AS "requester", arg_max_null("requester_email", seq) AS "requester_email", arg_max_null("site", seq) AS "site", arg_max_null("department", seq) AS "department", arg_max_null("mode", seq) AS "mode", arg_min_null(created_time, seq) AS created_time, arg_max_null("due_by_time", seq) AS "due_by_time", arg_max_null("resolved_time", seq) AS "resolved_time", arg_max_null("closed_time", seq) AS "closed_time", arg_max_null("first_response_time", seq) AS "first_response_time", arg_max_null("is_overdue", seq) AS "is_overdue", arg_max_null("is_first_response_overdue", seq) AS "is_first_response_overdue", arg_max_null("sla_violated", seq) AS "sla_violated", arg_max_null("source_raw", seq) AS "source_raw"
FROM d GROUP BY ticket_id
"""

QUARANTINE_TICKET_MESSAGES_SQL = f"""
SELECT seq, any_value(fetched_at) AS fetched_at, any_value(request) AS request
FROM ticket_snapshots WHERE NOT coalesce({GOOD_SNAPSHOT_SQL}, false) GROUP BY seq
"""

TICKET_DAILY_VOLUME_SQL = f"""
SELECT CAST(timezone('UTC', created_time) AS DATE) AS ticket_date, status, priority, category,
       count(*) AS ticket_count
FROM ({LOAD_TICKETS_SQL}) WHERE created_time IS NOT NULL GROUP BY ALL
"""

SLA_BY_TECHNICIAN_SQL = f"""
SELECT technician, "group", count(*) AS total_tickets,
       count(*) FILTER (WHERE sla_violated) AS sla_violated,
       count(*) FILTER (WHERE NOT sla_violated) AS sla_met,
       round(100.0 * count(*) FILTER (WHERE NOT sla_violated) / count(*), 2) AS sla_pct,
       round(avg((epoch_us(resolved_time) - epoch_us(created_time)) / 3.6e9), 2)
         AS avg_resolution_hours
FROM ({LOAD_TICKETS_SQL}) WHERE technician IS NOT NULL GROUP BY technician, "group"
"""

OPEN_TICKETS_SQL = f"""
SELECT category, priority, "group", technician, count(*) AS open_count,
       count(*) FILTER (WHERE is_overdue) AS overdue_count
FROM ({LOAD_TICKETS_SQL})
WHERE status IS NOT NULL AND status NOT IN ('Closed', 'Resolved', 'Cancelled')
GROUP BY category, priority, "group", technician
"""

EXTRACT_RECENT_TICKETS_SQL = f"""
SELECT ticket_id, created_time, status, subject,
       CAST(row_number() OVER (ORDER BY created_time DESC, ticket_id DESC) AS INTEGER) AS rank
FROM ({LOAD_TICKETS_SQL})
WHERE created_time > TIMESTAMPTZ '2025-11-01 00:00:00+00'
"""

TICKET_KPIS_SQL = f"""
SELECT count(*) FILTER (WHERE lower(status) = 'open') AS open_tickets,
       count(*) FILTER (WHERE lower(status) = 'open' AND is_overdue) AS overdue_tickets,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE 100.0 * count(*) FILTER (WHERE sla_violated IS NOT TRUE) / count(*) END
         AS sla_compliance_pct,
       avg(CASE WHEN resolved_time IS NOT NULL THEN
           floor(epoch(resolved_time) / 3600) - floor(epoch(created_time) / 3600) END)
         AS avg_resolution_hours,
       count(*) FILTER (WHERE year(timezone('UTC', created_time)) = 2025
                        AND month(timezone('UTC', created_time)) = 12)
         AS tickets_this_month
FROM ({LOAD_TICKETS_SQL})
"""

# Every ticket taken, held against every day.
TICKET_BACKLOG_SQL = f"""
WITH t AS (SELECT "group" AS g, timezone('UTC', created_time) AS c, timezone('UTC', due_by_time) AS due,
                  CASE WHEN status IN ('Closed', 'Resolved', 'Cancelled') THEN timezone('UTC', least(resolved_time, closed_time)) END AS e,
                  status IN ('Closed', 'Resolved', 'Cancelled') AS closed
           FROM ({LOAD_TICKETS_SQL}) WHERE created_time IS NOT NULL AND status IS NOT NULL),
taken AS (SELECT * FROM t WHERE NOT closed OR e >= c),
days AS (SELECT CAST(unnest(range(DATE '2025-09-01', DATE '2025-12-01', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT day, g AS "group", count(*) FILTER (c >= day AND c < day + 1) AS created_count,
       count(*) FILTER (e >= day AND e < day + 1) AS ended_count,
       count(*) FILTER (c < day + 1 AND (e IS NULL OR e >= day + 1)) AS open_count,
       count(*) FILTER (c < day + 1 AND (e IS NULL OR e >= day + 1) AND due < day + 1) AS overdue_count
FROM days CROSS JOIN taken GROUP BY day, g
"""
