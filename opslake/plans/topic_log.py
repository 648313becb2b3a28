"""The message log of directory and role topics: decoded, merged and reported on.

Every message becomes one record: a row of its topic's table, or a rejected row with the
reason. Records are only appended, in whatever batches they come, and resolved when
read: the message number decides which values are first and last, so replays and other
splits give the same tables and the same counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opslake.functions.clock import utc_date
from opslake.functions.messages import is_json_object
from opslake.sources.batches import read_batches
from opslake.sources.scratch import stored


@dataclass(frozen=True)
class Topic:
    """Where a topic's messages go, which fields they need, and which follow the last message.

    ``latest`` is None if every column does. All other columns keep the first message's value.
    """

    table: str
    required: tuple[str, ...]
    latest: tuple[str, ...] | None


TOPICS = {
    "ad.users.raw": Topic("ad_users", ("sam_account",),
                          ("email", "display_name", "department", "title", "enabled", "last_logon")),
    "ad.computers.raw": Topic("ad_computers", ("computer_name",), ("os", "os_version", "enabled", "last_logon")),
    "ad.groups.raw": Topic("ad_groups", ("group_name",), ("group_type", "member_count")),
    "ad.ous.raw": Topic("ad_ous", ("distinguished_name",), ("ou_name", "description")),
    "dynamics.roles.raw": Topic("dynamics_roles", ("role_id", "name"), ("name", "business_unit")),
    "dynamics.userroles.raw": Topic("dynamics_user_roles", ("user_id", "role_id"), None),
}

#: Message fields that the tables hold.
FIELDS = {
    "upn": "string", "email": "string", "display_name": "string", "department": "string", "title": "string",
    "enabled": "boolean", "last_logon": "timestamp", "description": "string", "distinguished_name": "string",
    "created": "timestamp", "os": "string", "os_version": "string", "group_type": "string", "member_count": "int",
    "ou_name": "string", "name": "string", "business_unit": "string", "is_managed": "boolean",
    "full_name": "string", "assigned_on": "timestamp",
}
REJECTED = "rejected"
REASONS = ("malformed", "incomplete")
#: Fields that change with every sign-in and have no history worth keeping.
UNTRACKED = ["last_logon"]


def by_topic(pick) -> Column:
    """A value chosen by the row's topic; NULL for topics without one."""
    found = None
    for name, topic in TOPICS.items():
        is_topic = F.col("topic") == name
        found = F.when(is_topic, pick(topic)) if found is None else found.when(is_topic, pick(topic))
    return found


def _judged(messages: DataFrame, *columns: str) -> DataFrame:
    """Messages with their known fields as ``_f`` and the ``reason`` to set them aside, NULL for good ones."""
    ids = list(dict.fromkeys(f for topic in TOPICS.values() for f in topic.required if f not in FIELDS))
    schema = ", ".join([f"{name} string" for name in FIELDS] + [f"{name} string" for name in ids])
    value = F.col("value")
    fields = F.when(is_json_object(value), F.from_json(value, schema))
    # A one-element explode keeps later filters from parsing the value again.
    rows = messages.select("seq", "topic", "key", "value", *columns, F.explode(F.array(fields)).alias("_f"))
    complete = by_topic(lambda topic: F.coalesce(*[F.when(F.col(f"_f.{f}").isNull(), False) for f in topic.required],
                                                 F.lit(True)))
    return rows.withColumn("reason", F.when(F.col("_f").isNull(), REASONS[0]).when(complete.isNull(), "unknown topic")
                           .when(~complete, REASONS[1]))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Messages (seq, topic, key, value) as records; works on a stream as on a table.

    ``table`` names the record's table. It is ``rejected`` for a value that isn't exactly
    one JSON object (reason ``malformed``), lacks a required field (``incomplete``) or
    belongs to no known topic (``unknown topic``); such records keep their value.
    """
    return _judged(messages).select(
        "seq", "topic", "key", "reason", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        *[F.when(F.col("reason").isNull(), F.col(f"_f.{name}")).try_cast(kind).alias(name)
          for name, kind in FIELDS.items()],
        F.when(F.col("reason").isNotNull(), REJECTED).otherwise(by_topic(lambda topic: F.lit(topic.table))).alias("table"))


def append_messages(messages: DataFrame, path: str) -> None:
    """Add a landing of messages to the records stored at ``path``, one folder per table."""
    decode_messages(messages).write.mode("append").partitionBy("table").parquet(path)


def current_records(records: DataFrame) -> DataFrame:
    """The current row of every topic and key, in one aggregation.

    Columns that follow the last message take its value, NULLs included; the others keep
    the first message's value. Keys that stop coming stay.
    """
    values = F.struct(*FIELDS)
    merged = records.where(F.col("table") != REJECTED).groupBy("topic", "key").agg(
        F.min_by(values, "seq").alias("first"), F.max_by(values, "seq").alias("last"))

    def current(name: str) -> Column:
        follows = [t for t, topic in TOPICS.items() if topic.latest is None or name in topic.latest]
        return F.when(F.col("topic").isin(follows), F.col(f"last.{name}")).otherwise(F.col(f"first.{name}"))
    return merged.select("topic", "key", *[current(name).alias(name) for name in FIELDS])


def rejected_messages(records: DataFrame) -> DataFrame:
    """Every message that was set aside, once: topic, seq, value, reason."""
    return records.where(F.col("table") == REJECTED).select("topic", "seq", "value", "reason").dropDuplicates(["topic", "seq"])


def load_report(records: DataFrame) -> DataFrame:
    """Per topic, how many messages came, were rejected and were loaded, and the rows of its table.

    Each message number counts once, however often it was landed.
    """
    once = records.groupBy("topic", "seq").agg(F.first("reason").alias("reason"), F.first("key").alias("key"))
    count = lambda reason: F.count_if(F.col("reason") == reason)
    return once.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"), count("malformed").alias("malformed"),
        count("incomplete").alias("incomplete"), F.count_if(F.col("reason").isNull()).alias("loaded"),
        F.count_distinct(F.when(F.col("reason").isNull(), F.col("key"))).alias("keys"))


def _changes(rows: DataFrame, *group: str) -> DataFrame:
    """The rows whose value differs from the one before in their group, and each group's first."""
    before = Window.partitionBy(*group).orderBy("sent_at")
    return (rows.withColumn("_first", F.row_number().over(before) == 1).withColumn("_before", F.lag("value").over(before))
            .where(F.col("_first") | ~F.col("value").eqNullSafe(F.col("_before"))).drop("_first", "_before"))


def field_history(messages: DataFrame, rejected: str) -> DataFrame:
    """Which value each field of a record held from when to when.

    Messages (seq, topic, sent_at, key, value) are ordered by the time they were sent. Of those
    sent at once the last counts. Changes are found within a day first, so a key that is sent
    all the time is spread over tasks and brings only its changes to the second pass.
    Bad messages are written to the folder ``rejected``: seq, topic, reason.
    """
    judged = stored(_judged(messages, "sent_at").withColumn(
        "fields", F.when(F.col("reason").isNull(), F.from_json("value", "map<string, string>"))).drop("_f", "value"))
    judged.where("reason IS NOT NULL").select("seq", "topic", "reason").distinct().write.parquet(rejected)
    states = judged.where("reason IS NULL").groupBy("topic", "key", "sent_at").agg(F.max_by("fields", "seq").alias("fields"))
    names = (states.select("topic", "key", F.explode(F.map_keys("fields")).alias("field")).distinct()
             .where(~F.col("field").isin(UNTRACKED)).withColumnsRenamed({"topic": "_topic", "key": "_key"}))
    values = states.join(names, (F.col("topic") == F.col("_topic")) & F.col("key").eqNullSafe(F.col("_key"))).select(
        "topic", "key", "field", "sent_at", utc_date(F.col("sent_at")).alias("_day"),
        F.try_element_at("fields", F.col("field")).alias("value"))
    record = ("topic", "key", "field")
    changes = _changes(_changes(values, *record, "_day"), *record)
    ends = F.lead("sent_at").over(Window.partitionBy(*record).orderBy("sent_at"))
    return changes.select(*record, "value", F.col("sent_at").alias("valid_from"), ends.alias("valid_to"))


def stored_records(spark: SparkSession, path: str) -> DataFrame:
    """The records stored at ``path``; empty before the first landing."""
    found = read_batches(spark, path)
    if found is None:
        found = decode_messages(spark.createDataFrame([], "seq bigint, topic string, key string, value string"))
    return found


# Reference SQL (DuckDB) over the landed messages. A value is one JSON object if it parses as one.
_FIELD_SQL = {"timestamp": "CAST(value->>'$.{0}' AS TIMESTAMPTZ) AT TIME ZONE 'UTC'", "string": "value->>'$.{0}'",
              "int": "CAST(value->>'$.{0}' AS INTEGER)", "boolean": "CAST(value->>'$.{0}' AS BOOLEAN)"}
_MISSING_SQL = " ".join(
    f"WHEN '{name}' THEN " + " OR ".join(f"(value->>'$.{f}') IS NULL" for f in topic.required)
    for name, topic in TOPICS.items())
MESSAGES_SQL = f"""
SELECT seq, topic, key, value, CASE WHEN NOT one_object THEN 'malformed' WHEN CASE topic {_MISSING_SQL} END
       THEN 'incomplete' END AS reason
FROM (SELECT DISTINCT seq, topic, key, value,
             CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS one_object FROM topic_messages)
"""
TOPIC_LOAD_REPORT_SQL = f"""
SELECT topic, count(*) AS messages, count(*) FILTER (reason = 'malformed') AS malformed,
       count(*) FILTER (reason = 'incomplete') AS incomplete, count(*) FILTER (reason IS NULL) AS loaded,
       count(DISTINCT key) FILTER (reason IS NULL) AS keys
FROM ({MESSAGES_SQL}) GROUP BY topic
"""


def _current_sql(name: str, kind: str) -> str:
    follows = ", ".join(f"'{t}'" for t, topic in TOPICS.items() if topic.latest is None or name in topic.latest)
    last = f"f.topic IN ({follows})" if follows else "false"
    field = _FIELD_SQL[kind].format(name)
    return f"CASE WHEN {last} THEN {field.replace('value', 'l.value')} ELSE {field.replace('value', 'f.value')} END AS {name}"


LOAD_HISTORY_MERGE_SQL = f"""
WITH good AS (SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY seq) AS up,
                     row_number() OVER (PARTITION BY topic, key ORDER BY seq DESC) AS down
              FROM ({MESSAGES_SQL}) WHERE reason IS NULL)
SELECT f.topic, f.key, {', '.join(_current_sql(name, kind) for name, kind in FIELDS.items())}
FROM good f JOIN good l ON f.topic = l.topic AND f.key IS NOT DISTINCT FROM l.key AND f.up = 1 AND l.down = 1
"""
FIELD_HISTORY_SQL = f"""
WITH good AS (SELECT m.topic, m.key, t.sent_at, m.value::JSON AS value
              FROM ({MESSAGES_SQL}) m JOIN (SELECT DISTINCT seq, sent_at FROM topic_messages) t USING (seq)
              WHERE reason IS NULL QUALIFY row_number() OVER (PARTITION BY m.topic, m.key, t.sent_at ORDER BY seq DESC) = 1),
names AS (SELECT DISTINCT topic, key, unnest(json_keys(value)) AS field FROM good),
held AS (SELECT topic, key, field, sent_at, value->>field AS value FROM good JOIN names USING (topic, key)
         WHERE field <> 'last_logon'),
changes AS (SELECT * FROM held WINDOW w AS (PARTITION BY topic, key, field ORDER BY sent_at)
            QUALIFY row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w)
SELECT topic, key, field, value, sent_at AS valid_from,
       lead(sent_at) OVER (PARTITION BY topic, key, field ORDER BY sent_at) AS valid_to
FROM changes
"""
