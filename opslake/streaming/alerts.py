"""Notifications for Disaster problems as monitoring pulls arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.plans.monitoring import enrich_problems, normalize_problems
from opslake.sources.batches import read_batches
from opslake.sources.landing import read_landing
from opslake.streaming.ingest import CHECKPOINT, read_landing_stream

ALERTS = "alerts"
DISASTER = 5
ALERT_SCHEMA = ("problem_id bigint, host_name string, host_group string, problem_name string, "
                "started_at timestamp, first_pulled_at timestamp, arrived timestamp, notify boolean")


def open_disasters(problems: DataFrame, triggers: DataFrame) -> DataFrame:
    """Pulled rows of Disaster problems that were still open, with their host; also on a stream."""
    rows = normalize_problems(problems).where((F.col("severity_level") == DISASTER) & (F.col("status") == "PROBLEM")
                                              & F.col("problem_id").isNotNull())
    return enrich_problems(rows, triggers).select(
        "problem_id", "host_name", "host_group", "problem_name", F.col("clock").alias("started_at"),
        F.col("pulled_at").alias("first_pulled_at"))


def stream_alerts(spark: SparkSession, landing: str, warehouse: str, max_files_per_trigger: int | None = None) -> None:
    """Consume every pull not yet processed and write alerts under ``warehouse``.

    Every pull that alerts is written, with the time of its batch. One more row per
    problem, with ``notify``, is the notification to send, however often the problem is
    pulled and in whatever order. The state holds only the ids of these problems, kept for
    good, since a problem must never notify twice. Batches replayed after a failure leave
    their rows once.
    """
    base = warehouse.rstrip("/")
    pulls = read_landing_stream(spark, landing, "monitor_problems", max_files_per_trigger)
    found = open_disasters(pulls, read_landing(spark, landing, "monitor_triggers")).withColumn("arrived", F.current_timestamp())
    alerts = found.withColumn("notify", F.lit(False)).union(
        found.dropDuplicates(["problem_id"]).withColumn("notify", F.lit(True)))
    query = (alerts.writeStream.format("parquet").option("path", f"{base}/{ALERTS}")
             .option("checkpointLocation", f"{base}/{CHECKPOINT}").trigger(availableNow=True).start())
    query.awaitTermination()


def _earliest(spark: SparkSession, warehouse: str, *keys: str) -> DataFrame:
    """The earliest pull of each group of written rows, and whether one of them notified."""
    rows = read_batches(spark, f"{warehouse.rstrip('/')}/{ALERTS}")
    rows = spark.createDataFrame([], ALERT_SCHEMA) if rows is None else rows
    columns = [c for c in rows.columns if c not in ("problem_id", "arrived", "notify")]
    order = F.struct(F.col("first_pulled_at").isNull(), "first_pulled_at")
    return rows.groupBy(*keys).agg(F.min_by(F.struct(*columns), order).alias("first"), F.max("notify").alias("notify")).select(
        "problem_id", *[F.col(f"first.{c}") for c in columns], "notify")


def notifications(spark: SparkSession, warehouse: str) -> DataFrame:
    """The notifications written so far, one per problem, as the earliest pull of its batch showed it."""
    return _earliest(spark, warehouse, "problem_id", "arrived").where("notify").drop("notify")


def alert_table(spark: SparkSession, warehouse: str) -> DataFrame:
    """One row per problem that alerted, as its earliest pull showed it."""
    return _earliest(spark, warehouse, "problem_id").drop("notify")
