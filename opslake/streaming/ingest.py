"""Structured Streaming ingestion: landed files to current-state tables.

One query reads any number of landings from their earliest file, under one checkpoint.
Each micro-batch fans out to its tables: a route takes the batch's rows of its landing,
merges them and appends them to its table, which is merged when read. Offsets are
committed after the writes, so delivery is at least once, and a replayed batch changes
nothing.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.operators.merge import strip_order
from opslake.schemas import raw_schema
from opslake.sources.batches import append_batch, read_batches, read_merged

REJECTED = "_rejected"
CHECKPOINT = "_checkpoint"


@dataclass(frozen=True)
class Route:
    """One landed source routed to one table.

    ``load`` merges the rows of a batch, given a number that grows from batch to batch.
    ``rejected`` returns the rows that can't be loaded, with a ``reject_reason``.
    """

    target: str
    landing: str
    load: Callable[[DataFrame, int], DataFrame]
    rejected: Callable[[DataFrame], DataFrame]


def read_landing_stream(spark: SparkSession, path: str, name: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a landed table from its earliest file; works for a file or a folder of files."""
    base = path.rstrip("/")
    # A glob keeps the landing folder as the base path, so a landing that is a
    # single Parquet file streams as well as a folder of part files does.
    pattern = f"{base}/{name}.parque[t]"
    reader = spark.readStream.schema(raw_schema(name)).option("basePath", base)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(pattern)


def read_landing_streams(spark: SparkSession, path: str, names: Sequence[str],
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Several landings as one stream: ``landing`` names a row's source, whose column holds the row."""
    streams = [read_landing_stream(spark, path, name, max_files_per_trigger).select(
        F.lit(name).alias("landing"), F.struct("*").alias(name)) for name in names]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)


def route_batch(batch: DataFrame, routes: Sequence[Route], warehouse: str) -> None:
    """Append one micro-batch to the table of every route, and what it can't load to ``_rejected``.

    Batches are numbered by the clock, so that later ones win even after a new
    checkpoint was started on old tables. A batch of few files is spread over all cores,
    since decoding its rows takes far longer than reading them.
    """
    number = time.time_ns() // 1000
    cores = batch.sparkSession.sparkContext.defaultParallelism
    if batch.rdd.getNumPartitions() < cores:
        batch = batch.repartition(cores)
    rejected = []
    for route in routes:
        rows = batch.where(F.col("landing") == route.landing).select(f"{route.landing}.*")
        append_batch(route.load(rows, number), f"{warehouse}/{route.target}")
        bad = route.rejected(rows)
        values = [F.col(c) for c in bad.columns if c != "reject_reason"]
        rejected.append(bad.select(F.lit(route.target).alias("target"), "reject_reason",
                                   F.to_json(F.struct(*values), {"ignoreNullFields": "false"}).alias("record")))
    append_batch(reduce(DataFrame.unionByName, rejected), f"{warehouse}/{REJECTED}")


def drain(spark: SparkSession, landing: str, routes: Sequence[Route], warehouse: str,
          max_files_per_trigger: int | None = None) -> None:
    """Stream the landings of all routes into their tables until caught up.

    The tables, the rejected rows and the checkpoint lie under ``warehouse``. A run that
    was stopped goes on after its last finished batch, and a run with nothing new
    writes nothing.
    """
    base = warehouse.rstrip("/")
    names = list(dict.fromkeys(route.landing for route in routes))
    source = read_landing_streams(spark, landing, names, max_files_per_trigger)
    query = (source.writeStream.foreachBatch(lambda batch, _: route_batch(batch, routes, base))
             .option("checkpointLocation", f"{base}/{CHECKPOINT}").trigger(availableNow=True).start())
    query.awaitTermination()


def drained_table(spark: SparkSession, warehouse: str, target: str) -> DataFrame | None:
    """A drained table as users see it; None before its first batch."""
    rows = read_merged(spark, f"{warehouse.rstrip('/')}/{target}", target)
    return None if rows is None else strip_order(rows)


def rejected_records(spark: SparkSession, warehouse: str) -> DataFrame:
    """Each row that could not be loaded, once: target, reject_reason, record."""
    rows = read_batches(spark, f"{warehouse.rstrip('/')}/{REJECTED}")
    if rows is None:
        return spark.createDataFrame([], "target string, reject_reason string, record string")
    return rows.distinct()


def table_counts(spark: SparkSession, warehouse: str, routes: Sequence[Route]) -> DataFrame:
    """Per route: its table's rows and the records it rejected, counted in one job."""
    parts = []
    for route in routes:
        rows = drained_table(spark, warehouse, route.target)
        parts.append(spark.createDataFrame([(route.target, 0)], "target string, row_count bigint") if rows is None
                     else rows.select(F.lit(route.target).alias("target")).groupBy("target").agg(
                         F.count(F.lit(1)).alias("row_count")))
    bad = rejected_records(spark, warehouse).groupBy("target").agg(F.count(F.lit(1)).alias("rejected"))
    targets = spark.createDataFrame([(route.target,) for route in routes], "target string")
    return targets.join(reduce(DataFrame.unionByName, parts), "target", "left").join(bad, "target", "left").select(
        "target", F.coalesce("row_count", F.lit(0)).alias("row_count"), F.coalesce("rejected", F.lit(0)).alias("rejected"))
