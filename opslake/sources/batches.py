"""Current-state tables kept as batches of changes and merged when they are read.

A writer merges each batch by itself, with the order columns of ``operators.merge``, and
appends the result. No batch reads or rewrites what is stored. A reader merges all rows of
a key; since that depends only on the rows and their order, a batch that was written
twice after a failure, or in any other split, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from opslake.operators.merge import merge_ordered
from opslake.schemas import TABLE_KEYS, UPDATE_COLUMNS


def append_batch(changes: DataFrame, path: str) -> None:
    """Add one batch of merged changes to the table stored at ``path``."""
    changes.write.mode("append").parquet(path)


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows stored at ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_merged(spark: SparkSession, path: str, table: str) -> DataFrame | None:
    """The current rows of ``table`` stored at ``path``, with their order columns."""
    rows = read_batches(spark, path)
    return None if rows is None else merge_ordered(None, rows, TABLE_KEYS[table], UPDATE_COLUMNS[table])


def append_new_events(events: DataFrame, path: str, identity: Sequence[str], source: str) -> DataFrame:
    """Append the events whose identity is not stored at ``path`` yet, and return all stored ones.

    Events lie in a folder per value of ``source``, one of the identity columns, so a load
    reads only what came from its own sources before.
    """
    stored = events.sparkSession.read.schema(events.schema)
    fresh = events
    if read_batches(events.sparkSession, path) is not None:
        known = stored.parquet(path).join(events.select(source).distinct(), source, "left_semi")
        fresh = events.join(known.select(*identity), list(identity), "left_anti").select(*events.columns)
    fresh.write.mode("append").partitionBy(source).parquet(path)
    return stored.parquet(path).select(*events.columns)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_size: int = 1000, mode: str = "append") -> None:
    """Bulk-load rows into a relational serving database through Spark's JDBC writer."""
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size)).options(**(properties or {})).mode(mode).save())
