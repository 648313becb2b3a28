"""Global row numbering without funnelling rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslake.sources.scratch import stored


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, … in ``order`` across the whole DataFrame.

    The rows are range-partitioned on the order and stored with the number of
    their range. Then they are numbered inside each range and shifted by the row
    count of the ranges before it. Both steps read the stored rows, so they agree
    on the ranges, also when a task is repeated. Only one small row per range
    reaches a single task. ``order`` must be total (end it with a key) for the
    numbers to be deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()))
    within = ranged.withColumn("_n", F.row_number().over(
        Window.partitionBy("_pid").orderBy(*order)))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_pid", (F.sum("_size").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    joined = within.join(F.broadcast(offsets), "_pid", "inner")
    return joined.withColumn(name, (F.coalesce("_offset", F.lit(0)) + F.col("_n")).cast("int")) \
        .drop("_pid", "_n", "_offset")


def small_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number the rows of a result already bounded in size (for example a top-k)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered; a distributed top-k, then a bounded rank."""
    return small_rank(df.orderBy(*order).limit(k), order, name)
