"""Slicing a fact table by a dimension's attributes without multiplying fact rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def slice_by_dimension(fact: DataFrame, fact_key: Column, dim: DataFrame, dim_key: str,
                       by: Sequence[str], tie: Sequence[str], count_name: str = "fact_count",
                       where: Column | str | None = None) -> DataFrame:
    """Count fact rows per dimension attributes ``by`` along ``fact_key = dim_key``, ignoring case.

    Of dimension rows sharing a key, the lowest in ``tie`` order counts, so every fact row
    matches at most once; unmatched fact rows fall in the NULL group. With ``where``, a
    condition on the dimension's columns, only facts whose match meets it are counted.
    Facts are counted per key before the join, so a key that holds many of them is one row.
    """
    key = F.lower(F.col(dim_key))
    matches = dim.where(key.isNotNull()).groupBy(key.alias("_dim_key")).agg(
        F.min_by(F.struct("*"), F.struct(*tie)).alias("_match"))
    if where is not None:
        condition = F.expr(where) if isinstance(where, str) else where
        matches = matches.select("_dim_key", "_match.*").where(condition)
        matches = matches.select("_dim_key", F.struct(*by).alias("_match"))
    counts = fact.groupBy(F.lower(fact_key).alias("_key")).agg(F.count(F.lit(1)).alias("_facts"))
    joined = counts.join(matches, F.col("_key") == F.col("_dim_key"), "left" if where is None else "inner")
    return joined.groupBy(*[F.col(f"_match.{c}").alias(c) for c in by]).agg(
        F.sum("_facts").alias(count_name))
