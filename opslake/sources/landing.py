"""Reading landed source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opslake.schemas import raw_schema


def landing_path(path: str, name: str) -> str:
    """Location of landing table ``name`` under the landing folder ``path``."""
    return f"{path.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan one landed table with its declared schema (no inference)."""
    return spark.read.schema(raw_schema(name)).parquet(landing_path(path, name))
