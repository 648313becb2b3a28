"""A copy of the estate that can be shared: people and devices under stand-ins."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from opslake.functions.cells import strip_text

#: Columns that name a person or a device.
REPLACED = ["sam_account", "upn", "email", "display_name", "full_name", "user_id", "user_upn", "requester", "requester_email",
            "technician", "assigned_to", "computer_name", "asset_tag", "serial_number"]
#: Columns that are shared as they are. All others are left out.
COPIED = ["department", "enabled", "account_enabled", "os", "sku_id", "friendly_name", "role_id", "business_unit", "status",
          "priority", "category", "group", "site", "brand", "model", "lifecycle_stage", "created_time", "resolved_time",
          "is_overdue"]


def stand_in(secret: bytes):
    """A function from a column to its stand-ins: keyed digests of the values, trimmed and in lower case.

    The digest is taken in Python, since a secret inside an SQL expression would show
    in query plans and event logs.
    """
    @F.pandas_udf(StringType())
    def digests(values: pd.Series) -> pd.Series:
        return values.map(lambda v: hmac.new(secret, v.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    def replaced(value: Column) -> Column:
        return digests(F.lower(strip_text(value.cast("string"))))
    return replaced


def anonymized_tables(tables: Mapping[str, DataFrame], secret: bytes) -> dict[str, DataFrame]:
    """Each table with stand-ins for people and devices, and without columns that aren't known to be harmless.

    Equal values have equal stand-ins in all tables, so joins find the same rows. The same
    secret gives the same stand-ins; without it they can't be derived from a guessed name.
    """
    if not secret:
        raise ValueError("an empty secret would let anyone derive the stand-ins")
    replaced = stand_in(secret)
    return {name: table.select(*(replaced(F.col(f"`{c}`")).alias(c) if c in REPLACED else F.col(f"`{c}`")
                                 for c in table.columns if c in REPLACED or c in COPIED))
            for name, table in tables.items()}


def write_shared_copy(spark: SparkSession, tables: Mapping[str, DataFrame], secret: bytes, path: str) -> DataFrame:
    """Write the anonymised tables under ``path``, a folder per table; their rows as (table_name, record)."""
    records = None
    for name, table in anonymized_tables(tables, secret).items():
        table.write.parquet(f"{path}/{name}")
        record = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        rows = spark.read.schema(table.schema).parquet(f"{path}/{name}").select(F.lit(name).alias("table_name"),
                                                                              record.alias("record"))
        records = rows if records is None else records.unionByName(rows)
    return records
