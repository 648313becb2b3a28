"""Intermediate tables in the shared checkpoint folder, to cut a plan's lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from opslake.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Every executor reads the same files, so a lost executor repeats only its own
    tasks, and later joins know the table's size.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
