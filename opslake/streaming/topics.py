"""The topic stream: the message log to table records, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opslake.plans.topic_log import decode_messages, stored_records
from opslake.streaming.ingest import CHECKPOINT, read_landing_stream

RECORDS = "records"


def stream_topics(spark: SparkSession, landing: str, warehouse: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume every message not yet processed and return all records so far.

    One stream writes the records of all topics, and the rejected ones, into one folder
    per table. The file sink logs finished batches, so a batch that is replayed after a
    failure leaves its records once. Its log and the checkpoint both lie under
    ``warehouse`` and must stay together.
    """
    base = warehouse.rstrip("/")
    records = decode_messages(read_landing_stream(spark, landing, "topic_messages", max_files_per_trigger))
    query = (records.writeStream.format("parquet").partitionBy("table").option("path", f"{base}/{RECORDS}")
             .option("checkpointLocation", f"{base}/{CHECKPOINT}").trigger(availableNow=True).start())
    query.awaitTermination()
    return stored_records(spark, f"{base}/{RECORDS}")
