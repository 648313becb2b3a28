"""The ticket stream: landed snapshots to the current ticket table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opslake.plans import tickets
from opslake.schemas import raw_schema
from opslake.streaming.ingest import Route, drain, drained_table

TICKETS = Route("sdp_tickets", "ticket_snapshots", lambda rows, _: tickets.load_tickets(rows),
                tickets.rejected_snapshots)


def stream_tickets(spark: SparkSession, landing: str, warehouse: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume every landed ticket snapshot not yet processed and return the current tickets.

    Runs until caught up and stops; run again with the same ``warehouse`` it resumes
    after the last finished batch. Snapshots that cannot be decoded are set aside
    (see ``rejected_records``) and never stop the stream.
    """
    drain(spark, landing, [TICKETS], warehouse, max_files_per_trigger)
    current = drained_table(spark, warehouse, TICKETS.target)
    if current is None:
        current = tickets.tickets_table(spark.createDataFrame([], raw_schema("ticket_snapshots")))
    return current.select(*tickets.TICKET_COLUMNS)
