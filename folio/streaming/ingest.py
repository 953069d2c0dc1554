"""Continuous ingestion of book-file listings into the corpus tables.

Every micro-batch is appended to the corpus logs of ``folio.plans.jobs`` with the same
rules as the batch ingestion: the latest ``modified_at`` wins whatever the arrival order,
repeated rows add nothing and a bad latest version removes the book. Progress is
checkpointed by Structured Streaming; a micro-batch replayed after a stop finds its rows
already stored and adds nothing, so a restart neither loses nor duplicates anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.plans import jobs
from folio.streaming.common import run_until_caught_up


def start_ingest(listings: DataFrame, root: str, available_now: bool = True):
    """Start the streaming ingestion of ``listings`` (a streaming DataFrame) into ``root``."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        jobs.ingest(batch.sparkSession, root, batch)

    writer = (listings.writeStream.foreachBatch(fold)
              .option("checkpointLocation", f"{root}/_checkpoint/ingest"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_stream(spark: SparkSession, listings: DataFrame, root: str) -> DataFrame:
    """Ingest everything available now and return the corpus table."""
    run_until_caught_up(start_ingest(listings, root))
    return jobs.corpus(spark, root)
