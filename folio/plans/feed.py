"""Feed reassembly jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.plans import common
from folio.sources import feed
from folio.sources.tables import read_table


def feed_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, text, n_lines, last_sent_at`` for every book of the feed."""
    return common.feed_books(spark, data_dir)


def feed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows that contribute no line, with ``repeated`` or ``corrupt``."""
    return feed.feed_line_quarantine(read_table(spark, data_dir, "book_lines"))
