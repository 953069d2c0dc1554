"""The incoming feed: one row per line received, ``(file_name, line_no, line, sent_at)``.

A line can arrive twice, as an identical copy or again later; the copy with the earliest
``sent_at`` is the one that counts. A kept line that is null is corrupt and dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Lines per assembly chunk. A book is assembled from chunks of consecutive line numbers,
# so the sort and concatenation of a very large book are spread over many tasks and only
# the final join of its chunk strings happens in one place.
CHUNK_LINES = 4096


def kept_feed_lines(book_lines: DataFrame, known: str | None = None) -> DataFrame:
    """One row per ``(file_name, line_no)``: the earliest copy, with its line (maybe null).

    A ``chunk`` column, when present, is kept, so that an input already partitioned by
    ``(file_name, chunk)`` is not shuffled again. ``known`` names a boolean column that tells
    rows received earlier from new ones; the result then also has ``known_line`` and
    ``known_at``, the copy that was the earliest before the new rows came.
    """
    keys = ["file_name", "chunk", "line_no"] if "chunk" in book_lines.columns else ["file_name", "line_no"]
    copy = F.struct("line", "sent_at")
    kept = [F.min_by(copy, "sent_at").alias("k")]
    columns = [*keys, "k.line", "k.sent_at"]
    if known is not None:
        # A copy without a time to order by is never the earliest.
        kept.append(F.min_by(copy, F.when(F.col(known), F.col("sent_at"))).alias("before"))
        columns += [F.col("before.line").alias("known_line"), F.col("before.sent_at").alias("known_at")]
    return book_lines.groupBy(*keys).agg(*kept).select(*columns)


def remaining_feed_lines(book_lines: DataFrame) -> DataFrame:
    """The kept lines that are not corrupt."""
    return kept_feed_lines(book_lines).where(F.col("line").isNotNull())


def assemble_lines(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Join lines per book in ascending ``line_no`` with LF.

    A ``chunk`` column, when present, is used as given, so that an input already
    partitioned by ``(file_name, chunk)`` is not shuffled again.
    Output: ``file_name, text, n_lines, last_sent_at``.
    """
    chunk = (F.col("chunk") if "chunk" in lines.columns
             else F.floor(F.col("line_no") / F.lit(chunk_lines))).alias("chunk")
    parts = (lines.select("file_name", "line_no", "line", "sent_at", chunk)
             .groupBy("file_name", "chunk")
             .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("ls"),
                  F.count(F.lit(1)).alias("n"), F.max("sent_at").alias("last"))
             .select("file_name", "chunk", "n", "last",
                     F.array_join(F.transform("ls", lambda s: s["line"]), "\n").alias("part")))
    books = (parts.groupBy("file_name")
             .agg(F.array_sort(F.collect_list(F.struct("chunk", "part"))).alias("ps"),
                  F.sum("n").alias("n_lines"), F.max("last").alias("last_sent_at")))
    return books.select(
        "file_name",
        F.array_join(F.transform("ps", lambda s: s["part"]), "\n").alias("text"),
        F.col("n_lines").cast("bigint").alias("n_lines"),
        "last_sent_at",
    )


def feed_books(book_lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Reassemble the feed into one whole text per book.

    Rows are shuffled once, by ``(file_name, chunk)``: that partitioning serves both the
    choice of each line's earliest copy (a chunk determines its lines) and the assembly
    of the chunk, and it spreads a very large book over as many tasks as it has chunks.
    """
    chunk = F.floor(F.col("line_no") / F.lit(chunk_lines))
    spread = book_lines.withColumn("chunk", chunk).repartition("file_name", "chunk")
    first = F.min_by(F.struct("line", "sent_at"), "sent_at")
    kept = (spread.groupBy("file_name", "chunk", "line_no").agg(first.alias("k"))
            .select("file_name", "chunk", "line_no", "k.line", "k.sent_at").where(F.col("line").isNotNull()))
    return assemble_lines(kept, chunk_lines)


def feed_line_quarantine(book_lines: DataFrame) -> DataFrame:
    """Feed rows that contribute no line: re-sent copies (``repeated``) and null kept lines (``corrupt``).

    Every row of a ``(file_name, line_no)`` key but the earliest is a repeat, identical
    copies of the kept row included.
    """
    w = Window.partitionBy("file_name", "line_no").orderBy("sent_at")
    ranked = book_lines.withColumn("_rn", F.row_number().over(w))
    reason = F.when(F.col("_rn") > 1, "repeated").when(F.col("line").isNull(), "corrupt")
    return (ranked.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "sent_at", "reason"))
