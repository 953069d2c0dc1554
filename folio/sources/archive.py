"""The archive of whole book files.

A listing row is ``(file_name, text, file_size, modified_at)``. The same file can be listed
more than once, and a revised edition repeats its ``file_name`` with a later
``modified_at``. The corpus holds, per ``file_name``, the latest version, provided its text
is readable (not null) and not empty; an older version never stands in for a bad latest one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.session import stored

BOOK_COLUMNS = ["file_name", "text", "modified_at", "file_size"]


def _row_name(book_files: DataFrame) -> list[Column] | None:
    """Columns that name a row of a table in Parquet files; None for other tables."""
    place = [F.xxhash64("_metadata.file_path").alias("file_of_row"), F.col("_metadata.row_index").alias("row_of_file")]
    try:
        return place if book_files.select(*place).columns and not book_files.isStreaming else None
    except AnalysisException:
        return None


def latest_versions(book_files: DataFrame) -> DataFrame:
    """The latest listing of every file, whatever its text.

    Few listings are ever replaced or repeated. In tables read from Parquet they are found from the
    narrow columns and taken out by the names of their rows, so that no text is shuffled as long as
    their list is small enough to broadcast. In other tables the latest listing is an aggregation.
    """
    name = _row_name(book_files)
    if name is None:
        v = F.max_by(F.struct("text", "modified_at", "file_size"), "modified_at")
        return (book_files.groupBy("file_name").agg(v.alias("v"))
                .select("file_name", "v.text", "v.modified_at", "v.file_size"))
    versions = Window.partitionBy("file_name").orderBy(F.desc("modified_at"), "file_of_row", "row_of_file")
    replaced = (book_files.select("file_name", "modified_at", *name).withColumn("version", F.row_number().over(versions))
                .where("version > 1").select("file_of_row", "row_of_file"))
    return (book_files.select(*BOOK_COLUMNS, *name)
            .join(stored(replaced, "replaced-listings"), ["file_of_row", "row_of_file"], "left_anti").select("file_name", "text", "modified_at", "file_size"))


def current_books(book_files: DataFrame) -> DataFrame:
    """One row per readable, non-empty current book: ``file_name, text, modified_at, file_size``."""
    latest = latest_versions(book_files)
    return latest.where(F.col("text").isNotNull() & (F.col("text") != "")).select(*BOOK_COLUMNS)


def file_quarantine(book_files: DataFrame) -> DataFrame:
    """Files whose latest version is unreadable (null text) or empty (zero bytes).

    The reason is found before the latest version is chosen, so that no text is shuffled.
    """
    reason = F.when(F.col("text").isNull(), "unreadable").when(F.col("text") == "", "empty")
    listed = book_files.select("file_name", reason.alias("reason"), "modified_at", "file_size")
    latest = listed.groupBy("file_name").agg(F.max_by(F.struct("reason", "modified_at", "file_size"), "modified_at").alias("v"))
    return latest.where("v.reason is not null").select("file_name", "v.reason", "v.modified_at", "v.file_size")


def merge_removals(books: DataFrame, removals: DataFrame) -> DataFrame:
    """Drop books withdrawn since their current version.

    A notice applies when it names the file exactly and is dated at or after the book's
    ``modified_at``; older notices are superseded by the later revision.
    """
    r = removals.select(F.col("file_name").alias("r_file"), F.col("removed_at"))
    cond = (books["file_name"] == r["r_file"]) & (r["removed_at"] >= books["modified_at"])
    return books.join(r, cond, "left_anti")


def upsert_books(base: DataFrame, updates: DataFrame, key: str = "file_name") -> DataFrame:
    """Rows of ``updates`` replace rows of ``base`` with the same key; other rows are kept."""
    cols = base.columns
    kept = base.join(updates.select(key), key, "left_anti")
    return kept.select(*cols).unionByName(updates.select(*cols))


def _zero_byte_files(spark: SparkSession, path_glob: str) -> list[tuple]:
    """``(file_name, text, file_size, modified_at)`` of the empty files, which Spark's file readers leave out."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(path_glob)
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for match in fs.globStatus(pattern) or []:
        for status in fs.listStatus(match.getPath()) if match.isDirectory() else [match]:
            name = status.getPath().getName()
            if status.isFile() and status.getLen() == 0 and name[0] not in "_.":
                when = dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.timezone.utc)
                uri = status.getPath().toUri()
                host = uri.getAuthority()
                found.append((f"{uri.getScheme()}:{'//' + host if host else ''}{uri.getPath()}", "", 0, when))
    return found


def load_text_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """Read every matching file whole into ``(file_name, text, file_size, modified_at)``.

    These are the columns of ``book_files``, so the result can go wherever that table can.
    ``file_name`` is the file's full URI with percent-escapes decoded. Bytes are decoded as
    UTF-8 and invalid sequences become U+FFFD; a zero-byte file has the empty text. Names that
    start with ``_`` or ``.`` are skipped as hidden files.
    """
    raw = spark.read.format("binaryFile").load(path_glob)
    path = F.col("_metadata.file_path")
    # Protect '+' before decoding: URL decoding would turn it into a space.
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    files = raw.select(decoded.alias("file_name"), F.make_valid_utf8(F.col("content").cast("string")).alias("text"),
                       F.col("length").alias("file_size"), F.col("modificationTime").alias("modified_at"))
    empty = spark.createDataFrame(_zero_byte_files(spark, path_glob),
                                  "file_name string, text string, file_size long, modified_at timestamp")
    return files.union(empty)
