"""Author and year metadata read from the raw (uncleaned) book text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.text import UNKNOWN_AUTHOR, extract_author, extract_year


def book_metadata(books: DataFrame, text_col: str = "text") -> DataFrame:
    """``file_name, author, year`` for every book, with the sentinels ``"Unknown"`` and ``0``."""
    return books.select("file_name", extract_author(text_col).alias("author"),
                        extract_year(text_col).alias("year"))


def current_metadata(book_files: DataFrame) -> DataFrame:
    """``book_metadata`` of the current books, taken from file listings.

    Author and year are read before the latest version of a file is chosen, so that no text is shuffled.
    """
    listed = book_files.select("file_name", "modified_at", extract_author("text").alias("author"),
                               extract_year("text").alias("year"), (F.col("text") != "").alias("readable"))
    latest = listed.groupBy("file_name").agg(F.max_by(F.struct("author", "year", "readable"), "modified_at").alias("v"))
    return latest.where("v.readable").select("file_name", "v.author", "v.year")


def _known(meta: DataFrame):
    return (F.col("author") != F.lit(UNKNOWN_AUTHOR)) & (F.col("year") > 0)


def with_author_and_year(meta: DataFrame) -> DataFrame:
    """The rows with a known author and a year, all columns kept."""
    return meta.where(_known(meta))


def author_years(meta: DataFrame) -> DataFrame:
    """Books with a known author and a year: ``file_name, author, year``.

    The comparison with ``"Unknown"`` is exact, so ``"unknown"`` and the empty author stay.
    """
    return with_author_and_year(meta).select("file_name", "author", "year")


def metadata_rejects(meta: DataFrame) -> DataFrame:
    """Books left out of the graph, with ``no_author``, ``no_year`` or ``no_author_no_year``."""
    no_author = F.col("author") == F.lit(UNKNOWN_AUTHOR)
    no_year = F.col("year") <= 0
    reason = (F.when(no_author & no_year, "no_author_no_year")
              .when(no_author, "no_author").otherwise("no_year"))
    return (meta.where(~_known(meta))
            .select("file_name", reason.alias("reason"), "author", "year"))


def author_year_counts(books: DataFrame) -> DataFrame:
    """``author, year, books``: the compact pre-aggregated input of the influence graph."""
    return books.groupBy("author", "year").agg(F.count(F.lit(1)).alias("books"))
