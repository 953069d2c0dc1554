"""Metadata and author-influence-graph jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import graph, metadata
from folio.plans import common
from folio.sources.tables import read_table

WINDOW = 5


def _meta(spark: SparkSession, data_dir: str) -> DataFrame:
    return metadata.current_metadata(read_table(spark, data_dir, "book_files"))


def _author_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return metadata.author_years(_meta(spark, data_dir))


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metadata.author_year_counts(_author_years(spark, data_dir)).persist()


def extract_book_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, author`` of every book, ``"Unknown"`` without an author label."""
    return _meta(spark, data_dir).select("file_name", "author")


def extract_book_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, year`` of every book, 0 without a year."""
    return _meta(spark, data_dir).select("file_name", "year")


def book_author_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, author, year`` of the books with a known author and year."""
    return _author_years(spark, data_dir)


def metadata_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books left out of the graph, with the reason."""
    return metadata.metadata_rejects(_meta(spark, data_dir))


def author_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``author, year, books``."""
    return metadata.author_year_counts(_author_years(spark, data_dir))


def feed_author_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author and year of the feed books with both known."""
    return metadata.author_years(metadata.book_metadata(common.feed_books(spark, data_dir)))


def influence_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """``author1, author2``: one row per linked pair of books."""
    return graph.edges(_counts(spark, data_dir), WINDOW)


def influence_edge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: ``edges``."""
    return graph.edge_count(_counts(spark, data_dir), WINDOW)


def weighted_influence_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """``author1, author2, weight``."""
    return graph.weighted_edges(_counts(spark, data_dir), WINDOW)


def author_out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """``author, degree`` by outgoing edges."""
    return graph.out_degree(_counts(spark, data_dir), WINDOW)


def author_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """``author, degree`` by incoming edges."""
    return graph.in_degree(_counts(spark, data_dir), WINDOW)


def top_influencers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five authors with the highest out-degree."""
    return graph.top_degrees(author_out_degree(spark, data_dir), 5)


def top_influenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five authors with the highest in-degree."""
    return graph.top_degrees(author_in_degree(spark, data_dir), 5)


def author_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """``author, books, out_degree, in_degree`` for every author."""
    return graph.author_degrees(_counts(spark, data_dir), WINDOW)


def influence_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges, author pairs and density for windows 0 to 10."""
    return graph.window_sweep(_counts(spark, data_dir), 10)


def influence_edges_by_year_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """``year_gap, edges``: what each further year of the window adds, for gaps 0 to 10."""
    return graph.edges_by_gap(_counts(spark, data_dir), 10)


def author_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every author over the weighted network."""
    return graph.pagerank(_counts(spark, data_dir), WINDOW)


def influence_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected component of every author, ignoring edge direction."""
    return graph.components(_counts(spark, data_dir), WINDOW)


def corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of totals: ``books, vectors, ordered_pairs, authors, edges``.

    Every book receives a vector (an empty one without terms), so ``vectors`` equals
    ``books``, and ``ordered_pairs`` is N x (N - 1), computed without pairing books.
    """
    n = _meta(spark, data_dir).agg(F.count(F.lit(1)).alias("n"))
    counts = _counts(spark, data_dir)
    authors = counts.select("author").distinct().agg(F.count(F.lit(1))).scalar()
    edge_total = graph.edge_count(counts, WINDOW).select("edges").scalar()
    return n.select(
        F.col("n").cast("bigint").alias("books"),
        F.col("n").cast("bigint").alias("vectors"),
        (F.col("n") * (F.col("n") - 1)).cast("bigint").alias("ordered_pairs"),
        authors.cast("bigint").alias("authors"),
        edge_total.cast("bigint").alias("edges"))
