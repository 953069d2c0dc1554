"""Jobs on the vocabulary of books and authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.functions.text import clean_text, extract_author, extract_year, tokenize
from folio.operators import metadata, vocabulary
from folio.plans import common


def book_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 words that best characterise each book, by TF-IDF over whole words."""
    return vocabulary.book_keywords(common.filtered_of(spark, data_dir, common.books(spark, data_dir)))


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring words that stand together significantly more often than chance."""
    return vocabulary.collocations(common.words_of(common.books(spark, data_dir)), common.stop_set(spark, data_dir))


def vocabulary_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author pairs linked by words that the first introduced and the second took up."""
    books = common.books(spark, data_dir).select("file_name", extract_author("text").alias("author"),
                                                 extract_year("text").alias("year"), tokenize(clean_text("text")).alias("words"))
    dated = metadata.with_author_and_year(books)
    return vocabulary.vocabulary_influence(dated)
