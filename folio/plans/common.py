"""Shared stages of the jobs: the corpus, its tokens and its TF-IDF vectors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import IDFModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import features, tokens
from folio.sources import archive, feed
from folio.sources.tables import read_table, stop_word_set


def books(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current books of the archive."""
    return archive.current_books(read_table(spark, data_dir, "book_files"))


def feed_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """The books reassembled from the line feed."""
    return feed.feed_books(read_table(spark, data_dir, "book_lines"))


def stop_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return stop_word_set(read_table(spark, data_dir, "stop_words"))


def words_of(docs: DataFrame) -> DataFrame:
    """``file_name, words`` for any ``(file_name, text)`` table."""
    return tokens.tokenized(docs.select("file_name", "text")).select("file_name", "words")


def filtered_of(spark: SparkSession, data_dir: str, docs: DataFrame) -> DataFrame:
    """``file_name, words, filtered`` for any ``(file_name, text)`` table."""
    return tokens.remove_stop_words(words_of(docs), stop_set(spark, data_dir))


@dataclass
class Vectors:
    """Per-book TF and TF-IDF vectors (``file_name, tf, tfidf``) with their fitted model."""

    table: DataFrame
    model: IDFModel


def vectorize(spark: SparkSession, data_dir: str, docs: DataFrame) -> Vectors:
    """Hash the stop-word-free tokens of ``docs`` and fit IDF on them."""
    return vectors_of(filtered_of(spark, data_dir, docs))


def vectors_of(filtered: DataFrame) -> Vectors:
    """Hash the tokens of ``filtered(file_name, filtered)`` and fit IDF on them."""
    tf = features.hashed_tf(filtered.select("file_name", "filtered"))
    tf = tf.select("file_name", "tf").persist()
    model = features.fit_idf(tf)
    return Vectors(model.transform(tf).select("file_name", "tf", "tfidf").persist(), model)


def archive_vectors(spark: SparkSession, data_dir: str) -> Vectors:
    return vectorize(spark, data_dir, books(spark, data_dir))


def ten_book_sample(docs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` books with the smallest ``file_name``: the sample of the ten-book runs."""
    return docs.orderBy(F.col("file_name").asc()).limit(n)
