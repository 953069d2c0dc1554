"""TF-IDF and similarity jobs."""

from __future__ import annotations

from pyspark.ml.feature import IDFModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.text import base_name
from folio.operators import features, metadata, similarity, similarity_join
from folio.operators.ranking import rounded_desc, top_k
from folio.plans import common, models
from folio.session import stored
from folio.sources.tables import read_table


def term_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term, bucket`` for every distinct stop-word-free token."""
    filt = common.filtered_of(spark, data_dir, common.books(spark, data_dir))
    terms = filt.select(F.explode_outer("filtered").alias("term")).where(F.col("term").isNotNull()).distinct()
    return features.term_buckets(terms)


def hashed_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, bucket, tf`` for every book and used bucket."""
    filt = common.filtered_of(spark, data_dir, common.books(spark, data_dir))
    return features.tf_rows(features.hashed_tf(filt.select("file_name", "filtered")))


def _fitted_on(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """The tables that the archive's IDF weights depend on."""
    return [read_table(spark, data_dir, "book_files"), read_table(spark, data_dir, "stop_words")]


def _fit_and_save(spark: SparkSession, data_dir: str) -> IDFModel:
    model = common.archive_vectors(spark, data_dir).model
    models.save(_fitted_on(spark, data_dir), model)
    return model


def fit_idf_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """``bucket, doc_freq, idf`` of the model fitted on all current books, which is saved for later jobs."""
    return features.idf_table(spark, _fit_and_save(spark, data_dir))


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, bucket, tf, weight`` of every book's sparse TF-IDF vector."""
    return features.tfidf_rows(common.archive_vectors(spark, data_dir).table)


def tfidf_dense_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, values``: dense 1,000-wide TF-IDF arrays."""
    return features.dense_arrays(common.archive_vectors(spark, data_dir).table)


def document_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, norm`` of every book's TF-IDF vector."""
    return features.norms(common.archive_vectors(spark, data_dir).table)


def _feed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed vectors weighted by the saved weights of the archive, which are fitted only if there are none for its present books."""
    model = models.saved(_fitted_on(spark, data_dir)) or _fit_and_save(spark, data_dir)
    filt = common.filtered_of(spark, data_dir, common.feed_books(spark, data_dir))
    tf = features.hashed_tf(filt.select("file_name", "filtered"))
    return model.transform(tf).select("file_name", "tf", "tfidf")


def apply_idf_model_to_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed books weighted with the archive's saved IDF weights; the vectors are written as a table."""
    return stored(features.tfidf_rows(_feed_vectors(spark, data_dir)), "feed-vectors")


def _ten_book_vectors(spark: SparkSession, data_dir: str) -> common.Vectors:
    sample = common.ten_book_sample(common.books(spark, data_dir))
    return common.vectorize(spark, data_dir, sample)


def ten_book_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of the ten-book sample, with weights fitted on the sample alone."""
    return features.tfidf_rows(_ten_book_vectors(spark, data_dir).table)


def _parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.sparse_parts(common.archive_vectors(spark, data_dir).table).persist()


def all_pairs_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine of every ordered pair of different books."""
    return similarity.all_pairs(_parts(spark, data_dir))


def similar_pairs_above_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered pairs with cosine (rounded to six decimals) of at least 0.8."""
    return similarity_join.pairs_above(_parts(spark, data_dir), 0.8)


def top_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most similar ordered pairs."""
    return similarity_join.top_pairs(_parts(spark, data_dir), 10)


def topical_influence_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author pairs linked by books alike in content (cosine of at least 0.8), the second released 0 to 5 years after the first."""
    dated = metadata.author_years(metadata.current_metadata(read_table(spark, data_dir, "book_files")))
    return similarity_join.topical_edges(_parts(spark, data_dir), dated)


def similar_to_book(spark: SparkSession, data_dir: str, target: str = "10.txt") -> DataFrame:
    """The five best pairs whose first book's path contains ``target``."""
    parts = _parts(spark, data_dir)
    return similarity.similar_to(parts, parts.where(F.col("file_name").contains(target)), 5)


def similar_to_book_exact(spark: SparkSession, data_dir: str, target: str = "10.txt") -> DataFrame:
    """The five best pairs whose first book's base name is exactly ``target``."""
    parts = _parts(spark, data_dir)
    return similarity.similar_to(parts, parts.where(base_name("file_name") == F.lit(target)), 5)


def ten_book_similarity(spark: SparkSession, data_dir: str, target: str = "10.txt") -> DataFrame:
    """Top five pairs for ``target`` among the ten-book sample, with sample-fitted weights."""
    parts = features.sparse_parts(_ten_book_vectors(spark, data_dir).table)
    pairs = similarity.all_pairs(parts).where(F.col("file_a").contains(target))
    order = [rounded_desc("cosine"), F.col("file_a").asc(), F.col("file_b").asc()]
    return top_k(pairs, order, 5).select("rank", "file_a", "file_b", "cosine")


def feed_similar_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every feed book, the five most similar archive books."""
    arch = _parts(spark, data_dir)
    fed = features.sparse_parts(_feed_vectors(spark, data_dir)).persist()
    cand = similarity.neighbours(fed, arch, 5, exclude_same=False)
    ranked = similarity.rank_neighbours(cand, 5)
    return ranked.select(F.col("file_a").alias("feed_file"), "rank",
                         F.col("file_b").alias("archive_file"), "cosine")


def answer_similarity_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every find-similar request of ``similarity_requests`` in one pass, and write the answers as a table."""
    requests = read_table(spark, data_dir, "similarity_requests")
    answers = similarity.answer_requests(_parts(spark, data_dir), requests).persist()
    stored(answers, "similarity-answers")
    return answers


def approx_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearly all ordered pairs with cosine of at least 0.8, found by locality-sensitive hashing."""
    return similarity.lsh_pairs_above(_parts(spark, data_dir), 0.8)
