"""Saved IDF weights are found again for the same tables, and only for them."""

from __future__ import annotations

from folio.plans import common, vectors
from tests.conftest import assert_same_rows, spark_rows


def _tables(spark, folder, books):
    rows = spark.createDataFrame(books, "file_name string, text string").selectExpr(
        "*", "length(text) as file_size", "timestamp'2024-01-01' as modified_at")
    rows.write.mode("overwrite").parquet(f"{folder}/book_files.parquet")
    spark.createDataFrame([("the",)], "word string").write.mode("overwrite").parquet(f"{folder}/stop_words.parquet")
    spark.createDataFrame([("new", 1, "the sea")], "file_name string, line_no bigint, line string").selectExpr(
        "*", "timestamp'2024-02-01' as sent_at").write.mode("overwrite").parquet(f"{folder}/book_lines.parquet")


def test_feed_uses_saved_weights_until_the_archive_changes(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    fits = []
    fit = common.archive_vectors
    monkeypatch.setattr(common, "archive_vectors", lambda *a: fits.append(1) or fit(*a))
    _tables(spark, folder, [("a", "the sea"), ("b", "a ship")])
    vectors.fit_idf_model(spark, folder)
    first = spark_rows(vectors.apply_idf_model_to_feed(spark, folder))
    assert_same_rows(spark_rows(vectors.apply_idf_model_to_feed(spark, folder)), first)
    assert len(fits) == 1
    _tables(spark, folder, [("a", "the sea"), ("b", "sea ship"), ("c", "no")])
    assert spark_rows(vectors.apply_idf_model_to_feed(spark, folder)) != first
    assert len(fits) == 2
