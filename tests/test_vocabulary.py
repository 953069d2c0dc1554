"""Keywords, collocations and borrowed vocabulary on small tables."""

from __future__ import annotations

import os
from math import log

import pytest

from folio.operators import vocabulary
from folio.plans import common
from tests.conftest import assert_same_rows, data_root, spark_rows

BOOK = "file_name string, filtered array<string>"
PAGE = "file_name string, words array<string>"
DATED = "author string, year int, words array<string>"
STOPS = "word string"


def test_keywords_of_small_books(spark):
    docs = spark.createDataFrame([("a", ["sea", "sea", "", "whale", "of"]), ("b", ["sea", "tea"]), ("c", []), ("d", None)], BOOK)
    rows = spark_rows(vocabulary.book_keywords(docs, k=2))
    assert_same_rows(rows, [("a", 1, "sea", 2, 2, 2 * log(5 / 3)), ("a", 2, "whale", 1, 1, log(5 / 2)),
                            ("b", 1, "tea", 1, 1, log(5 / 2)), ("b", 2, "sea", 1, 2, log(5 / 3))])


@pytest.mark.parametrize("share", [0.0, 0.2, 1.0])
def test_keywords_do_not_depend_on_what_is_broadcast(spark, share):
    folder = os.path.join(data_root(), "sf0.01")
    docs = common.filtered_of(spark, folder, common.books(spark, folder))
    assert_same_rows(spark_rows(vocabulary.book_keywords(docs, common_share=share)), spark_rows(vocabulary.book_keywords(docs)))


def test_collocations_skip_empty_tokens_and_stop_words(spark):
    filler = [w for i in range(40) for w in (f"x{chr(97 + i % 26)}x", f"y{chr(97 + i % 25)}y")]
    docs = spark.createDataFrame([("a", ["white", "", "whale", "the"] * 8 + filler), ("b", ["white"]), ("c", []), ("d", None)], PAGE)
    found = {(r["word1"], r["word2"]): r["count"] for r in vocabulary.collocations(docs, spark.createDataFrame([("the",)], STOPS)).collect()}
    assert found == {("white", "whale"): 8}


def test_vocabulary_influence_needs_one_introducer(spark):
    docs = spark.createDataFrame([
        ("Ann", 1850, ["steam", "shared", "own"]), ("Bob", 1850, ["shared"]), ("Bob", 1990, ["steam", "steam", "wire"]),
        ("", 1991, ["wire", "steam", "shared", "ox"]), ("Ann", 1992, ["wire", "ox"]), ("Cid", 1800, None)], DATED)
    assert sorted(spark_rows(vocabulary.vocabulary_influence(docs))) == [("Ann", "", 1), ("Ann", "Bob", 1), ("Bob", "", 1), ("Bob", "Ann", 1)]


def test_empty_tables(spark):
    stops = spark.createDataFrame([], STOPS)
    assert vocabulary.book_keywords(spark.createDataFrame([], BOOK)).collect() == []
    assert vocabulary.collocations(spark.createDataFrame([], PAGE), stops).collect() == []
    assert vocabulary.vocabulary_influence(spark.createDataFrame([], DATED)).collect() == []
