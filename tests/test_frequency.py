"""Frequency laws and the approximate counters' error bounds."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from folio.operators import frequency, tokens
from folio.plans import common, corpus
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def words(spark, request):
    return common.words_of(common.books(spark, os.path.join(data_root(), request.param))).persist()


def test_laws(words):
    corpus_counts = {r["word"]: r["count"] for r in frequency.word_frequency(words).collect()}
    per_book = frequency.book_word_frequency(words).groupBy("word").agg(F.sum("count").alias("c"))
    assert {r["word"]: r["c"] for r in per_book.collect()} == corpus_counts
    vocab = frequency.vocabulary_size(words).first()
    assert vocab["distinct_words"] == len(corpus_counts)
    assert vocab["occurrences"] == sum(corpus_counts.values())
    grams = frequency.ngram_frequency(tokens.with_ngrams(words, 2), "bigrams", "bigram")
    assert grams.agg(F.sum("count")).first()[0] == words.select(
        F.sum(F.greatest(F.size("words") - 1, F.lit(0)))).first()[0]


def test_vocabulary_size_counts_every_kind_of_book(spark):
    # Made-up token lists: words first and last, short tokens only, a missing token, no tokens, no list.
    rows = [(["whale", "a", "whale"],), (["", "of", "sea"],), (["a", "of"],), ([None, "ship"],), ([None],), ([],), (None,)]
    books = spark.createDataFrame(rows, "words array<string>")
    assert tuple(frequency.vocabulary_size(books).first()) == (3, 4, 3, 7)
    assert tuple(frequency.vocabulary_size(books, min_length=0).first()) == (6, 9, 4, 7)
    assert tuple(frequency.vocabulary_size(books.limit(0)).first()) == (0, 0, None, 0)


def test_vocabulary_size_tokenizes_each_book_once(spark):
    texts = spark.read.parquet(os.path.join(data_root(), "odd", "book_files.parquet")).select("file_name", "text")
    plan = frequency.vocabulary_size(common.words_of(texts))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert sum("split(" in line for line in plan.splitlines()) == 1


def test_approx_vocabulary_within_five_percent(words):
    exact = frequency.vocabulary_size(words).first()["distinct_words"]
    est = frequency.approx_vocabulary_size(words).first()["distinct_words"]
    assert abs(est - exact) <= 0.05 * exact


def test_approx_top_words_bounds(words):
    exact = {r["word"]: r["count"] for r in frequency.word_frequency(words).collect()}
    total = sum(exact.values())
    ranked = sorted(exact.values(), reverse=True)
    c20 = ranked[19] if len(ranked) >= 20 else ranked[-1]
    for parts in (1, 7):
        got = {r["word"]: r["estimated_count"]
               for r in frequency.approx_top_words(words.repartition(parts), 20).collect()}
        assert len(got) == min(20, len(exact))
        for w, est in got.items():
            assert abs(est - exact[w]) <= 0.001 * total
            assert exact[w] >= c20 - 0.002 * total
        for w, c in exact.items():
            if c > c20 + 0.002 * total:
                assert w in got


def test_top_words_per_book_ties(spark):
    # Made-up per-book counts with ties.
    rows = [("b", "zeta", 2), ("b", "alpha", 2), ("b", "mid", 5), ("c", "one", 1)]
    df = spark.createDataFrame(rows, "file_name string, word string, count bigint")
    got = [tuple(r) for r in frequency.top_words_per_book(df, 2).orderBy("file_name", "rank").collect()]
    assert got == [("b", 1, "mid", 5), ("b", 2, "alpha", 2), ("c", 1, "one", 1)]


def test_words_of_a_book_are_counted_in_its_row(spark, capsys):
    rows = [("a", ["the", "cat", "the", "", "is", "dog", "cat", "the"]), ("b", ["to", ""]), ("c", []), ("d", ["one"]), ("e", None)]
    books = spark.createDataFrame(rows, "file_name string, words array<string>")
    counts = frequency.book_word_frequency(books)
    assert sorted(map(tuple, counts.collect())) == [("a", "cat", 2), ("a", "dog", 1), ("a", "the", 3), ("d", "one", 1)]
    assert sorted(map(tuple, frequency.book_word_frequency(books, most=1).collect())) == [("a", "the", 3), ("d", "one", 1)]
    counts.explain()
    plan = capsys.readouterr().out
    assert "Aggregate" not in plan and "Exchange" not in plan


def test_registered_jobs_compose(spark):
    d = os.path.join(data_root(), "sf0.001")
    top = corpus.top_corpus_words(spark, d).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    counts = [r["count"] for r in top]
    assert counts == sorted(counts, reverse=True)


def test_heavy_words_hold_few_words_of_a_large_vocabulary():
    rng = np.random.default_rng(5)
    held = []

    def batches():
        for i in range(60):
            rare = [f"w{i}x{j}" for j in range(4000)]
            yield pd.DataFrame({"word": rng.permutation(rare + ["often"] * 500 + ["seldom"] * 150)})
            held.append(tracemalloc.get_traced_memory()[0])

    tracemalloc.start()
    found = pd.concat(frequency.heavy_words(batches(), 2, 0.01)).set_index("word")["local_count"]
    tracemalloc.stop()
    total = 60 * 4650
    assert max(held[30:]) < 1.5 * max(held[:10])
    assert 30000 - 0.01 * total <= found["often"] <= 30000 and 9000 - 0.01 * total <= found["seldom"] <= 9000


def test_heavy_words_of_equal_counts_keep_k_words():
    words = (pd.DataFrame({"word": [f"w{i}x{j}" for j in range(500)]}) for i in range(5))
    found = pd.concat(frequency.heavy_words(words, 20, 0.5))
    assert len(found) >= 20 and (found["local_count"] == 1).all()
