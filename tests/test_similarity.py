"""TF-IDF and cosine similarity: a five-book corpus and brute-force comparisons."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from folio.operators import features, tokens

# A made-up five-book corpus.
BOOKS = [
    ("10.txt", "The cat, the CAT and a dog."),
    ("110.txt", "Cat dog\r\nfish!"),
    ("20.txt", "Don't re-enter the café 42 times"),
    ("30.txt", "the and"),
    ("40.txt", "fish bird"),
]
STOPS = ["the", "and", "a", "don't"]


@pytest.fixture(scope="module")
def vectors(spark):
    docs = spark.createDataFrame(BOOKS, "file_name string, text string")
    stops = spark.createDataFrame([(w,) for w in STOPS], "word string")
    filt = tokens.remove_stop_words(tokens.tokenized(docs), stops)
    tf = features.hashed_tf(filt.select("file_name", "filtered"))
    model = features.fit_idf(tf)
    return filt, model, model.transform(tf)


def test_filtered_tokens(vectors):
    filt, _, _ = vectors
    got = {r["file_name"]: list(r["filtered"]) for r in filt.collect()}
    assert got == {"10.txt": ["cat", "cat", "dog"], "110.txt": ["cat", "dog", "", "fish"],
                   "20.txt": ["dont", "reenter", "caf", "", "times"], "30.txt": [], "40.txt": ["fish", "bird"]}


def test_buckets_and_idf(spark, vectors):
    _, model, _ = vectors
    terms = spark.createDataFrame([(t,) for t in ["bird", "caf", "times", "", "fish", "cat", "dog", "reenter", "dont"]],
                                  "term string")
    got = {r["term"]: r["bucket"] for r in features.term_buckets(terms).collect()}
    assert got == {"bird": 134, "caf": 286, "times": 305, "": 372, "fish": 376, "cat": 451, "dog": 564,
                   "reenter": 761, "dont": 977}
    table = {r["bucket"]: (r["doc_freq"], r["idf"]) for r in features.idf_table(spark, model).collect()}
    assert len(table) == 1000
    assert table[451] == (2, pytest.approx(math.log(6 / 3)))
    assert table[134] == (1, pytest.approx(math.log(6 / 2)))
    assert table[0] == (0, pytest.approx(math.log(6)))


def test_norms(vectors):
    _, _, vec = vectors
    got = {r["file_name"]: r["norm"] for r in features.norms(vec).collect()}
    want = {"10.txt": 1.549924, "110.txt": 1.386294, "20.txt": 2.303964, "30.txt": 0.0, "40.txt": 1.299000}
    assert {k: round(v, 6) for k, v in got.items()} == want


def _random_parts(spark, n, zero_rows=2, dup_rows=3, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        k = rng.randint(1, 12)
        idx = sorted(rng.sample(range(40), k))
        rows.append((f"file:/x/{i}.txt", idx, [float(rng.randint(0, 4)) for _ in idx]))
    for i in range(zero_rows):
        rows.append((f"file:/x/zero{i}.txt", [], []))
    for i in range(dup_rows):
        rows.append((f"file:/copies/{i}.txt", rows[i][1], rows[i][2]))
    df = spark.createDataFrame(rows, "file_name string, indices array<int>, values array<double>")
    norm = F.sqrt(F.aggregate("values", F.lit(0.0), lambda a, x: a + x * x))
    return df.withColumn("norm", norm), rows


def _brute_force(rows):
    out = {}
    for a, ia, va in rows:
        for b, ib, vb in rows:
            if a == b:
                continue
            da, db = dict(zip(ia, va)), dict(zip(ib, vb))
            na, nb = math.sqrt(sum(x * x for x in va)), math.sqrt(sum(x * x for x in vb))
            dot = sum(v * db.get(i, 0.0) for i, v in da.items())
            out[(a, b)] = None if na == 0 or nb == 0 else dot / (na * nb)
    return out


def _key(c):
    return (-(round(c, 6)) if c is not None else math.inf)


def _exchanges(df, capsys) -> list[str]:
    df.explain("formatted")
    return [part for part in capsys.readouterr().out.split("\n\n") if "Exchange" in part.partition("\n")[0]]
