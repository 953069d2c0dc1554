"""Cleaning, tokenizing, n-grams and header parsing on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from folio.functions.text import base_name, clean_text, extract_author, extract_year, ngrams, tokenize

TOKEN_CASES = [
    ("a  b", ["a", "", "b"], ["a ", " b"]),
    (" a b ", ["", "a", "b"], [" a", "a b"]),
    ("a\r\nb", ["a", "", "b"], ["a ", " b"]),
    ("a\x0bb", ["a", "b"], ["a b"]),
    ("one", ["one"], []),
    ("", [""], []),
    ("   ", [], []),
    ("\t\n", [], []),
    (None, [], []),
]


def test_tokenize_edge_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(TOKEN_CASES)], "i int, t string")
    rows = df.select("i", tokenize("t").alias("w"), ngrams(tokenize("t"), 2).alias("g")).orderBy("i").collect()
    for r, (_, words, grams) in zip(rows, TOKEN_CASES):
        assert list(r["w"]) == words
        assert list(r["g"]) == grams


def test_tokenize_matches_mllib_tokenizer(spark):
    from pyspark.ml.feature import Tokenizer
    texts = ["a  b", " a b ", "a\r\nb", "x", "", "a b\n\n", "\n\na", "tab\tsep  x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    ours = df.select("t", tokenize("t").alias("w"))
    theirs = Tokenizer(inputCol="t", outputCol="m").transform(df)
    got = {r["t"]: list(r["w"]) for r in ours.collect()}
    want = {r["t"]: list(r["m"]) for r in theirs.collect()}
    assert got == want


def test_clean_text_of_every_character(spark):
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    letters = "abcdefghijklmnopqrstuvwxyz"
    cleaned = spark.createDataFrame([(every,)], "t string").select(clean_text("t")).first()[0]
    assert cleaned == "\t\n\x0b\x0c\r " + letters + letters


def test_clean_text(spark):
    cases = [("The cat, the CAT and a dog.", "the cat the cat and a dog"),
             ("Don't re-enter the café 42 times", "dont reenter the caf  times"),
             ("﻿hi� x", "hix"),
             ("A\x0bB\x0cC\rD", "a\x0bb\x0cc\rd")]
    df = spark.createDataFrame(cases, "t string, want string")
    for r in df.select(clean_text("t").alias("c"), "want").collect():
        assert r["c"] == r["want"]
        assert r["c"] == r["c"].lower()


def test_trigrams_and_unigrams(spark):
    df = spark.createDataFrame([(["a", "", "b", "c"],), ([],), (["x", "y"],)], "w array<string>")
    rows = df.select(ngrams("w", 3).alias("t"), ngrams("w", 1).alias("u")).collect()
    assert [list(r["t"]) for r in rows] == [["a  b", " b c"], [], []]
    assert [list(r["u"]) for r in rows] == [["a", "", "b", "c"], [], ["x", "y"]]
    with pytest.raises(ValueError):
        ngrams("w", 0)


# Made-up book headers for the tests.
HEADER_CASES = [
    ("Author: Ann\r\nRelease Date: 1900", "Ann", 1900),
    ("AUTHOR:   Ann \t\n1903", "Ann", 1903),
    ("author:\nBo\n1905", "Bo", 1905),
    ("Co-author: Cy\nEBook #219051, 2001", "Cy", 1905),
    ("Author: Di\n1911", "Di", 1911),
    ("no header 1900", "Unknown", 1900),
    ("Author: Ed\n1799", "Ed", 0),
    ("Author: Unknown\n1900", "Unknown", 1900),
    ("1950 Author:", "", 1950),
    ("Translator: Tom\nAuthor: \x01Zed Q. \x02 rest", "Zed Q.", 0),
    ("Author: Mia\u0085next 2099 1800", "Mia", 2099),
    ("digits ١٩٠٠ then 20 1 2", "Unknown", 0),
]


def test_author_and_year(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in HEADER_CASES], "t string")
    rows = df.select(extract_author("t").alias("a"), extract_year("t").alias("y")).collect()
    for r, (_, author, year) in zip(rows, HEADER_CASES):
        assert (r["a"], r["y"]) == (author, year)


def test_base_name(spark):
    df = spark.createDataFrame([("file:/a/b/10.txt",), ("10.txt",), ("file:/a/dir/",)], "f string")
    assert [r[0] for r in df.select(base_name("f")).collect()] == ["10.txt", "10.txt", ""]


def test_blank_stop_words_leave_empty_tokens(spark):
    from folio.operators.tokens import remove_stop_words
    from folio.sources.tables import stop_word_set

    stops = stop_word_set(spark.createDataFrame([("The ",), (" ",), ("",), (None,)], "word string"))
    books = spark.createDataFrame([(["the", "", "cat"],)], "words array<string>")
    assert remove_stop_words(books, stops).first()["filtered"] == ["", "cat"]


def test_long_white_space_takes_linear_time(spark):
    text = F.concat(F.lit("author: A"), F.repeat(F.lit(" "), F.col("n")), F.lit("b"), F.repeat(F.lit("\n "), F.col("n")))
    df = spark.createDataFrame([(1_000_000,)], "n int").select(text.alias("t"))
    row = df.select(F.size(tokenize("t")).alias("n"), F.size(F.filter(tokenize("t"), lambda w: w != "")).alias("words"),
                    F.length(extract_author("t")).alias("author")).first()
    assert (row["n"], row["words"], row["author"]) == (1_000_002, 3, 1_000_002)
