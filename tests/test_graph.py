"""Metadata and the influence graph on a small made-up corpus, checked by brute force."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from folio.operators import metadata

# Made-up headers: the author/year cases of the corpus conventions.
BOOKS = [
    ("a.txt", "Author: Ann\r\nRelease Date: 1900"),
    ("b.txt", "AUTHOR:   Ann \t\n1903"),
    ("c.txt", "author:\nBo\n1905"),
    ("d.txt", "Co-author: Cy\nEBook #219051, 2001"),
    ("e.txt", "Author: Di\n1911"),
    ("f.txt", "no header 1900"),
    ("g.txt", "Author: Ed\n1799"),
    ("h.txt", "Author: Unknown\n1900"),
    ("i.txt", "1950 Author:"),
]


@pytest.fixture(scope="module")
def small(spark):
    docs = spark.createDataFrame(BOOKS, "file_name string, text string")
    meta = metadata.book_metadata(docs)
    books = metadata.author_years(meta)
    return meta, books, metadata.author_year_counts(books)


def test_author_years_and_rejects(small):
    meta, books, _ = small
    kept = {r["file_name"]: (r["author"], r["year"]) for r in books.collect()}
    assert kept == {"a.txt": ("Ann", 1900), "b.txt": ("Ann", 1903), "c.txt": ("Bo", 1905),
                    "d.txt": ("Cy", 1905), "e.txt": ("Di", 1911), "i.txt": ("", 1950)}
    rejects = {r["file_name"]: r["reason"] for r in metadata.metadata_rejects(meta).collect()}
    assert rejects == {"f.txt": "no_author", "g.txt": "no_year", "h.txt": "no_author"}


def _random_books(spark, n=80, seed=11):
    rng = random.Random(seed)
    authors = [f"W{i}" for i in range(12)]
    rows = []
    for i in range(n):
        # One hot author holds about a third of the books.
        a = "W0" if rng.random() < 0.33 else rng.choice(authors)
        rows.append((f"{i}.txt", a, rng.randint(1890, 1915)))
    return spark.createDataFrame(rows, "file_name string, author string, year int"), rows
