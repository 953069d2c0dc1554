"""Archive listings, the line feed and whole-file loading, on rows built here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from folio.sources import archive, feed


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour)


# Made-up listings: copies, revisions, unreadable and empty versions.
LISTINGS = [
    ("file:/a/1.txt", "old", 3, ts(1)),
    ("file:/a/1.txt", "new", 3, ts(2)),
    ("file:/a/1.txt", "new", 3, ts(2)),
    ("file:/a/2.txt", "fine", 4, ts(1)),
    ("file:/a/2.txt", None, 4, ts(3)),
    ("file:/a/3.txt", "", 0, ts(1)),
    ("file:/a/4.txt", None, 9, ts(1)),
    ("file:/a/4.txt", "  \t", 3, ts(2)),
    ("file:/a/5 b.txt", "x", 1, ts(5)),
]
SCHEMA = "file_name string, text string, file_size bigint, modified_at timestamp"


def test_current_books_and_quarantine(spark):
    df = spark.createDataFrame(LISTINGS, SCHEMA)
    books = {r["file_name"]: r["text"] for r in archive.current_books(df).collect()}
    assert books == {"file:/a/1.txt": "new", "file:/a/4.txt": "  \t", "file:/a/5 b.txt": "x"}
    bad = {r["file_name"]: r["reason"] for r in archive.file_quarantine(df).collect()}
    assert bad == {"file:/a/2.txt": "unreadable", "file:/a/3.txt": "empty"}
    names = {r[0] for r in LISTINGS}
    assert set(books) | set(bad) == names and not set(books) & set(bad)


def test_removals(spark):
    books = archive.current_books(spark.createDataFrame(LISTINGS, SCHEMA))
    removals = spark.createDataFrame(
        [("file:/a/1.txt", ts(1, 12)), ("file:/a/4.txt", ts(2)), ("file:/a/4.txt", ts(2)), ("file:/zz.txt", ts(9))],
        "file_name string, removed_at timestamp")
    kept = {r["file_name"] for r in archive.merge_removals(books, removals).collect()}
    assert kept == {"file:/a/1.txt", "file:/a/5 b.txt"}


def test_upsert(spark):
    base = spark.createDataFrame([("a", "1"), ("b", "2")], "file_name string, text string")
    upd = spark.createDataFrame([("b", "3"), ("c", "4")], "file_name string, text string")
    got = sorted(tuple(r) for r in archive.upsert_books(base, upd).collect())
    assert got == [("a", "1"), ("b", "3"), ("c", "4")]


# Made-up feed rows: late and repeated copies, a corrupt line and a gap.
LINES = [
    ("f1", 1, "Title: X", ts(1, 1)),
    ("f1", 3, "third", ts(1, 2)),
    ("f1", 2, "", ts(1, 5)),
    ("f1", 2, "", ts(1, 5)),
    ("f1", 3, "third again", ts(1, 9)),
    ("f1", 5, None, ts(1, 3)),
    ("f1", 6, "late but earlier", ts(1, 0)),
    ("f1", 6, "sent later", ts(1, 8)),
    ("f2", 1, None, ts(1, 1)),
    ("f2", 1, "recovered", ts(1, 4)),
]


def test_feed_books_and_quarantine(spark):
    df = spark.createDataFrame(LINES, "file_name string, line_no bigint, line string, sent_at timestamp")
    books = {r["file_name"]: (r["text"], r["n_lines"], r["last_sent_at"])
             for r in feed.assemble_lines(feed.remaining_feed_lines(df), chunk_lines=2).collect()}
    assert books == {"f1": ("Title: X\n\nthird\nlate but earlier", 4, ts(1, 5))}
    q = sorted((r["file_name"], r["line_no"], r["reason"]) for r in feed.feed_line_quarantine(df).collect())
    assert q == [("f1", 2, "repeated"), ("f1", 3, "repeated"), ("f1", 5, "corrupt"), ("f1", 6, "repeated"),
                 ("f2", 1, "corrupt"), ("f2", 1, "repeated")]
    assert len(LINES) == len(q) + sum(v[1] for v in books.values())


def test_load_text_files(spark):
    folder = tempfile.mkdtemp(prefix="folio-files-")
    files = {"10.txt": b"a\r\nb", "a b.txt": b"x", "c+d.txt": b"y", "bom.txt": b"\xef\xbb\xbfhi",
             "latin.txt": b"caf\xe9", "_h.txt": b"h", "empty.txt": b""}
    for name, data in files.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    rows = {r["file_name"].rsplit("/", 1)[-1]: r["text"]
            for r in archive.load_text_files(spark, os.path.join(folder, "*.txt")).collect()}
    assert rows == {"10.txt": "a\r\nb", "a b.txt": "x", "c+d.txt": "y", "bom.txt": "﻿hi",
                    "latin.txt": "caf�", "empty.txt": ""}


def test_loaded_files_can_be_listings(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes("Author: X\r\n\ufeffprose ".encode())
    (tmp_path / "empty.txt").write_bytes(b"")
    listings = archive.load_text_files(spark, str(tmp_path))
    assert listings.columns == ["file_name", "text", "file_size", "modified_at"]
    assert [r["text"] for r in archive.current_books(listings).collect()] == ["Author: X\r\n\ufeffprose "]
    empty = next(r for r in listings.collect() if r["text"] == "")
    assert empty["file_size"] == 0
    full = next(r for r in listings.collect() if r["text"])
    assert empty["file_name"].rpartition("/")[0] == full["file_name"].rpartition("/")[0]
