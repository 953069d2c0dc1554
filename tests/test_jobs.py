"""Stored-table jobs and streaming: reruns, increments and restarts give the batch answers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from folio.operators import frequency
from folio.plans import common, jobs
from folio.sources import archive
from folio.sources.tables import read_table
from folio.streaming import ingest as ingest_stream
from tests.conftest import assert_same_rows, data_root, spark_rows


def _odd() -> str:
    return os.path.join(data_root(), "odd")


def _expected_word_counts(spark):
    books = archive.merge_removals(common.books(spark, _odd()), read_table(spark, _odd(), "file_removals"))
    return spark_rows(frequency.word_frequency(common.words_of(books)))


def test_ingest_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="folio-ingest-")
    files = read_table(spark, _odd(), "book_files")
    assert jobs.ingest(spark, root, files) == 0
    assert jobs.ingest(spark, root, files) is None
    assert jobs.committed_runs(spark, root) == [0]
    assert_same_rows(spark_rows(jobs.corpus(spark, root)), spark_rows(common.books(spark, _odd())))
    quarantined = spark_rows(archive.file_quarantine(files))
    assert_same_rows(spark_rows(jobs.quarantine(spark, root)), quarantined)


def test_ingest_ignores_uncommitted_run(spark):
    root = tempfile.mkdtemp(prefix="folio-ingest-")
    files = read_table(spark, _odd(), "book_files")
    # A run that wrote its listings but failed before committing.
    files.limit(5).select(*archive.BOOK_COLUMNS).write.parquet(f"{root}/listings/run=0")
    assert jobs.committed_runs(spark, root) == []
    assert jobs.ingest(spark, root, files) == 1
    assert_same_rows(spark_rows(jobs.corpus(spark, root)), spark_rows(common.books(spark, _odd())))
    assert_same_rows(spark_rows(jobs.word_counts(spark, root)),
                     spark_rows(frequency.word_frequency(common.words_of(common.books(spark, _odd())))))


def test_incremental_word_counts_any_split(spark):
    want = _expected_word_counts(spark)
    files = read_table(spark, _odd(), "book_files")
    removals = read_table(spark, _odd(), "file_removals")
    for bounds in (["2024-06-01"], ["2024-03-01", "2024-08-01", "2024-11-01"]):
        root = tempfile.mkdtemp(prefix="folio-incr-")
        got = jobs.incremental_word_counts(spark, root, files, removals, jobs.time_increments(bounds))
        assert_same_rows(spark_rows(got), want)


def _split_into_files(spark, name: str, parts: int, repeat_first: bool) -> str:
    """Write a table as several files, newest rows first, to arrive out of order."""
    folder = tempfile.mkdtemp(prefix=f"folio-src-{name}-")
    table = pq.read_table(os.path.join(_odd(), f"{name}.parquet"))
    n = table.num_rows
    rows = table.take(list(range(n - 1, -1, -1)))
    step = (n + parts - 1) // parts
    for i in range(parts):
        pq.write_table(rows.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    if repeat_first:
        pq.write_table(rows.slice(0, step), os.path.join(folder, "part-999.parquet"))
    return folder


def _move_in(src: str, dst: str, names) -> None:
    for name in names:
        os.link(os.path.join(src, name), os.path.join(dst, name))


def test_stream_ingest_resumes(spark):
    src = _split_into_files(spark, "book_files", 4, repeat_first=True)
    watched = tempfile.mkdtemp(prefix="folio-watch-")
    root = tempfile.mkdtemp(prefix="folio-stream-")
    names = sorted(os.listdir(src))
    schema = spark.read.parquet(src).schema
    _move_in(src, watched, names[:2])
    listings = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(watched)
    ingest_stream.ingest_stream(spark, listings, root)
    _move_in(src, watched, names[2:])
    listings = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(watched)
    got = ingest_stream.ingest_stream(spark, listings, root)
    assert_same_rows(spark_rows(got), spark_rows(common.books(spark, _odd())))


def test_ingested_folder_becomes_corpus_and_quarantine(spark, scratch, tmp_path):
    (tmp_path / "a b.txt").write_bytes(b"Call me\r\n")
    (tmp_path / "none.txt").write_bytes(b"")
    root = f"{scratch}/from-folder"
    for _ in range(2):
        listings = jobs.ingest_text_folder(spark, str(tmp_path), root, F.substring_index("file_name", "/", -1))
        assert sorted((r["file_name"], r["text"], r["file_size"]) for r in listings.collect()) == [("a b.txt", "Call me\r\n", 9), ("none.txt", "", 0)]
        assert [r["file_name"] for r in jobs.corpus(spark, root).collect()] == ["a b.txt"]
        assert [(r["file_name"], r["reason"]) for r in jobs.quarantine(spark, root).collect()] == [("none.txt", "empty")]
    assert len(jobs.committed_runs(spark, root)) == 1
