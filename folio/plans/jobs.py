"""The corpus kept on storage as append-only logs, and word counts kept current by deltas.

Under a root folder, every ingestion run ``n`` may append one part to each log:

* ``listings/run=n``    file versions newer than any stored version of the same file;
* ``notices/run=n``     removal notices not seen before;
* ``word_deltas/run=n`` the change in corpus word counts the run caused;

and then commits by writing ``runs/run=n``. Readers only see committed runs, so a run that
failed half-way is invisible and the next run simply takes a new number. Nothing is ever
rewritten or deleted: a run costs what it adds, plus a read of the stored keys.

The tables are resolved when read: the corpus is the latest listing of every file whose
text is readable and not empty and that no notice dated at or after it withdraws; the
quarantine holds files whose latest listing is bad; word counts are the sums of the deltas.
Processing the same input again adds nothing, and the resolved tables do not depend on how
the input is split into runs or ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import frequency
from folio.plans import common, store
from folio.session import ensure_checkpoint_dir, stored
from folio.sources import archive

LISTING_SCHEMA = "file_name string, text string, modified_at timestamp, file_size bigint, run bigint"
NOTICE_SCHEMA = "file_name string, removed_at timestamp, run bigint"
DELTA_SCHEMA = "word string, count bigint, run bigint"


def committed_runs(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the committed runs under ``root``."""
    return [n for n, ok in _run_dirs(spark, f"{root}/runs") if ok]


def _run_dirs(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    fs, p, jvm = store._fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("run=") and name[4:].isdigit():
            ok = fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
            out.append((int(name[4:]), bool(ok)))
    return sorted(out)


def _log(spark: SparkSession, path: str, schema: str, runs: list[int]) -> DataFrame:
    if not runs or not store.exists(spark, path):
        return spark.createDataFrame([], schema).drop("run")
    return spark.read.schema(schema).parquet(path).where(F.col("run").isin(runs)).drop("run")


def _resolve(listings: DataFrame, notices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(corpus, quarantine)`` from listings and notices."""
    latest = archive.latest_versions(listings)
    good = latest.where(F.col("text").isNotNull() & (F.col("text") != ""))
    corpus = archive.merge_removals(good, notices).select(*archive.BOOK_COLUMNS)
    reason = F.when(F.col("text").isNull(), "unreadable").otherwise("empty")
    quarantine = (latest.where(F.col("text").isNull() | (F.col("text") == ""))
                  .select("file_name", reason.alias("reason"), "modified_at", "file_size"))
    return corpus, quarantine


def corpus(spark: SparkSession, root: str) -> DataFrame:
    """The current books: ``file_name, text, modified_at, file_size``."""
    runs = committed_runs(spark, root)
    return _resolve(_log(spark, f"{root}/listings", LISTING_SCHEMA, runs),
                    _log(spark, f"{root}/notices", NOTICE_SCHEMA, runs))[0]


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Files whose latest listing is unreadable or empty, with the reason."""
    runs = committed_runs(spark, root)
    return _resolve(_log(spark, f"{root}/listings", LISTING_SCHEMA, runs),
                    _log(spark, f"{root}/notices", NOTICE_SCHEMA, runs))[1]


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Corpus word counts: the sum of the committed deltas, without zero rows."""
    deltas = _log(spark, f"{root}/word_deltas", DELTA_SCHEMA, committed_runs(spark, root))
    return (deltas.groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))
            .where(F.col("count") != 0))


def _word_rows(books: DataFrame, sign: int) -> DataFrame:
    freq = frequency.word_frequency(common.words_of(books))
    return freq.select("word", (F.col("count") * sign).cast("bigint").alias("count"))


def ingest(spark: SparkSession, root: str, book_files: DataFrame,
           removals: DataFrame | None = None) -> int | None:
    """Append new listings and notices as one run; returns its number, or None if nothing was new.

    Only books whose current version changed are tokenized: the run's word delta is the
    words of the versions that entered the corpus minus those of the versions that left it.
    """
    ensure_checkpoint_dir(spark)
    runs = committed_runs(spark, root)
    stored = _log(spark, f"{root}/listings", LISTING_SCHEMA, runs)
    stored_notices = _log(spark, f"{root}/notices", NOTICE_SCHEMA, runs)

    newest = stored.groupBy("file_name").agg(F.max("modified_at").alias("stored_at"))
    incoming = archive.latest_versions(book_files.select(*archive.BOOK_COLUMNS))
    new = (incoming.join(newest, "file_name", "left")
           .where(F.col("stored_at").isNull() | (F.col("modified_at") > F.col("stored_at")))
           .select(*archive.BOOK_COLUMNS)).checkpoint(eager=True)
    new_notices = spark.createDataFrame([], NOTICE_SCHEMA).drop("run")
    if removals is not None:
        new_notices = (removals.select("file_name", "removed_at").distinct()
                       .join(stored_notices, ["file_name", "removed_at"], "left_anti"))
    new_notices = new_notices.checkpoint(eager=True)
    if new.limit(1).count() == 0 and new_notices.limit(1).count() == 0:
        return None

    touched = new.select("file_name").unionByName(new_notices.select("file_name")).distinct()
    before = _resolve(stored.join(touched, "file_name", "left_semi"),
                      stored_notices.join(touched, "file_name", "left_semi"))[0]
    after = _resolve(stored.unionByName(new).join(touched, "file_name", "left_semi"),
                     stored_notices.unionByName(new_notices).join(touched, "file_name", "left_semi"))[0]
    keys = ["file_name", "modified_at"]
    entered = after.join(before.select(*keys), keys, "left_anti")
    left = before.join(after.select(*keys), keys, "left_anti")
    delta = (_word_rows(entered, 1).unionByName(_word_rows(left, -1))
             .groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))
             .where(F.col("count") != 0))

    # A failed run may have left committed parts behind; its number is never reused.
    used = [n for log in ("runs", "listings", "notices", "word_deltas")
            for n, _ in _run_dirs(spark, f"{root}/{log}")]
    run = max(used) + 1 if used else 0
    delta.write.mode("append").parquet(f"{root}/word_deltas/run={run}")
    new_notices.write.mode("append").parquet(f"{root}/notices/run={run}")
    new.write.mode("append").parquet(f"{root}/listings/run={run}")
    spark.createDataFrame([(run,)], "run bigint").write.mode("append").parquet(f"{root}/runs/run={run}")
    return run


def incremental_word_counts(spark: SparkSession, root: str, book_files: DataFrame,
                            removals: DataFrame, increments: list[tuple[str, str]]) -> DataFrame:
    """Ingest listings and notices in time increments ``[start, end)`` and return the word counts."""
    for start, end in increments:
        part = book_files.where((F.col("modified_at") >= F.lit(start).cast("timestamp"))
                                & (F.col("modified_at") < F.lit(end).cast("timestamp")))
        notes = removals.where((F.col("removed_at") >= F.lit(start).cast("timestamp"))
                               & (F.col("removed_at") < F.lit(end).cast("timestamp")))
        ingest(spark, root, part, notes)
    return word_counts(spark, root)


def time_increments(boundaries: list[str]) -> list[tuple[str, str]]:
    """Consecutive ``[start, end)`` ranges split at ``boundaries``, open at both ends."""
    bounds = ["0001-01-01", *boundaries, "9999-01-01"]
    return list(zip(bounds[:-1], bounds[1:]))


def ingest_text_folder(spark: SparkSession, folder: str, root: str, name: Column | None = None) -> DataFrame:
    """Load a folder of text files, add them to the corpus under ``root`` and return them as listings.

    The listings have the columns of ``book_files``: ``file_name, text, file_size, modified_at``. A zero-byte file
    has the empty text; it is among the listings and in the ``quarantine`` of the corpus, not among its books.
    ``name`` gives the name of each file, if it isn't to be the full path that ``file_name`` has at first.
    """
    files = archive.load_text_files(spark, folder)
    listings = stored(files if name is None else files.withColumn("file_name", name), "loaded-files")
    ingest(spark, root, listings)
    return listings
