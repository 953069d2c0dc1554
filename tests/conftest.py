"""Shared fixtures: one local Spark session, the data folders, and row comparison helpers."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``, from ``TEST_DATA_DIR``."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]")
               .appName("folio-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "4g"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        # Tests run in local mode, where a local folder is shared by the whole "cluster".
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="folio-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch():
    """A fresh folder for tables written by the jobs under test."""
    return tempfile.mkdtemp(prefix="folio-test-")


def _norm(v, digits: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def normalise(rows, digits: int = 6) -> list:
    """Rows as sorted tuples with doubles rounded, timestamps in UTC and lists as tuples."""
    out = [tuple(_norm(x, digits) for x in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def duckdb_rows(sql: str, data_dir: str, tables=("book_files", "book_lines", "stop_words",
                                                 "file_removals", "similarity_requests")) -> list:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_same_rows(actual, expected, digits: int = 6):
    a = normalise(actual, digits)
    e = normalise(expected, digits)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{x!r} != {y!r}"
