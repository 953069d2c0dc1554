"""Reading the named tables of a data folder and the stop-word list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stop_word_set(stop_words: DataFrame, column: str = "word") -> DataFrame:
    """Distinct stop words: entries trimmed of surrounding spaces and lower-cased, without nulls and blanks."""
    w = F.lower(F.trim(F.col(column)))
    return stop_words.select(w.alias("word")).where("word <> ''").distinct()
