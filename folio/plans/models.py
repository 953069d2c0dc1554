"""Fitted IDF weights, kept for later jobs under the snapshot of the tables they were fitted on.

A snapshot is named by the data files of its tables: their paths, sizes and times of change. Naming it reads no
column of the tables, and any change to a table gives another name. Every fit is saved in a folder of its own,
so that jobs that fit at the same time don't disturb each other; one that was cut off while saving is not found.
"""

from __future__ import annotations

from pyspark.ml.feature import IDFModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.operators import features
from folio.plans import store
from folio.session import fresh_dir


def snapshot(*tables: DataFrame) -> str:
    """A name for the present content of tables read from files."""
    names = []
    for table in tables:
        files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        names.append(files.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64("*")), F.lit(0))).first())
    return "-".join(f"{count}.{bits & (2 ** 64 - 1):016x}" for count, bits in names)


def save(tables: list[DataFrame], model: IDFModel) -> str:
    """Save a model that was fitted on ``tables`` under the session's shared folder, and return where it is."""
    return features.save_idf(model, fresh_dir(tables[0].sparkSession, f"idf-models/{snapshot(*tables)}/fit"))


def saved(tables: list[DataFrame]) -> IDFModel | None:
    """A model saved for the present content of ``tables``, if there is one."""
    fit = store.first_committed(tables[0].sparkSession, f"idf-models/{snapshot(*tables)}/fit-*/data")
    return features.load_idf(fit.rpartition("/")[0]) if fit else None
