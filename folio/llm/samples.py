"""Bounded training samples, the same in every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``; null for a null id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def drawn(rows: DataFrame, most: int, hashed: str, *ties: str) -> DataFrame:
    """The ``most`` rows with the smallest 64-bit hashes in column ``hashed``, in the order of ``ties`` where those are equal.

    Hashes are spread evenly, so that the rows wanted are below a cut-off known from their number. Only those are
    sorted, with a margin, however many tasks there are.
    """
    count = rows.count()
    wanted = most + 10 * int(most ** 0.5) + 100
    if count > wanted:
        rows = rows.where(F.col(hashed) <= (wanted << 64) // count - (1 << 63))
    return rows.orderBy(hashed, *ties).limit(most)


def training_texts(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``(label, text)`` for at most ``most`` rows of ``labels(doc_id, label)``, drawn by a hash of the id.

    The sample is bounded by ``most``, so it is sent to the texts and not the texts to it.
    """
    known = labels.where("doc_id is not null and label is not null").select("doc_id", "label", F.xxhash64("doc_id").alias("hashed"))
    chosen = drawn(known, most, "hashed", "doc_id", "label")
    return docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "label")), "doc_id").select("label", "text")
