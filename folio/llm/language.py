"""Language identification by multinomial naive Bayes over hashed character n-grams.

Runs of one to three characters, spaces included and case ignored for A-Z, are counted by language in a
bounded sample. The smoothed log-probabilities form a matrix of buckets by languages, which goes to
every task. There the runs of each text are counted, and the sparse counts multiplied by the matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.samples import fold, training_texts
from folio.llm.textbytes import code_points, map_batches, mix, text_blocks

BUCKET_BITS = 15
LENGTHS = (1, 2, 3)
MAX_TEXTS = 20_000
PIECE_CHARACTERS = 1 << 18
UNKNOWN = "und"
#: The bucket after those of the runs counts texts.
OF_TEXTS = 1 << BUCKET_BITS


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their log prior, and the log-probability of each bucket in each language."""

    languages: list[str]
    prior: np.ndarray
    matrix: np.ndarray


def _grams(points: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every length, the bucket of the run that starts at each character, and where it stays in its text."""
    folded = points.astype(np.uint64)
    folded[(points >= 65) & (points <= 90)] += np.uint64(32)
    folded[(points >= 9) & (points <= 13)] = 32
    left = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(points))
    value = np.zeros(len(points), np.uint64)
    for n in LENGTHS:
        value = value * np.uint64(0x110001)
        value[:len(points) - n + 1] += folded[n - 1:]
        yield (mix(value + np.uint64(n)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), left >= n


def gram_counts(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(text, bucket, count)`` of the runs in a block of texts, ordered by text and bucket.

    Long blocks are counted in pieces, which bounds memory; a text can then have a bucket in several pieces.
    """
    points, starts = code_points(data, starts)
    for begin in range(0, len(points), PIECE_CHARACTERS):
        piece = points[begin:begin + PIECE_CHARACTERS + max(LENGTHS) - 1]
        bounds = np.clip(starts - begin, 0, len(piece))
        text = np.repeat(np.arange(len(starts) - 1) << BUCKET_BITS, np.diff(bounds))
        keys = [(text + gram)[:PIECE_CHARACTERS][valid[:PIECE_CHARACTERS]] for gram, valid in _grams(piece, bounds)]
        key, count = np.unique(np.concatenate(keys), return_counts=True)
        yield key >> BUCKET_BITS, key & ((1 << BUCKET_BITS) - 1), count


def fit_language(docs: DataFrame, labels: DataFrame, most: int = MAX_TEXTS) -> LanguageModel:
    """Learn from ``labels(doc_id, label)``, the label being a language, and the texts of ``docs``.

    At most ``most`` texts are used. There is one class for every language among them.
    """
    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        names, codes = np.unique(np.array(batch.column(0).to_pylist(), object), return_inverse=True)
        for first, last, data, starts in text_blocks(batch.column(1)):
            code = codes[first:last]
            texts = np.bincount(code, minlength=len(names))
            yield rows(names, np.arange(len(names)), np.full(len(names), OF_TEXTS), texts)
            for text, bucket, n in gram_counts(data, starts):
                key, place = np.unique((code[text] << BUCKET_BITS) + bucket, return_inverse=True)
                yield rows(names, key >> BUCKET_BITS, key & ((1 << BUCKET_BITS) - 1), np.bincount(place, n).astype(np.int64))

    def rows(names: np.ndarray, code: np.ndarray, bucket: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(names[code].tolist(), pa.string()), pa.array(bucket), pa.array(n)],
                                          ["language", "bucket", "n"])

    counts = (training_texts(docs, labels, most).mapInArrow(map_batches(count), "language string, bucket long, n long")
              .groupBy("language", "bucket").agg(F.sum("n").alias("n"))).toArrow()
    languages = sorted(set(counts["language"].to_pylist()))
    table = np.ones(((1 << BUCKET_BITS) + 1, max(len(languages), 1)))
    if languages:
        column = np.searchsorted(languages, np.array(counts["language"].to_pylist()))
        table[counts["bucket"].to_numpy(), column] += counts["n"].to_numpy()
    grams, texts = table[:OF_TEXTS], table[OF_TEXTS]
    return LanguageModel(languages, np.log(texts / texts.sum()), np.log(grams / grams.sum(axis=0)).astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs(doc_id, text)``.

    ``score`` is the probability of the language given the text. A text that is null or has no letter, and
    every text if the model knows no language, is ``und`` with score 0. Repeated rows are scored each for
    itself; other columns of ``docs`` are ignored.
    """
    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        names, scores = [], []
        for _, _, data, starts in text_blocks(batch.column(2)):
            logs = np.tile(model.prior, (len(starts) - 1, 1))
            for text, bucket, count in gram_counts(data, starts):
                edge = np.flatnonzero(np.diff(text, prepend=-1))
                logs[text[edge]] += np.add.reduceat(count[:, None] * model.matrix[bucket], edge)
            logs = np.exp(logs - logs.max(axis=1, keepdims=True))
            names.append(logs.argmax(axis=1))
            scores.append(logs.max(axis=1) / logs.sum(axis=1))
        known = batch.column(1).to_numpy(zero_copy_only=False) & bool(model.languages)
        best = np.array(model.languages or [UNKNOWN], object)[np.concatenate(names)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.where(known, best, UNKNOWN).tolist(), pa.string()),
             pa.array(np.where(known, np.concatenate(scores), 0.0))], ["doc_id", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select(F.col("doc_id").cast("long"), letters, "text").mapInArrow(
        map_batches(work), "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of the whole ``documents`` table; a fifth of it is held out for evaluation."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_language(docs, docs.where(fold(5) != 0).select("doc_id", F.col("lang").alias("label")))
    return identify_language(docs, model).select(
        "doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")
