"""Text quality by ordinal regression on graded ratings.

Each text becomes a vector of hashed character pairs, with one more feature for words that repeat the word
before. One set of weights gives it a place on a scale,
and ordered thresholds cut the scale into grades (a cumulative-link model with the logistic link). The
model yields the expected grade and the probability of reaching a wanted grade, by which texts are
selected. It is fitted on a bounded sample, reduced to one small vector a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.samples import fold, training_texts
from folio.llm.textbytes import BYTE_VALUES, code_points, find_words, map_batches, mix, span_hashes, sums_by_text, text_blocks

FEATURES = 2048
MAX_RATED = 6_000
PENALTY = 1e-4
STEPS = 300
LEAST_PROBABILITY = 0.5


@dataclass(frozen=True)
class QualityModel:
    """``grades`` in order, the threshold below each but the first, and the weights of the features."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray
    offset: float


def _features(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each block, a row for every text: the roots of the shares of its hashed character pairs.

    The last feature is the root of the share of words that are equal to the word before.
    """
    for _, _, data, starts in text_blocks(texts):
        begin, end, first_word = find_words(data, starts)
        words = span_hashes(BYTE_VALUES[data], begin, end)
        again = sums_by_text(np.concatenate([[False], words[1:] == words[:-1]])[:len(words)], first_word)
        points, starts = code_points(data, starts)
        values = points.astype(np.uint64)
        values[:-1] += values[1:] << np.uint64(21)
        values[starts[1:][starts[1:] > starts[:-1]] - 1] &= np.uint64((1 << 21) - 1)
        bucket = (mix(values) % np.uint64(FEATURES)).astype(np.int64)
        size = np.diff(starts)
        bucket += np.repeat(np.arange(len(size)) * FEATURES, size)
        counts = np.bincount(bucket, minlength=len(size) * FEATURES).reshape(len(size), FEATURES)
        counts[:, -1] = 0
        shares = counts / np.maximum(size, 1)[:, None]
        shares[:, -1] = again / np.maximum(np.diff(first_word), 1)
        yield np.sqrt(shares).astype(np.float32)


def fit_ordinal(features: np.ndarray, ratings: np.ndarray, steps: int = STEPS, penalty: float = PENALTY) -> QualityModel:
    """Fit weights and ordered thresholds to integer ``ratings``, whatever grades occur among them."""
    grades, grade = np.unique(ratings, return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades, np.zeros(0), np.zeros(features.shape[1]), 0.0)
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-3
    x = (features - mean) / spread / np.sqrt(features.shape[1])
    below = np.cumsum(np.bincount(grade))[:-1] / len(grade)
    cuts = np.log(below / (1 - below))
    # The first threshold is free and the gaps are exponentials, so the order can't break.
    place = np.concatenate([cuts[:1], np.log(np.diff(cuts))])
    weights = np.zeros(x.shape[1])
    moment, scale = [np.zeros(len(weights) + len(place)) for _ in range(2)]
    for step in range(1, steps + 1):
        cuts = np.cumsum(np.concatenate([place[:1], np.exp(place[1:])]))
        z = x @ weights
        cumulative = 1 / (1 + np.exp(np.clip(z[:, None] - np.concatenate([[-np.inf], cuts, [np.inf]]), -40, 40)))
        cumulative[:, 0], cumulative[:, -1] = 0, 1
        rows = np.arange(len(z))
        upper, lower = cumulative[rows, grade + 1], cumulative[rows, grade]
        share = np.maximum(upper - lower, 1e-9)
        slope = x.T @ (1 - upper - lower) / len(z) + penalty * weights
        by_cut = np.zeros(len(cuts) + 2)
        np.add.at(by_cut, grade + 1, -upper * (1 - upper) / share)
        np.add.at(by_cut, grade, lower * (1 - lower) / share)
        by_cut = by_cut[1:-1] / len(z)
        by_place = np.cumsum(by_cut[::-1])[::-1].copy()
        by_place[1:] *= np.exp(place[1:])
        gradient = np.concatenate([slope, by_place])
        moment = 0.9 * moment + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient ** 2
        change = 0.1 * (moment / (1 - 0.9 ** step)) / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-8)
        weights, place = weights - change[:len(weights)], place - change[len(weights):]
    weights = weights / spread / np.sqrt(features.shape[1])
    return QualityModel(grades, np.cumsum(np.concatenate([place[:1], np.exp(place[1:])])), weights, -float(mean @ weights))


def fit_quality(docs: DataFrame, ratings: DataFrame, most: int = MAX_RATED) -> QualityModel:
    """Learn from ``ratings(doc_id, label)``, the label being an integer grade, and the texts of ``docs``.

    At most ``most`` rated texts are used.
    """
    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = np.concatenate(list(_features(batch.column(1))))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([r.tobytes() for r in rows], pa.binary())], ["label", "features"])

    sample = training_texts(docs, ratings, most).select(F.col("label").cast("long"), "text").mapInArrow(
        map_batches(work), "label long, features binary").toArrow()
    features = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float32).reshape(-1, FEATURES)
    order = np.lexsort([features @ np.arange(FEATURES), sample["label"].to_numpy()])
    return fit_ordinal(features[order], sample["label"].to_numpy()[order])


def grade_texts(docs: DataFrame, model: QualityModel, wanted: int) -> DataFrame:
    """``doc_id, expected_grade, probability`` for every row of ``docs(doc_id, text)``.

    ``probability`` is that of the grade ``wanted`` or a higher one. A null text is graded like an empty
    one. A model that saw a single grade expects it everywhere; one that saw none gives nulls. Repeated rows
    are graded each for itself; other columns of ``docs`` are ignored.
    """
    steps = np.diff(model.grades)
    reached = model.grades >= wanted

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        z = np.concatenate([f @ model.weights for f in _features(batch.column(1))]) + model.offset
        if len(model.grades):
            above = 1 / (1 + np.exp(np.clip(model.thresholds - z[:, None], -40, 40)))
            above = np.concatenate([np.ones((len(z), 1)), above, np.zeros((len(z), 1))], axis=1)
            expected = model.grades[0] + above[:, 1:-1] @ steps
            columns = [pa.array(expected.astype(np.float64)), pa.array(above[:, int(np.argmax(reached)) if reached.any() else -1])]
        else:
            columns = [pa.nulls(len(z), pa.float64())] * 2
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "expected_grade", "probability"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        map_batches(work), "doc_id long, expected_grade double, probability double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade the whole ``documents`` table and mark what to keep; a third of the ratings is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    ratings = spark.read.parquet(f"{data_dir}/labels.parquet").where(fold(3) != 1).select("doc_id", F.col("quality").alias("label"))
    graded = grade_texts(docs, fit_quality(docs, ratings), wanted=1)
    return graded.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "expected_grade", "probability",
                         F.coalesce(F.col("probability") >= LEAST_PROBABILITY, F.lit(True)).alias("kept"))
