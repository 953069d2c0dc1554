"""Toxic passages as maximum-scoring segments of token log-odds.

The number of labelled texts that use a token gives it a log-odds of toxic against clean use under an
informative Dirichlet prior, reduced by one standard error so that rare tokens count for nothing. With a small charge
for each token, a text becomes a walk that falls in clean prose. One linear scan finds all its
maximal rising segments, the candidate passages. Their significance follows from extreme-value
theory: among n clean tokens, a segment that scores S appears about K * n * exp(-lambda * S) times.
All passages of a text add up to one such figure, which a logistic curve, fitted on labelled texts
that the log-odds have not seen, turns into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.links import written
from folio.llm.samples import fold, training_texts
from folio.llm.textbytes import FOLDED_VALUES, LETTER_BYTES, find_words, map_batches, span_hashes, text_blocks

BUCKET_BITS = 18
MAX_LABELLED = 60_000
STEM_BYTES = (4, 6)
PRIOR_SHARE = 0.1
TOKEN_COST = 0.05
LEAN = 1.0
THRESHOLD = 0.7
#: Evidence beyond a chance of exp(-8), either way, changes nothing.
CERTAIN = 8.0


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of tokens and stems by bucket, and the constants that turn passages into a probability."""

    weights: np.ndarray
    decay: float
    slope: float
    offset: float


def _tokens(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of buckets for every token, and each text's first token.

    A token is a run of letters and digits; case doesn't count for A-Z. It is looked up as a whole and by
    its first bytes, which finds an insult under endings that no labelled text has.
    """
    begin, end, first = find_words(data, starts, LETTER_BYTES)
    values = FOLDED_VALUES[data]
    forms = [span_hashes(values, begin, end)] + [span_hashes(values, begin, np.minimum(end, begin + n)) for n in STEM_BYTES]
    buckets = [(x >> np.uint64(64 - BUCKET_BITS)).astype(np.int64) + (i << BUCKET_BITS) for i, x in enumerate(forms)]
    return np.stack(buckets, axis=1), first


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(start, end, score)`` of a sequence, in order.

    Only positive scores start or end a segment, so the scan visits those alone and takes what lies
    between them from running sums. Each visit closes or merges segments for good: the scan is linear.
    """
    total = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    open_: list[tuple[int, int, float, float]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        start, low, high = i, float(total[i]), float(total[i + 1])
        passed = len(open_)
        while passed:
            passed -= 1
            if open_[passed][2] < low:
                if open_[passed][3] >= high:
                    break
                start, low = open_[passed][0], open_[passed][2]
                del open_[passed:]
        open_.append((start, i + 1, low, high))
    return [(start, end, high - low) for start, end, low, high in open_]


def _evidence(scores: np.ndarray, decay: float) -> tuple[float, list[tuple[int, int, float]]]:
    """How far the passages of a text exceed what chance gives in as many clean tokens, as a logarithm."""
    found = maximal_segments(scores)
    gain = np.logaddexp.reduce([decay * s for _, _, s in found]) if found else 0.0
    return float(np.clip(gain - np.log(len(scores) + 1), -CERTAIN, CERTAIN)), found


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from ``labels(doc_id, label)`` of 0 or 1 and the texts of ``docs``.

    At most ``most`` labelled texts are used. Two thirds give the token counts, one third the curve.
    """
    sample = labels.withColumn("label", F.col("label") + 2 * (F.xxhash64("doc_id", F.lit(5)) % 3 == 0).cast("int"))
    texts = written(training_texts(docs, sample, most), "toxicity-sample")

    forms = (1 + len(STEM_BYTES)) << BUCKET_BITS

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        labels = batch.column(0).to_numpy()
        for first, last, data, starts in text_blocks(batch.column(1)):
            buckets, first_token = _tokens(data, starts)
            text = np.repeat(np.arange(last - first), np.diff(first_token))[:, None]
            text, bucket = np.divmod(np.unique(text * forms + buckets), forms)
            key, n = np.unique(bucket * 2 + labels[first:last][text], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], ["key", "n"])

    counts = (texts.where("label < 2").select(F.col("label").cast("long"), "text").mapInArrow(map_batches(count), "key long, n long")
              .groupBy("key").agg(F.sum("n").alias("n"))).toArrow()
    table = np.zeros(2 * forms)
    table[counts["key"].to_numpy()] = counts["n"].to_numpy()
    clean, toxic = table[::2], table[1::2]
    both = clean + toxic
    prior = PRIOR_SHARE * both
    seen = both > 0
    if not toxic.any() or not clean.any():
        return ToxicityModel(np.full(len(both), -TOKEN_COST, np.float32), 1.0, 1.0, 0.0)

    def log_odds(own: np.ndarray) -> np.ndarray:
        return np.log(own + prior, where=seen, out=np.zeros_like(own)) - np.log(own.sum() + prior.sum() - own - prior)

    ratio = log_odds(toxic) - log_odds(clean)
    error = np.sqrt(np.divide(1, toxic + prior, where=seen, out=np.zeros_like(both)) + np.divide(1, clean + prior, where=seen, out=np.zeros_like(both)))
    sure = np.where(seen, np.sign(ratio) * np.maximum(np.abs(ratio) - error, 0), 0)
    # Words that lean slightly to toxic texts, as those of one language can, are no evidence; nor does a
    # word of clean texts make up for an insult.
    weights = (np.maximum(sure - LEAN, 0) - TOKEN_COST).astype(np.float32)

    def spread(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for _, _, data, starts in text_blocks(batch.column(0)):
            score, n = np.unique(np.round(weights[_tokens(data, starts)[0]].max(axis=1), 2), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(score.astype(np.float64)), pa.array(n)], ["score", "n"])

    usual = (texts.where("label = 2").select("text").mapInArrow(map_batches(spread), "score double, n long")
             .groupBy("score").agg(F.sum("n").alias("n"))).toArrow()
    decay = _decay(usual["score"].to_numpy(), usual["n"].to_numpy())

    def measure(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        values = [v for v, _ in _scan(batch.column(1), weights, decay)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.float64())], ["label", "value"])

    held = texts.where("label > 1").select((F.col("label") - 2).cast("long").alias("label"), "text").mapInArrow(
        map_batches(measure), "label long, value double").toArrow()
    slope, offset = _fit_curve(held["value"].to_numpy(), held["label"].to_numpy())
    return ToxicityModel(weights, decay, slope, offset)


def _decay(scores: np.ndarray, counts: np.ndarray) -> float:
    """The positive root of E[exp(x * score)] = 1 over clean tokens, the rate at which chance scores thin out."""
    share = counts / max(counts.sum(), 1)
    low, high = 0.0, 3.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if (share * np.exp(middle * scores)).sum() < 1 else (low, middle)
    return max(low, 0.05)


def _fit_curve(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by damped Newton steps with a weak pull towards slope 1."""
    x, start = np.stack([values, np.ones(len(values))], axis=1), np.array([1.0, 0.0])

    def loss(beta: np.ndarray) -> float:
        z = x @ beta
        return float((np.logaddexp(0, z) - labels * z).sum() + 0.05 * ((beta - start) ** 2).sum())

    beta = start
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (labels - p) - 0.1 * (beta - start)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), gradient)
        while loss(beta + step) > loss(beta) and np.abs(step).max() > 1e-9:
            step = step / 2
        beta = beta + step
    return max(float(beta[0]), 1e-3), float(beta[1])


def _scan(texts: pa.Array, weights: np.ndarray, decay: float) -> Iterator[tuple[float, list[tuple[int, int, float]]]]:
    for _, _, data, starts in text_blocks(texts):
        buckets, first = _tokens(data, starts)
        scores = weights[buckets].max(axis=1)
        for i in range(len(starts) - 1):
            yield _evidence(scores[first[i]:first[i + 1]], decay)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, passages`` for every row of ``docs(doc_id, text)``.

    ``score`` is the probability that the text is toxic. ``passages`` lists its rising segments as
    token positions with their scores. A null or empty text has no passage and a low score. Repeated
    rows are scored each for itself; other columns of ``docs`` are ignored.
    """
    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        values, found = zip(*_scan(batch.column(1), model.weights, model.decay))
        score = 1 / (1 + np.exp(-np.clip(model.slope * np.array(values) + model.offset, -30, 30)))
        passages = [[{"first": a, "end": b, "score": s} for a, b, s in x] for x in found]
        kind = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), pa.array(passages, kind)], ["doc_id", "score", "passages"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        map_batches(work), "doc_id long, score double, passages array<struct<first:int,end:int,score:double>>")


def _fitted(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel:
    """The model of a data folder: learned from two of three folds of its labels."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(fold(3) != 1)
    return fit_toxicity(docs, labels.select("doc_id", F.col("toxic").alias("label")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole ``documents`` table; a third of the labels is held out for evaluation."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = score_toxicity(docs, _fitted(spark, docs, data_dir))
    return scored.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without the documents whose score reaches the threshold. Rows with a null id stay."""
    toxic = score_toxicity(docs, _fitted(spark, docs, data_dir)).where(F.col("score") >= THRESHOLD).select("doc_id").distinct()
    return docs.join(written(toxic, "toxic"), "doc_id", "left_anti").select(*docs.columns)
