"""Removal of passages that repeat across a corpus, by Rabin-Karp hashes of word windows.

Every run of 20 words is a window. A word goes when some window over it occurred earlier in the
corpus; overlapping windows merge into maximal removal intervals.

Counting every window would move more data than the texts themselves. Each window is therefore
first represented by the smallest hash among its runs of 8 words, its anchor. Equal windows have
equal anchors, so a window whose anchor occurs once cannot repeat; about one word in seven is an
anchor. Only the remaining windows are hashed and counted in Spark. Both counts are plain
aggregations, which combine before the shuffle: a passage in every document costs no more than a
row per task. What is known to be single goes back to its document as a list of positions, and the
texts are shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.textbytes import BYTE_VALUES, find_words, map_batches, span_hashes, text_blocks, window_starts

WINDOW_WORDS = 20
ANCHOR_WORDS = 8


def _smallest_in_reach(values: np.ndarray, at: np.ndarray, reach: int) -> np.ndarray:
    """For every position in ``at``, where the first smallest of the next ``reach`` values stands."""
    best, where = values[at], at.copy()
    for step in range(1, reach):
        other = values[at + step]
        better = other < best
        best = np.where(better, other, best)
        where[better] = at[better] + step
    return where


class _Windows:
    """The windows of one block of texts, with their anchors; positions count words of the block."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, words: int, anchor_words: int):
        begin, end, self.first_word = find_words(data, starts)
        self.hashes = span_hashes(BYTE_VALUES[data], begin, end)
        self.at, self.first_window = window_starts(self.first_word, words)
        grams = np.arange(max(len(self.hashes) - anchor_words + 1, 0))
        self.grams = span_hashes(self.hashes, grams, grams + anchor_words)
        self.anchor = _smallest_in_reach(self.grams, self.at, words - anchor_words + 1)


def _anchors(docs: DataFrame, words: int, anchor_words: int) -> DataFrame:
    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        names = batch.column(0).to_numpy(zero_copy_only=False)
        for first, last, data, starts in text_blocks(batch.column(1)):
            block = _Windows(data, starts, words, anchor_words)
            at = np.unique(block.anchor)
            doc = np.searchsorted(block.first_word, at, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(block.grams[at].view(np.int64)), pa.array(names[first:last][doc]),
                 pa.array((at - block.first_word[doc]).astype(np.int32))], ["gram", "doc", "at"])

    return docs.select("doc", "text").mapInArrow(map_batches(work), "gram long, doc long, at int")


def _positions(column: pa.Array, row: int) -> np.ndarray:
    """The list in one row as numbers; a null list is empty."""
    value = column[row].values
    return np.zeros(0, np.int32) if value is None else value.to_numpy()


def _open_windows(block: _Windows, i: int, single: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of text ``i`` that may repeat: their hashes, their starts, and whether this text had them before."""
    own = slice(block.first_window[i], block.first_window[i + 1])
    base = block.first_word[i]
    known = np.zeros(block.first_word[i + 1] - base + 1, bool)
    known[single] = True
    at = block.at[own][~known[block.anchor[own] - base]]
    hashes = span_hashes(block.hashes[base:block.first_word[i + 1]], at - base, at - base + words)
    first = np.zeros(len(at), bool)
    first[np.unique(hashes, return_index=True)[1]] = True
    return hashes, at - base, ~first


def _candidates(docs: DataFrame, words: int, anchor_words: int) -> DataFrame:
    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, names, singles = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(3)
        for first, last, data, starts in text_blocks(batch.column(2)):
            block = _Windows(data, starts, words, anchor_words)
            found = []
            for i in np.flatnonzero(np.diff(block.first_window)).tolist():
                hashes, at, again = _open_windows(block, i, _positions(singles, first + i), words)
                new = ~again
                found.append((np.full(new.sum(), first + i), hashes[new], at[new]))
            if found:
                row, hashes, at = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(ids[row]), pa.array(names[row]), pa.array(at.astype(np.int32))],
                    ["window", "id", "doc", "at"])

    last_id = F.lit((1 << 63) - 1)
    return docs.select(F.coalesce("doc_id", last_id).alias("id"), "doc", "text", "single").mapInArrow(
        map_batches(work), "window long, id long, doc long, at int")


def _without_repeats(docs: DataFrame, words: int, anchor_words: int) -> DataFrame:
    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        singles, firsts = batch.column(2), batch.column(3)
        for first, last, data, starts in text_blocks(batch.column(1)):
            block = _Windows(data, starts, words, anchor_words)
            raw = data.tobytes()
            texts, counts, removed, spans = [], np.diff(block.first_word), [], []
            for i in range(last - first):
                tokens = raw[starts[i]:starts[i + 1]].split()
                change = np.zeros(len(tokens) + 1, np.int32)
                if block.first_window[i] < block.first_window[i + 1]:
                    _, at, again = _open_windows(block, i, _positions(singles, first + i), words)
                    earliest = np.zeros(len(tokens) + 1, bool)
                    earliest[_positions(firsts, first + i)] = True
                    gone = at[again | ~earliest[at]]
                    change[gone] += 1
                    change[gone + words] -= 1
                keep = np.cumsum(change)[:-1] == 0
                edges = np.flatnonzero(np.diff(keep, prepend=True, append=True))
                spans.append([{"first": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])])
                removed.append(len(tokens) - int(keep.sum()))
                texts.append(b" ".join(compress(tokens, keep.tolist()) if removed[-1] else tokens))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[first:last], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))),
                 pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "removed", "text"])

    return docs.select("doc_id", "text", "single", "earliest").mapInArrow(
        map_batches(work),
        "doc_id long, n_words long, n_removed long, removed array<struct<first:int,end:int>>, text string")


def remove_repeated_passages(docs: DataFrame, words: int = WINDOW_WORDS, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """``docs(doc_id, text)`` without the words of windows that occur earlier.

    Earlier means in a document with a smaller id, or before in the same document; windows are
    compared as the input has them. Returns for every row ``doc_id, n_words, n_removed``, the
    ``removed`` intervals of word positions, and the remaining words in ``text``, joined by a space.

    A null text has no words. A null id comes after all others. Rows that are copies of each
    other, id included, are one document and get the same result; of rows that share an id but not
    a text, one counts as the earlier. Texts shorter than a window stay as they are. Other columns of
    ``docs`` are ignored.
    """
    named = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))
    single = (_anchors(named, words, anchor_words).groupBy("gram")
              .agg(F.min("doc").alias("doc"), F.max("doc").alias("doc2"), F.min("at").alias("at"), F.max("at").alias("at2"))
              .where("doc = doc2 and at = at2")
              .groupBy("doc").agg(F.collect_list("at").alias("single")))
    known = named.join(single, "doc", "left")
    earliest = (_candidates(known, words, anchor_words).groupBy("window")
                .agg(F.min_by("doc", "id").alias("doc"), F.min_by("at", "id").alias("at"))
                .groupBy("doc").agg(F.collect_list("at").alias("earliest")))
    return _without_repeats(known.join(earliest, "doc", "left"), words, anchor_words)


def repeated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, removed words and a digest of the remaining text for the whole ``documents`` table."""
    docs = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
