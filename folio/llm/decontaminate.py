"""Finding benchmark items in training texts by the q-gram lemma.

A copy of an item of m characters with at most e edits shares at least m - q + 1 - q * e of its q-grams,
all on diagonals at most e apart. Texts are scanned once: the q-grams that also occur in the benchmark are
counted by item in overlapping bands of diagonals, and a band that reaches the bound of its item is
verified by a banded alignment. Edits up to the budget are therefore never missed.

The benchmark is taken in blocks of bounded size. Each is indexed on its own and scanned against all texts,
so that no task holds more than one block, however large the benchmark is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.links import written
from folio.llm.textbytes import BASE, code_points, map_batches, text_blocks

GRAM = 10
EDIT_SHARE = 0.06
BLOCK_CHARACTERS = 4_000_000
TABLE_BITS = 22
PIECE_PAIRS = 1 << 20

#: The lower-case form of every character of the alphabets that have case, and a space for white space.
_FOLD = np.array([ord(low) if len(low := chr(c).lower()) == 1 else c for c in range(0x2000)], np.uint32)
_FOLD[9:14] = 32


def _folded(points: np.ndarray) -> np.ndarray:
    """Characters in lower case, with all white space as spaces."""
    return np.where(points < len(_FOLD), _FOLD[np.minimum(points, len(_FOLD) - 1)], points)


def _gram_hashes(points: np.ndarray) -> np.ndarray:
    """A hash of the ten characters from each position, built from runs of 1, 2, 4 and 8."""
    one = points.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    two = one[:-1] * BASE + one[1:]
    four = two[:-2] * BASE + two[2:]
    eight = four[:-4] * BASE + four[4:]
    return (eight[:-2] * BASE + two[8:]) * np.uint64(0xD6E8FEB86659FD93)


class BenchmarkIndex:
    """The q-grams of one block of items, with their places, and each item's edit budget and bound."""

    def __init__(self, ids: list[int], texts: list[str], edit_share: float):
        self.ids = ids
        self.items = [_folded(np.frombuffer(t.encode("utf-32-le"), np.uint32)) for t in texts]
        size = np.array([len(x) for x in self.items])
        self.edits = (size * edit_share).astype(np.int64)
        self.bound = np.maximum(size - GRAM + 1 - GRAM * self.edits, 1)
        grams = [_gram_hashes(x) for x in self.items]
        order = np.argsort(flat := np.concatenate(grams), kind="stable")
        item = np.repeat(np.arange(len(texts)), [len(g) for g in grams])[order]
        place = np.concatenate([np.arange(len(g)) for g in grams])[order]
        # Places of one q-gram that are close together, as in a row of dashes, are one entry: the start of their stretch.
        step = self.edits[item] + 1
        entries = np.stack([flat[order].view(np.int64), item, place // step], axis=1)
        first = np.flatnonzero(np.concatenate([[True], (np.diff(entries, axis=0) != 0).any(axis=1)]))
        self.repeated = np.diff(np.append(first, len(entries))) > 1
        self.grams, self.item = flat[order][first], item[first]
        self.place = np.where(self.repeated, (place // step * step)[first], place[first])
        self.seen = np.zeros(1 << TABLE_BITS, bool)
        self.seen[self.grams >> np.uint64(64 - TABLE_BITS)] = True

    def search(self, points: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """``(text, item id, start, end, edits)`` of the copies in a block of texts."""
        if len(points) < GRAM:
            return
        grams = _gram_hashes(points)
        at = np.flatnonzero(self.seen[grams >> np.uint64(64 - TABLE_BITS)])
        low = np.searchsorted(self.grams, grams[at])
        count = np.searchsorted(self.grams, grams[at], "right") - low
        at, low, count = at[count > 0], low[count > 0], count[count > 0]
        if not len(at):
            return
        # A q-gram that is frequent on both sides has very many pairs of places, so they are counted in pieces.
        piece = np.cumsum(count) // PIECE_PAIRS
        cuts = np.flatnonzero(np.diff(piece, prepend=-1, append=piece[-1] + 1))
        counted = [self._shared_by_band(at[i:j], low[i:j], count[i:j], starts, len(points)) for i, j in zip(cuts[:-1], cuts[1:])]
        rows, shared = _summed(np.concatenate([c[0] for c in counted]), np.concatenate([c[1] for c in counted]))
        found: dict[tuple[int, int], int] = {}
        for text, item, band in rows[shared >= self.bound[rows[:, 1]]].tolist():
            step, size = int(self.edits[item]) + 1, len(self.items[item])
            start = band * step - len(points)
            if start < found.get((text, item), -len(points)):
                continue  # the band before has found this copy
            first = max(int(starts[text]), start - step)
            region = points[first:min(int(starts[text + 1]), start + size + 3 * step)]
            edits, end = _best_end(self.items[item], region, start - step - first, 4 * step + 1, int(self.edits[item]))
            if edits <= self.edits[item]:
                found[text, item] = first + end - size // 2
                begin = max(0, end - size)
                yield text, self.ids[item], first + begin - int(starts[text]), first + end - int(starts[text]), edits


    def _shared_by_band(self, at: np.ndarray, low: np.ndarray, count: np.ndarray, starts: np.ndarray,
                        size: int) -> tuple[np.ndarray, np.ndarray]:
        """``(text, item, band)`` and the number of shared q-grams, for q-grams at ``at`` with ``count`` entries from ``low``."""
        entry = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        at, item = np.repeat(at, count), self.item[entry]
        text = np.searchsorted(starts, at, "right") - 1
        band = (at - self.place[entry] + size) // (self.edits[item] + 1)
        # A stretch of places reaches into one more band. Counting too much there costs a check, but loses no copy.
        wide = np.flatnonzero(self.repeated[entry])
        rows = np.stack([np.concatenate([text, text, text[wide]]), np.concatenate([item, item, item[wide]]),
                         np.concatenate([band, band - 1, band[wide] - 2])], axis=1)
        return _summed(rows, np.ones(len(rows), np.int64))


def _summed(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows, in order, with the sum of the counts of each."""
    order = np.lexsort(rows.T[::-1])
    rows = rows[order]
    edge = np.flatnonzero(np.concatenate([[True], (np.diff(rows, axis=0) != 0).any(axis=1)]))
    return rows[edge], np.add.reduceat(counts[order], edge)


def _best_end(item: np.ndarray, region: np.ndarray, lowest: int, width: int, most: int) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into some part of ``region``, and where that part ends.

    An exact copy is found by searching. Otherwise the edit table is built row by row, but only on the ``width``
    diagonals from ``lowest``, where character i of the item meets character i + diagonal of the region. A row
    ends the search when all of it is over ``most``.
    """
    exact = region.tobytes().find(item.tobytes())
    if exact >= 0 and exact % 4 == 0:
        return 0, exact // 4 + len(item)
    diagonals = np.arange(width)
    # Beyond its ends the region has characters that match nothing, which costs as much as leaving out the item's.
    around = np.full(len(item) + width, -1, np.int64)
    known = region[max(lowest, 0):max(lowest + len(around), 0)]
    around[max(-lowest, 0):max(-lowest, 0) + len(known)] = known
    row = np.where(diagonals + lowest >= 0, 0, len(item) + 1)
    for i, character in enumerate(item):
        new = row + (around[i:i + width] != character)
        new[:-1] = np.minimum(new[:-1], row[1:] + 1)
        row = np.minimum.accumulate(new - diagonals) + diagonals
        if row.min() > most:
            return most + 1, 0
    return int(row.min()), min(len(item) + lowest + int(row.argmin()), len(region))


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE,
               block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """``(doc_id, leaks)`` for the rows of ``docs(doc_id, text)`` that contain items of ``benchmark(item_id, text)``.

    A leak is a whole item with at most ``edit_share`` of its characters edited; case and the kind of white
    space don't count. ``leaks`` lists ``item_id``, where the copy starts and ends in the text, and its
    edits. Items that are null or shorter than ten characters say too little to be found and are ignored, as
    are null texts. Repeated rows are searched each for itself; a text found in several blocks of the
    benchmark has a row for each. Other columns of both tables are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.trim("text").alias("text")).where(F.length("text") >= GRAM)
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // block_characters)
    schema = "doc_id long, leaks array<struct<item_id:long,start:int,end:int,edits:int>>"
    parts = [docs.sparkSession.createDataFrame([], schema)]
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).distinct().orderBy("item_id", "text").collect()
        if rows:
            index = BenchmarkIndex([r["item_id"] for r in rows], [r["text"] for r in rows], edit_share)
            parts.append(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(map_batches(_searcher(index)), schema))
    return reduce(DataFrame.union, parts)


def _searcher(index: BenchmarkIndex):
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())]))

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        leaks: dict[int, list[dict]] = {}
        for first, _, data, starts in text_blocks(batch.column(1)):
            points, starts = code_points(data, starts)
            for text, item, start, end, edits in index.search(_folded(points), starts):
                leaks.setdefault(first + text, []).append({"item_id": item, "start": start, "end": end, "edits": edits})
        if leaks:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(list(leaks))), pa.array(list(leaks.values()), kind)], ["doc_id", "leaks"])
    return work


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the ``documents`` table with the benchmark items it contains."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    leaks = find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    items = (leaks.select("doc_id", F.explode("leaks.item_id").alias("item_id"))
             .groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    joined = docs.select("doc_id").join(written(items, "leaks"), "doc_id", "left")
    return joined.select("doc_id", F.col("item_ids").isNotNull().alias("contaminated"),
                         F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item. Rows with a null id stay."""
    leaked = find_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(written(leaked, "contaminated"), "doc_id", "left_anti").select(*docs.columns)
