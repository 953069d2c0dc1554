"""Near-duplicate documents by HyperMinHash sketches.

A document is the set of its distinct five-word shingles. Two documents are linked when the
Jaccard similarity of their sets reaches the threshold, and linked documents form groups.

1. One pass over the texts reduces every set to 128 registers. The hashes of a set are split
   into 128 buckets; a register keeps the leading-zero count (6 bits) and the 10 bits after the
   leading one of its bucket's smallest hash. An empty bucket borrows the register of another
   one, in an order fixed for that bucket, so that small sets compare like large ones.
2. Sets that are equal are joined into one representative before anything is compared.
3. Four registers make a band of 64 bits. Sets that share a band are candidates: of two sets
   at similarity 0.75, five in a million pairs share none of the 32 bands.
4. Within a band only the best connected member is compared with the others. What this leaves in
   separate groups is then compared across groups, so that no link between groups is lost while
   thousands of copies of one text never make all their pairs.
5. Candidates are confirmed on their full shingle sets, and only confirmed links leave the join. The
   comparison with a centre first drops those whose estimated similarity is far below the threshold.
   The comparison across groups, which has the last word, drops only what cannot reach it: for each of
   1,024 ranges of hashes, a bit tells whether a set has an odd number there, and every unequal bit
   is at least one shingle that only one of the sets has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.links import components, kept, written
from folio.llm.textbytes import (FOLDED_VALUES, find_words, map_batches, mix, span_hashes, text_blocks, window_starts)

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
REGISTERS = 128
BAND_REGISTERS = 4

#: Two different minima give the same register about once in 3 * 2**10 times.
SAME_BY_CHANCE = 1 / 3072
#: Five standard deviations of an estimate from 128 registers at the threshold.
ESTIMATE_SLACK = 0.19

#: Ranges of hashes, as a power of two, for which a bit says whether a set has an odd number of them.
PARITY_BITS = 10

_BUCKET_EDGES = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(57)
#: For every bucket, the order in which it looks at the others when it is empty.
_BORROW_RANK = np.random.default_rng(7).permuted(np.tile(np.arange(REGISTERS, dtype=np.int16), (REGISTERS, 1)), axis=1)


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text; a text of fewer words is one shingle.

    Case is ignored for A-Z. A text without words, or a null one, has an empty set.
    """
    for _, _, data, starts in text_blocks(texts):
        begin, end, first_word = find_words(data, starts)
        hashes = span_hashes(FOLDED_VALUES[data], begin, end)
        windows, first_window = window_starts(first_word, words)
        shingles = span_hashes(hashes, windows, windows + words)
        counts = np.diff(first_word)
        short = np.flatnonzero((counts > 0) & (counts < words))
        alone = dict(zip(short.tolist(), span_hashes(hashes, first_word[short], first_word[short + 1])))
        for i in range(len(counts)):
            if i in alone:
                yield np.array([alone[i]], np.uint64)
            else:
                yield np.unique(shingles[first_window[i]:first_window[i + 1]])


def registers(shingles: np.ndarray) -> np.ndarray:
    """The 128 registers of a non-empty sorted set of 64-bit hashes."""
    first = np.searchsorted(shingles, _BUCKET_EDGES)
    filled = np.diff(np.append(first, len(shingles))) > 0
    rest = shingles[np.minimum(first, len(shingles) - 1)] << np.uint64(7)
    # The exponent of a double is the position of the leading one, but for rounding at the top.
    zeros = np.clip(64 - np.frexp((rest >> np.uint64(11)).astype(np.float64))[1] - 11, 0, 63).astype(np.uint64)
    mantissa = (rest << np.minimum(zeros + np.uint64(1), np.uint64(63))) >> np.uint64(54)
    values = (zeros << np.uint64(10)) | mantissa
    if not filled.all():
        lender = np.where(filled, _BORROW_RANK, REGISTERS).argmin(axis=1)
        values = np.where(filled, values, values[lender])
    return values


def _bands(values: np.ndarray) -> np.ndarray:
    parts = values.reshape(-1, BAND_REGISTERS)
    return (parts << (np.arange(BAND_REGISTERS, dtype=np.uint64) * np.uint64(16))).sum(axis=1, dtype=np.uint64).view(np.int64)


def sketches(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, n_shingles, set_a, set_b, bands)`` for every row of ``docs(doc_id, text)``.

    ``set_a`` and ``set_b`` name the set: equal sets have equal values. ``bands`` holds the
    registers, four to a value; it is null for an empty set.
    """
    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes, names, bands = [], [], []
        for shingles in shingle_sets(batch.column(1), words):
            sizes.append(len(shingles))
            names.append((shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)))
            bands.append(_bands(registers(shingles)) if len(shingles) else None)
        name = np.array(names, np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(name[:, 0]), pa.array(name[:, 1]),
             pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        map_batches(work), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def _parities(shingles: np.ndarray) -> np.ndarray:
    counts = np.bincount((shingles >> np.uint64(64 - PARITY_BITS)).astype(np.int64), minlength=1 << PARITY_BITS)
    return np.packbits((counts & 1).astype(bool)).view(np.int64)


def _sets(docs: DataFrame, words: int) -> DataFrame:
    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        first, found, parities, size = 0, [], [], 0
        for i, shingles in enumerate(shingle_sets(batch.column(1), words)):
            found.append(shingles.view(np.int64))
            parities.append(_parities(shingles))
            size += len(shingles)
            if size > 1 << 18 or i == batch.num_rows - 1:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:i + 1].cast(pa.int64()), pa.array(found, pa.list_(pa.int64())), pa.array(parities, pa.list_(pa.int64()))],
                    ["doc_id", "shingles", "parities"])
                first, found, parities, size = i + 1, [], [], 0

    return docs.select("doc_id", "text").mapInArrow(map_batches(work), "doc_id long, shingles array<long>, parities array<long>")


def estimated_similarity(a: str, b: str) -> Column:
    """Jaccard similarity estimated from two ``bands`` columns, corrected for chance collisions."""
    equal = F.expr(
        f"aggregate(zip_with({a}, {b}, (x, y) -> x ^ y), 0, (n, x) -> n"
        " + if(x & 65535L = 0, 1, 0) + if(shiftright(x, 16) & 65535L = 0, 1, 0)"
        " + if(shiftright(x, 32) & 65535L = 0, 1, 0) + if(shiftright(x, 48) & 65535L = 0, 1, 0))")
    return (equal / REGISTERS - SAME_BY_CHANCE) / (1 - SAME_BY_CHANCE)


def _maybe_similar(one: str, two: str, percent: int) -> Column:
    """Whether two rows of sets can reach the similarity; never false for sets that do."""
    unequal = reduce(add, [F.bit_count(F.col(f"{one}.parities")[i].bitwiseXOR(F.col(f"{two}.parities")[i])) for i in range((1 << PARITY_BITS) // 64)])
    return (100 + percent) * unequal <= (100 - percent) * (F.size(f"{one}.shingles") + F.size(f"{two}.shingles"))


def _similar(one: str, two: str, percent: int) -> Column:
    """Whether two shingle sets, given by columns, reach the similarity."""
    shared = F.size(F.array_intersect(one, two)).cast("long")
    return 100 * shared >= percent * (F.size(one) + F.size(two) - shared)


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Groups of near duplicates among ``docs(doc_id, text)``.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row. ``component_id`` is the
    smallest id of the group, and ``kept`` marks the document that has it. The banding is laid out
    for thresholds of 75 percent and more.

    Documents without words, or with a null text, are linked with nothing. Rows that share an id
    are one document: they are always in one group. A row with a null id is never linked; its
    component is null and it is kept. Other columns of ``docs`` are ignored.
    """
    made = kept(sketches(docs, words))
    sets = made.where("n_shingles > 0 and doc_id is not null")
    of_set = sets.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("rep"))
    # One row for each set; the row of the smallest id brings its registers along.
    reps = sets.join(of_set, ["set_a", "set_b"]).where("doc_id = rep").dropDuplicates(["doc_id", "set_a", "set_b"])

    members = reps.select("doc_id", "n_shingles", "bands", F.posexplode("bands").alias("band", "value"))
    counted = members.groupBy("band", "value").agg(F.count("*").alias("size")).where("size > 1")
    buckets = kept(members.select("doc_id", "band", "value").join(counted, ["band", "value"]))
    weight = buckets.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    centres = (buckets.join(weight, "doc_id").groupBy("band", "value")
               .agg(F.max_by("doc_id", F.struct("weight", -F.col("doc_id"))).alias("centre")))
    stars = (buckets.join(centres, ["band", "value"]).where("doc_id <> centre")
             .select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct())

    # The full sets of all documents that share a band with another one.
    shared = buckets.select("doc_id").distinct()
    full = kept(_sets(docs.select("doc_id", "text").join(shared, "doc_id"), words).join(reps.select("doc_id", "bands"), "doc_id"))
    least = percent / 100 - ESTIMATE_SLACK
    links = kept(
        stars.join(full.select(F.col("doc_id").alias("a"), F.col("bands").alias("bands_a"), F.col("shingles").alias("set_a")), "a")
        .join(full.select(F.col("doc_id").alias("b"), F.col("bands").alias("bands_b"), F.col("shingles").alias("set_b")), "b")
        .where((estimated_similarity("bands_a", "bands_b") >= least) & _similar("set_a", "set_b", percent)).select("a", "b").distinct())
    groups = components(links)

    # Buckets whose members are still in several groups: compare across the groups, where the bucket is.
    placed = (buckets.select("doc_id", "band", "value").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    mixed = placed.groupBy("band", "value").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_members = kept(placed.join(mixed.select("band", "value"), ["band", "value"]).join(full.drop("bands"), "doc_id"))
    one, two = open_members.alias("one"), open_members.alias("two")
    smaller = F.least(F.size("one.shingles"), F.size("two.shingles"))
    larger = F.greatest(F.size("one.shingles"), F.size("two.shingles"))
    more = kept(one.join(two, (F.col("one.band") == F.col("two.band")) & (F.col("one.value") == F.col("two.value"))
                         & (F.col("one.doc_id") < F.col("two.doc_id")) & (F.col("one.component") != F.col("two.component"))
                         & (100 * smaller >= percent * larger) & _maybe_similar("one", "two", percent)
                         & _similar("one.shingles", "two.shingles", percent))
                .select(F.col("one.doc_id").alias("a"), F.col("two.doc_id").alias("b")).distinct())

    # Rows that share an id, with different texts, hold their sets together.
    same_set = sets.join(of_set, ["set_a", "set_b"]).where("doc_id <> rep").select(F.col("doc_id").alias("a"), F.col("rep").alias("b"))
    final = components(links.union(more).union(same_set))
    return (made.join(final.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Rows that repeat a kept id stay, as do rows with a null id.
    """
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(written(dropped, "duplicates"), "doc_id", "left_anti").select(*docs.columns)
