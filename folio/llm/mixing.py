"""Mixing the sources of a corpus to target weights by Sainte-Laguë apportionment.

The mix is as large as the corpus. It is dealt out in equal blocks of words: each block goes to the
source with the highest quotient of its target and the odd number after twice its blocks. A
source's documents are spread over shards of about equal size by a seeded hash, and the source's
blocks are apportioned among its shards by the same rule. Within a shard, documents lie end to end in
seeded order; the mix takes whole passes over the shard, and then blocks from its beginning.

So a row for each shard describes the whole mix: the number of passes, and the document within which
the last one ends. Texts look up their shard's row and need not be shuffled while those rows, one for
a million words, are small enough to broadcast. The driver sees one row for each source.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.llm.links import kept, written

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 32
SHARD_WORDS = 1_000_000
WORD = r"[^\x20\x09-\x0D]+"


def capped_targets(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Share the sum of ``sizes`` by weight, none above ``most`` times its size; the excess is shared again."""
    left, open_ = float(sum(sizes)), set(range(len(sizes)))
    targets = [0.0] * len(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
            left -= targets[i]
        open_ = open_ - full if full else set()
    return targets


def sainte_lague(votes: Sequence[float], seats: int) -> list[int]:
    """Allocate ``seats`` one by one to the highest quotient ``votes / (2 * seats so far + 1)``.

    The seats that every allocation contains are given at once; ties go to the earlier party.
    """
    total, n = sum(votes), len(votes)
    if total <= 0:
        return [0] * n
    given = [int(max(0, seats - n) * v / total) for v in votes]
    queue = [(-v / (2 * g + 1), i) for i, (v, g) in enumerate(zip(votes, given))]
    heapq.heapify(queue)
    for _ in range(seats - sum(given)):
        i = queue[0][1]
        given[i] += 1
        heapq.heapreplace(queue, (-votes[i] / (2 * given[i] + 1), i))
    return given


def _place(seed: int) -> tuple[Column, Column]:
    """A document's shard, given the number of ``shards``, and its place in the shard's order."""
    return F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.col("shards")).alias("shard"), F.xxhash64("doc_id", F.lit(seed)).alias("place")


def _word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _dealt(docs: DataFrame, weights: Sequence[float], most: int, block_words: int, shard_words: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Sources with their targets and numbers of shards, and documents with what the mix takes from them.

    A document has the whole ``passes`` over its shard, the ``rest`` of words that the last one takes from it, and in
    ``start`` the words that lie before the document.
    """
    sizes = kept(docs.select("doc_id", "source", _word_count("text").alias("size")))
    totals = {r["source"]: r["words"] for r in sizes.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    words = [totals[s] for s in names]
    targets = capped_targets(words, [float(weights[i % len(weights)]) for i in range(len(names))], most)
    blocks = sainte_lague(targets, round(sum(words) / block_words))
    plan = docs.sparkSession.createDataFrame(
        [(s, w, t, b, max(1, w // shard_words)) for s, w, t, b in zip(names, words, targets, blocks)],
        "name string, source_size long, target double, blocks long, shards long")

    def apportioned(shards: pa.Table) -> pa.Table:
        shards = shards.sort_by("shard")
        words = shards["words"].to_pylist()
        quotas = [min(g * block_words, most * w) for g, w in zip(sainte_lague(words, shards["blocks"][0].as_py()), words)]
        return pa.table({"of": shards["name"], "shard": shards["shard"], "words": shards["words"], "quota": pa.array(quotas, pa.int64())})

    dealt = sizes.join(plan, F.col("source").eqNullSafe(F.col("name"))).select("*", *_place(seed))
    quotas = (dealt.groupBy("name", "shard", "blocks").agg(F.sum("size").alias("words")).groupBy("name")
              .applyInArrow(apportioned, "of string, shard long, words long, quota long"))
    before = F.sum("size").over(Window.partitionBy("source", "shard").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1))
    dealt = dealt.withColumn("start", F.coalesce(before, F.lit(0)))
    passes = F.when(F.col("words") > 0, F.floor(F.col("quota") / F.col("words"))).otherwise(0).cast("long")
    quotas = quotas.select("of", F.col("shard").alias("of_shard"), passes.alias("passes"), (F.col("quota") - passes * F.col("words")).alias("rest"))
    return plan, dealt.join(quotas, F.col("name").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("of_shard")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MAX_REPEATS, block_words: int = BLOCK_WORDS,
                shard_words: int = SHARD_WORDS, seed: int = 17) -> DataFrame:
    """How many words a mix takes from each of ``docs(doc_id, text, source)``.

    Sources in the order of their code points, null last, have the ``weights`` in turn. They share
    as many words as the corpus has; no target exceeds ``most`` times its source. Returns for every
    row ``doc_id, source, size, source_size, target, taken``: its words, those of its source, the
    source's target, and the words taken, repeats counted, at most ``most`` times its size.

    A null text has no words, and nothing is taken from it. Repeated rows count each for itself. The
    same input gives the same mix. Other columns of ``docs`` are ignored.
    """
    _, dealt = _dealt(docs, weights, most, block_words, shard_words, seed)
    last = F.greatest(F.least(F.col("rest") - F.col("start"), F.col("size")), F.lit(0))
    return dealt.select("doc_id", "source", "size", "source_size", "target", (F.col("passes") * F.col("size") + last).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MAX_REPEATS, block_words: int = BLOCK_WORDS,
                    shard_words: int = SHARD_WORDS, seed: int = 17) -> DataFrame:
    """The documents of the mix: a row for every pass over a document, numbered from 1 in ``copy``.

    The last pass over a shard ends within a document, which then comes with its first words only. Columns are
    those of ``docs`` and ``copy``, which replaces a column of that name; ``n_chars`` follows the text.
    Rows that share an id, or have none, are treated alike where the last pass ends.
    """
    plan, dealt = _dealt(docs, weights, most, block_words, shard_words, seed)
    ends = written(dealt.where("start <= rest and rest < start + size").select(
        "of", "of_shard", "passes", F.col("place").alias("end_place"), F.col("doc_id").alias("end_id"), F.expr("rest - start").alias("end_words")), "mix")

    page = docs.select("doc_id", "source", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("page"))
    page = page.join(written(plan.select("name", "shards"), "mix-sources"), F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "name", "page", _word_count("text").alias("size"), *_place(seed)).where("size > 0")
    page = page.join(ends, F.col("name").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("of_shard")))
    last = (F.when(F.col("doc_id").eqNullSafe(F.col("end_id")), F.least("end_words", "size"))
            .when(F.struct("place", "doc_id") < F.struct("end_place", "end_id"), F.col("size")).otherwise(0))
    copies = F.explode(F.sequence(F.lit(1), F.col("passes").cast("int") + 1)).alias("copy")
    passes = page.select("page", "size", "passes", last.alias("last"), copies).where("copy <= passes or last > 0")
    words = F.when(F.col("copy") <= F.col("passes"), F.col("size")).otherwise(F.col("last")).cast("int")
    # A piece is a word with the separators behind it; separators before the first word are a piece of their own.
    pieces = F.split("page.text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    led = F.regexp_like("page.text", F.lit(r"\A[\x20\x09-\x0D]")).cast("int")
    text = F.when(words < F.col("size"), F.array_join(F.slice(pieces, F.lit(1), words + led), "")).otherwise(F.col("page.text"))
    passes = passes.select("page", "copy", text.alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return passes.select(*[new.get(c, F.col(f"page.`{c}`")).alias(c) for c in docs.columns if c != "copy"], "copy")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of the whole ``documents`` table."""
    mix = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")
