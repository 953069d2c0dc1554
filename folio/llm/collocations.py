"""Phrases whose words belong together, by dynamic itemset counting.

Phrases of up to four words are counted per language, but a longer phrase only once both of its
shorter parts, without its last and without its first word, are known to be frequent. Most of the
word sequences of a corpus are rare, and few of them are ever counted.

The texts are dealt into shards that are scanned in turn, again and again. Counting does not wait for a
whole pass: after every shard, phrases that have reached the threshold so far open the phrases made of
them, which are counted from the next shard on until they have gone one full cycle. So each count
covers every shard once, wherever it began, and all lengths are counted in the same scans.

Which phrases are frequent, and since which step, is told to the tasks by a table of fixed size, with a
slot for each value of a short hash. Two phrases in one slot can open phrases that are not due; that costs
work but changes no count, as a slot never changes once it is set. The counts themselves stay in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.llm.links import written
from folio.llm.textbytes import FOLDED_VALUES, WORD_BYTES, find_words, map_batches, mix, span_hashes, text_blocks
from folio.session import fresh_dir

MIN_COUNT = 30
MAX_WORDS = 4
SHARDS = 3
BEST = 2000
#: A phrase is dropped if a longer one around it has this share of its occurrences.
ABSORBED_PERCENT = 80
UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 2_000_000
#: Slots of the table of frequent phrases, as a power of two.
SLOT_BITS = 24

_PIECE_ENDS = np.zeros(256, bool)
_PIECE_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True
_PHRASE_BYTES = WORD_BYTES & ~_PIECE_ENDS
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BITMAP_BITS = 32768


def _slots(phrases: np.ndarray) -> np.ndarray:
    return (phrases & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)


class _Phrases:
    """The phrases of a block of texts: for each length, a hash for every word that starts one."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, languages: np.ndarray, longest: int):
        self.begin, self.end, first_word = find_words(data, starts, _PHRASE_BYTES)
        self.text = np.repeat(np.arange(len(starts) - 1), np.diff(first_word))
        piece = np.cumsum(_PIECE_ENDS[data])[self.begin] if len(self.begin) else self.begin
        joined = (self.text[1:] == self.text[:-1]) & (piece[1:] == piece[:-1])
        words = np.concatenate([np.zeros(0, np.uint64), *self._word_hashes(data)])
        words = mix(words + languages[self.text])
        at = np.arange(len(words))
        self.hashes, self.whole = {1: span_hashes(words, at, at + 1)}, {1: np.ones(len(words), bool)}
        for n in range(2, longest + 1):
            at = np.arange(max(len(words) - n + 1, 0))
            self.hashes[n] = span_hashes(words, at, at + n)
            self.whole[n] = self.whole[n - 1][:len(at)] & joined[n - 2:][:len(at)]

    def _word_hashes(self, data: np.ndarray, size: int = 1 << 20) -> Iterator[np.ndarray]:
        first = 0
        while first < len(self.begin):
            last = max(first + 1, int(np.searchsorted(self.end, self.begin[first] + size)))
            base = self.begin[first]
            yield span_hashes(FOLDED_VALUES[data[base:self.end[last - 1]]], self.begin[first:last] - base, self.end[first:last] - base)
            first = last


def _count_step(shard: DataFrame, since, step: int, shards: int, longest: int) -> DataFrame:
    """``(phrase, n)``: occurrences in a shard of all phrases that are open at this step.

    The empty phrase of a language, whose hash is the language's, occurs with every word.
    """
    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        table, languages = since.value, batch.column(0).to_numpy().view(np.uint64)
        for first, last, data, starts in text_blocks(batch.column(1)):
            found = _Phrases(data, starts, languages[first:last], longest)
            seen = [languages[first:last][found.text], found.hashes[1]] if step <= shards else []
            for n in range(2, longest + 1):
                parts = table[_slots(found.hashes[n - 1])]
                one, two = parts[:-1], parts[1:]
                begun = np.maximum(one, two)[:len(found.hashes[n])].astype(np.int64)
                due = (np.minimum(one, two)[:len(begun)] > 0) & (begun <= step) & (step < begun + shards)
                seen.append(found.hashes[n][due & found.whole[n]])
            phrases, counts = np.unique(np.concatenate(seen), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(phrases.view(np.int64)), pa.array(counts, pa.int64())], ["phrase", "n"])

    counted = shard.select("language", "text").mapInArrow(map_batches(work), "phrase long, n long")
    return counted.groupBy("phrase").agg(F.sum("n").alias("n"))


def _filled_slots(phrases: DataFrame) -> np.ndarray:
    """A flag for every slot that one of the phrases has; of fixed size, however many there are."""
    slot = F.col("phrase").bitwiseAND(F.lit((1 << SLOT_BITS) - 1))
    maps = (phrases.select(F.bitmap_bucket_number(slot).alias("part"), F.bitmap_bit_position(slot).alias("bit"))
            .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    filled = np.zeros((1 << SLOT_BITS) + _BITMAP_BITS, bool)
    for part, bits in maps:
        # Bucket 0 has slot 0 only; bucket k the slots from (k - 1) * 32768 + 1 on.
        flags = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little").astype(bool)
        begin = (part - 1) * _BITMAP_BITS + 1 if part else 0
        filled[begin:begin + _BITMAP_BITS] |= flags[:len(filled) - begin]
    return filled[:1 << SLOT_BITS]


def _in_slots(counts: DataFrame, slots) -> DataFrame:
    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield batch.filter(pa.array(slots.value[_slots(batch.column(0).to_numpy().view(np.uint64))] > 0))

    return counts.mapInArrow(map_batches(work), "phrase long, n long")


def _frequent(counts: list[DataFrame], slots, least: int) -> DataFrame:
    """``(phrase, n)`` for phrases with ``least`` occurrences in all the tables, of those in the slots."""
    together = _in_slots(reduce(DataFrame.union, counts), slots)
    return together.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _second_slots(phrases: np.ndarray) -> np.ndarray:
    return _slots(phrases >> np.uint64(SLOT_BITS))


def _names(texts: DataFrame, wanted, longest: int) -> DataFrame:
    """``(phrase, language, text)`` of the phrases of two words and more that are in both of the wanted slots."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, (one, two) = np.zeros(0, np.uint64), wanted.value
        for batch in batches:
            languages = batch.column(0).to_numpy().view(np.uint64)
            for first, last, data, starts in text_blocks(batch.column(1)):
                found = _Phrases(data, starts, languages[first:last], longest)
                raw, phrases, places, words = data.tobytes().translate(_FOLD), [], [], []
                for n in range(2, longest + 1):
                    hashes = found.hashes[n]
                    at = np.flatnonzero(found.whole[n] & one[_slots(hashes)])
                    at = at[two[_second_slots(hashes[at])]]
                    new, index = np.unique(hashes[at], return_index=True)
                    fresh = ~np.isin(new, known)
                    known = np.union1d(known, new[fresh])
                    phrases.append(new[fresh])
                    places.append(at[index[fresh]])
                    words += [b" ".join(raw[a:b] for a, b in zip(found.begin[i:i + n].tolist(), found.end[i:i + n].tolist())) for i in places[-1].tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(phrases).view(np.int64)), pa.array(languages[first:last][found.text[np.concatenate(places)]].view(np.int64)),
                     pa.array(words, pa.binary()).cast(pa.string())], ["phrase", "language", "text"])

    return texts.select("language", "text").mapInArrow(work, "phrase long, language long, text string").dropDuplicates(["phrase"])


def _named(texts: DataFrame, totals: DataFrame, longest: int) -> DataFrame:
    """``totals`` with the language and the words of each phrase of two words and more.

    Most phrases are found in a sixteenth of the texts; the others are looked for in the rest.
    """
    spark = texts.sparkSession
    left, named = totals, []
    for part in (F.col("part") == 0, F.col("part") > 0):
        second = left.select(F.shiftrightunsigned("phrase", SLOT_BITS).alias("phrase"))
        wanted = spark.sparkContext.broadcast((_filled_slots(left), _filled_slots(second)))
        named.append(written(_names(texts.where(part), wanted, longest).join(left, "phrase"), "phrase-names"))
        wanted.destroy()
        left = left.join(named[-1], "phrase", "left_anti")
    return named[0].union(named[1])


def _with_parts(phrases: DataFrame, longest: int) -> DataFrame:
    """Add ``cuts``, the hashes of both parts for each place to cut a phrase, and ``inside``, those of all shorter phrases of two words and more."""
    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        languages = batch.column(1).to_numpy().view(np.uint64)
        for first, last, data, starts in text_blocks(batch.column(2)):
            found = _Phrases(data, starts, languages[first:last], longest)
            hashes = {n: h.view(np.int64).tolist() for n, h in found.hashes.items()}
            begin = np.searchsorted(found.text, np.arange(last - first + 1)).tolist()
            spans = [(i, end - i) for i, end in zip(begin, begin[1:])]
            cuts = [[{"head": hashes[k][i], "tail": hashes[n - k][i + k]} for k in range(1, n)] for i, n in spans]
            inside = [[h for k in range(2, n) for h in hashes[k][i:i + n - k + 1]] for i, n in spans]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i)[first:last] for i in range(4)), pa.array(cuts, pa.list_(pa.struct([("head", pa.int64()), ("tail", pa.int64())]))),
                 pa.array(inside, pa.list_(pa.int64()))], ["phrase", "language", "text", "n", "cuts", "inside"])

    return phrases.select("phrase", "language", "text", "n").mapInArrow(
        map_batches(work), "phrase long, language long, text string, n long, cuts array<struct<head:long,tail:long>>, inside array<long>")


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = MAX_WORDS, shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases of ``docs(text, lang)`` and all frequent counts.

    The first table has ``phrase, language, text, n, cuts, inside`` for every phrase of 2 to ``longest`` words with
    ``min_count`` occurrences in its language; the second ``phrase, n`` for these, for single words and for the
    languages themselves, whose count is that of their words. Languages are named by their hash.
    """
    spark = docs.sparkSession
    lang = F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE))
    path = fresh_dir(spark, "phrase-shards")
    row = F.monotonically_increasing_id()
    (docs.select(F.xxhash64(lang).alias("language"), F.coalesce("text", F.lit("")).alias("text"), F.pmod(row, F.lit(shards)).cast("int").alias("shard"),
                 F.pmod(F.floor(row / shards), F.lit(16)).cast("int").alias("part"))
     .write.partitionBy("shard").parquet(path))
    texts = spark.read.schema("language long, text string, part int, shard int").parquet(path)

    # A phrase with min_count occurrences has its share of them in some shard.
    share = -(-min_count // shards)
    since, hopeful = np.zeros(1 << SLOT_BITS, np.uint8), np.zeros(1 << SLOT_BITS, bool)
    counts, step, end = [], 1, shards
    while step <= end:
        known = spark.sparkContext.broadcast(since)
        counts.append(written(_count_step(texts.where(F.col("shard") == (step - 1) % shards), known, step, shards, longest), f"phrase-counts-{step}"))
        hopeful |= _filled_slots(counts[-1].where(F.col("n") >= share))
        maybe = spark.sparkContext.broadcast(hopeful)
        new = _filled_slots(_frequent(counts[-shards:], maybe, min_count)) & (since == 0)
        known.destroy()
        maybe.destroy()
        step += 1
        if new.any():
            since = np.where(new, np.uint8(step), since)
            end = min(step + shards - 1, longest * shards)
    known = spark.sparkContext.broadcast(since)
    totals = written(_frequent(counts, known, min_count), "phrase-totals")
    known.destroy()
    return written(_with_parts(_named(texts, totals, longest), longest), "phrases"), totals


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = MAX_WORDS, best: int = BEST, shards: int = SHARDS) -> DataFrame:
    """The ``best`` phrases of each language of ``docs(text, lang)``.

    Upper-case A-Z count as lower-case. Texts are split into pieces at ``. , ; : ! ?`` and line ends, and pieces at
    spaces and tabs into words; a phrase lies within a piece. Candidates have 2 to ``longest`` words and ``min_count``
    occurrences, overlapping ones included. Cut in two, a phrase scores twice its own count over the sum of
    the counts of both parts, in millionths; the lowest score of all cuts holds, of equal ones that of the
    first cut. Candidates go if a longer one around them has 80 percent of their occurrences.

    Returns ``lang, rank, phrase, a, l, r, n, score``: the phrase's count, those of its parts, all words of the
    language, and the score. Ties are ranked by count, then by phrase. A null language is ``und``, a null
    text is empty, and repeated rows count each for itself. Other columns of ``docs`` are ignored.
    """
    phrases, totals = count_phrases(docs, min_count, longest, shards)

    def counted(name: str, count: str) -> DataFrame:
        return totals.select(F.col("phrase").alias(name), F.col("n").alias(count))

    around = phrases.select(F.explode("inside").alias("phrase"), "n").groupBy("phrase").agg(F.max("n").alias("around"))
    free = (phrases.join(around, "phrase", "left").where(F.coalesce(100 * F.col("around") < ABSORBED_PERCENT * F.col("n"), F.lit(True)))
            .select("phrase", "language", "text", F.col("n").alias("a"), F.posexplode("cuts").alias("k", "cut")))
    score = F.expr(f"cast(cast({SCORE_SCALE} as decimal(10,0)) * cast(a as decimal(19,0)) div (l + r) as long)")
    scored = (free.select("*", "cut.*").join(counted("head", "l"), "head").join(counted("tail", "r"), "tail")
              .groupBy("phrase", "language", "text", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("language", F.col("text").alias("phrase"), "a", "cut.l", "cut.r", "cut.score"))
    order = Window.partitionBy("language").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    names = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang")).distinct().withColumn("language", F.xxhash64("lang"))
    return (ranked.join(names.join(counted("language", "n"), "language"), "language")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of each language of the whole ``documents`` table."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
