"""Fill-in-middle training texts: a middle part moves behind the text around it.

A text is cut at two random places between its units, which are runs of ASCII letters and single
other characters. So no word is split and a text of any script has places to cut. The cuts are drawn
from a hash of the document's id, so that every run cuts alike.

The bytes of a block of texts fall into four classes, kept in a wavelet matrix. Its ranks count the
bytes of a class before a position; added up they count units or characters. A cut behind a given
number of units is found by bisection on those counts, for all texts of the block at once, and the
matrix takes about half a byte for each byte of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.textbytes import map_batches, text_blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
SEED = 1

#: Classes of bytes. A unit starts at the last two; a character has one byte of the last three.
CONTINUATION, LETTER, FIRST_LETTER, OTHER = range(4)

_ASCII_LETTERS = np.zeros(256, bool)
_ASCII_LETTERS[65:91] = _ASCII_LETTERS[97:123] = True
_ALL = np.uint64(2**64 - 1)


class WaveletMatrix:
    """Ranks over a sequence of small numbers, a row of bits for each binary digit."""

    def __init__(self, symbols: np.ndarray, digits: int):
        self.rows = []
        for digit in reversed(range(digits)):
            ones = (symbols >> digit & 1).astype(bool)
            packed = np.zeros((len(ones) // 64 + 1) * 8, np.uint8)
            packed[:(len(ones) + 7) // 8] = np.packbits(ones, bitorder="little")
            words = packed.view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.rows.append((digit, words, before, len(ones) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, positions: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each position."""
        first, end = np.zeros_like(positions), positions
        for digit, words, before, zeros in self.rows:
            ones = [before[at >> 6] + np.bitwise_count(words[at >> 6] & ~(_ALL << (at & 63).astype(np.uint64))) for at in (first, end)]
            first, end = (zeros + ones[0], zeros + ones[1]) if symbol >> digit & 1 else (first - ones[0], end - ones[1])
        return end - first


class _Units:
    """The units and characters of a block of texts, counted up to any position."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        letters = _ASCII_LETTERS[data]
        inside = np.zeros(len(data), bool)
        inside[1:] = letters[1:] & letters[:-1]
        inside[starts[:-1][starts[:-1] < len(data)]] = False
        classes = np.where((data & 0xC0) == 0x80, CONTINUATION, OTHER).astype(np.uint8)
        classes[letters] = FIRST_LETTER
        classes[inside] = LETTER
        self.matrix = WaveletMatrix(classes, 2)
        self.starts, self.ends = starts[:-1], starts[1:]

    def before(self, positions: np.ndarray) -> np.ndarray:
        """Units that start before each position."""
        return self.matrix.rank(FIRST_LETTER, positions) + self.matrix.rank(OTHER, positions)

    def characters(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self.before(end) - self.before(first) + self.matrix.rank(LETTER, end) - self.matrix.rank(LETTER, first)

    def cut(self, units: np.ndarray) -> np.ndarray:
        """Where each text has to be cut to have ``units`` units before the cut."""
        most = self.before(self.starts) + units
        low, high = self.starts, self.ends
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = self.before(middle) <= most
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low


def _rearranged(docs: DataFrame) -> DataFrame:
    """Cut the texts of ``docs(doc_id, text, form, one, two)`` and put their parts in order."""
    prefix, suffix, middle = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        forms = np.array(batch.column(2).to_pylist(), object)
        draws = [batch.column(i).to_numpy() for i in (3, 4)]
        for first, last, data, starts in text_blocks(batch.column(1)):
            units = _Units(data, starts)
            n = units.before(units.ends) - units.before(units.starts)
            drawn = [draw[first:last] % (n + 1) for draw in draws]
            one, two = units.cut(np.minimum(*drawn)), units.cut(np.maximum(*drawn))
            form, raw, texts = forms[first:last], data.tobytes(), []
            for kind, a, b, c, d in zip(form, starts[:-1].tolist(), one.tolist(), two.tolist(), starts[1:].tolist()):
                if kind == "psm":
                    texts.append(b"".join((prefix, raw[a:b], suffix, raw[c:d], middle, raw[b:c])))
                elif kind == "spm":
                    texts.append(b"".join((suffix, raw[c:d], prefix, raw[a:b], middle, raw[b:c])))
                else:
                    texts.append(raw[a:d])
            plain = form == "plain"
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[first:last].cast(pa.int64()), pa.array(n, pa.int64()), pa.array(form, pa.string()),
                 pa.array(units.characters(units.starts, one), pa.int64(), mask=plain), pa.array(units.characters(one, two), pa.int64(), mask=plain),
                 pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"])

    return docs.mapInArrow(map_batches(work), "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string")


def fill_in_middle(docs: DataFrame, plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
                   seed: int = SEED) -> DataFrame:
    """Fill-in-middle texts of ``docs(doc_id, text)``.

    Returns for every row ``doc_id``, the number ``n`` of units, the ``form``, the characters of the
    prefix and of the middle, and the new ``text``. In form ``psm`` the text is ``<P>`` prefix ``<S>`` suffix
    ``<M>`` middle, in form ``spm`` it is ``<S>`` suffix ``<P>`` prefix ``<M>`` middle. ``plain`` texts stay as they
    are and have null in place of the two lengths: ``plain_percent`` of all, empty texts, and
    texts that contain one of the marks, as their parts could not be told apart. Of the others,
    ``suffix_first_percent`` are ``spm``.

    A null text counts as empty. Rows with the same id draw the same numbers; a null id draws like an empty
    one. Other columns of ``docs`` are ignored.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    one, two, three, four = (F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    text = F.coalesce("text", F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when((text == "") | marked | (three % 100 >= 100 - plain_percent), "plain")
            .when(four % 100 < suffix_first_percent, "spm").otherwise("psm"))
    return _rearranged(docs.select("doc_id", text.alias("text"), form.alias("form"), one.alias("one"), two.alias("two")))


def restored(text: Column | str, form: Column | str) -> Column:
    """The original text, put together from a fill-in-middle text and its form."""
    text, form = (F.col(c) if isinstance(c, str) else c for c in (text, form))
    around = F.substring_index(text, MIDDLE, 1)
    middle = F.substring_index(text, MIDDLE, -1)

    def parts(mark: str) -> tuple[Column, Column]:
        return F.substr(F.substring_index(around, mark, 1), F.lit(4)), F.substring_index(around, mark, -1)

    prefix, suffix = parts(SUFFIX)
    last, first = parts(PREFIX)
    return F.when(form == "psm", F.concat(prefix, middle, suffix)).when(form == "spm", F.concat(first, middle, last)).otherwise(text)


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, form and digests of the fill-in-middle text and of the text restored from it, for the whole ``documents`` table."""
    made = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("text").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(restored("text", "form").cast("binary"), 256).alias("restored_sha256"))
