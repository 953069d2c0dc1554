"""Removal of byte strings that repeat anywhere in a corpus, by suffix sorting.

Every run of 200 bytes of a text is a window. A byte goes when some window over it also starts
elsewhere, in the same text or another one.

Suffixes of a whole corpus cannot be sorted in one place, and most of them need not be:

1. A window's anchor is the run of 64 bytes in it with the smallest hash. Equal windows have equal
   anchors at the same offset, so windows whose anchor occurs once in the corpus cannot repeat. Spark
   counts the anchors, about one for every 69 bytes.
2. Neighbouring windows with the same anchor form a cell, the stretch of text that they cover. Cells
   are grouped by hashes: the inside of a shared passage gives equal cells, all of whose windows
   repeat, and thousands of copies come down to one row.
3. Different cells with one anchor, as at the ends of shared passages, are fetched from the texts, one
   of each kind, and dealt into packs of about equal size. A pack's windows are sorted as suffixes: a
   mergesort whose comparisons find the common part of two suffixes by bisection on prefix hashes. Equal
   windows then are neighbours, which is confirmed on their bytes.
4. An anchor with too many cells for one pack has them sorted in several packs, and what these
   have found meets by two hashes of each distinct window.

What goes back to a text are its unique anchors and unique windows; all other windows repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.textbytes import BYTE_VALUES, map_batches, mix, powers, span_hashes, text_blocks, window_starts

WINDOW_BYTES = 200
ANCHOR_BYTES = 64
PACK_BYTES = 1 << 20

_BLOCK = 1 << 18
#: Hashes share a number with their position, which has the low bits.
_POSITION = np.uint64((1 << 20) - 1)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


def _block_anchors(data: np.ndarray, starts: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First windows of all runs of windows with one anchor, the anchors' positions, and their hashes."""
    at, _ = window_starts(starts, window)
    if not len(at):
        return at, at, np.zeros(0, np.uint64)
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:-1], out=sums[1:])
    hashes = (sums[anchor:] - sums[:-anchor]) * down[:len(data) - anchor + 1] * _SPREAD
    least = (hashes & ~_POSITION) | np.arange(len(hashes), dtype=np.uint64)
    reach, span = window - anchor + 1, 1
    while 2 * span <= reach:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if span < reach:
        least = np.minimum(least[:span - reach], least[reach - span:])
    found = (least[at] & _POSITION).astype(np.int64)
    new = np.flatnonzero(np.diff(found, prepend=-1))
    return at[new], found[new], hashes[found[new]]


def _anchors(texts: pa.Array, window: int, anchor: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of texts as ``(first, last, text, window, anchor, hash)``, positions counting from the start of each text.

    A long text is taken in pieces that overlap, so that each of its windows is in one of them.
    """
    for first, last, data, starts in text_blocks(texts, _BLOCK):
        if len(data) < 2 * _BLOCK:
            at, found, hashes = _block_anchors(data, starts, window, anchor)
            text = np.searchsorted(starts, at, "right") - 1
            yield first, last, text, at - starts[text], found - starts[text], hashes
            continue
        parts = []
        for begin in range(0, len(data) - window + 1, _BLOCK):
            piece = data[begin:begin + _BLOCK + window - 1]
            at, found, hashes = _block_anchors(piece, np.array([0, len(piece)]), window, anchor)
            parts.append((at + begin, found + begin, hashes))
        at, found, hashes = (np.concatenate(x) for x in zip(*parts))
        yield first, last, np.zeros(len(at), np.int64), at, found, hashes


def _anchor_rows(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """``(anchor, doc, at)``: of each block, two places at most for an anchor, which differ if it has any two."""
    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        names = batch.column(0).to_numpy()
        for first, last, text, _, at, hashes in _anchors(batch.column(1), window, anchor):
            doc = names[first:last][text]
            order = np.lexsort((at, doc, hashes))
            hashes, doc, at = hashes[order], doc[order], at[order]
            new = np.diff(hashes, prepend=hashes[:1] + np.uint64(1)) != 0
            end = np.append(new[1:], True)[:len(new)]
            keep = new | end
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[keep].view(np.int64)), pa.array(doc[keep]), pa.array(at[keep].astype(np.int32))], ["anchor", "doc", "at"])

    return docs.select("doc", "text").mapInArrow(map_batches(work), "anchor long, doc long, at int")


def _lists(values: np.ndarray, text: np.ndarray, count: int) -> pa.Array:
    offsets = np.searchsorted(text, np.arange(count + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))


def _with_anchors(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """``docs(doc_id, doc, text)`` with the lists ``windows`` and ``anchors``: where runs of windows start, and their anchors."""
    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for first, last, text, at, found, _ in _anchors(batch.column(2), window, anchor):
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i)[first:last] for i in range(3)), _lists(at, text, last - first), _lists(found, text, last - first)],
                ["doc_id", "doc", "text", "windows", "anchors"])

    return docs.select("doc_id", "doc", "text").mapInArrow(
        map_batches(work), "doc_id long, doc long, text string, windows array<int>, anchors array<int>")


#: A text with its anchors, and those that occur once in the corpus.
_KNOWN = ("doc_id", "doc", "text", "windows", "anchors", "single")


def _numbers(column: pa.Array, row: int) -> np.ndarray:
    """The list in one row as numbers; a null list is empty."""
    values = column[row].values
    return np.zeros(0, np.int64) if values is None else values.to_numpy().astype(np.int64)


def _open_runs(batch: pa.RecordBatch, row: int, size: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, end and anchor of the runs whose anchor occurs elsewhere too.

    The batch has ``windows``, ``anchors`` and ``single`` in its columns 3 to 5.
    """
    first, anchor = _numbers(batch.column(3), row), _numbers(batch.column(4), row)
    open_ = ~np.isin(anchor, _numbers(batch.column(5), row))
    return first[open_], np.append(first[1:], size - window + 1)[:len(first)][open_], anchor[open_]


def _cells(known: DataFrame, window: int, anchor: int) -> DataFrame:
    """``(anchor, cell, size, doc, at)``: hashes of the text under each run of windows that may repeat, and of its anchor.

    If ``known`` has a list ``wanted`` of ``(at, repeated, large)``, these cells come with their bytes and flags instead.
    """
    chosen = "wanted" in known.columns

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        names, rows, size = batch.column(1).to_numpy(), [], 0
        for row in range(batch.num_rows):
            text = memoryview(batch.column(2)[row].as_buffer())
            runs = zip(*(x.tolist() for x in _open_runs(batch, row, len(text), window)))
            flags = {w["at"]: (w["repeated"], w["large"]) for w in batch.column(6)[row].as_py() or ()} if chosen else {}
            for first, end, at in runs:
                if not chosen or first in flags:
                    rows.append((bytes(text[first:end - 1 + window]), at - first, names[row], first, *flags.get(first, (False, False))))
                    size += end - first + window
            if rows and (size > _BLOCK or row == batch.num_rows - 1):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (pa.binary(), pa.int32(), pa.int64(), pa.int32(), pa.bool_(), pa.bool_()))],
                    ["bytes", "offset", "doc", "at", "repeated", "large"])
                rows, size = [], 0

    found = known.select(*_KNOWN, *["wanted"] * chosen).mapInArrow(
        map_batches(work), "bytes binary, offset int, doc long, at int, repeated boolean, large boolean")
    name = F.xxhash64(F.substring("bytes", F.col("offset") + 1, F.lit(anchor))).alias("anchor")
    size = F.length("bytes").alias("size")
    return found.select(name, "*", size) if chosen else found.select(name, F.xxhash64("bytes").alias("cell"), size, "doc", "at")


class Suffixes:
    """Suffixes of a block of bytes, compared over their first ``length`` bytes."""

    def __init__(self, data: np.ndarray, length: int):
        self.data, self.length = data, length
        up, self.down = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * up[:-1], out=self.sums[1:])

    def common(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """The length of the common beginning of each pair of suffixes, by bisection on prefix hashes."""
        shared, step = np.zeros(len(one), np.int64), 1 << self.length.bit_length() - 1
        while step:
            a, b = one + shared, two + shared
            fits = shared + step <= self.length
            far_a, far_b = np.where(fits, a + step, a), np.where(fits, b + step, b)
            equal = (self.sums[far_a] - self.sums[a]) * self.down[a] == (self.sums[far_b] - self.sums[b]) * self.down[b]
            shared += step * (fits & equal)
            step >>= 1
        return shared

    def compare(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 as each suffix of ``one`` comes before, with or behind its partner."""
        shared = self.common(one, two)
        differ = np.minimum(shared, self.length - 1)
        return np.sign(self.data[one + differ].astype(np.int16) - self.data[two + differ])

    def sort(self, at: np.ndarray, group: np.ndarray) -> np.ndarray:
        """The suffixes ``at`` in order within their groups, whose members stand together.

        All groups are merged at once. An element's place in a merged run is its place in its own run and
        the number of elements of the other run before it, found by bisection.
        """
        at = at.copy()
        begin = np.flatnonzero(np.diff(group, prepend=group[:1] - 1))
        size = np.diff(np.append(begin, len(group)))
        run = 1
        while (long := size > run).any():
            count = size[long]
            start = np.repeat(begin[long], count)
            end = start + np.repeat(count, count)
            place = np.arange(len(start)) - np.repeat(np.cumsum(count) - count, count)
            pair = place // (2 * run) * (2 * run)
            late = place - pair >= run
            other = np.minimum(start + pair + np.where(late, 0, run), end)
            low, high = other.copy(), np.minimum(other + run, end)
            own = at[start + place]
            while len(left := np.flatnonzero(low < high)):
                middle = (low[left] + high[left]) // 2
                order = self.compare(at[middle], own[left])
                before = (order < 0) | ((order == 0) & late[left])
                low[left] = np.where(before, middle + 1, low[left])
                high[left] = np.where(before, high[left], middle)
            at[start + pair + (place - pair) - run * late + low - other] = own
            run *= 2
        return at

    def same(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Whether pairs of suffixes are equal: by hash, then byte by byte."""
        equal = self.common(one, two) == self.length
        views = np.lib.stride_tricks.sliding_window_view(self.data, self.length)
        claimed = np.flatnonzero(equal)
        for some in np.array_split(claimed, len(claimed) // 4096 + 1):
            equal[some] = (views[one[some]] == views[two[some]]).all(axis=1)
        return equal


class _SortedWindows:
    """All windows of some cells, sorted; equal ones are neighbours."""

    def __init__(self, cells: pa.Array, anchor: np.ndarray, offset: np.ndarray, window: int):
        starts = np.concatenate([[0], np.cumsum(np.array([len(c.as_buffer()) for c in cells], np.int64))])
        self.data = np.frombuffer(b"".join(c.as_buffer() for c in cells), np.uint8)
        at, first = window_starts(starts, window)
        cell = np.repeat(np.arange(len(cells)), np.diff(first))
        # Only windows with the same anchor at the same offset can be equal.
        distance = offset[cell] - (at - starts[cell])
        order = np.lexsort((distance, anchor[cell]))
        key = np.stack([anchor[cell][order], distance[order]])
        group = np.cumsum(np.append(True, (key[:, 1:] != key[:, :-1]).any(axis=0))) if len(order) else order
        suffixes = Suffixes(self.data, window)
        self.at = suffixes.sort(at[order], group)
        self.cell = np.searchsorted(starts, self.at, "right") - 1
        self.place = self.at - starts[self.cell]
        same = np.zeros(len(self.at) + 1, bool)
        near = np.flatnonzero(group[1:] == group[:-1])
        same[near + 1] = suffixes.same(self.at[near], self.at[near + 1])
        #: The first of its equals; and whether it has any.
        self.first, self.repeated = ~same[:-1], same[:-1] | same[1:]


def _unique_in_pack(cells: pa.Table, window: int) -> pa.RecordBatch:
    """Windows of a pack without equals. Of a large anchor, whose cells are in several packs, each distinct window with its names."""
    cells = cells.combine_chunks().to_batches()[0]
    column = {name: cells.column(name).to_numpy(zero_copy_only=False) for name in ("anchor", "offset", "doc", "at", "repeated", "large")}
    found = _SortedWindows(cells.column("bytes"), column["anchor"], column["offset"], window)
    again = found.repeated | column["repeated"][found.cell]
    large = column["large"][found.cell]

    chosen = np.flatnonzero(~again & ~large)
    chosen = chosen[np.lexsort((found.place[chosen], found.cell[chosen]))]
    cell, place = found.cell[chosen], found.place[chosen]
    new = np.flatnonzero(np.append(True, (np.diff(cell) != 0) | (np.diff(place) != 1))[:len(cell)])
    last = np.append(new[1:], len(cell))[:len(new)] - 1
    doc, first = column["doc"][cell[new]], column["at"][cell[new]] + place[new]

    named = np.flatnonzero(found.first & large)
    at, cell, values = found.at[named], found.cell[named], BYTE_VALUES[found.data]
    own = column["at"][cell] + found.place[named]
    parts = ((doc, span_hashes(values, at, at + window).view(np.int64)), (first, span_hashes(mix(values), at, at + window).view(np.int64)),
             (doc, column["doc"][cell]), (first, own), (first + place[last] - place[new] + 1, own + 1), (np.zeros(len(new), bool), again[named]))
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_())
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)).cast(t) for x, t in zip(parts, kinds)], ["name_a", "name_b", "doc", "first", "end", "again"])


def _unique_windows(cells: DataFrame, window: int, pack_bytes: int) -> DataFrame:
    """``(doc, first, end)``: runs of windows that occur once, among cells that share their anchor with different ones.

    The cells of an anchor stand together, and a pack ends between two anchors, unless there are too many
    cells for one pack: these are spread over the tasks.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            before = np.concatenate([[0], np.cumsum(rows["size"].to_numpy(), dtype=np.int64)])
            anchor, large = rows["anchor"].to_numpy(), rows["large"].to_numpy()
            first = 0
            for end in (np.flatnonzero((np.diff(anchor) != 0) | large[1:]) + 1).tolist():
                if before[end] - before[first] >= pack_bytes:
                    yield _unique_in_pack(rows.slice(first, end - first), window)
                    first = end
            rest = rows.slice(first)
        if rest is not None and rest.num_rows:
            yield _unique_in_pack(rest, window)

    spread = F.when(F.col("large"), F.col("doc")).otherwise(0)
    return (cells.repartition("anchor", spread).sortWithinPartitions("anchor")
            .mapInArrow(work, "name_a long, name_b long, doc long, first int, end int, again boolean")
            .groupBy("name_a", "name_b").agg(F.count("*").alias("places"), F.max("again").alias("again"), F.min("doc").alias("doc"),
                                             F.min("first").alias("first"), F.min("end").alias("end"))
            .where("places = 1 and not again").select("doc", "first", "end"))


def _without_repeats(known: DataFrame, window: int) -> DataFrame:
    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes, removed, spans, texts = [], [], [], []
        for row in range(batch.num_rows):
            raw = batch.column(2)[row].as_buffer().to_pybytes()
            first, end, _ = _open_runs(batch, row, len(raw), window)
            sizes.append(len(raw))
            if not len(first):
                removed.append(0)
                spans.append([])
                texts.append(raw)
                continue
            change = np.zeros(len(raw) + 1, np.int32)
            change[first] += 1
            np.subtract.at(change, end, 1)
            if (unique := batch.column(6)[row].values) is not None:
                np.subtract.at(change, unique.field("first").to_numpy(), 1)
                np.add.at(change, unique.field("end").to_numpy(), 1)
            repeats = np.concatenate([np.zeros(window, np.int64), np.cumsum(np.cumsum(change[:-1]) > 0)])
            keep = repeats[window:] == repeats[:-window]
            edges = np.flatnonzero(np.diff(~keep, prepend=False, append=False))
            spans.append([{"first": a, "end": b} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())])
            removed.append(len(raw) - int(keep.sum()))
            texts.append(np.frombuffer(raw, np.uint8)[keep].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))), pa.array(texts, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "removed", "rest"])

    return known.select(*_KNOWN, "unique").mapInArrow(
        map_batches(work), "doc_id long, n_bytes long, n_removed long, removed array<struct<first:int,end:int>>, rest binary")


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES, anchor: int = ANCHOR_BYTES, pack_bytes: int = PACK_BYTES) -> DataFrame:
    """``docs(doc_id, text)`` without the bytes of ``window``-byte strings that occur more than once.

    Texts are taken as UTF-8. Strings are compared as the input has them, overlapping ones
    included, and all their occurrences go. Returns for every row ``doc_id, n_bytes, n_removed``, the
    ``removed`` intervals of byte positions, and the remaining bytes in ``rest``; these need not be valid
    UTF-8, as an interval can end within a character.

    A null text has no bytes; texts shorter than a window stay as they are. Rows that are copies of each
    other, id included, are one document and get the same result. Other columns of ``docs`` are ignored.
    ``anchor`` has to be shorter than ``window``; ``pack_bytes`` bounds what a task sorts at once.
    """
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    single = (_anchor_rows(named, window, anchor).groupBy("anchor")
              .agg(F.min("doc").alias("doc"), F.max("doc").alias("doc2"), F.min("at").alias("at"), F.max("at").alias("at2"))
              .where("doc = doc2 and at = at2")
              .groupBy("doc").agg(F.collect_list("at").alias("single")))
    known = _with_anchors(named, window, anchor).join(single, "doc", "left")
    cells = (_cells(known, window, anchor).groupBy("anchor", "cell", "size")
             .agg(F.min("doc").alias("doc"), F.min_by("at", "doc").alias("at"),
                  ((F.min("doc") != F.max("doc")) | (F.min("at") != F.max("at"))).alias("repeated")))
    anchors = (cells.groupBy("anchor").agg(F.count("*").alias("cells"), F.sum("size").alias("bytes"), F.min("repeated").alias("known"))
               .where("cells > 1 and not known").select("anchor", (F.col("bytes") > pack_bytes).alias("large")))
    wanted = cells.join(anchors, "anchor").groupBy("doc").agg(F.collect_list(F.struct("at", "repeated", "large")).alias("wanted"))
    # A left join keeps the plan of the texts as it is elsewhere, and Spark shuffles them once for all three uses.
    unique = (_unique_windows(_cells(known.join(wanted, "doc", "left"), window, anchor), window, pack_bytes)
              .groupBy("doc").agg(F.collect_list(F.struct("first", "end")).alias("unique")))
    return _without_repeats(known.join(unique, "doc", "left"), window)


def repeated_byte_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes, removed bytes and intervals, and a digest of what remains, for the whole ``documents`` table."""
    made = remove_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return made.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("rest", 256).alias("kept_sha256"))
