"""Personal data in texts: fixed patterns, and a semi-Markov random field for what they miss.

E-mail addresses, IP addresses, payment cards and phone numbers that follow the usual patterns are found by
those patterns. The rest of each text is cut into short runs of tokens with digits or an @ sign, and the
words beside an @ sign. A semi-Markov conditional random field divides every run into segments of up to five tokens and gives each one a
kind, or none; features look at a segment as a whole, such as the lengths of its digit groups or its card
checksum. Boundaries and kinds are chosen together by dynamic programming.

Nobody has to label data: the field learns from a bounded sample of what the patterns found, rewritten in
other notations, against the tokens that they rejected.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.samples import drawn
from folio.llm.textbytes import map_batches, text_blocks

KINDS = ("email", "ip", "card", "phone")
MAX_TOKENS = 5
MAX_TRAINING_TEXTS = 2_000
#: How often each found value is rewritten for training.
NOTATIONS = 3
LEAST_MARGIN = 2.0

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NAMED_DOMAIN = re.compile(r"\s*(?:[A-Za-z0-9-]+\.)+[A-Za-z][A-Za-z0-9-]+[^\sA-Za-z0-9]*")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match never starts within a run of digits, so looking behind only saves time.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"\S+")
_TRIM = re.compile(r"[+(]?[A-Za-z0-9](?:.*[A-Za-z0-9])?", re.S)
_PERSONAL_BYTES = np.isin(np.arange(256), np.frombuffer(b"0123456789@", np.uint8))

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by kind and then start; each kind's matches don't overlap."""
    found: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append(("email", start, free))
        at = text.find("@", max(at + 1, free))
    found += [("ip", m.start(), m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", m.start(), m.end()))
    found += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def open_runs(text: str, known: list[Span]) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring tokens that no known span touches: with a digit or an @ sign, or beside one with an @ sign."""
    taken = sorted((a, b) for _, a, b in known)
    run: list[tuple[int, int]] = []
    waiting, after_at = None, False  # a word that belongs to the run if an @ sign follows
    i = 0
    for m in _TOKEN.finditer(text):
        while i < len(taken) and taken[i][1] <= m.start():
            i += 1
        free = i == len(taken) or taken[i][0] >= m.end()
        at = free and "@" in m[0]
        if waiting and at:
            run.append(waiting)
        elif waiting and run:
            yield run
            run = []
        waiting = None
        if free and (at or after_at or any(c in "0123456789" for c in m[0])):
            run.append(m.span())
        elif free:
            waiting = m.span()
        elif run:
            yield run
            run = []
        after_at = at
    if run:
        yield run


def segment_features(segment: str, tokens: int) -> list[str]:
    """What a whole segment looks like, whatever stands around it."""
    groups = re.findall(r"[0-9]+", segment)
    digits = "".join(groups)
    marks = "".join(sorted(set(re.sub(r"[A-Za-z0-9]+", "", segment))))[:6]
    out = ["any", f"tokens {tokens}", f"digits {min(len(digits), 20)}", f"marks {marks}", f"letters {any(c.isalpha() for c in segment)}",
           "groups " + " ".join(str(len(g)) for g in groups[:6])]
    if 16 <= len(digits) <= 19:
        out.append(f"checksum {luhn(digits)}")
    if len(groups) == 4:
        out.append(f"octets {all(len(g) < 4 and int(g) <= 255 for g in groups)}")
    if "@" in segment:
        name, _, domain = segment.rpartition("@")
        named = bool(_NAMED_DOMAIN.fullmatch(domain))
        out += [f"domain {named}", f"address {named} {len(name.split())}"]
    return out


class SegmentField:
    """A semi-Markov conditional random field over the tokens of a run."""

    def __init__(self, weights: dict[tuple[str, str], float] | None = None):
        self.weights = weights or {}

    def lattice(self, text: str, run: list[tuple[int, int]]) -> Iterator[tuple[int, int, str, float, list[str]]]:
        """Every possible segment ``(first, end, kind, score, features)``; tokens of no kind stand alone."""
        for end in range(1, len(run) + 1):
            for first in range(max(0, end - MAX_TOKENS), end):
                features = segment_features(text[run[first][0]:run[end - 1][1]].strip(".,;:!?"), end - first)
                for kind in KINDS:
                    yield first, end, kind, sum(self.weights.get((kind, f), 0.0) for f in features), features
            yield end - 1, end, "", 0.0, []

    def decode(self, text: str, run: list[tuple[int, int]]) -> list[tuple[int, int, str, float]]:
        """The best division of a run into segments."""
        best: list[tuple[float, tuple | None]] = [(0.0, None)] + [(-math.inf, None)] * len(run)
        for first, end, kind, score, _ in self.lattice(text, run):
            if best[first][0] + score > best[end][0]:
                best[end] = (best[first][0] + score, (first, end, kind, score))
        out, at = [], len(run)
        while at:
            out.append(best[at][1])
            at = out[-1][0]
        return out[::-1]

    def learn(self, text: str, run: list[tuple[int, int]], truth: set[tuple[int, int, str]], rate: float) -> None:
        """One step up the likelihood: true segments against the expected ones, by the forward-backward sums."""
        arcs = list(self.lattice(text, run))
        forward, backward = [0.0] + [-math.inf] * len(run), [-math.inf] * len(run) + [0.0]
        for first, end, _, score, _ in arcs:
            forward[end] = float(np.logaddexp(forward[end], forward[first] + score))
        for first, end, _, score, _ in reversed(arcs):
            backward[first] = float(np.logaddexp(backward[first], backward[end] + score))
        for first, end, kind, score, features in arcs:
            if kind:
                expected = math.exp(min(0.0, forward[first] + score + backward[end] - forward[-1]))
                for f in features:
                    change = ((first, end, kind) in truth) - expected
                    self.weights[kind, f] = self.weights.get((kind, f), 0.0) * (1 - rate * 1e-3) + rate * change


def rewritten(kind: str, value: str, rng: random.Random) -> str:
    """A found value in another notation that the patterns don't know."""
    groups = re.findall(r"[0-9]+", value)
    if kind == "phone":
        joined = rng.choice(["-", " ", ".", "/"]).join(groups[1:] or groups)
        return rng.choice([joined, f"({groups[1]}) " + "-".join(groups[2:]) if len(groups) > 2 else joined, f"00{joined}"])
    if kind == "card":
        digits = "".join(groups)
        return rng.choice([".", "/", "_"]).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    if kind == "ip":
        return rng.choice(["[.]", "-", " . "]).join(groups)
    name, _, domain = value.partition("@")
    return rng.choice([f"{name} @ {domain}", f"{name}@ {domain}", f"{name} @{domain}"])


def examples_in_place(kind: str, value: str, before: str, after: str) -> Iterator[tuple[str, list[tuple[int, int]], set[tuple[int, int, str]]]]:
    """A rewritten value between its neighbouring words, as the search would see it, with its true segment.

    An address comes a second time without the dots of its domain, when it is none.
    """
    text, start = f"{before} {value} {after}", len(before) + 1
    if pattern_spans(text):
        return
    for run in open_runs(text, []):
        starts, ends = zip(*run)
        if start in starts and start + len(value) in ends:
            first, end = starts.index(start), ends.index(start + len(value)) + 1
            if end - first <= MAX_TOKENS:
                yield text, run, {(first, end, kind)}
    if kind == "email":
        name, _, domain = value.partition("@")
        text = f"{before} {name}@{domain.replace('.', '')} {after}"
        yield from ((text, run, set()) for run in open_runs(text, []))


def fit_field(texts: list[str], seed: int = 3, epochs: int = 4) -> SegmentField:
    """Learn from the patterns' own matches, rewritten, and from the tokens that they left."""
    rng = random.Random(seed)
    examples: list[tuple[str, list[tuple[int, int]], set[tuple[int, int, str]]]] = []
    for text in texts:
        known = pattern_spans(text)
        examples += [(text, run, set()) for run in open_runs(text, known) if len(run) <= 4 * MAX_TOKENS]
        for kind, start, end in known:
            before, after = text[:start].split()[-1:], text[end:].split()[:1]
            for _ in range(NOTATIONS):
                examples += examples_in_place(kind, rewritten(kind, text[start:end], rng), "".join(before), "".join(after))
    field = SegmentField()
    for epoch in range(epochs):
        rng.shuffle(examples)
        for example in examples:
            field.learn(*example, rate=0.2 / (1 + epoch))
    return field


def added_spans(text: str, known: list[Span], field: SegmentField) -> list[Span]:
    """What the field finds beside the known spans, without the punctuation around it."""
    found = []
    for run in open_runs(text, known):
        for first, end, kind, score in field.decode(text, run):
            if kind and score >= LEAST_MARGIN:
                core = _TRIM.search(text, run[first][0], run[end - 1][1])
                if core:
                    # Only a phone number begins with a sign or a bracket.
                    found.append((kind, core.start() + (kind == "email" and core[0][0] in "+("), core.end()))
    return found


def training_field(docs: DataFrame, most: int = MAX_TRAINING_TEXTS) -> SegmentField:
    """Fit a field on the surroundings of the first digit or @ sign of at most ``most`` texts."""
    first = F.regexp_instr("text", F.lit("[0-9@]"))
    sample = (docs.select(F.substring("text", F.greatest(first - 100, F.lit(1)), F.lit(600)).alias("text"), F.xxhash64("doc_id").alias("key"))
              .where(first > 0))
    return fit_field([r["text"] for r in drawn(sample, most, "key", "text").collect()])


def find_personal_data(docs: DataFrame, field: SegmentField) -> DataFrame:
    """``doc_id, base, added`` for every row of ``docs(doc_id, text)``.

    ``base`` lists what the fixed patterns find and ``added`` what the field finds beside it, each as ``kind,
    start, end`` in characters, in the order of kinds and starts. A null text is an empty one. Repeated rows are
    searched each for itself; other columns of ``docs`` are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def order(spans: list[Span]) -> list[dict]:
        return [{"kind": k, "start": a, "end": b} for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))]

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        spans: dict[str, list[list[dict]]] = defaultdict(list)
        for _, _, data, starts in text_blocks(batch.column(1)):
            hits = np.concatenate([[0], np.cumsum(_PERSONAL_BYTES[data])])[starts]
            for i in range(len(starts) - 1):
                base, added = [], []
                if hits[i] < hits[i + 1]:
                    text = data[starts[i]:starts[i + 1]].tobytes().decode("utf-8", "replace")
                    base = pattern_spans(text)
                    added = added_spans(text, base, field)
                spans["base"].append(order(base))
                spans["added"].append(order(added))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans["base"], kind), pa.array(spans["added"], kind)], ["doc_id", "base", "added"])

    shape = "array<struct<kind:string,start:int,end:int>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(map_batches(work), f"doc_id long, base {shape}, added {shape}")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and all spans of personal data for the whole ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_personal_data(docs, training_field(docs))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS]
    ranked = F.transform(F.concat("base", "added"), lambda s: F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.array_sort(ranked)).alias("spans"))
