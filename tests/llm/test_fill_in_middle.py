"""Fill-in-middle texts against a plain version over regular expressions, and their way back."""

import hashlib
import random
import re

import numpy as np

from folio.llm import fill_in_middle

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)


def plainly(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    spm = h[3] % 100 < 20
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), "spm" if spm else "psm", len(prefix), len(middle), out


def test_matches_plain_version_and_restores_every_text(spark):
    rng = random.Random(4)
    pieces = ["word", "Two words", " ", "\n", "é", "漢字", "🙂", "x1", "<", "P>", "S>", "-", "\t", "ß"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 60))) for _ in range(300)]
    texts += [None, "", "a", "é", " ", "see <P> here", "<M>", "abc" * 60_000 + "🙂" * 5_000, "<<", "same", "same"]
    rows = [(i if i % 50 else None, t, "clash", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, one string").repartition(3)
    made = fill_in_middle.fill_in_middle(docs)
    found = made.withColumn("back", fill_in_middle.restored("text", "form")).collect()
    assert sorted((tuple(r)[:6] for r in found), key=repr) == sorted((plainly(r[0], r[1]) for r in rows), key=repr)
    assert sorted(r["back"] for r in found) == sorted(t or "" for t in texts)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert fill_in_middle.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_ranks_count_symbols():
    symbols = np.random.default_rng(3).integers(0, 4, 1000).astype(np.uint8)
    matrix = fill_in_middle.WaveletMatrix(symbols, 2)
    at = np.arange(1001)
    for symbol in range(4):
        assert matrix.rank(symbol, at).tolist() == np.concatenate([[0], np.cumsum(symbols == symbol)]).tolist()
