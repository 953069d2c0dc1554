"""Removal of repeated byte strings against a dictionary of all windows, and the suffix sort against Python's."""

import random
from collections import Counter

import numpy as np
import pytest

from folio.llm import repeated_bytes

WINDOW = 200


def plainly(texts):
    """``(size, removed, intervals, rest)`` of every text, from a count of all windows."""
    raw = [(t or "").encode() for t in texts]
    count = Counter(r[i:i + WINDOW] for r in raw for i in range(len(r) - WINDOW + 1))
    out = []
    for r in raw:
        gone = np.zeros(len(r) + 1, bool)
        for i in range(len(r) - WINDOW + 1):
            if count[r[i:i + WINDOW]] > 1:
                gone[i:i + WINDOW] = True
        edges = np.flatnonzero(np.diff(gone[:-1], prepend=False, append=False)).tolist() if r else []
        spans = list(zip(edges[::2], edges[1::2]))
        out.append((len(r), int(gone.sum()), spans, bytes(np.frombuffer(r, np.uint8)[~gone[:-1]])))
    return out


@pytest.fixture(scope="module")
def texts():
    """Invented texts that share passages, with edits, periodic parts, copies and odd rows."""
    rng = random.Random(8)
    prose = lambda n: "".join(rng.choice("abcdefg é漢 .") for _ in range(n))
    shared = [prose(n) for n in (199, 200, 201, 350, 900)]
    out = [prose(rng.randrange(50, 900)) + rng.choice(shared) + prose(rng.randrange(300)) for _ in range(60)]
    base = prose(3000)
    for _ in range(25):
        edited = list(base)
        for _ in range(rng.randrange(12)):
            edited[rng.randrange(len(edited))] = "#"
        out.append("".join(edited))
    return out + [base, base, None, "", " ", "x", "-" * 199, "=" * 200, "~" * 201, "ab" * 400, prose(60) + "xyz" * 150, prose(250)]


@pytest.mark.parametrize("pack_bytes", [repeated_bytes.PACK_BYTES, 3000])
def test_matches_count_of_all_windows(spark, texts, pack_bytes):
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], "doc_id long, text string, doc string, single string")
    rows = repeated_bytes.remove_repeated_bytes(docs.repartition(5), pack_bytes=pack_bytes).collect()
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], [tuple(s) for s in r["removed"]], bytes(r["rest"])) for r in rows}
    assert [found[i] for i in range(len(texts))] == plainly(texts)


def test_long_text_in_pieces(spark):
    rng = random.Random(2)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(700))
    noise = ["".join(rng.choice("ijklmnop ") for _ in range(n)) for n in (262_144 - 300, 400_000, 90_000)]
    long = noise[0] + passage + noise[1] + passage + noise[2]
    rows = repeated_bytes.remove_repeated_bytes(spark.createDataFrame([(1, long), (2, passage[:150])], "doc_id long, text string")).collect()
    found = {r["doc_id"]: r for r in rows}
    begins = [len(noise[0]), len(noise[0]) + 700 + len(noise[1])]
    assert [tuple(s) for s in found[1]["removed"]] == [(b, b + 700) for b in begins]
    assert found[2]["n_removed"] == 0


def test_repeated_rows_are_one_document_and_empty_table(spark):
    text = "".join(random.Random(1).choices("abcdef ", k=500))
    docs = spark.createDataFrame([(1, text), (1, text), (None, None)], "doc_id long, text string")
    assert [r["n_removed"] for r in repeated_bytes.remove_repeated_bytes(docs).collect()] == [0, 0, 0]
    assert repeated_bytes.remove_repeated_bytes(docs.limit(0)).collect() == []


def test_suffixes_sort_like_slices():
    rng = np.random.default_rng(1)
    data = rng.choice(np.frombuffer(b"ab", np.uint8), 5000, p=[0.9, 0.1])
    at = rng.permutation(4900)[:2000]
    group = np.sort(rng.integers(0, 40, 2000))
    got = repeated_bytes.Suffixes(data, 20).sort(at, group)
    raw = data.tobytes()
    for g in range(40):
        own = [int(x) for x in at[group == g]]
        assert [raw[x:x + 20] for x in got[group == g]] == sorted(raw[x:x + 20] for x in own)
        assert sorted(got[group == g].tolist()) == sorted(own)
