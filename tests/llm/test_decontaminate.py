"""The benchmark search against a whole edit table, on invented items and texts."""

import random

import numpy as np
import pytest

from folio.llm import decontaminate, samples


def fewest_edits(item, text):
    """Fewest edits that turn ``item`` into any part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def edited(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "#", text[at] + "#"]) + text[at + 1:]
    return text


def found(items, texts):
    """``{(text, item): edits}`` of a search over numbered items and texts."""
    index = decontaminate.BenchmarkIndex(list(range(len(items))), items, decontaminate.EDIT_SHARE)
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    return {(text, item): edits for text, item, _, _, edits in index.search(points, starts)}


@pytest.mark.parametrize("pairs", [decontaminate.PIECE_PAIRS, 7])
def test_edited_copies_are_found_with_their_edits(monkeypatch, pairs):
    monkeypatch.setattr(decontaminate, "PIECE_PAIRS", pairs)
    rng = random.Random(4)

    def letters(n):
        return "".join(rng.choice("abcdefgh ") for _ in range(n))

    items = [letters(rng.randrange(60, 250)) for _ in range(25)]
    texts = [letters(rng.choice([0, 5, 200])) + edited(rng, item, rng.randrange(0, int(len(item) * 0.06) + 4)) + letters(rng.choice([0, 9]))
             for item in items]
    want = {(i, i): fewest_edits(item, text) for i, (item, text) in enumerate(zip(items, texts))}
    assert found(items, texts) == {(i, _): e for (i, _), e in want.items() if e <= int(len(items[i]) * 0.06)}


def test_repeated_characters():
    assert found(["-" * 300], ["-" * 299 + "x", "-" * 20_000, "-" * 100])[1, 0] == 0


def test_drawn_rows_are_those_with_the_smallest_hashes(spark):
    rows = spark.range(20_000).selectExpr("id", "xxhash64(id) as hashed")
    want = [r["id"] for r in rows.orderBy("hashed").limit(50).collect()]
    assert [r["id"] for r in samples.drawn(rows, 50, "hashed", "id").collect()] == want
    assert samples.drawn(rows.limit(0), 50, "hashed").count() == 0
