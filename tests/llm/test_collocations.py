"""Collocations against a plain count of all phrases, on invented texts."""

import random
import re
from collections import Counter

import pytest

from folio.llm import collocations


def plainly(rows, min_count, best):
    counts, words = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        own = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            own.update(tuple(found[i:i + n]) for n in range(1, 5) for i in range(len(found) - n + 1))
    out = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        ranked = []
        for p, a in candidates.items():
            if any(100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in candidates.items() if len(q) > len(p)):
                continue
            score, _, left, right = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:best], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "漢字", "New", "york", "<b>"]
    fixed = ["new York city hall", "in spite of", "as well as", "la la la la la", "carpe diem"]
    out = []
    for i in range(400):
        parts = []
        for _ in range(rng.randrange(30)):
            parts.append(rng.choice(fixed) if rng.random() < 0.3 else rng.choice(vocabulary[:12 if i % 3 else None]))
            parts.append(rng.choice([" ", " ", " ", "  ", "\t", ", ", ". ", "\n"]))
        out.append(("".join(parts), rng.choice(["en", "en", "de", None, "und"])))
    return out + [(None, "en"), ("", None), (" \t", "fr"), ("one two", "xx"), ("again and again " * 4000, "en")]


@pytest.mark.parametrize("min_count, shards, best", [(30, 3, 2000), (5, 4, 40), (30, 1, 2000)])
def test_matches_count_of_all_phrases(spark, rows, min_count, shards, best):
    docs = spark.createDataFrame([(t, x, "clash", 1) for t, x in rows], "text string, lang string, phrase string, shard int").repartition(4)
    found = collocations.collocations(docs, min_count=min_count, shards=shards, best=best).collect()
    assert sorted(tuple(r) for r in found) == plainly(rows, min_count, best)
    assert len(found) > 20


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
