"""Counting character runs and scoring them, against plain versions on invented texts."""

from collections import Counter

import numpy as np
import pytest

from folio.llm import language


def blocks(texts):
    data = [t.encode() for t in texts]
    return np.frombuffer(b"".join(data), np.uint8), np.concatenate([[0], np.cumsum([len(d) for d in data])]).astype(np.int64)


@pytest.mark.parametrize("piece", [language.PIECE_CHARACTERS, 5])
def test_runs_are_counted_within_their_text(monkeypatch, piece):
    monkeypatch.setattr(language, "PIECE_CHARACTERS", piece)
    texts = ["abcabc é", "", "a", "x" * 23, "AB\tab"]
    found = Counter()
    for text, bucket, count in language.gram_counts(*blocks(texts)):
        for t, b, n in zip(text.tolist(), bucket.tolist(), count.tolist()):
            found[t, b] += n
    want = Counter()
    for i, text in enumerate(texts):
        for n in language.LENGTHS:
            for start in range(len(text) - n + 1):
                points = np.frombuffer(text[start:start + n].encode("utf-32-le"), np.uint32)
                want[i, int(list(language._grams(points, np.array([0, len(points)])))[n - 1][0][0])] += 1
    assert found == want


def test_score_is_that_of_naive_bayes_with_learned_prior(spark):
    docs = spark.createDataFrame([(1, "ab", "x"), (2, "ab", "x"), (3, "cd", "y"), (4, "abd", None), (5, "e", None)],
                                 "doc_id long, text string, label string")
    model = language.fit_language(docs, docs.where("label is not null").select("doc_id", "label"))
    assert model.languages == ["x", "y"] and np.allclose(np.exp(model.prior), [3 / 5, 2 / 5])
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify_language(docs, model).collect()}
    # Counts of the runs a, b, d, ab, bd and abd in each language, with one added; there are 6 and 3 runs in all.
    size, x, y = 1 << language.BUCKET_BITS, [3, 3, 1, 3, 1, 1], [1, 1, 2, 1, 1, 1]
    odds = 3 / 2 * np.prod(np.array(x) / (size + 6)) / np.prod(np.array(y) / (size + 3))
    assert got[4][0] == "x" and abs(got[4][1] - odds / (1 + odds)) < 1e-3
    assert got[5][0] == "x"


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, label string")
    model = language.fit_language(docs, docs.select("doc_id", "label"))
    assert model.languages == [] and language.identify_language(docs, model).count() == 0
