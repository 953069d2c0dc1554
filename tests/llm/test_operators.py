"""Each operator against a plain version of its definition, on small invented rows that include odd ones."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from folio.llm import (decontaminate, language, mixing, near_dedup, neighbours, personal_data, quality, repeated_passages,
                       site_lines, toxicity)
from folio.llm.links import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, component string"


def prose(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, edited copies, chains, a shared passage, and odd rows."""
    rng = random.Random(5)
    passage = prose(rng, 40)
    out = []
    for _ in range(12):
        base = prose(rng, rng.randrange(30, 120))
        out.append(" ".join(base))
        for _ in range(rng.randrange(4)):
            base = list(base)
            base[rng.randrange(len(base))] = "Edit"
            out.append(" ".join(base).upper() if rng.random() < 0.3 else " ".join(base))
        out.append(" ".join(prose(rng, 50) + passage + prose(rng, 20)))
    return out + [None, "", " \n\t ", "one two", "ONE  two", "a " * 70, "é\x0bü 漢字 x y", " ".join(prose(rng, 30_000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, "clash") for i, t in enumerate(texts)], SCHEMA)


def test_near_duplicates_match_brute_force(docs, texts):
    sets = []
    for t in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = {r["doc_id"]: r for r in near_dedup.near_duplicates(docs).collect()}
    assert [rows[i]["component_id"] for i in range(len(sets))] == group
    assert [rows[i]["n_shingles"] for i in range(len(sets))] == [len(s) for s in sets]
    assert len(set(group)) < len(group) - 5
    assert near_dedup.drop_near_duplicates(docs).count() == len(set(group))


def test_short_variants_of_one_text_keep_all_their_links(spark):
    rng = random.Random(1)
    for g in range(10):  # the last of these groups depends on links between very small sets
        base, texts = [f"g{g}w{i}" for i in range(12)], []
        for _ in range(300):
            size = rng.randrange(7, 13)
            first = rng.randrange(0, 13 - size)
            words = base[first:first + size]
            for _ in range(rng.randrange(3)):
                words = [f"x{rng.randrange(6)}"] + words if rng.random() < 0.5 else words + [f"x{rng.randrange(6)}"]
            texts.append(" ".join(words))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(group))


def test_components_join_a_long_chain(spark):
    rows = components(spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in rows} == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_repeated_passages_match_brute_force(docs, texts):
    seen, expected = set(), {}
    for i, t in enumerate(texts):
        words = WORD.findall(t or "")
        gone = [False] * len(words)
        for j in range(len(words) - 19):
            window = tuple(words[j:j + 20])
            if window in seen:
                gone[j:j + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    rows = repeated_passages.remove_repeated_passages(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in rows} == expected
    assert all(sum(s["end"] - s["first"] for s in r["removed"]) == r["n_removed"] for r in rows)


def test_neighbours_are_exact_with_factor_one(spark):
    rng = np.random.default_rng(1)
    found = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(300, 8)).round(1))]
    found[7] = (7, found[3][1])
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] + [1.0] * 7), (None, [1.0] * 8)]
    df = spark.createDataFrame(found + odd, "vec_id long, embedding array<double>")
    rows = neighbours.nearest_neighbours(df, F.col("vec_id") % 50 == 0, factor=1.0, shard_vectors=90, block_queries=2).collect()
    for q in range(0, 300, 50):
        near = sorted((float(np.sqrt(((np.array(v) - found[q][1]) ** 2).sum())), i) for i, v in found if i != q)[:10]
        got = sorted((r["rank"], r["vec_id"]) for r in rows if r["query_id"] == q)
        assert got == [(n + 1, i) for n, (_, i) in enumerate(near)]


def test_personal_data_patterns_and_other_notations():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choice("a.@1-5+ ") for _ in range(25))
        for kind, pattern in patterns.items():
            plain = [m.span() for m in re.finditer(pattern, text) if kind == "email" or all(int(p) <= 255 for p in m[0].split("."))]
            assert [s[1:] for s in personal_data.pattern_spans(text) if s[0] == kind] == plain
    # Invented numbers; the card is a well-known test number.
    field = personal_data.fit_field([f"call +1 ({n}) 555-{n}7 or 4111 1111 1111 1111, version {n % 9}.{n % 7}" for n in range(200, 400)])
    assert personal_data.added_spans("ring (743) 555-3824 soon", [], field) == [("phone", 5, 19)]
    assert personal_data.added_spans("version 3.1", [], field) == []


def test_addresses_with_spaces_around_the_sign():
    # Invented addresses.
    field = personal_data.fit_field([f"please write to {n}.{d}@{d}.example.com about order {i}" for i in range(40)
                                     for n, d in [(f"name{i}", "mail"), ("anna", f"host{i}")]])
    for address in ("jane @ example.com", "jane@ example.com", "jane @example.com"):
        text = f"you can ask {address} for it"
        assert personal_data.added_spans(text, [], field) == [("email", 12, 12 + len(address))]
    assert personal_data.added_spans("ask (jane @ example.com), please", [], field) == [("email", 5, 23)]
    for text in ("see you @ noon today", "eggs @ 5.99 each", "thanks @anna for it"):
        assert personal_data.added_spans(text, [], field) == []


def test_maximal_segments_match_their_definition():
    rng = random.Random(4)

    def plain(scores, offset=0):
        """Take the best segment, shortest first, and go on to its left and right."""
        best = max(((sum(scores[a:b]), a - b, -a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        a, b = -best[2], best[3]
        return plain(scores[:a], offset) + [(offset + a, offset + b)] + plain(scores[b:], offset + b)

    for _ in range(300):
        scores = [rng.choice([-3.0, -2.0, -1.0, 1.0, 2.0, 4.0]) + rng.random() / 100 for _ in range(12)]
        assert [s[:2] for s in toxicity.maximal_segments(np.array(scores))] == plain(scores)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(6)
    # Invented insults, so that the test holds no real ones.
    rows = [(i, " ".join(prose(rng, 60) + ["grobnik", "snarfel"] * 2 * (i % 5 == 0)), int(i % 5 == 0)) for i in range(600)]
    df = spark.createDataFrame(rows + [(None, None, None), (601, "", None)], "doc_id long, text string, label int")
    model = toxicity.fit_toxicity(df, df.where("doc_id < 400").select("doc_id", "label"))
    scored = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(df, model).collect()}
    assert len(scored) == 602 and all(0 <= s <= 1 for s in scored.values())
    assert all((scored[i] >= 0.7) == bool(y) for i, _, y in rows[400:])


def test_ordinal_grades_are_learned_in_order():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(1500, 20)).astype(np.float32)
    place = x[:, 0] * 2 - x[:, 1]
    rating = np.digitize(place, [-2, 0, 2])
    model = quality.fit_ordinal(x[:1000], rating[:1000])
    assert (np.diff(model.thresholds) > 0).all()
    predicted = np.digitize(x[1000:] @ model.weights + model.offset, model.thresholds)
    assert (predicted == rating[1000:]).mean() > 0.9


def test_leaks_are_found_up_to_the_edit_budget(spark):
    rng = random.Random(8)
    items = [" ".join(prose(rng, 30)) for _ in range(20)] + ["short", None]
    edited = items[3][:50] + "#" + items[3][51:90] + items[3][91:]
    texts = [" ".join(prose(rng, 100)), "x " + items[1].upper() + " y", "before " + edited + " after", None, "", items[2][:60]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for size in (4_000_000, 700):
        rows = decontaminate.find_leaks(docs, bench, block_characters=size).collect()
        assert {(r["doc_id"], x["item_id"], x["edits"]) for r in rows for x in r["leaks"]} == {(1, 1, 0), (2, 3, 2)}
    assert decontaminate.drop_contaminated(docs, bench).count() == 4
    assert decontaminate.find_leaks(docs, bench.limit(0)).count() == 0


def test_boilerplate_is_relative_to_the_site(spark):
    rows = [(i, "a" if i < 20 else None, ("menu\n" if i % 2 else "") + f"line {i}\n\nrare" * (i != 7)) for i in range(20)]
    rows += [(30 + i, "b", "menu" if i == 0 else None if i == 1 else f"text {i}") for i in range(20)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("common", F.lit(1))
    out = {r["doc_id"]: r for r in site_lines.drop_site_boilerplate(df).collect()}
    assert len(out) == 40 and "common" in out[0]
    assert out[1]["text"] == "line 1\n" and out[1]["n_dropped"] == 2
    assert out[30]["text"] == "menu" and out[31]["text"] is None and out[7]["text"] == ""


def test_boilerplate_of_small_sites(spark):
    rows = [(i, "four", f"menu\nown {i}") for i in range(4)] + [(10, "one", "menu\nown")]
    rows += [(20 + i, "more", ("notice\n" if i < 4 else "") + ("pair\n" if 4 <= i < 6 else "") + f"own {i}") for i in range(26)]
    out = {r["doc_id"]: r["text"] for r in site_lines.drop_site_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert [out[i] for i in range(4)] == [f"own {i}" for i in range(4)] and out[10] == "menu\nown"
    assert out[20] == "own 0" and out[24] == "pair\nown 4"


def test_boilerplate_of_a_large_source(spark):
    rows = [(i, "a", ("notice\n" if i < 16 else "phrase\n" if i < 24 else "") + f"own {i}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    out = {r["doc_id"]: r["text"] for r in site_lines.without_source_boilerplate(docs).collect()}
    assert out == {i: f"phrase\nown {i}" if 16 <= i < 24 else f"own {i}" for i in range(200)}


def test_language_on_held_out_texts(spark):
    rng = random.Random(9)
    parts = {"aa": ["ka", "ti", "mo"], "bb": ["xel", "dor", "ung"]}
    rows = [(i, " ".join("".join(rng.choices(parts[l], k=3)) for _ in range(12)), l) for i in range(200) for l in [("aa", "bb")[i % 2]]]
    df = spark.createDataFrame(rows + [(300, None, None), (301, "12 %", None)], "doc_id long, text string, label string")
    model = language.fit_language(df, df.where("doc_id < 100").select("doc_id", "label"))
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify_language(df, model).collect()}
    assert all(got[i] == l for i, _, l in rows) and got[300] == got[301] == "und"


def test_sainte_lague_gives_each_seat_to_the_highest_quotient():
    rng = random.Random(3)
    for _ in range(200):
        votes, seats = [rng.randrange(1, 1000) for _ in range(rng.randrange(1, 7))], rng.randrange(60)
        given = [0] * len(votes)
        for _ in range(seats):
            given[max(range(len(votes)), key=lambda i: (votes[i] / (2 * given[i] + 1), -i))] += 1
        assert mixing.sainte_lague(votes, seats) == given


def test_mix_reaches_its_targets(docs, texts):
    rows = mixing.mix_sources(docs, block_words=1).collect()
    sizes = {i: len(WORD.findall(t or "")) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
    taken = {r["doc_id"]: r["taken"] for r in rows}
    mixed = mixing.mixed_documents(docs).groupBy("doc_id").agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD))).alias("n")).collect()
    assert sum(r["n"] for r in mixed) == pytest.approx(sum(taken.values()), rel=0.01)


def test_mixed_documents_hold_the_words_that_the_mix_takes(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice(["", " " * 150, "\n\t"]) + "  ".join(prose(rng, rng.randrange(60))), rng.choice(["a", "b", "c", None])) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    taken = {r["doc_id"]: r["taken"] for r in mixing.mix_sources(docs, block_words=8, shard_words=700).collect()}
    mixed = mixing.mixed_documents(docs, block_words=8, shard_words=700).collect()
    found = dict.fromkeys(taken, 0)
    for r in mixed:
        found[r["doc_id"]] += len(r["text"].split())
        assert rows[r["doc_id"]][1].startswith(r["text"])
    assert found == taken
    assert len({r["copy"] for r in mixed}) > 1


def test_operators_take_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for result in (near_dedup.near_duplicates(empty), repeated_passages.remove_repeated_passages(empty),
                   site_lines.drop_site_boilerplate(empty), mixing.mix_sources(empty)):
        assert result.count() == 0


def test_digests_are_those_of_the_remaining_text(spark, tmp_path):
    spark.createDataFrame([(1, "a  b\nc")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    row = repeated_passages.repeated_passage_digests(spark, str(tmp_path)).first()
    assert tuple(row) == (1, 3, 0, hashlib.sha256(b"a b c").hexdigest())
