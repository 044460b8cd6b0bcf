"""Near copies, repeated lines and vector search against brute force."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from marketlens.llm import lines, near_copies, topk
from marketlens.llm.components import components


def roots(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components(spark):
    dice = random.Random(2)
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(40)]
    links += [(dice.randint(200, 400), dice.randint(200, 400)) for _ in range(110)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    links = [(a, b) for a, b in links if a != b]
    assert {r["node"]: r["component"] for r in found} == roots({n for link in links for n in link}, links)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def edited_texts():
    dice = random.Random(4)
    words = ["".join(dice.choices("abcdefgh", k=4)) for _ in range(900)]
    texts = [None, "", " \n", "one two", "One TWO", "one two three four five six"]
    for _ in range(12):
        original = dice.choices(words, k=dice.randint(30, 120))
        for _ in range(12):
            copy = list(original)
            for _ in range(dice.randint(0, 3)):
                copy[dice.randrange(len(copy))] = dice.choice(words)
            texts.append(" ".join(copy))
    return texts


def test_near_copies(spark):
    texts = edited_texts()
    rows = [(i + 10, t, 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[20], (None, "one two", 7)], "doc_id long, text string, component_id long")

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] & sets[b]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = roots(sets, links)
    for block in (1000, 5):  # with small blocks, clusters are split over tasks
        found = near_copies.near_copies(docs, near_copies.Settings(block=block)).collect()
        assert len(found) == len(rows) + 2
        for r in found:
            if r["doc_id"] is None:
                assert r["kept"] and r["component_id"] is None
            else:
                assert (r["component_id"], r["n_shingles"]) == (want[r["doc_id"]], len(sets[r["doc_id"]]))
                assert r["kept"] == (r["doc_id"] == r["component_id"])
    assert near_copies.near_copies(docs.limit(0)).count() == 0


def test_sketches_merge():
    a, b = (np.random.default_rng(s).integers(0, 2**63, 500, dtype=np.uint64) for s in (1, 2))
    both = near_copies.sketch(np.concatenate([a, b]), 64, 1.2)
    assert (both == np.maximum(near_copies.sketch(a, 64, 1.2), near_copies.sketch(b, 64, 1.2))).all()


def test_repeated_lines(spark):
    texts = edited_texts()
    dice = random.Random(6)
    docs = [(i, "\n".join(str(t) for t in dice.sample(texts, 3) if t is not None)) for i in range(90)]
    rows = spark.createDataFrame([*docs, (200, None), (201, ""), (None, docs[0][1])], "doc_id long, text string")
    all_lines = [(i, n, set(x.lower().split())) for i, t in docs for n, x in enumerate(t.split("\n"))]
    want = {(i, n) for k, (i, n, words) in enumerate(all_lines) if any(
        words and 100 * len(words & e) >= 80 * len(words | e) for _, _, e in all_lines[:k])}
    found = {(r["doc_id"], r["line_no"]) for r in lines.repeated_lines(rows).collect()}
    assert found == want
    cut = lines.drop_repeated_lines(rows)
    assert cut.columns == rows.columns and cut.count() == rows.count()
    texts_left = {r["doc_id"]: r["text"] for r in cut.collect()}
    for i, t in docs:
        assert texts_left[i] == "\n".join(x for n, x in enumerate(t.split("\n")) if (i, n) not in want)
    assert texts_left[None] == docs[0][1] and texts_left[200] is None
    assert lines.repeated_lines(rows.limit(0)).count() == 0


def test_top_k(spark):
    dice = np.random.default_rng(8)
    vectors = dice.integers(-9, 10, (700, 6))
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [1, None]), (1002, [3]), (7, vectors[7].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = topk.top_k(table.where("vec_id % 3 = 0"), table, 5).collect()
    for q in range(0, 700, 3):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert got == [(k + 1, i, scores[i]) for k, i in enumerate(best)]
    assert {r["query_id"] for r in found} == set(range(0, 700, 3))
    assert topk.top_k(table.limit(0), table, 5).count() == 0


def test_blocks_are_skipped_only_below_the_kth_score():
    dice = np.random.default_rng(9)
    vectors = np.sort(dice.integers(0, 50, (600, 4)), axis=0)
    q, ids, scores = topk.best_in_blocks(np.array([-1]), vectors[-1:], np.arange(600), vectors, 7, block=16)
    want = np.lexsort((np.arange(600), -(vectors @ vectors[-1])))[:7]
    assert ids.tolist() == want.tolist() and len(q) == len(scores) == 7


def test_lines_of_a_template_are_not_paired(spark):
    # Lines made up for the test: no two are similar, but all share most of their words.
    rows = spark.range(60_000).selectExpr("id as doc_id", "concat('user', id, ' joined the public channel today') as text")
    assert lines.repeated_lines(rows).isEmpty()


def test_cut_keeps_columns_named_like_its_own(spark):
    rows = spark.createDataFrame([(1, "one two\nthree", 5, "a"), (2, "three\nfour", 6, None), (None, "three", 7, "b")],
                                 "doc_id long, text string, removed int, row string")
    assert {tuple(r) for r in lines.drop_repeated_lines(rows).collect()} == {
        (1, "one two\nthree", 5, "a"), (2, "four", 6, None), (None, "three", 7, "b")}


def test_lines_of_documents_with_very_large_ids(spark):
    rows = spark.createDataFrame([(2**63 - 1, "one\ttwo\nthree"), (-2**63, "two one"), (2**62, "THREE")], "doc_id long, text string")
    assert {tuple(r) for r in lines.repeated_lines(rows).collect()} == {(2**63 - 1, 0), (2**63 - 1, 1)}


def test_long_lines_that_share_few_words_are_not_compared(spark):
    dice = random.Random(3)
    rows = [(i, " ".join(f"w{k}" for k in dice.sample(range(3000), 150))) for i in range(40)]
    own = spark.createDataFrame(rows, "id long, line string").withColumn("words", lines._words(F.col("line"))).select(
        "id", F.struct(F.size("words").alias("n"), F.lit(0).alias("i"), lines._signature(F.col("words")).alias("bits")).alias("own"))
    pairs = own.alias("a").join(own.alias("b"), F.col("a.id") < F.col("b.id"))
    assert pairs.where(lines._may_reach(80, F.col("a.own"), F.col("b.own"))).isEmpty()
