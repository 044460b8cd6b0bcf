"""The quality classifier: accuracy on held-out rows, the discriminant against plain NumPy, odd rows."""

import random
import zlib

import numpy as np
import pytest

from marketlens.llm import classifier


@pytest.fixture(scope="module")
def documents(spark):
    # Texts made up for the test: sentences, and the same words shouted, repeated or full of signs.
    dice = random.Random(1)
    stems = [a + b for a in ("ba", "do", "ki", "lu", "me", "no") for b in ("ran", "sel", "ti", "vom", "wu", "x")]
    rows = []
    for i in range(600):
        words = dice.choices(stems, k=dice.randint(5, 120))
        kind = i % 6
        if kind == 0:
            words = [w.upper() + "!!" for w in words]
        elif kind == 1:
            words = [w + dice.choice(["&&&", "###"]) for w in words]
        elif kind == 2:
            words = words[:3] * len(words)
        text = ". ".join(" ".join(words[k:k + 8]).capitalize() for k in range(0, len(words), 8)) + "."
        rows.append((i, text, int(kind > 2), "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, score string")


def test_held_out_documents(documents):
    labels = documents.select("doc_id", "quality")
    scores = {r["doc_id"]: r for r in classifier.score_documents(documents.drop("quality"), labels).collect()}
    assert len(scores) == 600
    right = [scores[r["doc_id"]]["predicted"] == r["quality"] for r in labels.collect() if scores[r["doc_id"]]["held_out"]]
    assert len(right) > 100 and np.mean(right) > 0.97
    for i, r in scores.items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7)


def test_held_out_labels_are_not_learned(documents):
    from pyspark.sql import functions as F
    labels = documents.select("doc_id", "quality")
    wrong = labels.withColumn("quality", F.when(classifier.held_out(F.col("doc_id")), 1 - F.col("quality")).otherwise(F.col("quality")))
    one, other = (dict(classifier.score_documents(documents, x).select("doc_id", "score").collect()) for x in (labels, wrong))
    assert all(abs(one[i] - other[i]) < 1e-9 for i in one)


def test_discriminant_equals_plain_densities(documents):
    rows = classifier.text_statistics(documents).join(documents.selectExpr("doc_id", "quality = 1 as good"), "doc_id")
    model = classifier.fit_discriminant(rows, own=0.8)
    table = rows.toPandas()
    x, good = np.stack(table["statistics"]), table["good"].to_numpy()
    k, density = x.shape[1], []
    for side in (False, True):
        own = x[good == side]
        spread = 0.8 * np.cov(own.T, bias=True) + 0.2 * np.diag(x.var(0)) + 1e-9 * np.eye(k)
        away = x - own.mean(0)
        density.append(np.log(len(own) / len(x)) - (np.linalg.slogdet(spread)[1] + np.einsum(
            "ij,jk,ik->i", away, np.linalg.inv(spread), away)) / 2)
    assert np.allclose(model.scores(x), 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500))), atol=1e-6)


def test_odd_rows_and_tables(spark, documents):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "é" * 100_000), (5, "a " * 100_000), (5, "a " * 100_000)],
                                "doc_id long, text string")
    labels = documents.select("doc_id", "quality")
    both = documents.select((documents["doc_id"] + 10).alias("doc_id"), "text").union(odd)
    scores = classifier.score_documents(both, labels.selectExpr("doc_id + 10 as doc_id", "quality")).where("doc_id < 10").collect()
    assert len(scores) == 6 and all(0 <= r["score"] <= 1 for r in scores)
    assert len({r["score"] for r in scores if r["doc_id"] == 5}) == 1
    assert {r["score"] for r in classifier.score_documents(odd, labels.limit(0)).collect()} == {0.5}
    assert {r["score"] for r in classifier.score_documents(documents, labels.where("quality = 1")).collect()} == {1.0}
    assert classifier.score_documents(odd.limit(0), labels).count() == 0
