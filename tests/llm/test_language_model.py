"""The language model against plain formulas, and on text it has not seen."""

import math
import re
from collections import Counter, defaultdict

import pytest

from marketlens.llm import language_model

TRAIN = ["The cat sat on the mat.", "the cat ran\tto the dog", "The dog sat", "a cat and a dog and a cat", None, "",
         "on the mat sat the dog", "the cat sat on the dog"]
OTHER = [*TRAIN, "the zebra sat", "dog dog dog", "mat.  the THE", "É é"]


def words(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "END"]


def plain_model():
    pairs = Counter(p for t in TRAIN for p in zip(["START", *words(t)], words(t)))
    single = Counter(w for t in TRAIN for w in words(t))
    before = Counter(w for _, w in pairs)
    after = defaultdict(list)
    for (v, _), n in pairs.items():
        after[v].append(n)

    def discounts(counts):
        n = [sum(c == k for c in counts) for k in (1, 2, 3, 4)]
        if not all(n):
            return 0, 0.5, 1.0, 1.5
        y = n[0] / (n[0] + 2 * n[1])
        return 0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0), k) for k in (1, 2, 3))

    high, low = discounts(pairs.values()), discounts(before.values())
    left = sum(low[min(c, 3)] for c in before.values()) / len(pairs)

    def chance(v, w):
        alone = max(before[w] - low[min(before[w], 3)], 0) / len(pairs) + left / (len(single) + 1)
        if v not in after:
            return alone
        n = pairs[v, w]
        return (max(n - high[min(n, 3)], 0) + sum(high[min(c, 3)] for c in after[v]) * alone) / sum(after[v])

    return single, chance


def test_scores_equal_formulas(spark):
    train = spark.createDataFrame([(t,) for t in TRAIN], "text string")
    model = language_model.learn(train)
    single, chance = plain_model()
    assert (model.tokens, model.vocabulary) == (sum(single.values()), len(single))
    docs = spark.createDataFrame(list(enumerate(OTHER)), "n_tokens long, text string").withColumnRenamed("n_tokens", "id")
    found = {r["id"]: r for r in language_model.score(docs, model, "id").collect()}
    for i, text in enumerate(OTHER):
        own = words(text)
        want = sum(math.log10(chance(v, w)) for v, w in zip(["START", *own], own))
        alone = sum(math.log10((single[w] + 0.5) / (model.tokens + 0.5 * (len(single) + 1))) for w in own)
        assert found[i]["score"] == pytest.approx(want) and found[i]["unigram_score"] == pytest.approx(alone)
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(own), sum(w in single for w in own))
    for v in ("START", "the", "zebra"):
        assert sum(chance(v, w) for w in [*single, "unseen"]) == pytest.approx(1)


def test_nothing_learned(spark):
    docs = spark.createDataFrame([("a b",)], "text string")
    assert language_model.score(docs, language_model.learn(docs.limit(0))).first()["score"] == 0


def test_unseen_documents_are_likelier_than_by_single_words(spark, data_root):
    rows = language_model.document_scores(spark, f"{data_root}/sf0.01").where("held_out")
    total = rows.selectExpr("sum(score) as own", "sum(base_score) as alone").first()
    assert total["own"] > total["alone"]
