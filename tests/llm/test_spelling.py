"""Spelling variants against a comparison of all pairs of words."""

import random
import re
import string
from collections import Counter

from marketlens.llm.spelling import _paths, spelling_variants
from marketlens.llm.storage import stored


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1:] or len(a) == len(b) and a[i + 1:] == b[i + 1:]


def plain(texts, shortest, rarest, times):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    count = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in count.items() if len(w) >= shortest and n >= rarest}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, own in near.items():
        best = min(own, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best is not None and words[best] >= times * words[w] else None
    rows = set()
    for w, n in words.items():
        root = w
        while form[root] is not None:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return rows


def found(docs, **options):
    return {tuple(r) for r in spelling_variants(docs, **options).collect()}


def test_variants_equal_comparison_of_all_pairs(spark):
    dice = random.Random(5)
    # Words made up for the test, over few letters so that many are close, some of them repeated letters.
    words = ["".join(dice.choice("abé") for _ in range(dice.randint(3, 8))) for _ in range(400)]
    words += ["a" * k for k in range(3, 12)] + ["É" + "x" * 90, "É" + "x" * 89, "É" + "x" * 45 + "y" + "x" * 44]
    texts = [" ".join(dice.choices(words, weights=[1 + i % 9 for i in range(len(words))], k=300)) for _ in range(20)]
    texts += [None, "", "Aaaa1aaaa,AAAA", "\n".join(words[-3:] * 3), "ß" * 3000 + " ", ("ß" * 3000 + "-") * 2]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, word long")
    for options in ({"shortest": 3, "rarest": 1, "times": 2}, {"shortest": 5, "rarest": 3, "times": 2}):
        assert found(docs, **options) == plain(texts, **options)


def test_tables_without_words_or_neighbours(spark):
    docs = spark.createDataFrame([("",), (None,), ("1 2",)], "text string")
    assert found(docs) == found(docs.limit(0)) == set()
    assert found(spark.createDataFrame([("lonely " * 3,)], "text string")) == {("lonely", None, "lonely", 3, 0, None)}


def test_no_table_of_nodes_is_broadcast(spark):
    words = spark.createDataFrame([("carrot", 5), ("carrots", 3)], "word string, n long")
    plan = _paths(stored(words, "words"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
