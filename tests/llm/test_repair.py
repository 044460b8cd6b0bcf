"""Repair of conversations against a search through all edits."""

import random
import re
from itertools import product

from marketlens.llm.repair import repair_conversations

# Messages made up for the test.
TEXTS = ["Hi.", "Why?", "so", "", " \n", "Yes! ", "."]
ROLES = ["user", "assistant", "system", "tool", None]


def plain(rows):
    """Faults and the cheapest edits, by trying all of them with at most two insertions in a row."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    count, marks, seen = {"blank": 0, "duplicate": 0, "truncated": 0}, [], set()
    for _, role, text in rows:
        text, role = text or "", role or ""
        bare = text.rstrip(" \t\n\x0b\f\r")
        fault = ("blank" if not bare else "duplicate" if (role, text) in seen
                 else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            count[fault] += 1
        marks.append((role[:1], fault))
    pairs = [a[0] + b[0] for a, b in zip(marks, marks[1:])]

    def inserted(found):
        for _ in range(2):
            for (said, n), (cost, edits) in list(found.items()):
                for r in "ua":
                    if re.fullmatch("s?(ua)*u?", said + r):
                        found[said + r, n + 1] = min(found.get((said + r, n + 1), (99, "")), (cost + 5, edits + "I"))
        return found

    options = inserted({("", 0): (0, "")})
    for initial, fault in marks:
        new = {}
        for (said, n), (cost, edits) in options.items():
            ways = [(said, n, 2, "D")]
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault else 0
                ways += [(said + initial, n + 1, extra, "K"), *((said + r, n + 1, extra + 1, "R") for r in "ua")]
            for said_, n_, more, edit in ways:
                if re.fullmatch("s?(ua)*u?", said_) and len(said_) == n_:
                    new[said_, n_] = min(new.get((said_, n_), (99, "")), (cost + more, edits + edit))
        options = inserted(new)
    cost, edits = min(v for (said, _), v in options.items() if re.fullmatch("(s?(ua)+)?", said))
    return count, sum(p not in ("su", "ua", "au") for p in pairs), cost, edits


def test_repair_equals_search(spark):
    dice = random.Random(3)
    chats = {i: [(dice.choice([None, *range(6)]), dice.choice(ROLES[:dice.choice([2, 3, 5])]), dice.choice(TEXTS))
                 for _ in range(dice.randint(1, 7))] for i in range(150)}
    chats[None] = [(0, "user", "Lost."), (5, "assistant", "Found.")]
    rows = [(i, *r, "x") for i, own in chats.items() for r in own]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, number string")
    for block, merge in ((256, 16), (2, 2)):
        repair = repair_conversations(table, block, merge)
        found = {r["conv_id"]: r for r in repair.summary.collect()}
        turns = {}
        for t in repair.turns.where("place is not null").orderBy("place").collect():
            turns.setdefault(t["conv_id"], []).append((t["edit"], t["role"], t["text"]))
        assert set(found) == set(chats)
        for i, own in chats.items():
            count, illegal, cost, audit = plain(own)
            r, known = found[i], {t for t, _, _ in own if t is not None}
            assert (r["illegal"], r["cost"], r["audit"]) == (illegal, cost, audit), own
            assert {k: r[k] for k in count} == count
            assert r["gaps"] == (max(known) - min(known) + 1 - len(known) if known else 0)
            left = turns.get(i, [])
            assert [e for e, _, _ in left] == [e for e in audit if e != "D"]
            assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for _, role, _ in left))
            assert all(text == "" for edit, _, text in left if edit == "I")


def test_long_and_empty_conversations(spark):
    # A conversation made up for the test, with one message missing in the middle.
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Message {i}.") for i in range(2000) if i != 1000]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    row = repair_conversations(table, block=100, merge=3).summary.first()
    assert (row["gaps"], row["illegal"], row["cost"], row["audit"]) == (1, 1, 2, "K" * 999 + "D" + "K" * 999)
    assert repair_conversations(table.limit(0)).summary.count() == 0
    assert repair_conversations(table.limit(0)).turns.count() == 0
