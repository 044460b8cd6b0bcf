"""Possible causes of leaving: examples worked out by hand, and random tables against plain Python.

All users, markets, tags and bets are made up for the tests.
"""

import random
from collections import defaultdict

import pytest

from builders import bets_df, contracts_df, days_ago
from marketlens.config import AS_OF_MS, DAY_MS
from marketlens.operators import departures
from marketlens.operators.cohort import churn_cohort


def rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module")
def random_tables():
    dice = random.Random(11)
    contracts = [(f"m{i}", "c", dice.choice([days_ago(dice.uniform(0, 150)), days_ago(dice.randint(20, 110))]),
                  dice.choice(["BINARY", "binary", "POLL"]), dice.choice(["YES", "NO", "", "MKT"]), dice.random() < 0.7,
                  dice.choice([None, days_ago(dice.uniform(0, 100))]), dice.choices(["a", "B", "é", None], k=dice.randint(0, 4)))
                 for i in range(25)]
    bets = []
    for _ in range(900):
        shares = dice.choice([0.0, dice.uniform(-20, 60)])
        bets.append((dice.choice(["bot", "bot", *(f"u{i}" for i in range(12))]), dice.choice([None, "gone", *(c[0] for c in contracts)]),
                     dice.choice([None, *[days_ago(dice.uniform(0, 118)), days_ago(dice.randint(33, 99))] * 8]),
                     dice.choice([None, dice.randint(-15, 30), dice.randint(0, 20)]), dice.choice(["YES", "NO", "yes", None]), shares,
                     dice.choice([None, False, True])))
    return bets + bets[:50], contracts


@pytest.fixture(scope="module")
def tables(spark, random_tables):
    return bets_df(spark, random_tables[0]), contracts_df(spark, random_tables[1])


@pytest.fixture(scope="module")
def cohort(tables):
    return {r["userId"]: r["inactive"] for r in churn_cohort(tables[0]).collect()}


def test_balance_example(spark):
    contracts = contracts_df(spark, [("m", "c", 0, "BINARY", "YES", True, days_ago(50)), ("n", "c", 0)])
    bets = bets_df(spark, [("u", "m", days_ago(60), 100, "YES", 180.0), ("u", "n", days_ago(40), 50, "YES", 70.0),
                           ("u", "n", days_ago(40), None), ("v", "gone", days_ago(40))])
    assert rows(departures.balance_before_churn(bets, contracts)) == {("u", 1, 30.0, 80.0, -100.0), ("v", 1, 0.0, 0.0, 0.0)}


def test_balance_equals_plain(tables, random_tables, cohort):
    bets, contracts = random_tables
    terms = {c[0]: c for c in contracts if c[3].upper() == "BINARY"}
    last, changes = {}, defaultdict(lambda: defaultdict(float))
    for u, c, t, amount, outcome, shares, _ in bets:
        if t is not None:
            last[u] = max(last.get(u, t), t)
            if amount is not None and c in terms:
                changes[u][t] -= amount
                _, _, _, _, resolution, resolved, at, _ = terms[c]
                if resolved and at is not None and outcome == resolution:
                    changes[u][max(t, at)] += shares
    got = {r["userId"]: r for r in departures.balance_before_churn(*tables).collect()}
    assert set(got) == set(cohort)
    for u, r in got.items():
        levels = [0.0]
        for t in sorted(changes[u]):
            if t <= last[u]:
                levels.append(levels[-1] + changes[u][t])
        assert (r["balance"], r["peakBalance"], r["lowestBalance"]) == pytest.approx((levels[-1], max(levels), min(levels)))
        assert r["inactive"] == cohort[u]


def test_price_example(spark):
    contracts = contracts_df(spark, [("m", "c", 0)])
    bets = bets_df(spark, [("u", "m", days_ago(40), 40, "YES", 100.0), ("w", "m", days_ago(39.9), 45, "NO", 100.0),
                           ("v", "m", days_ago(50), 0, "YES", 0.0)])
    assert rows(departures.price_after_bet(bets, contracts)) == {("u", 1, 1, 0.15, 0.0), ("w", 1, 1, 0.0, 0.0), ("v", 1, 0, None, None)}


def test_price_equals_plain(tables, random_tables, cohort):
    bets, contracts = random_tables
    binary = {c[0] for c in contracts if c[3].upper() == "BINARY"}
    trades = [(u, c, t, a, o, a / s) for u, c, t, a, o, s, red in bets
              if c in binary and t is not None and o in ("YES", "NO") and not red and a is not None and s and 0 < a / s < 1]
    moves = defaultdict(list)
    for u, c, t, amount, outcome, price in trades:
        if amount > 0:
            known = [(t2, p if o == "YES" else 1 - p) for _, c2, t2, _, o, p in trades if c2 == c and t2 <= t + DAY_MS]
            at = max(known)[0]
            same = [p for t2, p in known if t2 == at]
            move = sum(same) / len(same) - (price if outcome == "YES" else 1 - price)
            moves[u].append(move if outcome == "YES" else -move)
    for r in departures.price_after_bet(*tables).collect():
        own = moves[r["userId"]]
        want = [sum(max(sign * m, 0) for m in own) / len(own) if own else None for sign in (1, -1)]
        assert r["purchases"] == len(own) and [r["gain"], r["loss"]] == pytest.approx(want, abs=2e-6)


def test_favourite_tag_equals_plain(tables, random_tables, cohort):
    bets, contracts = random_tables
    by_id = {c[0]: c for c in contracts}
    got = {r["userId"]: r for r in departures.preferred_tag_supply(*tables).collect()}
    for u, r in got.items():
        own = [(t, by_id[c]) for v, c, t, *_ in bets if v == u and c in by_id]
        anchor, count = max(t for t, _ in own if t is not None), defaultdict(int)
        for _, c in own:
            for tag in set(c[7]) - {None}:
                count[tag] += 1
        tag = min(count, key=lambda x: (-count[x], x), default=None)
        made = [anchor - c[2] for c in contracts if tag is not None and tag in c[7]]
        assert tuple(r) == (u, cohort[u], tag, count.get(tag, 0), sum(0 <= m <= 30 * DAY_MS for m in made),
                            sum(30 * DAY_MS < m <= 60 * DAY_MS for m in made))
    assert len(got) > 8


def test_users_without_tags(spark):
    contracts = contracts_df(spark, [("m", "c", days_ago(41)), ("n", "c", days_ago(71), "POLL", "", False, None, ["t", "t"])])
    bets = bets_df(spark, [("u", "m", days_ago(40)), ("v", "n", days_ago(41)), ("v", "n", None)])
    assert rows(departures.preferred_tag_supply(bets, contracts)) == {("u", 1, None, 0, 0, 0), ("v", 1, "t", 2, 1, 0)}


def test_survival_curve(spark):
    start = AS_OF_MS - 100 * DAY_MS  # in 2024, as all these users join
    bets = bets_df(spark, [("a", "m", start), ("a", "m", start), ("b", "m", days_ago(1)), ("c", None, start), ("c", "m", start + 3 * DAY_MS + 5),
                           ("d", "m", days_ago(400)), ("e", "m", None)])
    got = {(r["cohort"], r["days"]): tuple(r)[2:] for r in departures.churn_survival_curve(bets).collect()}
    assert set(got) == {(2024, 0), (2024, 3), (2023, 0)}
    assert got[2024, 0] == (3, 1, 1, pytest.approx(2 / 3)) and got[2024, 3] == (1, 1, 0, 0.0) and got[2023, 0] == (1, 1, 0, 0.0)
