"""Churn features on hand-built histories with known answers."""

import pytest

from builders import HOUR, bets_df, comments_df, contracts_df, days_ago
from marketlens.config import AS_OF_MS, DAY_MS
from marketlens.operators import cohort, features, joins

T = 1717243200000  # 2024-06-01 12:00 UTC
D = DAY_MS


@pytest.fixture(scope="module")
def one_user(spark):
    bets = bets_df(spark, [
        ("u1", "m1", T), ("u1", "m1", T - 20 * HOUR), ("u1", "m1", T - 7 * D),
        ("u1", "m2", T - 40 * HOUR), ("u1", "m2", T - 10 * D), ("u1", "m2", T - 31 * D),
    ])
    contracts = contracts_df(spark, [("m1", "u1", T - 20 * D), ("m2", "u2", T - 40 * D),
                                     ("m3", "u1", T + 2 * D)])
    comments = comments_df(spark, [("c1", "u1", T - D, 2), ("c2", "u1", T - 8 * D, 5),
                                   ("c3", "u1", T + 3 * D, 1)])
    return bets, contracts, comments


def test_one_user_features(one_user):
    row = features.churn_features(*one_user).collect()
    assert len(row) == 1
    r = row[0].asDict()
    assert r["daysSinceLastBet"] == 34 and r["dailyStreak"] == 1
    assert (r["numBetsLast7Days"], r["bettingDaysLast7Days"], r["numMarkets7Days"]) == (4, 4, 2)
    assert (r["numBetsLast30Days"], r["bettingDaysLast30Days"], r["numMarkets30Days"]) == (5, 5, 2)
    assert r["medianBetsPerMarket7Days"] == 2 and r["stdBetsPerMarket7Days"] == pytest.approx(1.414214, 1e-6)
    assert (r["minBetsPerMarket7Days"], r["maxBetsPerMarket7Days"]) == (1, 3)
    assert r["medianBetsPerMarket30Days"] == 2.5
    assert r["stdBetsPerMarket30Days"] == pytest.approx(0.707107, 1e-6)
    assert (r["minBetsPerMarket30Days"], r["maxBetsPerMarket30Days"]) == (2, 3)
    assert [r[f"{s}MarketAgeLast7Days"] for s in ("median", "std", "min", "max")] == [19, 10, 13, 38]
    assert [r[f"{s}MarketAgeLast30Days"] for s in ("median", "std", "min", "max")] == [20, 10, 13, 38]
    assert (r["numContractsCreatedLast7Days"], r["numContractsCreatedLast30Days"]) == (1, 2)
    assert (r["numCommentsLast7Days"], r["numCommentLikesLast7Days"]) == (2, 3)
    assert (r["numCommentsLast30Days"], r["numCommentLikesLast30Days"]) == (3, 8)
    assert list(row[0].asDict()) == features.feature_columns()


def test_bounded_windows(one_user):
    r = features.churn_features(*one_user, bounded=True).collect()[0]
    assert (r["numContractsCreatedLast7Days"], r["numContractsCreatedLast30Days"]) == (0, 1)
    assert (r["numCommentsLast7Days"], r["numCommentsLast30Days"]) == (1, 2)
    assert (r["numCommentLikesLast7Days"], r["numCommentLikesLast30Days"]) == (2, 7)


@pytest.mark.parametrize("hours, streak", [
    ([0], 0), ([0, 24], 1), ([0, 24 + 1 / 3_600_000], 0), ([0, 20, 40, 60], 2),
    ([0, 20, 40, 100, 110], 0), ([0, 0, 23, 46], 1),
    (list(range(0, 169, 24)), 7), (list(range(0, 193, 24)), 8),
])
def test_streak(spark, hours, streak):
    start = days_ago(40)
    bets = bets_df(spark, [("u", "m", start + round(h * HOUR)) for h in hours]
                   + [("u", "m", days_ago(100))])
    contracts = contracts_df(spark, [("m", "x", days_ago(500))])
    ab = features.anchored_bets(bets, contracts)
    got = features.recent_streak(ab).collect()
    assert got[0]["dailyStreak"] == streak


@pytest.mark.parametrize("first, last, kept, inactive", [
    (31, 29, True, 0), (40, -1, True, 0), (31, 31, True, 1), (200, 119, True, 1),
    (30, 29, False, None), (200, 30, False, None), (200, 120, False, None),
])
def test_cohort(spark, first, last, kept, inactive):
    bets = bets_df(spark, [("u", "m", AS_OF_MS - first * DAY_MS - HOUR),
                           ("u", "m", AS_OF_MS - last * DAY_MS - HOUR)])
    rows = cohort.churn_cohort(bets).collect()
    assert bool(rows) == kept
    if kept:
        assert (rows[0]["daysSinceFirstBet"], rows[0]["daysSinceLastBet"], rows[0]["inactive"]) == (
            first, last, inactive)


def test_anchor_ignores_unknown_contracts(spark):
    # The latest bet is on a market that does not exist: recency comes from the known one.
    bets = bets_df(spark, [("u", "m", days_ago(60)), ("u", "gone", days_ago(40)),
                           ("u", "m", days_ago(50)), ("u", None, None)])
    contracts = contracts_df(spark, [("m", "x", days_ago(70))])
    r = features.churn_features(bets, contracts, comments_df(spark, [])).collect()
    assert len(r) == 1 and r[0]["daysSinceLastBet"] == 50
    assert r[0]["numCommentsLast30Days"] == 0 and r[0]["numContractsCreatedLast7Days"] == 0


def test_hot_user_matches_small_users(spark, monkeypatch):
    # One user with many bets next to light users: salting must not change answers.
    rows = [("bot", f"m{i % 7}", days_ago(35) + i * 60_000) for i in range(3000)]
    rows += [(f"u{i}", "m1", days_ago(40 + i)) for i in range(5)]
    rows += [(f"u{i}", "m2", days_ago(90)) for i in range(5)] + [("bot", "m0", days_ago(100))]
    bets = bets_df(spark, rows)
    contracts = contracts_df(spark, [(f"m{i}", "x", days_ago(300)) for i in range(7)])
    a = {r["userId"]: r.asDict() for r in features.churn_features(
        bets, contracts, comments_df(spark, [])).collect()}
    # Force the salted shuffle join instead of the broadcast one.
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    b = {r["userId"]: r.asDict() for r in features.churn_features(
        bets, contracts, comments_df(spark, []), salts=16).collect()}
    assert a.keys() == b.keys() and a["bot"]["numBetsLast7Days"] == 3000
    for user in a:
        for col, v in a[user].items():
            w = b[user][col]
            assert (v == pytest.approx(w, rel=1e-9)) if isinstance(v, float) else v == w, (user, col)


def test_feature_checks(spark):
    bets = bets_df(spark, [("u", "m", days_ago(40)), ("u", "m", days_ago(90))])
    contracts = contracts_df(spark, [("m", "x", days_ago(100)), ("m", "y", days_ago(100))])
    got = {(r["check"], r["subject"], r["window"])
           for r in features.feature_checks(bets, contracts).collect()}
    assert ("duplicate_contract_id", "m", None) in got
    with pytest.raises(features.FeatureCheckError):
        features.assert_feature_checks(bets, contracts)
