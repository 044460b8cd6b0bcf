"""The inactivity forecast: activity counted by hand, accuracy on generated users, and no look ahead.

All users and bets are made up for the tests.
"""

import random

import pytest

from builders import bets_df, comments_df, contracts_df
from marketlens.config import DAY_MS
from marketlens.operators import forecast
from marketlens.operators.features import snapshot_dates

DATES = snapshot_dates("2023-01", "2023-08")


def test_activity_before_a_snapshot(spark):
    d = DATES[3]
    bets = bets_df(spark, [("u", "m", d - 31 * DAY_MS), ("u", None, d - 31 * DAY_MS - 1), ("u", "m", d - 1), ("u", "m", d - 7 * DAY_MS),
                           ("u", "m", d - 7 * DAY_MS - 1), ("v", "m", d - 40 * DAY_MS), ("v", "m", d), ("w", "m", d - 30 * DAY_MS), ("x", "m", None)])
    comments = comments_df(spark, [("1", "v", d - 1, 0), ("2", "v", d, 0), ("3", "nobody", d - 1, 0)])
    got = {r["userId"]: r for r in forecast.account_snapshots(bets, contracts_df(spark, [("m", "v", d - 8 * DAY_MS)]), comments, [d]).collect()}
    assert set(got) == {"u", "v"}
    u, v = got["u"], got["v"]
    assert (u["bets7"], u["bets30"], u["bets90"], u["betsDays7"], u["betsDays90"], u["inactive"]) == (2, 3, 5, 2, 5, 1)
    assert (v["bets30"], v["bets90"], v["comments7"], v["created7"], v["created30"], v["inactive"], v["daysSinceLastBet"]) == (0, 1, 1, 0, 1, 0, 40)
    with pytest.raises(ValueError):
        forecast.account_snapshots(bets, bets, comments, [d + 1])


@pytest.fixture(scope="module")
def tables(spark):
    dice, bets = random.Random(2), []
    for i in range(160):
        t, pause = DATES[0] - dice.randint(20, 60) * DAY_MS, dice.choice([2, 5, 15])
        while t < DATES[-1] + 40 * DAY_MS and dice.random() > 0.03:
            bets.append((f"u{i}", "m", int(t)))
            t += dice.expovariate(1 / pause) * DAY_MS
    return bets, contracts_df(spark, [("m", "c", 0)]), comments_df(spark, [("1", "u1", DATES[0], 0)])


def test_forecast_beats_the_share_and_never_looks_ahead(spark, tables):
    bets, contracts, comments = tables
    train_until = DATES[5]
    made = forecast.forecast_inactivity(bets_df(spark, bets), contracts, comments, DATES, train_until)
    errors = forecast.forecast_errors(made).collect()
    assert {r["asOf"] for r in errors} == set(DATES[6:])
    assert all(r["squaredError"] < 0.9 * r["shareError"] for r in errors)
    # Without the bets from the first forecast snapshot on, its forecasts stay the same.
    cut = [b for b in bets if b[2] < DATES[6]]
    again = forecast.forecast_inactivity(bets_df(spark, cut), contracts, comments, DATES, train_until)
    one, other = ({r["userId"]: r["probability"] for r in f.where(f["asOf"] == DATES[6]).collect()} for f in (made, again))
    assert set(one) == set(other) and all(one[u] == pytest.approx(other[u], abs=1e-6) for u in one)


def test_one_class_and_overlapping_snapshots(spark, tables):
    _, contracts, comments = tables
    bets = bets_df(spark, [("u", "m", DATES[0])])
    made = forecast.forecast_inactivity(bets, contracts, comments, DATES, DATES[5])
    assert {(r["asOf"], r["probability"]) for r in made.collect()} == {(d, 1.0) for d in DATES[6:]}
    with pytest.raises(ValueError):
        forecast.forecast_inactivity(bets, contracts, comments, [DATES[2], DATES[2] + DAY_MS * 9], DATES[2])
