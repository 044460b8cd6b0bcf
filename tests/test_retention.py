"""Activity states over snapshots and the audience of market creators, worked out by hand."""

from builders import bets_df, contracts_df, days_ago
from marketlens.config import AS_OF_MS, DAY_MS
from marketlens.operators import churn_history, markets


def test_states_over_snapshots(spark):
    first, second, third = (AS_OF_MS + n * DAY_MS for n in (0, 31, 120))
    bets = bets_df(spark, [
        ("a", "m", AS_OF_MS - 1), ("a", "m", AS_OF_MS - 1),  # a repeated row
        ("b", "m", first), ("b", None, second - DAY_MS),     # a bet at a snapshot counts from the next one on
        ("c", "m", None), ("d", "m", third)])
    history = churn_history.user_churn_history(bets, [first, second, third])
    assert sorted(map(tuple, history.collect()), key=lambda r: r[:2]) == [
        (first, "a", 0, "active", None),
        (second, "a", 31, "lapsed", "active"), (second, "b", 1, "active", None),
        (third, "a", 120, "gone", "lapsed"), (third, "b", 90, "lapsed", "active")]
    rates = churn_history.monthly_lapse_rates(history).orderBy("asOf").collect()
    assert list(map(tuple, rates)) == [(second, 1, 1, 1.0), (third, 1, 1, 1.0)]


def test_creators_and_their_audience(spark):
    contracts = contracts_df(spark, [("m1", "x", 5), ("m2", "x", 3), ("m3", "y", 7), ("m4", "z", 9)])
    bets = bets_df(spark, [
        ("x", "m1", days_ago(31)), ("y", "m1", days_ago(2)), ("y", "m1", days_ago(2)), ("y", "m2", None),
        ("w", "m2", 1), ("z", "m4", None), ("w", "unknown", 1)])
    got = markets.market_creator_retention(bets, contracts).orderBy("creatorId").collect()
    assert list(map(tuple, got)) == [
        ("x", 2, 3, 4, 2, 31, 1), ("y", 1, 7, 0, 0, 2, 0), ("z", 1, 9, 0, 0, None, None)]
