"""Merges equal full rebuilds; snapshots equal feature builds on cut tables."""

from frames import assert_same_rows
from marketlens.operators import features
from marketlens.plans import jobs
from marketlens.sources.tables import read_tables


def test_profit_merge_equals_rebuild(spark, data_root):
    d = f"{data_root}/odd"
    assert_same_rows(jobs.profits_incremental_merge(spark, d).toPandas(),
                     jobs.position_profits(spark, d).toPandas())


def test_feature_merge_equals_rebuild(spark, data_root):
    d = f"{data_root}/sf0.01"
    assert_same_rows(jobs.incremental_churn_features(spark, d).toPandas(),
                     jobs.churn_features(spark, d).toPandas())


def test_merging_twice_changes_nothing(spark, data_root):
    from marketlens.operators import incremental
    d = f"{data_root}/sf0.001"
    bets, contracts = read_tables(spark, d, "bets", "contracts")
    old, batch = incremental.split_by_time(bets, jobs.MERGE_CUTOFF_MS)
    once = incremental.merge_profits(jobs.profits.position_profits(old, contracts), bets, contracts, batch)
    twice = incremental.merge_profits(once, bets, contracts, batch)
    assert_same_rows(once.toPandas(), twice.toPandas())


def test_snapshots_match_cut_tables(spark, data_root):
    d = f"{data_root}/sf0.01"
    bets, contracts, comments = read_tables(spark, d, "bets", "contracts", "comments")
    snaps = features.snapshot_dates("2024-03", "2024-04")
    got = features.rolling_churn_features(bets, contracts, comments, snaps).toPandas()
    for s in snaps:
        cut = [t.where(t.createdTime < s) for t in (bets, contracts, comments)]
        want = features.churn_features(*cut, as_of=s).toPandas()
        have = got[got.asOf == s].drop(columns=["asOf"])
        assert len(want) > 0
        assert_same_rows(have, want)
