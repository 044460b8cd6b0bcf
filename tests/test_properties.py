"""Properties that hold on any input: order and partitioning do not matter, windows nest."""

from pyspark.sql import functions as F

from frames import assert_same_rows
from marketlens.operators import features
from marketlens.sources.tables import read_tables


def test_features_ignore_row_order_and_partitioning(spark, data_root):
    bets, contracts, comments = read_tables(spark, f"{data_root}/odd", "bets", "contracts", "comments")
    a = features.churn_features(bets, contracts, comments).toPandas()
    shuffled = [t.repartition(7, F.rand(3)) for t in (bets, contracts, comments)]
    b = features.churn_features(*shuffled).toPandas()
    assert_same_rows(a, b, tol=1e-9)


def test_short_window_never_exceeds_long(spark, data_root):
    bets, contracts, comments = read_tables(spark, f"{data_root}/sf0.01", "bets", "contracts", "comments")
    f = features.churn_features(bets, contracts, comments)
    pairs = [("numBetsLast7Days", "numBetsLast30Days"), ("bettingDaysLast7Days", "bettingDaysLast30Days"),
             ("numMarkets7Days", "numMarkets30Days"), ("numCommentsLast7Days", "numCommentsLast30Days"),
             ("numContractsCreatedLast7Days", "numContractsCreatedLast30Days"),
             ("numCommentLikesLast7Days", "numCommentLikesLast30Days")]
    bad = f.where(" OR ".join(f"{a} > {b}" for a, b in pairs)).count()
    assert bad == 0
    assert f.where("bettingDaysLast7Days > 8 OR numBetsLast7Days < bettingDaysLast7Days").count() == 0
