"""End-to-end jobs: each reads the tables it needs from a folder and returns a DataFrame.

Every function takes ``(spark, data_dir)`` where ``data_dir`` holds one
Parquet table per name (``bets.parquet``, ``contracts.parquet``, ...).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketlens.config import AS_OF_MS
from marketlens.operators import (churn_history, cohort, departures, differences, drift, features,
                                  forecast, history, markets, models, overlap, profits, study)
from marketlens.plans.materialize import materialize
from marketlens.sources.tables import PROFITS_SCHEMA, read_table, read_tables


def _bcc(spark: SparkSession, data_dir: str):
    return read_tables(spark, data_dir, "bets", "contracts", "comments")


# ------------------------------------------------------------ cohort and features

def user_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.user_activity_span(read_table(spark, data_dir, "bets"))


def churn_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.churn_cohort(read_table(spark, data_dir, "bets"))


def _anchored(spark: SparkSession, data_dir: str) -> features.AnchoredBets:
    bets, contracts = read_tables(spark, data_dir, "bets", "contracts")
    return features.anchored_bets(bets, contracts)


def comment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    bets, contracts, comments = _bcc(spark, data_dir)
    ab = features.anchored_bets(bets, contracts)
    return features.comment_metrics(comments, ab).select(
        "userId", "numCommentLikesLast7Days", "numCommentLikesLast30Days",
        "numCommentsLast7Days", "numCommentsLast30Days")


def contract_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    bets, contracts = read_tables(spark, data_dir, "bets", "contracts")
    ab = features.anchored_bets(bets, contracts)
    return features.contract_metrics(contracts, ab)


def bet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    ab = _anchored(spark, data_dir)
    return (ab.anchors.select("userId").join(features.bet_activity(ab), "userId", "left")
            .fillna(0).select("userId", "bettingDaysLast7Days", "numBetsLast7Days",
                              "bettingDaysLast30Days", "numBetsLast30Days"))


def recent_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    ab = _anchored(spark, data_dir)
    return ab.anchors.select("userId").join(features.recent_streak(ab), "userId", "left")


def bets_per_market_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    ab = _anchored(spark, data_dir)
    return ab.anchors.select("userId").join(features.bets_per_market_stats(ab), "userId", "left")


def market_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    ab = _anchored(spark, data_dir)
    return ab.anchors.select("userId").join(features.market_age_stats(ab), "userId", "left")


def approx_market_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    ab = _anchored(spark, data_dir)
    return ab.anchors.select("userId").join(markets.approx_market_age_quantiles(ab.bets),
                                            "userId", "left")


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.churn_features(*_bcc(spark, data_dir))


def churn_features_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.churn_features(*_bcc(spark, data_dir), bounded=True)


# ------------------------------------------------------------ profits

def position_cash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profits.position_cash_flows(*read_tables(spark, data_dir, "bets", "contracts"))


def position_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    return profits.position_profits(*read_tables(spark, data_dir, "bets", "contracts"))


def user_profit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return profits.user_profit_totals(*read_tables(spark, data_dir, "bets", "contracts"))


def tag_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    return profits.tag_profits(*read_tables(spark, data_dir, "bets", "contracts"))


# ------------------------------------------------------------ markets and quality

def market_bet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.market_bet_summary(read_table(spark, data_dir, "bets"))


def orphan_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.orphan_bets(*read_tables(spark, data_dir, "bets", "contracts"))


def duplicate_bet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.duplicate_bet_report(read_table(spark, data_dir, "bets"))


def approx_bettors_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.approx_bettors_per_market(read_table(spark, data_dir, "bets"))


def approx_distinct_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.approx_distinct_markets(read_table(spark, data_dir, "bets"))


def market_creator_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.market_creator_retention(*read_tables(spark, data_dir, "bets", "contracts"))


def user_tag_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.user_tag_diversity(*read_tables(spark, data_dir, "bets", "contracts"))


def ordered_user_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.ordered_user_bets(read_table(spark, data_dir, "bets"))


def betting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.betting_sessions(read_table(spark, data_dir, "bets"))


# ------------------------------------------------------------ study and profiles

@dataclass
class StudyTables:
    bets: DataFrame
    features: DataFrame
    features_with_tenure: DataFrame
    study: DataFrame
    filtered: DataFrame


def study_tables(spark: SparkSession, data_dir: str, as_of: int = AS_OF_MS) -> StudyTables:
    """Feature table, study table and filtered study table, each computed once."""
    bets, contracts, comments = _bcc(spark, data_dir)
    feats = materialize(features.churn_features(bets, contracts, comments, as_of))
    tenure = study.with_tenure(feats, bets, as_of)
    st = materialize(study.churn_study_table(feats, bets, as_of))
    filt = materialize(study.churn_study_filtered(st, feats))
    return StudyTables(bets, feats, tenure, st, filt)


def churn_study_table(spark: SparkSession, data_dir: str) -> DataFrame:
    bets, contracts, comments = _bcc(spark, data_dir)
    return study.churn_study_table(features.churn_features(bets, contracts, comments), bets)


def churn_study_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    return study_tables(spark, data_dir).filtered


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    s = study_tables(spark, data_dir)
    return study.outlier_report(s.features, s.study)


def feature_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    s = study_tables(spark, data_dir)
    return study.feature_describe(s.features_with_tenure, s.filtered)


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    s = study_tables(spark, data_dir)
    return study.label_balance(s.study, s.filtered)


def comment_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.comment_activity_counts(study_tables(spark, data_dir).filtered)


def recency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.recency_distribution(study_tables(spark, data_dir).filtered)


def activity_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    s = study_tables(spark, data_dir)
    return study.activity_histograms(s.features_with_tenure, s.filtered)


def recency_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.recency_box_stats(study_tables(spark, data_dir).filtered)


def bets_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.bets_trend_line(study_tables(spark, data_dir).filtered)


def last_bet_weekday_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    s = study_tables(spark, data_dir)
    bets, contracts = read_tables(spark, data_dir, "bets", "contracts")
    anchors = features.anchored_bets(bets, contracts).anchors
    return study.last_bet_weekday_chi_square(s.filtered, anchors)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = features.churn_features(*_bcc(spark, data_dir))
    return study.approx_quantiles(
        feats, ["numBetsLast30Days", "bettingDaysLast30Days", "daysSinceLastBet",
                "medianMarketAgeLast30Days"], [0.25, 0.5, 0.75, 0.9, 0.99])


# ------------------------------------------------------------ models

def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.train_test_split(study_tables(spark, data_dir).filtered)


def churn_logit_models(spark: SparkSession, data_dir: str) -> DataFrame:
    fits = models.fit_logit_models(study_tables(spark, data_dir).filtered)
    return models.logit_coefficients(fits, spark)


def churn_logit_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    fits = models.fit_logit_models(study_tables(spark, data_dir).filtered)
    return models.logit_fit_stats(fits, spark)


def churn_ols_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.ols_coefficients(models.fit_ols(study_tables(spark, data_dir).filtered), spark)


def churn_ols_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.ols_diagnostics(models.fit_ols(study_tables(spark, data_dir).filtered), spark)


def churn_forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.forest_regression(study_tables(spark, data_dir).filtered)


def churn_boosted_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.boosted_regression(study_tables(spark, data_dir).filtered)


def churn_forest_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.forest_classification(study_tables(spark, data_dir).filtered)


def churn_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.churn_risk_scores(study_tables(spark, data_dir).filtered)


def _tree_predictions(filtered: DataFrame):
    """Test predictions of the three tree models, fitted concurrently and kept for scoring."""
    from concurrent.futures import ThreadPoolExecutor
    fits = [models.forest_regression, models.boosted_regression, models.forest_classification]
    with ThreadPoolExecutor(max_workers=len(fits)) as pool:
        return tuple(pool.map(lambda fit: materialize(fit(filtered)), fits))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    forest, boosted, classes = _tree_predictions(study_tables(spark, data_dir).filtered)
    return models.regression_metrics({
        "forest_regression": (forest, "daysSinceLastBet"),
        "boosted_regression": (boosted, "daysSinceLastBet"),
        "forest_classification": (classes, "inactive"),
    })


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    classes = materialize(models.forest_classification(study_tables(spark, data_dir).filtered))
    return models.classification_report(classes)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    classes = materialize(models.forest_classification(study_tables(spark, data_dir).filtered))
    return models.confusion_matrix(classes)


# ------------------------------------------------------------ ingest

def ingest_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.sources import ingest
    return ingest.ingest_lines(read_table(spark, data_dir, "bet_lines"), "bets")


def ingest_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.sources import ingest
    return ingest.ingest_lines(read_table(spark, data_dir, "contract_lines"), "contracts")


def ingest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.sources import ingest
    return ingest.ingest_lines(read_table(spark, data_dir, "comment_lines"), "comments")


def comment_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.sources import comment_text
    return comment_text.comment_texts(read_table(spark, data_dir, "comment_lines"))


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.sources import ingest
    return ingest.ingest_rejects({
        "bets": read_table(spark, data_dir, "bet_lines"),
        "contracts": read_table(spark, data_dir, "contract_lines"),
        "comments": read_table(spark, data_dir, "comment_lines"),
    })


# ------------------------------------------------------------ JSON-array dumps

def json_array_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.sources import json_array
    return json_array.json_array_elements(read_table(spark, data_dir, "dump_pieces"))


def json_array_to_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.sources import json_array
    return json_array.json_array_to_ndjson(read_table(spark, data_dir, "dump_pieces"))


def classified_dump_elements(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(classified elements, dump files with kind) of all JSON-array dumps."""
    from pyspark.sql import functions as F

    from marketlens.sources import ingest, json_array
    pieces = read_table(spark, data_dir, "dump_pieces")
    files = pieces.select("dump").distinct().withColumn("kind", json_array.dump_kind(F.col("dump")))
    elements = (json_array.json_array_elements(pieces)
                .withColumn("kind", json_array.dump_kind(F.col("dump"))))
    return ingest.classify_elements(materialize(elements)), files


def ingest_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.sources import ingest
    classified, files = classified_dump_elements(spark, data_dir)
    return ingest.dump_ingest_counts(classified, files)


# ------------------------------------------------------------ checks and snapshots

def feature_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_checks(*read_tables(spark, data_dir, "bets", "contracts"))


def churn_features_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    bets, contracts, comments = _bcc(spark, data_dir)
    return features.rolling_churn_features(bets, contracts, comments, features.snapshot_dates())


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.feature_drift(churn_features_rolling(spark, data_dir), features.snapshot_dates())


def user_churn_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_history.user_churn_history(read_table(spark, data_dir, "bets"), features.snapshot_dates())


def monthly_lapse_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_history.monthly_lapse_rates(user_churn_history(spark, data_dir))


# ------------------------------------------------------------ why users leave, and who will

def preferred_tag_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    return departures.preferred_tag_supply(*read_tables(spark, data_dir, "bets", "contracts"))


def balance_before_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return departures.balance_before_churn(*read_tables(spark, data_dir, "bets", "contracts"))


def price_after_bet(spark: SparkSession, data_dir: str) -> DataFrame:
    return departures.price_after_bet(*read_tables(spark, data_dir, "bets", "contracts"))


def churn_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return departures.churn_survival_curve(read_table(spark, data_dir, "bets"))


def inactivity_forecast(spark: SparkSession, data_dir: str, last_month: str = "2024-06",
                        train_until: str = "2024-03") -> DataFrame:
    """Forecasts at the monthly snapshots after ``train_until``, learned from all earlier ones."""
    return forecast.forecast_inactivity(*_bcc(spark, data_dir), features.snapshot_dates(last_month=last_month),
                                        features.snapshot_dates(train_until, train_until)[0])


def inactivity_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_errors(inactivity_forecast(spark, data_dir))


# ------------------------------------------------------------ merges

MERGE_CUTOFF_MS = 1_717_200_000_000  # 2024-06-01 00:00 UTC


def profits_incremental_merge(spark: SparkSession, data_dir: str,
                              cutoff: int = MERGE_CUTOFF_MS) -> DataFrame:
    """Profits built from bets before ``cutoff``, then the later bets merged in as one batch."""
    from marketlens.operators import incremental
    bets, contracts = read_tables(spark, data_dir, "bets", "contracts")
    old, batch = incremental.split_by_time(bets, cutoff)
    current = materialize(profits.position_profits(old, contracts))
    return incremental.merge_profits(current, bets, contracts, batch)


def incremental_churn_features(spark: SparkSession, data_dir: str,
                               cutoff: int = MERGE_CUTOFF_MS) -> DataFrame:
    """Features built from rows before ``cutoff``, then all later rows merged as one batch."""
    from marketlens.operators import incremental
    bets, contracts, comments = _bcc(spark, data_dir)
    parts = [incremental.split_by_time(t, cutoff) for t in (bets, contracts, comments)]
    (ob, nb), (oc, nc), (om, nm) = parts
    current = materialize(features.churn_features(ob, oc, om))
    return incremental.merge_features(current, bets, contracts, comments, (nb, nm, nc))


# ------------------------------------------------------------ streams

def stream_ingest_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw bet export into typed rows, with state in a fresh shared folder."""
    from marketlens.streaming import bet_stream
    state = bet_stream.fresh_state_dir(spark, "stream-ingest-bets")
    return bet_stream.stream_ingest_bets(spark, data_dir, state)


def _streamed_bet_state(spark: SparkSession, data_dir: str, name: str) -> str:
    from marketlens.streaming import bet_stream
    state = bet_stream.fresh_state_dir(spark, name)
    bet_stream.maintain_bet_state(spark, data_dir, state)
    return state


def daily_active_bettors(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.streaming import bet_stream
    return bet_stream.daily_active_bettors(spark, _streamed_bet_state(spark, data_dir, "daily-bettors"))


def live_user_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.streaming import bet_stream
    return bet_stream.live_user_streaks(spark, _streamed_bet_state(spark, data_dir, "user-streaks"))


def betting_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.streaming import bet_stream
    return bet_stream.betting_sessions(spark, _streamed_bet_state(spark, data_dir, "sessions"))


def lapse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.streaming import bet_stream
    return bet_stream.lapse_alerts(spark, _streamed_bet_state(spark, data_dir, "lapse-alerts"))


def hourly_market_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.streaming import bet_stream, market_windows
    state = bet_stream.fresh_state_dir(spark, "market-windows")
    market_windows.maintain_market_windows(spark, data_dir, state)
    return market_windows.hourly_market_activity(spark, state)


# ------------------------------------------------------------ comparisons

def monthly_bettor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return overlap.bettor_overlap(materialize(overlap.monthly_bettors(read_table(spark, data_dir, "bets"))))


def export_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts that the dumps add to the line export, lack, or give other values."""
    from pyspark.sql import functions as F

    from marketlens.sources import ingest
    columns = ingest.typed_columns("contracts")
    before = differences.last_of_each(ingest_contracts(spark, data_dir), "id", ["line_no"], columns)
    elements = classified_dump_elements(spark, data_dir)[0].where("kind = 'contracts' and status = 'accepted'")
    after = differences.last_of_each(elements.select("dump", "ordinal", F.col("contracts.*")), "id", ["dump", "ordinal"], columns)
    return differences.table_differences(before, after, "id")


# ------------------------------------------------------------ results from dumps

def typed_tables_from_dumps(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Typed bets, contracts and comments built from the JSON-array dumps."""
    from pyspark.sql import functions as F

    from marketlens.sources import ingest
    classified, _ = classified_dump_elements(spark, data_dir)
    accepted = classified.where(F.col("status") == "accepted")
    out = {}
    for kind in ingest.KINDS:
        rows = accepted.where(F.col("kind") == kind).select(f"{kind}.*")
        if kind == "bets":
            rows = rows.withColumn("isRedemption", F.lit(None).cast("boolean"))
        out[kind] = rows
    return out


def dump_to_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dumps -> typed tables -> profits, features -> study table -> filter -> classifier scores.

    All tables are written to a new folder in the cluster's shared one; the scores are returned.
    """
    from marketlens.plans import scheduled
    from marketlens.session import shared_dir
    out_dir = shared_dir(spark, "dump-study")
    scheduled.write_study_from_dumps(spark, data_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/churn_risk_scores")


def dump_to_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dumps -> typed tables -> profits. All tables are written to a new folder in the cluster's shared one."""
    from marketlens.plans import scheduled
    from marketlens.session import shared_dir
    out_dir = shared_dir(spark, "dump-profits")
    scheduled.write_profits_from_dumps(spark, data_dir, out_dir)
    return spark.read.schema(PROFITS_SCHEMA).parquet(f"{out_dir}/profits")


def resolution_outcomes_before_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature-population user: markets won, lost or settled without a winner in the
    30 days before the last bet, next to the inactive label -- do losses precede leaving?"""
    from pyspark.sql import functions as F

    bets, contracts = read_tables(spark, data_dir, "bets", "contracts")
    anchors = features.anchored_bets(bets, contracts).anchors
    out = profits.resolution_outcomes_before_anchor(bets, contracts, anchors)
    label = anchors.select("userId", cohort.inactive_label(F.col("daysSinceLastBet")).alias("inactive"))
    return out.join(label, "userId")


def preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """The first rows of the study table in user order: a quick look at the data."""
    s = study_tables(spark, data_dir)
    return s.study.orderBy("userId").limit(rows)
