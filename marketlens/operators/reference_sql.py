"""DuckDB SQL that states what several jobs return, used to test them.

Each statement reads the tables ``bets``, ``contracts`` and ``comments`` as
views and is written straight from the definitions, without the
distribution tricks of the Spark jobs, so the two can be compared row for
row. The longer statements live in ``.sql`` files beside this module.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def load(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


# Feature-table columns of each per-family job.
FAMILY_COLUMNS = {
    "comment_metrics": ["numCommentLikesLast7Days", "numCommentLikesLast30Days",
                        "numCommentsLast7Days", "numCommentsLast30Days"],
    "contract_metrics": ["numContractsCreatedLast7Days", "numContractsCreatedLast30Days"],
    "bet_activity": ["bettingDaysLast7Days", "numBetsLast7Days", "bettingDaysLast30Days",
                     "numBetsLast30Days"],
    "recent_streak": ["dailyStreak"],
    "bets_per_market_stats": [
        f"{s}{n}Days" for n in (7, 30) for s in (
            "numMarkets", "medianBetsPerMarket", "stdBetsPerMarket", "minBetsPerMarket",
            "maxBetsPerMarket")],
    "market_age_stats": [
        f"{s}Last{n}Days" for n in (7, 30) for s in (
            "medianMarketAge", "stdMarketAge", "minMarketAge", "maxMarketAge")],
}


def family_sql(name: str) -> str:
    cols = ", ".join(["userId"] + FAMILY_COLUMNS[name])
    return f"SELECT {cols} FROM (\n{load('churn_features')}\n) AS features"


OUTLIER_COLUMNS = ["numBetsLast7Days", "numBetsLast30Days", "numContractsCreatedLast7Days",
                   "numContractsCreatedLast30Days", "numCommentsLast7Days", "numCommentsLast30Days"]


def _study_ctes() -> str:
    return f"""WITH feat AS (
{load('churn_features')}
),
first_bet AS (
    SELECT userId, min(createdTime) AS fb FROM bets WHERE createdTime IS NOT NULL GROUP BY userId),
tenure AS (
    SELECT feat.*, make_timestamp(first_bet.fb * 1000) AS firstBetTime,
           CAST(floor((1720224000000 - first_bet.fb) / 86400000) AS BIGINT) AS daysSinceFirstBet
    FROM feat JOIN first_bet USING (userId)),
study AS (
    SELECT *, CAST(CASE WHEN daysSinceLastBet > 30 THEN 1 ELSE 0 END AS INTEGER) AS inactive,
           CAST(CASE WHEN dailyStreak > 7 THEN 1 ELSE 0 END AS INTEGER) AS Streak7DayPlus
    FROM tenure
    WHERE (daysSinceFirstBet > 30 AND daysSinceLastBet < 30)
       OR (daysSinceLastBet > 30 AND daysSinceLastBet < 120)),
thr AS (
    SELECT {", ".join(f"avg({c}) + 3 * stddev_samp({c}) AS t_{c}" for c in OUTLIER_COLUMNS)}
    FROM feat),
filtered AS (
    SELECT study.* FROM study, thr
    WHERE {" AND ".join(f"{c} < t_{c}" for c in OUTLIER_COLUMNS)})
"""


def churn_study_table_sql() -> str:
    return _study_ctes() + "SELECT * FROM study"


def churn_study_filtered_sql() -> str:
    return _study_ctes() + "SELECT * FROM filtered"


def label_balance_sql() -> str:
    return _study_ctes() + """SELECT 'study' AS stage, inactive, count(*) AS users FROM study GROUP BY inactive
UNION ALL
SELECT 'filtered' AS stage, inactive, count(*) AS users FROM filtered GROUP BY inactive"""


def recency_distribution_sql() -> str:
    return _study_ctes() + (
        "SELECT daysSinceLastBet, count(*) AS users FROM filtered GROUP BY daysSinceLastBet")


def comment_activity_counts_sql() -> str:
    parts = [f"SELECT '{c}' AS \"column\", CAST({c} AS BIGINT) AS value, count(*) AS users "
             f"FROM filtered WHERE {c} IS NOT NULL GROUP BY {c}"
             for c in ["numCommentLikesLast7Days", "numCommentLikesLast30Days",
                       "numCommentsLast7Days", "numCommentsLast30Days"]]
    return _study_ctes() + "\nUNION ALL\n".join(parts)


def train_test_split_sql() -> str:
    return _study_ctes() + """SELECT userId,
       CASE WHEN CAST(('0x' || substr(md5('42:' || userId), 1, 8)) AS UBIGINT) < 858993460
            THEN 'test' ELSE 'train' END AS split
FROM filtered"""


def bets_trend_line_sql() -> str:
    return _study_ctes() + """, g AS (
    SELECT regr_count(numBetsLast30Days, numBetsLast7Days) AS n,
           regr_slope(numBetsLast30Days, numBetsLast7Days) AS slope,
           regr_intercept(numBetsLast30Days, numBetsLast7Days) AS intercept,
           regr_avgx(numBetsLast30Days, numBetsLast7Days) AS meanX,
           regr_sxx(numBetsLast30Days, numBetsLast7Days) AS sxx,
           regr_syy(numBetsLast30Days, numBetsLast7Days) AS syy,
           regr_sxy(numBetsLast30Days, numBetsLast7Days) AS sxy
    FROM filtered)
SELECT CAST(n AS BIGINT) AS n,
       CASE WHEN sxx > 0 AND n >= 3 THEN slope END AS slope,
       CASE WHEN sxx > 0 AND n >= 3 THEN intercept END AS intercept,
       meanX, sxx,
       CASE WHEN sxx > 0 AND n >= 3 THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2)) END
           AS residualStd
FROM g"""


def recency_box_stats_sql() -> str:
    return _study_ctes() + """, q AS (
    SELECT inactive, count(*) AS n,
           quantile_cont(daysSinceLastBet, 0.25) AS q1,
           quantile_cont(daysSinceLastBet, 0.5) AS median,
           quantile_cont(daysSinceLastBet, 0.75) AS q3
    FROM filtered GROUP BY inactive),
w AS (
    SELECT q.inactive,
           CAST(min(f.daysSinceLastBet) FILTER (WHERE f.daysSinceLastBet >= q1 - 1.5 * (q3 - q1)) AS DOUBLE)
               AS whiskerLow,
           CAST(max(f.daysSinceLastBet) FILTER (WHERE f.daysSinceLastBet <= q3 + 1.5 * (q3 - q1)) AS DOUBLE)
               AS whiskerHigh
    FROM filtered f JOIN q USING (inactive) GROUP BY q.inactive)
SELECT q.inactive, q.n, q.q1, q.median, q.q3, w.whiskerLow, w.whiskerHigh,
       (SELECT count(*) FROM filtered f WHERE f.inactive = q.inactive
            AND (f.daysSinceLastBet < w.whiskerLow OR f.daysSinceLastBet > w.whiskerHigh)) AS outliers
FROM q JOIN w USING (inactive)"""


def outlier_report_sql() -> str:
    parts = []
    for c in OUTLIER_COLUMNS:
        parts.append(f"""SELECT '{c}' AS "column",
       (SELECT avg({c}) + 3 * stddev_samp({c}) FROM feat) AS origThreshold,
       (SELECT avg({c}) + 3 * stddev_samp({c}) FROM study) AS reducedThreshold,
       (SELECT count(*) FROM study WHERE {c} > (SELECT avg({c}) + 3 * stddev_samp({c}) FROM feat))
           AS aboveOrig,
       (SELECT count(*) FROM study WHERE {c} > (SELECT avg({c}) + 3 * stddev_samp({c}) FROM study))
           AS aboveReduced,
       (SELECT coalesce(stddev_samp({c}), 0) = 0 FROM feat) AS constant""")
    return _study_ctes() + "\nUNION ALL\n".join(parts)


def feature_checks_sql() -> str:
    return """WITH span AS (
    SELECT userId,
           CAST(floor((1720224000000 - min(createdTime)) / 86400000) AS BIGINT) AS f,
           CAST(floor((1720224000000 - max(createdTime)) / 86400000) AS BIGINT) AS l
    FROM bets WHERE createdTime IS NOT NULL GROUP BY userId),
cohort AS (SELECT userId FROM span WHERE (f > 30 AND l < 30) OR (l > 30 AND l < 120)),
kb AS (
    SELECT b.userId, b.createdTime AS t, b.createdTime - c.createdTime AS age
    FROM bets b JOIN contracts c ON b.contractId = c.id
    WHERE b.userId IN (SELECT userId FROM cohort)),
anch AS (SELECT userId, max(t) AS a FROM kb GROUP BY userId),
per AS (
    SELECT anch.userId,
           count(kb.t) FILTER (WHERE kb.t >= anch.a - 7 * CAST(86400000 AS BIGINT)) AS b7,
           count(kb.age) FILTER (WHERE kb.t >= anch.a - 7 * CAST(86400000 AS BIGINT)) AS a7,
           count(kb.t) FILTER (WHERE kb.t >= anch.a - 30 * CAST(86400000 AS BIGINT)) AS b30,
           count(kb.age) FILTER (WHERE kb.t >= anch.a - 30 * CAST(86400000 AS BIGINT)) AS a30
    FROM anch JOIN kb USING (userId) GROUP BY anch.userId)
SELECT 'duplicate_contract_id' AS "check", id AS subject, CAST(NULL AS BIGINT) AS "window"
FROM contracts GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'no_window_bets', userId, 7 FROM per WHERE b7 = 0
UNION ALL SELECT 'no_market_age', userId, 7 FROM per WHERE a7 = 0
UNION ALL SELECT 'no_window_bets', userId, 30 FROM per WHERE b30 = 0
UNION ALL SELECT 'no_market_age', userId, 30 FROM per WHERE a30 = 0"""


def all_sql() -> dict[str, str]:
    """Every job with a SQL statement of its result, by job name."""
    out = {name: load(name) for name in (
        "user_activity_span", "churn_cohort", "churn_features", "churn_features_bounded",
        "position_profits", "position_cash_flows", "user_profit_totals", "tag_profits",
        "market_bet_summary", "orphan_bets", "duplicate_bet_report", "user_tag_diversity",
        "ordered_user_bets", "betting_sessions", "daily_active_bettors", "live_user_streaks",
        "resolution_outcomes_before_churn")}
    out.update({name: family_sql(name) for name in FAMILY_COLUMNS})
    out.update({
        "churn_study_table": churn_study_table_sql(),
        "churn_study_filtered": churn_study_filtered_sql(),
        "label_balance": label_balance_sql(),
        "recency_distribution": recency_distribution_sql(),
        "comment_activity_counts": comment_activity_counts_sql(),
        "train_test_split": train_test_split_sql(),
        "bets_trend_line": bets_trend_line_sql(),
        "recency_box_stats": recency_box_stats_sql(),
        "feature_checks": feature_checks_sql(),
        "outlier_report": outlier_report_sql(),
        "preview": _study_ctes() + "SELECT * FROM study ORDER BY userId LIMIT 5",
    })
    return out
