-- Per-user churn features for the cohort at 2024-07-06 00:00 UTC, written
-- directly from the definitions: cohort over all bets, anchor = latest bet on
-- a known contract, windows [anchor - N days, +inf) for N = 7 and 30.
WITH span AS (
    SELECT userId,
           CAST(floor((1720224000000 - min(createdTime)) / 86400000) AS BIGINT) AS f,
           CAST(floor((1720224000000 - max(createdTime)) / 86400000) AS BIGINT) AS l
    FROM bets WHERE createdTime IS NOT NULL GROUP BY userId),
cohort AS (
    SELECT userId FROM span WHERE (f > 30 AND l < 30) OR (l > 30 AND l < 120)),
kb AS (
    SELECT b.userId, b.contractId, b.createdTime, c.createdTime AS cct
    FROM bets b JOIN contracts c ON b.contractId = c.id
    WHERE b.userId IN (SELECT userId FROM cohort)),
anch AS (
    SELECT userId, max(createdTime) AS a FROM kb GROUP BY userId),
wb AS (
    SELECT kb.userId, kb.contractId, kb.createdTime, anch.a,
           kb.createdTime >= anch.a - 7 * CAST(86400000 AS BIGINT) AS in7,
           kb.createdTime >= anch.a - 30 * CAST(86400000 AS BIGINT) AS in30,
           kb.createdTime - kb.cct AS age
    FROM kb JOIN anch USING (userId)),
bet AS (
    SELECT userId,
        count(DISTINCT CASE WHEN in7 THEN floor(createdTime / 86400000) END) AS bettingDaysLast7Days,
        count(*) FILTER (WHERE in7) AS numBetsLast7Days,
        count(DISTINCT CASE WHEN in30 THEN floor(createdTime / 86400000) END) AS bettingDaysLast30Days,
        count(*) FILTER (WHERE in30) AS numBetsLast30Days,
        CAST(floor(median(age) FILTER (WHERE in7) / 86400000) AS BIGINT) AS medianMarketAgeLast7Days,
        CAST(floor(stddev_samp(age) FILTER (WHERE in7) / 86400000) AS BIGINT) AS stdMarketAgeLast7Days,
        CAST(floor(min(age) FILTER (WHERE in7) / 86400000) AS BIGINT) AS minMarketAgeLast7Days,
        CAST(floor(max(age) FILTER (WHERE in7) / 86400000) AS BIGINT) AS maxMarketAgeLast7Days,
        CAST(floor(median(age) FILTER (WHERE in30) / 86400000) AS BIGINT) AS medianMarketAgeLast30Days,
        CAST(floor(stddev_samp(age) FILTER (WHERE in30) / 86400000) AS BIGINT) AS stdMarketAgeLast30Days,
        CAST(floor(min(age) FILTER (WHERE in30) / 86400000) AS BIGINT) AS minMarketAgeLast30Days,
        CAST(floor(max(age) FILTER (WHERE in30) / 86400000) AS BIGINT) AS maxMarketAgeLast30Days
    FROM wb GROUP BY userId),
pm AS (
    SELECT userId, contractId,
           count(*) FILTER (WHERE in7) AS c7, count(*) FILTER (WHERE in30) AS c30
    FROM wb GROUP BY userId, contractId),
pmu AS (
    SELECT userId,
        count(*) FILTER (WHERE c7 > 0) AS numMarkets7Days,
        CAST(median(c7) FILTER (WHERE c7 > 0) AS DOUBLE) AS medianBetsPerMarket7Days,
        stddev_samp(c7) FILTER (WHERE c7 > 0) AS stdBetsPerMarket7Days,
        min(c7) FILTER (WHERE c7 > 0) AS minBetsPerMarket7Days,
        max(c7) FILTER (WHERE c7 > 0) AS maxBetsPerMarket7Days,
        count(*) FILTER (WHERE c30 > 0) AS numMarkets30Days,
        CAST(median(c30) FILTER (WHERE c30 > 0) AS DOUBLE) AS medianBetsPerMarket30Days,
        stddev_samp(c30) FILTER (WHERE c30 > 0) AS stdBetsPerMarket30Days,
        min(c30) FILTER (WHERE c30 > 0) AS minBetsPerMarket30Days,
        max(c30) FILTER (WHERE c30 > 0) AS maxBetsPerMarket30Days
    FROM pm GROUP BY userId),
ord AS (
    SELECT userId, createdTime AS t,
           lag(createdTime) OVER (PARTITION BY userId ORDER BY createdTime) AS p
    FROM wb WHERE createdTime IS NOT NULL),
streak AS (
    SELECT userId,
           CAST(floor((max(t) - max(t) FILTER (WHERE p IS NULL OR t - p > 86400000)) / 86400000) AS BIGINT)
               AS dailyStreak
    FROM ord GROUP BY userId),
com AS (
    SELECT anch.userId,
        CAST(coalesce(sum(c.likes) FILTER (WHERE c.createdTime >= anch.a - 7 * CAST(86400000 AS BIGINT)), 0) AS BIGINT)
            AS numCommentLikesLast7Days,
        CAST(coalesce(sum(c.likes) FILTER (WHERE c.createdTime >= anch.a - 30 * CAST(86400000 AS BIGINT)), 0) AS BIGINT)
            AS numCommentLikesLast30Days,
        count(*) FILTER (WHERE c.createdTime >= anch.a - 7 * CAST(86400000 AS BIGINT)) AS numCommentsLast7Days,
        count(*) FILTER (WHERE c.createdTime >= anch.a - 30 * CAST(86400000 AS BIGINT)) AS numCommentsLast30Days
    FROM anch JOIN comments c ON c.userId = anch.userId GROUP BY anch.userId),
con AS (
    SELECT anch.userId,
        count(*) FILTER (WHERE c.createdTime >= anch.a - 7 * CAST(86400000 AS BIGINT)) AS numContractsCreatedLast7Days,
        count(*) FILTER (WHERE c.createdTime >= anch.a - 30 * CAST(86400000 AS BIGINT)) AS numContractsCreatedLast30Days
    FROM anch JOIN contracts c ON c.creatorId = anch.userId GROUP BY anch.userId)
SELECT anch.userId,
    CAST(floor((1720224000000 - anch.a) / 86400000) AS BIGINT) AS daysSinceLastBet,
    coalesce(con.numContractsCreatedLast7Days, 0) AS numContractsCreatedLast7Days,
    coalesce(con.numContractsCreatedLast30Days, 0) AS numContractsCreatedLast30Days,
    coalesce(com.numCommentLikesLast7Days, 0) AS numCommentLikesLast7Days,
    coalesce(com.numCommentLikesLast30Days, 0) AS numCommentLikesLast30Days,
    coalesce(com.numCommentsLast7Days, 0) AS numCommentsLast7Days,
    coalesce(com.numCommentsLast30Days, 0) AS numCommentsLast30Days,
    coalesce(bet.bettingDaysLast7Days, 0) AS bettingDaysLast7Days,
    coalesce(bet.numBetsLast7Days, 0) AS numBetsLast7Days,
    coalesce(bet.bettingDaysLast30Days, 0) AS bettingDaysLast30Days,
    coalesce(bet.numBetsLast30Days, 0) AS numBetsLast30Days,
    streak.dailyStreak,
    pmu.numMarkets7Days, pmu.medianBetsPerMarket7Days, pmu.stdBetsPerMarket7Days,
    pmu.minBetsPerMarket7Days, pmu.maxBetsPerMarket7Days,
    pmu.numMarkets30Days, pmu.medianBetsPerMarket30Days, pmu.stdBetsPerMarket30Days,
    pmu.minBetsPerMarket30Days, pmu.maxBetsPerMarket30Days,
    bet.medianMarketAgeLast7Days, bet.stdMarketAgeLast7Days,
    bet.minMarketAgeLast7Days, bet.maxMarketAgeLast7Days,
    bet.medianMarketAgeLast30Days, bet.stdMarketAgeLast30Days,
    bet.minMarketAgeLast30Days, bet.maxMarketAgeLast30Days
FROM anch
LEFT JOIN con USING (userId)
LEFT JOIN com USING (userId)
LEFT JOIN bet USING (userId)
LEFT JOIN streak USING (userId)
LEFT JOIN pmu USING (userId)
