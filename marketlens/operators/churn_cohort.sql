-- Users judged for churn at the as-of instant, with their inactive label.
WITH span AS (
    SELECT userId,
           CAST(floor((1720224000000 - min(createdTime)) / 86400000) AS BIGINT) AS f,
           CAST(floor((1720224000000 - max(createdTime)) / 86400000) AS BIGINT) AS l
    FROM bets WHERE createdTime IS NOT NULL GROUP BY userId)
SELECT userId, f AS daysSinceFirstBet, l AS daysSinceLastBet,
       CAST(CASE WHEN l > 30 THEN 1 ELSE 0 END AS INTEGER) AS inactive
FROM span WHERE (f > 30 AND l < 30) OR (l > 30 AND l < 120)
