-- Per user: latest bet time and the whole days of the run of bets (gaps <= 24 h) ending there.
WITH b AS (
    SELECT userId, createdTime AS t,
           createdTime - lag(createdTime) OVER (PARTITION BY userId ORDER BY createdTime) AS gap
    FROM bets WHERE createdTime IS NOT NULL)
SELECT userId, max(t) AS lastBetTime,
       CAST(floor((max(t) - max(t) FILTER (WHERE gap IS NULL OR gap > 86400000)) / 86400000) AS BIGINT)
           AS dailyStreak
FROM b GROUP BY userId
