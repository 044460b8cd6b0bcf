-- Sessions of bets that break after more than 24 hours without a bet.
WITH b AS (
    SELECT userId, contractId, createdTime,
           createdTime - lag(createdTime) OVER (PARTITION BY userId ORDER BY createdTime) AS gap
    FROM bets WHERE createdTime IS NOT NULL),
s AS (
    SELECT *, sum(CASE WHEN gap IS NULL OR gap > 86400000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY userId ORDER BY createdTime ROWS UNBOUNDED PRECEDING) AS sid
    FROM b)
SELECT userId, min(createdTime) AS sessionStart, max(createdTime) AS sessionEnd,
       count(*) AS bets, count(DISTINCT contractId) AS markets
FROM s GROUP BY userId, sid
