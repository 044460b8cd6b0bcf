-- Every timed bet with its rank in the user's history and the gap to the previous time.
WITH b AS (
    SELECT userId, contractId, createdTime, amount, outcome, shares FROM bets
    WHERE createdTime IS NOT NULL),
prev AS (
    SELECT userId, createdTime,
           lag(createdTime) OVER (PARTITION BY userId ORDER BY createdTime) AS p
    FROM (SELECT DISTINCT userId, createdTime FROM b))
SELECT b.userId, b.contractId, b.createdTime, b.amount, b.outcome, b.shares,
       rank() OVER (PARTITION BY b.userId ORDER BY b.createdTime) AS rank,
       b.createdTime - prev.p AS gapMs
FROM b JOIN prev USING (userId, createdTime)
