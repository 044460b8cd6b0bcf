-- Per user: positions on binary contracts, resolved ones, their total profit, wins and losses.
WITH c AS (
    SELECT * FROM contracts WHERE upper(outcomeType) = 'BINARY'),
pos AS (
    SELECT b.userId, b.contractId, any_value(c.isResolved) AS resolved,
           CASE WHEN count(*) FILTER (WHERE b.amount IS NULL) > 0 THEN NULL
                ELSE sum(CASE WHEN b.outcome = c.resolution THEN b.shares ELSE 0.0 END)
                     - CAST(sum(b.amount) AS DOUBLE) END AS profit
    FROM bets b JOIN c ON b.contractId = c.id
    GROUP BY b.userId, b.contractId)
SELECT userId, count(*) AS positions,
       count(*) FILTER (WHERE resolved) AS resolvedPositions,
       sum(profit) FILTER (WHERE resolved) AS totalProfit,
       count(*) FILTER (WHERE resolved AND profit > 0) AS wins,
       count(*) FILTER (WHERE resolved AND profit < 0) AS losses
FROM pos GROUP BY userId
