-- Profit per position on a binary contract: payout minus amounts, tags, latest bet, resolve time.
WITH c AS (
    SELECT * FROM contracts WHERE upper(outcomeType) = 'BINARY'),
pos AS (
    SELECT b.userId, b.contractId,
           sum(CASE WHEN b.outcome = c.resolution THEN b.shares ELSE 0.0 END) AS payout,
           sum(b.amount) AS amount,
           count(*) FILTER (WHERE b.amount IS NULL) AS nulls,
           max(b.createdTime) AS lastBetTime
    FROM bets b JOIN c ON b.contractId = c.id
    GROUP BY b.userId, b.contractId)
SELECT pos.userId, pos.contractId,
       CASE WHEN nulls > 0 THEN NULL ELSE payout - CAST(amount AS DOUBLE) END AS profit,
       c.groupSlugs, pos.lastBetTime,
       CAST(CASE WHEN c.isResolved AND c.resolutionTime IS NOT NULL THEN c.resolutionTime ELSE -1 END
            AS BIGINT) AS resolveTime
FROM pos JOIN c ON pos.contractId = c.id
