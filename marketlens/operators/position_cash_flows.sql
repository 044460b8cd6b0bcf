-- Cash-flow components per position on a binary contract.
WITH c AS (
    SELECT * FROM contracts WHERE upper(outcomeType) = 'BINARY'),
f AS (
    SELECT b.userId, b.contractId,
           coalesce(b.isRedemption, false) AS red, b.amount,
           CASE WHEN b.outcome = c.resolution THEN b.shares ELSE 0.0 END AS paid
    FROM bets b JOIN c ON b.contractId = c.id)
SELECT userId, contractId,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT red AND amount > 0), 0) AS BIGINT) AS invested,
       CASE WHEN count(*) FILTER (WHERE NOT red AND amount IS NULL) > 0 THEN NULL
            ELSE CAST(-coalesce(sum(amount) FILTER (WHERE NOT red AND amount <= 0), 0) AS BIGINT)
       END AS sold,
       CASE WHEN count(*) FILTER (WHERE red AND amount IS NULL) > 0 THEN NULL
            ELSE CAST(-coalesce(sum(amount) FILTER (WHERE red), 0) AS BIGINT)
       END AS redeemed,
       sum(paid) AS payout,
       CASE WHEN count(*) FILTER (WHERE amount IS NULL) > 0 THEN NULL
            ELSE sum(paid) - CAST(sum(amount) AS DOUBLE) END AS profit
FROM f GROUP BY userId, contractId
