-- Per topic tag: binary positions, bettors, total and mean profit.
WITH c AS (
    SELECT * FROM contracts WHERE upper(outcomeType) = 'BINARY'),
pos AS (
    SELECT b.userId, b.contractId, any_value(c.groupSlugs) AS tags,
           CASE WHEN count(*) FILTER (WHERE b.amount IS NULL) > 0 THEN NULL
                ELSE sum(CASE WHEN b.outcome = c.resolution THEN b.shares ELSE 0.0 END)
                     - CAST(sum(b.amount) AS DOUBLE) END AS profit
    FROM bets b JOIN c ON b.contractId = c.id
    GROUP BY b.userId, b.contractId),
tagged AS (
    SELECT DISTINCT userId, contractId, profit, unnest(tags) AS tag FROM pos)
SELECT tag, count(*) AS positions, count(DISTINCT userId) AS users,
       sum(profit) AS totalProfit, avg(profit) AS meanProfit
FROM tagged GROUP BY tag
