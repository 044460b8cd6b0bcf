-- Per user with a known-contract bet: distinct markets, distinct tags, bets.
WITH kb AS (
    SELECT b.userId, b.contractId, c.groupSlugs
    FROM bets b JOIN contracts c ON b.contractId = c.id),
t AS (
    SELECT userId, count(DISTINCT tag) AS tags
    FROM (SELECT userId, unnest(groupSlugs) AS tag FROM kb) GROUP BY userId)
SELECT kb.userId, count(DISTINCT kb.contractId) AS markets,
       coalesce(any_value(t.tags), 0) AS tags, count(*) AS bets
FROM kb LEFT JOIN t USING (userId) GROUP BY kb.userId
