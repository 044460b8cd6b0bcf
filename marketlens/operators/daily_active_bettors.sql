-- Per UTC day: bets, distinct bettors, distinct markets, amount invested.
SELECT CAST(make_timestamp(CAST(floor(createdTime / 86400000) AS BIGINT) * 86400000000) AS DATE) AS day,
       count(*) AS bets, count(DISTINCT userId) AS bettors, count(DISTINCT contractId) AS markets,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS BIGINT) AS invested
FROM bets WHERE createdTime IS NOT NULL
GROUP BY 1
