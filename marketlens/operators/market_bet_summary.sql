-- Per contract id seen in bets: bets, distinct bettors, first and last bet time.
SELECT contractId, count(*) AS bets, count(DISTINCT userId) AS bettors,
       min(createdTime) AS firstBetTime, max(createdTime) AS lastBetTime
FROM bets WHERE contractId IS NOT NULL GROUP BY contractId
