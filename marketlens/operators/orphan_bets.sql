-- Bets whose contract id matches no contract, per contract id (NULL ids together).
SELECT contractId, count(*) AS bets, count(DISTINCT userId) AS users,
       min(createdTime) AS firstBetTime, max(createdTime) AS lastBetTime
FROM bets b
WHERE b.contractId IS NULL OR NOT EXISTS (SELECT 1 FROM contracts c WHERE c.id = b.contractId)
GROUP BY contractId
