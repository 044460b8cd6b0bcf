-- Distinct bet rows occurring more than once, with their number of copies.
SELECT userId, contractId, amount, outcome, shares, createdTime, isRedemption, count(*) AS copies
FROM bets
GROUP BY userId, contractId, amount, outcome, shares, createdTime, isRedemption
HAVING count(*) > 1
