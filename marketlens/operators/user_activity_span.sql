-- First and last bet time per user over all timed bets, and whole days to the as-of instant.
SELECT userId,
       min(createdTime) AS firstBetTime,
       max(createdTime) AS lastBetTime,
       CAST(floor((1720224000000 - min(createdTime)) / 86400000) AS BIGINT) AS daysSinceFirstBet,
       CAST(floor((1720224000000 - max(createdTime)) / 86400000) AS BIGINT) AS daysSinceLastBet,
       count(*) AS numBets
FROM bets WHERE createdTime IS NOT NULL GROUP BY userId
