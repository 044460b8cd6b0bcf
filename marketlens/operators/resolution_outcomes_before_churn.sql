-- Per feature-population user: binary positions settled in the 30 days before the anchor,
-- won / lost / settled without a winner, settled profit, and the inactive label.
WITH span AS (
    SELECT userId,
           CAST(floor((1720224000000 - min(createdTime)) / 86400000) AS BIGINT) AS f,
           CAST(floor((1720224000000 - max(createdTime)) / 86400000) AS BIGINT) AS l
    FROM bets WHERE createdTime IS NOT NULL GROUP BY userId),
cohort AS (
    SELECT userId FROM span WHERE (f > 30 AND l < 30) OR (l > 30 AND l < 120)),
anch AS (
    SELECT b.userId, max(b.createdTime) AS a
    FROM bets b JOIN contracts c ON b.contractId = c.id
    WHERE b.userId IN (SELECT userId FROM cohort) GROUP BY b.userId),
c AS (
    SELECT * FROM contracts WHERE upper(outcomeType) = 'BINARY'),
pos AS (
    SELECT b.userId, b.contractId, any_value(c.resolution) AS resolution,
           any_value(c.isResolved) AS isResolved, any_value(c.resolutionTime) AS rt,
           CASE WHEN count(*) FILTER (WHERE b.amount IS NULL) > 0 THEN NULL
                ELSE sum(CASE WHEN b.outcome = c.resolution THEN b.shares ELSE 0.0 END)
                     - CAST(sum(b.amount) AS DOUBLE) END AS profit
    FROM bets b JOIN c ON b.contractId = c.id GROUP BY b.userId, b.contractId),
settled AS (
    SELECT pos.* FROM pos JOIN anch USING (userId)
    WHERE pos.isResolved AND pos.rt >= anch.a - 30 * CAST(86400000 AS BIGINT) AND pos.rt <= anch.a),
agg AS (
    SELECT userId, count(*) AS n,
           count(*) FILTER (WHERE resolution NOT IN ('CANCEL', 'MKT') AND profit > 0) AS won,
           count(*) FILTER (WHERE resolution NOT IN ('CANCEL', 'MKT') AND profit < 0) AS lost,
           count(*) FILTER (WHERE resolution IN ('CANCEL', 'MKT')) AS nowin,
           sum(profit) AS p
    FROM settled GROUP BY userId)
SELECT anch.userId,
       coalesce(agg.n, 0) AS resolvedPositions, coalesce(agg.won, 0) AS wonPositions,
       coalesce(agg.lost, 0) AS lostPositions, coalesce(agg.nowin, 0) AS noWinnerPositions,
       coalesce(agg.p, 0.0) AS settledProfit,
       CAST(CASE WHEN floor((1720224000000 - anch.a) / 86400000) > 30 THEN 1 ELSE 0 END AS INTEGER)
           AS inactive
FROM anch LEFT JOIN agg USING (userId)
