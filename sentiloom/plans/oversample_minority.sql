-- oversample_minority
WITH l AS (SELECT review_id, CAST(CASE WHEN StarCount IN (4, 5) THEN 2 WHEN StarCount = 3 THEN 1 ELSE 0 END AS INTEGER) AS Sentiment FROM cleaned),
c AS (SELECT count(*) FILTER (WHERE Sentiment = 2) AS maj, count(*) FILTER (WHERE Sentiment = 0) AS mino FROM l),
r AS (SELECT CASE WHEN mino = 0 THEN 0 ELSE maj // mino END AS ratio FROM c)
SELECT review_id, Sentiment, CAST(1 AS INTEGER) AS copy FROM l, r WHERE r.ratio <= 1
UNION ALL SELECT review_id, Sentiment, CAST(1 AS INTEGER) FROM l, r WHERE r.ratio > 1 AND Sentiment = 2
UNION ALL SELECT review_id, Sentiment, CAST(g.copy AS INTEGER) FROM l, r, generate_series(1, r.ratio) AS g(copy) WHERE r.ratio > 1 AND Sentiment = 0
