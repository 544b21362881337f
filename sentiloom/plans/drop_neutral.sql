-- drop_neutral
SELECT review_id, StarCount, CAST(CASE WHEN StarCount IN (4, 5) THEN 2 ELSE 0 END AS INTEGER) AS Sentiment FROM cleaned WHERE StarCount IS DISTINCT FROM 3
