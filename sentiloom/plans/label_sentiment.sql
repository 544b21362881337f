-- label_sentiment
SELECT review_id, StarCount, CAST(CASE WHEN StarCount IN (4, 5) THEN 2 WHEN StarCount = 3 THEN 1 ELSE 0 END AS INTEGER) AS Sentiment FROM review_rows
