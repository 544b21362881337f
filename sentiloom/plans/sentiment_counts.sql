-- sentiment_counts
SELECT Sentiment, CASE Sentiment WHEN 0 THEN 'Negative' WHEN 1 THEN 'Neutral' ELSE 'Positive' END AS label, count(*) AS count
FROM (SELECT CAST(CASE WHEN StarCount IN (4, 5) THEN 2 WHEN StarCount = 3 THEN 1 ELSE 0 END AS INTEGER) AS Sentiment FROM cleaned) s GROUP BY Sentiment
