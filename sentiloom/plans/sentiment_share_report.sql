-- sentiment_share_report
SELECT Sentiment, CASE Sentiment WHEN 0 THEN 'Negative' WHEN 2 THEN 'Positive' END AS label,
  count(*) AS count, 100.0 * count(*) / sum(count(*)) OVER () AS Percentage
FROM (SELECT CASE WHEN StarCount IN (4, 5) THEN 2 WHEN StarCount = 3 THEN 1 ELSE 0 END AS Sentiment FROM cleaned) s
WHERE Sentiment <> 1 GROUP BY Sentiment
