-- daily_review_volume
SELECT Date, count(*) FILTER (WHERE s = 0) AS negative, count(*) FILTER (WHERE s = 1) AS neutral,
  count(*) FILTER (WHERE s = 2) AS positive, count(*) AS total
FROM (SELECT Date, CASE WHEN StarCount IN (4, 5) THEN 2 WHEN StarCount = 3 THEN 1 ELSE 0 END AS s FROM cleaned WHERE Date IS NOT NULL) d GROUP BY Date
