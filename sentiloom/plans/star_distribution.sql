-- star_distribution
SELECT StarCount, count(*) AS count,
  CAST(floor((2000 * count(*) + sum(count(*)) OVER ()) / (2 * sum(count(*)) OVER ())) AS DOUBLE) / 10 AS share
FROM cleaned GROUP BY StarCount ORDER BY StarCount NULLS FIRST
