-- variant_quality_alerts
WITH daily AS (
  SELECT SkuInfo, Date, count(*) AS reviews, count(*) FILTER (WHERE coalesce(StarCount NOT IN (3, 4, 5), true)) AS negative
  FROM (
    SELECT Date, StarCount, trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(SkuInfo), '\B_\B', ' ', 'g'),
      '[^A-Za-z0-9_ \t\n\x0b\f\r]', ' ', 'g'), 'color|family', '', 'g'), '[ \t\n\x0b\f\r]+', ' ', 'g'), ' ') AS SkuInfo
    FROM cleaned WHERE Date IS NOT NULL
  ) v WHERE SkuInfo <> '' GROUP BY ALL
)
SELECT SkuInfo, Date, reviews, negative, prior_reviews, prior_negative,
  negative >= 3 AND prior_reviews >= 1 AND negative * prior_reviews > 2 * prior_negative * reviews AS alert
FROM (
  SELECT d.SkuInfo, d.Date, d.reviews, d.negative, coalesce(sum(p.reviews), 0) AS prior_reviews, coalesce(sum(p.negative), 0) AS prior_negative
  FROM daily d LEFT JOIN daily p ON p.SkuInfo = d.SkuInfo AND p.Date BETWEEN d.Date - 28 AND d.Date - 1
  GROUP BY ALL
) a
