-- sku_sentiment_summary
SELECT trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(SkuInfo), '\B_\B', ' ', 'g'),
      '[^A-Za-z0-9_ \t\n\x0b\f\r]', ' ', 'g'), 'color|family', '', 'g'), '[ \t\n\x0b\f\r]+', ' ', 'g'), ' ') AS SkuInfo, count(*) AS reviews, avg(StarCount) AS avg_stars,
  avg(CASE WHEN StarCount IN (4, 5) THEN 1.0 ELSE 0.0 END) AS positive_share
FROM cleaned GROUP BY 1
