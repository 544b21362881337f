-- export_file_quality
WITH firsts AS (
  SELECT Name, Review, SkuInfo, Date, StarCount, min(review_id) AS first_id
  FROM review_rows WHERE Review IS NOT NULL GROUP BY Name, Review, SkuInfo, Date, StarCount
)
SELECT r.source_file, count(*) AS rows, count(*) FILTER (WHERE r.Review IS NULL) AS missing_text,
  count(*) - count(DISTINCT r.review_id) AS repeated,
  count(*) FILTER (WHERE r.Review IS NOT NULL AND r.review_id > f.first_id) AS rescraped
FROM review_rows r LEFT JOIN firsts f
  ON r.Name IS NOT DISTINCT FROM f.Name AND r.Review IS NOT DISTINCT FROM f.Review
 AND r.SkuInfo IS NOT DISTINCT FROM f.SkuInfo AND r.Date IS NOT DISTINCT FROM f.Date
 AND r.StarCount IS NOT DISTINCT FROM f.StarCount
GROUP BY r.source_file
