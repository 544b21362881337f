-- Cleaned reviews: rows with text, one per distinct review (smallest id), dates resolved against 2024-08-03.
SELECT review_id, Name, Review, SkuInfo,
  CASE
    WHEN regexp_matches(DateText, '\d+\s+weeks?\s+ago') THEN
      CASE WHEN TRY_CAST(regexp_extract(DateText, '(\d+)', 1) AS BIGINT) <= 428571
           THEN CAST(DATE '2024-08-03' - 7 * CAST(regexp_extract(DateText, '(\d+)', 1) AS INTEGER) AS DATE) END
    WHEN regexp_matches(DateText, '\d+\s+days?\s+ago') THEN
      CASE WHEN TRY_CAST(regexp_extract(DateText, '(\d+)', 1) AS BIGINT) <= 3000000
           THEN CAST(DATE '2024-08-03' - CAST(regexp_extract(DateText, '(\d+)', 1) AS INTEGER) AS DATE) END
    WHEN regexp_matches(DateText, '\d{4}-\d{2}-\d{2}') THEN
      CASE WHEN regexp_full_match(DateText, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(DateText, '%Y-%m-%d') AS DATE) END
    WHEN regexp_full_match(DateText, '\d{1,2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{4}') THEN
      CAST(try_strptime(DateText, '%d %b %Y') AS DATE)
  END AS Date,
  StarCount
FROM (
  SELECT min(review_id) AS review_id, Name, Review, SkuInfo, Date AS DateText, StarCount
  FROM review_rows WHERE Review IS NOT NULL
  GROUP BY Name, Review, SkuInfo, Date, StarCount
) d
